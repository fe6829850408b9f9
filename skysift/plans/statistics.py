"""Counting and statistics jobs: row counts, LRG fractions, cut funnels,
survival grids, summary statistics, colour ranges, panels and percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skysift.functions.binning import bin_index
from skysift.functions.photometry import FLUX_COLUMNS, colour
from skysift.functions.selection import is_finite, lrg_cuts, lrg_mask, region
from skysift.operators.histogram import Axis
from skysift.operators.merge import match_report
from skysift.operators.stats import colour_ranges, panel, panel_points, percentile_ranges, summary
from skysift.operators.survival import MAG_LIMITS, Z_LIMITS, survival, survival_by_group
from skysift.plans.common import BASE_Z_MAX, REPORT_Z_MAX, W1, Z, catalog, lrg_report_rows, merged, staged_report_rows
from skysift.plans.samples import panel_sample, survival_base
from skysift.sinks.parquet import write_parquet
from skysift.sinks.storage import fresh_path, materialize
from skysift.sources.catalog import CATALOG, PHOTOMETRY, bucket_range, merged_catalog, preview_columns, read_table

SUMMARY_COLUMNS = ("wise_w1_mag", "sdss_r_mag", "sdss_g_mag", "sdss_z_mag", "true_redshift_gal")
REQUIRED_COLUMNS = ("dec_gal", "sdss_r_mag", "sdss_g_mag", "sdss_z_mag", "wise_w1_mag", "true_redshift_gal", "random_index")
N_CLASSES = 12

# Colour indices used by the panels: r - W1, g - r, r - z and z - W1.
COLOURS = {
    "r-W1": ("sdss_r_mag", "wise_w1_mag"),
    "g-r": ("sdss_g_mag", "sdss_r_mag"),
    "r-z": ("sdss_r_mag", "sdss_z_mag"),
    "z-W1": ("sdss_z_mag", "wise_w1_mag"),
}
# The three colour-colour panels: name -> (x, y), each axis a magnitude or a
# colour (a, b) = a - b, built from r, g, z and W1.
PANEL_AXES = {
    "colour_panel_rw1_w1": (("wise_w1_mag",), ("sdss_r_mag", "wise_w1_mag")),
    "colour_panel_gr_rw1": (("sdss_r_mag", "wise_w1_mag"), ("sdss_g_mag", "sdss_r_mag")),
    "colour_panel_zw1_rz": (("sdss_r_mag", "sdss_z_mag"), ("sdss_z_mag", "wise_w1_mag")),
}


def _axis(spec: tuple[str, ...]):
    return F.col(spec[0]) if len(spec) == 1 else colour(*spec)


def panels() -> dict:
    """Panel name -> (x Column, y Column)."""
    return {name: (_axis(x), _axis(y)) for name, (x, y) in PANEL_AXES.items()}


def _fraction(n: str, d: str):
    return F.try_divide(F.col(n).cast("double"), F.nullif(F.col(d), F.lit(0)).cast("double"))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per bucket plus a total row (bucket null), from one aggregation."""
    return catalog(spark, data_dir).rollup("bucket").agg(F.count(F.lit(1)).alias("n_rows"))


def scan_buckets(spark: SparkSession, data_dir: str, lo: int = 23070, hi: int = 23073) -> DataFrame:
    """Rows and distinct galaxies per bucket for buckets lo..hi only."""
    rows = bucket_range(catalog(spark, data_dir), lo, hi)
    per_key = rows.groupBy("bucket", "galaxy_id", "halo_id").agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("bucket").agg(
        F.sum("n").cast("long").alias("n_rows"), F.count(F.lit(1)).cast("long").alias("n_galaxies")
    )


def catalog_preview(spark: SparkSession, data_dir: str, show_rows: int = 5) -> DataFrame:
    """Columns of the catalogue with type, position and null count; the first
    rows are printed as a preview."""
    df = catalog(spark, data_dir)
    df.show(show_rows, truncate=False)
    return preview_columns(df)


def required_columns_check(spark: SparkSession, data_dir: str, required=REQUIRED_COLUMNS, strict: bool = True) -> DataFrame:
    """Whether the magnitude-baked merged catalogue has the columns the LRG
    report needs; reads only the schema. Raises naming the missing columns."""
    schema = {f.name: f.dataType.simpleString() for f in merged(spark, data_dir).schema.fields}
    rows = [(c, c in schema, schema.get(c)) for c in required]
    missing = [c for c, ok, _ in rows if not ok]
    if missing and strict:
        raise ValueError(f"the catalogue lacks required columns: {', '.join(missing)}")
    return spark.createDataFrame(rows, "column string, present boolean, data_type string")


def magnitude_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flux band: rows giving a usable magnitude and why the others do not."""
    return band_coverage(merged_without_mags(spark, data_dir))


def magnitude_coverage_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """magnitude_coverage within each catalogue bucket: a bucket written with a
    failed band shows up as a column of NaN, null or non-positive fluxes."""
    cov = band_coverage(merged_without_mags(spark, data_dir), ["bucket"])
    return cov.withColumn("bucket", F.col("bucket").cast("int"))


def band_coverage(m: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per (keys, flux band) from a single aggregation: n_rows and the
    split into positive finite, non-positive, NaN, +inf and null fluxes. With
    keys the aggregation is partial per task, so one hot key costs nothing
    more than a cold one."""
    keys = list(keys or [])
    bands = [f for f in FLUX_COLUMNS if f in m.columns]
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    inf = float("inf")
    for j, b in enumerate(bands):
        f = F.col(b)
        aggs += [
            F.count_if((f > F.lit(0.0)) & (f < F.lit(inf))).alias(f"pos{j}"),
            F.count_if(f <= F.lit(0.0)).alias(f"nonpos{j}"),
            F.count_if(F.isnan(f)).alias(f"nan{j}"),
            F.count_if(f == F.lit(inf)).alias(f"inf{j}"),
            F.count_if(f.isNull()).alias(f"null{j}"),
        ]
    counts = m.groupBy(*keys).agg(*aggs) if keys else m.agg(*aggs)
    return counts.select(
        *keys,
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(b).alias("band"),
                        F.col("n_rows").cast("long").alias("n_rows"),
                        F.col(f"pos{j}").cast("long").alias("n_positive"),
                        F.col(f"nonpos{j}").cast("long").alias("n_nonpositive"),
                        F.col(f"nan{j}").cast("long").alias("n_nan"),
                        F.col(f"inf{j}").cast("long").alias("n_infinite"),
                        F.col(f"null{j}").cast("long").alias("n_null"),
                    )
                    for j, b in enumerate(bands)
                ]
            )
        )
    )


def merged_without_mags(spark: SparkSession, data_dir: str) -> DataFrame:
    return merged_catalog(spark, data_dir, magnitudes=False)


def merge_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the photometry join matched: matched, unmatched, multiplied, orphans."""
    return match_report(read_table(spark, data_dir, CATALOG), read_table(spark, data_dir, PHOTOMETRY))


def lrg_fraction(spark: SparkSession, data_dir: str, z_max: float = BASE_Z_MAX) -> DataFrame:
    """Base rows (z < z_max), LRGs among them and their fraction."""
    base = merged(spark, data_dir).where(Z() < F.lit(z_max))
    return base.agg(
        F.count(F.lit(1)).alias("n_base"), F.count_if(lrg_mask()).alias("n_lrg")
    ).select("n_base", "n_lrg", _fraction("n_lrg", "n_base").alias("fraction"))


def lrg_fraction_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, LRGs and LRG fraction per catalogue bucket."""
    return (
        merged(spark, data_dir)
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(lrg_mask()).alias("n_lrg"))
        .select("bucket", "n_rows", "n_lrg", _fraction("n_lrg", "n_rows").alias("fraction"))
    )


def lrg_fraction_by_redshift_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, LRGs and LRG fraction in each of 12 redshift classes on [0, 1.3]."""
    rows = merged(spark, data_dir).select(
        bin_index(Z(), 0.0, REPORT_Z_MAX, N_CLASSES).alias("class"),
        F.lit(1).cast("long").alias("n"),
        F.when(lrg_mask(), 1).otherwise(0).cast("long").alias("l"),
    ).where(F.col("class").isNotNull())
    zeros = spark.range(N_CLASSES).select(
        F.col("id").cast("int").alias("class"), F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("l")
    )
    return (
        rows.unionByName(zeros)
        .groupBy("class")
        .agg(F.sum("n").alias("n_rows"), F.sum("l").alias("n_lrg"))
        .select("class", "n_rows", "n_lrg", _fraction("n_lrg", "n_rows").alias("fraction"))
    )


def lrg_cut_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: rows, then rows passing cut b, b and c, b, c and d."""
    cuts = lrg_cuts()
    reg = region("dec_gal")

    def cut(x: str):
        north, south = cuts[f"cut_1{x}"], cuts[f"cut_2{x}"]
        return F.coalesce(F.when(reg == "north", north).otherwise(south), F.lit(False))

    b, c, d = cut("b"), cut("c"), cut("d")
    counts = ["n_region", "n_b", "n_bc", "n_bcd"]
    flags = zip(counts, (F.lit(True), b, b & c, b & c & d))
    rows = merged(spark, data_dir).where(F.col("dec_gal").isNotNull())
    rows = rows.select(reg.alias("region"), *(f.cast("int").cast("long").alias(n) for n, f in flags))
    # A region without galaxies still has its row.
    both = F.explode(F.array(F.lit("north"), F.lit("south"))).alias("region")
    zeros = spark.range(1).select(both, *(F.lit(0).cast("long").alias(n) for n in counts))
    return (
        rows.unionByName(zeros)
        .groupBy("region")
        .agg(*(F.sum(n).alias(n) for n in counts))
        .select("region", "n_region", "n_b", "n_bc", "n_bcd", _fraction("n_bcd", "n_region").alias("fraction"))
    )


def _survival_all_lrg(base: DataFrame, lrg_flag, modes):
    samples = {"all": (F.lit(True), F.lit(True)), "lrg": (lrg_flag, F.lit(True))}
    return survival(base, Z(), W1(), samples, Z_LIMITS, MAG_LIMITS, modes)


def survival_z(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraction of the base (z < 3) below each redshift limit, all and LRG."""
    base = merged(spark, data_dir).where(Z() < F.lit(BASE_Z_MAX))
    return _survival_all_lrg(base, lrg_mask(), ("z",)).drop("mag_max")


def survival_mag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraction of the base (z < 3) below each W1 limit 14..30, all and LRG."""
    base = merged(spark, data_dir).where(Z() < F.lit(BASE_Z_MAX))
    return _survival_all_lrg(base, lrg_mask(), ("mag",)).drop("z_max")


def survival_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraction of the base below both a redshift and a W1 limit (6 x 17), all and LRG."""
    base = merged(spark, data_dir).where(Z() < F.lit(BASE_Z_MAX))
    return _survival_all_lrg(base, lrg_mask(), ("grid",))


def survival_grid_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival grid of LRGs per region; the base is the region's rows with z < 3."""
    base = merged(spark, data_dir).where((Z() < F.lit(BASE_Z_MAX)) & F.col("dec_gal").isNotNull())
    reg = region("dec_gal")
    lrg = lrg_mask()
    samples = {r: (lrg & (reg == r), reg == r) for r in ("north", "south")}
    return survival(base, Z(), W1(), samples, Z_LIMITS, MAG_LIMITS, ("grid",)).withColumnRenamed("sample", "region")


def survival_report_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival by redshift limit, by W1 limit and both, for all galaxies and
    LRGs, within each catalogue bucket; the base of a bucket is its rows with
    z < 3. A bucket whose photometry differs (a failed band, a shifted
    calibration) shows up as fractions out of line with the other buckets."""
    base = merged(spark, data_dir).where(Z() < F.lit(BASE_Z_MAX))
    res = survival_by_group(base, "bucket", {"all": F.lit(True), "lrg": lrg_mask()}, Z(), W1())
    return res.select(F.col("group").cast("int").alias("bucket"), "sample", "z_max", "mag_max", "n", "n_base", "fraction")


def survival_report(
    spark: SparkSession, data_dir: str, n_rows: int = 1_000_000, out: str | None = None
) -> DataFrame:
    """Survival by redshift limit, by W1 limit and both, for all and LRG, over
    the base of the n_rows rows of smallest random key; the table is written
    as Parquet and returned as read back."""
    base = survival_base(spark, data_dir, n_rows)
    res = _survival_all_lrg(base, F.col("lrg"), ("z", "mag", "grid"))
    out = out or fresh_path(spark, "survival_report")
    write_parquet(res.coalesce(1), out)
    return spark.read.parquet(out)


def summary_stats(spark: SparkSession, data_dir: str, approx: bool = False) -> DataFrame:
    """Summary statistics of five columns over LRGs with z < 1.3 (exact
    quartiles). The exact quartile search passes over the selection several
    times, so it reads a staged copy; the sketch path is one pass over the plan."""
    if approx:
        return summary(lrg_report_rows(spark, data_dir), SUMMARY_COLUMNS, approx=True)
    return summary(staged_report_rows(spark, data_dir, SUMMARY_COLUMNS), SUMMARY_COLUMNS)


def approx_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """As summary_stats with sketch-based quartiles for very large selections."""
    return summary_stats(spark, data_dir, approx=True)


def colour_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range and missing count of the panel colours over LRGs with z < 1.3."""
    cols = {name: colour(a, b) for name, (a, b) in COLOURS.items()}
    return colour_ranges(lrg_report_rows(spark, data_dir), cols)


def panel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 200 x 200 histogram of each colour-colour panel over every LRG with
    z < 1.3: the density behind the sampled panels, in one pass. n_total counts
    all plottable rows of the panel, those outside the bins too."""
    magnitude, colour_range_axis = Axis(14.0, 30.0, 200), Axis(-2.0, 6.0, 200)
    axes = {name: (colour_range_axis, colour_range_axis) for name in panels()}
    axes["colour_panel_rw1_w1"] = (magnitude, colour_range_axis)
    points = [
        F.struct(
            F.lit(name).alias("panel"),
            axes[name][0].index(x).alias("bx"),
            axes[name][1].index(y).alias("by"),
            F.when(is_finite(x, y, Z()), 1).otherwise(0).cast("long").alias("w"),
        )
        for name, (x, y) in ((n, [F.col(c) if isinstance(c, str) else c for c in xy]) for n, xy in panels().items())
    ]
    rows = lrg_report_rows(spark, data_dir).select(F.explode(F.array(*points)).alias("p")).select("p.*").where("w = 1")
    grid = spark.range(200 * 200).select(
        F.explode(F.array(*map(F.lit, axes))).alias("panel"),
        (F.col("id") / 200).cast("int").alias("bx"),
        (F.col("id") % 200).cast("int").alias("by"),
        F.lit(0).cast("long").alias("w"),
    )
    counts = rows.unionByName(grid).groupBy("panel", "bx", "by").agg(F.sum("w").alias("count"))
    # At most one row per bin and panel reaches this window.
    counts = counts.withColumn("n_total", F.sum("count").over(Window.partitionBy("panel"))).where("bx is not null and by is not null")
    first = F.col("panel") == "colour_panel_rw1_w1"
    x_edges = [F.when(first, m).otherwise(c) for m, c in zip(magnitude.edges(F.col("bx")), colour_range_axis.edges(F.col("bx")))]
    y_edges = colour_range_axis.edges(F.col("by"))
    names = ("x_lo", "x_hi", "y_lo", "y_hi")
    return counts.select("panel", "bx", "by", *(e.alias(n) for e, n in zip([*x_edges, *y_edges], names)), "count", "n_total")


def _panel(spark: SparkSession, data_dir: str, name: str, ordered: bool = True) -> DataFrame:
    x, y = panels()[name]
    build = panel if ordered else panel_points
    return build(panel_sample(spark, data_dir), x, y, Z())


def colour_panel_rw1_w1(spark: SparkSession, data_dir: str) -> DataFrame:
    """W1 against r - W1, with redshift, for the 50,000-LRG sample."""
    return _panel(spark, data_dir, "colour_panel_rw1_w1")


def colour_panel_gr_rw1(spark: SparkSession, data_dir: str) -> DataFrame:
    """r - W1 against g - r, with redshift, for the 50,000-LRG sample."""
    return _panel(spark, data_dir, "colour_panel_gr_rw1")


def colour_panel_zw1_rz(spark: SparkSession, data_dir: str) -> DataFrame:
    """r - z against z - W1, with redshift, for the 50,000-LRG sample."""
    return _panel(spark, data_dir, "colour_panel_zw1_rz")


def panel_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plottable points per panel and the sample size, from one pass over the sample."""
    sample = panel_sample(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("n_sample")]
    names = list(PANEL_AXES)
    for j, name in enumerate(names):
        x, y = panels()[name]
        aggs.append(F.count_if(is_finite(x, y, Z())).alias(f"v{j}"))
    return sample.agg(*aggs).select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(n).alias("panel"), F.col(f"v{j}").cast("long").alias("n_valid"), F.col("n_sample").cast("long").alias("n_sample"))
                    for j, n in enumerate(names)
                ]
            )
        )
    )


def percentile_range(spark: SparkSession, data_dir: str, approx: bool = False) -> DataFrame:
    """1st and 99th percentile of each panel axis (exact, linear interpolation)."""
    sample = panel_sample(spark, data_dir)
    if not approx:
        sample = materialize(sample)  # bounded by the sample size; read by every pass
    axes = {name: (x, y, Z()) for name, (x, y) in panels().items()}
    return percentile_ranges(sample, axes, approx=approx)


def approx_percentile_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """As percentile_range from a one-pass quantile sketch."""
    return percentile_range(spark, data_dir, approx=True)
