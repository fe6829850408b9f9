"""Histogram jobs: redshift and magnitude-redshift histograms, sweeps, and
the store of saved histograms."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skysift.functions.selection import lrg_mask, region
from skysift.operators.histogram import (
    Axis,
    SweepConfig,
    hist1d,
    hist1d_grouped,
    hist2d_grouped,
    hist2d,
    hist2d_sweep,
    load_histograms,
    merge_histograms,
    run_differences,
    unknown_kinds,
)
from skysift.plans.common import (
    MAG_BINS,
    MAG_HI,
    MAG_LO,
    REPORT_Z_MAX,
    W1,
    Z,
    Z_BINS,
    catalog,
    lrg_report_rows,
    merged,
)
from skysift.plans.samples import first_merged_rows
from skysift.sinks.histstore import load_saved, save_histogram
from skysift.sinks.storage import fresh_path
from skysift.sources.catalog import HIST_ARCHIVE, HIST_INDEX, SWEEP_GRID, read_table

log = logging.getLogger(__name__)

# Rows of smallest random key in the uncut reference histogram.
PREFIX_ROWS = 10_000_000
# Redshift classes that colour the panels: 12 equal bins on [0, 1.3].
N_CLASSES = 12


def hist1d_redshift(spark: SparkSession, data_dir: str, closed_last: bool = True) -> DataFrame:
    """Dense 200-bin redshift histogram on [0, 1.3] of LRGs with z < 1.3."""
    rows = lrg_report_rows(spark, data_dir)
    return hist1d(rows, Z(), Axis(0.0, REPORT_Z_MAX, Z_BINS, closed_last))


def hist1d_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """As hist1d_redshift with half-open bins; n_total counts in-range rows only."""
    h = hist1d_redshift(spark, data_dir, closed_last=False)
    return h.withColumn("n_total", F.col("n_in_range"))


def _report_axes(closed_last: bool = True) -> tuple[Axis, Axis]:
    return Axis(0.0, REPORT_Z_MAX, Z_BINS, closed_last), Axis(MAG_LO, MAG_HI, MAG_BINS, closed_last)


def hist2d_mag_z(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 200 x 200 histogram of W1 magnitude against redshift for LRGs with z < 1.3."""
    xa, ya = _report_axes()
    return hist2d(lrg_report_rows(spark, data_dir), Z(), W1(), xa, ya)


def hist2d_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """As hist2d_mag_z with half-open bins on both axes; n_total = sum of counts."""
    xa, ya = _report_axes(closed_last=False)
    h = hist2d(lrg_report_rows(spark, data_dir), Z(), W1(), xa, ya, totals=("n_in_range",))
    return h.withColumnRenamed("n_in_range", "n_total")


def prefix_hist2d(
    spark: SparkSession, data_dir: str, n_rows: int = PREFIX_ROWS, z_max: float = 3.0, mag_max: float = MAG_HI
) -> DataFrame:
    """Uncut W1-redshift histogram over the `n_rows` rows of smallest random key."""
    xa, ya = Axis(0.0, z_max, Z_BINS), Axis(MAG_LO, mag_max, MAG_BINS)
    return hist2d(first_merged_rows(spark, data_dir, n_rows), Z(), W1(), xa, ya, totals=()).select(
        "bx", "by", "x_lo", "x_hi", "y_lo", "y_hi", "count"
    )


def redshift_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per redshift class (12 equal bins on [0, 1.3])."""
    h = hist1d(catalog(spark, data_dir), Z(), Axis(0.0, REPORT_Z_MAX, N_CLASSES))
    return h.select(F.col("bin").alias("class"), "lo", "hi", "count")


def lrg_redshift_by_region(spark: SparkSession, data_dir: str, z_max: float = 3.0) -> DataFrame:
    """Dense redshift histograms (200 bins on [0, 3]) of LRGs, north and south."""
    rows = merged(spark, data_dir).where(lrg_mask())
    h = hist1d_grouped(rows, region("dec_gal"), ["north", "south"], Z(), Axis(0.0, z_max, Z_BINS))
    return h.select(F.col("group").alias("region"), "bin", "lo", "hi", "count")


def hist2d_mag_z_by_region(
    spark: SparkSession, data_dir: str, z_max: float = 3.0, mag_max: float = MAG_HI
) -> DataFrame:
    """Dense W1-redshift histograms (200 x 200 on [0, z_max] x [14, mag_max])
    of LRGs, north and south separately; the 2-D companion of
    lrg_redshift_by_region, to compare the two cut sets along the redshift."""
    rows = merged(spark, data_dir).where(lrg_mask())
    xa, ya = Axis(0.0, z_max, Z_BINS), Axis(MAG_LO, mag_max, MAG_BINS)
    h = hist2d_grouped(rows, region("dec_gal"), ["north", "south"], Z(), W1(), xa, ya)
    return h.select(F.col("group").alias("region"), "bx", "by", "x_lo", "x_hi", "y_lo", "y_hi", "count")


def sweep_configs(spark: SparkSession, data_dir: str) -> list[SweepConfig]:
    """The sweep's configurations (a parameter table of a few rows)."""
    grid = read_table(spark, data_dir, SWEEP_GRID)
    return [
        SweepConfig(
            int(r["config_id"]), float(r["z_max"]), float(r["mag_min"]), float(r["mag_max"]),
            r["mag_col"], int(r["x_bins"]), int(r["y_bins"]), bool(r["lrg_cut"]),
        )
        for r in grid.collect()
    ]


def mag_z_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Magnitude-redshift histograms for every sweep configuration, one catalogue pass."""
    return hist2d_sweep(merged(spark, data_dir), sweep_configs(spark, data_dir), lrg=lrg_mask())


def lrg_mag_redshift(
    spark: SparkSession, data_dir: str, z_max: float = 3.0, mag_max: float = MAG_HI, mag_col: str = "wise_w1_mag"
) -> DataFrame:
    """Dense LRG histogram of `mag_col` against redshift, with n_total."""
    rows = merged(spark, data_dir).where(lrg_mask())
    xa, ya = Axis(0.0, z_max, Z_BINS), Axis(MAG_LO, mag_max, MAG_BINS)
    return hist2d(rows, Z(), F.col(mag_col), xa, ya)


def lrg_mag_redshift_run(
    spark: SparkSession,
    data_dir: str,
    z_max: float = 3.0,
    mag_max: float = MAG_HI,
    mag_col: str = "wise_w1_mag",
    run_id: str = "lrg_mag_redshift",
    store: str | None = None,
    prefix_rows: int = PREFIX_ROWS,
) -> DataFrame:
    """LRG magnitude-redshift histogram for one (z_max, mag_max, mag_col), saved
    under `run_id` together with the uncut histogram of the `prefix_rows`
    rows of smallest random key. Returns the LRG histogram (read back)."""
    store = store or fresh_path(spark, "histograms")
    tag = f"{mag_col}_vs_z_M{mag_max:g}_Z{z_max:g}".replace(".", "p")
    h = lrg_mag_redshift(spark, data_dir, z_max, mag_max, mag_col)
    save_histogram(h, store, run_id, f"h2d_lrg_{tag}", x_label="redshift", y_label=mag_col)
    xa, ya = Axis(0.0, z_max, Z_BINS), Axis(MAG_LO, mag_max, MAG_BINS)
    prefix = hist2d(first_merged_rows(spark, data_dir, prefix_rows), Z(), F.col(mag_col), xa, ya)
    save_histogram(prefix, store, run_id, f"h2d_prefix_{tag}", x_label="redshift", y_label=mag_col)
    saved = load_saved(spark, store, run_id, f"h2d_lrg_{tag}")
    return saved.select("bx", "by", "x_lo", "x_hi", "y_lo", "y_hi", "count")


def hist_save(
    spark: SparkSession,
    data_dir: str,
    run_id: str = "run_hist2d_mag_z",
    name: str = "hist2d_mag_z",
    store: str | None = None,
) -> DataFrame:
    """Save the LRG W1-redshift histogram under a run id and read it back."""
    store = store or fresh_path(spark, "histograms")
    save_histogram(hist2d_mag_z(spark, data_dir), store, run_id, name, x_label="redshift", y_label="wise_w1_mag")
    return load_saved(spark, store, run_id, name)


def hist_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved histograms added up over their shards; unknown kinds are reported and skipped."""
    archive = read_table(spark, data_dir, HIST_ARCHIVE)
    index = read_table(spark, data_dir, HIST_INDEX)
    for r in unknown_kinds(index).collect():
        log.warning("histogram %s/%s has unknown kind %r; not loaded", r["run_id"], r["name"], r["kind"])
    return load_histograms(archive, index)


def hist_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved histograms of the same name added up over all runs and shards."""
    return merge_histograms(read_table(spark, data_dir, HIST_ARCHIVE), read_table(spark, data_dir, HIST_INDEX))


def hist_run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each saved run of a histogram against the first run saved under its
    name, bin by bin, to check that reruns reproduce a saved result."""
    return run_differences(read_table(spark, data_dir, HIST_ARCHIVE), read_table(spark, data_dir, HIST_INDEX))
