"""Dense 1-D and 2-D histograms on fixed bins, equal or not.

One aggregation does the work: every row is mapped to a bin code (its bin,
-1 when finite but out of range, null when not finite) and counted with
Spark's partial (map-side) + final hash aggregation, so at most one row per
bin and task crosses the shuffle. The zero-filled grid of bins is generated
with `spark.range` and added into the same aggregation, so empty bins come
out with count 0 without a join. Totals (`n_total`, `n_in_range`) are window
sums over the bin-sized result, never a second scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skysift.functions.binning import bin_between, bin_edges, bin_index, edge_value
from skysift.functions.selection import is_finite


@dataclass(frozen=True)
class Axis:
    """n equal bins on [lo, hi]; `closed_last` puts x = hi in the last bin."""

    lo: float
    hi: float
    n: int = 200
    closed_last: bool = True

    def __post_init__(self) -> None:
        bin_edges(self.lo, self.hi, self.n)

    def index(self, x: Column) -> Column:
        return bin_index(x, self.lo, self.hi, self.n, self.closed_last)

    def edges(self, i: Column) -> tuple[Column, Column]:
        return edge_value(i, self.lo, self.hi, self.n), edge_value(i + F.lit(1), self.lo, self.hi, self.n)


@dataclass(frozen=True)
class UnevenAxis:
    """Bins between explicit increasing edges, for use wherever an Axis is."""

    bounds: tuple[float, ...]
    closed_last: bool = True

    @property
    def n(self) -> int:
        return len(self.bounds) - 1

    def index(self, x: Column) -> Column:
        return bin_between(x, self.bounds, self.closed_last)

    def edges(self, i: Column) -> tuple[Column, Column]:
        bounds = F.array(*[F.lit(float(b)) for b in self.bounds])
        # Rows without a bin carry -1 or null until they are dropped.
        return F.get(bounds, i), F.get(bounds, i + F.lit(1))


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _whole() -> Window:
    # A window over the whole bin table: a few hundred or thousand rows.
    return Window.partitionBy()


def bin_codes(df: DataFrame, x: str | Column, axis: Axis) -> DataFrame:
    """One column `bin` per row: its bin, -1 when finite but out of range, null
    when not finite."""
    xv = _c(x)
    b = axis.index(xv)
    return df.select(F.when(b.isNotNull(), b).when(is_finite(xv), F.lit(-1)).alias("bin"))


def dense1d_from_counts(counts: DataFrame, axis: Axis) -> DataFrame:
    """Dense histogram from codes with counts (bin, count), aggregated or not
    (one row per input row with count 1): one row per bin 0..n-1 with edges,
    count (0 when absent), n_total (all finite rows) and n_in_range (sum of
    counts). The zero grid joins the same aggregation, so there is one
    shuffle of at most n + 2 rows per task."""
    spark = counts.sparkSession
    grid = spark.range(-1, axis.n).select(F.col("id").cast("int").alias("bin"), F.lit(0).cast("long").alias("count"))
    full = counts.select("bin", F.col("count").cast("long").alias("count")).unionByName(grid)
    full = full.groupBy("bin").agg(F.sum("count").alias("count"))
    lo, hi = axis.edges(F.col("bin"))
    return (
        full.withColumn("n_total", F.sum(F.when(F.col("bin").isNotNull(), F.col("count"))).over(_whole()))
        .withColumn("n_in_range", F.sum(F.when(F.col("bin") >= 0, F.col("count"))).over(_whole()))
        .where(F.col("bin") >= 0)
        .select(
            "bin",
            lo.alias("lo"),
            hi.alias("hi"),
            F.col("count").cast("long").alias("count"),
            F.coalesce("n_total", F.lit(0)).cast("long").alias("n_total"),
            F.coalesce("n_in_range", F.lit(0)).cast("long").alias("n_in_range"),
        )
    )


def hist1d(df: DataFrame, x: str | Column, axis: Axis) -> DataFrame:
    """Dense histogram: one row per bin 0..n-1 with lo, hi, count,
    n_total = rows with finite x (in range or not) and n_in_range = sum of counts."""
    return dense1d_from_counts(bin_codes(df, x, axis).withColumn("count", F.lit(1).cast("long")), axis)


def hist1d_grouped(df: DataFrame, group: str | Column, groups: Sequence[str], x: str | Column, axis: Axis) -> DataFrame:
    """Dense 1-D histograms of x, one per value of `group` in `groups`:
    (group, bin, lo, hi, count). Rows whose group is not listed are ignored."""
    spark = df.sparkSession
    b = axis.index(_c(x))
    rows = df.select(_c(group).alias("group"), b.alias("bin"), F.lit(1).cast("long").alias("w")).where(
        F.col("bin").isNotNull() & F.col("group").isin(list(groups))
    )
    grid = spark.range(axis.n).select(
        F.explode(F.array(*[F.lit(g) for g in groups])).alias("group"),
        F.col("id").cast("int").alias("bin"),
        F.lit(0).cast("long").alias("w"),
    )
    counts = rows.unionByName(grid).groupBy("group", "bin").agg(F.sum("w").alias("count"))
    lo, hi = axis.edges(F.col("bin"))
    return counts.select("group", "bin", lo.alias("lo"), hi.alias("hi"), "count")


def hist2d_grouped(
    df: DataFrame,
    group: str | Column,
    groups: Sequence[str],
    x: str | Column,
    y: str | Column,
    xa: Axis,
    ya: Axis,
) -> DataFrame:
    """Dense 2-D histograms of (x, y), one per value of `group` in `groups`:
    (group, bx, by, x_lo, x_hi, y_lo, y_hi, count). A row counts when both
    values lie in range; rows whose group is not listed are ignored. One
    aggregation: at most len(groups) * n_x * n_y rows per task cross the
    shuffle, whatever the size of `df`."""
    spark = df.sparkSession
    bx, by = xa.index(_c(x)), ya.index(_c(y))
    rows = df.select(
        _c(group).alias("group"), bx.alias("bx"), by.alias("by"), F.lit(1).cast("long").alias("w")
    ).where(F.col("bx").isNotNull() & F.col("by").isNotNull() & F.col("group").isin(list(groups)))
    grid = _grid2d(spark, xa, ya).select(F.explode(F.array(*[F.lit(g) for g in groups])).alias("group"), "bx", "by", "w")
    counts = rows.unionByName(grid).groupBy("group", "bx", "by").agg(F.sum("w").alias("count"))
    x_lo, x_hi = xa.edges(F.col("bx"))
    y_lo, y_hi = ya.edges(F.col("by"))
    return counts.select(
        "group",
        "bx",
        "by",
        x_lo.alias("x_lo"),
        x_hi.alias("x_hi"),
        y_lo.alias("y_lo"),
        y_hi.alias("y_hi"),
        F.col("count").cast("long").alias("count"),
    )


def _grid2d(spark: SparkSession, xa: Axis, ya: Axis) -> DataFrame:
    ny = ya.n
    return spark.range(xa.n * ny).select(
        (F.col("id") / F.lit(ny)).cast("int").alias("bx"),
        (F.col("id") % F.lit(ny)).cast("int").alias("by"),
        F.lit(0).cast("long").alias("w"),
    )


def hist2d_counts(df: DataFrame, x: str | Column, y: str | Column, xa: Axis, ya: Axis) -> DataFrame:
    """Aggregated codes (bx, by, count) over rows finite in both x and y:
    bins for in-range rows, (-1, -1) for finite out-of-range rows, plus the
    zero-filled grid. At most n_x * n_y + 1 rows."""
    spark = df.sparkSession
    xv, yv = _c(x), _c(y)
    bx, by = xa.index(xv), ya.index(yv)
    inside = bx.isNotNull() & by.isNotNull()
    rows = df.where(is_finite(xv, yv)).select(
        F.when(inside, bx).otherwise(F.lit(-1)).alias("bx"),
        F.when(inside, by).otherwise(F.lit(-1)).alias("by"),
        F.lit(1).cast("long").alias("w"),
    )
    return rows.unionByName(_grid2d(spark, xa, ya)).groupBy("bx", "by").agg(F.sum("w").alias("count"))


def hist2d(
    df: DataFrame,
    x: str | Column,
    y: str | Column,
    xa: Axis,
    ya: Axis,
    totals: Sequence[str] = ("n_total",),
) -> DataFrame:
    """Dense 2-D histogram: one row per (bx, by) with the four edges and count.

    `totals` picks extra columns: n_total (rows finite in both x and y,
    in range or not) and n_in_range (sum of counts)."""
    counts = hist2d_counts(df, x, y, xa, ya)
    return dense2d_from_counts(counts, xa, ya, totals)


def dense2d_from_counts(counts: DataFrame, xa: Axis, ya: Axis, totals: Sequence[str] = ("n_total",)) -> DataFrame:
    out = counts
    extra = []
    if "n_total" in totals:
        out = out.withColumn("n_total", F.sum("count").over(_whole()))
        extra.append(F.col("n_total").cast("long").alias("n_total"))
    if "n_in_range" in totals:
        out = out.withColumn("n_in_range", F.sum(F.when(F.col("bx") >= 0, F.col("count"))).over(_whole()))
        extra.append(F.coalesce(F.col("n_in_range"), F.lit(0)).cast("long").alias("n_in_range"))
    x_lo, x_hi = xa.edges(F.col("bx"))
    y_lo, y_hi = ya.edges(F.col("by"))
    return out.where(F.col("bx") >= 0).select(
        "bx",
        "by",
        x_lo.alias("x_lo"),
        x_hi.alias("x_hi"),
        y_lo.alias("y_lo"),
        y_hi.alias("y_hi"),
        F.col("count").cast("long").alias("count"),
        *extra,
    )


@dataclass(frozen=True)
class SweepConfig:
    """One magnitude-redshift histogram of a sweep."""

    config_id: int
    z_max: float
    mag_min: float
    mag_max: float
    mag_col: str
    x_bins: int
    y_bins: int
    lrg_cut: bool

    def params(self) -> tuple:
        return (self.z_max, self.mag_min, self.mag_max, self.mag_col, self.x_bins, self.y_bins, self.lrg_cut)


def hist2d_sweep(
    df: DataFrame,
    configs: Sequence[SweepConfig],
    z: str | Column = "true_redshift_gal",
    lrg: Column | None = None,
) -> DataFrame:
    """Dense magnitude-redshift histograms for many configurations in one scan.

    Bin indices are computed once per distinct axis (configurations share
    redshift ranges and magnitude columns), then each row yields one
    (parameter set, bx, by) entry per distinct parameter set it falls into; the
    entries are exploded and counted with partial aggregation, so the
    catalogue is read once for the whole sweep. Configurations with equal
    parameters share one histogram. Output: (config_id, bx, by, x_lo, x_hi,
    y_lo, y_hi, count), zero-filled."""
    spark = df.sparkSession
    if not configs:
        raise ValueError("the sweep has no configuration")
    params = sorted({c.params() for c in configs}, key=repr)
    pid = {p: i for i, p in enumerate(params)}
    x_axes = sorted({(p[0], p[4]) for p in params})
    y_axes = sorted({(p[3], p[1], p[2], p[5]) for p in params})
    for mag_col, *_ in y_axes:
        if mag_col not in df.columns:
            raise ValueError(f"sweep magnitude column {mag_col!r} is not in the catalogue")
    if lrg is None and any(p[6] for p in params):
        raise ValueError("a configuration asks for the LRG cut but no LRG flag was given")
    zc = _c(z)
    binned = df.select(
        *[Axis(0.0, z_max, nx).index(zc).alias(f"x{i}") for i, (z_max, nx) in enumerate(x_axes)],
        *[Axis(lo, hi, ny).index(F.col(col)).alias(f"y{i}") for i, (col, lo, hi, ny) in enumerate(y_axes)],
        (lrg if lrg is not None else F.lit(False)).alias("lrg"),
    )
    entries = []
    for i, p in enumerate(params):
        z_max, mag_min, mag_max, mag_col, nx, ny, cut = p
        bx = F.col(f"x{x_axes.index((z_max, nx))}")
        by = F.col(f"y{y_axes.index((mag_col, mag_min, mag_max, ny))}")
        ok = bx.isNotNull() & by.isNotNull()
        if cut:
            ok = ok & F.col("lrg")
        entries.append(F.when(ok, F.struct(F.lit(i).alias("p"), bx.alias("bx"), by.alias("by"))))
    # explode + filter stays in generated code (a lambda filter on the array would not).
    hits = (
        binned.select(F.explode(F.array(*entries)).alias("e"))
        .where(F.col("e").isNotNull())
        .select(F.col("e.p").alias("p"), F.col("e.bx").alias("bx"), F.col("e.by").alias("by"), F.lit(1).cast("long").alias("w"))
    )
    # One generated grid for all parameter sets: ids [start_i, start_i + nx*ny) belong to set i.
    starts, total = [], 0
    for p in params:
        starts.append(total)
        total += p[4] * p[5]
    ny_of = F.element_at(F.array(*[F.lit(p[5]) for p in params]), F.col("p") + 1)
    start_of = F.element_at(F.array(*[F.lit(st) for st in starts]), F.col("p") + 1)
    grid = (
        spark.range(total)
        .withColumn("p", _case_desc(starts))
        .select(
            "p",
            ((F.col("id") - start_of) / ny_of).cast("int").alias("bx"),
            ((F.col("id") - start_of) % ny_of).cast("int").alias("by"),
            F.lit(0).cast("long").alias("w"),
        )
    )
    counts = hits.unionByName(grid).groupBy("p", "bx", "by").agg(F.sum("w").alias("count"))
    # Parameter set -> configurations and edges, as a small literal table.
    cfg_rows = [
        (c.config_id, pid[c.params()], 0.0, float(c.z_max), c.x_bins, float(c.mag_min), float(c.mag_max), c.y_bins)
        for c in configs
    ]
    cfg = spark.createDataFrame(
        cfg_rows, "config_id int, p int, x0 double, x1 double, nx int, y0 double, y1 double, ny int"
    )
    j = counts.join(cfg, "p")

    def edge(i, n, lo, hi):
        # e_i = lo + i * ((hi - lo) / n), the last edge exactly hi (as bin_index).
        return F.when(i == n, hi).otherwise(lo + i.cast("double") * ((hi - lo) / n.cast("double")))

    return j.select(
        F.col("config_id").cast("int").alias("config_id"),
        "bx",
        "by",
        edge(F.col("bx"), F.col("nx"), F.col("x0"), F.col("x1")).alias("x_lo"),
        edge(F.col("bx") + 1, F.col("nx"), F.col("x0"), F.col("x1")).alias("x_hi"),
        edge(F.col("by"), F.col("ny"), F.col("y0"), F.col("y1")).alias("y_lo"),
        edge(F.col("by") + 1, F.col("ny"), F.col("y0"), F.col("y1")).alias("y_hi"),
        F.col("count").cast("long").alias("count"),
    )


def _case_desc(starts: Sequence[int]) -> Column:
    """Index of the last start <= id, for increasing starts."""
    expr = None
    for i in reversed(range(len(starts))):
        cond = F.col("id") >= F.lit(starts[i])
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


KNOWN_KINDS: tuple[str, ...] = ("hist1d", "hist2d")


def stored_shards(archive: DataFrame, index: DataFrame, kinds: Sequence[str] = KNOWN_KINDS) -> DataFrame:
    """Stored histogram bins of known kinds, each stored row once (a shard
    saved twice repeats its rows exactly), with the kind from the index."""
    idx = index.select("run_id", "name", "shard", "kind").dropDuplicates(["run_id", "name", "shard"])
    bins = archive.select("run_id", "name", "shard", "bx", "by", "x_lo", "x_hi", "y_lo", "y_hi", "count").distinct()
    return bins.join(idx.where(F.col("kind").isin(list(kinds))), ["run_id", "name", "shard"])


def unknown_kinds(index: DataFrame, kinds: Sequence[str] = KNOWN_KINDS) -> DataFrame:
    """Histograms (run_id, name, kind) whose kind no reader knows."""
    return (
        index.where(~F.col("kind").isin(list(kinds)) | F.col("kind").isNull())
        .select("run_id", "name", "kind")
        .distinct()
    )


def load_histograms(archive: DataFrame, index: DataFrame) -> DataFrame:
    """Each stored histogram of a known kind, its shards added up per bin."""
    s = stored_shards(archive, index)
    return s.groupBy("run_id", "name", "kind", "bx", "by").agg(
        F.min("x_lo").alias("x_lo"),
        F.max("x_hi").alias("x_hi"),
        F.min("y_lo").alias("y_lo"),
        F.max("y_hi").alias("y_hi"),
        F.sum("count").cast("long").alias("count"),
    ).select("run_id", "name", "kind", "bx", "by", "x_lo", "x_hi", "y_lo", "y_hi", "count")


def run_differences(archive: DataFrame, index: DataFrame, kinds: Sequence[str] = KNOWN_KINDS) -> DataFrame:
    """Bin-by-bin difference between each saved run of a histogram and the
    first run saved under the same name (earliest saved_at, then run_id),
    each run's shards added up first; a bin one run did not store counts 0.

    Output: (name, run_id, base_run_id, bx, by, count, base_count, diff) for
    every later run and every bin either run stored; names saved once give
    no rows. The tables are histogram-sized, so every join here is too."""
    idx = index.where(F.col("kind").isin(list(kinds))).dropDuplicates(["run_id", "name", "shard"])
    runs = idx.groupBy("name", "run_id").agg(F.min("saved_at").alias("first_saved"))
    first = Window.partitionBy("name").orderBy("first_saved", "run_id")
    base = runs.withColumn("k", F.row_number().over(first)).where(F.col("k") == 1).select(
        "name", F.col("run_id").alias("base_run_id")
    )
    pairs = runs.join(base, "name").where(F.col("run_id") != F.col("base_run_id")).select("name", "run_id", "base_run_id")
    h = load_histograms(archive, index).select("name", "run_id", "bx", "by", "count")
    cur = pairs.join(h, ["name", "run_id"]).alias("c")
    ref = pairs.join(
        h.select("name", F.col("run_id").alias("base_run_id"), "bx", "by", F.col("count").alias("base_count")),
        ["name", "base_run_id"],
    ).alias("r")

    def both(col: str) -> Column:
        return F.coalesce(F.col(f"c.{col}"), F.col(f"r.{col}"))

    on = (
        (F.col("c.name") == F.col("r.name"))
        & (F.col("c.run_id") == F.col("r.run_id"))
        & (F.col("c.bx") == F.col("r.bx"))
        & F.col("c.by").eqNullSafe(F.col("r.by"))
    )
    n = F.coalesce(F.col("c.count"), F.lit(0)).cast("long")
    nb = F.coalesce(F.col("r.base_count"), F.lit(0)).cast("long")
    return cur.join(ref, on, "full_outer").select(
        *[both(c).alias(c) for c in ("name", "run_id", "base_run_id", "bx", "by")],
        n.alias("count"),
        nb.alias("base_count"),
        (n - nb).alias("diff"),
    )


def merge_histograms(archive: DataFrame, index: DataFrame) -> DataFrame:
    """Histograms of the same name added up over all runs and shards.

    Addition is associative and commutative, so merging partial results in any
    grouping or order gives the same counts."""
    s = stored_shards(archive, index)
    return s.groupBy("name", "bx", "by").agg(
        F.min("x_lo").alias("x_lo"),
        F.max("x_hi").alias("x_hi"),
        F.min("y_lo").alias("y_lo"),
        F.max("y_hi").alias("y_hi"),
        F.sum("count").cast("long").alias("count"),
        F.count_distinct("run_id").alias("n_runs"),
    )


def hist1d_and_2d(df: DataFrame, x: str | Column, y: str | Column, xa: Axis, ya: Axis) -> tuple[DataFrame, DataFrame]:
    """The 1-D histogram of x and the 2-D histogram of (x, y) from a single
    aggregation over `df`.

    Rows are grouped by (x code, y code), each code being the bin, -1 for a
    finite value out of range, or null for a value that is not finite; the
    result has at most (n_x + 2) x (n_y + 2) rows, is kept in the checkpoint
    folder, and both dense histograms are derived from it."""
    from skysift.sinks.storage import materialize

    spark = df.sparkSession
    xv, yv = _c(x), _c(y)

    def code(v: Column, axis: Axis) -> Column:
        b = axis.index(v)
        return F.when(b.isNotNull(), b).when(is_finite(v), F.lit(-1))

    cells = materialize(
        df.groupBy(code(xv, xa).alias("cx"), code(yv, ya).alias("cy")).agg(F.count(F.lit(1)).alias("n"))
    )
    one = cells.where(F.col("cx").isNotNull()).groupBy(F.col("cx").alias("bin")).agg(F.sum("n").alias("count"))
    h1 = dense1d_from_counts(one, xa)
    both = cells.where(F.col("cx").isNotNull() & F.col("cy").isNotNull())
    inside = (F.col("cx") >= 0) & (F.col("cy") >= 0)
    two = both.select(
        F.when(inside, F.col("cx")).otherwise(F.lit(-1)).alias("bx"),
        F.when(inside, F.col("cy")).otherwise(F.lit(-1)).alias("by"),
        F.col("n").alias("w"),
    )
    counts = two.unionByName(_grid2d(spark, xa, ya)).groupBy("bx", "by").agg(F.sum("w").alias("count"))
    return h1, dense2d_from_counts(counts, xa, ya, ("n_total",))
