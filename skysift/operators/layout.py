"""Layout of the catalogue in equal-width ranges of the stored random key.

Part i holds rows with i/N <= random_index < (i+1)/N (the last part also
random_index = 1); rows with a null, NaN or out-of-range key belong to no
part and are dropped. Writing range-partitions on (random_index, galaxy_id,
halo_id) and sorts inside each task, so every file holds one contiguous,
sorted slice of the key: a sample `random_index < f` then reads only the
parts (directories) and row groups below f. The range key ends with the row
identity and then the row's position in the input, so one key value shared
by many rows, even a group of copies of one row, still spreads over tasks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysift.functions.binning import part_index

KEY = "random_index"
ORDER = ("random_index", "galaxy_id", "halo_id")


def with_part(df: DataFrame, n_parts: int, key: str = KEY) -> DataFrame:
    """Rows whose key lies in [0, 1], with their int `part` column appended."""
    return df.withColumn("part", part_index(key, n_parts)).where(F.col("part").isNotNull())


def laid_out(df: DataFrame, n_parts: int, n_tasks: int | None = None) -> DataFrame:
    """`with_part`, range-partitioned and sorted on the key, ready to write
    partitioned by part. `n_tasks` sets the number of output slices (default:
    spark.sql.shuffle.partitions, coalesced by adaptive execution)."""
    # The input position breaks ties between copies, so the range bounds can
    # split a group of copies across tasks; it is dropped before writing.
    parted = with_part(df, n_parts).withColumn("_pos", F.monotonically_increasing_id())
    order = [c for c in ORDER if c in df.columns]
    if n_tasks:
        ranged = parted.repartitionByRange(n_tasks, *order, "_pos")
    else:
        ranged = parted.repartitionByRange(*order, "_pos")
    # The partitioned writer needs rows ordered by `part` first; leading with
    # it (part is monotone in the key) keeps Spark from re-sorting on part
    # alone, which would lose the key order inside files.
    return ranged.sortWithinPartitions("part", *order).drop("_pos")


def part_counts(df: DataFrame, n_parts: int, key: str = KEY) -> DataFrame:
    """Rows per part (0 for empty parts) with the key range each part covers
    and the smallest and largest key it holds."""
    spark = df.sparkSession
    p = part_index(key, n_parts)
    rows = df.select(p.alias("part"), F.col(key).cast("double").alias("k")).where(F.col("part").isNotNull())
    agg = rows.groupBy("part").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("k").alias("min_key"), F.max("k").alias("max_key")
    )
    parts = spark.range(n_parts).select(F.col("id").cast("int").alias("part"))
    n = float(n_parts)
    return parts.join(agg, "part", "left").select(
        "part",
        (F.col("part").cast("double") / F.lit(n)).alias("lo"),
        ((F.col("part") + 1).cast("double") / F.lit(n)).alias("hi"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        "min_key",
        "max_key",
    )


def in_parts(parts: Iterable[int], n_parts: int, key: str = KEY) -> Column:
    """Whether the key lies in the range of one of the parts, both ends
    included: plain comparisons, which the scan can use to skip row groups."""
    runs: list[list[int]] = []
    for p in sorted(parts):
        if runs and runs[-1][1] == p - 1:
            runs[-1][1] = p
        else:
            runs.append([p, p])
    inside = F.lit(False)
    for first, last in runs:
        inside = inside | F.col(key).between(first / n_parts, (last + 1) / n_parts)
    return inside


def key_range_filter(fraction: float, n_parts: int, key: str = KEY) -> Column:
    """`key < fraction` plus the part predicate it implies, so a laid-out
    catalogue prunes whole part directories. The part bound is one part wide of
    slack, so it never drops a qualifying row."""
    if fraction <= 0:
        return F.col(key) < F.lit(float(fraction))
    last = min(int(fraction * n_parts) + 1, n_parts - 1)
    return (F.col(key) < F.lit(float(fraction))) & (F.col("part") <= F.lit(last))
