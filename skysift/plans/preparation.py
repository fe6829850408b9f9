"""Catalogue preparation: merge the WISE photometry, bake AB magnitudes and
lay rows out by random-key ranges, each written as zstd Parquet with row
groups of at most 100,000 rows to a new path.

The three steps can run as one job (`prepare_catalog`): one shuffle for the
join, one for the layout, and the magnitudes in between as plain column
expressions.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skysift.functions.binning import part_index
from skysift.functions.photometry import ab_magnitude, missing_magnitudes, with_magnitudes
from skysift.operators.layout import KEY, in_parts, key_range_filter, laid_out, part_counts
from skysift.sinks import storage
from skysift.sinks.buckets import BucketResult, bucket_versions, current_buckets, publish_buckets, read_buckets
from skysift.sinks.parquet import PublishResult, new_version_name, publish, read_current, write_parquet
from skysift.sinks.storage import fresh_path
from skysift.sources.catalog import CATALOG, files_record, merged_catalog, read_table

log = logging.getLogger(__name__)

N_PARTS = 100


def merged_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return merged_catalog(spark, data_dir, magnitudes=False)


def merge_extra_photometry(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Left-join the WISE photometry onto every catalogue row and write the
    merged catalogue partitioned by bucket; returns it as read back."""
    out = out or fresh_path(spark, "merged")
    write_parquet(merged_frame(spark, data_dir), out, partition_by=["bucket"])
    return _read_back(spark, out, merged_frame(spark, data_dir).columns)


def merge_with_wise_mags(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The merge with the W1 and W2 AB magnitudes added in the same job."""
    out = out or fresh_path(spark, "merged_wise_mags")
    m = merged_frame(spark, data_dir).withColumns(
        {"wise_w1_mag": ab_magnitude("wise_w1"), "wise_w2_mag": ab_magnitude("wise_w2")}
    )
    write_parquet(m, out, partition_by=["bucket"])
    return _read_back(spark, out, m.columns)


def _read_back(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*[F.col(c).cast("int").alias(c) if c == "bucket" else F.col(c) for c in columns])


def bake(df: DataFrame, root: str) -> PublishResult | None:
    """Publish `df` with the magnitude of every registered flux it lacks as a
    new version under `root`. Returns None (nothing written) when no magnitude
    is missing."""
    if not missing_magnitudes(df.columns):
        return None
    return publish(with_magnitudes(df), root)


def bake_magnitudes(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Bake all 15 magnitudes into the merged catalogue as a new published
    version; baking the result again publishes nothing."""
    root = root or fresh_path(spark, "baked")
    m = merged_frame(spark, data_dir)
    bake(m, root)
    current = read_current(spark, root)
    again = bake(current, root)
    if again is not None:
        raise RuntimeError("a baked catalogue should have every magnitude")
    return current


def _write_layout(df: DataFrame, out: str, n_parts: int, add_columns: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> list[int]:
    """Write the parts of `df` that `out` does not hold yet; returns the parts written.
    Columns that `add_columns` derives from a row are not shuffled with it.

    A part is finished when its marker stands under `out`/_finished, which is
    written after the part's files are complete. A finished layout reads no
    data, a partial one only the key ranges of the missing parts."""
    spark = df.sparkSession
    markers = f"{out}/_finished"
    if set(storage.list_dirs(spark, markers)) - {str(n_parts)}:
        raise ValueError(f"{out} holds a layout with another number of parts")
    done = {int(f.rsplit("=", 1)[1]) for f in storage.list_files(spark, f"{markers}/{n_parts}")}
    missing = sorted(set(range(n_parts)) - done)
    if not missing:
        return []
    rows = laid_out(df.where(in_parts(missing, n_parts)) if done else df, n_parts)
    (
        add_columns(rows.where(F.col("part").isin(missing)))
        .write.option("compression", "zstd")
        .option("parquet.block.row.count.limit", "100000")
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("part")
        .parquet(out)
    )
    for part in missing:
        storage.touch(spark, f"{markers}/{n_parts}/part={part}")
    return missing


def partition_by_random_index(
    spark: SparkSession, data_dir: str, n_parts: int = N_PARTS, out: str | None = None
) -> DataFrame:
    """Lay the catalogue out in `n_parts` random-key ranges (one directory per
    part, sorted inside files); a rerun skips parts already written."""
    out = out or fresh_path(spark, "layout")
    cat = read_table(spark, data_dir, CATALOG)
    _write_layout(cat, out, n_parts)
    return _read_back(spark, out, cat.columns + ["part"])


def layout_sample(
    spark: SparkSession, data_dir: str, frac: float = 0.01, n_parts: int = N_PARTS, out: str | None = None
) -> DataFrame:
    """Lay the catalogue out by random-key ranges, then read the sample
    0 <= random_index < frac back from the layout. The key predicate comes
    with the part bound it implies, so the scan lists only the part
    directories at or below that bound and skips row groups above frac
    inside them: a 1% sample of a 1000-part layout opens about 1% of files."""
    out = out or fresh_path(spark, "layout")
    cat = read_table(spark, data_dir, CATALOG)
    _write_layout(cat, out, n_parts)
    laid = _read_back(spark, out, cat.columns + ["part"])
    return laid.where(key_range_filter(frac, n_parts))


def partition_counts(spark: SparkSession, data_dir: str, n_parts: int = N_PARTS) -> DataFrame:
    """Rows per random-key part with the key range each part covers."""
    return part_counts(read_table(spark, data_dir, CATALOG), n_parts)


def partition_sorted(spark: SparkSession, data_dir: str, n_parts: int = N_PARTS, out: str | None = None) -> DataFrame:
    """Write the layout, then check every written file: rows, key range, and
    whether its rows are stored in ascending random_index order."""
    laid = partition_by_random_index(spark, data_dir, n_parts, out)
    return sorted_files_report(laid)


def sorted_files_report(laid: DataFrame) -> DataFrame:
    """Per written file of a layout: part, rows, min/max key, rows out of order
    and `sorted`. A row is out of order when its key is smaller than the previous
    row's key in the file; each file's keys are compared in one task, so its
    size is bounded by what one task of the layout wrote."""
    files = laid.select(
        F.input_file_name().alias("file"),
        "part",
        F.col("random_index").alias("k"),
        F.monotonically_increasing_id().alias("pos"),
    )
    w = Window.partitionBy("file").orderBy("pos")
    steps = files.withColumn("prev", F.lag("k").over(w))
    return steps.groupBy("file", "part").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("k").alias("min_key"),
        F.max("k").alias("max_key"),
        F.count_if(F.col("k") < F.col("prev")).alias("n_out_of_order"),
    ).select(
        "part", "file", "n_rows", "min_key", "max_key", "n_out_of_order",
        (F.col("n_out_of_order") == 0).alias("sorted"),
    )


def prepare_catalog(spark: SparkSession, data_dir: str, n_parts: int = N_PARTS, out: str | None = None) -> DataFrame:
    """Merge, bake all 15 magnitudes and lay out by random-key ranges, as one
    job written to a new path; a rerun after a stop writes only missing parts.

    Rows without a key in [0, 1] belong to no part. They are kept beside the
    parts, for `finished_catalog`. The merged rows stay on the executors' disks
    until both are written, so the tables are read and joined once; a rerun that
    has only some parts to write reads just their key ranges instead."""
    out = out or fresh_path(spark, "prepared")
    made_from, now = _made_from(spark, out), files_record(spark, data_dir)
    if made_from not in (None, now):
        raise ValueError(f"{out} holds a catalogue prepared from other files")
    storage.touch(spark, f"{out}/_made_from/{now}")
    rows = merged_frame(spark, data_dir)
    if first := not storage.exists(spark, f"{out}/_finished"):
        rows.persist(StorageLevel.DISK_ONLY)
    try:
        _write_layout(rows, out, n_parts, with_magnitudes)
        if not storage.list_files(spark, f"{out}/_finished_unkeyed"):
            name = new_version_name()
            write_parquet(with_magnitudes(rows.where(part_index(KEY, n_parts).isNull())), f"{out}/_unkeyed/{name}")
            storage.touch(spark, f"{out}/_finished_unkeyed/{name}")
    finally:
        if first:
            rows.unpersist()
    return _read_back(spark, out, with_magnitudes(rows).columns + ["part"])


def _made_from(spark: SparkSession, path: str) -> str | None:
    """The record of the files that a catalogue was prepared from."""
    records = storage.list_files(spark, f"{path}/_made_from")
    return records[0].rsplit("/", 1)[1] if records else None


def is_current(spark: SparkSession, path: str, data_dir: str) -> bool:
    """Whether a prepared catalogue was made from the raw tables as they are now."""
    return _made_from(spark, path) == files_record(spark, data_dir)


def finished_catalog(spark: SparkSession, path: str) -> DataFrame | None:
    """All merged rows of the prepared catalogue at `path`, with or without a
    usable key; None unless every part of it is finished."""
    unkeyed = storage.list_files(spark, f"{path}/_finished_unkeyed")
    layouts = storage.list_dirs(spark, f"{path}/_finished")
    if not unkeyed or len(layouts) != 1:
        return None
    done = {f.rsplit("/", 1)[1] for f in storage.list_files(spark, f"{path}/_finished/{layouts[0]}")}
    if not done >= {f"part={i}" for i in range(int(layouts[0]))}:
        return None
    return spark.read.parquet(path).drop("part").unionByName(spark.read.parquet(f"{path}/_unkeyed/{unkeyed[0].rsplit('/', 1)[1]}"))


def write_roundtrip(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the catalogue as zstd Parquet (row groups <= 100,000 rows) to a new
    path and read it back."""
    out = out or fresh_path(spark, "roundtrip")
    cat = read_table(spark, data_dir, CATALOG)
    write_parquet(cat, out)
    return spark.read.parquet(out)


def _buckets(df: DataFrame) -> list[int]:
    """The bucket numbers of a catalogue, one for each of its source files."""
    return sorted(r[0] for r in df.select("bucket").distinct().collect())


def safe_replace(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Replace each bucket's dataset by its merged and baked version.

    A bucket that is not published yet starts from its raw catalogue rows. One that
    fails keeps its old version and leaves no partial output, and the others are
    replaced all the same. Reports one row per bucket."""
    root = root or fresh_path(spark, "replace")
    raw = read_table(spark, data_dir, CATALOG)
    buckets = _buckets(raw)
    publish_buckets(raw, root, [b for b in buckets if b not in current_buckets(spark, root)])
    results = publish_buckets(merged_catalog(spark, data_dir), root, buckets)
    rows = [(r.bucket, r.version is not None, r.version, len(bucket_versions(spark, root, r.bucket)), r.error) for r in results]
    report = spark.createDataFrame(rows, "bucket int, published boolean, version string, n_versions int, error string")
    counts = read_buckets(spark, root).groupBy("bucket").agg(F.count("*").alias("n_rows"))
    return report.join(counts, "bucket", "left").select("bucket", "published", "version", "n_versions", "n_rows", "error")


def upgrade_buckets(spark: SparkSession, root: str) -> list[BucketResult]:
    """Publish the next version of every bucket that lacks magnitudes, made from its
    current one. Buckets that have them all are left as they are."""
    versions: dict[str, dict[int, str]] = {}
    for bucket, version in current_buckets(spark, root).items():
        versions.setdefault(version, {})[bucket] = version
    results = []
    for held in versions.values():
        now = read_buckets(spark, root, held)
        if missing_magnitudes(now.columns):
            results += publish_buckets(with_magnitudes(now), root, sorted(held))
    return results


def catalog_upgrade(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish the merged catalogue with its WISE magnitudes by bucket, then upgrade
    it from that version; reports the values of each magnitude in each bucket."""
    root = root or fresh_path(spark, "upgrade")
    wise = ("wise_w1", "wise_w2")
    first = with_magnitudes(merged_frame(spark, data_dir), wise)
    publish_buckets(first, root, _buckets(read_table(spark, data_dir, CATALOG)))
    for r in upgrade_buckets(spark, root):
        if r.error:
            log.warning("bucket %s keeps its old version: %s", r.bucket, r.error)
    now = read_buckets(spark, root)
    values = [
        F.struct(F.lit(m).alias("mag_col"), F.lit(m not in first.columns).alias("added"), F.count("*").alias("n_rows"), F.count(m).alias("n_values"))
        for m in now.columns
        if m.endswith("_mag")
    ]
    return now.groupBy("bucket").agg(F.array(*values).alias("values")).select("bucket", F.inline("values"))
