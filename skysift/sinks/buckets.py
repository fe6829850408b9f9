"""Datasets published bucket by bucket.

All buckets of a new version are written by one job. A bucket's readers move to
it when its marker exists, so buckets change one at a time and each at once. If
the job fails, every bucket is written again on its own: those that fail keep
their old version and leave no files, the others are published.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skysift.sinks import storage
from skysift.sinks.parquet import new_version_name, write_parquet

BUCKET = "bucket"


@dataclass
class BucketResult:
    """What became of a bucket: its new version, or the error that stopped it."""

    bucket: int
    version: str | None
    error: str | None = None


def bucket_versions(spark: SparkSession, root: str, bucket: int) -> list[str]:
    """Versions that a bucket has had, oldest first; the last one is current."""
    return [f.rsplit("/", 1)[1] for f in storage.list_files(spark, f"{root}/_published/{BUCKET}={bucket}")]


def current_buckets(spark: SparkSession, root: str) -> dict[int, str]:
    """The published version of each bucket."""
    names = storage.list_dirs(spark, f"{root}/_published")
    return {b: bucket_versions(spark, root, b)[-1] for b in (int(n.split("=")[1]) for n in names)}


def read_buckets(spark: SparkSession, root: str, buckets: dict[int, str] | None = None) -> DataFrame:
    """All buckets in their published versions, or those given with versions.

    A column that some versions lack is null in their rows."""
    buckets = current_buckets(spark, root) if buckets is None else buckets
    paths = [f"{root}/versions/version={v}/{BUCKET}={b}" for b, v in buckets.items()]
    paths = [p for p in paths if storage.exists(spark, p)]  # a bucket without rows has no folder
    if not paths:
        raise FileNotFoundError(f"no published bucket under {root}")
    reader = spark.read.option("basePath", f"{root}/versions").option("mergeSchema", len(set(buckets.values())) > 1)
    return reader.parquet(*paths).drop("version").withColumn(BUCKET, F.col(BUCKET).cast("int"))


def publish_buckets(df: DataFrame, root: str, buckets: list[int]) -> list[BucketResult]:
    """Publish the rows of `df` in each of `buckets` (none: nothing) as its next version.

    `df` may read what is published now, which stays as it is."""
    spark = df.sparkSession

    def write(rows: DataFrame) -> str:
        version = new_version_name()
        path = f"{root}/versions/version={version}"
        try:
            write_parquet(rows, path, partition_by=[BUCKET])
        except Exception:
            storage.delete_tree(spark, path)  # made by this call
            raise
        return version

    if not buckets:
        return []
    try:
        version = write(df.where(F.col(BUCKET).isin(buckets)))
        results = [BucketResult(b, version) for b in buckets]
    except Exception:
        results = []
        for b in buckets:
            try:
                results.append(BucketResult(b, write(df.where(F.col(BUCKET) == b))))
            except Exception as error:
                results.append(BucketResult(b, None, f"{type(error).__name__}: {error}"))
    for r in results:
        if r.version:
            storage.touch(spark, f"{root}/_published/{BUCKET}={r.bucket}/{r.version}")
    return results
