"""Structured Streaming over catalogue files as they arrive.

Files dropped into a source folder are read by Spark's file source, which
records in the checkpoint which files it has taken, so a restarted job
resumes after the last committed micro-batch and never reads a file twice.
Each micro-batch is left-joined with the static WISE photometry (a
stream-static join) and then:

* `incremental_bake` appends the baked rows to a Parquet file sink, whose
  own log makes every committed file appear exactly once to readers;
* `running_lrg_hist` and `running_bucket_counts` keep a streaming
  aggregation whose state lives in the checkpoint, and publish the complete
  current result as a new version at the end of each micro-batch.

`trigger(availableNow=True)` processes whatever has arrived and stops, which
is how a scheduled batch job runs; a long-running job uses a processing-time
trigger instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skysift.functions.photometry import with_magnitudes
from skysift.functions.selection import lrg_mask
from skysift.operators.histogram import Axis, bin_codes, dense1d_from_counts
from skysift.operators.merge import merge_extra
from skysift.sinks.parquet import publish, read_current

REPORT_Z_MAX = 1.3


def catalog_stream(
    spark: SparkSession, source: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Catalogue files in folder `source` whose names match `pattern`, as a
    stream (schema taken from the files present)."""
    schema = spark.read.option("pathGlobFilter", pattern).parquet(source).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def run_available(writer) -> None:
    """Run a stream over all that has arrived, then stop."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"streaming job failed: {q.exception()}")


def incremental_bake(
    spark: SparkSession,
    source: str,
    photometry: DataFrame,
    out: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Merge and bake every catalogue file under `source` not processed yet,
    appending to the Parquet dataset `out`; returns `out` as read back."""
    baked = with_magnitudes(merge_extra(catalog_stream(spark, source, pattern, max_files_per_trigger), photometry))
    writer = (
        baked.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .option("compression", "zstd")
        .option("parquet.block.row.count.limit", "100000")
        .outputMode("append")
    )
    run_available(writer)
    return spark.read.parquet(out).select(*baked.columns)


def _aggregate(stream: DataFrame, keys: Sequence[str], aggs, out: str, checkpoint: str) -> DataFrame:
    """Publish the running totals under `out` after each micro-batch; returns the newest."""

    def write(batch: DataFrame, number: int) -> None:
        publish(batch, out)

    totals = stream.groupBy(*keys).agg(*aggs)
    run_available(totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write))
    return read_current(stream.sparkSession, out)


def running_lrg_hist(
    spark: SparkSession,
    source: str,
    photometry: DataFrame,
    out: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running dense redshift histogram of LRGs with z < 1.3 (200 bins on
    [0, 1.3]) over the catalogue files that have arrived."""
    axis = Axis(0.0, REPORT_Z_MAX, 200)
    m = with_magnitudes(merge_extra(catalog_stream(spark, source, pattern, max_files_per_trigger), photometry))
    rows = m.where(F.col("true_redshift_gal") < F.lit(REPORT_Z_MAX)).where(lrg_mask())
    counts = _aggregate(bin_codes(rows, "true_redshift_gal", axis), ["bin"], [F.count(F.lit(1)).alias("count")], out, checkpoint)
    return dense1d_from_counts(counts, axis)


def running_bucket_counts(
    spark: SparkSession,
    source: str,
    photometry: DataFrame,
    out: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running rows, LRGs and LRG fraction per bucket over the files that have arrived."""
    m = with_magnitudes(merge_extra(catalog_stream(spark, source, pattern, max_files_per_trigger), photometry))
    res = _aggregate(
        m, ["bucket"], [F.count(F.lit(1)).alias("n_rows"), F.count_if(lrg_mask()).alias("n_lrg")], out, checkpoint
    )
    return res.select(
        F.col("bucket").cast("int").alias("bucket"),
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_lrg").cast("long").alias("n_lrg"),
        F.try_divide(F.col("n_lrg").cast("double"), F.nullif(F.col("n_rows"), F.lit(0)).cast("double")).alias("fraction"),
    )
