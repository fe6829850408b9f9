"""A store of computed histograms, so they can be reloaded without recomputing.

Two Parquet tables under a store root, both partitioned by run_id and name:
`bins` (kind, bx, by, the four edges, count) and `meta` (kind, n_total,
n_in_range, axis labels, saved_at). Saving overwrites only the partition of
that (run_id, name), so saving the same run twice keeps one copy and other
runs are untouched.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from skysift.sinks.parquet import parquet_writer
from skysift.sinks.storage import materialize

BIN_COLUMNS = ("run_id", "name", "kind", "bx", "by", "x_lo", "x_hi", "y_lo", "y_hi", "count")
META_COLUMNS = ("run_id", "name", "kind", "n_total", "n_in_range", "x_label", "y_label", "saved_at")


def _write(df: DataFrame, path: str) -> None:
    (
        parquet_writer(df)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id", "name")
        .parquet(path)
    )


def save_histogram(
    hist: DataFrame,
    root: str,
    run_id: str,
    name: str,
    x_label: str,
    y_label: str | None = None,
    n_total: int | None = None,
    keep: bool = True,
) -> None:
    """Save a dense histogram (columns bin/lo/hi for 1-D, bx/by/x_lo/x_hi/
    y_lo/y_hi for 2-D, plus count) with its metadata. `n_total` defaults to
    the histogram's own n_total column, else to the sum of counts. The bins
    feed two writes; with `keep` they are computed once and kept, which a
    caller whose histogram already comes from a stored bin table can skip."""
    two_d = "bx" in hist.columns
    kind = "hist2d" if two_d else "hist1d"
    if two_d:
        bins = hist.select(
            "bx", "by", "x_lo", "x_hi", "y_lo", "y_hi", F.col("count").cast("long").alias("count"),
            *([F.col("n_total")] if "n_total" in hist.columns else []),
        )
    else:
        bins = hist.select(
            F.col("bin").alias("bx"),
            F.lit(None).cast("int").alias("by"),
            F.col("lo").alias("x_lo"),
            F.col("hi").alias("x_hi"),
            F.lit(None).cast("double").alias("y_lo"),
            F.lit(None).cast("double").alias("y_hi"),
            F.col("count").cast("long").alias("count"),
            *([F.col("n_total")] if "n_total" in hist.columns else []),
        )
    bins = bins.withColumns({"run_id": F.lit(run_id), "name": F.lit(name), "kind": F.lit(kind)})
    if keep:
        bins = materialize(bins)
    root = root.rstrip("/")
    _write(bins.select(*BIN_COLUMNS), f"{root}/bins")
    total_expr = F.lit(n_total) if n_total is not None else (
        F.max("n_total") if "n_total" in hist.columns else F.sum("count")
    )
    meta = bins.agg(total_expr.cast("long").alias("n_total"), F.sum("count").cast("long").alias("n_in_range")).select(
        F.lit(run_id).alias("run_id"),
        F.lit(name).alias("name"),
        F.lit(kind).alias("kind"),
        "n_total",
        F.coalesce("n_in_range", F.lit(0)).cast("long").alias("n_in_range"),
        F.lit(x_label).alias("x_label"),
        F.lit(y_label).cast("string").alias("y_label"),
        F.lit(datetime.now(timezone.utc).replace(tzinfo=None)).cast("timestamp").alias("saved_at"),
    )
    _write(meta.coalesce(1), f"{root}/meta")


def _read(spark: SparkSession, path: str) -> DataFrame:
    """Saved rows, with run ids and names as the text they were saved as (left
    to itself, Spark would read the folder run_id=007 as the number 7)."""
    kinds = {"run_id": StringType(), "name": StringType()}
    found = spark.read.parquet(path).schema
    schema = StructType([StructField(f.name, kinds.get(f.name, f.dataType)) for f in found])
    return spark.read.schema(schema).parquet(path)


def load_saved(spark: SparkSession, root: str, run_id: str | None = None, name: str | None = None) -> DataFrame:
    """Saved bins with their metadata, optionally for one run and/or name
    (partition filters, so other runs are not read)."""
    root = root.rstrip("/")
    bins = _read(spark, f"{root}/bins")
    meta = _read(spark, f"{root}/meta").drop("kind")
    for col, val in (("run_id", run_id), ("name", name)):
        if val is not None:
            bins = bins.where(F.col(col) == val)
            meta = meta.where(F.col(col) == val)
    known = bins.where(F.col("kind").isin("hist1d", "hist2d"))
    return known.join(meta, ["run_id", "name"]).select(
        "run_id", "name", "kind", F.col("bx").cast("int").alias("bx"), F.col("by").cast("int").alias("by"),
        "x_lo", "x_hi", "y_lo", "y_hi", "count", "n_total", "n_in_range", "x_label", "y_label",
    )
