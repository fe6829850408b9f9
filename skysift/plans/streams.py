"""Streaming jobs over the tables of a data folder.

Give `out` and `checkpoint` folders to keep: a later call with the same ones
resumes where the last stopped and reads only files that are new. Without
them, every call starts anew under the session's working folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skysift.operators.merge import JOIN_KEYS, merge_extra
from skysift.plans.preparation import N_PARTS
from skysift.sinks.parquet import write_parquet
from skysift.sinks.storage import fresh_path, is_folder
from skysift.sources.catalog import CATALOG, PHOTOMETRY, read_table, table_path
from skysift.streaming.arrivals import follow_lrgs, ingest_catalog, store_photometry
from skysift.streaming.catalog_streams import incremental_bake as bake_stream
from skysift.streaming.catalog_streams import running_bucket_counts, running_lrg_hist


def _places(spark: SparkSession, data_dir: str, table: str, name: str, out: str | None, checkpoint: str | None) -> dict:
    """Source, file pattern, output and checkpoint of a stream over a table: the
    files in its folder or, when it is a single file, that file and those beside it."""
    if (out is None) != (checkpoint is None):
        raise ValueError("give both out and checkpoint, or neither")
    if out is None:
        base = fresh_path(spark, "streams", name)
        out, checkpoint = f"{base}/out", f"{base}/checkpoint"
    path = table_path(data_dir, table)
    source, pattern = (path, "*.parquet") if is_folder(spark, path) else (data_dir, f"{table}*.parquet")
    return {"source": source, "pattern": pattern, "out": out, "checkpoint": checkpoint}


def _run(job, spark: SparkSession, data_dir: str, out: str | None, checkpoint: str | None) -> DataFrame:
    """Run a stream over the catalogue, joined with the photometry."""
    places = _places(spark, data_dir, CATALOG, job.__name__, out, checkpoint)
    return job(spark, photometry=read_table(spark, data_dir, PHOTOMETRY), **places)


def incremental_bake(
    spark: SparkSession, data_dir: str, out: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Restartable merge and magnitude bake of the catalogue files."""
    return _run(bake_stream, spark, data_dir, out, checkpoint)


def streaming_lrg_hist(
    spark: SparkSession, data_dir: str, out: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Running LRG redshift histogram over the catalogue files."""
    return _run(running_lrg_hist, spark, data_dir, out, checkpoint)


def streaming_bucket_counts(
    spark: SparkSession, data_dir: str, out: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Running per-bucket row and LRG counts over the catalogue files."""
    return _run(running_bucket_counts, spark, data_dir, out, checkpoint)


def catalog_ingest(
    spark: SparkSession, data_dir: str, out: str | None = None, checkpoint: str | None = None, n_parts: int = N_PARTS
) -> DataFrame:
    """Take in catalogue files: each galaxy once, laid out by random key."""
    return ingest_catalog(spark, n_parts=n_parts, **_places(spark, data_dir, CATALOG, "ingest", out, checkpoint))


def photometry_store(spark: SparkSession, data_dir: str, out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Store the photometry by galaxy key, merge the catalogue with it (written to a
    new folder, by bucket), and return the rows and measurements of each key."""
    places = _places(spark, data_dir, PHOTOMETRY, "photometry", out, checkpoint)
    stored = store_photometry(spark, **places)
    merged = merge_extra(read_table(spark, data_dir, CATALOG), stored)
    write_parquet(merged, fresh_path(spark, "merged"), partition_by=["bucket"])
    measurements = stored.groupBy(*stored.columns).agg(F.count("*").alias("n"))
    return measurements.groupBy(*JOIN_KEYS).agg(F.sum("n").alias("n_rows"), F.count("*").alias("n_measurements"))


def live_lrg_list(spark: SparkSession, data_dir: str, out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """The list of LRGs, kept current as WISE measurements arrive."""
    places = _places(spark, data_dir, PHOTOMETRY, "lrgs", out, checkpoint)
    return follow_lrgs(spark, catalog=read_table(spark, data_dir, CATALOG), **places)
