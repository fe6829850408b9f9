"""Catalogue tables as DataFrames.

A table is a Parquet file or directory `<data_dir>/<name>.parquet`; reading
it is lazy, so filters and column selections made later reach the Parquet
scan (PushedFilters, pruned ReadSchema).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skysift.functions.photometry import with_magnitudes
from skysift.sinks.storage import list_tree

CATALOG = "galaxy_catalog"
PHOTOMETRY = "wise_photometry"
PREPARED = "prepared_catalog"
HIST_ARCHIVE = "hist_archive"
HIST_INDEX = "hist_index"
SWEEP_GRID = "sweep_grid"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def merged_catalog(spark: SparkSession, data_dir: str, magnitudes: bool = True) -> DataFrame:
    """Catalogue left-joined with the WISE photometry, with AB magnitudes.

    Magnitudes the query does not use are pruned away by Catalyst, and filters
    on catalogue columns are pushed below the join to the scan."""
    from skysift.operators.merge import merge_extra

    merged = merge_extra(read_table(spark, data_dir, CATALOG), read_table(spark, data_dir, PHOTOMETRY))
    return with_magnitudes(merged) if magnitudes else merged


def preview_columns(df: DataFrame) -> DataFrame:
    """One row per column in table order: position, name, Spark type and null
    count (NaN is not null), from a single aggregation over the table."""
    fields = df.schema.fields
    counts = df.agg(
        *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"n{i}") for i, f in enumerate(fields)]
    )
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(i + 1).cast("int").alias("position"),
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.col(f"n{i}").cast("long").alias("null_count"),
                )
                for i, f in enumerate(fields)
            ]
        )
    )
    return counts.select(rows)


def bucket_range(df: DataFrame, lo: int, hi: int) -> DataFrame:
    """Rows of buckets lo..hi; the predicate reaches the scan, so other buckets'
    row groups (or partition directories) are not read."""
    return df.where(F.col("bucket").between(F.lit(lo), F.lit(hi)))


def files_record(spark: SparkSession, data_dir: str) -> str:
    """A digest of the raw tables' files: names, sizes and times of change. Another
    digest means that the tables have changed."""
    files = []
    for name in (CATALOG, PHOTOMETRY):
        files += [f"{name}/{line}" for line in list_tree(spark, table_path(data_dir, name))]
    return hashlib.md5("\n".join(sorted(files)).encode()).hexdigest()
