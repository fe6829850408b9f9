"""Parquet output: zstd, bounded row groups, and versioned publication.

A dataset root holds immutable versions `<root>/versions/<version>/`. A
version is written to a new folder, never over data being read, and counts
as published only once Spark's commit protocol has written its `_SUCCESS`
marker at job commit; readers take the newest published version. If the
write fails, the partial folder of that version is removed and the error is
reported, so a batch of inputs can carry on with the next one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from skysift.sinks import storage

ROW_GROUP_ROWS = 100_000


def parquet_writer(df: DataFrame, compression: str = "zstd", row_group_rows: int = ROW_GROUP_ROWS):
    """A DataFrameWriter for zstd Parquet with at most `row_group_rows` rows per row group."""
    return (
        df.write.option("compression", compression)
        .option("parquet.block.row.count.limit", str(row_group_rows))
        .option("parquet.page.row.count.limit", str(min(row_group_rows, 20_000)))
    )


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
    row_group_rows: int = ROW_GROUP_ROWS,
) -> None:
    w = parquet_writer(df, row_group_rows=row_group_rows).mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to `path` (a new folder under the shared working
    folder) and return a frame reading it. Later passes read the columnar
    copy, with filter pushdown and pruning, instead of recomputing the plan
    behind `df`, and the copy survives the loss of an executor."""
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def new_version_name() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def versions(spark: SparkSession, root: str) -> list[str]:
    """Published versions of a dataset, oldest first."""
    base = f"{root.rstrip('/')}/versions"
    return [v for v in storage.list_dirs(spark, base) if storage.exists(spark, f"{base}/{v}/_SUCCESS")]


def current_version(spark: SparkSession, root: str) -> str | None:
    vs = versions(spark, root)
    return f"{root.rstrip('/')}/versions/{vs[-1]}" if vs else None


def read_current(spark: SparkSession, root: str) -> DataFrame:
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no published version under {root}")
    return spark.read.parquet(path)


@dataclass
class PublishResult:
    root: str
    path: str | None
    ok: bool
    error: str | None = None


def publish(
    df: DataFrame,
    root: str,
    partition_by: Sequence[str] = (),
    row_group_rows: int = ROW_GROUP_ROWS,
    raise_on_error: bool = True,
    prepare_writer: Callable | None = None,
) -> PublishResult:
    """Write `df` as a new version of the dataset at `root` and publish it.

    `df` may read the dataset's current version, which stays as it is. The new
    version's folder is new; on failure it is removed (it was made by this
    call) and the error re-raised, or returned when `raise_on_error` is false."""
    spark = df.sparkSession
    path = f"{root.rstrip('/')}/versions/{new_version_name()}"
    try:
        if prepare_writer is not None:
            prepare_writer(df, path)
        else:
            write_parquet(df, path, partition_by=partition_by, row_group_rows=row_group_rows)
    except Exception as exc:
        storage.delete_tree(spark, path)
        if raise_on_error:
            raise
        return PublishResult(root, None, False, f"{type(exc).__name__}: {exc}")
    return PublishResult(root, path, True)
