"""Tables that grow by batches, each of which counts once.

A batch is written to folders of its own. It counts from the moment its marker
exists, which is written last. A batch that was stopped midway leaves folders
without a marker, which no reader looks at; its repetition writes new ones. A
repeated batch that has its marker is left out.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skysift.sinks import storage


def finished_batches(spark: SparkSession, root: str) -> list[str]:
    """Names of the batches that count, oldest first."""
    return [f.rsplit("/", 1)[1] for f in storage.list_files(spark, f"{root}/_finished")]


def folder(root: str, table: str, name: str) -> str:
    """Where a batch keeps its rows of a table."""
    return f"{root}/{table}/arrival={name}"


def add_batch(spark: SparkSession, root: str, number: int, write: Callable[[str], None]) -> bool:
    """Call `write` with the batch's name, then let the batch count.

    `write` puts its tables into `folder`s of that name. Returns False, without
    calling it, if batch `number` counts already."""
    prefix = f"{number:012d}-"
    if any(name.startswith(prefix) for name in finished_batches(spark, root)):
        return False
    name = prefix + uuid.uuid4().hex[:12]
    write(name)
    storage.touch(spark, f"{root}/_finished/{name}")
    return True


def read_batches(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """A table's rows from all batches that count; None before the first."""
    paths = [folder(root, table, name) for name in finished_batches(spark, root)]
    return spark.read.option("basePath", f"{root}/{table}").parquet(*paths).drop("arrival") if paths else None
