"""Paths and file-system helpers shared by the writers.

Working data goes under the folder the cluster names in
`spark.checkpoint.dir` (shared storage every executor can reach). Only when
that setting is unset and Spark runs in local mode does the library pick a
fresh local folder and set it, so that single-machine runs work too.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared working folder of this session (spark.checkpoint.dir)."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder (HDFS, object store) for working data"
            )
        root = tempfile.mkdtemp(prefix="skysift-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def materialize(df):
    """Write a bounded intermediate result (a sample, a histogram) to the
    session's checkpoint folder and return a frame reading it back, so that
    several passes over it do not recompute the catalogue join. The files sit
    on shared storage and survive the loss of an executor."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the working folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return "/".join([work_root(spark), "skysift", *parts, f"{stamp}-{uuid.uuid4().hex[:12]}"])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, with the folders above it."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def delete_tree(spark: SparkSession, path: str) -> None:
    """Remove a folder this library created in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of `path` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the files directly inside `path`."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().toString() for st in fs.listStatus(p) if st.isFile())


def list_tree(spark: SparkSession, path: str) -> list[str]:
    """Name, size and time of change of every file at or below `path`."""
    fs, p = _fs(spark, path)
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath().getName()} {f.getLen()} {f.getModificationTime()}")
    return found


def qualified(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString()
