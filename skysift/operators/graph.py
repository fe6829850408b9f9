"""Groups of connected points, from the links between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysift.sinks.parquet import stage
from skysift.sinks.storage import fresh_path


def _links(frame: DataFrame, node: str, root: str) -> DataFrame:
    return frame.select(F.col(node).alias("node"), F.col(root).alias("root")).where("node <> root").distinct()


def connected(links: DataFrame) -> DataFrame:
    """node and root (the least node of its group) for every linked node that is
    not itself a root.

    `links` has columns a and b, numbers. Every step moves links towards the
    least nodes in reach, so a chain takes steps by the logarithm of its length,
    not by the length. Steps are written, so a lost executor repeats one at most.
    """
    spark = links.sparkSession

    def kept(frame: DataFrame) -> tuple[DataFrame, tuple]:
        frame = stage(frame, fresh_path(spark, "groups"))
        mark = F.xxhash64("node", "root")
        return frame, tuple(frame.agg(F.count("*"), F.bit_xor(mark), F.sum(F.shiftright(mark, 32))).first())

    edges, state = kept(_links(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "a", "b"))
    while True:
        # Greater neighbours of a node move to the least one it knows.
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        moved = both.join(least, "node").where("root > node").withColumn("least", F.least("least", "node"))
        large = stage(_links(moved, "root", "least"), fresh_path(spark, "groups"))
        # A node and its lesser neighbours move to the least of them.
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        moved = large.join(least, "node").select(F.col("root").alias("node"), "least").union(least)
        edges, after = kept(_links(moved, "node", "least"))
        if after == state:
            return edges
        state = after
