"""Mix the documents of several sources to target shares, by pivotal rounding.

A source that is to make up 1.4 times its size needs each of its documents 1.4
times: once for certain, and once more with 0.4 of its words. Pivotal rounding
turns such fractions into whole copies. It pairs two documents and moves words
at random from one fraction to the other, by odds that keep both expectations,
until one of them is empty or full. The sum stays as it is, so a source ends
within one document of its target.

The pairs form a tree. Documents are dealt into groups by a hash; a group
leaves at most one fraction a source. The groups' fractions are then grouped
and paired in turn, until one is left for each source. The result depends on
the rows alone, not on how many tasks or files hold them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysift.operators.ordered import numbered
from skysift.sinks.parquet import stage
from skysift.sinks.storage import fresh_path

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
#: No source is taken more often than this.
MOST = 3
#: Documents in a group of the first level, and groups joined at each level above.
GROUP, FAN_IN = 50_000, 64


def targets(sources: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = MOST) -> DataFrame:
    """Adds `target` to sources (source, source_size): their shares of all sizes.

    Sources in code-point order, null last, weigh `weights` by turns. A share ends
    at `most` times the source's size; what is beyond goes to the others by
    weight, until none is above.
    """
    turn = ((F.col("_rank") - 1) % len(weights) + 1).cast("int")
    weighed = numbered(sources, ["source"], "_rank").select(
        "source", "source_size", F.element_at(F.array(*map(F.lit, weights)), turn).alias("_weight")
    )
    weighed = stage(weighed, fresh_path(sources.sparkSession, "mixing", "sources"))
    words = weighed.agg(F.sum("source_size")).first()[0] or 0
    limit, share, above = most * F.col("source_size"), 0.0, F.lit(False)
    while True:
        full, weight = weighed.agg(F.sum(F.when(above, limit)), F.sum(F.when(~above, F.col("_weight")))).first()
        before, share = share, (words - (full or 0)) / weight if weight else share
        above = F.col("_weight") * F.lit(share) >= limit
        if share == before:
            break
    target = F.when(above, limit.cast("double")).otherwise(F.col("_weight") * F.lit(share))
    return weighed.select("source", "source_size", target.alias("target"))


def settle(a: list, b: list, chance: float) -> tuple[list, list]:
    """Moves words between the fractions of two documents until one is whole.

    a and b are [..., size, copies, part]; returns the one that became whole, then
    the other. Each document's expected words stay as they were.
    """
    up = min(a[-1], b[-3] - b[-1])  # from a to b
    down = min(b[-1], a[-3] - a[-1])  # from b to a
    if chance * (up + down) < down:
        if up == a[-1]:
            b[-1] += up
            return [*a[:-1], 0.0], b
        a[-1] -= up
        return [*b[:-2], b[-2] + 1, 0.0], a
    if down == b[-1]:
        a[-1] += down
        return [*b[:-1], 0.0], a
    b[-1] -= down
    return [*a[:-2], a[-2] + 1, 0.0], b


def _chance(level: int) -> Column:
    """A number in [0, 1) for a document at a level of the tree."""
    return F.shiftrightunsigned(F.xxhash64("id", F.lit(level)), 11) / F.lit(2.0**53)


def _round(rows: DataFrame, level: int) -> DataFrame:
    """Settles the fractions of each group and source; the last one stays open."""
    columns = [c for c in rows.columns if c != "group"]
    rows = rows.select(_chance(level).alias("chance"), "group", *columns)
    at = columns.index("source")
    rows = rows.repartition("group", "source").sortWithinPartitions("group", "source", "chance", "id", "size")

    def run(batches):
        last, pending = None, None
        for batch in batches:
            out = []
            for chance, group, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if pending is not None and last == (group, row[at]):
                    whole, pending = settle(pending, row, chance)
                    out.append([group, *whole])
                    continue
                if pending is not None:
                    out.append([last[0], *pending])
                last, pending = (group, row[at]), row
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), batch.schema.types[1:])], names=batch.schema.names[1:])
        if pending is not None:
            types = batch.schema.types[1:]
            yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip([last[0], *pending], types)], names=batch.schema.names[1:])

    return stage(rows.mapInArrow(run, rows.drop("chance").schema), fresh_path(rows.sparkSession, "mixing", "level"))


def mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    weights: Sequence[int] = WEIGHTS,
    most: int = MOST,
) -> DataFrame:
    """How often each document is taken, so that sources meet their targets.

    Returns id, size (words of the text; a null text has none), source_size,
    target (of the source, see `targets`), taken (copies times size) and copies.
    A source's taken words miss its target by half of one document at most. Rows
    with equal ids are documents of their own. Documents without words are never
    taken more often than the others of their source.
    """
    size = F.coalesce(F.regexp_count(F.col(f"`{text_col}`"), F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{source_col}`").alias("source"), size.alias("size"))
    sized = stage(sized, fresh_path(docs.sparkSession, "mixing", "sizes"))
    shares = targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most).withColumnRenamed("source", "_source")
    times = F.coalesce(F.try_divide("target", F.col("source_size").cast("double")), F.lit(0.0))
    groups = -(-sized.count() // GROUP) or 1
    rows = (
        sized.join(shares, F.col("source").eqNullSafe(F.col("_source")))
        .select("id", "source", "source_size", "target", "size", F.floor(times).alias("copies"), ((times - F.floor(times)) * F.col("size")).alias("part"))
    )
    settled = [rows.where("part = 0")]
    still = rows.where("part > 0").withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)))
    level = 0
    while True:
        still = _round(still, level)
        settled.append(still.where("part = 0").drop("group"))
        still = still.where("part > 0")
        if groups == 1:
            break
        groups, level = -(-groups // FAN_IN), level + 1
        still = still.withColumn("group", F.floor(F.col("group") / FAN_IN))
    nearer = F.col("copies") + (2 * F.col("part") >= F.col("size")).cast("long")
    settled.append(still.drop("group").withColumn("copies", nearer))
    result = reduce(DataFrame.unionByName, settled)
    return result.select(F.col("id").alias(id_col), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
