"""Pairs of points on the sphere by their separation.

Points become unit vectors in cubes whose side is the longest chord that counts.
The two ends of a shorter chord lie in the same cube or in neighbouring ones, at
the poles and across 360 degrees as anywhere else. Crowded cubes are cut into
blocks, and blocks are compared two at a time, so no task meets more than
`BLOCK` points a side at once.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysift.sinks.parquet import stage
from skysift.sinks.storage import fresh_path

BLOCK = 2000
#: A cube and one of each two opposite neighbours: every two cubes meet once.
_STEPS = [s for s in product((-1, 0, 1), repeat=3) if s >= (0, 0, 0)]
_CUBE = ("cx", "cy", "cz")


def on_sky(ra: str | Column, dec: str | Column) -> Column:
    """Whether a position is finite, with a declination in [-90, 90]."""
    ra, dec = (F.col(c) if isinstance(c, str) else c for c in (ra, dec))
    return (ra > float("-inf")) & (ra < float("inf")) & dec.between(-90.0, 90.0)


def close_pairs(points: DataFrame, ra: str, dec: str, degrees: float, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every two points within `degrees`, once: columns a and b, structs of
    `keep` and `_id`, and their separation in degrees.

    Positions must be `on_sky`. Points at the same place are a pair as well."""
    side = 2 * math.sin(math.radians(min(degrees, 180.0)) / 2) * (1 + 1e-9)
    lon, lat = F.radians(ra), F.radians(dec)
    placed = points.select(
        *keep, (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")
    ).withColumns({c: F.floor(F.col(v) / side) for c, v in zip(_CUBE, "xyz")})
    placed = stage(placed.withColumn("_id", F.monotonically_increasing_id()), fresh_path(points.sparkSession, "pairs"))

    cubes = placed.groupBy(*_CUBE).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    step = F.explode(F.array(*(F.struct(*(F.lit(d).alias(c) for c, d in zip(_CUBE, s))) for s in _STEPS))).alias("s")
    reached = cubes.select(*_CUBE, "blocks", step).select(
        *(F.col(c).alias(f"a_{c}") for c in _CUBE),
        F.col("blocks").alias("a_blocks"),
        *((F.col(c) + F.col(f"s.{c}")).alias(c) for c in _CUBE),
        F.forall(F.array("s.cx", "s.cy", "s.cz"), lambda d: d == 0).alias("own"),
    )
    met = (
        reached.join(cubes, list(_CUBE))
        .withColumn("a_block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("a_blocks") - 1)))
        .withColumn("b_block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .where("not own or a_block <= b_block")
        .select(*(f"a_{c}" for c in _CUBE), *(F.col(c).alias(f"b_{c}") for c in _CUBE), "a_block", "b_block")
    )
    block = F.pmod(F.xxhash64("_id"), F.col("blocks"))
    dealt = placed.join(cubes, list(_CUBE)).select(*_CUBE, block.alias("block"), F.struct(*keep, "_id").alias("point"), "x", "y", "z")

    def end(name: str) -> DataFrame:
        place = [f"{name}_{c}" for c in _CUBE]
        return met.join(dealt.toDF(*place, f"{name}_block", name, *(f"{name}_{v}" for v in "xyz")), [*place, f"{name}_block"])

    chord = F.sqrt(sum((F.col(f"a_{v}") - F.col(f"b_{v}")) ** 2 for v in "xyz"))
    pairs = end("a").join(end("b"), met.columns).where(
        # Within one block both orders meet; across blocks only one does.
        (F.col("a._id") < F.col("b._id")) | ~F.forall(F.array(*(F.col(f"a_{c}") == F.col(f"b_{c}") for c in (*_CUBE, "block"))), lambda same: same)
    )
    pairs = pairs.select("a", "b", F.degrees(2 * F.asin(F.least(chord / 2, F.lit(1.0)))).alias("separation"))
    return pairs.where(F.col("separation") <= degrees)
