"""Studies of galaxies: equal to their SQL twins, and to brute force on made-up rows."""

import glob
import math
import os
import random
import shutil
import statistics as st

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skysift.operators import sky
from skysift.operators.graph import connected
from skysift.operators.ordered import around_median, ranked_within, values_at
from skysift.plans.common import merged
from tests.conftest import data_root

NAN = float("nan")


def _dirs():
    return [d for d in (f"{data_root()}/sf0.01", f"{data_root()}/odd") if os.path.isdir(d)]


def angle(a, b):
    """Great-circle angle in degrees, from the cross and dot product."""
    u, v = (
        (math.cos(math.radians(d)) * math.cos(math.radians(r)), math.cos(math.radians(d)) * math.sin(math.radians(r)), math.sin(math.radians(d)))
        for r, d in (a, b)
    )
    cross = (u[1] * v[2] - u[2] * v[1], u[2] * v[0] - u[0] * v[2], u[0] * v[1] - u[1] * v[0])
    return math.degrees(math.atan2(math.hypot(*cross), sum(x * y for x, y in zip(u, v))))


@pytest.mark.parametrize("block, degrees", [(2000, 3.0), (4, 3.0), (50, 100.0)])
def test_close_pairs(spark, monkeypatch, block, degrees):
    monkeypatch.setattr(sky, "BLOCK", block)
    rnd = random.Random(8)
    # Around both poles, across 360 degrees, a crowded place, and copies of a position.
    places = [(rnd.uniform(0, 360), rnd.choice((-1, 1)) * rnd.uniform(87, 90)) for _ in range(60)]
    places += [(rnd.uniform(-3, 3) % 360, rnd.uniform(-3, 3)) for _ in range(60)]
    places += [(rnd.gauss(120, 0.5), rnd.gauss(40, 0.5)) for _ in range(60)] + [(0.0, 90.0), (77.0, 90.0), (5.0, -90.0), (10.0, 10.0), (10.0, 10.0), (370.0, 10.0)]
    points = spark.createDataFrame([(i, *p) for i, p in enumerate(places)], "id int, ra double, dec double").repartition(3)
    got = sky.close_pairs(points, "ra", "dec", degrees, keep=("id",)).select("a.id", F.col("b.id").alias("other"), "separation").collect()
    want = {(i, j): angle(places[i], places[j]) for i in range(len(places)) for j in range(i) if angle(places[i], places[j]) <= degrees}
    found = {(max(r[0], r[1]), min(r[0], r[1])): r[2] for r in got}
    assert len(got) == len(found) and found.keys() == want.keys()
    assert all(found[k] == pytest.approx(want[k], abs=1e-9) for k in want)


def groups_of(nodes, links):
    """The least member of each node's group, by merging sets."""
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {n: top(n) for n in nodes}


def test_connected(spark):
    rnd = random.Random(4)
    chain = list(range(100, 160))
    rnd.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(200, i) for i in range(201, 260)] + [(7, 7), (3, 5), (5, 3), (5, 3)]
    links += [(rnd.randrange(300, 400), rnd.randrange(300, 400)) for _ in range(50)]
    want = groups_of({n for link in links for n in link}, links)
    frame = spark.createDataFrame(links, "a long, b long")
    assert {r.node: r.root for r in connected(frame).collect()} == {n: r for n, r in want.items() if n != r}
    assert connected(frame.where("false")).count() == 0


def test_values_and_ranks(spark):
    rnd = random.Random(2)
    values = [rnd.choice([0.5, 1.5, rnd.uniform(-9, 9)]) for _ in range(500)]
    df = spark.createDataFrame([(i % 3, v) for i, v in enumerate(values)] + [(0, NAN), (0, None)], "g int, v double")
    assert values_at(df, "v", [0, 7, 250, 499]) == [sorted(values)[i] for i in (0, 7, 250, 499)]
    ranked = ranked_within(df.dropna().where("not isnan(v)"), ["g"], ["v"]).collect()
    for g in range(3):
        rows = sorted((r["rank"], r["v"]) for r in ranked if r["g"] == g)
        assert [r[0] for r in rows] == list(range(1, len(rows) + 1)) and [r[1] for r in rows] == sorted(r[1] for r in rows)


def test_rows_around_the_median(spark):
    rnd = random.Random(3)
    groups = {"wide": [rnd.gauss(0, 9) for _ in range(401)], "even": [rnd.uniform(-1, 1) for _ in range(400)], "one": [-2.5], "two": [-7.0, 1e300]}
    groups |= {"tied": [0.25] * 90 + [8.0] * 30, "split": [-4.0] * 50 + [0.5] * 50, "zero": [0.0, -0.0, 0.0, 5.0], None: [1.0, 2.0, 3.0]}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v double").repartition(5)
    got = around_median(df, ["g"], "v").collect()
    for g, values in groups.items():
        near, n = sorted(r["v"] for r in got if r["g"] == g), len(values)
        if g is None:  # as in `ranked_within`, a null key is in no group
            assert not near
            continue
        below = {(r["below"], r["n"]) for r in got if r["g"] == g}
        assert below == {(sum(v < near[0] for v in values), n)}
        assert st.median(values) == (near[(n - 1) // 2 - min(below)[0]] + near[n // 2 - min(below)[0]]) / 2
    assert sum(r["g"] in ("wide", "even") for r in got) < 200
