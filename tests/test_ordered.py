"""Exact ordered selections and quantiles against brute force, including hot
ties, NaN and null keys, also with few buckets so that searches take many passes."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skysift.operators.ordered import _coarse_code, exact_quantiles, key_bound, numbered, smallest_rows, take_any


def sort_key(r):
    def k(v):
        if v is None:
            return (2, 0.0)
        if isinstance(v, float) and math.isnan(v):
            return (1, 0.0)
        return (0, v)

    return tuple(k(v) for v in r)


def make_rows(n, seed):
    # Made-up keys and ids for this test, not catalogue rows.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        u = rnd.random()
        if u < 0.3:
            key = 0.25  # one hot key value holding a third of the rows
        elif u < 0.35:
            key = None
        elif u < 0.38:
            key = float("nan")
        elif u < 0.40:
            key = -1.0
        else:
            key = round(rnd.random(), 3)
        gid = rnd.randrange(50) if key == 0.25 else i
        rows.append((key, gid, rnd.randrange(3)))
    rows += [rows[5]] * 30  # a group of exact copies
    return rows


@pytest.mark.parametrize("k", [1, 7, 150, 400, 700, 2000])
@pytest.mark.parametrize("buckets", [8, 4096])
def test_smallest_rows_matches_sorting(spark, k, buckets):
    rows = make_rows(1000, seed=k)
    df = spark.createDataFrame(rows, "key double, gid long, hid long")
    got = sorted((tuple(r) for r in smallest_rows(df, k, ["key", "gid", "hid"], buckets=buckets).collect()), key=sort_key)
    want = sorted(rows, key=sort_key)[:k]
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert sort_key(a) == sort_key(b)


def test_smallest_rows_tells_large_ids_and_tiny_numbers_apart(spark):
    ids = [2**62 + i for i in range(50)] + [-(2**63), 2**63 - 1]
    df = spark.createDataFrame([(i,) for i in ids], "gid long")
    assert sorted(r.gid for r in smallest_rows(df, 20, ["gid"], buckets=4).collect()) == sorted(ids)[:20]
    tiny = [i * 5e-324 for i in range(40)] + [-1e308, 1e308]
    df = spark.createDataFrame([(v,) for v in tiny], "key double")
    assert sorted(r.key for r in smallest_rows(df, 20, ["key"], buckets=4).collect()) == sorted(tiny)[:20]


def test_key_bound_keeps_ties(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (0.2,), (0.2,), (0.9,), (None,)], "key double")
    assert [df.where(key_bound(df, k, "key")).count() for k in (1, 2, 4, 5)] == [1, 4, 4, 5]
    assert key_bound(df, 6, "key") is None


def test_smallest_rows_zero_and_all(spark):
    df = spark.createDataFrame([(1.0, 1), (None, 2)], "key double, gid long")
    assert smallest_rows(df, 0, ["key"]).count() == 0
    assert smallest_rows(df, 10, ["key"]).count() == 2


@pytest.mark.parametrize("buckets", [4, 4096])
def test_exact_quantiles_match_numpy(spark, buckets):
    rng = np.random.default_rng(3)
    a = list(rng.normal(size=500)) + [0.5] * 200 + [float("nan")] * 10 + [None] * 5 + [float("-inf"), float("inf")]
    b = [1.0, 2.0, 2.0, 7.0]
    rows = [(x, b[i] if i < len(b) else None) for i, x in enumerate(a)]
    df = spark.createDataFrame([(None if x is None else float(x), y) for x, y in rows], "a double, b double")
    qs = [0.01, 0.25, 0.5, 0.75, 0.99]
    got = exact_quantiles(df, ["a", "b"], qs, buckets=buckets)
    va = np.array([x for x in a if x is not None and not math.isnan(x)])
    for q in qs:
        want = np.quantile(va, q)
        assert math.isclose(got["a"][q], want, rel_tol=1e-12, abs_tol=1e-12) or got["a"][q] == want
        assert math.isclose(got["b"][q], np.quantile(np.array(b), q), rel_tol=1e-12)


def test_exact_quantiles_empty_column(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "a double")
    assert exact_quantiles(df, ["a"], [0.5]) == {"a": {0.5: None}}


@pytest.mark.parametrize("k", [0, 1, 999, 1000, 4321, 9999, 10_000, 25_000])
def test_take_any_takes_exactly_k_over_many_tasks(spark, k):
    df = spark.range(10_000).repartition(7).selectExpr("id", "id % 3 AS g")
    got = take_any(df, k) if k else df.limit(0)
    ids = [r["id"] for r in got.collect()]
    assert len(ids) == min(k, 10_000) and len(set(ids)) == len(ids)
    assert got.columns == ["id", "g"]


@pytest.mark.parametrize("k", [3, 450, 2999])
def test_smallest_rows_inside_a_large_copy_group(spark, k):
    # Three keys below the group, then 3,000 copies of one row tied on every key.
    rows = [(0.1, 1, 1), (0.2, 2, 1), (0.2, 2, 2)] + [(0.5, 9, 9)] * 3000 + [(0.9, 3, 3)]
    df = spark.createDataFrame(rows, "key double, gid long, hid long").repartition(5)
    got = sorted((tuple(r) for r in smallest_rows(df, k, ["key", "gid", "hid"], buckets=4).collect()), key=sort_key)
    assert got == sorted(rows, key=sort_key)[:k]


def test_coarse_code_never_decreases(spark):
    rnd = random.Random(11)
    vals = [0.0, -0.0, 5e-324, -5e-324, 2.0**-1022, -(2.0**-1022), 1.7976931348623157e308, -1.7976931348623157e308,
            float("inf"), float("-inf")]
    for e in list(range(-1022, 1024, 37)) + [-1, 0, 1, 52, 53]:
        p = 2.0**e
        for v in (p, math.nextafter(p, 0.0), math.nextafter(p, math.inf), p * 1.0625, p * 1.9999999):
            vals += [v, -v]
    vals += [rnd.uniform(-1e6, 1e6) for _ in range(2000)] + [rnd.random() for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    rows = sorted((r["x"], r["b"]) for r in df.select("x", _coarse_code(F.col("x")).alias("b")).collect())
    assert all(b is not None for _, b in rows)
    for (x1, b1), (x2, b2) in zip(rows, rows[1:]):
        assert b1 <= b2, (x1, b1, x2, b2)
        if x1 == x2:
            assert b1 == b2


def test_numbered_matches_sorting_over_many_tasks(spark):
    rows = make_rows(3000, seed=5)
    df = spark.createDataFrame(rows, "key double, gid long, hid long").repartition(6)
    got = [(r["rank"], (r["key"], r["gid"], r["hid"])) for r in numbered(df, ["key", "gid", "hid"]).collect()]
    assert sorted(rk for rk, _ in got) == list(range(1, len(rows) + 1))
    by_rank = [row for _, row in sorted(got)]
    want = sorted(rows, key=sort_key)
    assert [sort_key(r) for r in by_rank] == [sort_key(r) for r in want]


def test_numbered_empty(spark):
    df = spark.createDataFrame([], "key double")
    assert numbered(df, ["key"]).columns == ["key", "rank"] and numbered(df, ["key"]).count() == 0
