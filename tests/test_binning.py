"""Bin indices agree with a search over the exact edge values."""

import bisect
import math

import numpy as np
from pyspark.sql import functions as F

from skysift.functions.binning import bin_edges, bin_index, part_index


def brute_bin(x, edges, closed_last=True):
    if x is None or math.isnan(x) or math.isinf(x):
        return None
    n = len(edges) - 1
    if x < edges[0] or x > edges[-1] or (x == edges[-1] and not closed_last):
        return None
    if x == edges[-1]:
        return n - 1
    return bisect.bisect_right(edges, x) - 1


def edge_values(edges):
    vals = [None, float("nan"), float("inf"), float("-inf"), -1e-9]
    for e in edges:
        vals += [e, np.nextafter(e, -np.inf).item(), np.nextafter(e, np.inf).item()]
    return vals


def check(spark, lo, hi, n):
    edges = bin_edges(lo, hi, n)
    vals = edge_values(edges) + [lo + (hi - lo) * 1.1]
    df = spark.createDataFrame([(float(v) if v is not None else None,) for v in vals], "x double")
    got = df.select(
        "x", bin_index("x", lo, hi, n).alias("b"), bin_index("x", lo, hi, n, closed_last=False).alias("o")
    ).collect()
    for r in got:
        assert r["b"] == brute_bin(r["x"], edges), (r["x"], r["b"])
        assert r["o"] == brute_bin(r["x"], edges, closed_last=False), (r["x"], r["o"])


def test_edges_follow_the_formula():
    e = bin_edges(0.0, 1.3, 200)
    assert len(e) == 201 and e[0] == 0.0 and e[-1] == 1.3
    assert e[112] == 112 * (1.3 / 200) == 0.7280000000000001


def test_bins_on_every_edge(spark):
    for lo, hi, n in [(0.0, 1.3, 200), (14.0, 30.0, 200), (0.0, 1.3, 12), (0.0, 3.0, 200), (-2.5, 7.25, 37)]:
        check(spark, lo, hi, n)


def test_value_just_below_an_edge(spark):
    # Edge 112 is 0.7280000000000001, the double above 0.728.
    assert spark.range(1).select(bin_index(F.lit(0.728), 0.0, 1.3, 200)).first()[0] == 111


def test_random_values_match_brute_force(spark):
    rng = np.random.default_rng(7)
    xs = list(rng.uniform(-0.2, 1.5, 2000)) + [round(v, 6) for v in rng.uniform(0, 1.3, 2000)]
    edges = bin_edges(0.0, 1.3, 200)
    df = spark.createDataFrame([(float(v),) for v in xs], "x double")
    for r in df.select("x", bin_index("x", 0.0, 1.3, 200).alias("b")).collect():
        assert r["b"] == brute_bin(r["x"], edges)


def test_part_index_edges(spark):
    n = 100
    edges = [i / n for i in range(n + 1)]
    vals = edge_values(edges) + [-0.1, 1.1, 0.25, 1.0]
    df = spark.createDataFrame([(float(v) if v is not None else None,) for v in vals], "k double")
    for r in df.select("k", part_index("k", n).alias("p")).collect():
        assert r["p"] == brute_bin(r["k"], edges), (r["k"], r["p"])


def test_nan_and_null_have_no_bin(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "x double")
    assert [r["b"] for r in df.select(bin_index(F.col("x"), 0.0, 1.0, 10).alias("b")).collect()] == [None, None]
