"""Whitened vectors against an eigendecomposition in memory. Vectors are made up for the tests."""

import math

import numpy as np
import pytest

from skysift.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n long"


def whole(v):
    return [math.floor(1024 * float(np.float32(c))) + 100_000 for c in v]


def check(spark, good, odd=(), block=16):
    rows = [(i, [float(c) for c in v], 0) for i, v in enumerate(good)]
    table = spark.createDataFrame(rows + list(odd), SCHEMA).repartition(3)
    got = whitening.whiten(table).collect()
    x = [whole(v) for v in good]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    centred = np.array(x, float) - np.array(sums) / n
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    count = min(8, int((variances > 1e-9 * variances[-1]).sum()))
    assert len(got) == n * count
    by = {(r["vec_id"], r["component"]): r for r in got}
    for k in range(count):
        want = centred @ axes[:, -1 - k] / variances[-1 - k] ** 0.5
        found = np.array([by[i, k + 1]["whitened"] for i in range(n)])
        # Rounding errors count for more where a component varies little.
        allowed = 1e-9 + 1e-13 * variances[-1] / variances[-1 - k]
        assert np.allclose(found * np.sign(found @ want), want, atol=allowed)
        assert by[0, k + 1]["explained"] == pytest.approx(variances[-1 - k] / variances.sum(), rel=1e-9)
    for r in got:
        assert r["n"] == n and r["identity_error"] < 1e-6
        assert r["deviation"] == sum((n * c - s) ** 2 for c, s in zip(x[r["vec_id"]], sums))


def test_against_eigendecomposition(spark):
    rng = np.random.default_rng(2)
    nan = float("nan")
    odd = [(900, None, 0), (901, [], 0), (902, [1.0] * 39 + [None], 0), (903, [nan] + [0.0] * 39, 0), (904, [1.0, 2.0], 0)]
    check(spark, rng.standard_normal((300, 40)) * np.linspace(1, 2, 40), odd)


def test_fewer_dimensions_than_components(spark):
    rng = np.random.default_rng(3)
    check(spark, rng.standard_normal((50, 3)))
    flat = rng.standard_normal((60, 2)) @ rng.standard_normal((2, 20))
    flat[:, 5:] = 0.25  # the other dimensions do not vary
    check(spark, np.vstack([flat, flat]))


def test_steps_before_all_dimensions_are_used(spark):
    # Few strong directions among 200: the steps end early.
    rng = np.random.default_rng(4)
    check(spark, rng.standard_normal((400, 200)) * np.r_[np.linspace(90, 20, 10), np.full(190, 0.05)])


def test_no_variance(spark):
    for rows in ([], [(1, None, 0)], [(1, [0.5, 0.5], 0)] * 3):
        got = whitening.whiten(spark.createDataFrame(rows, SCHEMA))
        assert got.collect() == []
        assert got.columns[:4] == ["vec_id", "component", "n", "deviation"]


def test_deviation_beyond_64_bits_is_null(spark):
    rows = [(1, [1e30, 0.0], 0), (2, [0.0, 1.0], 0)]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["deviation"] for r in got} == {None}
