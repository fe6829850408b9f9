"""Grouped operators against brute force: per-group 2-D histograms and flux
coverage per key, on made-up rows with nulls, NaN, infinities, values on
bin edges and a group that is not asked for; and run differences of saved
histograms on a made-up archive."""

import bisect
import math
import random

from skysift.functions.binning import bin_edges
from skysift.operators.histogram import Axis, SweepConfig, hist2d_grouped, hist2d_sweep
from skysift.plans.statistics import band_coverage

NAN, INF = float("nan"), float("inf")


def py_bin(v, lo, hi, n):
    """numpy.histogram's rule on n equal bins of [lo, hi]: left-closed, last bin closed."""
    if v is None or math.isnan(v) or v < lo or v > hi:
        return None
    edges = bin_edges(lo, hi, n)
    return n - 1 if v == hi else bisect.bisect_right(edges, v) - 1


def test_hist2d_grouped_matches_brute_force(spark):
    rnd = random.Random(3)
    xa, ya = Axis(0.0, 1.0, 4), Axis(0.0, 2.0, 5)
    special = [0.0, 0.25, 1.0, 2.0, 0.4, NAN, INF, -INF, None, -0.1, 2.5]
    rows = []
    for _ in range(700):
        g = rnd.choice(["a", "a", "b", None, "c"])
        x = rnd.choice(special + [rnd.uniform(-0.2, 1.2)] * 4)
        y = rnd.choice(special + [rnd.uniform(-0.2, 2.2)] * 4)
        rows.append((g, x, y))
    df = spark.createDataFrame(rows, "g string, x double, y double")
    got = {(r["group"], r["bx"], r["by"]): r["count"] for r in hist2d_grouped(df, "g", ["a", "b"], "x", "y", xa, ya).collect()}
    want = {(g, i, j): 0 for g in ("a", "b") for i in range(4) for j in range(5)}
    for g, x, y in rows:
        bx, by = py_bin(x, 0.0, 1.0, 4), py_bin(y, 0.0, 2.0, 5)
        if g in ("a", "b") and bx is not None and by is not None:
            want[(g, bx, by)] += 1
    assert got == want


def test_sweep_matches_brute_force(spark):
    rnd = random.Random(5)
    configs = [
        SweepConfig(1, 1.0, 14.0, 20.0, "m1", 3, 4, False),
        SweepConfig(2, 2.0, 14.0, 20.0, "m1", 3, 4, True),
        SweepConfig(3, 1.0, 15.0, 16.0, "m2", 5, 2, False),
        SweepConfig(9, 1.0, 14.0, 20.0, "m1", 3, 4, False),  # repeats the first
    ]
    special = [0.0, 1 / 3, 1.0, 2.0, 14.0, 15.5, 20.0, NAN, INF, -INF, None]
    rows = [
        (
            rnd.choice(special + [rnd.uniform(-0.1, 2.2)] * 9),
            rnd.choice(special + [rnd.uniform(13, 21)] * 9),
            rnd.choice(special + [rnd.uniform(14.8, 16.2)] * 9),
            rnd.random() < 0.4,
        )
        for _ in range(900)
    ]
    df = spark.createDataFrame(rows, "z double, m1 double, m2 double, lrg boolean")
    got = {
        (r["config_id"], r["bx"], r["by"]): (r["x_lo"], r["x_hi"], r["y_lo"], r["y_hi"], r["count"])
        for r in hist2d_sweep(df, configs, z="z", lrg=df["lrg"]).collect()
    }
    want = {}
    for c in configs:
        ex, ey = bin_edges(0.0, c.z_max, c.x_bins), bin_edges(c.mag_min, c.mag_max, c.y_bins)
        cells = [
            (py_bin(z, 0.0, c.z_max, c.x_bins), py_bin(m1 if c.mag_col == "m1" else m2, c.mag_min, c.mag_max, c.y_bins))
            for z, m1, m2, lrg in rows
            if lrg or not c.lrg_cut
        ]
        for i in range(c.x_bins):
            for j in range(c.y_bins):
                want[c.config_id, i, j] = (ex[i], ex[i + 1], ey[j], ey[j + 1], cells.count((i, j)))
    assert got == want


def test_band_coverage_per_key(spark):
    fluxes = [1.0, 0.0, -1.0, NAN, INF, -INF, None, 2.5]
    rows = [(b, f) for b in (1, 2) for f in fluxes] + [(2, 3.0)]
    df = spark.createDataFrame(rows, "bucket int, sdss_r double")
    got = {r["bucket"]: tuple(r)[2:] for r in band_coverage(df, ["bucket"]).collect()}
    # n_rows, positive finite, non-positive (-inf included), NaN, +inf, null
    assert got == {1: (8, 2, 3, 1, 1, 1), 2: (9, 3, 3, 1, 1, 1)}
    cols = band_coverage(df, ["bucket"]).columns
    assert cols == ["bucket", "band", "n_rows", "n_positive", "n_nonpositive", "n_nan", "n_infinite", "n_null"]


def test_run_differences_on_made_up_archive(spark):
    from datetime import datetime

    from skysift.operators.histogram import run_differences

    # Made-up saved histograms: "h" has runs r1 (first, two shards), r2 (one
    # shard saved twice) and r3; "s" is saved once; "x" has a kind no reader knows.
    idx = [
        ("r1", "h", 0, "hist1d", datetime(2026, 3, 1)), ("r1", "h", 1, "hist1d", datetime(2026, 3, 2)),
        ("r2", "h", 0, "hist1d", datetime(2026, 4, 1)), ("r3", "h", 0, "hist1d", datetime(2026, 5, 1)),
        ("r1", "s", 0, "hist2d", datetime(2026, 3, 1)),
        ("r1", "x", 0, "hist3d", datetime(2026, 3, 1)), ("r2", "x", 0, "hist3d", datetime(2026, 4, 1)),
    ]
    index = spark.createDataFrame(idx, "run_id string, name string, shard int, kind string, saved_at timestamp")
    bins = [
        ("r1", "h", 0, 0, None, 5), ("r1", "h", 1, 0, None, 2), ("r1", "h", 0, 1, None, 4),
        ("r2", "h", 0, 0, None, 7), ("r2", "h", 0, 0, None, 7), ("r2", "h", 0, 2, None, 3),
        ("r3", "h", 0, 1, None, 4),
        ("r1", "s", 0, 0, 0, 9), ("r1", "x", 0, 0, 0, 1), ("r2", "x", 0, 0, 0, 2),
    ]
    archive = spark.createDataFrame(
        [(r, n, s, bx, by, 0.0, 1.0, None, None, c) for r, n, s, bx, by, c in bins],
        "run_id string, name string, shard int, bx int, by int, x_lo double, x_hi double, y_lo double, y_hi double, count bigint",
    )
    got = sorted(tuple(r) for r in run_differences(archive, index).collect())
    # r1 of "h" adds its shards: bin 0 -> 7, bin 1 -> 4. The repeated r2 row counts once.
    assert got == [
        ("h", "r2", "r1", 0, None, 7, 7, 0),
        ("h", "r2", "r1", 1, None, 0, 4, -4),
        ("h", "r2", "r1", 2, None, 3, 0, 3),
        ("h", "r3", "r1", 0, None, 0, 7, -7),
        ("h", "r3", "r1", 1, None, 4, 4, 0),
    ]
