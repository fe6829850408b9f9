"""The one-pass survival grid equals direct counts."""

import math
import random

from pyspark.sql import functions as F

from skysift.operators.survival import survival, survival_by_group


def test_survival_matches_direct_counts(spark):
    rnd = random.Random(11)
    rows = []
    for _ in range(800):
        z = rnd.choice([rnd.uniform(0, 3.2), 0.5, 1.0, 3.0])
        m = rnd.choice([rnd.uniform(12, 32), None, float("nan"), 14.0, 30.0])
        rows.append((z, m, rnd.random() < 0.3))
    # Made-up redshifts and magnitudes for this test, with values on the limits.
    df = spark.createDataFrame(rows, "z double, m double, f boolean")
    zl, ml = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0], [float(v) for v in range(14, 31)]
    res = survival(df, "z", "m", {"all": (F.lit(True), F.lit(True)), "sel": (F.col("f"), F.lit(True))}, zl, ml).collect()
    assert len(res) == 2 * (6 + 17 + 102)

    def passes(v, lim):
        return v is not None and not math.isnan(v) and v < lim

    for r in res:
        rows_s = [t for t in rows if r["sample"] == "all" or t[2]]
        want = sum(
            1 for t in rows_s
            if (r["z_max"] is None or passes(t[0], r["z_max"])) and (r["mag_max"] is None or passes(t[1], r["mag_max"]))
        )
        assert r["n"] == want, r
        assert r["n_base"] == len(rows)
        assert math.isclose(r["fraction"], want / len(rows))


def test_survival_empty_base_gives_null_fraction(spark):
    df = spark.createDataFrame([], "z double, m double")
    res = survival(df, "z", "m", {"all": (F.lit(True), F.lit(True))}, [1.0], [20.0], ("z",)).collect()
    assert [(r["n"], r["n_base"], r["fraction"]) for r in res] == [(0, 0, None)]


def test_survival_by_group_matches_direct_counts(spark):
    rnd = random.Random(5)
    rows = []
    for _ in range(600):
        g = rnd.choice(["a", "a", "a", "b", None])
        z = rnd.choice([rnd.uniform(0, 3.2), 0.5, 3.0, None])
        m = rnd.choice([rnd.uniform(12, 32), None, float("nan"), 14.0, 30.0])
        rows.append((g, z, m, rnd.random() < 0.3))
    # Made-up groups, redshifts and magnitudes for this test, one group null.
    df = spark.createDataFrame(rows, "g string, z double, m double, f boolean")
    zl, ml = [0.5, 1.0, 3.0], [14.0, 20.0, 30.0]
    got = {
        (r["group"], r["sample"], r["z_max"], r["mag_max"]): (r["n"], r["n_base"])
        for r in survival_by_group(df, "g", {"all": F.lit(True), "f": F.col("f")}, "z", "m", zl, ml).collect()
    }

    def passes(v, lim):
        return lim is None or (v is not None and not math.isnan(v) and v < lim)

    want = {}
    for g in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == g]
        for sample in ("all", "f"):
            for zmax, mmax in [(a, None) for a in zl] + [(None, b) for b in ml] + [(a, b) for a in zl for b in ml]:
                n = sum(1 for r in mine if (sample == "all" or r[3]) and passes(r[1], zmax) and passes(r[2], mmax))
                want[(g, sample, zmax, mmax)] = (n, len(mine))
    assert got == want
