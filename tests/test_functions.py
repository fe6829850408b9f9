"""Column functions on hand-built edge rows: magnitudes of zero, negative,
NaN, infinite and null fluxes; regions at the limit declination; the LRG
rule's three-valued logic; finite tests; and the cut boundaries.

All rows here are made up for the tests."""

import math

import pytest
from pyspark.sql import functions as F

from skysift.functions.boundaries import boundary_gr_rw1, boundary_rw1_w1, boundary_zw1_rz
from skysift.functions.photometry import ab_magnitude, flux_to_mag, missing_magnitudes, with_magnitudes
from skysift.functions.selection import all_of, finite, lrg_mask, region

NAN, INF = float("nan"), float("inf")


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    if math.isinf(a) or math.isinf(b):
        return a == b
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)


def values(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("v")).collect()]


def test_ab_magnitude_edges(spark):
    fluxes = [1e-30, 3.631e-20, 0.0, -1e-30, NAN, INF, None]
    got = values(spark, [(f,) for f in fluxes], "f double", ab_magnitude("f"))
    want = [26.4, -2.5 * math.log10(3.631e-20) - 48.6, None, None, NAN, -INF, None]
    assert all(same(a, b) for a, b in zip(got, want)), got


def test_flux_to_mag_missing_column(spark):
    df = spark.createDataFrame([(1.0,)], "sdss_r double")
    with pytest.raises(KeyError, match="sdss_g"):
        flux_to_mag(df, "sdss_g")


def test_with_magnitudes_adds_only_missing(spark):
    df = spark.createDataFrame([(1e-29, 2e-29, 99.0)], "sdss_r double, sdss_g double, sdss_g_mag double")
    once = with_magnitudes(df)
    assert once.columns == ["sdss_r", "sdss_g", "sdss_g_mag", "sdss_r_mag"]
    assert once.first()["sdss_g_mag"] == 99.0
    assert with_magnitudes(once).columns == once.columns
    assert missing_magnitudes(once.columns) == []


def test_region_at_the_limit(spark):
    decs = [32.375, 32.37500001, -10.0, None, NAN]
    got = values(spark, [(d,) for d in decs], "dec_gal double", region("dec_gal"))
    assert got == ["south", "north", "south", None, "north"]


def test_all_of_needs_a_condition():
    with pytest.raises(ValueError):
        all_of([])


def test_finite_is_three_valued(spark):
    got = values(spark, [(v,) for v in [1.0, NAN, INF, -INF, None]], "x double", finite("x"))
    assert got == [True, False, False, False, None]


LRG_SCHEMA = "dec_gal double, sdss_g_mag double, sdss_r_mag double, sdss_z_mag double, wise_w1_mag double"


@pytest.mark.parametrize(
    "row, want",
    [
        # r - W1 = 2 passes cut c on r - W1; cut b: z - W1 = 1 > 0.8 * (r - z) - 0.6 = 0.2.
        ((40.0, 20.0, 19.0, 18.0, 17.0), True),
        ((10.0, 20.0, 19.0, 18.0, 17.0), True),
        # No region: in neither set.
        ((None, 20.0, 19.0, 18.0, 17.0), False),
        # No W1 magnitude: every cut is null, the rule is false.
        ((40.0, 20.0, 19.0, 18.0, None), False),
        # r - W1 = 1 and g - W1 = 2 fail cut c in both regions.
        ((40.0, 19.0, 18.0, 17.5, 17.0), False),
        # A NaN g - W1 compares greater than 2.97, so cut c passes on it.
        ((40.0, NAN, 18.0, 17.5, 17.0), True),
    ],
)
def test_lrg_rule_on_edge_rows(spark, row, want):
    assert values(spark, [row], LRG_SCHEMA, lrg_mask()) == [want]


@pytest.mark.parametrize(
    "w1, reg, want",
    [
        (17.0, "north", 17.0 - 16.31),
        (17.0, "south", 17.0 - 16.33),
        (16.0, "north", 16.0 - 16.31),
        (20.0, "north", 3.4),
        (20.0, "south", 3.3),
        (18.5, "north", 1.83 * (18.5 - 17.13)),
        (18.0, "north", 18.0 - 16.31),
        (17.0, None, None),
        (NAN, "north", NAN),
        (None, "south", None),
    ],
)
def test_rw1_boundary(spark, w1, reg, want):
    (got,) = values(spark, [(w1, reg)], "w double, reg string", boundary_rw1_w1("w", "reg"))
    assert same(got, want)


@pytest.mark.parametrize(
    "x, reg, want",
    [
        (1.0, "north", 2.97 - 1.0),
        (1.0, "south", 2.9 - 1.0),
        (1.8, "north", 2.97 - 1.8),
        (2.0, "north", None),
        (NAN, "north", None),
        (None, "north", None),
    ],
)
def test_gr_boundary(spark, x, reg, want):
    (got,) = values(spark, [(x, reg)], "x double, reg string", boundary_gr_rw1("x", "reg"))
    assert same(got, want)


def test_zw1_boundary(spark):
    got = values(spark, [(1.0,), (NAN,), (None,)], "x double", boundary_zw1_rz(F.col("x")))
    assert same(got[0], 0.8 * 1.0 - 0.6) and math.isnan(got[1]) and got[2] is None
