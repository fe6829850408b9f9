"""Cut boundaries of the LRG colour-colour panels, evaluated per galaxy.

Each boundary is the curve that the corresponding cut compares against; the
signed margin (colour minus boundary) tells how far a galaxy lies from it.
Null in gives null out and NaN in gives NaN out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skysift.functions.selection import CUT_B_OFFSET, CUT_B_SLOPE, CUT_C_GW1, CUT_C_RW1, CUT_D


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _by_region(region: str | Column, north: Column, south: Column) -> Column:
    reg = _c(region)
    return F.when(reg == F.lit("north"), north).when(reg == F.lit("south"), south)


def boundary_rw1_w1(w1: str | Column, region: str | Column) -> Column:
    """r - W1 boundary of cut d at W1: min(max(K (W1 - A), W1 - B), C) per region."""
    w = _c(w1)

    def curve(reg: str) -> Column:
        k, a, b, c = CUT_D[reg]
        return F.least(F.greatest(F.lit(k) * (w - F.lit(a)), w - F.lit(b)), F.lit(c))

    value = _by_region(region, curve("north"), curve("south"))
    # least/greatest skip nulls and rank NaN above every number, so both cases
    # are decided before the curve is evaluated.
    return F.when(w.isNull(), F.lit(None).cast("double")).when(F.isnan(w), F.lit(float("nan"))).otherwise(value)


def boundary_gr_rw1(rw1: str | Column, region: str | Column) -> Column:
    """g - r boundary of cut c at r - W1: -x + G for x <= 1.8, null above (and for null/NaN x)."""
    x = _c(rw1)
    value = _by_region(
        region, -x + F.lit(CUT_C_GW1["north"]), -x + F.lit(CUT_C_GW1["south"])
    )
    return F.when(x <= F.lit(CUT_C_RW1), value)


def boundary_zw1_rz(rz: str | Column) -> Column:
    """z - W1 boundary of cut b at r - z: 0.8 x - 0.6 (both regions)."""
    return F.lit(CUT_B_SLOPE) * _c(rz) - F.lit(CUT_B_OFFSET)
