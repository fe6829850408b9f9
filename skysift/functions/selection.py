"""Sky regions and the region-dependent LRG colour cuts.

Cuts are plain three-valued Column expressions: a comparison with null is
null, NaN compares greater than every number (so a NaN colour passes a `>`
cut). A row passes a filter only when the expression is true, so a null
region (null dec_gal) or a null needed magnitude never passes.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Declination (degrees) that separates the northern and southern imaging.
NORTH_DEC_LIMIT = 32.375

# Columns the LRG cuts read.
LRG_COLUMNS: tuple[str, ...] = ("dec_gal", "sdss_r_mag", "sdss_g_mag", "sdss_z_mag", "wise_w1_mag")

# Constants of the LRG colour cuts, as published for the northern (1b-1d) and
# southern (2b-2d) imaging:
#   b: z - W1 > 0.8 (r - z) - 0.6
#   c: g - W1 > G  or  r - W1 > 1.8              G = 2.97 north, 2.9 south
#   d: (r - W1 > K (W1 - A) and r - W1 > W1 - B) or r - W1 > C
#      north K, A, B, C = 1.83, 17.13, 16.31, 3.4
#      south K, A, B, C = 1.8, 17.14, 16.33, 3.3
CUT_B_SLOPE, CUT_B_OFFSET = 0.8, 0.6
CUT_C_RW1 = 1.8
CUT_C_GW1 = {"north": 2.97, "south": 2.9}
CUT_D = {"north": (1.83, 17.13, 16.31, 3.4), "south": (1.8, 17.14, 16.33, 3.3)}


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def all_of(conds: Iterable[Column]) -> Column:
    """AND of a non-empty list of boolean Columns."""
    conds = list(conds)
    if not conds:
        raise ValueError("all_of needs at least one condition")
    return functools.reduce(operator.and_, conds)


def finite(*cols: str | Column) -> Column:
    """True when every value is a finite number; false for NaN/inf, null for null.

    Use it in `where`, where null drops the row like false does."""
    return all_of((_c(c) > F.lit(float("-inf"))) & (_c(c) < F.lit(float("inf"))) for c in cols)


def is_finite(*cols: str | Column) -> Column:
    """Two-valued version of `finite`: false instead of null."""
    return F.coalesce(finite(*cols), F.lit(False))


def is_north(dec: str | Column = "dec_gal") -> Column:
    return _c(dec) > F.lit(NORTH_DEC_LIMIT)


def is_south(dec: str | Column = "dec_gal") -> Column:
    return _c(dec) <= F.lit(NORTH_DEC_LIMIT)


def region(dec: str | Column = "dec_gal") -> Column:
    """'north' above the limit declination (NaN included), 'south' at or below, null for null."""
    d = _c(dec)
    return F.when(d.isNull(), F.lit(None).cast("string")).when(is_north(d), "north").otherwise("south")


def lrg_cuts(
    r: str | Column = "sdss_r_mag",
    g: str | Column = "sdss_g_mag",
    z: str | Column = "sdss_z_mag",
    w1: str | Column = "wise_w1_mag",
) -> dict[str, Column]:
    """The six cuts 1b, 1c, 1d (north) and 2b, 2c, 2d (south) as boolean Columns."""
    r, g, z, w1 = _c(r), _c(g), _c(z), _c(w1)
    rw1 = r - w1
    cut_b = (z - w1) > F.lit(CUT_B_SLOPE) * (r - z) - F.lit(CUT_B_OFFSET)
    out = {}
    for tag, reg in (("1", "north"), ("2", "south")):
        k, a, b, c = CUT_D[reg]
        out[f"cut_{tag}b"] = cut_b
        out[f"cut_{tag}c"] = ((g - w1) > F.lit(CUT_C_GW1[reg])) | (rw1 > F.lit(CUT_C_RW1))
        out[f"cut_{tag}d"] = (
            (rw1 > F.lit(k) * (w1 - F.lit(a))) & (rw1 > (w1 - F.lit(b)))
        ) | (rw1 > F.lit(c))
    return out


def region_cuts(reg: str, **cols: str | Column) -> Column:
    """AND of the three cuts of one region ('north' or 'south'), without the region test."""
    tag = {"north": "1", "south": "2"}[reg]
    cuts = lrg_cuts(**cols)
    return all_of(cuts[f"cut_{tag}{x}"] for x in "bcd")


def lrg_mask(dec: str | Column = "dec_gal", **cols: str | Column) -> Column:
    """True for rows passing the LRG rule; false otherwise (never null)."""
    north = is_north(dec) & region_cuts("north", **cols)
    south = is_south(dec) & region_cuts("south", **cols)
    return F.coalesce(north | south, F.lit(False))


def apply_lrg_cuts(df: DataFrame) -> DataFrame:
    """Keep the rows that pass the LRG rule (a `prepare` step for loads)."""
    missing = [c for c in LRG_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"the LRG cuts need columns {missing}, which the frame lacks")
    return df.where(lrg_mask())
