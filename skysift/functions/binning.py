"""Bin indices on fixed edges, as Column expressions.

Equal bins on [lo, hi] have the width s = (hi - lo)/n and the edges
e_i = lo + i*s for i < n, and e_n = hi, in double precision. A value x lies in
bin i when e_i <= x < e_{i+1}; with `closed_last` the last bin also holds
x = hi (the numpy.histogram rule), without it every bin is half-open.

The index is first estimated arithmetically and then corrected by one
comparison against each neighbouring edge, so it agrees with a search over
the exact edge values even for values lying on an edge.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bin_edges(lo: float, hi: float, n: int) -> list[float]:
    """The n + 1 edges of n equal bins on [lo, hi]."""
    if n < 1:
        raise ValueError("need at least one bin")
    if not hi > lo:
        raise ValueError(f"empty range [{lo}, {hi}]")
    width = (hi - lo) / n
    return [lo + i * width for i in range(n)] + [float(hi)]


def edge_value(index: str | Column, lo: float, hi: float, n: int) -> Column:
    """Column with edge e_index of n equal bins on [lo, hi] (index 0..n)."""
    i = _c(index)
    width = (float(hi) - float(lo)) / n
    return F.when(i == F.lit(n), F.lit(float(hi))).otherwise(
        F.lit(float(lo)) + i.cast("double") * F.lit(width)
    )


def _bin_on_edges(
    x: Column,
    n: int,
    lo: float,
    hi: float,
    estimate: Callable[[Column], Column],
    edge: Callable[[Column], Column],
    closed_last: bool,
) -> Column:
    xd = x.cast("double")
    top = (xd <= F.lit(float(hi))) if closed_last else (xd < F.lit(float(hi)))
    # NaN sorts above every number and fails the upper bound, -inf fails the
    # lower one and +inf the upper one; null stays null. So this is the whole
    # range test, and the index below is only evaluated for rows that pass it.
    in_range = (xd >= F.lit(float(lo))) & top
    g = F.least(F.greatest(estimate(xd), F.lit(0)), F.lit(n - 1)).cast("int")
    # g is an estimate within one bin: step down if x lies below its lower
    # edge, up if it reaches the next edge (never past the last bin).
    down = F.when(xd < edge(g), F.lit(1)).otherwise(F.lit(0))
    up = F.when((g < F.lit(n - 1)) & (xd >= edge(g + F.lit(1))), F.lit(1)).otherwise(F.lit(0))
    return F.when(in_range, (g - down + up).cast("int"))


def bin_index(x: str | Column, lo: float, hi: float, n: int, closed_last: bool = True) -> Column:
    """0-based bin of x on n equal bins of [lo, hi]; null outside, and for null/NaN/inf."""
    bin_edges(lo, hi, n)  # validates the arguments
    lo, hi = float(lo), float(hi)
    scale = n / (hi - lo)
    return _bin_on_edges(
        _c(x),
        n,
        lo,
        hi,
        estimate=lambda v: F.floor((v - F.lit(lo)) * F.lit(scale)),
        edge=lambda i: F.lit(lo) + i.cast("double") * F.lit((hi - lo) / n),
        closed_last=closed_last,
    )


def bin_between(x: str | Column, edges: Sequence[float], closed_last: bool = True) -> Column:
    """0-based bin of x between explicit increasing edges; null outside, and for
    null/NaN/inf. A tree of comparisons: a value meets log2(bins) of them."""
    edges = [float(e) for e in edges]
    if len(edges) < 2 or any(not a < b for a, b in zip(edges, edges[1:])) or math.isinf(edges[0]) or math.isinf(edges[-1]):
        raise ValueError("edges must be finite and strictly increasing, at least two")
    xd = _c(x).cast("double")

    def bin_of(first: int, end: int) -> Column:
        if end - first == 1:
            return F.lit(first)
        middle = (first + end) // 2
        return F.when(xd < F.lit(edges[middle]), bin_of(first, middle)).otherwise(bin_of(middle, end))

    top = xd <= F.lit(edges[-1]) if closed_last else xd < F.lit(edges[-1])
    return F.when((xd >= F.lit(edges[0])) & top, bin_of(0, len(edges) - 1))


def part_index(key: str | Column, n_parts: int) -> Column:
    """Layout part of a key in [0, 1]: part i holds i/N <= key < (i+1)/N, the
    last part also key = 1. Null for null, NaN or out-of-range keys."""
    if n_parts < 1:
        raise ValueError("need at least one part")
    n = float(n_parts)
    return _bin_on_edges(
        _c(key),
        n_parts,
        0.0,
        1.0,
        estimate=lambda v: F.floor(v * F.lit(n)),
        edge=lambda i: i.cast("double") / F.lit(n),
        closed_last=True,
    )


def first_below(x: str | Column, limits: list[float]) -> Column:
    """Smallest index i with x < limits[i] for increasing `limits`; null when
    x passes none (x >= last limit, null or NaN)."""
    if list(limits) != sorted(limits):
        raise ValueError("limits must be increasing")
    xc = _c(x)
    expr = None
    for i, lim in enumerate(limits):
        cond = xc < F.lit(float(lim))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr
