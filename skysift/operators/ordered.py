"""Exact ordered selections without gathering a large frame in one task.

`orderBy(...).limit(k)` plans as a top-k in every task followed by a merge
of (tasks x k) rows in a single task, and the exact `percentile` aggregate
keeps every distinct value of a group in one task. Neither survives a
catalogue of billions of rows. The operators here find the answer by
refining a histogram of the key instead:

1. one aggregation counts rows per coarse bucket of the key: its sign,
   binary exponent and top mantissa bits, a bucketing that needs no value
   range, so this first pass also yields the count, null and NaN counts and
   min and max (at most a few tens of thousands of bin-sized rows reach the
   driver) and locates the bucket holding the wanted rank;
2. rows in earlier buckets are in, rows in later buckets are out, and the
   boundary bucket is refined with equal-width buckets over its [min, max]
   until the rank falls on one value or on the end of a bucket. A double has
   52 bits below its exponent and a pass settles 12 of them, so a search takes
   a handful of passes at any table size.

Each step is a filter plus partial aggregation over the input, which Spark
distributes; the filters on the key reach the Parquet scan, so on a
catalogue laid out by random_index only the first parts are read. Ties on a
key (one value holding many rows) move the search to the next key; rows
equal on every key are interchangeable, so any of them may be taken.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Buckets per refinement pass.
BUCKETS = 4096


def _bucket(c: Column, lo, hi, buckets: int) -> Column:
    """Monotone bucket of c in [lo, hi], lo < hi. The first bucket holds lo and
    the last one hi, so each pass narrows the range. Whole numbers are
    subtracted as such, because doubles cannot tell large ids apart; a range
    too wide for its type is halved first."""
    if isinstance(lo, int) and hi - lo < 2**63:
        part = (c.cast("long") - F.lit(lo).cast("long")).cast("double") / F.lit(float(hi - lo))
    else:
        lo, hi, cd = float(lo), float(hi), c.cast("double")
        if math.isinf(hi - lo):
            lo, hi, cd = lo * 0.5, hi * 0.5, cd * F.lit(0.5)
        part = (cd - F.lit(lo)) / F.lit(hi - lo)
    return F.least(F.greatest(F.floor(part * F.lit(float(buckets))), F.lit(0)), F.lit(buckets - 1))


# Mantissa buckets per binary exponent in the first, range-free pass.
COARSE_SUB = 16
_SPAN = 2046 * COARSE_SUB
_TINY = 2.0**-1022


def _coarse_code(c: Column, sub: int = COARSE_SUB) -> Column:
    """Bucket code of a number, non-decreasing in its value and independent of
    the data: -inf, negative numbers (by exponent and the top mantissa bits,
    `sub` buckets per binade), numbers below 2**-1022 in magnitude (zero
    included), positive numbers, +inf. Exact: log2 only estimates the
    exponent, which is corrected against powers of two (exact doubles), and
    scaling by a power of two is exact."""
    x = c.cast("double")
    a = F.abs(x)
    two = F.lit(2.0)
    e0 = F.floor(F.log2(a))
    e = F.when(a < F.pow(two, e0), e0 - 1).when(a >= F.pow(two, e0 + 1), e0 + 1).otherwise(e0)
    m = F.floor((a / F.pow(two, e) - F.lit(1.0)) * F.lit(float(sub)))
    mag = (e + F.lit(1022)) * F.lit(sub) + F.least(m, F.lit(sub - 1))
    return (
        F.when(x == F.lit(float("-inf")), F.lit(0))
        .when(x == F.lit(float("inf")), F.lit(2 * _SPAN + 2))
        .when(a < F.lit(_TINY), F.lit(_SPAN + 1))
        .when(x < F.lit(0.0), F.lit(_SPAN) - mag)
        .otherwise(F.lit(_SPAN + 2) + mag)
        .cast("long")
    )


def _and(a: Column | None, b: Column) -> Column:
    return b if a is None else a & b


def _sort_keys(keys: Sequence[str]) -> list[Column]:
    return [F.col(k).asc_nulls_last() for k in keys]


def _holding(buckets: Sequence[tuple], rank: int, below: int) -> tuple:
    """(rows before it, lo, hi, rows) of the bucket with the row of 1-based
    `rank`, from (bucket, rows, lo, hi) in order and the rows before them all."""
    for _b, n, lo, hi in buckets:
        if below + n >= rank:
            return below, lo, hi, n
        below += n
    raise RuntimeError("the table changed during an ordered search")


def _split(df: DataFrame, key: str, k: int, buckets: int) -> tuple[Column | None, int, Column | None]:
    """Where the k-th row in ascending order of one key lies.

    Returns a condition for rows among the first k whatever order ties take
    (None: every row), their number, and a condition for the rows tied at the
    border (None: no tie crosses it)."""
    c = F.col(key)
    fractional = isinstance(df.schema[key].dataType, (T.DoubleType, T.FloatType))
    nan = F.isnan(c) if fractional else F.lit(False)

    def counted(rows: DataFrame, bucket: Column) -> list[tuple]:
        found = rows.groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("n"), F.min(c).alias("lo"), F.max(c).alias("hi"))
        return sorted((tuple(r) for r in found.collect()), key=lambda r: r[0])

    # One range-free pass: rows per coarse bucket (-2 null, -1 NaN).
    coarse = counted(df, F.when(c.isNull(), F.lit(-2)).when(nan, F.lit(-1)).otherwise(_coarse_code(c)))
    if sum(r[1] for r in coarse) <= k:
        return None, sum(r[1] for r in coarse), None
    numbers = [r for r in coarse if r[0] >= 0]
    n_numbers = sum(r[1] for r in numbers)
    n_nan = sum(r[1] for r in coarse if r[0] == -1)
    if k > n_numbers + n_nan:
        return c.isNotNull(), n_numbers + n_nan, c.isNull()
    if k > n_numbers:
        return c.isNotNull() & ~nan, n_numbers, nan
    below, lo, hi, size = _holding(numbers, k, 0)
    while lo != hi and below + size > k:
        window = df.where((c >= F.lit(lo)) & (c <= F.lit(hi)))
        below, lo, hi, size = _holding(counted(window, _bucket(c, lo, hi, buckets)), k, below)
    if below + size == k:
        return c <= F.lit(hi), k, None
    return c < F.lit(lo), below, c == F.lit(lo)


def key_bound(df: DataFrame, k: int, key: str, buckets: int = BUCKETS) -> Column | None:
    """A condition on `key` that keeps the k rows of smallest key and every row
    tied with the last of them; None when that is the whole table."""
    before, _n, tied = _split(df, key, k, buckets)
    return before if tied is None else before | tied


def smallest_rows(df: DataFrame, k: int, keys: Sequence[str], buckets: int = BUCKETS) -> DataFrame:
    """The k rows of `df` that come first in ascending order of `keys` (numbers,
    then NaN, then null, as Spark sorts), exactly; all rows if fewer. Copies
    of a row count separately. The result is not ordered; sort it if needed.

    Runs a few aggregations over `df` (each one action) and returns a lazy
    frame made of filters on `df`."""
    if k < 0:
        raise ValueError("k must be >= 0")
    types = {f.name: f.dataType for f in df.schema.fields}
    for key in keys:
        if not isinstance(types.get(key), T.IntegralType | T.DoubleType | T.FloatType):
            raise ValueError(f"ordering key {key!r} must be a column of whole numbers or doubles")
    if k == 0:
        return df.limit(0)

    taken: Column | None = None
    tied: Column | None = None
    for key in keys:
        before, n, at = _split(df if tied is None else df.where(tied), key, k, buckets)
        k -= n
        if before is None:
            before = F.lit(True)
        if n:
            before = _and(tied, before)
            taken = before if taken is None else taken | before
        tied = None if at is None else _and(tied, at)
        if tied is None:
            break
    if tied is None:
        return df.limit(0) if taken is None else df.where(taken)
    # Rows tied on every key are interchangeable.
    rest = take_any(df.where(tied), k)
    return rest if taken is None else df.where(taken).unionByName(rest)


def take_any(rows: DataFrame, k: int) -> DataFrame:
    """k rows of `rows` (all of them if fewer), for rows that are
    interchangeable, without passing them through one task.

    `limit(k)` would let every task send up to k rows to a single task, which
    for a large tied group (copies of one row holding a third of a catalogue)
    is most of the group. Instead the rows are stored once with their
    position id (which encodes the task in its upper bits) in the shared
    checkpoint folder, one aggregation counts stored rows per task (one row
    per task reaches the driver), and the first k rows in (task, position)
    order are kept with a single threshold on the stored id. Storing the ids
    makes the count and the threshold refer to the same rows, however the
    plan around them is partitioned later."""
    from skysift.sinks.storage import materialize

    cols = rows.columns
    pos = materialize(rows.withColumn("_pos", F.monotonically_increasing_id()))
    per_task = sorted(
        (r["t"], r["n"])
        for r in pos.groupBy(F.shiftright("_pos", 33).alias("t")).agg(F.count(F.lit(1)).alias("n")).collect()
    )
    taken = 0
    for t, n in per_task:
        if taken + n >= k:
            limit = (t << 33) + (k - taken)
            return pos.where(F.col("_pos") < F.lit(limit)).select(*cols)
        taken += n
    return rows


def numbered(df: DataFrame, keys: Sequence[str], name: str = "rank") -> DataFrame:
    """`df` with a 1-based column `name` numbering its rows in ascending order
    of `keys` (nulls last; rows tied on every key in any order), without a
    window over one partition.

    The rows are sorted across tasks (range partitioning) and stored with
    their position id in the shared checkpoint folder; one aggregation counts
    stored rows per task (one row per task reaches the driver), and a row's
    number is its task's offset plus its position in the task."""
    from skysift.sinks.storage import materialize

    cols = df.columns
    pos = materialize(df.orderBy(*_sort_keys(keys)).withColumn("_pos", F.monotonically_increasing_id()))
    task = F.shiftright("_pos", 33)
    counts = {r["t"]: r["n"] for r in pos.groupBy(task.alias("t")).agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, acc = [], 0
    for t in range(max(counts, default=-1) + 1):
        offsets.append(acc)
        acc += counts.get(t, 0)
    if not offsets:
        return pos.select(*cols, F.lit(None).cast("long").alias(name))
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), (task + 1).cast("int"))
    return pos.select(*cols, (offset + (F.col("_pos") - F.shiftleft(task, 33)) + 1).cast("long").alias(name))


def _lerp(lo: float, hi: float, t: float) -> float:
    if lo == hi or t == 0.0:
        return lo
    return lo + (hi - lo) * t


def value_stats(columns: Sequence[str]) -> list[Column]:
    """Aggregates `exact_quantiles` needs per column (j = position in `columns`):
    count of values, of -inf and of +inf, and the finite min and max. Put them
    into an aggregation the caller runs anyway and pass the row as `stats`."""
    inf = float("inf")
    out = []
    for j, c in enumerate(columns):
        v = F.col(c).cast("double")
        ok = v.isNotNull() & ~F.isnan(v)
        fin = ok & (v > F.lit(-inf)) & (v < F.lit(inf))
        out += [
            F.count_if(ok).alias(f"_qn{j}"),
            F.count_if(v == F.lit(-inf)).alias(f"_qninf{j}"),
            F.count_if(v == F.lit(inf)).alias(f"_qpinf{j}"),
            F.min(F.when(fin, v)).alias(f"_qlo{j}"),
            F.max(F.when(fin, v)).alias(f"_qhi{j}"),
        ]
    return out


def _search(long: DataFrame, open_: dict[tuple[int, int], tuple], buckets: int) -> dict[tuple[int, int], float]:
    """Values at open (group, rank) searches, each with its (lo, hi, values below
    lo), over rows (g, v)."""
    values: dict[tuple[int, int], float] = {}
    while open_:
        for key, (lo, hi, _below) in list(open_.items()):
            if lo == hi:
                values[key] = lo
                del open_[key]
        if not open_:
            break
        # Ranges searched in this pass: (column, lo, hi) -> number.
        windows = {w: i for i, w in enumerate(sorted({(g, lo, hi) for (g, _r), (lo, hi, _b) in open_.items()}))}
        hits = [
            F.when(
                (F.col("g") == F.lit(g)) & F.col("v").between(lo, hi),
                F.struct(F.lit(i).alias("w"), _bucket(F.col("v"), lo, hi, buckets).alias("b")),
            )
            for (g, lo, hi), i in windows.items()
        ]
        # Two ranges of a column may share their border value.
        found = long.select("v", F.explode(F.array(*hits)).alias("at")).where(F.col("at").isNotNull())
        hist: dict[int, list[tuple]] = {}
        for r in (
            found.groupBy("at.w", "at.b").agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
        ).collect():
            hist.setdefault(r["w"], []).append((r["b"], r["n"], r["lo"], r["hi"]))
        for (g, rank), (lo, hi, below) in list(open_.items()):
            below, lo, hi, _n = _holding(sorted(hist[windows[g, lo, hi]]), rank + 1, below)
            open_[g, rank] = (lo, hi, below)
    return values


def values_at(df: DataFrame, column: str, positions: Sequence[int], buckets: int = BUCKETS) -> list[float]:
    """The finite values of a column at 0-based positions of their ascending order."""
    v = F.col(column).cast("double")
    rows = df.select(F.lit(0).alias("g"), v.alias("v")).where((v > float("-inf")) & (v < float("inf")))
    lo, hi = rows.agg(F.min("v"), F.max("v")).first()
    found = _search(rows, {(0, p): (lo, hi, 0) for p in positions}, buckets)
    return [found[0, p] for p in positions]


def ranked_within(df: DataFrame, groups: Sequence[str], order: Sequence[str], name: str = "rank") -> DataFrame:
    """`df` with a 1-based column `name`: each row's place in its group, in
    ascending order, and `name`_of, the size of the group. No group is gathered in
    one task: the rows are numbered as a whole, then counted from the group's
    first number. Group keys must not be null."""
    rows = numbered(df, [*groups, *order], "_row")
    starts = rows.groupBy(*groups).agg(F.min("_row").alias("_start"), F.count("*").alias(f"{name}_of"))
    return rows.join(starts, list(groups)).withColumn(name, F.col("_row") - F.col("_start") + 1).drop("_row", "_start")


def around_median(df: DataFrame, groups: Sequence[str], column: str) -> DataFrame:
    """The values of `column` near its median in each group: rank these instead of
    the whole group.

    One aggregation counts rows per coarse bucket of the number. The rows between
    the ends of the buckets with the middle of the group are returned, with the
    number of the group's rows `below` them and in all (`n`). A row for each group
    is broadcast, so groups must be few. `column` must not be null or NaN."""
    c = F.col(column)
    counts = df.groupBy(*groups, _coarse_code(c).alias("bucket")).agg(F.count("*").alias("size"), F.min(c).alias("low"), F.max(c).alias("high"))
    group = Window.partitionBy(*groups)
    below = F.sum("size").over(group.orderBy("bucket")) - F.col("size")
    counts = counts.select("*", below.alias("below"), F.sum("size").over(group).alias("n"))
    middle = (F.col("below") < F.floor((F.col("n") + 2) / 2)) & (F.col("below") + F.col("size") >= F.floor((F.col("n") + 1) / 2))
    ranges = counts.where(middle).groupBy(*groups).agg(F.min("low").alias("low"), F.max("high").alias("high"), F.min("below").alias("below"), F.first("n").alias("n"))
    near = df.select(*groups, column).join(F.broadcast(ranges), list(groups)).where(c.between(F.col("low"), F.col("high")))
    return near.drop("low", "high")


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    qs: Sequence[float],
    buckets: int = BUCKETS,
    stats=None,
) -> dict[str, dict[float, float | None]]:
    """Exact quantiles of each column with linear interpolation between order
    statistics (position q*(n-1)); null and NaN values are ignored. A column
    without values gives None.

    All columns and quantiles are refined together, so the passes do not
    multiply with the number of statistics. `stats` is a row holding the
    `value_stats` aggregates, when the caller has computed them already."""
    names = list(columns)
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(j).alias("g"), F.col(c).cast("double").alias("v")) for j, c in enumerate(names)])
        ).alias("e")
    ).select("e.g", "e.v").where(F.col("v").isNotNull() & ~F.isnan("v"))
    inf = float("inf")
    if stats is None:
        stats = df.agg(*value_stats(names)).first()
    stats = {
        j: {
            "n": stats[f"_qn{j}"],
            "n_ninf": stats[f"_qninf{j}"],
            "n_pinf": stats[f"_qpinf{j}"],
            "lo": stats[f"_qlo{j}"],
            "hi": stats[f"_qhi{j}"],
        }
        for j in range(len(names))
        if stats[f"_qn{j}"]
    }
    # Order statistics needed: (group, rank) -> value.
    values: dict[tuple[int, int], float] = {}
    # Open searches: (group, rank) -> (lo, hi, values below lo).
    open_: dict[tuple[int, int], tuple] = {}
    for g, st in stats.items():
        n = st["n"]
        for q in qs:
            pos = q * (n - 1)
            for r in {math.floor(pos), math.ceil(pos)}:
                if r < st["n_ninf"]:
                    values[(g, r)] = -inf
                elif r >= n - st["n_pinf"]:
                    values[(g, r)] = inf
                else:
                    open_[(g, r)] = (st["lo"], st["hi"], st["n_ninf"])

    values |= _search(long, open_, buckets)
    out: dict[str, dict[float, float | None]] = {}
    for j, name in enumerate(names):
        st = stats.get(j)
        res: dict[float, float | None] = {}
        for q in qs:
            if st is None or st["n"] == 0:
                res[q] = None
                continue
            pos = q * (st["n"] - 1)
            lo_r, hi_r = math.floor(pos), math.ceil(pos)
            res[q] = _lerp(values[(j, lo_r)], values[(j, hi_r)], pos - lo_r)
        out[name] = res
    return out

