"""Summary statistics, colour ranges, colour-colour panels and percentiles.

Counts, means, deviations and extremes come from one aggregation. Exact
quantiles use the distributed order-statistic search of
`skysift.operators.ordered`; approximate ones use Spark's
`percentile_approx` sketch (bounded memory, one pass).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysift.functions.selection import is_finite
from skysift.operators.ordered import exact_quantiles, value_stats

SUMMARY_SCHEMA = (
    "column string, count bigint, null_count bigint, mean double, std double, min double, "
    "p25 double, p50 double, p75 double, max double"
)
QUARTILES = (0.25, 0.5, 0.75)


def _missing_as_null(c: str) -> Column:
    v = F.col(c).cast("double")
    return F.when(~F.isnan(v), v)


def summary(df: DataFrame, columns: Sequence[str], approx: bool = False, accuracy: int = 10_000) -> DataFrame:
    """One row per column: count (non-missing), null_count (null or NaN), mean,
    std (n - 1, null below two values), min, p25, p50, p75, max.

    Exact quartiles interpolate linearly between order statistics; the
    moments and the statistics the quartile search starts from come from one
    aggregation. With `approx` the quartiles come from `percentile_approx`
    (rank error about 1/accuracy of the count) in that same single pass."""
    cols = list(columns)
    vals = df.select(*[_missing_as_null(c).alias(f"c{j}") for j, c in enumerate(cols)])
    aggs = []
    for j in range(len(cols)):
        v = F.col(f"c{j}")
        aggs += [
            F.count(v).alias(f"count{j}"),
            F.count_if(v.isNull()).alias(f"nulls{j}"),
            F.avg(v).alias(f"mean{j}"),
            F.stddev_samp(v).alias(f"std{j}"),
            F.min(v).alias(f"min{j}"),
            F.max(v).alias(f"max{j}"),
        ]
        if approx:
            aggs.append(F.percentile_approx(v, list(QUARTILES), accuracy).alias(f"q{j}"))
    if approx:
        moments = vals.agg(*aggs)
        quart = {j: [F.col(f"q{j}")[i] for i in range(3)] for j in range(len(cols))}
        return moments.select(
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit(c).alias("column"),
                            F.col(f"count{j}").cast("long").alias("count"),
                            F.col(f"nulls{j}").cast("long").alias("null_count"),
                            F.col(f"mean{j}").alias("mean"),
                            F.when(F.col(f"count{j}") >= 2, F.col(f"std{j}")).alias("std"),
                            F.col(f"min{j}").alias("min"),
                            quart[j][0].alias("p25"),
                            quart[j][1].alias("p50"),
                            quart[j][2].alias("p75"),
                            F.col(f"max{j}").alias("max"),
                        )
                        for j, c in enumerate(cols)
                    ]
                )
            )
        )
    names = [f"c{j}" for j in range(len(cols))]
    row = vals.agg(*aggs, *value_stats(names)).first()
    qs = exact_quantiles(vals, names, QUARTILES, stats=row)
    rows = []
    for j, c in enumerate(cols):
        n = row[f"count{j}"]
        rows.append((
            c, n, row[f"nulls{j}"], row[f"mean{j}"], row[f"std{j}"] if n >= 2 else None, row[f"min{j}"],
            qs[f"c{j}"][0.25], qs[f"c{j}"][0.5], qs[f"c{j}"][0.75], row[f"max{j}"],
        ))
    return df.sparkSession.createDataFrame(rows, SUMMARY_SCHEMA)


def colour_ranges(df: DataFrame, colours: Mapping[str, Column]) -> DataFrame:
    """Per colour: min and max over values that are neither null nor NaN, and
    n_missing = rows where the colour is null or NaN. One aggregation."""
    names = list(colours)
    aggs = []
    for j, name in enumerate(names):
        v = colours[name]
        ok = F.when(~F.isnan(v), v)
        aggs += [F.min(ok).alias(f"min{j}"), F.max(ok).alias(f"max{j}"), F.count_if(ok.isNull()).alias(f"miss{j}")]
    return df.agg(*aggs).select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("colour"),
                        F.col(f"min{j}").alias("min"),
                        F.col(f"max{j}").alias("max"),
                        F.col(f"miss{j}").cast("long").alias("n_missing"),
                    )
                    for j, name in enumerate(names)
                ]
            )
        )
    )


def panel_points(sample: DataFrame, x: Column, y: Column, z: Column, ident: str = "galaxy_id") -> DataFrame:
    """Plottable points of a colour-colour panel: (id, x, y, z) for rows finite
    in all three, unordered."""
    pts = sample.select(F.col(ident).alias(ident), x.alias("x"), y.alias("y"), z.alias("z"))
    return pts.where(is_finite("x", "y", "z"))


def panel(sample: DataFrame, x: Column, y: Column, z: Column, ident: str = "galaxy_id") -> DataFrame:
    """`panel_points` ordered by z, then id (the drawing order)."""
    return panel_points(sample, x, y, z, ident).orderBy("z", ident)


def percentile_ranges(
    sample: DataFrame,
    panels: Mapping[str, tuple[Column, Column, Column]],
    qs: Sequence[float] = (0.01, 0.99),
    approx: bool = False,
    accuracy: int = 10_000,
) -> DataFrame:
    """p01 and p99 of the x and y axes of each panel over its plottable rows
    (finite x, y and z), from one scan of the sample per pass; exact values
    interpolate linearly, `approx` uses a one-pass sketch."""
    spark = sample.sparkSession
    keys, cols = [], []
    for name, (x, y, z) in panels.items():
        ok = is_finite(x, y, z)
        for axis, v in (("x", x), ("y", y)):
            cols.append(F.when(ok, v.cast("double")).alias(f"k{len(keys)}"))
            keys.append((name, axis))
    wide = sample.select(*cols)
    names = [f"k{j}" for j in range(len(keys))]
    if approx:
        row = wide.agg(*[F.percentile_approx(n, list(qs), accuracy).alias(n) for n in names]).first()
        rows = [(p, a, *(row[n] if row[n] is not None else [None, None])) for (p, a), n in zip(keys, names)]
    else:
        qv = exact_quantiles(wide, names, qs)
        rows = [(p, a, qv[n][qs[0]], qv[n][qs[1]]) for (p, a), n in zip(keys, names)]
    return spark.createDataFrame(rows, "panel string, axis string, p01 double, p99 double")
