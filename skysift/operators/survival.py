"""Fractions of a base sample that survive redshift and magnitude limits.

A naive grid runs one count per (limit, limit, sample) cell. Here each row is
binned once to the first limit it passes on each axis (the comparison is
strict: x < limit), the catalogue is aggregated to at most
(n_z + 1) x (n_mag + 1) cells in one pass, and the survival counts are
prefix sums over that small table: a row that passes limit i also passes
every larger limit. Cells are expanded to the limits they pass only after
the aggregation, so the expansion is bounded by the grid, not the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skysift.functions.binning import first_below
from skysift.sinks.storage import materialize

Z_LIMITS: tuple[float, ...] = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0)
MAG_LIMITS: tuple[float, ...] = tuple(float(m) for m in range(14, 31))


def survival(
    df: DataFrame,
    z: str | Column,
    mag: str | Column,
    samples: Mapping[str, tuple[Column, Column]],
    z_limits: Sequence[float] = Z_LIMITS,
    mag_limits: Sequence[float] = MAG_LIMITS,
    modes: Sequence[str] = ("z", "mag", "grid"),
) -> DataFrame:
    """Survival counts per sample.

    `samples` maps a sample name to (member, base_member) boolean Columns: n
    counts members passing the limits, n_base counts base members. Modes:
    'z' gives one row per redshift limit (mag_max null), 'mag' one row per
    magnitude limit (z_max null), 'grid' one row per pair.

    Output: (sample, z_max, mag_max, n, n_base, fraction); fraction is null
    when n_base is 0. A null or NaN value passes no limit."""
    z_limits = [float(v) for v in z_limits]
    mag_limits = [float(v) for v in mag_limits]
    zc = F.col(z) if isinstance(z, str) else z
    mc = F.col(mag) if isinstance(mag, str) else mag
    names = list(samples)
    aggs = []
    for j, name in enumerate(names):
        member, base = samples[name]
        aggs.append(F.count_if(F.coalesce(member, F.lit(False))).alias(f"n{j}"))
        aggs.append(F.count_if(F.coalesce(base, F.lit(False))).alias(f"b{j}"))
    cells = df.groupBy(
        first_below(zc, z_limits).alias("iz"), first_below(mc, mag_limits).alias("im")
    ).agg(*aggs)

    nz, nm = len(z_limits), len(mag_limits)
    # Targets each cell contributes to: the base total, and every limit it passes.
    targets = [F.struct(F.lit("base").alias("mode"), F.lit(None).cast("int").alias("gz"), F.lit(None).cast("int").alias("gm"))]
    seq_z = F.sequence(F.col("iz"), F.lit(nz - 1))
    seq_m = F.sequence(F.col("im"), F.lit(nm - 1))
    if "z" in modes:
        targets.append(
            F.when(
                F.col("iz").isNotNull(),
                F.transform(seq_z, lambda g: F.struct(F.lit("z").alias("mode"), g.alias("gz"), F.lit(None).cast("int").alias("gm"))),
            )
        )
    if "mag" in modes:
        targets.append(
            F.when(
                F.col("im").isNotNull(),
                F.transform(seq_m, lambda g: F.struct(F.lit("mag").alias("mode"), F.lit(None).cast("int").alias("gz"), g.alias("gm"))),
            )
        )
    if "grid" in modes:
        targets.append(
            F.when(
                F.col("iz").isNotNull() & F.col("im").isNotNull(),
                F.flatten(
                    F.transform(
                        seq_z,
                        lambda gz: F.transform(
                            seq_m, lambda gm: F.struct(F.lit("grid").alias("mode"), gz.alias("gz"), gm.alias("gm"))
                        ),
                    )
                ),
            )
        )
    empty = F.array().cast("array<struct<mode:string,gz:int,gm:int>>")
    arrays = [F.array(targets[0])] + [F.coalesce(t, empty) for t in targets[1:]]
    spread = cells.select(
        F.explode(F.concat(*arrays)).alias("t"), *[F.col(f"n{j}") for j in range(len(names))], *[F.col(f"b{j}") for j in range(len(names))]
    ).select("t.mode", "t.gz", "t.gm", *[f"n{j}" for j in range(len(names))], *[f"b{j}" for j in range(len(names))])

    # Zero rows for every target, so limits no row passes still appear.
    spark = df.sparkSession
    zero_rows = [("base", None, None)]
    if "z" in modes:
        zero_rows += [("z", i, None) for i in range(nz)]
    if "mag" in modes:
        zero_rows += [("mag", None, i) for i in range(nm)]
    if "grid" in modes:
        zero_rows += [("grid", i, m) for i in range(nz) for m in range(nm)]
    zeros = spark.createDataFrame(zero_rows, "mode string, gz int, gm int").select(
        "mode", "gz", "gm", *[F.lit(0).cast("long").alias(f"n{j}") for j in range(len(names))],
        *[F.lit(0).cast("long").alias(f"b{j}") for j in range(len(names))]
    )
    sums = spread.unionByName(zeros).groupBy("mode", "gz", "gm").agg(
        *[F.sum(f"n{j}").alias(f"n{j}") for j in range(len(names))],
        *[F.sum(f"b{j}").alias(f"b{j}") for j in range(len(names))],
    )
    whole = Window.partitionBy()
    for j in range(len(names)):
        sums = sums.withColumn(f"base{j}", F.max(F.when(F.col("mode") == "base", F.col(f"b{j}"))).over(whole))
    per_sample = sums.where(F.col("mode") != "base").select(
        "gz",
        "gm",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("sample"), F.col(f"n{j}").alias("n"), F.col(f"base{j}").alias("n_base"))
                    for j, name in enumerate(names)
                ]
            )
        ).alias("s"),
    )
    zl = F.array(*[F.lit(v) for v in z_limits])
    ml = F.array(*[F.lit(v) for v in mag_limits])
    return per_sample.select(
        F.col("s.sample").alias("sample"),
        F.when(F.col("gz").isNotNull(), F.element_at(zl, F.col("gz") + 1)).alias("z_max"),
        F.when(F.col("gm").isNotNull(), F.element_at(ml, F.col("gm") + 1)).alias("mag_max"),
        F.col("s.n").cast("long").alias("n"),
        F.coalesce(F.col("s.n_base"), F.lit(0)).cast("long").alias("n_base"),
        F.try_divide(F.col("s.n").cast("double"), F.nullif(F.col("s.n_base"), F.lit(0)).cast("double")).alias("fraction"),
    )


def survival_by_group(
    df: DataFrame,
    group: str | Column,
    members: Mapping[str, Column],
    z: str | Column,
    mag: str | Column,
    z_limits: Sequence[float] = Z_LIMITS,
    mag_limits: Sequence[float] = MAG_LIMITS,
    modes: Sequence[str] = ("z", "mag", "grid"),
) -> DataFrame:
    """Survival counts within each value of `group`; every row of `df` is in
    the base of its group.

    `members` maps a sample name to a boolean Column (rows of the sample).
    Rows are aggregated once to (group, first z limit passed, first magnitude
    limit passed) cells, so the shuffle carries at most
    groups x (n_z + 1) x (n_mag + 1) rows per task; the cells are then
    spread to the limits they pass. Every group that has rows gets every
    limit, with n = 0 where no row passes.

    Output: (group, sample, z_max, mag_max, n, n_base, fraction), with z_max
    null on rows of a magnitude limit alone and mag_max null on rows of a
    redshift limit alone. A null or NaN value passes no limit."""
    z_limits = [float(v) for v in z_limits]
    mag_limits = [float(v) for v in mag_limits]
    zc = F.col(z) if isinstance(z, str) else z
    mc = F.col(mag) if isinstance(mag, str) else mag
    gc = F.col(group) if isinstance(group, str) else group
    names = list(members)
    ns = [f"n{j}" for j in range(len(names))]
    # The cell table feeds the spread, the zero rows and the bases; it is
    # bin-sized, so it is stored once and the catalogue is read once.
    cells = materialize(
        df.groupBy(
            gc.alias("group"), first_below(zc, z_limits).alias("iz"), first_below(mc, mag_limits).alias("im")
        ).agg(
            *[F.count_if(F.coalesce(members[name], F.lit(False))).alias(ns[j]) for j, name in enumerate(names)],
            F.count(F.lit(1)).alias("b"),
        )
    )
    nz, nm = len(z_limits), len(mag_limits)
    target = "struct<mode:string,gz:int,gm:int>"
    spreads = []
    if "z" in modes:
        spreads.append(
            F.when(
                F.col("iz").isNotNull(),
                F.transform(F.sequence(F.col("iz"), F.lit(nz - 1)), lambda g: F.struct(
                    F.lit("z").alias("mode"), g.alias("gz"), F.lit(None).cast("int").alias("gm"))),
            )
        )
    if "mag" in modes:
        spreads.append(
            F.when(
                F.col("im").isNotNull(),
                F.transform(F.sequence(F.col("im"), F.lit(nm - 1)), lambda g: F.struct(
                    F.lit("mag").alias("mode"), F.lit(None).cast("int").alias("gz"), g.alias("gm"))),
            )
        )
    if "grid" in modes:
        spreads.append(
            F.when(
                F.col("iz").isNotNull() & F.col("im").isNotNull(),
                F.flatten(F.transform(F.sequence(F.col("iz"), F.lit(nz - 1)), lambda gz: F.transform(
                    F.sequence(F.col("im"), F.lit(nm - 1)),
                    lambda gm: F.struct(F.lit("grid").alias("mode"), gz.alias("gz"), gm.alias("gm"))))),
            )
        )
    empty = F.array().cast(f"array<{target}>")
    spread = cells.select(
        "group", "b", *ns, F.explode(F.concat(empty, *[F.coalesce(t, empty) for t in spreads])).alias("t")
    ).select("group", "t.mode", "t.gz", "t.gm", *ns)

    # Every target of every group that has rows, with n = 0, generated from
    # the bin-sized cell table (no join): limits no row passes still appear.
    all_targets = []
    if "z" in modes:
        all_targets += [("z", i, None) for i in range(nz)]
    if "mag" in modes:
        all_targets += [("mag", None, i) for i in range(nm)]
    if "grid" in modes:
        all_targets += [("grid", i, m) for i in range(nz) for m in range(nm)]
    lit_targets = F.array(*[
        F.struct(F.lit(mo).alias("mode"), F.lit(gz).cast("int").alias("gz"), F.lit(gm).cast("int").alias("gm"))
        for mo, gz, gm in all_targets
    ])
    bases = cells.groupBy("group").agg(F.sum("b").alias("n_base"))
    zeros = bases.select("group", F.explode(lit_targets).alias("t")).select(
        "group", "t.mode", "t.gz", "t.gm", *[F.lit(0).cast("long").alias(n) for n in ns]
    )
    sums = spread.unionByName(zeros).groupBy("group", "mode", "gz", "gm").agg(*[F.sum(n).alias(n) for n in ns])
    # One row per group: the join is between two bin-sized tables, null-safe
    # so that rows with a null group keep their own base.
    bases = bases.withColumnRenamed("group", "base_group")
    sums = sums.join(bases, sums["group"].eqNullSafe(bases["base_group"])).drop("base_group")
    per_sample = sums.select(
        "group", "gz", "gm", "n_base",
        F.explode(F.array(*[F.struct(F.lit(name).alias("sample"), F.col(ns[j]).alias("n"))
                            for j, name in enumerate(names)])).alias("s"),
    )
    zl = F.array(*[F.lit(v) for v in z_limits])
    ml = F.array(*[F.lit(v) for v in mag_limits])
    return per_sample.select(
        "group",
        F.col("s.sample").alias("sample"),
        F.when(F.col("gz").isNotNull(), F.element_at(zl, F.col("gz") + 1)).alias("z_max"),
        F.when(F.col("gm").isNotNull(), F.element_at(ml, F.col("gm") + 1)).alias("mag_max"),
        F.col("s.n").cast("long").alias("n"),
        F.col("n_base").cast("long").alias("n_base"),
        F.try_divide(F.col("s.n").cast("double"), F.nullif(F.col("n_base"), F.lit(0)).cast("double")).alias("fraction"),
    )
