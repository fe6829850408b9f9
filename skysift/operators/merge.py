"""Left join of extra photometry onto the catalogue, and a check of the join.

The join key is (galaxy_id, halo_id). Both tables grow with the catalogue,
so this is a shuffle (sort-merge) join on both keys: the host-halo skew does
not matter because galaxy_id spreads the hot halo over all partitions, and
adaptive execution splits a partition that still comes out skewed (for
example many copies of one row).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JOIN_KEYS: tuple[str, ...] = ("galaxy_id", "halo_id")


def merge_extra(
    base: DataFrame,
    extra: DataFrame,
    keys: Sequence[str] = JOIN_KEYS,
    suffix: str = "_right",
) -> DataFrame:
    """Every base row joined with each extra row of equal keys, or kept once
    with null extra columns when none matches. Null keys never match; nothing
    is deduplicated. Extra columns whose names clash with base columns get
    `suffix`. Key columns appear once, first."""
    keys = list(keys)
    missing = [k for k in keys if k not in base.columns or k not in extra.columns]
    if missing:
        raise ValueError(f"join keys {missing} are missing from one of the tables")
    renames = {c: c + suffix for c in extra.columns if c not in keys and c in base.columns}
    if renames:
        extra = extra.withColumnsRenamed(renames)
    return base.join(extra, on=keys, how="left")


def match_report(base: DataFrame, extra: DataFrame, keys: Sequence[str] = JOIN_KEYS) -> DataFrame:
    """One-row summary of what `merge_extra` does with these tables.

    Both sides are first reduced to one row per key with its multiplicity
    (partial aggregation before the shuffle, which also absorbs copies of a
    row), then joined once with a full outer join.
    """
    keys = list(keys)
    nb = base.groupBy(*keys).agg(F.count(F.lit(1)).alias("nb"))
    ne = extra.groupBy(*keys).agg(F.count(F.lit(1)).alias("ne"))
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    j = nb.join(ne, on=keys, how="full_outer").select(
        "nb", "ne", null_key.alias("null_key")
    )
    in_base = F.col("nb").isNotNull()
    ne0 = F.coalesce(F.col("ne"), F.lit(0))
    return j.agg(
        F.sum(F.when(in_base, F.col("nb"))).alias("n_catalog"),
        F.sum(F.when(in_base, F.col("nb") * F.greatest(ne0, F.lit(1)))).alias("n_merged"),
        F.sum(F.when(in_base & (ne0 >= 1), F.col("nb"))).alias("n_matched"),
        F.sum(F.when(in_base & (ne0 == 0), F.col("nb"))).alias("n_unmatched"),
        F.sum(F.when(in_base & (ne0 >= 2), F.col("nb"))).alias("n_multi"),
        F.sum(F.when(~in_base, F.col("ne"))).alias("n_photometry_orphans"),
        F.sum(F.when(F.col("ne").isNotNull() & F.col("null_key"), F.col("ne"))).alias("n_null_key"),
    ).select(
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in (
                "n_catalog",
                "n_merged",
                "n_matched",
                "n_unmatched",
                "n_multi",
                "n_photometry_orphans",
                "n_null_key",
            )
        ]
    )
