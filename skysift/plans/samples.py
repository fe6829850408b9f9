"""Samples drawn by the stored random key: fractions, first-k rows, composed
loads and the colour-colour panel sample.

The random key is stored with every galaxy, so a sample is repeatable and
nested (a smaller fraction is contained in a larger one). Never replace it
with `DataFrame.sample`, which draws new random numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skysift.functions.selection import all_of, apply_lrg_cuts, lrg_mask
from skysift.operators.ordered import key_bound, numbered, smallest_rows
from skysift.plans.common import (
    BASE_Z_MAX,
    PANEL_SAMPLE,
    REPORT_VALUES,
    REPORT_Z_MAX,
    SAMPLE_ORDER,
    Z,
    catalog,
    merged,
)
from skysift.sinks.parquet import stage
from skysift.sinks.storage import fresh_path

# Columns of the survival study's base sample.
SURVIVAL_COLUMNS = (
    "ra_gal", "dec_gal", "abs_mag_r01", "euclid_nisp_h_mag", "sdss_r_mag", "sdss_g_mag", "sdss_z_mag",
    "sdss_i_mag", "wise_w1_mag", "wise_w2_mag", "true_redshift_gal", "random_index",
)
# Columns the LRG report loads.
REPORT_COLUMNS = ("dec_gal", "sdss_r_mag", "sdss_g_mag", "sdss_z_mag", "wise_w1_mag", "true_redshift_gal", "random_index")


def first_rows(df: DataFrame, n: int, keys: Sequence[str] = SAMPLE_ORDER) -> DataFrame:
    """The n rows first in key order (exact, distributed), unordered."""
    return smallest_rows(df, n, [k for k in keys if k in df.columns])


def first_merged_rows(spark: SparkSession, data_dir: str, n: int, condition: Column | None = None) -> DataFrame:
    """The n rows of the merged catalogue first in key order, among those that
    meet a condition on catalogue columns.

    The left join with the photometry drops no catalogue row, so the n rows
    come from catalogue rows whose random key is at most that of the n-th one.
    Only those are joined, ties on the key included."""
    rows, joined = catalog(spark, data_dir), merged(spark, data_dir)
    if condition is not None:
        rows, joined = rows.where(condition), joined.where(condition)
    bound = key_bound(rows, n, "random_index")
    return first_rows(joined if bound is None else joined.where(bound), n)


def first_chosen_rows(
    spark: SparkSession, data_dir: str, n: int, choose: Callable[[DataFrame], DataFrame], reach: int = 16
) -> DataFrame:
    """The n rows first in key order among those that `choose`, which works row
    by row, keeps of the merged catalogue.

    How many rows pass is only known after the join. So the `reach` * n
    catalogue rows of smallest random key are joined first, and eight times as
    many whenever fewer than n of them pass, up to the whole catalogue. The
    rows that pass are stored for the ordered search."""
    rows, joined = catalog(spark, data_dir), merged(spark, data_dir)
    while True:
        bound = key_bound(rows, reach * n, "random_index")
        chosen = stage(choose(joined if bound is None else joined.where(bound)), fresh_path(spark, "chosen_rows"))
        if bound is None or chosen.count() >= n:
            return first_rows(chosen, n)
        reach *= 8


def panel_sample(spark: SparkSession, data_dir: str, n: int = PANEL_SAMPLE) -> DataFrame:
    """The n LRGs with z < 1.3 of smallest random key (null keys excluded)."""
    return first_chosen_rows(
        spark,
        data_dir,
        n,
        lambda rows: rows.where((Z() < F.lit(REPORT_Z_MAX)) & lrg_mask() & F.col("random_index").isNotNull()).select(
            *dict.fromkeys(REPORT_VALUES + SAMPLE_ORDER)
        ),
    )


def topk_random(spark: SparkSession, data_dir: str, k: int = 50_000) -> DataFrame:
    """The k catalogue rows of smallest random key, ranked 1..k."""
    df = catalog(spark, data_dir)
    keys = ["random_index", "galaxy_id", "halo_id"]
    return numbered(smallest_rows(df, k, keys), keys)


def load_query(
    spark: SparkSession,
    data_dir: str,
    filters: Sequence[Column] | None = None,
    select: Sequence[str] = REPORT_COLUMNS,
    prepare: Callable[[DataFrame], DataFrame] | None = apply_lrg_cuts,
    n: int = 50_000,
) -> DataFrame:
    """Composed load over the merged catalogue: filters (on every column), then
    the selected columns, then `prepare` (row by row; it sees only those), then the n
    rows of smallest random key (null keys last), returned in that order."""
    filters = list(filters) if filters is not None else [Z() < F.lit(REPORT_Z_MAX)]
    m = merged(spark, data_dir)
    missing = [c for c in select if c not in m.columns]
    if missing:
        raise ValueError(f"selected columns {missing} are not in the catalogue")
    if prepare is not None:
        # Resolve the step against the selected columns alone (analysis only, no job).
        try:
            prepare(m.select(*select)).schema
        except Exception as exc:
            raise ValueError(f"the prepare step needs columns outside the selection {list(select)}: {exc}") from exc
    carry = [k for k in SAMPLE_ORDER if k not in select]

    def choose(rows: DataFrame) -> DataFrame:
        rows = rows.where(all_of([F.lit(True), *filters])).select(*select, *carry)
        return rows if prepare is None else prepare(rows)

    top = first_chosen_rows(spark, data_dir, n, choose)
    return top.orderBy(*[F.col(k).asc_nulls_last() for k in SAMPLE_ORDER]).select(*select)


def head_ordered(spark: SparkSession, data_dir: str, n: int = 1_000_000, z_max: float = BASE_Z_MAX) -> DataFrame:
    """The first n rows with z < z_max in random-key order, survival columns only."""
    top = first_merged_rows(spark, data_dir, n, Z() < F.lit(z_max))
    return top.orderBy(*[F.col(k).asc_nulls_last() for k in SAMPLE_ORDER]).select(*SURVIVAL_COLUMNS)


def _fraction_for(df: DataFrame, n: int) -> float | None:
    total = df.count()
    return None if total == 0 else min(n / total, 1.0)


def sample_after_prepare(
    spark: SparkSession,
    data_dir: str,
    n: int = 50_000,
    prepare: Callable[[DataFrame], DataFrame] = apply_lrg_cuts,
) -> DataFrame:
    """Prepare, then keep random_index < min(n / rows before prepare, 1)."""
    m = merged(spark, data_dir)
    frac = _fraction_for(m, n)
    if frac is None:
        return m.limit(0)
    return prepare(m).where(F.col("random_index") < F.lit(frac))


def sample_before_prepare(
    spark: SparkSession,
    data_dir: str,
    n: int = 50_000,
    prepare: Callable[[DataFrame], DataFrame] = apply_lrg_cuts,
) -> DataFrame:
    """Keep random_index < min(n / rows, 1) first, then prepare."""
    m = merged(spark, data_dir)
    frac = _fraction_for(m, n)
    if frac is None:
        return m.limit(0)
    return prepare(m.where(F.col("random_index") < F.lit(frac)))


def survival_base(spark: SparkSession, data_dir: str, n_rows: int = 1_000_000, z_max: float = BASE_Z_MAX) -> DataFrame:
    """The survival study's base: the n_rows rows with z < z_max and a random
    key in [0, 1] of smallest key, with an `lrg` flag."""
    key = F.col("random_index")
    inside = (Z() < F.lit(z_max)) & (key >= F.lit(0.0)) & (key <= F.lit(1.0))
    return first_merged_rows(spark, data_dir, n_rows, inside).withColumn("lrg", lrg_mask())
