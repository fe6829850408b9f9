"""Shared inputs and parameters of the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skysift.functions.photometry import MAG_COLUMNS, with_magnitudes
from skysift.functions.selection import lrg_mask
from skysift.plans.preparation import finished_catalog, is_current
from skysift.sinks.parquet import stage
from skysift.sinks.storage import exists, fresh_path
from skysift.sources.catalog import CATALOG, PHOTOMETRY, PREPARED, merged_catalog, read_table, table_path

# Redshift limit of the LRG report and its panels.
REPORT_Z_MAX = 1.3
# Size of the random-key sample drawn for the colour-colour panels.
PANEL_SAMPLE = 50_000
# Histogram axes of the report: redshift on [0, 1.3] and W1 on [14, 30], 200 bins each.
Z_BINS, MAG_BINS = 200, 200
MAG_LO, MAG_HI = 14.0, 30.0
# Redshift limit that defines the base sample of the survival studies.
BASE_Z_MAX = 3.0
# Sample order: stored random key, then galaxy and halo id, then the WISE
# fluxes (so the order is total even across rows a repeated photometry key
# has multiplied).
SAMPLE_ORDER = ("random_index", "galaxy_id", "halo_id", "wise_w1", "wise_w2")
# Magnitudes and redshift the report's statistics and colour panels read.
REPORT_VALUES = ("wise_w1_mag", "sdss_r_mag", "sdss_g_mag", "sdss_z_mag", "true_redshift_gal")

def Z() -> Column:
    """The redshift column."""
    return F.col("true_redshift_gal")


def W1() -> Column:
    """The W1 magnitude column."""
    return F.col("wise_w1_mag")


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """The folder's prepared catalogue, if it has a finished one that was made from
    the folder's raw tables as they are now, or has no raw tables."""
    path = table_path(data_dir, PREPARED)
    if not exists(spark, path):
        return None
    raw = all(exists(spark, table_path(data_dir, t)) for t in (CATALOG, PHOTOMETRY))
    return finished_catalog(spark, path) if not raw or is_current(spark, path, data_dir) else None


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue without photometry from other tables. Only a folder without
    the raw table gives the rows of its prepared catalogue, which are merged
    rows: one for each match in the photometry."""
    prepared = None if exists(spark, table_path(data_dir, CATALOG)) else _prepared(spark, data_dir)
    if prepared is None:
        return read_table(spark, data_dir, CATALOG)
    return prepared.drop("wise_w1", "wise_w2", *MAG_COLUMNS)


def merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue with WISE photometry and all 15 AB magnitudes: as prepared,
    or else joined from the raw tables."""
    prepared = _prepared(spark, data_dir)
    return merged_catalog(spark, data_dir) if prepared is None else with_magnitudes(prepared)


def lrg() -> Column:
    return lrg_mask()


def lrg_report_rows(spark: SparkSession, data_dir: str, z_max: float = REPORT_Z_MAX) -> DataFrame:
    """LRGs with redshift below `z_max` (the report's selection S)."""
    return merged(spark, data_dir).where(Z() < F.lit(z_max)).where(lrg())


def staged_report_rows(spark: SparkSession, data_dir: str, columns=REPORT_VALUES + SAMPLE_ORDER) -> DataFrame:
    """The report's selection (LRGs with z < 1.3), narrowed to `columns`,
    written once as Parquet under the working folder and read back.

    For jobs that pass over the selection several times (exact quantiles, the
    ordered search for a sample): each pass over the plan itself would repeat
    the catalogue scan and the shuffle join with the photometry; the staged
    copy holds about a tenth of the rows and a few columns."""
    rows = lrg_report_rows(spark, data_dir).select(*dict.fromkeys(columns))
    return stage(rows, fresh_path(spark, "lrg_selection"))
