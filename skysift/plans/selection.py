"""Row-level jobs: magnitudes, colours, regions, cuts and simple selections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skysift.functions.binning import bin_index as bin_index_col
from skysift.functions.boundaries import boundary_gr_rw1 as gr_boundary
from skysift.functions.boundaries import boundary_rw1_w1 as rw1_boundary
from skysift.functions.boundaries import boundary_zw1_rz as zw1_boundary
from skysift.functions.photometry import ab_magnitude, colour
from skysift.functions.selection import finite, lrg_cuts, lrg_mask, region
from skysift.plans.common import Z, catalog, merged

IDS = ("galaxy_id", "halo_id")


def flux_to_mag(spark: SparkSession, data_dir: str, flux: str = "sdss_r") -> DataFrame:
    """AB magnitude of one catalogue flux column, per row."""
    df = catalog(spark, data_dir)
    if flux not in df.columns:
        raise KeyError(f"flux column {flux!r} is not in the catalogue")
    return df.select(*IDS, F.col(flux).cast("double").alias("f_value"), ab_magnitude(flux).alias("mag"))


def colour_index(spark: SparkSession, data_dir: str, a: str = "sdss_r_mag", b: str = "wise_w1_mag") -> DataFrame:
    """Colour a - b of two magnitudes of the merged catalogue, per row."""
    return merged(spark, data_dir).select(*IDS, colour(a, b).alias("colour"))


def finite_only(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ("true_redshift_gal", "wise_w1_mag")
) -> DataFrame:
    """Rows whose chosen columns are all finite."""
    return merged(spark, data_dir).where(finite(*columns)).select(*IDS, *columns)


def region_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """North/south label of every catalogue row."""
    return catalog(spark, data_dir).select(*IDS, "dec_gal", region("dec_gal").alias("region"))


def lrg_cut_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six LRG cuts per row of the merged catalogue, three-valued."""
    cuts = lrg_cuts()
    return merged(spark, data_dir).select(*IDS, *[cuts[n].alias(n) for n in sorted(cuts)])


def lrg_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the merged catalogue that passes the LRG rule."""
    return merged(spark, data_dir).where(lrg_mask())


def lrg_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """LRGs of the northern and the southern selection, with their region: one
    pass, as no row can be in both."""
    return merged(spark, data_dir).where(lrg_mask()).select(*IDS, region("dec_gal").alias("region"))


def redshift_mag_filter(
    spark: SparkSession, data_dir: str, z_max: float = 3.0, mag_col: str = "wise_w1_mag", mag_max: float = 30.0
) -> DataFrame:
    """Rows below a redshift limit and a magnitude limit."""
    m = F.col(mag_col)
    return (
        merged(spark, data_dir)
        .where((Z() < F.lit(float(z_max))) & (m < F.lit(float(mag_max))))
        .select(*IDS, "true_redshift_gal", m.alias("mag"))
    )


def random_fraction(spark: SparkSession, data_dir: str, frac: float = 0.01) -> DataFrame:
    """Repeatable sample: catalogue rows whose stored random key is below `frac`."""
    return catalog(spark, data_dir).where(F.col("random_index") < F.lit(float(frac)))


def boundary_rw1_w1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut-d boundary at each galaxy's W1 and the galaxy's signed margin."""
    m = merged(spark, data_dir).where(F.col("dec_gal").isNotNull())
    reg = region("dec_gal")
    w = F.col("wise_w1_mag")
    b = rw1_boundary(w, reg)
    return m.select(*IDS, reg.alias("region"), b.alias("boundary"), (colour("sdss_r_mag", w) - b).alias("margin"))


def boundary_gr_rw1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut-c boundary at each galaxy's r - W1."""
    m = merged(spark, data_dir).where(F.col("dec_gal").isNotNull())
    reg = region("dec_gal")
    x = colour("sdss_r_mag", "wise_w1_mag")
    return m.select(*IDS, reg.alias("region"), x.alias("x"), gr_boundary(x, reg).alias("boundary"))


def boundary_zw1_rz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut-b boundary at each galaxy's r - z and the galaxy's margin."""
    x = colour("sdss_r_mag", "sdss_z_mag")
    b = zw1_boundary(x)
    return merged(spark, data_dir).select(
        *IDS, x.alias("x"), b.alias("boundary"), (colour("sdss_z_mag", "wise_w1_mag") - b).alias("margin")
    )


def bin_index(
    spark: SparkSession, data_dir: str, lo: float = 0.0, hi: float = 1.3, n: int = 200, closed_last: bool = True
) -> DataFrame:
    """Redshift bin of every catalogue row (last bin closed)."""
    return catalog(spark, data_dir).select(
        *IDS, Z().alias("x"), bin_index_col(Z(), lo, hi, n, closed_last).alias("bin")
    )


def bin_index_open(spark: SparkSession, data_dir: str, lo: float = 0.0, hi: float = 1.3, n: int = 200) -> DataFrame:
    """Redshift bin of every catalogue row, every bin half-open."""
    return bin_index(spark, data_dir, lo, hi, n, closed_last=False)
