"""Fluxes, AB magnitudes and colour indices.

Fluxes are in erg/s/cm^2/Hz. The AB magnitude of a flux f is
-2.5*log10(f) - 48.6 for f > 0. A zero or negative flux (non-detection or
noise) has no magnitude (null); a NaN flux stays NaN because NaN compares
greater than every number; +inf gives -inf.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The fifteen registered flux columns, in catalogue order. The magnitude of
# flux `f` is stored in column `f_mag`.
FLUX_COLUMNS: tuple[str, ...] = (
    "euclid_nisp_h",
    "euclid_nisp_h_abs",
    "lsst_g",
    "lsst_i",
    "lsst_r",
    "lsst_u",
    "lsst_y",
    "lsst_z",
    "sdss_g",
    "sdss_i",
    "sdss_r",
    "sdss_u",
    "sdss_z",
    "wise_w1",
    "wise_w2",
)

# AB zero point: a flux of 1 erg/s/cm^2/Hz has magnitude -48.6.
AB_ZERO_POINT = 48.6


def mag_name(flux: str) -> str:
    """Name of the magnitude column derived from flux column `flux`."""
    return f"{flux}_mag"


MAG_COLUMNS: tuple[str, ...] = tuple(mag_name(f) for f in FLUX_COLUMNS)


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ab_magnitude(flux: str | Column) -> Column:
    """AB magnitude of a flux Column; null when the flux is null or <= 0."""
    f = _as_col(flux).cast("double")
    return F.when(f > F.lit(0.0), F.lit(-2.5) * F.log10(f) - F.lit(AB_ZERO_POINT))


def flux_to_mag(df: DataFrame, column: str) -> DataFrame:
    """Add `column_mag` to `df`; KeyError when `column` is not in the frame."""
    if column not in df.columns:
        raise KeyError(f"flux column {column!r} is not in the catalogue; columns are {df.columns}")
    return df.withColumn(mag_name(column), ab_magnitude(column))


def with_magnitudes(df: DataFrame, fluxes: Iterable[str] = FLUX_COLUMNS) -> DataFrame:
    """Add the magnitude of every listed flux that the frame has and whose
    magnitude column is missing. Present magnitudes are never recomputed and an
    absent flux is skipped, so applying this twice changes nothing."""
    present = set(df.columns)
    missing = {
        mag_name(f): ab_magnitude(f)
        for f in fluxes
        if f in present and mag_name(f) not in present
    }
    return df.withColumns(missing) if missing else df


def missing_magnitudes(columns: Iterable[str], fluxes: Iterable[str] = FLUX_COLUMNS) -> list[str]:
    """Magnitude columns that `with_magnitudes` would add to a frame with `columns`."""
    present = set(columns)
    return [mag_name(f) for f in fluxes if f in present and mag_name(f) not in present]


def colour(a: str | Column, b: str | Column) -> Column:
    """Colour index a - b of two magnitudes (null if either is null, NaN if either is NaN)."""
    return _as_col(a) - _as_col(b)
