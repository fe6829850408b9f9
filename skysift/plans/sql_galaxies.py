"""SQL twins of the studies of galaxies, for DuckDB, as in `sql`."""

from __future__ import annotations

from skysift.functions.photometry import FLUX_COLUMNS
from skysift.plans.sql import (
    _IN_PART,
    _PARTS,
    HIST1D_REDSHIFT_SQL,
    HIST2D_MAG_Z_SQL,
    LRG_RULE,
    MERGED_CTE,
    SURVIVAL_GRID_SQL,
    _edges,
    _inside,
    _mag,
)

_MEAN = "avg({0}) FILTER (WHERE isfinite({0})) AS {0}"
_CLEAN = (
    "w AS (SELECT galaxy_id, halo_id, count(*) AS k, " + ", ".join(_MEAN.format(f) for f in ("wise_w1", "wise_w2")) + " FROM "
    "(SELECT DISTINCT * FROM wise_photometry WHERE galaxy_id IS NOT NULL AND halo_id IS NOT NULL) GROUP BY ALL), "
    "g AS (SELECT DISTINCT ON (galaxy_id, halo_id) * FROM galaxy_catalog), "
    "c0 AS (SELECT g.*, w.wise_w1, w.wise_w2, COALESCE(w.k, 0) AS n_measurements FROM g LEFT JOIN w USING (galaxy_id, halo_id)), "
    "c AS (SELECT *, " + ", ".join(f"{_mag(f)} AS {f}_mag" for f in FLUX_COLUMNS) + " FROM c0)"
)
CLEAN_CATALOG_SQL = f"WITH {_CLEAN} SELECT * FROM c"

_GALAXIES = (
    f"a AS (SELECT galaxy_id, halo_id, first(random_index) AS random_index, first(true_redshift_gal) AS z, first(abs_mag_r01) AS mag, "
    f"bool_or({LRG_RULE}) AS is_lrg FROM m GROUP BY ALL)"
)
HALO_OCCUPATION_SQL = (
    f"WITH {MERGED_CTE}, {_GALAXIES}, h AS (SELECT halo_id, count(*) AS k, count(*) FILTER (WHERE is_lrg) AS l FROM a GROUP BY ALL) "
    "SELECT k AS n_galaxies, count(*) AS n_halos, sum(l)::BIGINT AS n_lrg, count(*) FILTER (WHERE l > 0) AS n_halos_with_lrg, "
    "sum(l) / count(*) AS mean_lrg FROM h GROUP BY ALL"
)
TOMOGRAPHIC_BINS_SQL = (
    f"WITH {MERGED_CTE}, s AS (SELECT true_redshift_gal AS z FROM m WHERE isfinite(true_redshift_gal) AND true_redshift_gal < 1.3e0 AND {LRG_RULE}), "
    "r AS (SELECT z, row_number() OVER (ORDER BY z) - 1 AS p, count(*) OVER () AS n FROM s), "
    "e AS (SELECT i, z FROM range(11) t(i) JOIN r ON p = least(i * n // 10, n - 1)), "
    "b AS (SELECT e.i::INT AS bin, e.z AS z_lo, f.z AS z_hi FROM e JOIN e f ON f.i = e.i + 1 ) "
    "SELECT bin, z_lo, z_hi, count(s.z) AS count, avg(s.z) AS mean_z FROM b "
    "LEFT JOIN s ON s.z >= z_lo AND (s.z < z_hi OR (bin = 9 AND s.z = z_hi)) GROUP BY ALL"
)


def _list(name: str, values: tuple[float, ...]) -> str:
    rows = ", ".join(f"({i}, {lo!r}::DOUBLE, {hi!r}::DOUBLE)" for i, (lo, hi) in enumerate(zip(values, values[1:])))
    return f"{name}(i, lo, hi) AS (VALUES {rows})"


LUMINOSITY_SELECTION_SQL = (
    f"WITH {MERGED_CTE}, {_list('x', (0.0, 0.1, 0.2, 0.4, 0.7, 1.1, 1.7, 3.0))}, "
    f"{_list('y', (-26.0, -24.0, -23.0, -22.0, -21.5, -21.0, -20.0, -18.0, -14.0))}, "
    f"s AS (SELECT true_redshift_gal AS z, abs_mag_r01 AS v, {LRG_RULE} AS lrg FROM m), "
    "c AS (SELECT x.i AS bx, y.i AS \"by\", x.lo AS x_lo, x.hi AS x_hi, y.lo AS y_lo, y.hi AS y_hi, count(s.z) AS count, "
    "count(*) FILTER (WHERE s.lrg) AS n_lrg FROM x CROSS JOIN y "
    f"LEFT JOIN s ON {_inside('s.z', 'x', 7)} AND {_inside('s.v', 'y', 8)} GROUP BY ALL) "
    "SELECT *, n_lrg / nullif(count, 0) AS fraction FROM c"
)

_PLACED = (
    "p AS (SELECT DISTINCT ON (galaxy_id, halo_id) galaxy_id, halo_id, ra_gal, dec_gal, true_redshift_gal AS z FROM m "
    f"WHERE true_redshift_gal < 1.3e0 AND {LRG_RULE} AND isfinite(ra_gal) AND dec_gal BETWEEN -90 AND 90)"
)
LRG_PAIR_COUNTS_SQL = (
    f"WITH {MERGED_CTE}, {_PLACED}, {_edges('e', '0e0', '1e0', 10)}, "
    "d AS (SELECT 2 * degrees(asin(least(1, sqrt(sin(radians(b.dec_gal - a.dec_gal) / 2) ** 2 + "
    "cos(radians(a.dec_gal)) * cos(radians(b.dec_gal)) * sin(radians(b.ra_gal - a.ra_gal) / 2) ** 2)))) AS s "
    "FROM p a JOIN p b ON (a.galaxy_id, a.halo_id) < (b.galaxy_id, b.halo_id)) "
    f"SELECT e.i AS bin, e.lo, e.hi, count(d.s) AS n_pairs FROM e LEFT JOIN d ON {_inside('d.s', 'e', 10)} GROUP BY ALL"
)

CONTROL_SAMPLE_SQL = (
    f"WITH {MERGED_CTE}, {_GALAXIES}, {_edges('ez', '0e0', '3e0', 30)}, {_edges('em', '-26e0', '-14e0', 24)}, "
    "r AS (SELECT a.*, ez.i AS bz, em.i AS bm, row_number() OVER (PARTITION BY ez.i, em.i, is_lrg ORDER BY random_index, galaxy_id, halo_id) AS k "
    f"FROM a JOIN ez ON {_inside('a.z', 'ez', 30)} JOIN em ON {_inside('a.mag', 'em', 24)} WHERE random_index BETWEEN 0 AND 1) "
    "SELECT a.galaxy_id, a.halo_id, o.galaxy_id AS control_galaxy_id, o.halo_id AS control_halo_id FROM a "
    "LEFT JOIN r ON r.galaxy_id = a.galaxy_id AND r.halo_id = a.halo_id "
    "LEFT JOIN r o ON o.bz = r.bz AND o.bm = r.bm AND o.k = r.k AND NOT o.is_lrg WHERE a.is_lrg"
)

REDSHIFT_COVARIANCE_SQL = (
    f"WITH {MERGED_CTE}, {_PLACED}, {_edges('e', '0e0', '1.3e0', 12)}, "
    "s AS (SELECT e.i, floor((ra_gal - 360 * floor(ra_gal / 360)) / 10) AS px, floor(dec_gal / 10) AS py FROM p "
    f"JOIN e ON {_inside('p.z', 'e', 12)}), k AS (SELECT DISTINCT px, py FROM s), "
    "v AS (SELECT e.i, k.px, k.py, (SELECT count(*) FROM s) AS n, (SELECT count(*) FROM k) AS kk FROM e CROSS JOIN k), "
    "t AS (SELECT v.i, v.px, v.py, v.kk, count(*) FILTER (WHERE s.i = v.i AND NOT (s.px = v.px AND s.py = v.py)) / "
    "nullif(count(*) FILTER (WHERE NOT (s.px = v.px AND s.py = v.py)), 0) AS f FROM v CROSS JOIN s GROUP BY ALL), "
    "o AS (SELECT *, f - avg(f) OVER (PARTITION BY i) AS d FROM t), "
    "c AS (SELECT a.i, b.i AS j, (a.kk - 1) / a.kk * sum(a.d * b.d) AS c FROM o a JOIN o b USING (px, py) WHERE a.kk >= 2 GROUP BY a.i, b.i, a.kk) "
    "SELECT e.i AS bin_i, f.i AS bin_j, (SELECT count(*) FROM s WHERE s.i = e.i) / nullif((SELECT count(*) FROM s), 0) AS share_i, "
    "c.c AS covariance FROM e CROSS JOIN e f LEFT JOIN c ON c.i = e.i AND c.j = f.i"
)


def _shifted(column: str) -> str:
    return LRG_RULE.replace(column, f"({column} + shift)")


CALIBRATION_SENSITIVITY_SQL = (
    f"WITH {MERGED_CTE}, k(shift) AS (VALUES (-0.05e0), (-0.02e0), (-0.01e0), (0.01e0), (0.02e0), (0.05e0)), s AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS mag_col, shift, true_redshift_gal AS z, {LRG_RULE} AS a, {_shifted(c)} AS b FROM m CROSS JOIN k"
        for c in ("sdss_g_mag", "sdss_r_mag", "sdss_z_mag", "wise_w1_mag")
    )
    + ") SELECT mag_col, shift, count(*) FILTER (WHERE b) AS n_lrg, count(*) FILTER (WHERE b AND NOT a) AS n_gained, "
    "count(*) FILTER (WHERE a AND NOT b) AS n_lost, avg(z) FILTER (WHERE b AND isfinite(z)) AS mean_z FROM s GROUP BY ALL"
)

PHOTOMETRY_OFFSETS_SQL = (
    "WITH g AS (SELECT DISTINCT ON (galaxy_id, halo_id) * FROM galaxy_catalog), s AS ("
    + " UNION ALL ".join(f"SELECT '{b}' AS band, {_mag(f'sdss_{b}')} AS s, {_mag(f'lsst_{b}')} AS l FROM g" for b in "ugriz")
    + "), d AS (SELECT band, floor(l)::INT AS mag, s - l AS d FROM s WHERE isfinite(s) AND isfinite(l)), "
    "o AS (SELECT *, median(d) OVER (PARTITION BY band, mag) AS o FROM d), "
    "a AS (SELECT *, abs(d - o) AS a, median(abs(d - o)) OVER (PARTITION BY band, mag) AS m FROM o) "
    "SELECT band, mag, count(*) AS n, o AS offset, m AS scatter, count(*) FILTER (WHERE a > 7.5e0 * m) AS n_outliers FROM a GROUP BY ALL"
)

_STORED = MERGED_CTE.replace("FROM m0)", "FROM m0 WHERE random_index BETWEEN 0 AND 1)")


def _on_stored(sql: str) -> str:
    """A query of the merged catalogue, on the rows that a layout stores."""
    return sql.replace(MERGED_CTE, _STORED)


PREPARED_STUDY_SQL = (
    f"SELECT 'lrg_redshift' AS result, bin AS ix, NULL AS iy, count FROM ({_on_stored(HIST1D_REDSHIFT_SQL)}) UNION ALL "
    f"SELECT 'lrg_mag_redshift', bx, \"by\", count FROM ({_on_stored(HIST2D_MAG_Z_SQL)}) UNION ALL "
    f"SELECT 'survival_' || sample, (2 * z_max - 1)::INT, (mag_max - 14)::INT, n FROM ({_on_stored(SURVIVAL_GRID_SQL)})"
)
CATALOG_INGEST_SQL = (
    f"WITH {_PARTS}, g AS (SELECT galaxy_id, halo_id, count(*) AS n_copies, first(random_index) AS random_index FROM galaxy_catalog GROUP BY ALL) "
    f"SELECT galaxy_id, halo_id, n_copies, random_index, p.i AS part FROM g t LEFT JOIN p ON {_IN_PART}"
)
PHOTOMETRY_STORE_SQL = (
    "SELECT galaxy_id, halo_id, sum(n)::BIGINT AS n_rows, count(*) AS n_measurements FROM (SELECT *, count(*) AS n FROM wise_photometry "
    "WHERE galaxy_id IS NOT NULL AND halo_id IS NOT NULL GROUP BY ALL) GROUP BY ALL"
)
LIVE_LRG_LIST_SQL = f"WITH {_CLEAN} SELECT galaxy_id, halo_id, wise_w1_mag, n_measurements FROM c WHERE {LRG_RULE}"
CATALOG_UPGRADE_SQL = f"WITH {MERGED_CTE} " + " UNION ALL ".join(
    f"SELECT bucket, '{f}_mag' AS mag_col, {not f.startswith('wise')} AS added, count(*) AS n_rows, count({f}_mag) AS n_values FROM m GROUP BY ALL"
    for f in FLUX_COLUMNS
)


def galaxy_queries() -> dict[str, str]:
    """Job name -> SQL twin."""
    return {
        "prepared_study": PREPARED_STUDY_SQL,
        "catalog_ingest": CATALOG_INGEST_SQL,
        "photometry_store": PHOTOMETRY_STORE_SQL,
        "live_lrg_list": LIVE_LRG_LIST_SQL,
        "catalog_upgrade": CATALOG_UPGRADE_SQL,
    }
