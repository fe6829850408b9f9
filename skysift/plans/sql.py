"""SQL twins of the jobs, written for DuckDB over the same tables (each
table registered as a view under its name). They state each result by plain
SQL: range joins against edge tables instead of bin arithmetic, window
functions instead of the distributed ordered selection, direct counts
instead of prefix sums. Tests compare every job with its twin.

Number literals carry an exponent (2.97e0) so that both engines read them
as doubles rather than decimals.
"""

from __future__ import annotations

from skysift.functions.photometry import FLUX_COLUMNS

CATALOG_COLUMNS = (
    "galaxy_id", "halo_id", "bucket", "random_index", "ra_gal", "dec_gal", "true_redshift_gal", "abs_mag_r01",
    "euclid_nisp_h", "euclid_nisp_h_abs", "lsst_g", "lsst_i", "lsst_r", "lsst_u", "lsst_y", "lsst_z",
    "sdss_g", "sdss_i", "sdss_r", "sdss_u", "sdss_z",
)
CATALOG_TYPES = ("bigint", "bigint", "int") + ("double",) * 18


def _mag(f: str) -> str:
    return f"CASE WHEN {f} > 0e0 THEN -2.5e0 * log10({f}) - 48.6e0 END"


# The merged catalogue (m0) and the merged catalogue with all 15 magnitudes (m).
MERGED_CTE = (
    "m0 AS (SELECT c.*, w.wise_w1, w.wise_w2 FROM galaxy_catalog c LEFT JOIN wise_photometry w "
    "ON c.galaxy_id = w.galaxy_id AND c.halo_id = w.halo_id), "
    "m AS (SELECT *, " + ", ".join(f"{_mag(f)} AS {f}_mag" for f in FLUX_COLUMNS) + " FROM m0)"
)

R, G, ZM, W = "sdss_r_mag", "sdss_g_mag", "sdss_z_mag", "wise_w1_mag"
CUT_B = f"(({ZM} - {W}) > 0.8e0 * ({R} - {ZM}) - 0.6e0)"
CUT_1C = f"((({G} - {W}) > 2.97e0) OR (({R} - {W}) > 1.8e0))"
CUT_1D = f"(((({R} - {W}) > 1.83e0 * ({W} - 17.13e0)) AND (({R} - {W}) > ({W} - 16.31e0))) OR (({R} - {W}) > 3.4e0))"
CUT_2C = f"((({G} - {W}) > 2.9e0) OR (({R} - {W}) > 1.8e0))"
CUT_2D = f"(((({R} - {W}) > 1.8e0 * ({W} - 17.14e0)) AND (({R} - {W}) > ({W} - 16.33e0))) OR (({R} - {W}) > 3.3e0))"
NORTH_RULE = f"(dec_gal > 32.375e0 AND {CUT_B} AND {CUT_1C} AND {CUT_1D})"
SOUTH_RULE = f"(dec_gal <= 32.375e0 AND {CUT_B} AND {CUT_2C} AND {CUT_2D})"
LRG_RULE = f"COALESCE(({NORTH_RULE} OR {SOUTH_RULE}), false)"
REGION = "CASE WHEN dec_gal IS NULL THEN NULL WHEN dec_gal > 32.375e0 THEN 'north' ELSE 'south' END"


def _edges(name: str, lo: str, hi: str, n: int) -> str:
    """Edge table `name(i, lo, hi)` of n equal bins on [lo, hi]."""
    width = f"((({hi}) - ({lo})) / {n}e0)"
    return (
        f"{name} AS (SELECT i::INT AS i, ({lo}) + i * {width} AS lo, "
        f"CASE WHEN i = {n - 1} THEN ({hi}) ELSE ({lo}) + (i + 1) * {width} END AS hi FROM range({n}) t(i))"
    )


def _inside(v: str, e: str, n: int, closed_last: bool = True) -> str:
    top = f" OR ({e}.i = {n - 1} AND {v} = {e}.hi)" if closed_last else ""
    return f"({v} >= {e}.lo AND ({v} < {e}.hi{top}))"


def _hist1d(rows: str, x: str, lo: str, hi: str, n: int, closed_last: bool = True) -> str:
    return (
        f"WITH {MERGED_CTE}, s AS (SELECT {x} AS x FROM ({rows})), {_edges('e', lo, hi, n)}, "
        f"c AS (SELECT e.i AS bin, count(s.x) AS n FROM e LEFT JOIN s ON {_inside('s.x', 'e', n, closed_last)} GROUP BY e.i) "
        f"SELECT e.i AS bin, e.lo, e.hi, c.n AS count, "
        + ("(SELECT sum(n) FROM c)::BIGINT" if not closed_last else "(SELECT count(*) FROM s WHERE isfinite(x))")
        + " AS n_total, (SELECT sum(n) FROM c)::BIGINT AS n_in_range FROM e JOIN c ON c.bin = e.i"
    )


def _hist2d(rows: str, x: str, y: str, xr: tuple[str, str], yr: tuple[str, str], closed_last: bool = True,
            totals: str = "n_total") -> str:
    n = 200
    tot = {
        "n_total": ", (SELECT count(*) FROM s WHERE isfinite(x) AND isfinite(y)) AS n_total",
        "n_in_range": ", (SELECT sum(n) FROM c)::BIGINT AS n_total",
        "none": "",
        "both": ", (SELECT count(*) FROM s WHERE isfinite(x) AND isfinite(y)) AS n_total, "
                "(SELECT sum(n) FROM c)::BIGINT AS n_in_range",
    }[totals]
    return (
        f"WITH {MERGED_CTE}, s AS (SELECT {x} AS x, {y} AS y FROM ({rows})), "
        f"{_edges('ex', xr[0], xr[1], n)}, {_edges('ey', yr[0], yr[1], n)}, "
        f"p AS (SELECT ex.i AS bx, ey.i AS \"by\", count(*) AS n FROM s JOIN ex ON {_inside('s.x', 'ex', n, closed_last)} "
        f"JOIN ey ON {_inside('s.y', 'ey', n, closed_last)} GROUP BY ALL), "
        f"c AS (SELECT ex.i AS bx, ey.i AS \"by\", ex.lo AS x_lo, ex.hi AS x_hi, ey.lo AS y_lo, ey.hi AS y_hi, "
        f"COALESCE(p.n, 0)::BIGINT AS n FROM ex CROSS JOIN ey LEFT JOIN p ON p.bx = ex.i AND p.\"by\" = ey.i) "
        f"SELECT bx, \"by\", x_lo, x_hi, y_lo, y_hi, n AS count{tot} FROM c"
    )


LRG_Z13 = f"SELECT * FROM m WHERE true_redshift_gal < 1.3e0 AND {LRG_RULE}"

FLUX_TO_MAG_SQL = f"SELECT galaxy_id, halo_id, sdss_r AS f_value, {_mag('sdss_r')} AS mag FROM galaxy_catalog"
COLOUR_INDEX_SQL = f"WITH {MERGED_CTE} SELECT galaxy_id, halo_id, sdss_r_mag - wise_w1_mag AS colour FROM m"
FINITE_ONLY_SQL = (
    f"WITH {MERGED_CTE} SELECT galaxy_id, halo_id, true_redshift_gal, wise_w1_mag FROM m "
    "WHERE isfinite(true_redshift_gal) AND isfinite(wise_w1_mag)"
)
REGION_SPLIT_SQL = f"SELECT galaxy_id, halo_id, dec_gal, {REGION} AS region FROM galaxy_catalog"
LRG_CUT_FLAGS_SQL = (
    f"WITH {MERGED_CTE} SELECT galaxy_id, halo_id, {CUT_B} AS cut_1b, {CUT_1C} AS cut_1c, {CUT_1D} AS cut_1d, "
    f"{CUT_B} AS cut_2b, {CUT_2C} AS cut_2c, {CUT_2D} AS cut_2d FROM m"
)
LRG_SELECT_SQL = f"WITH {MERGED_CTE} SELECT * FROM m WHERE {LRG_RULE}"
LRG_UNION_SQL = (
    f"WITH {MERGED_CTE} SELECT galaxy_id, halo_id, 'north' AS region FROM m WHERE {NORTH_RULE} "
    f"UNION ALL SELECT galaxy_id, halo_id, 'south' AS region FROM m WHERE {SOUTH_RULE}"
)
REDSHIFT_MAG_FILTER_SQL = (
    f"WITH {MERGED_CTE} SELECT galaxy_id, halo_id, true_redshift_gal, wise_w1_mag AS mag FROM m "
    "WHERE true_redshift_gal < 3e0 AND wise_w1_mag < 30e0"
)
RANDOM_FRACTION_SQL = "SELECT * FROM galaxy_catalog WHERE random_index < 0.01e0"
BOUNDARY_RW1_W1_SQL = (
    f"WITH {MERGED_CTE}, b AS (SELECT galaxy_id, halo_id, {REGION} AS region, {R} - {W} AS rw, "
    f"CASE WHEN {W} IS NULL THEN NULL WHEN isnan({W}) THEN 'NaN'::DOUBLE "
    f"WHEN dec_gal > 32.375e0 THEN least(greatest(1.83e0 * ({W} - 17.13e0), {W} - 16.31e0), 3.4e0) "
    f"ELSE least(greatest(1.8e0 * ({W} - 17.14e0), {W} - 16.33e0), 3.3e0) END AS boundary "
    "FROM m WHERE dec_gal IS NOT NULL) SELECT galaxy_id, halo_id, region, boundary, rw - boundary AS margin FROM b"
)
BOUNDARY_GR_RW1_SQL = (
    f"WITH {MERGED_CTE}, b AS (SELECT galaxy_id, halo_id, {REGION} AS region, {R} - {W} AS x FROM m "
    "WHERE dec_gal IS NOT NULL) SELECT galaxy_id, halo_id, region, x, "
    "CASE WHEN x <= 1.8e0 THEN (CASE WHEN region = 'north' THEN -x + 2.97e0 ELSE -x + 2.9e0 END) END AS boundary FROM b"
)
BOUNDARY_ZW1_RZ_SQL = (
    f"WITH {MERGED_CTE}, b AS (SELECT galaxy_id, halo_id, {R} - {ZM} AS x, {ZM} - {W} AS zw FROM m) "
    "SELECT galaxy_id, halo_id, x, 0.8e0 * x - 0.6e0 AS boundary, zw - (0.8e0 * x - 0.6e0) AS margin FROM b"
)


def _bin_rows(closed_last: bool) -> str:
    return (
        f"WITH {_edges('e', '0e0', '1.3e0', 200)} SELECT g.galaxy_id, g.halo_id, g.true_redshift_gal AS x, e.i AS bin "
        f"FROM galaxy_catalog g LEFT JOIN e ON {_inside('g.true_redshift_gal', 'e', 200, closed_last)}"
    )


BIN_INDEX_SQL = _bin_rows(True)
BIN_INDEX_OPEN_SQL = _bin_rows(False)
REDSHIFT_CLASS_SQL = (
    f"WITH {_edges('e', '0e0', '1.3e0', 12)} SELECT e.i AS class, e.lo, e.hi, count(g.galaxy_id) AS count "
    f"FROM e LEFT JOIN galaxy_catalog g ON {_inside('g.true_redshift_gal', 'e', 12)} GROUP BY ALL"
)
HIST1D_REDSHIFT_SQL = _hist1d(LRG_Z13, "true_redshift_gal", "0e0", "1.3e0", 200)
HIST1D_OPEN_SQL = _hist1d(LRG_Z13, "true_redshift_gal", "0e0", "1.3e0", 200, closed_last=False)
HIST2D_MAG_Z_SQL = _hist2d(LRG_Z13, "true_redshift_gal", W, ("0e0", "1.3e0"), ("14e0", "30e0"))
HIST2D_OPEN_SQL = _hist2d(LRG_Z13, "true_redshift_gal", W, ("0e0", "1.3e0"), ("14e0", "30e0"), False, "n_in_range")
LRG_MAG_REDSHIFT_RUN_SQL = _hist2d(
    f"SELECT * FROM m WHERE {LRG_RULE}", "true_redshift_gal", W, ("0e0", "3e0"), ("14e0", "30e0"), totals="none"
)
PREFIX_HIST2D_SQL = _hist2d(
    "SELECT * FROM m QUALIFY row_number() OVER (ORDER BY random_index ASC NULLS LAST, galaxy_id, halo_id, "
    "wise_w1, wise_w2) <= 10000000",
    "true_redshift_gal", W, ("0e0", "3e0"), ("14e0", "30e0"), totals="none",
)
HIST_SAVE_SQL = (
    "SELECT 'run_hist2d_mag_z' AS run_id, 'hist2d_mag_z' AS name, 'hist2d' AS kind, bx, \"by\", x_lo, x_hi, y_lo, y_hi, "
    "count, n_total, n_in_range, 'redshift' AS x_label, 'wise_w1_mag' AS y_label FROM ("
    + _hist2d(LRG_Z13, "true_redshift_gal", W, ("0e0", "1.3e0"), ("14e0", "30e0"), totals="both")
    + ")"
)
LRG_REDSHIFT_BY_REGION_SQL = (
    f"WITH {MERGED_CTE}, s AS (SELECT {REGION} AS region, true_redshift_gal AS x FROM m WHERE {LRG_RULE}), "
    f"{_edges('e', '0e0', '3e0', 200)}, g AS (SELECT r.region, e.* FROM (VALUES ('north'), ('south')) r(region) CROSS JOIN e) "
    f"SELECT g.region, g.i AS bin, g.lo, g.hi, count(s.x) AS count FROM g LEFT JOIN s ON s.region = g.region "
    f"AND {_inside('s.x', 'g', 200)} GROUP BY ALL"
)


def _fraction(n: str, d: str) -> str:
    return f"CASE WHEN {d} = 0 THEN NULL ELSE {n}::DOUBLE / {d} END"


LRG_FRACTION_SQL = (
    f"WITH {MERGED_CTE}, t AS (SELECT count(*) AS n_base, count(*) FILTER (WHERE {LRG_RULE}) AS n_lrg "
    f"FROM m WHERE true_redshift_gal < 3e0) SELECT n_base, n_lrg, {_fraction('n_lrg', 'n_base')} AS fraction FROM t"
)
LRG_FRACTION_BY_BUCKET_SQL = (
    f"WITH {MERGED_CTE}, t AS (SELECT bucket, count(*) AS n_rows, count(*) FILTER (WHERE {LRG_RULE}) AS n_lrg "
    f"FROM m GROUP BY bucket) SELECT bucket, n_rows, n_lrg, {_fraction('n_lrg', 'n_rows')} AS fraction FROM t"
)
LRG_FRACTION_BY_REDSHIFT_CLASS_SQL = (
    f"WITH {MERGED_CTE}, {_edges('e', '0e0', '1.3e0', 12)}, t AS (SELECT e.i AS class, count(m.galaxy_id) AS n_rows, "
    f"count(m.galaxy_id) FILTER (WHERE {LRG_RULE}) AS n_lrg FROM e LEFT JOIN m ON {_inside('m.true_redshift_gal', 'e', 12)} "
    f"GROUP BY e.i) SELECT class, n_rows, n_lrg, {_fraction('n_lrg', 'n_rows')} AS fraction FROM t"
)
LRG_CUT_FUNNEL_SQL = (
    f"WITH {MERGED_CTE}, f AS (SELECT {REGION} AS region, COALESCE({CUT_B}, false) AS b, "
    f"COALESCE(CASE WHEN dec_gal > 32.375e0 THEN {CUT_1C} ELSE {CUT_2C} END, false) AS c, "
    f"COALESCE(CASE WHEN dec_gal > 32.375e0 THEN {CUT_1D} ELSE {CUT_2D} END, false) AS d FROM m WHERE dec_gal IS NOT NULL), "
    "t AS (SELECT region, count(*) AS n_region, count(*) FILTER (WHERE b) AS n_b, count(*) FILTER (WHERE b AND c) AS n_bc, "
    "count(*) FILTER (WHERE b AND c AND d) AS n_bcd FROM f GROUP BY region) "
    f"SELECT region, n_region, n_b, n_bc, n_bcd, {_fraction('n_bcd', 'n_region')} AS fraction FROM t"
)
HIST2D_MAG_Z_BY_REGION_SQL = (
    f"WITH {MERGED_CTE}, s AS (SELECT {REGION} AS region, true_redshift_gal AS x, {W} AS y FROM m WHERE {LRG_RULE}), "
    f"{_edges('ex', '0e0', '3e0', 200)}, {_edges('ey', '14e0', '30e0', 200)}, "
    f"p AS (SELECT s.region, ex.i AS bx, ey.i AS \"by\", count(*) AS n FROM s JOIN ex ON {_inside('s.x', 'ex', 200)} "
    f"JOIN ey ON {_inside('s.y', 'ey', 200)} GROUP BY ALL) "
    "SELECT r.region, ex.i AS bx, ey.i AS \"by\", ex.lo AS x_lo, ex.hi AS x_hi, ey.lo AS y_lo, ey.hi AS y_hi, "
    "COALESCE(p.n, 0)::BIGINT AS count FROM (VALUES ('north'), ('south')) r(region) CROSS JOIN ex CROSS JOIN ey "
    "LEFT JOIN p ON p.region = r.region AND p.bx = ex.i AND p.\"by\" = ey.i"
)

Z_LIMITS_SQL = "(VALUES (0.5e0), (1e0), (1.5e0), (2e0), (2.5e0), (3e0)) zl(z_max)"
MAG_LIMITS_SQL = "(SELECT r::DOUBLE AS mag_max FROM range(14, 31) t(r)) ml"
BASE_SQL = f"b AS (SELECT true_redshift_gal AS z, {W} AS w, {LRG_RULE} AS lrg FROM m WHERE true_redshift_gal < 3e0)"


def _survival(base_cte: str, modes: tuple[str, ...]) -> str:
    parts = []
    for sample, cond in (("all", "true"), ("lrg", "lrg")):
        if "z" in modes:
            parts.append(
                f"SELECT '{sample}' AS sample, z_max, NULL::DOUBLE AS mag_max, "
                f"(SELECT count(*) FROM b WHERE {cond} AND z < z_max) AS n FROM {Z_LIMITS_SQL}"
            )
        if "mag" in modes:
            parts.append(
                f"SELECT '{sample}' AS sample, NULL::DOUBLE AS z_max, mag_max, "
                f"(SELECT count(*) FROM b WHERE {cond} AND w < mag_max) AS n FROM {MAG_LIMITS_SQL}"
            )
        if "grid" in modes:
            parts.append(
                f"SELECT '{sample}' AS sample, z_max, mag_max, "
                f"(SELECT count(*) FROM b WHERE {cond} AND z < z_max AND w < mag_max) AS n "
                f"FROM {Z_LIMITS_SQL} CROSS JOIN {MAG_LIMITS_SQL}"
            )
    body = " UNION ALL ".join(parts)
    return (
        f"WITH {MERGED_CTE}, {base_cte}, s AS ({body}), t AS (SELECT count(*) AS n_base FROM b) "
        f"SELECT s.*, t.n_base, {_fraction('s.n', 't.n_base')} AS fraction FROM s CROSS JOIN t"
    )


SURVIVAL_Z_SQL = "SELECT sample, z_max, n, n_base, fraction FROM (" + _survival(BASE_SQL, ("z",)) + ")"
SURVIVAL_MAG_SQL = "SELECT sample, mag_max, n, n_base, fraction FROM (" + _survival(BASE_SQL, ("mag",)) + ")"
SURVIVAL_GRID_SQL = _survival(BASE_SQL, ("grid",))
SURVIVAL_REPORT_SQL = _survival(
    f"b AS (SELECT true_redshift_gal AS z, {W} AS w, {LRG_RULE} AS lrg FROM m WHERE true_redshift_gal < 3e0 "
    "AND random_index >= 0e0 AND random_index <= 1e0 QUALIFY row_number() OVER (ORDER BY random_index, galaxy_id, "
    "halo_id, wise_w1, wise_w2) <= 1000000)",
    ("z", "mag", "grid"),
)
SURVIVAL_GRID_BY_REGION_SQL = (
    f"WITH {MERGED_CTE}, b AS (SELECT {REGION} AS region, true_redshift_gal AS z, {W} AS w, {LRG_RULE} AS lrg "
    "FROM m WHERE true_redshift_gal < 3e0 AND dec_gal IS NOT NULL), "
    f"s AS (SELECT r.region, z_max, mag_max, (SELECT count(*) FROM b WHERE b.region = r.region AND lrg AND z < z_max "
    f"AND w < mag_max) AS n, (SELECT count(*) FROM b WHERE b.region = r.region) AS n_base FROM (VALUES ('north'), ('south')) "
    f"r(region) CROSS JOIN {Z_LIMITS_SQL} CROSS JOIN {MAG_LIMITS_SQL}) "
    f"SELECT region, z_max, mag_max, n, n_base, {_fraction('n', 'n_base')} AS fraction FROM s"
)
SURVIVAL_REPORT_BY_BUCKET_SQL = (
    f"WITH {MERGED_CTE}, b AS (SELECT bucket, true_redshift_gal AS z, {W} AS w, {LRG_RULE} AS lrg FROM m "
    "WHERE true_redshift_gal < 3e0), k AS (SELECT bucket, count(*) AS n_base FROM b GROUP BY bucket), "
    "smp AS (SELECT * FROM (VALUES ('all'), ('lrg')) v(sample)), "
    f"t AS (SELECT k.bucket, smp.sample, zl.z_max, NULL::DOUBLE AS mag_max FROM k, smp, {Z_LIMITS_SQL} "
    f"UNION ALL SELECT k.bucket, smp.sample, NULL::DOUBLE, ml.mag_max FROM k, smp, {MAG_LIMITS_SQL} "
    f"UNION ALL SELECT k.bucket, smp.sample, zl.z_max, ml.mag_max FROM k, smp, {Z_LIMITS_SQL}, {MAG_LIMITS_SQL}), "
    "c AS (SELECT t.*, (SELECT count(*) FROM b WHERE b.bucket = t.bucket AND (t.sample = 'all' OR b.lrg) "
    "AND (t.z_max IS NULL OR b.z < t.z_max) AND (t.mag_max IS NULL OR b.w < t.mag_max)) AS n FROM t) "
    f"SELECT c.bucket, c.sample, c.z_max, c.mag_max, c.n, k.n_base, {_fraction('c.n', 'k.n_base')} AS fraction "
    "FROM c JOIN k ON c.bucket = k.bucket"
)

SUMMARY_COLUMNS = ("wise_w1_mag", "sdss_r_mag", "sdss_g_mag", "sdss_z_mag", "true_redshift_gal")


def _summary(rows: str) -> str:
    parts = []
    for c in SUMMARY_COLUMNS:
        v = f"(CASE WHEN NOT isnan({c}) THEN {c} END)"
        parts.append(
            f"SELECT '{c}' AS column, count({v}) AS count, count(*) FILTER (WHERE {v} IS NULL) AS null_count, "
            f"avg({v}) AS mean, CASE WHEN count({v}) >= 2 THEN stddev_samp({v}) END AS std, min({v}) AS min, "
            f"quantile_cont({v}, 0.25) AS p25, quantile_cont({v}, 0.5) AS p50, quantile_cont({v}, 0.75) AS p75, "
            f"max({v}) AS max FROM s"
        )
    return f"WITH {MERGED_CTE}, s AS ({rows}) " + " UNION ALL ".join(parts)


SUMMARY_STATS_SQL = _summary(LRG_Z13)
PANEL_SAMPLE_ROWS = (
    f"{LRG_Z13} AND random_index IS NOT NULL QUALIFY row_number() OVER (ORDER BY random_index, galaxy_id, halo_id, "
    "wise_w1, wise_w2) <= 50000"
)
LRG_SELECTION_REPORT_SQL = _summary(PANEL_SAMPLE_ROWS)

COLOURS = (("r-W1", R, W), ("g-r", G, R), ("r-z", R, ZM), ("z-W1", ZM, W))
COLOUR_RANGE_SQL = f"WITH {MERGED_CTE}, s AS ({LRG_Z13}) " + " UNION ALL ".join(
    f"SELECT '{n}' AS colour, min({a} - {b}) FILTER (WHERE NOT isnan({a} - {b})) AS min, "
    f"max({a} - {b}) FILTER (WHERE NOT isnan({a} - {b})) AS max, "
    f"count(*) FILTER (WHERE ({a} - {b}) IS NULL OR isnan({a} - {b})) AS n_missing FROM s"
    for n, a, b in COLOURS
)
PANELS = {
    "colour_panel_rw1_w1": (W, f"{R} - {W}"),
    "colour_panel_gr_rw1": (f"{R} - {W}", f"{G} - {R}"),
    "colour_panel_zw1_rz": (f"{R} - {ZM}", f"{ZM} - {W}"),
}


def _panel(name: str) -> str:
    x, y = PANELS[name]
    return (
        f"WITH {MERGED_CTE}, s AS ({PANEL_SAMPLE_ROWS}) SELECT galaxy_id, {x} AS x, {y} AS y, true_redshift_gal AS z "
        f"FROM s WHERE isfinite({x}) AND isfinite({y}) AND isfinite(true_redshift_gal)"
    )


COLOUR_PANEL_RW1_W1_SQL = _panel("colour_panel_rw1_w1")
COLOUR_PANEL_GR_RW1_SQL = _panel("colour_panel_gr_rw1")
COLOUR_PANEL_ZW1_RZ_SQL = _panel("colour_panel_zw1_rz")
PANEL_VALID_SQL = f"WITH {MERGED_CTE}, s AS ({PANEL_SAMPLE_ROWS}) " + " UNION ALL ".join(
    f"SELECT '{n}' AS panel, count(*) FILTER (WHERE isfinite({x}) AND isfinite({y}) AND isfinite(true_redshift_gal)) "
    f"AS n_valid, count(*) AS n_sample FROM s"
    for n, (x, y) in PANELS.items()
)
PERCENTILE_RANGE_SQL = f"WITH {MERGED_CTE}, s AS ({PANEL_SAMPLE_ROWS}) " + " UNION ALL ".join(
    f"SELECT '{n}' AS panel, '{axis}' AS axis, quantile_cont({e}, 0.01) AS p01, quantile_cont({e}, 0.99) AS p99 FROM s "
    f"WHERE isfinite({x}) AND isfinite({y}) AND isfinite(true_redshift_gal)"
    for n, (x, y) in PANELS.items()
    for axis, e in (("x", x), ("y", y))
)

MERGE_MATCH_REPORT_SQL = (
    "WITH per AS (SELECT (SELECT count(*) FROM wise_photometry w WHERE w.galaxy_id = c.galaxy_id "
    "AND w.halo_id = c.halo_id) AS k FROM galaxy_catalog c) "
    "SELECT count(*) AS n_catalog, sum(greatest(k, 1))::BIGINT AS n_merged, count(*) FILTER (WHERE k >= 1) AS n_matched, "
    "count(*) FILTER (WHERE k = 0) AS n_unmatched, count(*) FILTER (WHERE k >= 2) AS n_multi, "
    "(SELECT count(*) FROM wise_photometry w WHERE NOT EXISTS (SELECT 1 FROM galaxy_catalog c "
    "WHERE c.galaxy_id = w.galaxy_id AND c.halo_id = w.halo_id)) AS n_photometry_orphans, "
    "(SELECT count(*) FROM wise_photometry WHERE galaxy_id IS NULL OR halo_id IS NULL) AS n_null_key FROM per"
)
MAGNITUDE_COVERAGE_SQL = f"WITH {MERGED_CTE} " + " UNION ALL ".join(
    f"SELECT '{f}' AS band, count(*) AS n_rows, count(*) FILTER (WHERE {f} > 0e0 AND isfinite({f})) AS n_positive, "
    f"count(*) FILTER (WHERE {f} <= 0e0) AS n_nonpositive, count(*) FILTER (WHERE isnan({f})) AS n_nan, "
    f"count(*) FILTER (WHERE {f} = 'Infinity'::DOUBLE) AS n_infinite, count(*) FILTER (WHERE {f} IS NULL) AS n_null FROM m0"
    for f in FLUX_COLUMNS
)
MAGNITUDE_COVERAGE_BY_BUCKET_SQL = f"WITH {MERGED_CTE} " + " UNION ALL ".join(
    f"SELECT bucket, '{f}' AS band, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE {f} > 0e0 AND isfinite({f})) AS n_positive, "
    f"count(*) FILTER (WHERE {f} <= 0e0) AS n_nonpositive, count(*) FILTER (WHERE isnan({f})) AS n_nan, "
    f"count(*) FILTER (WHERE {f} = 'Infinity'::DOUBLE) AS n_infinite, count(*) FILTER (WHERE {f} IS NULL) AS n_null "
    "FROM m0 GROUP BY bucket"
    for f in FLUX_COLUMNS
)
ROW_COUNT_SQL = "SELECT bucket, count(*) AS n_rows FROM galaxy_catalog GROUP BY ROLLUP (bucket)"
SCAN_BUCKETS_SQL = (
    "SELECT bucket, sum(n)::BIGINT AS n_rows, count(*) AS n_galaxies FROM (SELECT bucket, galaxy_id, halo_id, "
    "count(*) AS n FROM galaxy_catalog WHERE bucket BETWEEN 23070 AND 23073 GROUP BY ALL) GROUP BY bucket"
)
CATALOG_PREVIEW_SQL = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{t}' AS data_type, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM galaxy_catalog"
    for i, (c, t) in enumerate(zip(CATALOG_COLUMNS, CATALOG_TYPES))
)
TOPK_RANDOM_SQL = (
    "SELECT *, row_number() OVER (ORDER BY random_index ASC NULLS LAST, galaxy_id, halo_id) AS rank "
    "FROM galaxy_catalog QUALIFY rank <= 50000"
)
HEAD_ORDERED_SQL = (
    f"WITH {MERGED_CTE} SELECT ra_gal, dec_gal, abs_mag_r01, euclid_nisp_h_mag, sdss_r_mag, sdss_g_mag, sdss_z_mag, "
    "sdss_i_mag, wise_w1_mag, wise_w2_mag, true_redshift_gal, random_index FROM m WHERE true_redshift_gal < 3e0 "
    "QUALIFY row_number() OVER (ORDER BY random_index ASC NULLS LAST, galaxy_id, halo_id, wise_w1, wise_w2) <= 1000000"
)
LOAD_QUERY_SQL = (
    f"WITH {MERGED_CTE} SELECT dec_gal, sdss_r_mag, sdss_g_mag, sdss_z_mag, wise_w1_mag, true_redshift_gal, "
    f"random_index FROM m WHERE true_redshift_gal < 1.3e0 AND {LRG_RULE} QUALIFY row_number() OVER "
    "(ORDER BY random_index ASC NULLS LAST, galaxy_id, halo_id, wise_w1, wise_w2) <= 50000"
)
_SAMPLE_FRACTION = "(SELECT least(50000e0 / count(*), 1e0) FROM m)"
SAMPLE_AFTER_PREPARE_SQL = f"WITH {MERGED_CTE} SELECT * FROM m WHERE {LRG_RULE} AND random_index < {_SAMPLE_FRACTION}"
SAMPLE_BEFORE_PREPARE_SQL = SAMPLE_AFTER_PREPARE_SQL

MERGE_EXTRA_PHOTOMETRY_SQL = f"WITH {MERGED_CTE} SELECT * FROM m0"
MERGE_WITH_WISE_MAGS_SQL = (
    f"WITH {MERGED_CTE} SELECT *, {_mag('wise_w1')} AS wise_w1_mag, {_mag('wise_w2')} AS wise_w2_mag FROM m0"
)
BAKE_MAGNITUDES_SQL = f"WITH {MERGED_CTE} SELECT * FROM m"
_PARTS = (
    "p AS (SELECT i::INT AS i, i::DOUBLE / 100e0 AS lo, (i + 1)::DOUBLE / 100e0 AS hi FROM range(100) t(i))"
)
_IN_PART = "(t.random_index >= p.lo AND (t.random_index < p.hi OR (p.i = 99 AND t.random_index = 1e0)))"
PARTITION_BY_RANDOM_INDEX_SQL = f"WITH {_PARTS} SELECT t.*, p.i AS part FROM galaxy_catalog t JOIN p ON {_IN_PART}"
PREPARE_CATALOG_SQL = f"WITH {MERGED_CTE}, {_PARTS} SELECT t.*, p.i AS part FROM m t JOIN p ON {_IN_PART}"
LAYOUT_SAMPLE_SQL = f"SELECT * FROM ({PARTITION_BY_RANDOM_INDEX_SQL}) WHERE random_index < 0.01e0"
PARTITION_COUNTS_SQL = (
    f"WITH {_PARTS} SELECT p.i AS part, p.lo, p.hi, count(t.random_index) AS n_rows, min(t.random_index) AS min_key, "
    f"max(t.random_index) AS max_key FROM p LEFT JOIN galaxy_catalog t ON {_IN_PART} GROUP BY ALL"
)
WRITE_ROUNDTRIP_SQL = "SELECT * FROM galaxy_catalog"

_MAG_CASE = "CASE g.mag_col " + " ".join(f"WHEN '{f}_mag' THEN {f}_mag" for f in FLUX_COLUMNS) + " END"
MAG_Z_SWEEP_SQL = (
    f"WITH {MERGED_CTE}, "
    "ex AS (SELECT g.config_id, i::INT AS i, i * (g.z_max / g.x_bins) AS lo, CASE WHEN i = g.x_bins - 1 "
    "THEN g.z_max ELSE (i + 1) * (g.z_max / g.x_bins) END AS hi FROM sweep_grid g CROSS JOIN range(1000) t(i) "
    "WHERE i < g.x_bins), "
    "ey AS (SELECT g.config_id, i::INT AS i, g.mag_min + i * ((g.mag_max - g.mag_min) / g.y_bins) AS lo, "
    "CASE WHEN i = g.y_bins - 1 THEN g.mag_max ELSE g.mag_min + (i + 1) * ((g.mag_max - g.mag_min) / g.y_bins) END AS hi "
    "FROM sweep_grid g CROSS JOIN range(1000) t(i) WHERE i < g.y_bins), "
    f"pts AS (SELECT g.config_id, g.x_bins, g.y_bins, m.true_redshift_gal AS x, {_MAG_CASE} AS y FROM m CROSS JOIN "
    f"sweep_grid g WHERE NOT g.lrg_cut OR {LRG_RULE}), "
    "c AS (SELECT pts.config_id, ex.i AS bx, ey.i AS \"by\", count(*) AS n FROM pts "
    "JOIN ex ON ex.config_id = pts.config_id AND pts.x >= ex.lo AND (pts.x < ex.hi OR (ex.i = pts.x_bins - 1 AND pts.x = ex.hi)) "
    "JOIN ey ON ey.config_id = pts.config_id AND pts.y >= ey.lo AND (pts.y < ey.hi OR (ey.i = pts.y_bins - 1 AND pts.y = ey.hi)) "
    "GROUP BY ALL) "
    "SELECT ex.config_id, ex.i AS bx, ey.i AS \"by\", ex.lo AS x_lo, ex.hi AS x_hi, ey.lo AS y_lo, ey.hi AS y_hi, "
    "COALESCE(c.n, 0)::BIGINT AS count FROM ex JOIN ey ON ex.config_id = ey.config_id "
    "LEFT JOIN c ON c.config_id = ex.config_id AND c.bx = ex.i AND c.\"by\" = ey.i"
)

_KNOWN = "('hist1d', 'hist2d')"
HIST_LOAD_SQL = (
    "WITH a AS (SELECT DISTINCT run_id, name, shard, bx, \"by\", x_lo, x_hi, y_lo, y_hi, count FROM hist_archive), "
    "i AS (SELECT DISTINCT run_id, name, shard, kind FROM hist_index) "
    "SELECT a.run_id, a.name, i.kind, a.bx, a.\"by\", min(a.x_lo) AS x_lo, max(a.x_hi) AS x_hi, min(a.y_lo) AS y_lo, "
    "max(a.y_hi) AS y_hi, sum(a.count)::BIGINT AS count FROM a JOIN i ON a.run_id = i.run_id AND a.name = i.name "
    f"AND a.shard = i.shard WHERE i.kind IN {_KNOWN} GROUP BY a.run_id, a.name, i.kind, a.bx, a.\"by\""
)
HIST_MERGE_SQL = (
    "WITH a AS (SELECT DISTINCT run_id, name, shard, bx, \"by\", x_lo, x_hi, y_lo, y_hi, count FROM hist_archive), "
    "i AS (SELECT DISTINCT run_id, name, shard, kind FROM hist_index) "
    "SELECT a.name, a.bx, a.\"by\", min(a.x_lo) AS x_lo, max(a.x_hi) AS x_hi, min(a.y_lo) AS y_lo, max(a.y_hi) AS y_hi, "
    "sum(a.count)::BIGINT AS count, count(DISTINCT a.run_id) AS n_runs FROM a JOIN i ON a.run_id = i.run_id "
    f"AND a.name = i.name AND a.shard = i.shard WHERE i.kind IN {_KNOWN} GROUP BY a.name, a.bx, a.\"by\""
)


HIST_RUN_DIFF_SQL = (
    "WITH s AS (SELECT DISTINCT run_id, name, shard, bx, \"by\", x_lo, x_hi, y_lo, y_hi, count FROM hist_archive), "
    f"i AS (SELECT DISTINCT run_id, name, shard, saved_at FROM hist_index WHERE kind IN {_KNOWN}), "
    "h AS (SELECT s.name, s.run_id, s.bx, s.\"by\", sum(s.count)::BIGINT AS count FROM s JOIN i USING (run_id, name, shard) "
    "GROUP BY ALL), r AS (SELECT name, run_id, min(saved_at) AS first_saved FROM i GROUP BY ALL), "
    "b AS (SELECT name, run_id AS base_run_id FROM r QUALIFY row_number() OVER (PARTITION BY name ORDER BY first_saved, run_id) = 1), "
    "o AS (SELECT r.name, r.run_id, b.base_run_id FROM r JOIN b USING (name) WHERE r.run_id <> b.base_run_id), "
    "cur AS (SELECT o.*, h.bx, h.\"by\", h.count FROM o JOIN h ON h.name = o.name AND h.run_id = o.run_id), "
    "ref AS (SELECT o.*, h.bx, h.\"by\", h.count AS base_count FROM o JOIN h ON h.name = o.name AND h.run_id = o.base_run_id) "
    "SELECT COALESCE(cur.name, ref.name) AS name, COALESCE(cur.run_id, ref.run_id) AS run_id, "
    "COALESCE(cur.base_run_id, ref.base_run_id) AS base_run_id, COALESCE(cur.bx, ref.bx) AS bx, "
    "COALESCE(cur.\"by\", ref.\"by\") AS \"by\", COALESCE(cur.count, 0)::BIGINT AS count, "
    "COALESCE(ref.base_count, 0)::BIGINT AS base_count, (COALESCE(cur.count, 0) - COALESCE(ref.base_count, 0))::BIGINT AS diff "
    "FROM cur FULL OUTER JOIN ref ON cur.name = ref.name AND cur.run_id = ref.run_id AND cur.bx = ref.bx "
    "AND cur.\"by\" IS NOT DISTINCT FROM ref.\"by\""
)


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL twin."""
    return {
        "flux_to_mag": FLUX_TO_MAG_SQL,
        "colour_index": COLOUR_INDEX_SQL,
        "finite_only": FINITE_ONLY_SQL,
        "region_split": REGION_SPLIT_SQL,
        "lrg_cut_flags": LRG_CUT_FLAGS_SQL,
        "lrg_select": LRG_SELECT_SQL,
        "lrg_union": LRG_UNION_SQL,
        "redshift_mag_filter": REDSHIFT_MAG_FILTER_SQL,
        "random_fraction": RANDOM_FRACTION_SQL,
        "boundary_rw1_w1": BOUNDARY_RW1_W1_SQL,
        "boundary_gr_rw1": BOUNDARY_GR_RW1_SQL,
        "boundary_zw1_rz": BOUNDARY_ZW1_RZ_SQL,
        "bin_index": BIN_INDEX_SQL,
        "bin_index_open": BIN_INDEX_OPEN_SQL,
        "redshift_class": REDSHIFT_CLASS_SQL,
        "hist1d_redshift": HIST1D_REDSHIFT_SQL,
        "hist1d_open": HIST1D_OPEN_SQL,
        "hist2d_mag_z": HIST2D_MAG_Z_SQL,
        "hist2d_open": HIST2D_OPEN_SQL,
        "prefix_hist2d": PREFIX_HIST2D_SQL,
        "lrg_mag_redshift_run": LRG_MAG_REDSHIFT_RUN_SQL,
        "hist_save": HIST_SAVE_SQL,
        "lrg_redshift_by_region": LRG_REDSHIFT_BY_REGION_SQL,
        "hist2d_mag_z_by_region": HIST2D_MAG_Z_BY_REGION_SQL,
        "streaming_lrg_hist": HIST1D_REDSHIFT_SQL,
        "lrg_fraction": LRG_FRACTION_SQL,
        "lrg_fraction_by_bucket": LRG_FRACTION_BY_BUCKET_SQL,
        "streaming_bucket_counts": LRG_FRACTION_BY_BUCKET_SQL,
        "lrg_fraction_by_redshift_class": LRG_FRACTION_BY_REDSHIFT_CLASS_SQL,
        "lrg_cut_funnel": LRG_CUT_FUNNEL_SQL,
        "survival_z": SURVIVAL_Z_SQL,
        "survival_mag": SURVIVAL_MAG_SQL,
        "survival_grid": SURVIVAL_GRID_SQL,
        "survival_grid_by_region": SURVIVAL_GRID_BY_REGION_SQL,
        "survival_report": SURVIVAL_REPORT_SQL,
        "survival_report_by_bucket": SURVIVAL_REPORT_BY_BUCKET_SQL,
        "summary_stats": SUMMARY_STATS_SQL,
        "write_csv": SUMMARY_STATS_SQL,
        "lrg_selection_report": LRG_SELECTION_REPORT_SQL,
        "colour_range": COLOUR_RANGE_SQL,
        "colour_panel_rw1_w1": COLOUR_PANEL_RW1_W1_SQL,
        "colour_panel_gr_rw1": COLOUR_PANEL_GR_RW1_SQL,
        "colour_panel_zw1_rz": COLOUR_PANEL_ZW1_RZ_SQL,
        "panel_valid": PANEL_VALID_SQL,
        "percentile_range": PERCENTILE_RANGE_SQL,
        "merge_match_report": MERGE_MATCH_REPORT_SQL,
        "magnitude_coverage": MAGNITUDE_COVERAGE_SQL,
        "magnitude_coverage_by_bucket": MAGNITUDE_COVERAGE_BY_BUCKET_SQL,
        "row_count": ROW_COUNT_SQL,
        "scan_buckets": SCAN_BUCKETS_SQL,
        "catalog_preview": CATALOG_PREVIEW_SQL,
        "topk_random": TOPK_RANDOM_SQL,
        "head_ordered": HEAD_ORDERED_SQL,
        "load_query": LOAD_QUERY_SQL,
        "sample_after_prepare": SAMPLE_AFTER_PREPARE_SQL,
        "sample_before_prepare": SAMPLE_BEFORE_PREPARE_SQL,
        "merge_extra_photometry": MERGE_EXTRA_PHOTOMETRY_SQL,
        "merge_with_wise_mags": MERGE_WITH_WISE_MAGS_SQL,
        "bake_magnitudes": BAKE_MAGNITUDES_SQL,
        "incremental_bake": BAKE_MAGNITUDES_SQL,
        "partition_by_random_index": PARTITION_BY_RANDOM_INDEX_SQL,
        "prepare_catalog": PREPARE_CATALOG_SQL,
        "partition_counts": PARTITION_COUNTS_SQL,
        "layout_sample": LAYOUT_SAMPLE_SQL,
        "write_roundtrip": WRITE_ROUNDTRIP_SQL,
        "mag_z_sweep": MAG_Z_SWEEP_SQL,
        "hist_load": HIST_LOAD_SQL,
        "hist_merge": HIST_MERGE_SQL,
        "hist_run_diff": HIST_RUN_DIFF_SQL,
    }
