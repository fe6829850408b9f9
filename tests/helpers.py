"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("galaxy_catalog", "wise_photometry", "hist_archive", "hist_index", "sweep_grid")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    cur = duck(data_dir).execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(r) for r in df.collect()]


def _key(v):
    if v is None:
        return (3, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "")
        if math.isinf(v):
            return (1, "-inf" if v < 0 else "inf")
        return (0, f"{v:+.7e}")
    if isinstance(v, bool):
        return (0, str(v))
    if isinstance(v, int):
        return (0, f"{v:+021d}")
    return (0, str(v))


def same_value(a, b, rtol=1e-9, atol=1e-12) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rtol, abs_tol=atol)
    return a == b


def assert_same_rows(got, want, ordered: bool = False, rtol: float = 1e-9) -> None:
    """Multiset equality of (columns, rows) pairs, compared on the columns of
    `got`; doubles within rtol, NaN equal to NaN, null only equal to null."""
    gcols, grows = got
    wcols, wrows = want
    missing = [c for c in gcols if c not in wcols]
    assert not missing, f"columns {missing} missing from the expected rows"
    idx = [wcols.index(c) for c in gcols]
    wrows = [tuple(r[i] for i in idx) for r in wrows]
    assert len(grows) == len(wrows), f"row count {len(grows)} != expected {len(wrows)}"
    g, w = list(grows), list(wrows)
    if not ordered:
        g.sort(key=lambda r: tuple(_key(v) for v in r))
        w.sort(key=lambda r: tuple(_key(v) for v in r))
    bad = []
    for x, y in zip(g, w):
        if not all(same_value(a, b, rtol) for a, b in zip(x, y)):
            bad.append((x, y))
            if len(bad) >= 5:
                break
    assert not bad, "rows differ:\n" + "\n".join(f"  got  {x}\n  want {y}" for x, y in bad)
