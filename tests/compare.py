"""Helpers that compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("shop_actions", "catalog_rows", "raw_log_lines", "region_rules")


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    return v


def _equal(a, b, tol: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        sa, sb = str(a)[:19], str(b)[:19]
        if len(sa) == 10 or len(sb) == 10:
            return sa[:10] == sb[:10] and sa[10:] in ("", " 00:00:00") and sb[10:] in ("", " 00:00:00")
        return sa == sb
    return str(a) == str(b)


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], tol: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"rows: {len(actual)} vs {len(expected)}"
    if key:
        actual = actual.sort_values(key, kind="mergesort").reset_index(drop=True)
        expected = expected.sort_values(key, kind="mergesort").reset_index(drop=True)
        assert not actual.duplicated(key).any(), "key not unique in the result"
    cols = list(actual.columns)
    bad = []
    for i in range(len(actual)):
        for c in cols:
            if not _equal(actual.at[i, c], expected.at[i, c], tol):
                bad.append((i, c, actual.at[i, c], expected.at[i, c]))
                if len(bad) > 10:
                    break
        if len(bad) > 10:
            break
    assert not bad, f"mismatches (row, column, spark, reference): {bad}"


def spark_result(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)
