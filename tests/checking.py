"""Helpers for comparing job output with reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "crm_record_types",
    "crm_users",
    "crm_accounts",
    "crm_contacts",
    "crm_opportunities",
    "opportunity_updates",
    "deal_activities",
    "roster_grid",
    "scorecard_grid",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every export of ``folder`` registered under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (str(type(v).__name__), str(v) if not isinstance(v, float) else round(v, 3))) for v in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Bag equality with a tolerance on floating-point values."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a_sorted = sorted(actual, key=_key)
    e_sorted = sorted(expected, key=_key)
    for a, e in zip(a_sorted, e_sorted):
        assert len(a) == len(e)
        assert all(_close(x, y) for x, y in zip(a, e)), f"{a} != {e}"
