"""Comparing DataFrame results with reference rows."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = (
    "purchases", "point_snapshots", "menu_log", "menus", "materials", "memberships", "reading_events",
    "contents", "members", "customer_records", "contracts", "labelled_profiles",
)


def duck(root: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(con, sql: str):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x) if not isinstance(x, (int, float)) else x) for x in row)


def _close(a, b, rel=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_rows_equal(actual_cols, actual, expected_cols, expected, rel=1e-9):
    assert list(actual_cols) == list(expected_cols), (actual_cols, expected_cols)
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        assert all(_close(x, y, rel) for x, y in zip(ra, re_)), f"row differs:\n  actual   {ra}\n  expected {re_}"


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]
