"""Comparing Spark results with DuckDB statements as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

LANDED_TABLES = ["raw_coins_markets", "raw_coins_trending", "poll_log"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the landed tables of ``source_dir`` as views."""
    con = duckdb.connect()
    con.sql("set TimeZone='UTC'")
    for table in LANDED_TABLES:
        con.sql(f"create view {table} as select * from read_parquet('{source_dir}/{table}.parquet')")
    return con


def _norm(value):
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float) and math.isnan(value):
        return None
    return value


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((1, ""))
        elif isinstance(v, float):
            key.append((0, f"{v:.6e}"))
        else:
            key.append((0, str(v)))
    return key


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, sql: str, con: duckdb.DuckDBPyConnection, rel: float = 1e-9, columns=None):
    """The Spark DataFrame and the DuckDB statement return the same multiset of rows."""
    cols = columns or spark_df.columns
    got = [tuple(_norm(v) for v in r) for r in spark_df.select(*cols).collect()]
    want_rel = con.sql(sql)
    names = want_rel.columns
    idx = [names.index(c) for c in cols]
    want = [tuple(_norm(r[i]) for i in idx) for r in want_rel.fetchall()]
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    for g, w in zip(got, want):
        assert all(_same(a, b, rel) for a, b in zip(g, w)), f"rows differ:\n spark {g}\n sql   {w}"
