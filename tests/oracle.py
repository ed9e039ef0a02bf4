"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["fragments", "payloads", "students", "name_lists", "call_args", "numbers",
          "dict_entries", "key_lists", "scripts", "replies", "page_fetches", "customer",
          "supplier", "documents", "events", "conversations"]


def normalize(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((normalize(k), normalize(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(normalize(x) for x in v)
    return v


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def rows_of(df, columns):
    return Counter(tuple(normalize(r[c]) for c in columns) for r in df.collect())


def assert_matches(df, sql: str, tables_dir: str) -> int:
    """The multiset of rows of ``df`` equals that of ``sql``; returns the row count."""
    con = duck(tables_dir)
    res = con.execute(sql)
    columns = [d[0] for d in res.description]
    expected = Counter(tuple(normalize(x) for x in row) for row in res.fetchall())
    assert df.columns == columns, (df.columns, columns)
    got = rows_of(df, columns)
    if got != expected:
        missing = list((expected - got).items())[:3]
        extra = list((got - expected).items())[:3]
        raise AssertionError(f"missing {missing}\nextra {extra}")
    return sum(got.values())
