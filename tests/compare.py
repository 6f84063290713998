"""Multiset comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["probe_results", "late_results", "topic_records", "feed_frames"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "is_integer") and not isinstance(v, (int, float)):
        return float(f"{float(v):.{digits}g}")
    return v


def rows_multiset(rows, digits: int = 10) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same(spark_df, sql: str, data_dir: str, digits: int = 10) -> int:
    got_rows = [tuple(r) for r in spark_df.collect()]
    exp_rows = duck(data_dir).execute(sql).fetchall()
    got, exp = rows_multiset(got_rows, digits), rows_multiset(exp_rows, digits)
    if got != exp:
        missing = list((exp - got).items())[:5]
        extra = list((got - exp).items())[:5]
        raise AssertionError(
            f"{len(got_rows)} rows vs {len(exp_rows)} expected\nmissing: {missing}\nextra: {extra}"
        )
    return len(got_rows)
