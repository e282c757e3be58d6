"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

PROJECT_TABLES = ("listing_pages", "page_responses", "genre_lists", "landing_files")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in PROJECT_TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9) + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return norm(value.asDict())
    if hasattr(value, "item"):
        return norm(value.item())
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in con.execute(sql).fetchall())


def assert_same(df, con, sql: str):
    got, want = spark_rows(df), duck_rows(con, sql)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"rows differ: {sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
