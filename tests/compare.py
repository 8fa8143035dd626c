"""Helpers to compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os

import duckdb

TABLE_NAMES = ("topic_messages", "user_responses", "created_users", "daily_country_counts", "registry_schemas")


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normal(value):
    """A comparable, hashable form of one cell."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return ("ts", (value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1))
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, (bytes, bytearray, memoryview)):
        return ("bin", bytes(value).hex())
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, decimal.Decimal)):
        f = float(value)
        return ("num", None if math.isnan(f) else round(f, 9))
    if isinstance(value, int):
        return ("num", round(float(value), 9))
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    return value


def spark_rows(df) -> collections.Counter:
    return collections.Counter(tuple(normal(v) for v in row) for row in df.collect())


def duck_rows(con, sql: str) -> collections.Counter:
    return collections.Counter(tuple(normal(v) for v in row) for row in con.execute(sql).fetchall())


def diff(left: collections.Counter, right: collections.Counter, limit: int = 5) -> str:
    only_left = list((left - right).elements())[:limit]
    only_right = list((right - left).elements())[:limit]
    return f"only in spark ({sum((left - right).values())}): {only_left}\nonly in duckdb ({sum((right - left).values())}): {only_right}"
