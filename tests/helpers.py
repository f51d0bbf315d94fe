"""Comparison helpers: Spark results against DuckDB SQL or plain-Python results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("feed_frames", "topic_records", "agg_trades", "klines", "ticker_stats",
          "subscriptions", "key_renames")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of(records, digits: int = 9) -> Counter:
    return Counter(tuple(norm(x, digits) for x in r) for r in records)


def spark_rows(df, digits: int = 9) -> Counter:
    return rows_of([tuple(r) for r in df.collect()], digits)


def duck_rows(con, sql: str, digits: int = 9) -> Counter:
    return rows_of(con.execute(sql).fetchall(), digits)


def assert_same(got: Counter, want: Counter, label: str = "") -> None:
    if got == want:
        return
    missing = list((want - got).elements())[:5]
    extra = list((got - want).elements())[:5]
    raise AssertionError(f"{label}: {sum(got.values())} rows vs {sum(want.values())} expected; "
                         f"missing {missing}; unexpected {extra}")
