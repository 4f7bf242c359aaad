"""Comparing Spark results with DuckDB statements over the same parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("interactions", "a2q_lines", "c2q_lines", "c2a_lines", "seed_sets")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW \"{t}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v + 1e-13, digits)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, digits=6):
    return Counter(tuple(_norm(v, digits) for v in r) for r in df.collect())


def rows_of_duck(con, sql, digits=6):
    return Counter(tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql, digits=6):
    got = rows_of_spark(df, digits)
    want = rows_of_duck(con, sql, digits)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(
            f"spark {sum(got.values())} rows, duckdb {sum(want.values())} rows; "
            f"missing {missing}; extra {extra}"
        )
