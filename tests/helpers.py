"""Comparison helpers: Spark results against DuckDB over the same Parquet files."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("locations", "stations", "routes", "intermediate_stations", "fares", "users", "cards", "recharges",
          "trips", "arrivals", "alerts", "commands", "vehicles", "drivers", "request_log")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(base, name)}.parquet')")
    return con


def norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same(spark_rows, ref_rows):
    a, b = bag(spark_rows), bag(ref_rows)
    assert a == b, {"only_spark": list((a - b).items())[:3], "only_ref": list((b - a).items())[:3]}
