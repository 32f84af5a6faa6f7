"""Multiset comparison of Spark results with DuckDB expected-result SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "raw_billing_subscriptions", "raw_customers", "raw_plans", "raw_subscription_loads",
    "customer_updates",
)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = Path(source_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], label: str = "") -> None:
    ca, ce = Counter(actual), Counter(expected)
    if ca != ce:
        missing = list((ce - ca).elements())[:5]
        extra = list((ca - ce).elements())[:5]
        raise AssertionError(
            f"{label}: {len(actual)} rows vs {len(expected)} expected; "
            f"missing {missing}; unexpected {extra}"
        )


def assert_matches_sql(df: DataFrame, source_dir: str, sql: str, label: str = "") -> None:
    con = duck(source_dir)
    assert_same_rows(rows_of_spark(df), rows_of_sql(con, sql), label)
