"""Comparison of Spark results with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = (
    "service_orders", "order_changes", "tickets", "subscriber_plans", "prospect_plans",
    "prospect_accounts", "annotations", "signal_responses", "city_regions", "service_categories",
)


def normalize(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def rows_of(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in rows)


def duckdb_rows(sql: str, table_dir: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{table_dir}/{table}.parquet')")
    result = con.sql(sql)
    return list(result.columns), rows_of(result.fetchall())


def spark_rows(df) -> tuple[list[str], Counter]:
    return list(df.columns), rows_of(df.collect())
