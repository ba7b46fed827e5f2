"""Comparison of Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "stores", "order_facts", "order_money", "order_details", "basket_items", "redemptions", "promo_campaigns",
    "store_days", "availability_log", "ad_campaigns", "ad_charges", "search_log", "report_rosters", "code_labels",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, (Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return [tuple(norm(r[i]) for i in idx) for r in res.fetchall()]


def compare(spark_df, con, sql: str, tolerance: float = 0.0) -> tuple[list, list]:
    """Rows only in Spark and rows only in DuckDB (multiset difference). With a tolerance, numeric
    values that differ by at most it are treated as equal (pairs are matched on the other fields)."""
    cols = spark_df.columns
    a = Counter(spark_rows(spark_df))
    b = Counter(duck_rows(con, sql, cols))
    only_a = list((a - b).elements())
    only_b = list((b - a).elements())
    if tolerance and only_a and only_b:
        only_a, only_b = _match_close(only_a, only_b, tolerance)
    return only_a, only_b


def _close(x, y, tol):
    if isinstance(x, float) and isinstance(y, float):
        return abs(x - y) <= tol + 1e-9
    return x == y


def _match_close(a, b, tol):
    rest_b = list(b)
    left = []
    for row in a:
        for i, other in enumerate(rest_b):
            if len(row) == len(other) and all(_close(x, y, tol) for x, y in zip(row, other)):
                del rest_b[i]
                break
        else:
            left.append(row)
    return left, rest_b
