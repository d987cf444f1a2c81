"""Comparing a Spark result with a DuckDB reference statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "listings", "archive_listings", "fetched_pages", "site_config", "selector_config", "field_mapping",
    "product_dim", "mart_product", "brand_dim", "etl_process", "etl_log",
)


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 6)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def compare(df: DataFrame, base: str, sql: str) -> tuple[bool, str]:
    """Equal as multisets of rows, columns by position, numbers to six decimals."""
    spark_rows = [tuple(r) for r in df.collect()]
    cols, ref_rows = duck_rows(base, sql)
    a, b = multiset(spark_rows), multiset(ref_rows)
    if len(df.columns) != len(cols):
        return False, f"columns differ: {df.columns} vs {cols}"
    if a == b:
        return True, f"{len(spark_rows)} rows equal"
    only_spark = list((a - b).elements())[:3]
    only_ref = list((b - a).elements())[:3]
    return False, (f"spark {len(spark_rows)} rows, reference {len(ref_rows)} rows; "
                   f"only in spark: {only_spark}; only in reference: {only_ref}")
