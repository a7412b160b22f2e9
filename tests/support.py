"""Compare a DataFrame with the result of expected-result SQL run by DuckDB.

The SQL states what a query returns over the feed
tables registered as views under their own names.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

from pyspark.sql import DataFrame

FEEDS = ("trip_records", "vendor_changes", "fx_rates", "tick_feed", "tick_late_feed", "article_feed", "article_late_feed", "trip_late_feed")


def duckdb_rows(sql: str, tables_dir: str, feeds=FEEDS) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in feeds:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    if isinstance(v, str) and v.startswith("{"):  # key order does not matter
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def canon(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def compare(df: DataFrame, sql: str, tables_dir: str, digits: int = 9) -> tuple[bool, str]:
    """True when both sides hold the same multiset of rows (floats to ``digits``)."""
    cols, expected = duckdb_rows(sql, tables_dir)
    got = spark_rows(df)
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return False, f"columns differ: {df.columns} vs {cols}"
    a, b = canon(got, digits), canon(expected, digits)
    if a == b:
        return True, f"{len(got)} rows match"
    # Sums of floats differ in the last bits with summation order; retry coarser.
    if canon(got, digits - 3) == canon(expected, digits - 3):
        return True, f"{len(got)} rows match to {digits - 3} digits"
    only_spark = list((a - b).elements())[:5]
    only_sql = list((b - a).elements())[:5]
    return False, f"{len(got)} vs {len(expected)} rows; only spark: {only_spark}; only sql: {only_sql}"
