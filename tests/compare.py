"""Comparing a Spark result with a DuckDB result as unordered rows."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

TABLES = ("moments", "legacy_moments", "exports", "matches")


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, list | tuple):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def same_rows(spark_result, duck_result, digits: int = 9) -> tuple[bool, str]:
    s_names, s_rows = spark_result
    d_names, d_rows = duck_result
    if list(s_names) != list(d_names):
        return False, f"columns differ: {s_names} vs {d_names}"
    a = Counter(tuple(_norm(v, digits) for v in r) for r in s_rows)
    b = Counter(tuple(_norm(v, digits) for v in r) for r in d_rows)
    if a == b:
        return True, ""
    only_a = list((a - b).items())[:5]
    only_b = list((b - a).items())[:5]
    return False, f"{len(s_rows)} vs {len(d_rows)} rows; only spark: {only_a}; only duckdb: {only_b}"
