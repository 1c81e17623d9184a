"""Runs reference SQL in DuckDB over the staging tables and compares with Spark, ignoring order."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb


def _canon(v):
    if v is None:
        return "null"
    if isinstance(v, float):
        return "nan" if math.isnan(v) else f"{v:.9g}"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def duckdb_rows(sql: str, root: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    result = con.execute(sql)
    return [d[0] for d in result.description], Counter(tuple(_canon(v) for v in r) for r in result.fetchall())


def spark_rows(df) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(_canon(v) for v in r) for r in df.collect())


def mismatch(df, sql: str, root: str) -> str | None:
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(sql, root)
    if scols != dcols:
        return f"columns {scols} != {dcols}"
    if srows != drows:
        return f"only Spark: {list(srows - drows)[:2]}; only DuckDB: {list(drows - srows)[:2]}"
    return None
