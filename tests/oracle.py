"""Run reference SQL in DuckDB over a data folder and compare with a Spark result."""

from __future__ import annotations

import os
from collections import Counter

import duckdb


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and hasattr(v, "replace") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con.execute(sql).fetchall()


def as_bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)
