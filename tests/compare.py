"""Helpers to compare a Spark result with an independent DuckDB answer as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from icuflow.sources.bronze import RAW_TABLES


def canonical(value):
    if value is None:
        return "null"
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return repr(round(value, 9))
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    if hasattr(value, "isoformat"):
        return value.isoformat()
    return str(value)


def spark_rows(df) -> tuple[list[str], Counter]:
    rows = df.collect()
    return list(df.columns), Counter(tuple(canonical(v) for v in r) for r in rows)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    try:
        for name in (*RAW_TABLES, "lab_file_drops"):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        rows = cur.fetchall()
    finally:
        con.close()
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, int) and not isinstance(v, bool):
                vals.append(str(v))
            else:
                vals.append(canonical(v))
        out.append(tuple(vals))
    return cols, Counter(out)


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    only_left = list((left - right).items())[:limit]
    only_right = list((right - left).items())[:limit]
    return f"spark-only {only_left}\nsql-only {only_right}"
