"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["topic_records", "wire_records", "publish_requests", "consumer_commits", "topic_catalog", "record_arrivals"]


def duck(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1e6))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 9))
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", v)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def same_multiset(a_cols, a_rows, b_cols, b_rows) -> tuple[bool, str]:
    if [c.lower() for c in a_cols] != [c.lower() for c in b_cols]:
        return False, f"columns differ: {a_cols} vs {b_cols}"
    ca = Counter(tuple(_norm(v) for v in r) for r in a_rows)
    cb = Counter(tuple(_norm(v) for v in r) for r in b_rows)
    if ca == cb:
        return True, f"{len(a_rows)} rows match"
    only_a = list((ca - cb).elements())[:3]
    only_b = list((cb - ca).elements())[:3]
    return False, (f"{len(a_rows)} vs {len(b_rows)} rows; only spark e.g. {only_a}; "
                   f"only duckdb e.g. {only_b}")
