"""Helpers that compare a Spark result with a DuckDB reference statement."""

from __future__ import annotations

import json
import math
import os
from collections import Counter

import duckdb

INPUT_TABLES = (
    "merchandise_feed",
    "services_feed",
    "economy_groups",
    "reporter_registry",
    "search_requests",
)


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, str) and v[:1] in "[{":
        try:
            return ("json", _norm(json.loads(v)))
        except ValueError:
            return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9) + 0.0
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=False))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def diff(left: list[tuple], right: list[tuple], limit: int = 10) -> str:
    a, b = Counter(left), Counter(right)
    only_l = list((a - b).elements())[:limit]
    only_r = list((b - a).elements())[:limit]
    if not only_l and not only_r:
        return ""
    return f"only spark ({sum((a - b).values())}): {only_l}\nonly sql ({sum((b - a).values())}): {only_r}"
