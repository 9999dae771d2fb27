"""Row comparison helpers for tests (order-insensitive unless asked)."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float | Decimal):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, list | tuple):
        return tuple(_norm(x) for x in v)
    return v


def norm_rows(rows) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in rows]


def sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def same_rows(actual, expected, ordered: bool = False) -> tuple[bool, str]:
    a, e = norm_rows(actual), norm_rows(expected)
    if not ordered:
        a, e = sorted(a, key=sort_key), sorted(e, key=sort_key)
    if a == e:
        return True, ""
    extra = [r for r in a if r not in e][:5]
    missing = [r for r in e if r not in a][:5]
    return False, f"{len(a)} vs {len(e)} rows; unexpected {extra}; missing {missing}"


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    import os

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con
