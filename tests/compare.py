"""Order-insensitive comparison of a Spark result with DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("listens", "listen_lines", "listener_profiles")


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, digits)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), digits)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def duckdb_rows(root: str, sql: str, digits: int = 9):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = [tuple(_norm(v, digits) for v in r) for r in cur.fetchall()]
    return names, rows


def spark_rows(df, digits: int = 9):
    names = df.columns
    rows = [tuple(_norm(v, digits) for v in r) for r in df.collect()]
    return names, rows


def assert_same(df, root: str, sql: str, digits: int = 9, ordered: bool = False):
    s_names, s_rows = spark_rows(df, digits)
    d_names, d_rows = duckdb_rows(root, sql, digits)
    assert s_names == d_names, (s_names, d_names)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    if not ordered:
        s_rows, d_rows = sorted(s_rows, key=_key), sorted(d_rows, key=_key)
    for a, b in zip(s_rows, d_rows):
        assert a == b, f"\nspark:  {a}\nduckdb: {b}"
