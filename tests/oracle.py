"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as bags."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from tunestar.plans.sql import statement

import duckdb

TABLES = ("activity_log", "song_catalog", "log_lines", "song_docs", "load_history", "accounts")


def sql_text(name: str) -> str:
    return statement(name)


def duck_rows(data_dir: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rows]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _coarse(x):
    return float(f"{x:.6g}") if isinstance(x, float) else x


def _key(row):
    return tuple((x is None, str(type(x)), _coarse(x) if x is not None else 0) for x in row)


def _same(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def normalize(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_bag(spark_df, data_dir: str, sql: str):
    columns = spark_df.columns
    got = normalize(tuple(r) for r in spark_df.collect())
    want = normalize(duck_rows(data_dir, sql, columns))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert _same(g, w), f"first difference: spark {g} vs duckdb {w}"
