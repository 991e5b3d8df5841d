"""Comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

INPUT_TABLES = ["invoice_lines", "oltp_transactions", "dw_customers", "dw_products"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else x) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, folder: str, sql: str, ignore: tuple[str, ...] = ()) -> None:
    names, expected = duckdb_rows(folder, sql)
    cols = [c for c in names if c not in ignore]
    got_rows = spark_df.select(*cols).collect()
    idx = [names.index(c) for c in cols]
    exp = sorted((tuple(_norm(r[i]) for i in idx) for r in expected), key=_key)
    got = sorted((tuple(_norm(v) for v in r) for r in got_rows), key=_key)
    assert len(got) == len(exp), f"{len(got)} rows from Spark, {len(exp)} from SQL"
    for g, e in zip(got, exp):
        assert all(_close(a, b) for a, b in zip(g, e)), f"row differs:\n spark {g}\n sql   {e}"
