"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = ("order_headers", "order_lines", "customer_rows", "product_rows", "feed_files",
          "new_accounts", "order_requests", "request_lines")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def duckdb_rows(sf_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _cell_key(v):
    if v is None:
        return (1, "")
    return (0, v) if isinstance(v, float) else (0, repr(v))


def _same_cell(a, b) -> bool:
    # Means summed in another order differ in the last bits of a double.
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same_rows(df: DataFrame, expected: list[tuple]) -> None:
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=lambda r: tuple(map(_cell_key, r)))
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=lambda r: tuple(map(_cell_key, r)))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_same_cell(a, b) for a, b in zip(g, w)), f"row {g} differs from {w}"
