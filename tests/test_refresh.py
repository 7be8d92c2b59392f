"""Refreshes into existing tables, the whole run from landed data to the report, and earlier states."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from compare import assert_same_rows
from conftest import data_root
from shopstar.operators.merge import merge_by_key
from shopstar.plans import timeline, warehouse

SIZES = pytest.mark.parametrize("size", ["sf0.001", "odd"])


def test_a_merge_says_how_each_row_came_about(spark):
    target = spark.createDataFrame([(1, "a", None), (2, "b", None), (3, None, 3)], "k int, v string, w int")
    source = spark.createDataFrame([(2, "b", None), (3, None, None), (4, "d", 4)], target.schema)
    rows = lambda replace: sorted(map(tuple, merge_by_key(target, source, ["k"], replace).collect()))
    assert rows(True) == [(1, "a", None, "kept"), (2, "b", None, "unchanged"), (3, None, None, "updated"), (4, "d", 4, "inserted")]
    assert rows(False) == [(1, "a", None, "kept"), (2, "b", None, "unchanged"), (3, None, 3, "unchanged"), (4, "d", 4, "inserted")]


@SIZES
def test_restated_months_match_a_warehouse_rebuilt_at_each_close(spark, size):
    data = f"{data_root()}/{size}"
    times = {"order_lines": "loaded_at", "order_headers": "loaded_at", "customer_rows": "loaded_at", "product_rows": "loaded_at", "feed_files": "fetched_at"}

    def months(before: str) -> dict:
        con = duckdb.connect()
        for t, time in times.items():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data}/{t}.parquet') WHERE {time} < TIMESTAMP '{before}'")
        return {r[0]: r[1:] for r in con.execute(
            "SELECT CAST(date_trunc('month', date_id) AS DATE), coalesce(sum(total_amount), 0), count(*) "
            f"FROM ({warehouse.SALES_FACTS_SQL}) WHERE date_id IS NOT NULL GROUP BY 1").fetchall()}

    today, want = months("9999-01-01"), []
    for month in sorted({dt.date(y, m, 1) for y in (2023, 2024, 2025, 2026) for m in range(1, 13)} | today.keys()):
        close = (month + dt.timedelta(days=32)).replace(day=1)
        then, now = months(close.isoformat()).get(month), today.get(month)
        if then or now:
            (a, n), (b, k) = then or (0, 0), now or (0, 0)
            want.append((month, a, b, b - a, n, k))
    assert_same_rows(timeline.revenue_restatement_by_month(spark, data), want)
