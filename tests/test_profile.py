"""The profile of staged columns against DuckDB counts of the same files."""

from __future__ import annotations

import pytest

from compare import duckdb_rows
from conftest import data_root
from shopstar.plans import quality


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_every_staged_column_is_profiled_exactly(spark, size):
    folder = f"{data_root()}/{size}"
    profile = quality.staging_profile(spark, folder).collect()
    assert len({(r.table_name, r.column_name) for r in profile}) == len(profile) == 30
    want = duckdb_rows(folder, " UNION ALL ".join(
        f"SELECT '{r.table_name}' AS t, '{r.column_name}' AS c, count(*) AS n, count(*) - count({r.column_name}) AS nulls, "
        f"count(DISTINCT {r.column_name}) AS d FROM {r.table_name}" for r in profile))
    rows = want.to_dict("records") if hasattr(want, "to_dict") else want
    got = {(r.table_name, r.column_name, r.row_count, r.null_count, r.distinct_count) for r in profile}
    assert got == {tuple(r.values()) if isinstance(r, dict) else tuple(r) for r in rows}


def test_an_empty_column_and_text_lengths(spark):
    rows = spark.createDataFrame([("abc", None), ("a", None), ("a", None), (None, None)], "t string, n int")
    assert tuple(quality.column_profile(rows, "t").first()) == (4, 1, 2, 1, 3, "a", "abc")
    assert tuple(quality.column_profile(rows.limit(0), "n").first()) == (0, 0, 0, None, None, None, None)
