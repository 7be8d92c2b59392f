"""Loads that write: merged tables, staged feeds and order batches, exact bindings."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopstar.functions import trailing_trim_to
from shopstar.operators.merge import insert_if_absent
from shopstar.plans import  tables


def test_only_surplus_trailing_spaces_are_cut(spark):
    rows = spark.createDataFrame([("abcdef",), ("abc   ",), ("ab",), (None,)], "t string")
    assert [r[0] for r in rows.select(trailing_trim_to(F.col("t"), 4)).collect()] == ["abcdef", "abc ", "ab", None]


def test_a_null_in_any_key_column_is_never_inserted(spark):
    target = spark.createDataFrame([(1, 1, "old")], "a int, b int, v string")
    source = spark.createDataFrame([(1, None, "x"), (None, 1, "x"), (1, 2, "new"), (1, 1, "x")], target.schema)
    assert sorted(map(tuple, insert_if_absent(target, source, ["a", "b"]).collect())) == [(1, 1, "old"), (1, 2, "new")]
