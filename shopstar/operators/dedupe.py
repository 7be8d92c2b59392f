"""Keyed deduplication: keep each key's winning version.

``row_number`` over a key window filtered to rank 1 plans as a
``WindowGroupLimit`` on both sides of the shuffle, so each map task forwards
at most one row per key. A hot key therefore costs one row per task in the
exchange, not all of its versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def rank_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
                 rank_col: str = "rn") -> DataFrame:
    """Number each key's rows 1, 2, ... by ``order_by``."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w))


def keep_first_rank(ranked: DataFrame, rank_col: str = "rn") -> DataFrame:
    """Keep rank 1 and drop the rank column."""
    return ranked.where(F.col(rank_col) == 1).drop(rank_col)


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One row per key without nulls: the first by ``order_by``."""
    return keep_first_rank(rank_per_key(df.dropna(subset=list(keys)), keys, order_by))


def ascending_nulls_last(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]
