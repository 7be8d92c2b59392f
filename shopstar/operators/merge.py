"""Merges into keyed tables: upsert and insert-if-absent.

Parquet tables have no row-level MERGE, so a merge is an anti-join of the
target against the source keys plus a union: one shuffle on the key for each
side, with no per-row Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from shopstar.operators.integrity import check_merge_cardinality


# How a row of a merged table came about.
CHANGE = "change"
INSERTED, UPDATED, UNCHANGED, KEPT = "inserted", "updated", "unchanged", "kept"


class MergeError(ValueError):
    """A merge source breaks the key rules; the target is left unchanged."""


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
           check: bool = True) -> DataFrame:
    """Insert new keys, replace every column of matched keys, keep the rest.

    Matched rows take the source row whole, nulls included. A source with a
    null or repeated key is refused with :class:`MergeError` when ``check``
    is set (one aggregate over the source, run eagerly).
    """
    keys = list(keys)
    if check:
        bad = check_merge_cardinality(source, keys).limit(1).collect()
        if bad:
            raise MergeError(f"merge source has a null or repeated key: {bad[0].asDict()}")
    source = source.select(*target.columns)
    kept = target.join(source.select(*keys), keys, "left_anti")
    return kept.unionByName(source)


def insert_if_absent(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add source rows whose key the target lacks; existing rows stay as they are.

    A key repeated in the source is added once, taking its smallest row; a key
    with a null in any column is never added.
    """
    keys = list(keys)
    source = source.select(*target.columns).dropna(subset=keys)
    others = [c for c in target.columns if c not in keys]
    if others:
        from shopstar.operators.dedupe import latest_per_key, ascending_nulls_last
        source = latest_per_key(source, keys, ascending_nulls_last(others))
    else:
        source = source.dropDuplicates(keys)
    new = source.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(new)


def merge_by_key(target: DataFrame, source: DataFrame, keys: Sequence[str], replace: bool = True) -> DataFrame:
    """Merge ``source`` into ``target`` in one join and say in ``change`` how each row came about.

    A row is inserted, updated (any column differs, nulls equal to nulls),
    unchanged, or kept because the source lacks its key. Without ``replace``
    rows of the target stay as they are. Both sides have unique keys without nulls.
    """
    old, new = (rows.select(*keys, F.struct(*target.columns).alias(name)) for rows, name in ((target, "_old"), (source, "_new")))
    differs = F.lit(UPDATED if replace else UNCHANGED)
    change = (F.when(F.col("_old").isNull(), INSERTED).when(F.col("_new").isNull(), KEPT)
              .when(F.col("_old").eqNullSafe(F.col("_new")), UNCHANGED).otherwise(differs))
    row = F.coalesce("_new", "_old") if replace else F.coalesce("_old", "_new")
    return old.join(new, list(keys), "full").select(row.alias("_row"), change.alias(CHANGE)).select("_row.*", CHANGE)
