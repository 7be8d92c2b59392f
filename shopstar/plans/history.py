"""Replaying loads: merges of one load into the warehouse built from the loads before it.

Staging is append-only and every row carries its load time, so the warehouse
as it stood after any earlier load can be rebuilt by filtering staging on that
time. These jobs split staging at a load time, build the same dimension from
both sides and merge or compare them with the library's merge operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopstar.operators.merge import insert_if_absent, upsert
from shopstar.operators.star import CUSTOMER_COLUMNS
from shopstar.plans.warehouse import Warehouse
from shopstar.session import stored
from shopstar.sources.staging import StagingWindow

# The load time at which staging is split into an earlier and a later load.
DEFAULT_SPLIT = "2025-01-01 00:00:00"


def _before(spark: SparkSession, data_dir: str, split: str) -> Warehouse:
    """The warehouse built only from rows loaded before ``split``."""
    return Warehouse(StagingWindow(spark, data_dir, loaded_before=split))


def _from(spark: SparkSession, data_dir: str, split: str) -> Warehouse:
    """The warehouse built only from rows loaded at or after ``split``."""
    return Warehouse(StagingWindow(spark, data_dir, loaded_from=split))


def upsert_by_key(spark: SparkSession, data_dir: str, split: str = DEFAULT_SPLIT) -> DataFrame:
    """Upsert the customer dimension of the later load into that of the earlier loads.

    New keys are inserted, matched keys take every source column (nulls
    included) and unmatched target rows stay. A source with a repeated or null
    key is refused before anything is merged. Returns the merged table as written.
    """
    target = _before(spark, data_dir, split).dim_customers
    source = _from(spark, data_dir, split).dim_customers
    return stored(upsert(target, source, ["customer_id"], check=True), "dim-customers")


def insert_new_dates(spark: SparkSession, data_dir: str, split: str = DEFAULT_SPLIT) -> DataFrame:
    """Insert the dates of all staged order headers into the date dimension of the earlier loads.

    Existing dates stay as they are; each new date is added once.
    """
    target = _before(spark, data_dir, split).dim_date
    source = Warehouse.of(spark, data_dir).dim_date
    return insert_if_absent(target, source, ["date_id"])


def dimension_change_log(spark: SparkSession, data_dir: str, split: str = DEFAULT_SPLIT) -> DataFrame:
    """Customer dimension rows that a refresh over all loads inserts or changes.

    Compares the dimension built from the loads before ``split`` with the one
    built from all loads: keys only in the new one are inserts; keys in both
    with any column different (nulls equal to nulls) are updates, listing the
    changed columns in table order. One shuffle join on the key.
    """
    old = _before(spark, data_dir, split).dim_customers
    new = Warehouse.of(spark, data_dir).dim_customers
    values = [c for c in CUSTOMER_COLUMNS if c != "customer_id"]
    old = old.select("customer_id", *[F.col(c).alias(f"_old_{c}") for c in values],
                     F.lit(True).alias("_in_old"))
    joined = new.join(old, "customer_id", "left")
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"_old_{c}")), F.lit(c)) for c in values]
    changed = F.filter(F.array(*differs), lambda x: x.isNotNull())
    out = joined.select(
        "customer_id",
        F.when(F.col("_in_old").isNull(), F.lit("insert")).otherwise(F.lit("update")).alias("change"),
        F.when(F.col("_in_old").isNull(), F.array().cast("array<string>")).otherwise(changed)
        .alias("changed_columns"))
    return out.where((F.col("change") == "insert") | (F.size("changed_columns") > 0))
