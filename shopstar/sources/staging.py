"""Read the staged tables of one data folder.

The folder holds one Parquet table per staged entity, as the landing jobs
append them: ``order_lines``, ``order_headers``, ``customer_rows``,
``product_rows``, ``feed_files`` and the daily order batch inputs
``new_accounts``, ``order_requests`` and ``request_lines``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, functions as F

# The load-time column of each staged table, used to replay staging as of a past load.
LOAD_TIME = {
    "order_lines": "loaded_at", "order_headers": "loaded_at", "customer_rows": "loaded_at",
    "product_rows": "loaded_at", "feed_files": "fetched_at",
}

STAGED_TABLES = (
    "order_lines", "order_headers", "customer_rows", "product_rows", "feed_files",
    "new_accounts", "order_requests", "request_lines",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass
class Staging:
    """Lazily read staged tables of a folder; each property is one scan."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def order_lines(self) -> DataFrame:
        return self.table("order_lines")

    @cached_property
    def order_headers(self) -> DataFrame:
        return self.table("order_headers")

    @cached_property
    def customer_rows(self) -> DataFrame:
        return self.table("customer_rows")

    @cached_property
    def product_rows(self) -> DataFrame:
        return self.table("product_rows")

    @cached_property
    def feed_files(self) -> DataFrame:
        return self.table("feed_files")

    @cached_property
    def new_accounts(self) -> DataFrame:
        return self.table("new_accounts")

    @cached_property
    def order_requests(self) -> DataFrame:
        return self.table("order_requests")

    @cached_property
    def request_lines(self) -> DataFrame:
        return self.table("request_lines")

    def register_views(self) -> None:
        """Register every staged table as a temporary view under its name."""
        for name in STAGED_TABLES:
            self.table(name).createOrReplaceTempView(name)



@dataclass
class StagingWindow(Staging):
    """Staging as loaded within a window of load times, ``[loaded_from, loaded_before)``.

    Either bound may be left open. The filter is on each table's load-time
    column, so it reaches the Parquet scan as a pushed predicate and row
    groups outside the window are skipped. Tables without a load time (the
    daily batch inputs) are read whole.
    """

    loaded_from: str | None = None
    loaded_before: str | None = None

    def table(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.data_dir, name)
        col = LOAD_TIME.get(name)
        if col is None:
            return df
        if self.loaded_from is not None:
            df = df.where(F.col(col) >= F.lit(self.loaded_from).cast("timestamp_ntz"))
        if self.loaded_before is not None:
            df = df.where(F.col(col) < F.lit(self.loaded_before).cast("timestamp_ntz"))
        return df
