"""Creating the nine typed tables before any load, and describing them."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopstar.plans.warehouse import table_rows, write_merged
from shopstar.schema import STAGING_TABLES, WAREHOUSE_TABLES
from shopstar.sources.published import current_version, publish
from shopstar.sources.store import StagingStore


def create_tables(spark: SparkSession, root: str) -> None:
    """Create the four staging tables below ``root/staging`` and the five warehouse tables below ``root/warehouse``.

    Tables that exist stay as they are. The warehouse tables are created together, as a first empty version.
    """
    store, warehouse = StagingStore(spark, f"{root}/staging"), f"{root}/warehouse"
    for name in STAGING_TABLES:
        store.create(name)
    if current_version(spark, warehouse) is None:
        version = f"v-{uuid.uuid4().hex}"
        for name, spec in WAREHOUSE_TABLES.items():
            write_merged(name, spark.createDataFrame([], spec.struct()), None, f"{warehouse}/{version}/{name}")
        publish(spark, warehouse, version)


def describe_tables(spark: SparkSession, root: str) -> DataFrame:
    """One row per column of the nine tables: place, type, text limit, whether it is the key, and the table's rows."""
    store, version = StagingStore(spark, f"{root}/staging"), current_version(spark, f"{root}/warehouse")
    specs = {**STAGING_TABLES, **WAREHOUSE_TABLES}
    columns = [(name, i, c.name, c.dtype.simpleString(), c.max_length, c.name in spec.key)
               for name, spec in specs.items() for i, c in enumerate(spec.columns, 1)]
    rows = [(store.read(name) if name in STAGING_TABLES else table_rows(spark, name, f"{version}/{name}"))
            .agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit(name)) for name in specs]
    described = spark.createDataFrame(columns, "table_name string, position int, column_name string, data_type string, max_length int, is_key boolean")
    return described.join(reduce(DataFrame.unionByName, rows), "table_name")
