"""Table specifications for staging and warehouse tables.

Each column carries its Spark type and, for text, the character limit the
table enforces. Limits apply to the value after trailing spaces are removed;
surplus trailing spaces beyond the limit are cut on write.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...] = ()
    generated: tuple[str, ...] = field(default=())

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])


PRICE = T.DecimalType(10, 2)
TOTAL = T.DecimalType(12, 2)
TS = T.TimestampNTZType()

STAGING_CUSTOMERS = TableSpec("staging_customers", (
    Column("customer_id", T.StringType(), 50),
    Column("name", T.StringType(), 100),
    Column("email", T.StringType(), 100),
    Column("country", T.StringType(), 100),
    Column("signup_date", T.DateType()),
))

STAGING_PRODUCTS = TableSpec("staging_products", (
    Column("product_id", T.StringType(), 50),
    Column("name", T.StringType(), 100),
    Column("category", T.StringType(), 255),
    Column("price", PRICE),
))

STAGING_ORDERS = TableSpec("staging_orders", (
    Column("order_id", T.StringType(), 50),
    Column("customer_id", T.StringType(), 50),
    Column("order_date", TS),
    Column("order_status", T.StringType(), 50),
    Column("total_amount", TOTAL),
))

STAGING_ORDER_ITEMS = TableSpec("staging_order_items", (
    Column("order_item_id", T.LongType()),
    Column("order_id", T.StringType(), 50),
    Column("product_id", T.StringType(), 50),
    Column("quantity", T.IntegerType()),
    Column("price", PRICE),
), key=("order_item_id",), generated=("order_item_id",))

STAGING_TABLES = {t.name: t for t in (STAGING_CUSTOMERS, STAGING_PRODUCTS, STAGING_ORDERS, STAGING_ORDER_ITEMS)}

DIM_CUSTOMERS = TableSpec("dim_customers", STAGING_CUSTOMERS.columns, key=("customer_id",))

DIM_PRODUCTS = TableSpec("dim_products", (
    Column("product_id", T.StringType(), 50),
    Column("product_name", T.StringType(), 255),
    Column("category", T.StringType(), 255),
    Column("price", PRICE),
), key=("product_id",))

DIM_ORDERS = TableSpec("dim_orders", (
    Column("order_id", T.StringType(), 50),
    Column("customer_id", T.StringType(), 50),
    Column("order_date", TS),
    Column("status", T.StringType(), 50),
    Column("total_amount", TOTAL),
), key=("order_id",))

DIM_DATE = TableSpec("dim_date", (
    Column("date_id", T.DateType()),
    Column("day", T.IntegerType()),
    Column("month", T.IntegerType()),
    Column("year", T.IntegerType()),
), key=("date_id",))

FACT_SALES = TableSpec("fact_sales", (
    Column("order_item_id", T.LongType()),
    Column("order_id", T.StringType(), 50),
    Column("customer_id", T.StringType(), 50),
    Column("product_id", T.StringType(), 50),
    Column("date_id", T.DateType()),
    Column("quantity", T.IntegerType()),
    Column("unit_price", PRICE),
    Column("total_amount", TOTAL),
), key=("order_item_id",))

WAREHOUSE_TABLES = {t.name: t for t in (DIM_CUSTOMERS, DIM_PRODUCTS, DIM_ORDERS, DIM_DATE, FACT_SALES)}
