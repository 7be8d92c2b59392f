"""Star-schema builders: customer, product, order and date dimensions and the sales fact.

Every dimension keeps one winning staged version per key (SCD type 1):

* customers: latest ``signup_date``, a missing date counting as latest;
* products: highest ``price``, a missing price counting as highest, so a
  later, cheaper version never replaces a higher price;
* orders: latest ``order_date``, a missing date counting as latest.

Ties go to the smallest remaining columns in table order, nulls last, which
makes every build deterministic. ``dim_date`` holds each calendar date of any
staged order version. The fact has one row per staged line whose order has a
staged header; lines that would break a reference or overflow their amount
are set aside with a reason instead of failing the load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from shopstar.functions import date_key, date_parts, line_amount, overflows
from shopstar.operators.dedupe import latest_per_key
from shopstar.schema import PRICE, TOTAL

CUSTOMER_COLUMNS = ["customer_id", "name", "email", "country", "signup_date"]
PRODUCT_COLUMNS = ["product_id", "product_name", "category", "price"]
ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "status", "total_amount"]
DATE_COLUMNS = ["date_id", "day", "month", "year"]
FACT_COLUMNS = ["order_item_id", "order_id", "customer_id", "product_id", "date_id",
                "quantity", "unit_price", "total_amount"]


def customer_version_order():
    return [F.col("signup_date").desc_nulls_first(), F.col("name").asc_nulls_last(),
            F.col("email").asc_nulls_last(), F.col("country").asc_nulls_last(),
            F.col("source_file").asc_nulls_last(), F.col("loaded_at").asc_nulls_last()]


def product_version_order():
    return [F.col("price").desc_nulls_first(), F.col("name").asc_nulls_last(),
            F.col("category").asc_nulls_last(), F.col("source").asc_nulls_last(),
            F.col("load_time").asc_nulls_last()]


def order_version_order():
    return [F.col("order_date").desc_nulls_first(), F.col("customer_id").asc_nulls_last(),
            F.col("order_status").asc_nulls_last(), F.col("total_amount").asc_nulls_last(),
            F.col("source_file").asc_nulls_last(), F.col("loaded_at").asc_nulls_last()]


def version_rank(latest: str, ties: Sequence[str], carried: Sequence[str]) -> Column:
    """The order of a key's versions as one value: the smallest struct belongs to the winner.

    The greatest ``latest`` first with a missing one first of all, then the
    smallest ``ties``, nulls last. The ``carried`` columns come along, so a
    plain minimum finds the winner, over any rows and in streaming state too.
    """
    newest = F.col(latest)
    order = [newest.isNotNull(), -F.unix_micros(newest.cast("timestamp"))]
    for tie in ties:
        order += [F.col(tie).isNull(), F.col(tie)]
    return F.struct(*[part.alias(f"_{i}") for i, part in enumerate(order)], *carried)


def customer_version_rank() -> Column:
    return version_rank("signup_date", ("name", "email", "country", "source_file", "loaded_at"), CUSTOMER_COLUMNS[1:])


def order_version_rank() -> Column:
    return version_rank("order_date", ("customer_id", "order_status", "total_amount", "source_file", "loaded_at"),
                        ("customer_id", "order_date", "order_status", "total_amount"))


def staged_products(product_rows: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """All staged catalogue rows: CSV rows plus objects of accepted feed responses.

    Columns ``product_id, name, category, price, source, load_time``; the source is
    the landing file name and the load time ``loaded_at`` or ``fetched_at``.
    """
    csv = product_rows.select("product_id", "name", "category", F.col("price").cast(PRICE),
                              F.col("source_file").alias("source"),
                              F.col("loaded_at").alias("load_time"))
    feed = feed_rows.select("product_id", "name", "category", F.col("price").cast(PRICE),
                            F.col("file_name").alias("source"),
                            F.col("fetched_at").alias("load_time"))
    return csv.unionByName(feed)


def build_dim_customers(customer_rows: DataFrame) -> DataFrame:
    """Each customer's winning version, columns copied unchanged."""
    return latest_per_key(customer_rows, ["customer_id"], customer_version_order()).select(*CUSTOMER_COLUMNS)


def build_dim_products(products: DataFrame) -> DataFrame:
    """Each product's highest-priced staged version with its name and category.

    ``products`` is the output of :func:`staged_products`.
    """
    best = latest_per_key(products, ["product_id"], product_version_order())
    return best.select("product_id", F.col("name").alias("product_name"), "category", "price")


def build_dim_orders(order_headers: DataFrame) -> DataFrame:
    """Each order's latest header version; the status is kept as staged."""
    best = latest_per_key(order_headers, ["order_id"], order_version_order())
    return best.select("order_id", "customer_id", "order_date",
                       F.col("order_status").alias("status"), "total_amount")


def build_dim_date(order_headers: DataFrame) -> DataFrame:
    """Every calendar date of any staged order version, with day, month and year.

    Distinct dates are taken before deriving the parts, so the aggregate's
    partial step collapses rows to dates inside each map task.
    """
    dates = order_headers.where(F.col("order_date").isNotNull()).select(
        date_key(F.col("order_date")).alias("date_id")).distinct()
    return dates.select("date_id", *date_parts(F.col("date_id")))


def set_aside_rows(df: DataFrame, key: str, reason: str) -> DataFrame:
    """Staged rows a dimension build leaves out because their key is null."""
    return df.where(F.col(key).isNull()).withColumn("reason", F.lit(reason))


def fact_candidates(order_lines: DataFrame, dim_orders: DataFrame, dim_products: DataFrame,
                    dim_customers: DataFrame, product_columns: Sequence[str] = (),
                    customer_columns: Sequence[str] = (), order_columns: Sequence[str] = ()) -> DataFrame:
    """Lines with a staged header, their fact columns and a set-aside reason (or null).

    The customer check runs on the order dimension, one row per order, so only
    the product check and the orders touch line volume. Orders come last: the
    result lies together by order, and grouping by order needs no exchange.
    All joins hash the distinct dimension keys and stream the other side, so
    a product or customer named by many rows is never sorted or held by one task.
    ``product_columns``, ``customer_columns`` and ``order_columns`` of the
    dimensions come along from these joins, so lines need not join them again.
    """
    customers = dim_customers.select("customer_id", F.lit(True).alias("_known_customer"), *customer_columns)
    orders = dim_orders.select("order_id", "customer_id", date_key(F.col("order_date")).alias("date_id"), *order_columns) \
        .join(customers.hint("shuffle_hash"), "customer_id", "left")
    products = dim_products.select("product_id", F.lit(True).alias("_known_product"), *product_columns)
    lines = order_lines.select("order_item_id", "order_id", "product_id", "quantity",
                               F.col("price").alias("unit_price"))
    joined = lines.join(products.hint("shuffle_hash"), "product_id", "left").join(orders.hint("shuffle_hash"), "order_id")
    amount = line_amount(F.col("quantity"), F.col("unit_price"))
    reason = (F.when(F.col("product_id").isNotNull() & F.col("_known_product").isNull(), "unknown_product")
              .when(F.col("customer_id").isNotNull() & F.col("_known_customer").isNull(), "unknown_customer")
              .when(overflows(amount, TOTAL), "overflow"))
    return joined.select(
        "order_item_id", "order_id", "customer_id", "product_id", "date_id", "quantity",
        "unit_price", F.when(~overflows(amount, TOTAL), amount.cast(TOTAL)).alias("total_amount"),
        reason.alias("reason"), *product_columns, *customer_columns, *order_columns)


def build_fact_sales(order_lines: DataFrame, dim_orders: DataFrame, dim_products: DataFrame,
                     dim_customers: DataFrame, product_columns: Sequence[str] = (),
                     customer_columns: Sequence[str] = (), order_columns: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """The sales fact and its quarantine of set-aside lines.

    One fact per staged line whose order id has a staged header; customer and
    date come from the order's latest version, quantity and unit price from
    the line. Lines naming an unknown product or customer, or whose amount
    overflows decimal(12,2), go to the quarantine with their reason. Lines
    delivered twice give two facts. Facts also carry ``product_columns`` of
    their product and ``customer_columns`` of their customer, null where they
    name none, and ``order_columns`` of their order.
    """
    carried = (product_columns, customer_columns, order_columns)
    cand = fact_candidates(order_lines, dim_orders, dim_products, dim_customers, *carried)
    fact = cand.where(F.col("reason").isNull()).select(*FACT_COLUMNS, *[c for columns in carried for c in columns])
    quarantine = cand.where(F.col("reason").isNotNull())
    return fact, quarantine
