"""What the warehouse showed at earlier moments, without building it anew for each of them.

Every staged row carries its load time. A version is current from its load
until a better one lands, so one pass over a key's versions in load order
tells what was known at any moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shopstar.functions import line_amount, month_start, overflows
from shopstar.operators.star import customer_version_rank, order_version_rank
from shopstar.plans.warehouse import Warehouse
from shopstar.schema import TOTAL
from shopstar.sources.staging import Staging


def customer_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state the customer dimension has held per customer, with the period it was current.

    Rows loaded at the same moment arrive together. A row that does not win, or
    wins with equal values, starts no period. The last period is open.
    """
    rows = Staging(spark, data_dir).customer_rows.where("customer_id IS NOT NULL")
    arrivals = rows.groupBy("customer_id", "loaded_at").agg(F.min(customer_version_rank()).alias("best"))
    in_time = Window.partitionBy("customer_id").orderBy("loaded_at")
    best = F.min("best").over(in_time.rowsBetween(Window.unboundedPreceding, 0))
    current = arrivals.select("customer_id", F.col("loaded_at").alias("valid_from"), best.alias("best")).select(
        "customer_id", "valid_from", F.struct("best.name", "best.email", "best.country", "best.signup_date").alias("state"))
    in_time = Window.partitionBy("customer_id").orderBy("valid_from")
    changed = current.withColumn("before", F.lag("state").over(in_time)).where(~F.col("state").eqNullSafe(F.col("before")))
    return changed.select("customer_id", "state.*", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"))


def revenue_restatement_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's revenue as known when it closed and as known today.

    An order counts at a month's close if the version that won by then lies in
    that month, and its lines if they, their product and the customer had been
    loaded by then. Both figures come from one join of lines and orders.
    """
    w = Warehouse.of(spark, data_dir)
    s = w.staging
    headers = s.order_headers.where("order_id IS NOT NULL")
    arrivals = headers.groupBy("order_id", "loaded_at").agg(F.min(order_version_rank()).alias("best"))
    closes = F.add_months(F.col("month"), 1).cast("timestamp_ntz")
    asked = headers.where("order_date IS NOT NULL").select("order_id", month_start(F.col("order_date")).alias("month")).distinct()
    # At equal times a close comes before what is loaded then.
    in_time = Window.partitionBy("order_id").orderBy("loaded_at", F.col("month").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    at_close = arrivals.unionByName(asked.withColumn("loaded_at", closes), allowMissingColumns=True) \
        .select("order_id", "month", F.min("best").over(in_time).alias("best")) \
        .where(month_start(F.col("best.order_date")) == F.col("month")) \
        .select("order_id", "best.customer_id", "month", closes.alias("closes"))
    today = w.dim_orders.where("order_date IS NOT NULL").select(
        "order_id", "customer_id", month_start(F.col("order_date")).alias("month"), F.lit(None).cast("timestamp_ntz").alias("closes"))

    def known(key: str) -> F.Column:
        in_time = F.col("closes").isNull() | (F.col("since") < F.col("closes"))
        return F.col(key).isNull() | (F.col("since").isNotNull() & in_time)

    customers = s.customer_rows.groupBy("customer_id").agg(F.min("loaded_at").alias("since"))
    orders = at_close.unionByName(today).join(customers, "customer_id", "left").where(known("customer_id")).select("order_id", "month", "closes")
    amount = line_amount(F.col("quantity"), F.col("price"))
    lines = s.order_lines.where(~F.coalesce(overflows(amount, TOTAL), F.lit(False))).select("order_id", "product_id", "loaded_at", amount.alias("amount"))
    # Lines are summed per product before the product is looked up.
    sold = lines.join(orders, "order_id").where("closes IS NULL OR loaded_at < closes") \
        .groupBy("month", "closes", "product_id").agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("lines"))
    products = w.staged_products.groupBy("product_id").agg(F.min("load_time").alias("since"))
    facts = sold.join(products, "product_id", "left").where(known("product_id"))

    def total(column: str, which: F.Column, dtype: str) -> F.Column:
        return F.coalesce(F.sum(F.when(which, F.col(column))), F.lit(0)).cast(dtype)

    closed, now = F.col("closes").isNotNull(), F.col("closes").isNull()
    months = facts.groupBy("month").agg(
        total("amount", closed, "decimal(22,2)").alias("revenue_at_close"), total("amount", now, "decimal(22,2)").alias("revenue_now"),
        total("lines", closed, "bigint").alias("lines_at_close"), total("lines", now, "bigint").alias("lines_now"))
    return months.select("month", "revenue_at_close", "revenue_now", (F.col("revenue_now") - F.col("revenue_at_close")).alias("restated"),
                         "lines_at_close", "lines_now")


# For every moment at which a customer has rows, the winner among the rows up to then, in DuckDB SQL.
CUSTOMER_STATES_SQL = """
WITH winners AS (
  SELECT m.customer_id, m.loaded_at, c.name, c.email, c.country, c.signup_date, row_number() OVER (
      PARTITION BY m.customer_id, m.loaded_at
      ORDER BY c.signup_date DESC NULLS FIRST, c.name ASC NULLS LAST, c.email ASC NULLS LAST, c.country ASC NULLS LAST,
               c.source_file ASC NULLS LAST, c.loaded_at) AS rn
  FROM (SELECT DISTINCT customer_id, loaded_at FROM customer_rows) m
  JOIN customer_rows c ON c.customer_id = m.customer_id AND c.loaded_at <= m.loaded_at),
marked AS (
  SELECT *, lag([name, email, country, CAST(signup_date AS VARCHAR)]) OVER (PARTITION BY customer_id ORDER BY loaded_at)
            IS DISTINCT FROM [name, email, country, CAST(signup_date AS VARCHAR)] AS changed
  FROM winners WHERE rn = 1)
SELECT customer_id, name, email, country, signup_date, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY customer_id ORDER BY loaded_at) AS valid_to
FROM marked WHERE changed
"""
