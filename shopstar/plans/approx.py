"""Approximate answers with stated error bounds: sketches and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopstar.functions import month_start
from shopstar.plans.revenue import order_values
from shopstar.plans.warehouse import Warehouse

SAMPLE_RATE = 0.05
SAMPLE_SEED = 7


def approx_distinct_customers_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buying customers per order date (HyperLogLog++, 1% rsd)."""
    h = Warehouse.of(spark, data_dir).staging.order_headers.where(
        F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    return h.groupBy(F.col("order_date").cast("date").alias("date_id")).agg(
        F.approx_count_distinct("customer_id", rsd=0.01).alias("customers"),
        F.count(F.lit(1)).alias("rows"))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of order value per month (rank error 1/10,000)."""
    w = Warehouse.of(spark, data_dir)
    v = order_values(w).select(month_start(F.col("date_id")).alias("month"),
                               F.col("value").cast("double").alias("value"))
    q = v.groupBy("month").agg(F.count(F.lit(1)).alias("orders"),
                               F.percentile_approx("value", [0.5, 0.9, 0.99], 10000).alias("_q"))
    return q.select("month", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def approx_top_products(spark: SparkSession, data_dir: str, support: float = 0.0075,
                        tracked: int = 10000) -> DataFrame:
    """Frequently ordered products with approximate line counts, in one sketch pass.

    A frequent-items sketch tracking ``tracked`` items keeps every count within
    a small fraction of the line total; products estimated above ``support``
    of all lines are reported.
    """
    lines = Warehouse.of(spark, data_dir).staging.order_lines.where(F.col("product_id").isNotNull())
    sketch = lines.agg(F.count(F.lit(1)).alias("_n"),
                       F.expr(f"approx_top_k(product_id, {tracked}, {tracked})").alias("_top"))
    items = sketch.select("_n", F.explode("_top").alias("_t"))
    return items.where(F.col("_t.count") > F.col("_n") * support).select(
        F.col("_t.item").alias("product_id"), F.col("_t.count").cast("long").alias("est_lines"))


def sampled_revenue_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue estimated from a 5% Bernoulli sample of sales facts.

    Each fact is kept by a hash of its line id, so the sample does not depend on
    partitioning or task retries.
    """
    w = Warehouse.of(spark, data_dir)
    facts = w.fact_sales.where(F.col("date_id").isNotNull() & F.col("total_amount").isNotNull())
    bucket = F.pmod(F.xxhash64(F.col("order_item_id"), F.lit(SAMPLE_SEED)), F.lit(1_000_000))
    kept = facts.where(bucket < F.lit(int(SAMPLE_RATE * 1_000_000)))
    return kept.groupBy(month_start(F.col("date_id")).alias("month")).agg(
        F.count(F.lit(1)).alias("sampled"),
        (F.sum("total_amount").cast("double") / F.lit(SAMPLE_RATE)).alias("est_revenue"))
