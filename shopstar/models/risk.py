"""The chance that an order ends cancelled or returned.

Features of an order use only what was known when it was placed; of the
customer's history only orders old enough to have reached their end. The model
is fitted on the earlier orders and judged on the later ones.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shopstar.functions import text_key
from shopstar.plans.warehouse import Warehouse
from shopstar.session import stored

SETTLE_DAYS = 30  # days after which an order's end is taken as known
HELD_OUT_DAYS = 91  # the latest orders, which the model is not fitted on
# Beginnings of the statuses that end an order badly or well; ``r`` is short for returned.
BAD_END, GOOD_END = r"^(cancel|return|r$)", r"^(complete|deliver)"
NUMBERS = ["order_lines", "log_units", "log_value", "products", "log_top_price", "earlier_orders", "earlier_bad_share",
           "days_since_last", "days_since_signup", "no_signup", "no_date"]


def order_features(orders: DataFrame, lines: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per order with its outcome and the features known when it was placed.

    ``bad`` is 1 for cancelled or returned orders, 0 for completed ones and
    null while an order is open. A missing value counts as zero, with a mark of
    its own where that matters.
    """
    status = text_key(F.col("status"))
    orders = orders.select("order_id", "customer_id", "order_date", F.to_date("order_date").alias("day"),
                           F.when(status.rlike(BAD_END), 1).when(status.rlike(GOOD_END), 0).alias("bad"))
    basket = lines.groupBy("order_id").agg(
        F.count("*").alias("order_lines"), F.log1p(F.sum(F.greatest("quantity", F.lit(0)))).alias("log_units"),
        F.log1p(F.sum(F.greatest("quantity", F.lit(0)) * F.greatest(F.col("price").cast("double"), F.lit(0.0)))).alias("log_value"),
        F.approx_count_distinct("product_id").alias("products"), F.log1p(F.max(F.greatest(F.col("price").cast("double"), F.lit(0.0)))).alias("log_top_price"))
    # A customer's orders are summed per day first, so even a reseller's history is at most one row a day.
    number = F.datediff("day", F.lit("1970-01-01").cast("date"))
    days = orders.where("customer_id IS NOT NULL AND day IS NOT NULL").groupBy("customer_id", "day") \
        .agg(F.count("*").alias("n"), F.sum("bad").alias("bad_n"), F.count("bad").alias("ended_n")).withColumn("number", number)
    per = Window.partitionBy("customer_id").orderBy("number")
    settled = per.rangeBetween(Window.unboundedPreceding, -SETTLE_DAYS)
    history = days.select(
        "customer_id", "day", F.sum("n").over(per.rangeBetween(Window.unboundedPreceding, -1)).alias("earlier_orders"),
        # One bad end in ten is assumed before anything is known.
        ((F.coalesce(F.sum("bad_n").over(settled), F.lit(0)) + 1) / (F.coalesce(F.sum("ended_n").over(settled), F.lit(0)) + 10)).alias("earlier_bad_share"),
        (F.col("number") - F.lag("number").over(per)).alias("days_since_last"))
    signup = customers.select("customer_id", "signup_date")
    rows = orders.join(basket, "order_id", "left").join(history, ["customer_id", "day"], "left").join(signup, "customer_id", "left")
    rows = rows.withColumn("days_since_signup", F.greatest(F.datediff("day", "signup_date"), F.lit(0))) \
        .withColumn("no_signup", F.col("signup_date").isNull().cast("int")).withColumn("no_date", F.col("day").isNull().cast("int")) \
        .withColumn("earlier_orders", F.log1p("earlier_orders")).fillna(0.1, ["earlier_bad_share"])
    return rows.select("order_id", "order_date", "bad", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMBERS],
                       F.coalesce(F.hour("order_date"), F.lit(0)).alias("hour"), F.coalesce(F.weekday("order_date"), F.lit(0)).alias("weekday"))


def score_orders(features: DataFrame, held_out_days: int = HELD_OUT_DAYS) -> DataFrame:
    """Fit on the earlier settled orders and score all: ``order_id, order_date, bad, held_out, risk``.

    ``held_out`` marks the orders of the last ``held_out_days`` and those
    without a date, which the model has not seen. Where the earlier orders all
    ended alike there is nothing to learn, and that end's share is the risk.
    """
    last = features.agg(F.max("order_date")).first()[0] or datetime(1970, 1, 1)
    later = F.coalesce(F.col("order_date") > F.lit(last - timedelta(held_out_days)), F.lit(True))
    rows = features.withColumn("held_out", later)
    seen = rows.where("NOT held_out AND bad IS NOT NULL")
    share, ends = seen.agg(F.avg("bad"), F.countDistinct("bad")).first()
    if ends < 2:
        return rows.select("order_id", "order_date", "bad", "held_out", F.lit(share).cast("double").alias("risk"))
    steps = [OneHotEncoder(inputCols=["hour", "weekday"], outputCols=["hours", "weekdays"], handleInvalid="keep"),
             VectorAssembler(inputCols=[*NUMBERS, "hours", "weekdays"], outputCol="features"),
             LogisticRegression(labelCol="bad", regParam=0.01, maxIter=50)]
    scored = Pipeline(stages=steps).fit(seen).transform(rows)
    return scored.select("order_id", "order_date", "bad", "held_out", vector_to_array("probability")[1].alias("risk"))


def ranking_quality(scored: DataFrame) -> float:
    """How often a held-out order that ended badly has the higher risk of two (area under the ROC curve)."""
    later = scored.where("held_out AND bad IS NOT NULL").withColumn("bad", F.col("bad").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="bad").evaluate(later)


def cancellation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged order with its chance of ending cancelled or returned."""
    w = Warehouse.of(spark, data_dir)
    return score_orders(stored(order_features(w.dim_orders, w.staging.order_lines, w.dim_customers), "order-features"))
