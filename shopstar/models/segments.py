"""Behavioural customer segments by k-means over scaled buying features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, functions as F

from shopstar.functions import text_key
from shopstar.plans.warehouse import Warehouse
from shopstar.session import stored

SEGMENT_COUNTS = (3, 4, 5, 6)
MEASURES = ["recency_days", "orders", "revenue", "lines_per_order", "categories", "top_category_share"]
# Measures with a long tail are compared by ratio instead of difference.
LONG_TAILED = {"recency_days", "orders", "revenue", "lines_per_order"}


def buying_behaviour(facts: DataFrame) -> DataFrame:
    """One row per customer: recency, frequency, revenue and basket mix.

    ``facts`` are sales facts with their product's ``category``. Each order's
    categories are summed first, so a customer with a large share of all orders
    is spread over tasks. Recency counts back from the last sale of all.
    """
    rows = facts.where("customer_id IS NOT NULL AND date_id IS NOT NULL") \
        .withColumn("category", F.coalesce(text_key(F.col("category")), F.lit("")))
    orders = rows.groupBy("customer_id", "order_id", "category").agg(
        F.max("date_id").alias("day"), F.count("*").alias("lines"), F.sum("total_amount").alias("revenue"))
    mix = orders.groupBy("customer_id", "category").agg(F.sum("lines").alias("lines")).groupBy("customer_id").agg(
        F.count("*").alias("categories"), (F.max("lines") / F.sum("lines")).alias("top_category_share"))
    value = orders.groupBy("customer_id", "order_id").agg(F.max("day").alias("day"), F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")) \
        .groupBy("customer_id").agg(F.max("day").alias("last_day"), F.count("*").alias("orders"),
                                    F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"), F.avg("lines").alias("lines_per_order"))
    last = rows.agg(F.max("date_id").alias("until"))
    return value.join(mix, "customer_id").join(F.broadcast(last)) \
        .withColumn("recency_days", F.datediff("until", "last_day")).select("customer_id", *MEASURES)


def cluster_customers(behaviour: DataFrame, counts: Sequence[int] = SEGMENT_COUNTS, seed: int = 7) -> tuple[DataFrame, dict[int, float]]:
    """Segments of customers, and how well each tried number of segments separates them.

    The separation is the mean silhouette, from -1 to 1; the best number is
    used. Segment 1 has the highest mean revenue. Customers are dealt out and
    ordered by id before clustering, so a rerun starts from the same centres.
    """
    partitions = int(behaviour.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scaled = [F.log1p(F.greatest(F.col(m), F.lit(0))).alias(f"_{m}") if m in LONG_TAILED else F.col(m).cast("double").alias(f"_{m}") for m in MEASURES]
    rows = behaviour.select("*", *scaled).repartition(partitions, "customer_id").sortWithinPartitions("customer_id")
    prepare = Pipeline(stages=[VectorAssembler(inputCols=[f"_{m}" for m in MEASURES], outputCol="raw"),
                               StandardScaler(inputCol="raw", outputCol="features", withMean=True)])
    distinct = rows.select(MEASURES).distinct().limit(max(counts) + 1).count()
    tried = [k for k in counts if k < distinct]
    if not tried:
        return behaviour.withColumn("segment", F.lit(1)), {}
    rows = prepare.fit(rows).transform(rows).select("customer_id", *MEASURES, "features").persist()
    judge, models, separation = ClusteringEvaluator(), {}, {}
    for k in tried:
        models[k] = KMeans(k=k, seed=seed, maxIter=20).fit(rows)
        found = models[k].transform(rows)
        separation[k] = judge.evaluate(found) if found.select("prediction").distinct().count() > 1 else -1.0
    best = models[max(tried, key=separation.get)].transform(rows)
    # One row per cluster.
    means = best.groupBy("prediction").agg(F.avg("revenue").alias("mean")).orderBy(F.desc("mean"), "prediction").collect()
    names = F.create_map(*[F.lit(x) for i, r in enumerate(means, 1) for x in (r.prediction, i)])
    result = stored(best.select("customer_id", names[F.col("prediction")].alias("segment"), *MEASURES), "segments")
    rows.unpersist()
    return result, separation


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every buying customer with a behavioural segment and the measures behind it."""
    facts = Warehouse.of(spark, data_dir).facts_with_product("category")
    return cluster_customers(stored(buying_behaviour(stored(facts.select(
        "customer_id", "order_id", "date_id", "total_amount", "category"), "bought")), "behaviour"))[0]
