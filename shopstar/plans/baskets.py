"""Co-purchase analysis: product pairs, their clusters and centrality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopstar.operators.graph import connected_components, pagerank
from shopstar.operators.ids import assign_surrogate_ids
from shopstar.plans.warehouse import Warehouse

MIN_TOGETHER = 20


def baskets(w: Warehouse) -> DataFrame:
    """Distinct (order, product) pairs of lines whose order has a staged header."""
    s = w.staging
    ids = s.order_headers.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    return s.order_lines.where(F.col("product_id").isNotNull()).select("order_id", "product_id") \
        .distinct().join(ids, "order_id", "left_semi")


def pair_affinity(w: Warehouse, min_together: int = MIN_TOGETHER) -> DataFrame:
    """Product pairs in at least ``min_together`` baskets with support, confidence and lift.

    Products in fewer baskets than the threshold cannot be part of a frequent
    pair, so they are removed before pairs are formed (the Apriori rule);
    pairs are only formed within one basket's frequent products.
    """
    b = baskets(w).checkpoint()
    n = b.select("order_id").distinct().count()
    item_counts = b.groupBy("product_id").agg(F.count(F.lit(1)).alias("_baskets"))
    frequent = item_counts.where(F.col("_baskets") >= min_together)
    fb = b.join(frequent.select("product_id"), "product_id", "left_semi")
    left = fb.select("order_id", F.col("product_id").alias("product_a"))
    right = fb.select("order_id", F.col("product_id").alias("product_b"))
    pairs = left.join(right, "order_id").where(F.col("product_a") < F.col("product_b")) \
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("together")) \
        .where(F.col("together") >= min_together)
    ca = frequent.select(F.col("product_id").alias("product_a"), F.col("_baskets").alias("_na"))
    cb = frequent.select(F.col("product_id").alias("product_b"), F.col("_baskets").alias("_nb"))
    out = pairs.join(ca, "product_a").join(cb, "product_b")
    support = F.col("together") / F.lit(n)
    return out.select("product_a", "product_b", "together", support.alias("support"),
                      (F.col("together") / F.col("_na")).alias("confidence_ab"),
                      (support / ((F.col("_na") / F.lit(n)) * (F.col("_nb") / F.lit(n)))).alias("lift"))


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products bought together in at least 20 baskets."""
    return pair_affinity(Warehouse.of(spark, data_dir))


def product_copurchase_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of products linked by frequent co-purchase."""
    edges = pair_affinity(Warehouse.of(spark, data_dir)).select(
        F.col("product_a").alias("src"), F.col("product_b").alias("dst")).checkpoint()
    nodes = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("id").alias("product_id"), F.col("component").alias("component_id"), "component_size")


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted PageRank of the co-purchase graph, with rank 1 the most central."""
    edges = pair_affinity(Warehouse.of(spark, data_dir)).select(
        F.col("product_a").alias("src"), F.col("product_b").alias("dst"),
        F.col("together").cast("double").alias("weight")).checkpoint()
    scores = pagerank(edges)
    ranked = assign_surrogate_ids(scores, [F.col("score").desc(), F.col("id")], 0, "rank")
    return ranked.select(F.col("id").alias("product_id"), "score", F.col("rank").cast("int"))


# Check SQL (DuckDB dialect): pairs formed by a plain self-join of baskets.
FREQUENT_PRODUCT_PAIRS_SQL = """
WITH baskets AS (
  SELECT DISTINCT l.order_id, l.product_id FROM order_lines l
  WHERE l.product_id IS NOT NULL
    AND l.order_id IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)),
item AS (SELECT product_id, count(*) AS k FROM baskets GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY 1, 2 HAVING count(*) >= 20),
counted AS (SELECT *, (SELECT count(DISTINCT order_id) FROM baskets) AS n FROM pairs)
SELECT p.product_a, p.product_b, p.together,
       p.together / p.n AS support,
       p.together / ia.k AS confidence_ab,
       (p.together / p.n) / ((ia.k / p.n) * (ib.k / p.n)) AS lift
FROM counted p
JOIN item ia ON ia.product_id = p.product_a
JOIN item ib ON ib.product_id = p.product_b
"""

# Components by recursive reachability: fine for checking, quadratic in a component's size.
COPURCHASE_COMPONENTS_SQL = """
WITH RECURSIVE baskets AS (
  SELECT DISTINCT l.order_id, l.product_id FROM order_lines l
  WHERE l.product_id IS NOT NULL
    AND l.order_id IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)),
edges AS (
  SELECT a.product_id AS src, b.product_id AS dst
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY 1, 2 HAVING count(*) >= 20),
links AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
reach(src, dst) AS (
  SELECT DISTINCT src, src FROM links
  UNION
  SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src)
SELECT src AS product_id, min(dst) AS component_id, count(*) AS component_size FROM reach GROUP BY src
"""
