"""Graph algorithms as iterated joins and aggregates.

Connected components alternate large-star and small-star steps: every node
hands its smallest neighbour to its other neighbours, which halves long chains
instead of walking them. PageRank is the power iteration of weighted edges.
Both run until nothing changes and cut lineage in the shared folder, so
long iterations stay cheap to plan and survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shopstar.session import checkpoint_root, stored


def _star_step(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over links ``hi > lo``."""
    both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        links.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    nearest = both.groupBy("u").agg(F.min("v").alias("_v")).select("u", F.least("u", "_v").alias("m"))
    large = both.where("v > u").join(nearest, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
    smallest = large.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = large.join(smallest, "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.unionByName(smallest.withColumnRenamed("m", "lo")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node id of its component.

    ``nodes`` has column ``id``; ``edges`` has ``src`` and ``dst`` of the same
    type and is read as undirected; null ends and loops link nothing. Steps
    repeat until the links no longer change. Returns ``id, component``.
    """
    links = stored(edges.where("src <> dst").select(
        F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if state == before or state[0] == 0:
            break
        before, links = state, stored(_star_step(links), "links")
    return nodes.select("id").distinct().join(links.withColumnRenamed("hi", "id"), "id", "left").select(
        "id", F.coalesce("lo", "id").alias("component"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-12,
             max_rounds: int = 500, check_every: int = 5) -> DataFrame:
    """Weighted PageRank of an undirected graph; scores sum to 1.

    ``edges`` has ``src, dst, weight`` with each undirected edge once. Each
    node passes its score to neighbours in proportion to edge weight over its
    total edge weight. Iterates until the largest score change is below
    ``tol``. Returns ``id, score``. Edges stay dealt by their source and only
    scores move between tasks; no join collects a table on the driver.
    """
    checkpoint_root(edges.sparkSession)
    directed = edges.select("src", "dst", "weight").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    out_weight = directed.groupBy("src").agg(F.sum("weight").alias("_w"))
    share = directed.join(out_weight.hint("shuffle_hash"), "src").select(
        "src", "dst", (F.col("weight") / F.col("_w")).alias("_p")).checkpoint()
    nodes = share.select(F.col("src").alias("id")).distinct().checkpoint()
    n = nodes.count()
    ranks = nodes.select("id", F.lit(1.0 / n).alias("score")).checkpoint()
    base = (1.0 - damping) / n
    for i in range(1, max_rounds + 1):
        contrib = share.join(ranks.withColumnRenamed("id", "src").hint("shuffle_hash"), "src") \
            .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("score") * F.col("_p")).alias("_in"))
        nxt = nodes.join(contrib.hint("shuffle_hash"), "id", "left").select(
            "id", (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("score"))
        if i % check_every == 0:
            nxt = nxt.checkpoint()
            delta = nxt.join(ranks.withColumnRenamed("score", "_old").hint("shuffle_hash"), "id") \
                .agg(F.max(F.abs(F.col("score") - F.col("_old")))).collect()[0][0]
            ranks = nxt
            if delta is None or delta < tol:
                return ranks
        else:
            ranks = nxt
    raise RuntimeError(f"PageRank still changes by more than {tol} after {max_rounds} rounds")
