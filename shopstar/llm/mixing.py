"""Mixing sources to target weights by fitting document lengths to each source's budget."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from shopstar.llm.common import WORD, documents, shuffle_tasks, text_or_empty
from shopstar.session import stored

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
# Sums up to this many words are searched exactly; longer budgets are first filled with whole documents.
EXACT_SPAN = 1 << 16


def source_targets(sizes: Sequence[int], weights: Sequence[float], total: int, most: int = MOST_REPEATS) -> list[float]:
    """Share ``total`` by weight, no target above ``most`` times its source's size.

    What a full source cannot take goes to the others by weight, until no
    target is above its limit.
    """
    targets, limits = [0.0] * len(sizes), [most * s for s in sizes]
    open_, left = set(range(len(sizes))), float(total)
    while open_:
        share = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * share >= limits[i]}
        for i in full or open_:
            targets[i] = float(limits[i]) if full else weights[i] * share
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int, span: int = EXACT_SPAN) -> np.ndarray:
    """How many documents of each length to take so that their words come to ``budget`` or just below.

    Every length first gives its proportional part, long documents then fill
    the budget down to ``span``, and a bounded knapsack over what is left finds
    the largest sum that fits the rest.
    """
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    taken = np.minimum(counts, np.floor(counts * (budget / total) * (1 - 1e-12)).astype(np.int64))
    rest = budget - int((lengths * taken).sum())
    for i in np.argsort(-lengths):
        if rest <= span:
            break
        more = min(int(counts[i] - taken[i]), rest // int(lengths[i]), -(-(rest - span) // int(lengths[i])))
        taken[i] += more
        rest -= more * int(lengths[i])
    # Bit s of ``reached`` says that some choice sums to s; each step keeps the sums it reached first.
    reached, window, steps = 1, (1 << (rest + 1)) - 1, []
    for i in np.argsort(-lengths):
        left, part = min(int(counts[i] - taken[i]), rest // int(lengths[i])), 1
        while left > 0 and not reached >> rest & 1:
            n = min(part, left)
            new = (reached << n * int(lengths[i])) & window & ~reached
            if new:
                steps.append((i, n, new))
                reached |= new
            left, part = left - n, part * 2
    at = reached.bit_length() - 1
    for i, n, new in reversed(steps):
        if new >> at & 1:
            taken[i] += n
            at -= n * int(lengths[i])
    return taken


def _seeded(seed: int) -> Column:
    """A reproducible random place in the order of drawing, from 0 to 2**63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", text_or_empty()), 1)


def _last_taken(sizes: DataFrame, wanted: DataFrame, slices: int) -> DataFrame:
    """Per source and length the draw of the last document that is still taken.

    The draws are cut into slices, so that no task orders a whole large group.
    """
    group = ["source", "size"]
    cut = sizes.join(wanted, F.col("source").eqNullSafe(F.col("_s")) & (F.col("size") == F.col("_length"))) \
        .select(*group, "draw", "wanted", F.floor(F.col("draw") / F.lit(2.0 ** 63 / slices)).alias("slice"))
    counts = cut.groupBy(*group, "slice").agg(F.count("*").alias("n"), F.first("wanted").alias("wanted"))
    before = F.sum("n").over(Window.partitionBy(*group).orderBy("slice")) - F.col("n")
    edge = counts.withColumn("before", before).where("before < wanted AND wanted <= before + n") \
        .select(F.col("source").alias("_s"), F.col("size").alias("_length"), F.col("slice").alias("_slice"), "before")
    place = F.row_number().over(Window.partitionBy(*group).orderBy("draw"))
    return cut.join(edge, F.col("source").eqNullSafe(F.col("_s")) & (F.col("size") == F.col("_length"))
                    & (F.col("slice") == F.col("_slice"))) \
        .withColumn("place", F.col("before") + place).where("place = wanted") \
        .select(F.col("source").alias("_s"), F.col("size").alias("_length"), F.col("draw").alias("last"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, seed: int = 0) -> DataFrame:
    """How often the mix takes each document, added to the documents' columns.

    A document's ``size`` is its number of words, 0 for null text. The sources,
    ordered by code point with null last, weigh ``weights`` in turn and share
    the words of all documents (``source_targets``). A source's documents are
    all taken as often as its target allows in full; for the rest, the number
    of documents of each length is fitted to the budget and that many are
    drawn with a seed. Rows equal in id and text are drawn together. Only one
    total per source reaches the driver. Adds ``size, source_size, target,
    times``, which replace columns of the same names.
    """
    spark = docs.sparkSession
    added = {"size": F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long"), "draw": _seeded(seed)}
    sizes = stored(docs.select("source", added["size"].alias("size"), added["draw"].alias("draw")), "sizes")
    totals = [(r.source, r.size) for r in sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()]
    totals.sort(key=lambda r: (r[0] is None, r[0] or ""))
    targets = source_targets([n for _, n in totals], [weights[i % len(weights)] for i in range(len(totals))],
                             sum(n for _, n in totals))
    plan = [(s, n, t, int(t // n) if n else 0) for (s, n), t in zip(totals, targets)]
    sources = spark.createDataFrame([(*p, round(p[2] - p[3] * p[1])) for p in plan],
                                    "_source string, source_size long, target double, whole int, rest long")

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size")
        rows["wanted"] = fit_lengths(rows["size"].to_numpy(), rows["n"].to_numpy(), int(rows["rest"].iloc[0]))
        return rows[["source", "size", "wanted"]]

    same_source = F.col("source").eqNullSafe(F.col("_source"))
    by_length = sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n"))
    wanted = stored(by_length.join(sources, same_source).select("source", "size", "n", "rest").groupBy("source")
                    .applyInPandas(fit, "source string, size long, wanted long").where("wanted > 0")
                    .select(F.col("source").alias("_s"), F.col("size").alias("_length"), "wanted"), "lengths")
    last = stored(_last_taken(sizes, wanted, shuffle_tasks(spark)), "drawn")
    own = [c for c in docs.columns if c not in ("size", "source_size", "target", "times")]
    rows = docs.select(*own, added["size"].alias("size"), added["draw"].alias("_draw"))
    return rows.join(sources, same_source) \
        .join(last, F.col("source").eqNullSafe(F.col("_s")) & (F.col("size") == F.col("_length")), "left") \
        .select(*own, "size", "source_size", "target",
                (F.col("whole") + F.coalesce(F.col("_draw") <= F.col("last"), F.lit(False)).cast("int")).alias("times"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, seed: int = 0) -> DataFrame:
    """The mix itself: each document as many times as it is taken, columns unchanged."""
    return mix_sources(docs, weights, seed).where("times > 0") \
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), "times"))).select(*docs.columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, repeats counted."""
    docs = documents(spark, data_dir).select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("size") * F.col("times")).alias("taken"))
