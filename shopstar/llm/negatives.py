"""Hard negatives for contrastive training, from exact integer scores of embeddings.

Every anchor is scored against every row, block by block. The components are
whole numbers; their remainders by a few small primes are multiplied as float32
matrices, where each sum stays below 2^24 and so exact, and the Chinese
remainder theorem gives the signed scores back. A first pass finds each
anchor's positives, a second the rows of other labels that score within a
window below them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt, prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window, functions as F

from shopstar.llm.common import shuffle_tasks
from shopstar.session import stored

SCALE = 256
BLOCK_ROWS, BLOCK_ANCHORS = 5000, 1000
# Anchors of a block that are scored at a time, and components that are summed at a time.
STEP, CHUNK = 250, 1024
# Percentages of scores are compared as 64-bit numbers.
LARGEST_SCORE = (2 ** 63 - 1) // 100

BLOCKS = "block bigint, ids binary, labels binary, vectors binary, width int, norm double"


def _blocks(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of whole-number vectors in blocks, without those that have a null or non-finite component."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = TaskContext.get().partitionId() << 32
        for batch in (b.slice(i, size) for b in batches for i in range(0, b.num_rows, size)):
            lengths = pc.list_value_length(batch["embedding"]).to_numpy()
            values = batch["embedding"].flatten().to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(len(lengths)), lengths)
            vectors = np.zeros((len(lengths), lengths.max(initial=0)))
            vectors[row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = np.floor(SCALE * values)
            vectors = vectors[whole := np.isfinite(vectors).all(1)]
            norm = float((vectors ** 2).sum(1).max(initial=0))
            if norm > LARGEST_SCORE:
                raise ValueError("vectors are too long for exact 64-bit scores")
            ids, labels = (batch[c].to_numpy()[whole].astype(np.int64) for c in ("vec_id", "label"))
            yield pa.record_batch({
                "block": pa.array([made]), "ids": pa.array([ids.tobytes()]), "labels": pa.array([labels.tobytes()]),
                "vectors": pa.array([vectors.astype(np.int32).tobytes()]), "width": pa.array([vectors.shape[1]], pa.int32()),
                "norm": pa.array([norm])})
            made += 1
    return run


def small_primes(width: int, bound: int) -> list[int]:
    """Primes whose remainders sum exactly in float32 and whose product tells apart all scores up to ``bound``."""
    chosen, p = [], 2 * isqrt((2 ** 24 - 1) // max(1, min(width, CHUNK)))
    while prod(chosen) <= 2 * bound + 1:
        if all(p % q for q in range(2, isqrt(p) + 1)):
            chosen.append(p)
        p -= 1
    return chosen


def exact_scores(one: np.ndarray, two: np.ndarray, primes: list[int], bound: int) -> np.ndarray:
    """Inner products of the rows of two whole-number matrices, none beyond ``bound`` either way."""
    width = min(one.shape[1], two.shape[1])
    total, step = np.zeros((len(one), len(two)), np.int64), 1
    for p in primes:
        # Remainders around zero keep the sums small.
        left, right = (((m[:, :width] + p // 2) % p - p // 2).astype(np.float32) for m in (one, two))
        rest = np.full(total.shape, bound % p, np.int64)
        for i in range(0, width, CHUNK):
            rest += (left[:, i:i + CHUNK] @ right[:, i:i + CHUNK].T).astype(np.int64)
        total += (rest - total) % p * pow(step, -1, p) % p * step
        step *= p
    return total - bound


def _best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``k`` highest allowed scores and all that equal the last of them."""
    if scores.shape[1] > k:
        ranked = np.where(allowed, scores, np.iinfo(np.int64).min)
        allowed = allowed & (scores >= np.partition(ranked, -k, axis=1)[:, -k, None])
    return np.nonzero(allowed)


def _first(found: np.ndarray, k: int) -> np.ndarray:
    """Of rows ``group, id, score`` the first ``k`` per group, higher scores first, then smaller ids."""
    found = found[:, np.lexsort((found[1], -found[2], found[0]))]
    start = np.searchsorted(found[0], found[0])
    return found[:, np.arange(found.shape[1]) - start < k]


def _search(primes: list[int], bound: int, k: int, wanted: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Find the best rows for each anchor, or below each of its ``wanted`` positives where there are some.

    What a task has found for an anchor is merged from block to block, so it
    returns at most ``k`` rows for each anchor or positive.
    """
    def candidates(pair: dict) -> Iterator[np.ndarray]:
        ids, labels, anchor_ids, anchor_labels = (np.frombuffer(pair[c], np.int64) for c in ("ids", "labels", "anchor_ids", "anchor_labels"))
        rows, anchors = (np.frombuffer(pair[c], np.int32).reshape(len(n), -1) if len(n) else np.zeros((0, 0), np.int32)
                         for c, n in (("vectors", ids), ("anchor_vectors", anchor_ids)))
        if wanted:
            positives = np.full((len(anchors), wanted), -1, np.int64)
            for p in pair["positives"] or []:
                positives[p["row"], p["place"]] = p["score"]
        for i in range(0, len(anchors), STEP):
            scores = exact_scores(anchors[i:i + STEP], rows, primes, bound)
            same = anchor_labels[i:i + STEP, None] == labels
            if wanted:
                for place in range(wanted):
                    # A window below a negative score is empty, like that of a positive that is missing.
                    score = positives[i:i + STEP, place, None]
                    window = ~same & (50 * score <= 100 * scores) & (100 * scores <= 95 * score)
                    row, column = _best(scores, window, k)
                    yield np.stack([(row + i) * wanted + place, ids[column], scores[row, column]])
            else:
                row, column = _best(scores, same & (anchor_ids[i:i + STEP, None] != ids), k)
                yield np.stack([row + i, ids[column], scores[row, column]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, np.ndarray] = {}
        names: dict[int, np.ndarray] = {}
        for pair in (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows)):
            names[pair["anchor_block"]] = np.frombuffer(pair["anchor_ids"], np.int64)
            found = best.get(pair["anchor_block"], np.zeros((3, 0), np.int64))
            best[pair["anchor_block"]] = _first(np.concatenate([found, *candidates(pair)], axis=1), k)
        for block, (group, row_id, score) in best.items():
            yield pa.record_batch({"anchor_block": pa.array([block] * len(group), pa.int64()), "group": pa.array(group),
                                   "anchor_id": pa.array(names[block][group // max(1, wanted)]), "id": pa.array(row_id), "score": pa.array(score)})
    return run


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_block", "group").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the hardest rows of other labels.

    ``rows`` have ``vec_id, label, embedding``; ``anchors`` says which of them
    are anchors. Components are taken as ``floor(256 * x)`` and a row scores its
    inner product with the anchor; ties go to the smaller id. A negative scores
    from 50 to 95 percent of the positive, so that it is hard but hardly a
    mislabelled positive.

    Rows with a null id, label, vector or component, or a component that is not
    finite, take no part. A shorter vector counts as filled up with zeros. Rows
    that repeat an id stand each for themselves, but none is a positive of its
    own id. An empty table gives no rows; other columns are ignored. Returns
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    tasks = shuffle_tasks(rows.sparkSession)
    rows = rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL") \
        .select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"), F.coalesce(anchors, F.lit(False)).alias("anchor"))

    def in_blocks(part: DataFrame, size: int, name: str) -> DataFrame:
        dealt = part.repartition(min(tasks, part.count() // size + 1))
        return stored(dealt.mapInArrow(_blocks(size), BLOCKS), name)

    blocks = in_blocks(rows, BLOCK_ROWS, "vector-blocks")
    queries = in_blocks(rows.where("anchor"), BLOCK_ANCHORS, "anchor-blocks") \
        .select(*[F.col(c).alias(f"anchor_{c}") for c in ("block", "ids", "labels", "vectors")])
    width, norm = blocks.agg(F.max("width"), F.max("norm")).first()
    # No inner product exceeds the greatest squared length.
    bound = int(norm or 0)
    primes = small_primes(width or 1, bound)
    found_columns = "anchor_block bigint, group bigint, anchor_id bigint, id bigint, score bigint"

    # The anchors are a stated set of queries against all rows; only blocks of both are paired.
    blocks = blocks.repartition(min(tasks, blocks.count() + 1))
    found = blocks.crossJoin(queries).mapInArrow(_search(primes, bound, positives, 0), found_columns)
    best = stored(_ranked(found, positives), "positives")
    listed = best.groupBy("anchor_block").agg(F.collect_list(F.struct(
        F.col("group").alias("row"), (F.col("rank") - 1).alias("place"), "score")).alias("positives"))
    found = blocks.crossJoin(queries.join(listed, "anchor_block")).mapInArrow(_search(primes, bound, negatives, positives), found_columns)
    place = [F.expr(f"group DIV {positives}").alias("group"), (F.col("group") % positives + 1).alias("place")]
    hardest = _ranked(found, negatives).select("anchor_block", *place, "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    scored = best.select("anchor_block", "group", F.col("rank").alias("place"), "anchor_id",
                         F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hardest.join(scored, ["anchor_block", "group", "place"]) \
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
