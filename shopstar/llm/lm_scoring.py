"""Scoring texts with an n-gram model held in tries of compact levels.

The model is a bigram model with its words' own frequencies behind it:
``P(w | v) = (c(v w) + M * P(w)) / (c(v) + M)``. Its logarithm splits into a
part that belongs to ``w`` with its predecessor and a part that belongs to
``v`` alone, so one trie of words and their predecessors answers both, and the
corpus is dealt out by word. Each task builds the trie of its words and scores
all their occurrences; no task holds the whole model, which grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from xxhash import xxh64_intdigest

from shopstar.llm.common import documents, shuffle_tasks
from shopstar.session import stored

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
END = b""  # stands for the end of a text, and before its first word
# Weight of a word's own frequency, in occurrences of its predecessor.
PRIOR = 2000.0
BLOCK_TOKENS, BLOCK_DOCS = 1 << 21, 1 << 15
TASK_TOKENS = 1 << 21
SPREAD = np.uint64(0x9E3779B97F4A7C15)  # an odd factor that scatters hashes
HOT_PAIR = np.dtype([("word", np.uint64), ("before", np.uint64), ("n", np.int64)])
TRAINED = 1 << 15  # set in a document's number if the model learns from it

ROUTED = "task int, block long, ids array<long>, words binary, runs binary, before binary, docs binary"
PARTIAL = "block long, ids array<long>, docs binary, sums binary"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, score double"


class Numbers(dict):
    """Numbers new words in order of appearance."""

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self)
        return n


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, word hashes, numbered tokens and each token's document for blocks of whole texts."""
    numbers, ids, tokens, sizes, held = Numbers(), [], [], [], 0

    def close() -> tuple[list, np.ndarray, np.ndarray, np.ndarray]:
        hashes = np.fromiter(map(xxh64_intdigest, numbers), np.uint64, len(numbers))
        return ids, hashes, np.concatenate(tokens), np.repeat(np.arange(len(sizes)), sizes)

    for batch in batches:
        trained = batch["trained"].to_pylist()
        for i, doc in enumerate(batch["doc_id"].to_pylist()):
            words = (batch["text"][i].as_py() or "").encode().translate(LOWER).split()
            words.append(END)
            ids.append((doc, trained[i]))
            tokens.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
            sizes.append(len(words))
            held += len(words)
            if held >= BLOCK_TOKENS or len(ids) == BLOCK_DOCS:
                yield close()
                numbers, ids, tokens, sizes, held = Numbers(), [], [], [], 0
    if ids:
        yield close()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, hashes, tokens, _ in _blocks(batches):
        yield pa.record_batch({"word": pa.array(hashes.view(np.int64)), "n": pa.array(np.bincount(tokens, minlength=len(hashes)))})


def _before(hashes: np.ndarray, tokens: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """The hash of each token's predecessor; a text's first token follows an end."""
    first = np.ones(len(tokens), bool)
    first[1:] = docs[1:] != docs[:-1]
    before = hashes[np.roll(tokens, 1)]
    before[first] = xxh64_intdigest(END)
    return before


def _count_pairs(frequent: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the pairs of frequent words in each block; no other pair can be hot."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, hashes, tokens, docs in _blocks(batches):
            before, often = _before(hashes, tokens, docs), np.isin(hashes, frequent)[tokens]
            places = np.searchsorted(frequent, before[often])
            both = frequent[np.minimum(places, len(frequent) - 1)] == before[often]
            pairs, n = np.unique(np.searchsorted(frequent, hashes[tokens[often][both]]) * len(frequent) + places[both], return_counts=True)
            word, previous = frequent[pairs // len(frequent)], frequent[pairs % len(frequent)]
            yield pa.record_batch({"word": pa.array(word.view(np.int64)), "before": pa.array(previous.view(np.int64)), "n": pa.array(n)})
    return run


def _route(tasks: int, frequent: np.ndarray, hot: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Deal occurrences out by word, those of frequent words by word and predecessor, those of hot pairs by block too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for number, (ids, hashes, tokens, docs) in enumerate(_blocks(batches)):
            block = part << 32 | number
            before = _before(hashes, tokens, docs)
            place = hashes[tokens]
            often = np.isin(hashes, frequent)[tokens]
            mixed = place[often] ^ before[often] * SPREAD
            # Hot pairs are told by the same mixture of both words' hashes.
            mixed[np.isin(mixed, hot)] ^= np.uint64(xxh64_intdigest(block.to_bytes(8, "little")))
            place[often] = mixed
            task = (place >> np.uint64(32)) % np.uint64(tasks)
            order = np.argsort(task.astype(np.int64) << 32 | tokens)
            flags = np.array([TRAINED * bool(t) for _, t in ids], np.uint16)
            task, tokens, docs, before = task[order], tokens[order], docs[order], before[order].astype(np.uint32)
            cuts = [0, *(np.flatnonzero(np.diff(task.astype(np.int64))) + 1).tolist(), len(task)]
            for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                starts = np.flatnonzero(np.diff(tokens[a:b], prepend=-1))
                yield pa.record_batch({
                    "task": pa.array([int(task[a])], pa.int32()), "block": pa.array([block], pa.int64()),
                    "ids": pa.array([None if k else [d for d, _ in ids]], pa.list_(pa.int64())),
                    "words": pa.array([hashes[tokens[a:b][starts]].tobytes()]),
                    "runs": pa.array([np.diff(starts, append=b - a).astype(np.uint32).tobytes()]),
                    "before": pa.array([before[a:b].tobytes()]),
                    "docs": pa.array([(docs[a:b].astype(np.uint16) | flags[docs[a:b]]).tobytes()])})
    return run


# The positions of a byte's set bits, lowest first.
SET_BITS = np.argsort(1 - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"), axis=1, kind="stable")


class EliasFano:
    """A monotone sequence read in place: low bits as they are, high bits in unary.

    The unary part is held in groups of 64 bits with the number of set bits
    before each, which leads straight to the group of any entry.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray, ranks: np.ndarray):
        self.low, self.high, self.ranks, self.shift = low, high.reshape(-1, 8), ranks, 8 * low.itemsize

    @staticmethod
    def levels(values: np.ndarray) -> list[np.ndarray]:
        """The arrays that hold ``values``."""
        kind = np.dtype(np.uint8 if int(values[-1]) // len(values) < 1 << 16 else np.uint16)
        shift = 8 * kind.itemsize
        unary = np.zeros(-(-((int(values[-1]) >> shift) + len(values)) // 64) * 64, np.uint8)
        unary[(values >> shift) + np.arange(len(values))] = 1
        ranks = np.cumsum(unary.reshape(-1, 64).sum(1, dtype=np.int64)) - unary.reshape(-1, 64).sum(1, dtype=np.int64)
        return [(values & (1 << shift) - 1).astype(kind), np.packbits(unary, bitorder="little"), ranks]

    def at(self, index: np.ndarray) -> np.ndarray:
        """The entries at the given places."""
        group = np.searchsorted(self.ranks, index, "right") - 1
        octets, nth, every = self.high[group], index - self.ranks[group], np.arange(len(index))
        ones = np.bitwise_count(octets).cumsum(1, dtype=np.int64)
        octet = (ones <= nth[:, None]).sum(1)
        nth -= np.where(octet > 0, ones[every, octet - 1], 0)
        place = group * 64 + octet * 8 + SET_BITS[octets[every, octet], nth]
        return (place - index) << self.shift | self.low[index]


class NgramTrie:
    """Words and, below each, the predecessors it was seen with, in one flat image.

    The first level holds a smoothed probability for every word and monotone
    pointers to the second; there a predecessor is a 32-bit number that need
    only be unique below its word, with a probability quantised to 16 bits.
    The image may be bytes or a memory-mapped file and is never unpacked.
    """

    def __init__(self, image: bytes | memoryview | np.ndarray):
        levels, at = [], 0
        for kind in (np.int64, np.float64, np.float64, None, np.uint8, np.int64, np.uint32, np.uint16):
            size, width = np.frombuffer(image, np.int64, 2, at)
            levels.append(np.frombuffer(image, kind or np.dtype(f"u{width}"), size, at + 16))
            at += 16 + -(-int(size * width) // 8) * 8
        _, (self.least, self.step), self.own, low, high, ranks, self.predecessors, self.codes = levels
        self.pointers = EliasFano(low, high, ranks)

    @staticmethod
    def image(pairs: np.ndarray, counts: np.ndarray, own: np.ndarray) -> bytes:
        """Lay out a trie of distinct sorted ``pairs``, word number over predecessor.

        ``counts`` says how often each was seen; ``own`` weighs the words alone.
        """
        parents = (pairs >> np.uint64(32)).astype(np.int64)
        logs = np.log10(counts + own[parents])
        least, step = (float(logs.min()), float(np.ptp(logs)) / 65535 or 1.0) if len(logs) else (0.0, 1.0)
        levels = [np.array([len(own)]), np.array([least, step]), np.log10(own),
                  *EliasFano.levels(np.searchsorted(parents, np.arange(len(own) + 1))),
                  pairs.astype(np.uint32), np.rint((logs - least) / step).astype(np.uint16)]
        return b"".join(part for level in levels for part in (
            np.array([level.size, level.itemsize], np.int64).tobytes(), level.tobytes(), bytes(-level.nbytes % 8)))

    def search(self, words: np.ndarray, predecessors: np.ndarray) -> np.ndarray:
        """Logarithm of count and prior for each pair; for pairs never seen, of the prior alone.

        A predecessor is looked for only between its word's two pointers.
        """
        if not len(self.codes):
            return self.own[words]
        low, end = self.pointers.at(words), self.pointers.at(words + 1)
        high, last = end.copy(), len(self.codes) - 1
        while (ahead := low < high).any():
            middle = low + high >> 1
            less = self.predecessors[np.minimum(middle, last)] < predecessors
            low, high = np.where(ahead & less, middle + 1, low), np.where(ahead & ~less, middle, high)
        at = np.minimum(low, last)
        return np.where((low < end) & (self.predecessors[at] == predecessors), self.least + self.step * self.codes[at], self.own[words])


def _score_task(total: int, distinct: int, frequent: np.ndarray, frequent_counts: np.ndarray, hot: np.ndarray,
                prior: float) -> Callable[[pa.Table], pa.Table]:
    """Build the trie of a task's words and add up the scores of their occurrences per document."""
    def run(table: pa.Table) -> pa.Table:
        column = lambda name, kind: [np.frombuffer(x.as_buffer(), kind) for x in table[name]]
        docs = column("docs", np.uint16)
        words, number = np.unique(np.concatenate(column("words", np.uint64)), return_inverse=True)
        number = np.repeat(number, np.concatenate(column("runs", np.uint32)))
        pairs = number.astype(np.uint64) << np.uint64(32) | np.concatenate(column("before", np.uint32))
        learn = np.concatenate(docs) >= TRAINED
        counts = np.bincount(number[learn], minlength=len(words))
        if len(frequent):
            at = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
            counts = np.where(frequent[at] == words, frequent_counts[at], counts)
        own = prior * (counts + 0.5) / (total + 0.5 * (distinct + 1))
        order = np.argsort(pairs)
        pairs = pairs[order]
        seen, times = np.unique(pairs[learn[order]], return_counts=True)
        # This task has only a part of a hot pair's occurrences; its count is that of the whole corpus.
        at = np.searchsorted(words, hot["word"])
        here = at < len(words)
        here[here] = words[at[here]] == hot["word"][here]
        whole = at[here].astype(np.uint64) << np.uint64(32) | hot["before"][here] & np.uint64(0xFFFFFFFF)
        seen, first = np.unique(np.concatenate([whole, seen]), return_index=True)
        times = np.concatenate([hot["n"][here], times])[first]
        trie = NgramTrie(NgramTrie.image(seen, times, own))
        heads = np.flatnonzero(np.diff(pairs, prepend=~pairs[:1]))
        found = trie.search((pairs[heads] >> np.uint64(32)).astype(np.int64), pairs[heads].astype(np.uint32))
        score = np.empty(len(pairs))
        score[order] = np.repeat(found, np.diff(heads, append=len(pairs)))
        # The word is also the predecessor of the next one, whose probability it divides.
        score -= np.log10(counts + prior)[number]
        known, base, end, names, sums = counts > 0, np.log10(counts + 0.5), 0, [], []
        for doc in docs:
            here, end = slice(end, end + len(doc)), end + len(doc)
            rows = np.bincount(doc)
            held = np.flatnonzero(rows)
            add = lambda x: np.bincount(doc, x)[held]
            names.append(held.astype(np.uint16).tobytes())
            sums.append(np.stack([rows[held], add(known[number[here]]), add(base[number[here]]), add(score[here])]).tobytes())
        return pa.table({"block": table["block"], "ids": table["ids"], "docs": pa.array(names, pa.binary()),
                         "sums": pa.array(sums, pa.binary())})
    return run


def _sum_block(table: pa.Table) -> pa.Table:
    """Scores of the documents of one block from all tasks."""
    ids = next(x.values for x in table["ids"] if x.is_valid)
    sums, trained = np.zeros((4, len(ids))), np.zeros(len(ids), bool)
    for docs, part in zip(table["docs"], table["sums"]):
        docs = np.frombuffer(docs.as_buffer(), np.uint16)
        sums[:, docs & TRAINED - 1] += np.frombuffer(part.as_buffer(), np.float64).reshape(4, -1)
        trained[docs & TRAINED - 1] = docs >= TRAINED
    return pa.table({"doc_id": ids, "held_out": pa.array(~trained), "n_tokens": pa.array(sums[0].astype(np.int64)),
                     "n_known": pa.array(sums[1].astype(np.int64)), "log_counts": pa.array(sums[2]), "score": pa.array(sums[3])})


def score_documents(docs: DataFrame, prior: float = PRIOR) -> DataFrame:
    """Score every text with a model learned from the rows where ``trained`` is true.

    Words are runs of anything but ASCII white space, A-Z in lower case, and
    each text ends with an end token; a null text is only that. ``base_score``
    is the text's log10 probability by word frequencies alone, ``score`` that of
    the model. Words are told apart by 64-bit hashes. Words so frequent that
    they would fill a task are split by their predecessors, and pairs as
    frequent as that by blocks of texts; only the counts of such words and pairs
    reach the driver, at most four of each for each task. Repeated rows are scored each.
    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce("trained", F.lit(False)).alias("trained"))
    counts = stored(rows.where("trained").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tasks = max(shuffle_tasks(docs.sparkSession), total // TASK_TOKENS)
    often = counts.where(F.col("n") > total / (4 * tasks)).collect()
    frequent = np.array([r.word for r in often], np.int64).view(np.uint64)
    order = np.argsort(frequent)
    frequent, often = frequent[order], np.array([r.n for r in often], np.int64)[order]
    pairs = rows.where("trained").mapInArrow(_count_pairs(frequent), "word long, before long, n long").groupBy("word", "before") \
        .agg(F.sum("n").alias("n")).where(F.col("n") > total / (4 * tasks)).collect() if len(frequent) else []
    unsigned = (1 << 64) - 1
    hot = np.array([(r.word & unsigned, r.before & unsigned, r.n) for r in pairs], HOT_PAIR)
    scored = rows.mapInArrow(_route(tasks, frequent, hot["word"] ^ hot["before"] * SPREAD), ROUTED).groupBy("task") \
        .applyInArrow(_score_task(total, distinct, frequent, often, hot, prior), PARTIAL) \
        .groupBy("block").applyInArrow(_sum_block, SCORES)
    scale = float(np.log10(total + 0.5 * (distinct + 1)))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                         (F.col("log_counts") - F.col("n_tokens") * scale).alias("base_score"), "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents, a fifth of them held out from training by a checksum of the id."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    return score_documents(documents(spark, data_dir).select("doc_id", "text", (fold != 1).alias("trained")))
