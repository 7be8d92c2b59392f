"""Packing documents into training sequences with every source at its target share.

Each source is a queue of tokens. In each round a queue earns credit in
proportion to its target and sends a run of ``QUANTUM`` tokens once its credit
covers it; what it lacks or has left over is its deficit, carried into the next
sequence. A queue's credit after any number of rounds follows from its weight
alone, so the place of a run is computed where its document lies: no task waits
for the deficits of another and no token is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shopstar.llm.common import documents
from shopstar.llm.tokens import END_ID, encode_batches, tokenizer_path
from shopstar.session import stored

SEQUENCE = 4096
# Tokens a queue sends at once, so a source's deficit in a sequence stays below this.
QUANTUM = 256
CREDIT_UNITS = 1 << 20

QUEUED = "doc_id bigint, source string, ids binary, n_tokens bigint, part int, before bigint"
PIECES = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
          "source string, ids binary")


def _queue_tokens(path: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Encode documents and number the tokens of each source within the task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, sent = TaskContext.get().partitionId(), {}
        for batch, ids in encode_batches(batches, path, end_id):
            counts, before = [len(x) // 4 for x in ids], []
            for source, n in zip(batch["source"].to_pylist(), counts):
                before.append(sent.get(source, 0))
                sent[source] = before[-1] + n
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "source": batch["source"], "ids": pa.array(ids, pa.binary()),
                "n_tokens": pa.array(counts, pa.int64()), "part": pa.array([part] * len(ids), pa.int32()),
                "before": pa.array(before, pa.int64())})
    return run


def run_places(queue: np.ndarray, run: np.ndarray, weights: np.ndarray, totals: np.ndarray, quantum: int) -> np.ndarray:
    """Place in the packed stream of each queue's numbered run of tokens.

    Run ``r`` of a queue of weight ``w`` is due when the queue has earned
    ``r + 1`` quanta, at time ``(r + 1) / w``; of runs due together the lower
    queue sends first. The place is the number of tokens that all queues have
    sent by then, in whole numbers throughout.
    """
    own, place = weights[queue], np.zeros(len(run), np.int64)
    for other in range(len(weights)):
        earned = (run + 1) * weights[other]
        earlier = np.where(queue == other, run, np.where(other < queue, earned, earned - 1) // own)
        place += np.minimum(earlier * quantum, totals[other])
    return place


def cut_pieces(queue: np.ndarray, first: np.ndarray, counts: np.ndarray, weights: np.ndarray, totals: np.ndarray,
               quantum: int, length: int) -> tuple[np.ndarray, ...]:
    """Cut documents at runs and sequence ends: row, start in the document, length and place of each piece.

    ``first`` is a document's first token in its queue. Neighbouring pieces of a
    document that stay together in one sequence are one piece.
    """
    runs = (first + counts - 1) // quantum - first // quantum + 1
    row = np.repeat(np.arange(len(first)), runs)
    run = np.arange(len(row)) - np.repeat(np.cumsum(runs) - runs, runs) + (first // quantum)[row]
    low = np.maximum(run * quantum, first[row])
    high = np.minimum((run + 1) * quantum, (first + counts)[row])
    place = run_places(queue[row], run, weights, totals, quantum) + low - run * quantum
    # A run meets at most one sequence end per sequence length it covers.
    parts = (place + high - low - 1) // length - place // length + 1
    again = np.repeat(np.arange(len(row)), parts)
    part = np.arange(len(again)) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = np.where(part == 0, place[again], (place[again] // length + part) * length)
    end = np.minimum((begin // length + 1) * length, (place + high - low)[again])
    start, row = (low - first[row])[again] + begin - place[again], row[again]
    fresh = np.ones(len(row), bool)
    fresh[1:] = (row[1:] != row[:-1]) | (begin[1:] != end[:-1]) | (begin[1:] % length == 0)
    heads = np.flatnonzero(fresh)
    sizes = np.add.reduceat(end - begin, heads) if len(heads) else heads
    return row[heads], start[heads], sizes, begin[heads]


def pack_documents(docs: DataFrame, path: str, targets: Mapping[str | None, float] | None = None,
                   end_id: int = END_ID, length: int = SEQUENCE, quantum: int = QUANTUM) -> DataFrame:
    """Pack all documents into sequences of ``length`` tokens; only the last may be shorter.

    ``targets`` gives each source's share of tokens; without it, or for a
    source it lacks, a source's share of all tokens counts. Sources that run out
    leave their room to the others in proportion. A null text is one end id and
    a null source is a source of its own. Repeated rows are packed each.
    Only one total per source reaches the driver. Returns pieces:
    ``doc_id, start, length, doc_tokens, sequence_id, offset, source, ids``,
    the ids as little-endian 32-bit numbers; other columns are ignored.
    """
    queued = stored(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text")
                    .mapInArrow(_queue_tokens(path, end_id), QUEUED), "tokens", "zstd")
    sent = queued.groupBy("source", "part").agg(F.sum("n_tokens").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("source").orderBy("part")) - F.col("n")
    offsets = stored(sent.select(F.col("source").alias("_source"), F.col("part").alias("_part"), earlier.alias("earlier"), "n"), "queues")
    sums = sorted(((r[0], r[1]) for r in offsets.groupBy("_source").agg(F.sum("n")).collect()),
                  key=lambda r: (r[0] is None, r[0] or ""))
    number = {source: i for i, (source, _) in enumerate(sums)}
    totals = np.array([n for _, n in sums], np.int64)
    shares = np.array([(targets or {}).get(source, n / totals.sum()) for source, n in sums])
    weights = np.maximum(1, np.rint(shares / max(shares.sum(), 1e-300) * CREDIT_UNITS)).astype(np.int64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                rows = batch.slice(i, 1000)
                queue = np.array([number[s] for s in rows["source"].to_pylist()], np.int64)
                counts = rows["n_tokens"].to_numpy()
                row, start, size, at = cut_pieces(queue, rows["first"].to_numpy(), counts, weights, totals, quantum, length)
                ids = rows["ids"].to_pylist()
                cut = [ids[r][4 * s:4 * (s + n)] for r, s, n in zip(row.tolist(), start.tolist(), size.tolist())]
                yield pa.record_batch({
                    "doc_id": rows["doc_id"].take(pa.array(row)), "start": pa.array(start), "length": pa.array(size),
                    "doc_tokens": pa.array(counts[row]), "sequence_id": pa.array(at // length),
                    "offset": pa.array(at % length), "source": rows["source"].take(pa.array(row)),
                    "ids": pa.array(cut, pa.binary())})

    here = F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part"))
    return queued.join(offsets, here).select("doc_id", "source", "ids", "n_tokens", (F.col("before") + F.col("earlier")).alias("first")) \
        .mapInArrow(place, PIECES)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = pack_documents(documents(spark, data_dir), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "source")
