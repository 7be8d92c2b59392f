"""Token ids in wavelet-matrix shards that answer access, count and occurrence queries in place."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shopstar.llm.common import documents
from shopstar.llm.tokens import END_ID, ID_TYPE, encode_batches, tokenizer_path
from shopstar.session import run_folder

# A shard closes once it holds this many tokens: 256 KB of bit-planes at 16 bits.
SHARD_TOKENS = 1 << 17
BLOCK = 64  # bytes of a plane between two entries of its rank directory

SHARDS = ("part int, shard int, before bigint, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>, "
          "wavelet binary")


class WaveletMatrix:
    """Bit-planes of a token sequence, highest bit first, with a rank directory for each.

    At every level the tokens with a 0 bit move before those with a 1 bit, both
    in their order, so ranks lead a position or a token down the levels. The
    file form is four 32-bit numbers (length, bits, plane bytes, blocks), the
    zeros per level, the directories and the planes; it is read in place.
    """

    def __init__(self, data: bytes | memoryview):
        self.n, self.bits, width, blocks = np.frombuffer(data, "<u4", 4).tolist()
        at = 16 + 4 * self.bits
        self.zeros = np.frombuffer(data, "<u4", self.bits, 16).tolist()
        self.ranks = np.frombuffer(data, "<u4", self.bits * blocks, at).reshape(self.bits, blocks)
        self.planes = np.frombuffer(data, np.uint8, self.bits * width, at + 4 * self.bits * blocks).reshape(self.bits, width)

    @staticmethod
    def pack(tokens: np.ndarray) -> bytes:
        """The file form of a token sequence."""
        n, bits = len(tokens), max(1, int(tokens.max(initial=0)).bit_length())
        tokens = tokens.astype(np.uint16 if bits <= 16 else np.uint32)
        width = -(-n // (8 * BLOCK)) * BLOCK
        zeros, ranks, planes = [], [], []
        for level in reversed(range(bits)):
            one = tokens & tokens.dtype.type(1 << level) != 0
            plane = np.zeros(width, np.uint8)
            plane[:-(-n // 8)] = np.packbits(one, bitorder="little")
            ones = np.bitwise_count(plane.view("<u8")).reshape(-1, BLOCK // 8).sum(1, dtype="<u4")
            ranks.append(np.concatenate([[0], np.cumsum(ones)]).astype("<u4"))
            planes.append(plane)
            zeros.append(n - int(ranks[-1][-1]))
            # Taking positions is faster than masking where bits are mixed; none needs clipping.
            moved = np.empty_like(tokens)
            tokens.take(np.flatnonzero(~one), out=moved[:zeros[-1]], mode="clip")
            tokens.take(np.flatnonzero(one), out=moved[zeros[-1]:], mode="clip")
            tokens = moved
        head = np.array([n, bits, width, len(ranks[0]), *zeros], "<u4")
        return b"".join(x.tobytes() for x in (head, *ranks, *planes))

    def _ones(self, level: int, i: int) -> int:
        """Set bits before position ``i``."""
        block, plane = i // (8 * BLOCK), self.planes[level]
        rest = np.unpackbits(plane[block * BLOCK:i // 8 + 1], bitorder="little")[:i - 8 * BLOCK * block]
        return int(self.ranks[level][block]) + int(rest.sum())

    def _find(self, level: int, bit: int, k: int) -> int:
        """Position of the ``k``-th (from 0) bit of this value."""
        ranks = self.ranks[level].astype(np.int64)
        if not bit:
            ranks = np.arange(len(ranks)) * 8 * BLOCK - ranks
        block = int(np.searchsorted(ranks, k, "right")) - 1
        inside = np.unpackbits(self.planes[level][block * BLOCK:(block + 1) * BLOCK], bitorder="little")
        return block * 8 * BLOCK + int(np.flatnonzero(inside == bit)[k - ranks[block]])

    def access(self, i: int) -> int:
        """The token at position ``i``."""
        token = 0
        for level in range(self.bits):
            bit, ones = self.planes[level][i // 8] >> (i % 8) & 1, self._ones(level, i)
            i = self.zeros[level] + ones if bit else i - ones
            token = token << 1 | int(bit)
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        low = 0
        if token >> self.bits:
            return 0, 0
        for level in range(self.bits):
            a, b = self._ones(level, low), self._ones(level, end)
            low, end = (self.zeros[level] + a, self.zeros[level] + b) if token >> (self.bits - 1 - level) & 1 else (low - a, end - b)
        return low, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of a token before position ``end``, by default in all."""
        low, high = self._range(token, self.n if end is None else end)
        return high - low

    def locate(self, token: int, k: int) -> int:
        """Position of the ``k``-th (from 0) occurrence of a token."""
        low, high = self._range(token, self.n)
        if not 0 <= k < high - low:
            raise IndexError(f"token {token} occurs {high - low} times")
        i = low + k
        for level in reversed(range(self.bits)):
            bit = token >> (self.bits - 1 - level) & 1
            i = self._find(level, bit, i - self.zeros[level] if bit else i)
        return i

    def decode(self) -> np.ndarray:
        """All tokens in order, undoing the levels from the last."""
        order = np.zeros(self.n, np.uint16 if self.bits <= 16 else np.uint32)
        for level in reversed(range(self.bits)):
            one = np.unpackbits(self.planes[level], count=self.n, bitorder="little").astype(bool)
            above = np.empty_like(order)
            above[np.flatnonzero(~one)] = order[:self.zeros[level]]
            above[np.flatnonzero(one)] = order[self.zeros[level]:] | order.dtype.type(1 << (self.bits - 1 - level))
            order = above
        return order


def _build(path: str, end_id: int, shard_tokens: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard = TaskContext.get().partitionId(), 0
        docs, ids, held, before = [], [], 0, 0

        def close() -> pa.RecordBatch:
            wavelet = WaveletMatrix.pack(np.frombuffer(b"".join(ids), ID_TYPE))
            return pa.record_batch({
                "part": pa.array([part], pa.int32()), "shard": pa.array([shard], pa.int32()),
                "before": pa.array([before], pa.int64()),
                "n_tokens": pa.array([held], pa.int64()), "doc_ids": pa.array([docs], pa.list_(pa.int64())),
                "doc_tokens": pa.array([[len(x) // 4 for x in ids]], pa.list_(pa.int64())),
                "wavelet": pa.array([wavelet], pa.binary())})

        for batch, encoded in encode_batches(batches, path, end_id):
            for doc, tokens in zip(batch["doc_id"].to_pylist(), encoded):
                docs.append(doc)
                ids.append(tokens)
                held += len(tokens) // 4
                if held >= shard_tokens:
                    yield close()
                    docs, ids, held, before, shard = [], [], 0, before + held, shard + 1
        if ids:
            yield close()
    return run


def write_token_index(docs: DataFrame, path: str, folder: str, end_id: int = END_ID,
                      shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode all texts and write them to ``folder`` in ascending ``doc_id`` order.

    Ids are range-partitioned by ``doc_id`` (nulls first), and every task cuts
    its documents into shards of about ``shard_tokens``. A null text is one end
    id, repeated rows are kept each, an empty table writes no shard.
    """
    docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id") \
        .mapInArrow(_build(path, end_id, shard_tokens), SHARDS).write.parquet(folder, compression="zstd")


def read_documents(spark: SparkSession, folder: str, checksums: bool = False) -> DataFrame:
    """Every document's ids from the index: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it. With ``checksums`` the
    ids stay where they are decoded and ``ids_crc32`` stands in their place.
    """
    index = spark.read.schema(SHARDS).parquet(folder)
    # One row per task that wrote the index; shards know what lies before them in their part.
    parts = index.groupBy(F.col("part").alias("_part")).agg(F.sum("n_tokens").alias("n")) \
        .select("_part", (F.sum("n").over(Window.orderBy("_part")) - F.col("n")).alias("earlier"))
    name, kind = ("ids_crc32", "bigint") if checksums else ("ids", "binary")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                counts = np.array(batch["doc_tokens"][i].as_py(), np.int64)
                ends = np.cumsum(counts)
                ids = WaveletMatrix(batch["wavelet"][i].as_buffer()).decode().astype(ID_TYPE)
                cut = [ids[a:b] for a, b in zip((ends - counts).tolist(), ends.tolist())]
                last = pa.array(map(zlib.crc32, cut), pa.int64()) if checksums else pa.array([x.tobytes() for x in cut], pa.binary())
                yield pa.record_batch({
                    "doc_id": batch["doc_ids"][i].values, "start": pa.array(batch["first"][i].as_py() + ends - counts),
                    "n_tokens": pa.array(counts), name: last})

    return index.join(F.broadcast(parts), F.col("part") == F.col("_part")) \
        .select((F.col("earlier") + F.col("before")).alias("first"), "doc_ids", "doc_tokens", "wavelet") \
        .mapInArrow(decode, f"doc_id bigint, start bigint, n_tokens bigint, {name} {kind}")


def token_counts(spark: SparkSession, folder: str, token: int) -> DataFrame:
    """How often a token occurs in each shard, without decoding any."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [WaveletMatrix(w.as_buffer()).count(token) for w in batch["wavelet"]]
            yield pa.record_batch({"part": batch["part"], "shard": batch["shard"], "occurrences": pa.array(found, pa.int64())})
    return spark.read.schema(SHARDS).parquet(folder).select("part", "shard", "wavelet") \
        .mapInArrow(count, "part int, shard int, occurrences bigint")


def indexed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the tokens of all documents and read back where each lies, with a checksum of its ids."""
    folder = run_folder(spark, "token-index")
    write_token_index(documents(spark, data_dir), tokenizer_path(), folder)
    return read_documents(spark, folder, checksums=True)
