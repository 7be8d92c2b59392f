"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

Two fingerprints that differ in at most ``MOST_BITS`` bits, cut into a ring of
``SEGMENTS`` segments, have a segment from which every chain of consecutive
segments keeps its summed differences within the chain's share of the bits: the
first segment agrees, the first two differ in at most one bit, and so on. The
chain of two segments, with one bit of the second left out in turn, is the join
key; longer chains prune what shares a key before the full distance is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from xxhash import xxh64_intdigest

from shopstar.llm.common import documents, shuffle_tasks, text_or_empty
from shopstar.operators.graph import connected_components
from shopstar.session import stored

SHINGLE = 4
SEED = 42
BITS, SEGMENTS, MOST_BITS = 64, 5, 4
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """64 bits, each set if it is set in over half of the hashes of the text's shingles.

    A shingle is ``shingle`` consecutive words, or all words of a shorter
    text; a text without words has fingerprint zero.
    """
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(1, len(words) - shingle + 1)
    cuts = map(slice, starts[:last].tolist(), ends[min(shingle, len(words)) - 1:].tolist())
    hashes = np.fromiter(map(xxh64_intdigest, map(joined.__getitem__, cuts), repeat(SEED)), np.uint64, last)
    set_bits = np.zeros(BITS, np.int64)
    for i in range(0, last, 4096):
        set_bits += np.unpackbits(hashes[i:i + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > last, bitorder="little").view("<u8")[0])


@F.pandas_udf(T.LongType())
def fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series(np.array([fingerprint(t) for t in texts], np.uint64).view(np.int64))


def _segments() -> list[tuple[int, int]]:
    cuts = [round(i * BITS / SEGMENTS) for i in range(SEGMENTS + 1)]
    return list(zip(cuts, cuts[1:]))


def chain_keys(prints: np.ndarray) -> np.ndarray:
    """For every fingerprint one key per chain of two segments and bit left out of the second.

    The key's lowest three bits number the segment from which the chain starts.
    """
    keys, kind = [], 0
    for i, (low, high) in enumerate(_segments()):
        second = range(*_segments()[(i + 1) % SEGMENTS])
        chain = sum(1 << b for b in (*range(low, high), *second))
        for bit in second:
            kind += 1
            seen = (prints & np.uint64(chain & ~(1 << bit))) ^ np.uint64(kind * 0x9E3779B97F4A7C15 % 2 ** 64)
            mixed = (seen ^ seen >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
            keys.append(mixed & ~np.uint64(7) | np.uint64(i))
    return np.stack(keys, 1)


def chain_masks(start: int) -> list[tuple[int, int]]:
    """Bits of ever longer chains from a segment, each with the differences it may hold."""
    masks, chain = [], 0
    for n in range(1, SEGMENTS + 1):
        chain |= sum(1 << b for b in range(*_segments()[(start + n - 1) % SEGMENTS]))
        masks.append((chain, n * MOST_BITS // SEGMENTS))
    return masks[2:]  # the key holds the first two


def bucket_links(prints: np.ndarray, start: int) -> list[tuple[int, int]]:
    """Tie each fingerprint of a bucket to the smallest that it is linked with there.

    Everything just reached is compared with everything not reached yet, in
    blocks, so a dense bucket costs little more than its size and yields one
    row per member.
    """
    links, waiting, masks = [], np.sort(prints), chain_masks(start)
    while len(waiting) > 1:
        root, reached, waiting = int(waiting[0]), waiting[:1], waiting[1:]
        while len(reached) and len(waiting):
            near = np.zeros(len(waiting), bool)
            step = max(1, (1 << 20) // len(waiting))
            for i in range(0, len(reached), step):
                differ = reached[i:i + step, None] ^ waiting
                close = np.ones(differ.shape, bool)
                for chain, most in masks:
                    close &= np.bitwise_count(differ & np.uint64(chain)) <= most
                near |= close.any(0)
            reached, waiting = waiting[near], waiting[~near]
            links += zip(repeat(root), reached.tolist())
    return links


def _emit_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, 10_000):
            prints = batch["print"].slice(i, 10_000).to_numpy().view(np.uint64)
            keys = chain_keys(prints)
            yield pa.record_batch({"key": pa.array(keys.ravel().view(np.int64)),
                                   "print": pa.array(np.repeat(prints, keys.shape[1]).view(np.int64))})


def _link_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive ordered by key; a bucket may go on in the next batch."""
    def links(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        heads = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1 if len(keys) else keys))
        sizes, found = np.diff(heads, append=len(keys)), []
        pairs = heads[sizes == 2]  # most buckets; tested together
        one, two = prints[pairs], prints[pairs + 1]
        near = np.bitwise_count(one ^ two) <= MOST_BITS
        found += zip(one[near].tolist(), two[near].tolist())
        for head, size in zip(heads[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            found += bucket_links(prints[head:head + size], int(keys[head]) & 7)
        ends = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.record_batch({"src": pa.array(ends[:, 0].copy()), "dst": pa.array(ends[:, 1].copy())})

    keys, prints = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for batch in (b for b in batches if b.num_rows):
        keys.append(batch["key"].to_numpy())
        prints.append(batch["print"].to_numpy().view(np.uint64))
        if keys[-1][0] == keys[-1][-1] == (keys[-2][-1] if len(keys[-2]) else keys[-1][0]):
            continue
        k, p = np.concatenate(keys), np.concatenate(prints)
        last = int(np.searchsorted(k, k[-1]))
        yield links(k[:last], p[:last])
        keys, prints = [k[last:]], [p[last:]]
    yield links(np.concatenate(keys), np.concatenate(prints))


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """Component of each distinct ``print``: fingerprints joined by chains of near ones.

    A bucket holds distinct fingerprints that share 24 bits, so copies of a text
    add nothing to it. Returns ``id, component``.
    """
    # Each fingerprint becomes 64 rows, so few bytes are spread over all tasks first.
    keyed = prints.select("print").repartition(shuffle_tasks(prints.sparkSession), "print") \
        .mapInArrow(_emit_keys, "key long, print long")
    links = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_link_buckets, "src long, dst long").distinct()
    return connected_components(prints.select(F.col("print").alias("id")), links)


def near_groups(docs: DataFrame) -> DataFrame:
    """Each document's ``fingerprint`` and ``component_id``, the smallest id in its group.

    Documents are linked when their fingerprints differ in at most four bits,
    and groups follow links over any number of steps. Null and empty texts
    share fingerprint zero and are linked like any other; repeated rows get a
    row each and an empty table gives none. Returns
    ``doc_id, fingerprint, component_id``; other columns are ignored.
    """
    printed = stored(docs.select("doc_id", fingerprints("text").alias("print")), "fingerprints")
    first = printed.groupBy("print").agg(F.min("doc_id").alias("first"))
    groups = link_fingerprints(first.select("print"))
    members = first.join(groups, F.col("print") == F.col("id")).select("print", "component", "first")
    smallest = members.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stored(members.join(smallest, "component").select("print", "component_id"), "components")
    return printed.join(named, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group, columns unchanged.

    The row with the smallest id stays, of equal ids the one with the smallest
    digest of its text, and a row without an id only where all lack one.
    Documents that merely share an id, or have none, are not copies of each
    other. Of rows that repeat both id and text one stays.
    """
    digest = F.sha2(text_or_empty(), 256)
    printed = stored(docs.select("doc_id", digest.alias("digest"), fingerprints("text").alias("print")), "fingerprints")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
    first = printed.groupBy("print").agg(F.min(row).alias("row"))
    kept = first.join(link_fingerprints(first.select("print")), F.col("print") == F.col("id")) \
        .groupBy("component").agg(F.min("row").alias("row")).select(F.col("row.doc_id").alias("_id"), F.col("row.digest").alias("_kept_digest"))
    marked = docs.withColumn("_digest", digest)
    chosen = marked.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_digest") == F.col("_kept_digest")), "left_semi")
    return chosen.dropDuplicates(["doc_id", "_digest"]).select(*docs.columns)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_groups(documents(spark, data_dir))
