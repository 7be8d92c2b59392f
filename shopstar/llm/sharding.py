"""Range sharding by sampled splitters, with shards of nearly equal bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from shopstar.llm.common import count_up_to, documents, longs, shuffle_tasks, text_or_empty
from shopstar.session import stored

# Samples drawn for each range: the size of a range is then within about a tenth of the mean.
SAMPLES_PER_RANGE = 100
ROW_BYTES = 16


def content_key() -> Column:
    """A 52-bit key under which equal texts are neighbours and still differ by row.

    The upper 28 bits hash the text and the lower 24 the id, so even a text
    with very many copies can be split between ranges.
    """
    text = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text_or_empty()), 36), 24)
    return text + F.shiftrightunsigned(F.xxhash64("doc_id", text_or_empty()), 40)


def sampled_splitters(keys: DataFrame, ranges: int, seed: int = 0) -> list[int]:
    """Boundaries that cut ``key, size`` rows into ranges of similar total size.

    Rows enter the sample in proportion to their size, and its quantiles are
    the boundaries. The exact totals then show which ranges hold over twice the
    mean; those are subdivided at their own quantiles until none is left that
    has more than one key.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    if not total or ranges < 2:
        return []
    chance = F.shiftrightunsigned(F.xxhash64("key", F.lit(seed)), 11) / F.lit(2.0 ** 53)
    sample = keys.where(chance * total < F.col("size") * (SAMPLES_PER_RANGE * ranges))
    cuts = sample.agg(F.percentile_approx("key", [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0]
    bounds = sorted(set(cuts or []))
    while True:
        within = keys.groupBy(count_up_to(bounds, F.col("key")).alias("range")).agg(
            F.sum("size").alias("size"), F.min("key").alias("low"), F.max("key").alias("high"))
        overfull = within.where((F.col("size") > 2 * total / ranges) & (F.col("low") < F.col("high")))
        quarters = keys.withColumn("range", count_up_to(bounds, F.col("key"))).join(F.broadcast(overfull.select("range")), "range") \
            .groupBy("range").agg(F.percentile_approx("key", [0.25, 0.5, 0.75]).alias("cuts"), F.max("key").alias("high"))
        # Fewer ranges can be overfull than half of those asked for, so this list is short.
        more = {c for r in quarters.collect() for c in (*r.cuts, r.high)} - set(bounds)
        if not more:
            return bounds
        bounds = sorted({*bounds, *more})


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Whole records with their ``shard`` and gapless ``slot`` in it.

    A record weighs the UTF-8 bytes of its text (null: none) plus 16. Records
    are range-partitioned by ``content_key``; shard boundaries are the keys at
    which the running total passes each equal part, so shards differ by about
    one record and an added column or row order changes nothing. Rows equal in
    id and text share a key and a shard. Adds ``size, shard, slot``, which
    replace columns of the same names.
    """
    spark = docs.sparkSession
    size = (F.octet_length(text_or_empty()) + ROW_BYTES).cast("long")
    keys = stored(docs.select(content_key().alias("key"), size.alias("size")), "keys")
    ranges = 4 * max(shards, shuffle_tasks(spark))
    bounds = sampled_splitters(keys, ranges)
    placed = keys.withColumn("range", count_up_to(bounds, F.col("key")))
    sizes = dict(placed.groupBy("range").agg(F.sum("size")).collect())
    before, total = [], 0
    for r in range(len(bounds) + 1):
        before.append(total)
        total += sizes.get(r, 0)
    running = F.get(longs(before), "range") + F.sum("size").over(Window.partitionBy("range").orderBy("key"))
    # The part in which a record's middle byte falls.
    part = F.floor((running - F.col("size") / 2) * shards / max(total, 1))
    first = placed.select("key", part.alias("part")).groupBy("part").agg(F.min("key").alias("key")).collect()
    starts = {r.part: r.key for r in first}
    edges, nearest = [], 1 << 62
    for part_no in reversed(range(1, shards)):
        nearest = min(nearest, starts.get(part_no, nearest))
        edges.insert(0, nearest)
    bounds = sorted({*bounds, *edges})
    counts = dict(keys.groupBy(count_up_to(bounds, F.col("key")).alias("range")).count().collect())
    offsets, shard, at = [], 0, 0
    for r in range(len(bounds) + 1):
        while shard < len(edges) and r and bounds[r - 1] >= edges[shard]:
            shard, at = shard + 1, 0
        offsets.append(at)
        at += counts.get(r, 0)
    own = [c for c in docs.columns if c not in ("size", "shard", "slot")]
    place = F.row_number().over(Window.partitionBy("_range").orderBy("_key", "doc_id"))
    return docs.select(*own, size.alias("size"), content_key().alias("_key")) \
        .withColumn("_range", count_up_to(bounds, F.col("_key"))) \
        .select(*own, "size", count_up_to(edges, F.col("_key")).alias("shard"),
                (F.get(longs(offsets), "_range") + place - 1).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """The shard and slot of every document, with a checksum of the text stored there."""
    placed = shard_documents(documents(spark, data_dir).select("doc_id", "text"), shards)
    return placed.select("doc_id", "size", F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
