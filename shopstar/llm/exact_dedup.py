"""Exact deduplication of documents that differ at most in white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shopstar.llm.common import SPACES, documents, text_or_empty


def content_hash(normalised: Column) -> Column:
    """128 bits of the normalised text."""
    return F.unhex(F.md5(normalised))


def copy_groups(docs: DataFrame, hashed=content_hash) -> DataFrame:
    """For every document, the copy that stays and the size of its group.

    Texts are equal when they agree after each run of white space becomes one
    space; a null text counts as empty. Rows are grouped by content hash and by
    the bytes behind it, so texts whose hashes collide stay apart. Copies
    collapse before the shuffle, however many there are. Of a group the row
    with the smallest ``doc_id`` stays; a null id stays only if all are null.
    Returns ``doc_id, keep_id, group_size, kept, text_sha256``; other columns
    of ``docs`` are ignored.
    """
    normal = F.regexp_replace(text_or_empty(), SPACES, " ")
    rows = docs.select("doc_id", normal.alias("_text")).select(
        "doc_id", "_text", hashed(F.col("_text")).alias("_hash"), F.sha2("_text", 256).alias("text_sha256"))
    groups = rows.groupBy("_hash", "_text").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    # The digest tells apart the groups that share a hash, without sending their texts again.
    groups = groups.select("_hash", F.sha2("_text", 256).alias("text_sha256"), "keep_id", "group_size")
    return rows.drop("_text").join(groups, ["_hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without their exact copies, all columns kept.

    Rows that repeat both id and text count as one.
    """
    kept = copy_groups(docs).where("kept").select(
        F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_kept_sha")).distinct()
    digest = F.sha2(F.regexp_replace(text_or_empty(), SPACES, " "), 256)
    marked = docs.withColumn("_sha", digest)
    chosen = marked.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_sha") == F.col("_kept_sha")), "left_semi")
    return chosen.dropDuplicates(["doc_id", "_sha"]).select(*docs.columns)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays in its place."""
    return copy_groups(documents(spark, data_dir))
