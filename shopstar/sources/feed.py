"""Landed product feed responses: parsing, validation and normalisation.

Each ``feed_files`` row is one response whose body should be a JSON array of
product objects. Bodies are parsed once into Spark's VARIANT type; per-file
checks run as higher-order functions over the parsed array, so validation is
a narrow, row-local step with no shuffle, whatever the number of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from shopstar.schema import PRICE

# Reasons a response is refused, in the order they are checked.
REJECT_REASONS = (
    "not_json", "not_array", "missing_id", "null_id", "missing_title",
    "missing_price", "null_price", "bad_price",
)

# Keys read from each feed object; other keys are ignored.
FEED_KEYS = ("id", "title", "category", "price")

_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _variant_type(v: str) -> str:
    return f"schema_of_variant({v})"


def variant_text(v: str) -> str:
    """SQL for a variant scalar as text: strings unquoted, numbers as text."""
    return f"try_variant_get({v}, '$', 'string')"


def variant_id_text(v: str) -> str:
    """SQL for a feed id as a text key: integers in plain form, strings as written."""
    integral = ", ".join(f"'{t}'" for t in _INTEGRAL)
    return (f"CASE WHEN {v} IS NULL OR is_variant_null({v}) THEN NULL "
            f"WHEN {_variant_type(v)} = 'STRING' THEN try_variant_get({v}, '$', 'string') "
            f"WHEN {_variant_type(v)} IN ({integral}) THEN try_variant_get({v}, '$', 'string') "
            f"WHEN try_variant_get({v}, '$', 'decimal(38,0)') = try_variant_get({v}, '$', 'double') "
            f"THEN CAST(try_variant_get({v}, '$', 'decimal(38,0)') AS STRING) "
            f"ELSE try_variant_get({v}, '$', 'string') END")


def variant_price(v: str) -> str:
    """SQL for a feed price as decimal(10,2), rounded half away from zero.

    JSON numbers and numeric strings are both read through their text form, so
    rounding is that of a decimal cast; anything else is null.
    """
    return (f"CASE WHEN {v} IS NULL OR is_variant_null({v}) THEN NULL "
            f"WHEN {_variant_type(v)} IN ('STRING', 'TINYINT', 'SMALLINT', 'INT', 'BIGINT', 'FLOAT', 'DOUBLE') "
            f"OR {_variant_type(v)} LIKE 'DECIMAL%' "
            f"THEN try_cast(trim(try_variant_get({v}, '$', 'string')) AS decimal(10,2)) END")


def parse_responses(feed_files: DataFrame, *kept: str) -> DataFrame:
    """One row per response with its parsed objects and validation outcome.

    Columns: ``file_name``, ``fetched_at``, ``items`` (array of
    ``map<string,variant>``, null unless the body is an array of objects),
    ``item_count`` and ``reason`` (null when the response may be staged), then
    the ``kept`` columns.
    """
    parsed = feed_files.select(
        "file_name", "fetched_at", *kept, F.try_parse_json("body").alias("_v"))
    arrays = parsed.select(
        "file_name", "fetched_at", *kept, F.col("_v").isNull().alias("_bad_json"),
        F.expr("try_variant_get(_v, '$', 'array<variant>')").alias("_arr"))
    objects = arrays.select(
        "file_name", "fetched_at", *kept, "_bad_json", F.size("_arr").alias("_n"),
        F.expr("transform(_arr, e -> try_variant_get(e, '$', 'map<string,variant>'))").alias("_objs"))
    is_array = F.col("_objs").isNotNull() & ~F.exists("_objs", lambda o: o.isNull())

    def any_obj(pred) -> Column:
        return F.exists("_objs", pred)

    reason = (
        F.when(F.col("_bad_json"), F.lit("not_json"))
        .when(~is_array, F.lit("not_array"))
        .when(any_obj(lambda o: ~F.map_contains_key(o, "id")), F.lit("missing_id"))
        .when(any_obj(lambda o: F.is_variant_null(o["id"])), F.lit("null_id"))
        .when(any_obj(lambda o: ~F.map_contains_key(o, "title")), F.lit("missing_title"))
        .when(any_obj(lambda o: ~F.map_contains_key(o, "price")), F.lit("missing_price"))
        .when(any_obj(lambda o: F.is_variant_null(o["price"])), F.lit("null_price"))
        .when(F.expr(f"exists(_objs, o -> ({variant_price('o[\"price\"]')}) IS NULL)"), F.lit("bad_price"))
    )
    return objects.select(
        "file_name", "fetched_at",
        F.when(is_array, F.col("_objs")).alias("items"),
        F.when(~F.col("_bad_json") & is_array, F.col("_n")).cast("int").alias("item_count"),
        reason.alias("reason"), *kept,
    )


def feed_file_validation(feed_files: DataFrame) -> DataFrame:
    """Per response: ``status`` accepted or rejected, the first failing rule and item count."""
    r = parse_responses(feed_files)
    return r.select(
        "file_name",
        F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("status"),
        "reason", "item_count")


def _explode_objects(responses: DataFrame) -> DataFrame:
    return responses.select(
        "file_name", "fetched_at", "reason",
        F.posexplode("items").alias("item_pos", "_o"))


def _normalized_columns() -> list[Column]:
    return [
        F.expr(variant_id_text('_o["id"]')).alias("product_id"),
        F.expr(variant_text('_o["title"]')).alias("name"),
        F.expr("CASE WHEN NOT map_contains_key(_o, 'category') THEN 'Misc' "
               "WHEN is_variant_null(_o['category']) THEN NULL "
               f"ELSE {variant_text('_o[\"category\"]')} END").alias("category"),
        F.expr(variant_price('_o["price"]')).cast(PRICE).alias("price"),
    ]


def normalize_feed_products(feed_files: DataFrame) -> DataFrame:
    """Every object of every array-of-objects body mapped to catalogue columns.

    Applies to accepted and rejected responses alike: id to text, title to
    name, an absent category to ``Misc`` (an explicit null stays null), price
    rounded half away from zero to two places.
    """
    objs = _explode_objects(parse_responses(feed_files))
    return objs.select("file_name", F.col("item_pos").cast("int").alias("item_pos"),
                       *_normalized_columns())


def product_feed_ingest(feed_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Staged catalogue rows from accepted responses, and the refused responses.

    Returns ``(rows, rejected)``: one row per object of each accepted response
    keyed by file name and 0-based position, and one row per refused file with
    its reason. Re-fetched copies under another name are staged again.
    """
    responses = parse_responses(feed_files)
    accepted = responses.where(F.col("reason").isNull())
    rows = _explode_objects(accepted).select(
        "file_name", F.col("item_pos").cast("int").alias("item_pos"),
        *_normalized_columns(), "fetched_at")
    rejected = responses.where(F.col("reason").isNotNull()).select("file_name", "reason", "fetched_at")
    return rows, rejected


# What stands before a number outside all texts, and the number; in quotes it keeps its digits as written.
_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*)'


def product_feed_scan(feed_files: DataFrame) -> DataFrame:
    """Split responses into one record per object with raw key values as text.

    Values keep their JSON text: strings unquoted, numbers as written, so
    ``12.50`` stays ``12.50``. Bodies that are not arrays of objects give one
    row with ``parse_ok`` false.
    """
    bodies = parse_responses(feed_files, "body").select(
        "file_name", F.col("items").isNotNull().alias("parse_ok"), "items",
        F.from_json(F.regexp_replace("body", _NUMBER, '$1"$2"'), "array<map<string,string>>").alias("_written"))
    rows = bodies.select("file_name", "parse_ok", F.posexplode_outer("items").alias("item_pos", "_o"), "_written") \
        .where("item_pos IS NOT NULL OR NOT parse_ok")
    written = F.get("_written", F.col("item_pos"))

    def text(key: str) -> Column:
        plain = F.expr(variant_text(f"_o['{key}']"))
        is_text = F.expr(f"{_variant_type(f"_o['{key}']")} = 'STRING'")
        return F.when(is_text | plain.isNull(), plain).otherwise(F.coalesce(written[key], plain)).alias(key)

    return rows.select("file_name", F.col("item_pos").cast("int").alias("item_pos"), "parse_ok", text("id"), text("title"), text("category"),
                       F.when(F.col("parse_ok"), F.map_contains_key("_o", "category")).alias("has_category"), text("price"))
