"""Data-quality reports over staging: keys, limits, repeats, orphans and versions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from shopstar.functions import line_amount, overflows
from shopstar.operators import integrity
from shopstar.plans.warehouse import STAR_CTES, Warehouse
from shopstar.schema import TOTAL

# Text limits of the staged columns, in characters.
CUSTOMER_LIMITS = {"customer_id": 50, "name": 100, "email": 100, "country": 100}
PRODUCT_LIMITS = {"product_id": 50, "name": 100, "category": 255}
ORDER_LIMITS = {"order_id": 50, "customer_id": 50, "order_status": 50}

# Staged tables under their staging names, with each table's business id.
STAGING_NAMES = {
    "customer_rows": ("staging_customers", "customer_id"),
    "product_rows": ("staging_products", "product_id"),
    "order_headers": ("staging_orders", "order_id"),
    "order_lines": ("staging_order_items", "order_id"),
}

NOT_CONTENT = ("source_file", "loaded_at", "order_item_id")


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids of staged headers that are null or occur more than once."""
    return integrity.check_primary_key(Warehouse.of(spark, data_dir).staging.order_headers, ["order_id"])


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged lines whose non-null product id is not in the product dimension."""
    w = Warehouse.of(spark, data_dir)
    bad = integrity.check_foreign_key(w.staging.order_lines, w.dim_products, "product_id")
    return bad.select("order_item_id", "product_id")


def check_column_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged values too long for their text limit."""
    s = Warehouse.of(spark, data_dir).staging
    parts = [integrity.check_column_bounds(s.customer_rows, "customer_rows", CUSTOMER_LIMITS),
             integrity.check_column_bounds(s.product_rows, "product_rows", PRODUCT_LIMITS),
             integrity.check_column_bounds(s.order_headers, "order_headers", ORDER_LIMITS)]
    return reduce(DataFrame.unionByName, parts)


def check_merge_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the fact's line-to-header join would yield more than once.

    Header counts per order are aggregated first, so the join never fans out.
    """
    s = Warehouse.of(spark, data_dir).staging
    repeated = s.order_headers.where(F.col("order_id").isNotNull()).groupBy("order_id") \
        .agg(F.count(F.lit(1)).alias("matches")).where(F.col("matches") > 1)
    return s.order_lines.select("order_item_id", "order_id").join(repeated, "order_id") \
        .select("order_item_id", "order_id", "matches")


def orphan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged lines no staged header carries, which the fact load drops."""
    s = Warehouse.of(spark, data_dir).staging
    ids = s.order_headers.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    lines = s.order_lines.select("order_item_id", "order_id", "product_id", "quantity", "price", "loaded_at")
    return lines.join(ids, "order_id", "left_anti").select(
        "order_item_id", "order_id", "product_id", "quantity", "price", "loaded_at")


def order_totals_of(order_lines: DataFrame) -> DataFrame:
    """Per order: lines, lines missing quantity or price, and the exact line total."""
    return order_lines.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count(F.when(F.col("quantity").isNull() | F.col("price").isNull(), 1)).alias("lines_with_nulls"),
        F.coalesce(F.sum(line_amount(F.col("quantity"), F.col("price"))), F.lit(0))
        .cast("decimal(22,2)").alias("total"))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged order's line count and exact sum of quantity times price."""
    return order_totals_of(Warehouse.of(spark, data_dir).staging.order_lines)


def header_line_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose winning header total differs from the sum of their lines."""
    w = Warehouse.of(spark, data_dir)
    totals = order_totals_of(w.staging.order_lines).select("order_id", "line_count", "total")
    joined = w.dim_orders.select("order_id", F.col("total_amount").alias("header_total")) \
        .join(totals, "order_id", "left")
    line_total = F.coalesce("total", F.lit(0).cast("decimal(22,2)"))
    out = joined.select("order_id", "header_total", line_total.alias("line_total"),
                        F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"))
    out = out.where(F.col("header_total").isNull() | (F.col("header_total") != F.col("line_total")))
    return out.withColumn("difference", F.col("header_total") - F.col("line_total"))


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of staged rows with identical business content, per table."""
    s = Warehouse.of(spark, data_dir).staging
    parts = []
    for name in ("order_headers", "order_lines", "customer_rows", "product_rows"):
        df = s.table(name)
        content = [c for c in df.columns if c not in NOT_CONTENT]
        g = df.groupBy(*content).agg(
            F.count(F.lit(1)).alias("copies"), F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
            (F.min("source_file") == F.max("source_file")).alias("same_file"))
        parts.append(g.where(F.col("copies") >= 2).select(
            F.lit(name).alias("table_name"), F.col(content[0]).cast("string").alias("content_key"),
            "copies", "first_loaded", "last_loaded", "same_file"))
    return reduce(DataFrame.unionByName, parts)


def order_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status, date and total changes between consecutive distinct order versions.

    Versions run oldest to newest, the reverse of the order dimension's
    ranking; exact repeats collapse to one version before the window.
    """
    s = Warehouse.of(spark, data_dir).staging
    versions = s.order_headers.where(F.col("order_id").isNotNull()).select(
        "order_id", "customer_id", "order_date", "order_status", "total_amount").distinct()
    oldest_first = Window.partitionBy("order_id").orderBy(
        F.col("order_date").asc_nulls_last(), F.col("customer_id").desc_nulls_first(),
        F.col("order_status").desc_nulls_first(), F.col("total_amount").desc_nulls_first())
    v = versions.select("*", F.row_number().over(oldest_first).alias("version_no"),
                        F.lag("order_status").over(oldest_first).alias("old_status"),
                        F.lag("order_date").over(oldest_first).alias("old_date"),
                        F.lag("total_amount").over(oldest_first).alias("old_total"))
    return v.where(F.col("version_no") > 1).select(
        "order_id", F.col("version_no").cast("int"), "old_status",
        F.col("order_status").alias("new_status"), "old_date", F.col("order_date").alias("new_date"),
        "old_total", F.col("total_amount").alias("new_total"))


def load_volume_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows, null keys and load times per staging table and file."""
    s = Warehouse.of(spark, data_dir).staging
    parts = []
    for name, (staging_name, key) in STAGING_NAMES.items():
        df = s.table(name)
        content = [c for c in df.columns if c not in ("loaded_at", "order_item_id", "source_file")]
        stats = df.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col(key).isNull(), 1)).alias("null_key_rows"),
            F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded"))
        distinct = df.select("source_file", *content).distinct().groupBy("source_file") \
            .agg(F.count(F.lit(1)).alias("distinct_rows"))
        parts.append(stats.join(distinct, "source_file").select(
            F.lit(staging_name).alias("staging_table"), "source_file", "rows", "distinct_rows",
            "null_key_rows", "first_loaded", "last_loaded"))
    return reduce(DataFrame.unionByName, parts)


def column_profile(df: DataFrame, name: str) -> DataFrame:
    """Rows, nulls, distinct values, text lengths and value range of one column.

    All come from the counts of its distinct values, so the scan reads no other
    column and frequent values are summed before the shuffle.
    """
    value = F.col("value")
    length = F.length(value) if isinstance(df.schema[name].dataType, T.StringType) else F.lit(None).cast("int")
    counts = df.select(F.col(name).alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum(F.when(value.isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.count(value).alias("distinct_count"), F.min(length).alias("min_length"), F.max(length).alias("max_length"),
        F.min(value).cast("string").alias("min_value"), F.max(value).cast("string").alias("max_value"))


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact profile of every staged column."""
    s = Warehouse.of(spark, data_dir).staging
    return reduce(DataFrame.unionByName, [
        column_profile(s.table(name), column).select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "*")
        for name in ("customer_rows", "product_rows", "order_headers", "order_lines", "feed_files")
        for column in s.table(name).columns])


def refresh_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every violation that would make a strict warehouse refresh reject its load.

    Rules: null customer, product or order ids (by source file), null order
    dates, orders with repeated headers and lines, lines with unknown products,
    matched headers with unknown customers, and overflowing line amounts.
    """
    w = Warehouse.of(spark, data_dir)
    s = w.staging
    h = s.order_headers
    lines = s.order_lines
    header_ids = h.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_headers"))
    line_orders = lines.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    matched_lines = lines.join(header_ids, "order_id", "left_semi")

    def rule(df: DataFrame, name: str, subject) -> DataFrame:
        return df.select(F.lit(name).alias("rule"), subject.cast("string").alias("subject"))

    products = w.dim_products.select("product_id")
    customers = w.dim_customers.select("customer_id")
    parts = [
        rule(s.customer_rows.where(F.col("customer_id").isNull()), "null_customer_id", F.col("source_file")),
        rule(w.staged_products.where(F.col("product_id").isNull()), "null_product_id", F.col("source")),
        rule(h.where(F.col("order_id").isNull()), "null_order_id", F.col("source_file")),
        rule(h.where(F.col("order_date").isNull()), "null_order_date",
             F.coalesce(F.col("order_id"), F.col("source_file"))),
        rule(header_ids.where(F.col("_headers") > 1).join(line_orders, "order_id"), "repeated_order",
             F.col("order_id")),
        rule(matched_lines.where(F.col("product_id").isNotNull()).join(products, "product_id", "left_anti"),
             "unknown_product", F.col("order_item_id")),
        rule(h.join(line_orders, "order_id", "left_semi").where(F.col("customer_id").isNotNull())
             .join(customers, "customer_id", "left_anti"), "unknown_customer", F.col("order_id")),
        rule(matched_lines.where(overflows(line_amount(F.col("quantity"), F.col("price")), TOTAL)),
             "overflow", F.col("order_item_id")),
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


# Check SQL (DuckDB dialect) over the staged tables registered under their names.
REPEATED_ORDER_IDS_SQL = """
SELECT order_id, count(*) AS occurrences
FROM order_headers
GROUP BY order_id
HAVING order_id IS NULL OR count(*) > 1
"""

LINES_MATCHING_SEVERAL_HEADERS_SQL = """
SELECT l.order_item_id, l.order_id, count(*) AS matches
FROM order_lines l
JOIN order_headers h ON l.order_id = h.order_id
GROUP BY l.order_item_id, l.order_id
HAVING count(*) > 1
"""

LINES_WITHOUT_HEADER_SQL = """
SELECT l.order_item_id, l.order_id, l.product_id, l.quantity, l.price, l.loaded_at
FROM order_lines l
WHERE l.order_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = l.order_id)
"""

LINE_TOTALS_PER_ORDER_SQL = """
SELECT order_id,
       count(*) AS line_count,
       count(*) FILTER (WHERE quantity IS NULL OR price IS NULL) AS lines_with_nulls,
       CAST(coalesce(sum(quantity * price), 0) AS DECIMAL(22,2)) AS total
FROM order_lines
WHERE order_id IS NOT NULL
GROUP BY order_id
"""

HEADER_VERSUS_LINE_TOTALS_SQL = """
WITH winner AS (
  SELECT order_id, total_amount FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY order_date DESC NULLS FIRST, customer_id ASC NULLS LAST, order_status ASC NULLS LAST,
                 total_amount ASC NULLS LAST, source_file ASC NULLS LAST, loaded_at ASC NULLS LAST) AS rn
    FROM order_headers WHERE order_id IS NOT NULL)
  WHERE rn = 1),
lines AS (
  SELECT order_id, count(*) AS line_count, coalesce(sum(quantity * price), 0) AS line_total
  FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT w.order_id,
       w.total_amount AS header_total,
       CAST(coalesce(l.line_total, 0) AS DECIMAL(22,2)) AS line_total,
       coalesce(l.line_count, 0) AS line_count,
       CAST(w.total_amount - coalesce(l.line_total, 0) AS DECIMAL(23,2)) AS difference
FROM winner w LEFT JOIN lines l ON w.order_id = l.order_id
WHERE w.total_amount IS NULL OR w.total_amount <> coalesce(l.line_total, 0)
"""

LINES_WITH_UNKNOWN_PRODUCT_SQL = STAR_CTES + """
SELECT order_item_id, product_id FROM order_lines
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_products)
"""

CONSECUTIVE_ORDER_VERSIONS_SQL = """
WITH versions AS (
  SELECT DISTINCT order_id, customer_id, order_date, order_status, total_amount
  FROM order_headers WHERE order_id IS NOT NULL),
numbered AS (
  SELECT *, row_number() OVER w AS version_no,
         lag(order_status) OVER w AS old_status, lag(order_date) OVER w AS old_date,
         lag(total_amount) OVER w AS old_total
  FROM versions
  WINDOW w AS (PARTITION BY order_id
               ORDER BY order_date ASC NULLS LAST, customer_id DESC NULLS FIRST,
                        order_status DESC NULLS FIRST, total_amount DESC NULLS FIRST))
SELECT order_id, CAST(version_no AS INTEGER) AS version_no, old_status, order_status AS new_status,
       old_date, order_date AS new_date, old_total, total_amount AS new_total
FROM numbered WHERE version_no > 1
"""

REPEATED_CONTENT_SQL = """
SELECT 'order_headers' AS table_name, order_id AS content_key, count(*) AS copies,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded,
       count(DISTINCT source_file) = 1 AS same_file
FROM order_headers GROUP BY order_id, customer_id, order_date, order_status, total_amount HAVING count(*) >= 2
UNION ALL
SELECT 'order_lines', order_id, count(*), min(loaded_at), max(loaded_at), count(DISTINCT source_file) = 1
FROM order_lines GROUP BY order_id, product_id, quantity, price HAVING count(*) >= 2
UNION ALL
SELECT 'customer_rows', customer_id, count(*), min(loaded_at), max(loaded_at), count(DISTINCT source_file) = 1
FROM customer_rows GROUP BY customer_id, name, email, country, signup_date HAVING count(*) >= 2
UNION ALL
SELECT 'product_rows', product_id, count(*), min(loaded_at), max(loaded_at), count(DISTINCT source_file) = 1
FROM product_rows GROUP BY product_id, name, category, price HAVING count(*) >= 2
"""

ROWS_PER_LANDED_FILE_SQL = """
SELECT 'staging_customers' AS staging_table, source_file, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT customer_id, name, email, country, signup_date
                              FROM customer_rows d WHERE d.source_file = c.source_file)) AS distinct_rows,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_key_rows,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM customer_rows c GROUP BY source_file
UNION ALL
SELECT 'staging_products', source_file, count(*),
       (SELECT count(*) FROM (SELECT DISTINCT product_id, name, category, price
                              FROM product_rows d WHERE d.source_file = p.source_file)),
       count(*) FILTER (WHERE product_id IS NULL), min(loaded_at), max(loaded_at)
FROM product_rows p GROUP BY source_file
UNION ALL
SELECT 'staging_orders', source_file, count(*),
       (SELECT count(*) FROM (SELECT DISTINCT order_id, customer_id, order_date, order_status, total_amount
                              FROM order_headers d WHERE d.source_file = h.source_file)),
       count(*) FILTER (WHERE order_id IS NULL), min(loaded_at), max(loaded_at)
FROM order_headers h GROUP BY source_file
UNION ALL
SELECT 'staging_order_items', source_file, count(*),
       (SELECT count(*) FROM (SELECT DISTINCT order_id, product_id, quantity, price
                              FROM order_lines d WHERE d.source_file = l.source_file)),
       count(*) FILTER (WHERE order_id IS NULL), min(loaded_at), max(loaded_at)
FROM order_lines l GROUP BY source_file
"""


def _over_limit_sql(table: str, limits: dict[str, int]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, source_file, {col} AS value, "
        f"CAST(length({col}) AS INTEGER) AS length FROM {table} "
        f"WHERE length(rtrim({col}, ' ')) > {limit}"
        for col, limit in limits.items())


OVER_LIMIT_TEXT_SQL = "\nUNION ALL\n".join([
    _over_limit_sql("customer_rows", CUSTOMER_LIMITS),
    _over_limit_sql("product_rows", PRODUCT_LIMITS),
    _over_limit_sql("order_headers", ORDER_LIMITS)])
