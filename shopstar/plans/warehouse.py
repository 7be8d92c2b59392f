"""The warehouse built from staging, its refresh job and dimension queries."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopstar.operators import reports, star
from shopstar.operators.merge import CHANGE, INSERTED, merge_by_key
from shopstar.schema import WAREHOUSE_TABLES
from shopstar.session import run_folder, stored
from shopstar.sources.feed import product_feed_ingest
from shopstar.sources.published import current_version, publish
from shopstar.sources.staging import Staging


class Warehouse:
    """Lazily derived dimensions and fact of one staging folder.

    Nothing runs until a result is used; queries that need only part of the
    warehouse plan only that part.
    """

    def __init__(self, staging: Staging):
        self.staging = staging

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "Warehouse":
        return cls(Staging(spark, data_dir))

    @property
    def spark(self) -> SparkSession:
        return self.staging.spark

    @cached_property
    def _feed(self) -> tuple[DataFrame, DataFrame]:
        return product_feed_ingest(self.staging.feed_files)

    @property
    def feed_rows(self) -> DataFrame:
        """Catalogue rows of accepted feed responses."""
        return self._feed[0]

    @property
    def feed_rejected(self) -> DataFrame:
        return self._feed[1]

    @cached_property
    def staged_products(self) -> DataFrame:
        return star.staged_products(self.staging.product_rows, self.feed_rows)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return star.build_dim_customers(self.staging.customer_rows)

    @cached_property
    def dim_products(self) -> DataFrame:
        return star.build_dim_products(self.staged_products)

    @cached_property
    def dim_orders(self) -> DataFrame:
        return star.build_dim_orders(self.staging.order_headers)

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.build_dim_date(self.staging.order_headers)

    @cached_property
    def fact_candidates(self) -> DataFrame:
        """Every line with a staged header, those set aside with their ``reason``."""
        return star.fact_candidates(self.staging.order_lines, self.dim_orders, self.dim_products, self.dim_customers)

    @property
    def fact_sales(self) -> DataFrame:
        return self.fact_candidates.where("reason IS NULL").drop("reason")

    def facts_with_product(self, *columns: str) -> DataFrame:
        """The sales fact with columns of its product dimension rows.

        They come from the join that checks the product, so a product that many
        lines name is joined once and Spark can split it.
        """
        return star.build_fact_sales(self.staging.order_lines, self.dim_orders, self.dim_products,
                                     self.dim_customers, columns)[0]

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_customers": self.dim_customers, "dim_products": self.dim_products,
                "dim_orders": self.dim_orders, "dim_date": self.dim_date,
                "fact_sales": self.fact_sales}

    def register_views(self) -> None:
        """Register staging and warehouse tables as temporary views by name."""
        self.staging.register_views()
        self.staged_products.createOrReplaceTempView("staging_products")
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)


# Marks lines that are written with the fact table but are no facts.
SET_ASIDE = "set_aside"


def write_merged(name: str, built: DataFrame, target: DataFrame | None, path: str) -> None:
    """Merge the built rows of one warehouse table into ``target`` and write the result to ``path``.

    Each row says in ``change`` how it came about; there is no target before
    the first load. Rows built with a ``reason`` are written beside the table's
    rows as set aside. The built rows are computed once.
    """
    aside = "reason" in built.columns
    if target is None:
        change = F.when(F.col("reason").isNotNull(), SET_ASIDE).otherwise(INSERTED) if aside else F.lit(INSERTED)
        merged = built.withColumn(CHANGE, change)
    else:
        built = stored(built, f"built-{name}") if aside else built
        accepted = built.where("reason IS NULL").drop("reason") if aside else built
        # Dates are only ever added.
        merged = merge_by_key(target, accepted, WAREHOUSE_TABLES[name].key, replace=name != "dim_date")
        if aside:
            merged = merged.withColumn("reason", F.lit(None).cast("string")) \
                .unionByName(built.where("reason IS NOT NULL").withColumn(CHANGE, F.lit(SET_ASIDE)))
    merged.write.parquet(path)


def table_rows(spark: SparkSession, name: str, path: str) -> DataFrame:
    """The rows of a warehouse table that :func:`write_merged` wrote."""
    return spark.read.parquet(path).where(F.col(CHANGE) != SET_ASIDE).select(*WAREHOUSE_TABLES[name].names)


def _as_records(df: DataFrame, table: str, reason, source) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), reason.alias("reason"),
                     source.cast("string").alias("source_file"),
                     F.to_json(F.struct(*[F.col(c) for c in df.columns if c != "reason"])).alias("record"))


def rows_set_aside(w: Warehouse, name: str, path: str) -> DataFrame:
    """The staged rows that a table's load leaves out, with the reason; ``path`` is where it was written."""
    if name == "fact_sales":
        lines = w.spark.read.parquet(path).where(F.col(CHANGE) == SET_ASIDE).drop(CHANGE)
        return _as_records(lines, name, F.col("reason"), F.lit(None))
    rows, key = {"dim_customers": (w.staging.customer_rows, "customer_id"), "dim_products": (w.staged_products, "product_id"),
                 "dim_orders": (w.staging.order_headers, "order_id"), "dim_date": (w.staging.order_headers, "order_date")}[name]
    source = F.col("source" if name == "dim_products" else "source_file")
    return _as_records(rows.where(F.col(key).isNull()), name, F.lit(f"null_{key}"), source)


def merge_table(w: Warehouse, name: str, root: str | None = None) -> DataFrame:
    """Merge one table built from staging into the published one below ``root``.

    Matched keys take the built row, unmatched rows stay; dates already there
    stay as they are. The merged rows and those set aside, each with its
    reason, are written as a new version that one marker file makes current.
    Without ``root`` the table starts empty in a folder of its own.
    """
    spark, folder = w.spark, f"{root or run_folder(w.spark, 'warehouse')}/{name}"
    previous, version = current_version(spark, folder), f"v-{uuid.uuid4().hex}"
    rows = f"{folder}/{version}/rows"
    built = w.fact_candidates if name == "fact_sales" else getattr(w, name)
    write_merged(name, built, table_rows(spark, name, f"{previous}/rows") if previous else None, rows)
    rows_set_aside(w, name, rows).write.parquet(f"{folder}/{version}/set_aside")
    publish(spark, folder, version)
    return table_rows(spark, name, rows)


def load_dim_customers(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Upsert each customer's winning version into ``dim_customers``."""
    return merge_table(Warehouse.of(spark, data_dir), "dim_customers", root)


def load_dim_products(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Upsert each product's highest-priced version into ``dim_products``."""
    return merge_table(Warehouse.of(spark, data_dir), "dim_products", root)


def load_dim_orders(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Upsert each order's latest header version into ``dim_orders``."""
    return merge_table(Warehouse.of(spark, data_dir), "dim_orders", root)


def load_dim_date(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Insert every unseen staged order date into ``dim_date``."""
    return merge_table(Warehouse.of(spark, data_dir), "dim_date", root)


def load_fact_sales(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Upsert one sales fact per staged line with a staged header, unknown keys set aside."""
    return merge_table(Warehouse.of(spark, data_dir), "fact_sales", root)


def preview_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` product dimension rows with the smallest ids."""
    return Warehouse.of(spark, data_dir).dim_products.orderBy("product_id").limit(n)


def preview_customers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` customer dimension rows with the smallest ids."""
    return Warehouse.of(spark, data_dir).dim_customers.orderBy("customer_id").limit(n)


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact with its customer, product, order and date dimension rows."""
    w = Warehouse.of(spark, data_dir)
    return reports.star_join(w.staging.order_lines, w.dim_customers, w.dim_products, w.dim_orders, w.dim_date)


def warehouse_sql(spark: SparkSession, data_dir: str, query: str | None = None) -> DataFrame:
    """Run ad hoc SQL over the staging and warehouse tables registered by name.

    Without a query, answers how many customers of each country order and when one last did.
    """
    Warehouse.of(spark, data_dir).register_views()
    return spark.sql(query or LAST_ORDER_PER_COUNTRY_SQL)


# What an ad hoc question without its own SQL answers: how far each country's customers have gone quiet.
LAST_ORDER_PER_COUNTRY_SQL = """
SELECT upper(trim(c.country)) AS country, count(DISTINCT o.customer_id) AS ordering_customers,
       max(o.order_date) AS last_order
FROM dim_orders o LEFT JOIN dim_customers c ON c.customer_id = o.customer_id
GROUP BY upper(trim(c.country))
"""


# Check SQL (DuckDB dialect) over the staged tables registered under their
# names: what the dimension loads return, stated without Spark.
WINNING_CUSTOMER_VERSION_SQL = """
SELECT customer_id, name, email, country, signup_date
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY customer_id
      ORDER BY signup_date DESC NULLS FIRST, name ASC NULLS LAST, email ASC NULLS LAST,
               country ASC NULLS LAST, source_file ASC NULLS LAST, loaded_at ASC NULLS LAST) AS rn
  FROM customer_rows
  WHERE customer_id IS NOT NULL)
WHERE rn = 1
"""

WINNING_ORDER_VERSION_SQL = """
SELECT order_id, customer_id, order_date, order_status AS status, total_amount
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY order_date DESC NULLS FIRST, customer_id ASC NULLS LAST, order_status ASC NULLS LAST,
               total_amount ASC NULLS LAST, source_file ASC NULLS LAST, loaded_at ASC NULLS LAST) AS rn
  FROM order_headers
  WHERE order_id IS NOT NULL)
WHERE rn = 1
"""

ORDER_DATES_SQL = """
SELECT DISTINCT CAST(order_date AS DATE) AS date_id,
       CAST(day(order_date) AS INTEGER) AS day,
       CAST(month(order_date) AS INTEGER) AS month,
       CAST(year(order_date) AS INTEGER) AS year
FROM order_headers
WHERE order_date IS NOT NULL
"""

# The whole star in DuckDB SQL over the staged tables: accepted feed objects
# joined with catalogue rows as staged products, each dimension's winning
# versions and the sales fact with its set-aside rules. The queries below
# select from these common table expressions.
STAR_CTES = r"""
WITH responses AS (
  SELECT file_name, fetched_at, body,
         CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_array_length(body) END AS n
  FROM feed_files),
objects AS (
  SELECT file_name, fetched_at, item_pos, json_extract(body, '$[' || item_pos || ']') AS o
  FROM (SELECT file_name, fetched_at, body, unnest(range(CAST(n AS BIGINT))) AS item_pos
        FROM responses WHERE n > 0)),
typed AS (
  SELECT file_name, fetched_at, item_pos, o,
         json_type(o) AS otype,
         json_type(o, '$.id') AS id_type,
         json_type(o, '$.title') AS title_type,
         json_type(o, '$.price') AS price_type,
         json_exists(o, '$.category') AS has_category,
         json_extract_string(o, '$.price') AS price_text
  FROM objects),
priced AS (
  SELECT *,
         CASE WHEN price_type IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                OR (price_type = 'VARCHAR' AND regexp_matches(price_text, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$'))
              THEN TRY_CAST(trim(price_text) AS DECIMAL(10,2)) END AS price
  FROM typed),
verdict AS (
  SELECT r.file_name,
         bool_and(p.otype = 'OBJECT' AND p.id_type IS NOT NULL AND p.id_type <> 'NULL'
                  AND p.title_type IS NOT NULL AND p.price IS NOT NULL) AS ok
  FROM responses r LEFT JOIN priced p ON p.file_name = r.file_name
  WHERE r.n IS NOT NULL
  GROUP BY r.file_name),
feed_rows AS (
  SELECT p.file_name, CAST(p.item_pos AS INTEGER) AS item_pos,
         CASE WHEN p.id_type = 'VARCHAR' THEN json_extract_string(p.o, '$.id')
              ELSE CAST(CAST(json_extract_string(p.o, '$.id') AS HUGEINT) AS VARCHAR) END AS product_id,
         json_extract_string(p.o, '$.title') AS name,
         CASE WHEN NOT p.has_category THEN 'Misc' ELSE json_extract_string(p.o, '$.category') END AS category,
         p.price, p.fetched_at
  FROM priced p JOIN verdict v ON v.file_name = p.file_name
  WHERE v.ok),
staged_products AS (
  SELECT product_id, name, category, price, source_file AS source, loaded_at FROM product_rows
  UNION ALL
  SELECT product_id, name, category, price, file_name AS source, fetched_at AS loaded_at FROM feed_rows),
dim_products AS (
  SELECT product_id, name AS product_name, category, price FROM (
    SELECT *, row_number() OVER (
        PARTITION BY product_id
        ORDER BY price DESC NULLS FIRST, name ASC NULLS LAST, category ASC NULLS LAST,
                 source ASC NULLS LAST, loaded_at ASC NULLS LAST) AS rn
    FROM staged_products WHERE product_id IS NOT NULL)
  WHERE rn = 1),
price_book AS (
  SELECT product_id, price FROM (
    SELECT *, row_number() OVER (
        PARTITION BY product_id ORDER BY loaded_at DESC, source DESC, price DESC NULLS LAST) AS rn
    FROM staged_products WHERE product_id IS NOT NULL)
  WHERE rn = 1),
dim_customers AS (""" + WINNING_CUSTOMER_VERSION_SQL + """),
dim_orders AS (""" + WINNING_ORDER_VERSION_SQL + """),
facts AS (
  SELECT l.order_item_id, l.order_id, d.customer_id, l.product_id,
         CAST(d.order_date AS DATE) AS date_id, l.quantity, l.price AS unit_price,
         CAST(l.quantity * l.price AS DECIMAL(12,2)) AS total_amount
  FROM order_lines l JOIN dim_orders d ON l.order_id = d.order_id
  WHERE (l.product_id IS NULL OR l.product_id IN (SELECT product_id FROM dim_products))
    AND (d.customer_id IS NULL OR d.customer_id IN (SELECT customer_id FROM dim_customers))
    AND (l.quantity * l.price IS NULL OR abs(l.quantity * l.price) < 10000000000)),
daily_revenue AS (
  SELECT date_id, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS revenue
  FROM facts WHERE date_id IS NOT NULL GROUP BY date_id),
sold_per_day AS (
  SELECT date_id, product_id, sum(quantity * unit_price) AS amount, count(*) AS sold_lines
  FROM facts WHERE date_id IS NOT NULL AND product_id IS NOT NULL
  GROUP BY date_id, product_id),
daily_product_revenue AS (
  SELECT date_id AS date, product_name AS title, CAST(sum(amount) AS DECIMAL(31,2)) AS revenue,
         CAST(sum(sold_lines) AS BIGINT) AS line_count
  FROM sold_per_day JOIN dim_products USING (product_id)
  GROUP BY date_id, product_name)
"""

ACCEPTED_FEED_OBJECTS_SQL = STAR_CTES + "SELECT * FROM feed_rows"

HIGHEST_PRICED_PRODUCT_VERSION_SQL = STAR_CTES + "SELECT * FROM dim_products"

SALES_FACTS_SQL = STAR_CTES + "SELECT * FROM facts"

DAILY_REVENUE_PER_PRODUCT_NAME_SQL = STAR_CTES + "SELECT * FROM daily_product_revenue"

NEWEST_DAILY_PRODUCT_REVENUE_SQL = STAR_CTES + """
SELECT date, title, revenue FROM daily_product_revenue
ORDER BY date DESC, title ASC NULLS LAST
LIMIT 20
"""

LAST_LOADED_PRICE_SQL = STAR_CTES + "SELECT * FROM price_book"

CUSTOMER_LIFETIME_VALUE_SQL = STAR_CTES + """
SELECT customer_id,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS revenue,
       count(DISTINCT order_id) AS orders,
       count(*) AS lines,
       CAST(coalesce(sum(total_amount), 0) AS DOUBLE) / count(DISTINCT order_id) AS avg_order_value
FROM facts
WHERE customer_id IS NOT NULL
GROUP BY customer_id
"""

FACTS_WITH_DIMENSIONS_SQL = STAR_CTES + """
, dim_date AS (""" + ORDER_DATES_SQL + """)
SELECT f.order_item_id, f.order_id, f.customer_id, f.product_id, f.date_id, f.quantity, f.unit_price,
       f.total_amount, c.name, c.email, c.country, c.signup_date, p.product_name, p.category, p.price,
       o.customer_id AS order_customer_id, o.order_date, o.status, o.total_amount AS order_total_amount,
       d.day, d.month, d.year
FROM facts f
LEFT JOIN dim_customers c ON f.customer_id = c.customer_id
LEFT JOIN dim_products p ON f.product_id = p.product_id
LEFT JOIN dim_orders o ON f.order_id = o.order_id
LEFT JOIN dim_date d ON f.date_id = d.date_id
"""
