"""Revenue and order reports over the sales fact and the order dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shopstar.functions import month_start, text_key
from shopstar.operators import reports
from shopstar.plans.warehouse import STAR_CTES, Warehouse
from shopstar.schema import TOTAL


def revenue_report(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Daily revenue per product name, the twenty rows with the latest dates."""
    w = Warehouse.of(spark, data_dir)
    return reports.revenue_report(w.facts_with_product("product_name"), w.dim_date, n)


def revenue_by_day_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue and fact count per product name, every group."""
    w = Warehouse.of(spark, data_dir)
    return reports.revenue_by_day_product(w.facts_with_product("product_name"), w.dim_date)


def _facts_with_category(w: Warehouse) -> DataFrame:
    return w.facts_with_product("category").withColumn("category", text_key(F.col("category")))


def revenue_by_month_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue, units and orders per product category (trimmed, lower case)."""
    w = Warehouse.of(spark, data_dir)
    facts = _facts_with_category(w).where(F.col("date_id").isNotNull())
    return facts.groupBy(month_start(F.col("date_id")).alias("month"), "category").agg(
        F.sum("total_amount").alias("revenue"), F.sum("quantity").cast("long").alias("units"),
        F.countDistinct("order_id").alias("orders"))


def revenue_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue, orders and buying customers per customer country."""
    w = Warehouse.of(spark, data_dir)
    customers = w.dim_customers.select("customer_id", text_key(F.col("country")).alias("country"))
    facts = w.fact_sales.where(F.col("date_id").isNotNull()).join(customers, "customer_id", "left")
    return facts.groupBy(month_start(F.col("date_id")).alias("month"), "country").agg(
        F.sum("total_amount").alias("revenue"), F.countDistinct("order_id").alias("orders"),
        F.countDistinct("customer_id").alias("customers"))


def daily_revenue_by_country_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and units per day, customer country and product category: the cube behind both reports.

    Lines are summed per day, customer and product category first, so customers
    are looked up once a day and not once a line.
    """
    w = Warehouse.of(spark, data_dir)
    sold = _facts_with_category(w).where(F.col("date_id").isNotNull()).groupBy("date_id", "customer_id", "category").agg(
        F.sum("total_amount").alias("revenue"), F.sum("quantity").alias("units"))
    customers = w.dim_customers.select("customer_id", text_key(F.col("country")).alias("country"))
    return sold.join(customers, "customer_id", "left").groupBy(F.col("date_id").alias("date"), "country", "category").agg(
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"), F.sum("units").alias("units"))


def top_products_by_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue products of each category over all time.

    Lines are grouped by a struct, which makes Spark sum them before a shuffle
    of its own instead of in the task that joined the product. The rank filter plans as a window group limit before the category
    shuffle, so each task sends at most ``k`` products per category.
    """
    w = Warehouse.of(spark, data_dir)
    product = F.struct("product_id", "product_name", text_key(F.col("category")).alias("category"))
    per_product = (w.facts_with_product("product_name", "category").where(F.col("product_id").isNotNull())
                   .groupBy(product.alias("product")).agg(F.sum("total_amount").alias("revenue"),
                                                          F.sum("quantity").cast("long").alias("units"))
                   .select("product.*", "revenue", "units"))
    ranked = per_product.withColumn("rank", F.row_number().over(
        Window.partitionBy("category").orderBy(F.col("revenue").desc_nulls_last(), "product_id")))
    return ranked.where(F.col("rank") <= k).select(
        "category", F.col("rank").cast("int"), "product_id", "product_name", "revenue", "units")


def category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's revenue and share of its year's revenue."""
    w = Warehouse.of(spark, data_dir)
    facts = _facts_with_category(w).where(F.col("date_id").isNotNull() & F.col("total_amount").isNotNull())
    per = facts.groupBy(F.year("date_id").alias("year"), "category").agg(
        F.sum("total_amount").alias("revenue"))
    # One row per year and category: a small table, so the year window is cheap.
    year_total = F.sum("revenue").over(Window.partitionBy("year"))
    return per.select(F.col("year").cast("int"), "category", "revenue",
                      (F.col("revenue").cast("double") / year_total.cast("double")).alias("share"))


def daily_revenue(w: Warehouse) -> DataFrame:
    """Exact revenue per date that has facts; 0 where every amount is null."""
    return (w.fact_sales.where(F.col("date_id").isNotNull()).groupBy("date_id")
            .agg(F.coalesce(F.sum("total_amount"), F.lit(0).cast("decimal(22,2)")).alias("revenue")))


def daily_revenue_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per day with running totals overall and within the calendar year.

    The running windows order one row per calendar day, a table bounded by the
    date span rather than by the data volume.
    """
    w = Warehouse.of(spark, data_dir)
    daily = daily_revenue(w)
    upto = Window.orderBy("date_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ytd = Window.partitionBy(F.year("date_id")).orderBy("date_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.select("date_id", "revenue", F.sum("revenue").over(upto).alias("cumulative"),
                        F.sum("revenue").over(ytd).alias("year_to_date"))


def revenue_moving_average_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-day mean of daily revenue for every day of the fact span.

    Days without facts count as zero; the calendar is generated from the first
    and last fact dates, one row per day.
    """
    w = Warehouse.of(spark, data_dir)
    daily = daily_revenue(w)
    span = daily.agg(F.min("date_id").alias("lo"), F.max("date_id").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date_id"))
    filled = calendar.join(daily, "date_id", "left").select(
        "date_id", F.coalesce("revenue", F.lit(0).cast("decimal(22,2)")).alias("revenue"))
    trailing = Window.orderBy("date_id").rowsBetween(-6, Window.currentRow)
    return filled.select("date_id", "revenue", F.avg(F.col("revenue").cast("double")).over(trailing).alias("avg_7d"))


def orders_by_status_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and copied totals per day and status, status without case or outer spaces."""
    w = Warehouse.of(spark, data_dir)
    orders = w.dim_orders.where(F.col("order_date").isNotNull())
    return orders.groupBy(F.col("order_date").cast("date").alias("date_id"),
                          text_key(F.col("status")).alias("status")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("total_amount"))


def order_values(w: Warehouse) -> DataFrame:
    """Per order reaching the fact: its date and the sum of its line amounts."""
    return (w.fact_sales.where(F.col("date_id").isNotNull())
            .groupBy("order_id", "date_id").agg(F.sum("total_amount").alias("value"))
            .where(F.col("value").isNotNull()))


def average_order_value_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average, smallest and largest order value per month."""
    w = Warehouse.of(spark, data_dir)
    return order_values(w).groupBy(month_start(F.col("date_id")).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.avg(F.col("value").cast("double")).alias("avg_value"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"))


def order_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per weekday (1 Monday to 7 Sunday) and hour, with their share."""
    w = Warehouse.of(spark, data_dir)
    orders = w.dim_orders.where(F.col("order_date").isNotNull())
    per = orders.groupBy((F.weekday("order_date") + 1).cast("int").alias("weekday"),
                         F.hour("order_date").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("orders"))
    # At most 168 rows, so one window over all of them is cheap.
    return per.select("weekday", "hour", "orders",
                      (F.col("orders") / F.sum("orders").over(Window.partitionBy())).alias("share"))


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per line count, with mean units; orders without lines count as 0 lines."""
    w = Warehouse.of(spark, data_dir)
    headers = w.staging.order_headers.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    lines = w.staging.order_lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"))
    per_order = headers.join(lines, "order_id", "left").select(
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("units", F.lit(0)).cast("long").alias("units"))
    return per_order.groupBy("lines").agg(F.count(F.lit(1)).alias("orders"),
                                          F.avg(F.col("units").cast("double")).alias("avg_units"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long headers take to land after the order time, per order month."""
    w = Warehouse.of(spark, data_dir)
    h = w.staging.order_headers.where(F.col("order_date").isNotNull())
    delay = F.expr("timestampdiff(MICROSECOND, order_date, loaded_at)")
    day = 86_400_000_000
    h = h.select(month_start(F.col("order_date")).alias("month"), delay.alias("_d"))
    return h.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_d") <= day, 1)).alias("within_1d"),
        F.count(F.when((F.col("_d") > day) & (F.col("_d") <= 10 * day), 1)).alias("d1_to_10"),
        F.count(F.when(F.col("_d") > 10 * day, 1)).alias("over_10d"),
        F.count(F.when(F.col("_d") < 0, 1)).alias("negative"),
        F.floor(F.max("_d") / F.lit(3_600_000_000)).cast("long").alias("max_delay_hours"))


# Check SQL (DuckDB dialect) over the staged tables registered under their
# names. Both order reports read each order's winning header version.
_WINNING_ORDERS = """
WITH orders AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY order_date DESC NULLS FIRST, customer_id ASC NULLS LAST, order_status ASC NULLS LAST,
                 total_amount ASC NULLS LAST, source_file ASC NULLS LAST, loaded_at ASC NULLS LAST) AS rn
    FROM order_headers WHERE order_id IS NOT NULL)
  WHERE rn = 1 AND order_date IS NOT NULL)
"""

ORDERS_PER_DAY_AND_STATUS_SQL = _WINNING_ORDERS + """
SELECT CAST(order_date AS DATE) AS date_id,
       lower(regexp_replace(order_status, '^\\s+|\\s+$', '', 'g')) AS status,
       count(*) AS orders,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_amount
FROM orders
GROUP BY 1, 2
"""

ORDERS_PER_WEEKDAY_HOUR_SQL = _WINNING_ORDERS + """
SELECT CAST(isodow(order_date) AS INTEGER) AS weekday,
       CAST(hour(order_date) AS INTEGER) AS hour,
       count(*) AS orders,
       count(*) / sum(count(*)) OVER () AS share
FROM orders
GROUP BY 1, 2
"""

HEADER_ARRIVAL_DELAYS_SQL = """
WITH d AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
         epoch_us(loaded_at) - epoch_us(order_date) AS us
  FROM order_headers WHERE order_date IS NOT NULL)
SELECT month,
       count(*) AS rows,
       count(*) FILTER (WHERE us <= 86400000000) AS within_1d,
       count(*) FILTER (WHERE us > 86400000000 AND us <= 864000000000) AS d1_to_10,
       count(*) FILTER (WHERE us > 864000000000) AS over_10d,
       count(*) FILTER (WHERE us < 0) AS negative,
       CAST(floor(max(us) / 3600000000.0) AS BIGINT) AS max_delay_hours
FROM d
GROUP BY month
"""

# Check SQL (DuckDB dialect) for the reports over the sales fact, built on the
# star's common table expressions.
_KEY = "lower(regexp_replace({0}, '^\\s+|\\s+$', '', 'g'))"

MONTHLY_CATEGORY_REVENUE_SQL = STAR_CTES + f"""
SELECT CAST(date_trunc('month', f.date_id) AS DATE) AS month, {_KEY.format('p.category')} AS category,
       CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS revenue, CAST(sum(f.quantity) AS BIGINT) AS units,
       count(DISTINCT f.order_id) AS orders
FROM facts f LEFT JOIN dim_products p ON f.product_id = p.product_id
WHERE f.date_id IS NOT NULL
GROUP BY 1, 2
"""

MONTHLY_COUNTRY_REVENUE_SQL = STAR_CTES + f"""
SELECT CAST(date_trunc('month', f.date_id) AS DATE) AS month, {_KEY.format('c.country')} AS country,
       CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS revenue, count(DISTINCT f.order_id) AS orders,
       count(DISTINCT f.customer_id) AS customers
FROM facts f LEFT JOIN dim_customers c ON f.customer_id = c.customer_id
WHERE f.date_id IS NOT NULL
GROUP BY 1, 2
"""

DAILY_COUNTRY_CATEGORY_REVENUE_SQL = STAR_CTES + f"""
SELECT f.date_id AS date, {_KEY.format('c.country')} AS country, {_KEY.format('p.category')} AS category,
       CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS revenue, CAST(sum(f.quantity) AS BIGINT) AS units
FROM facts f LEFT JOIN dim_customers c ON f.customer_id = c.customer_id LEFT JOIN dim_products p ON f.product_id = p.product_id
WHERE f.date_id IS NOT NULL
GROUP BY 1, 2, 3
"""

TOP_TEN_PRODUCTS_PER_CATEGORY_SQL = STAR_CTES + f"""
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, product_name, revenue, units FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST, product_id) AS rank
  FROM (
    SELECT p.product_id, p.product_name, {_KEY.format('p.category')} AS category,
           CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS revenue, CAST(sum(f.quantity) AS BIGINT) AS units
    FROM facts f JOIN dim_products p ON f.product_id = p.product_id
    GROUP BY 1, 2, 3))
WHERE rank <= 10
"""

YEARLY_CATEGORY_SHARE_SQL = STAR_CTES + f"""
SELECT year, category, revenue, CAST(revenue AS DOUBLE) / sum(CAST(revenue AS DOUBLE)) OVER (PARTITION BY year) AS share
FROM (
  SELECT CAST(year(f.date_id) AS INTEGER) AS year, {_KEY.format('p.category')} AS category,
         CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS revenue
  FROM facts f LEFT JOIN dim_products p ON f.product_id = p.product_id
  WHERE f.date_id IS NOT NULL AND f.total_amount IS NOT NULL
  GROUP BY 1, 2)
"""

MONTHLY_ORDER_VALUE_SQL = STAR_CTES + """
SELECT CAST(date_trunc('month', date_id) AS DATE) AS month, count(*) AS orders,
       avg(CAST(value AS DOUBLE)) AS avg_value,
       CAST(min(value) AS DECIMAL(22,2)) AS min_value, CAST(max(value) AS DECIMAL(22,2)) AS max_value
FROM (SELECT order_id, date_id, sum(total_amount) AS value FROM facts
      WHERE date_id IS NOT NULL GROUP BY 1, 2)
WHERE value IS NOT NULL
GROUP BY 1
"""

LINES_PER_ORDER_SQL = """
WITH orders AS (SELECT DISTINCT order_id FROM order_headers WHERE order_id IS NOT NULL),
per_order AS (
  SELECT o.order_id, count(l.order_id) AS lines, coalesce(sum(l.quantity), 0) AS units
  FROM orders o LEFT JOIN order_lines l ON l.order_id = o.order_id
  GROUP BY o.order_id)
SELECT lines, count(*) AS orders, avg(CAST(units AS DOUBLE)) AS avg_units
FROM per_order GROUP BY lines
"""

DAILY_RUNNING_TOTALS_SQL = STAR_CTES + """
SELECT date_id, revenue,
       CAST(sum(revenue) OVER (ORDER BY date_id) AS DECIMAL(32,2)) AS cumulative,
       CAST(sum(revenue) OVER (PARTITION BY year(date_id) ORDER BY date_id) AS DECIMAL(32,2)) AS year_to_date
FROM daily_revenue
"""

TRAILING_WEEK_AVERAGE_SQL = STAR_CTES + """
, days AS (
  SELECT CAST(unnest(generate_series(CAST(min(date_id) AS TIMESTAMP), CAST(max(date_id) AS TIMESTAMP),
                                     INTERVAL 1 DAY)) AS DATE) AS date_id
  FROM daily_revenue)
SELECT d.date_id, CAST(coalesce(r.revenue, 0) AS DECIMAL(22,2)) AS revenue,
       avg(CAST(coalesce(r.revenue, 0) AS DOUBLE)) OVER (
           ORDER BY d.date_id ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM days d LEFT JOIN daily_revenue r ON d.date_id = r.date_id
"""
