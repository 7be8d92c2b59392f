"""Daily demand forecasts per product from aggregated sales.

All products share one calendar curve: growth and weekday pattern of total
sales. A product's level is the average of its own sales divided by that curve,
recent days weighing more. Forecasts multiply the level by the curve again, so
even a product that sells twice a year gets a sensible rate, and nothing larger
than one row per product and day is ever grouped.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shopstar.plans.warehouse import Warehouse
from shopstar.session import stored

HORIZON_DAYS = 28
CURVE_DAYS = 182  # days of total sales that growth and weekdays are read from
HALF_LIVES = (28, 91, 364)  # days after which a sale weighs half; the best one is chosen by a backtest


def daily_units(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Units sold per product and day: ``product_id, day, units``.

    A line delivered twice has the same order, product, quantity and price
    again and counts once. Lines without product, date or a positive quantity
    are no demand.
    """
    dated = orders.where("order_date IS NOT NULL").select("order_id", F.to_date("order_date").alias("day"))
    return lines.where("product_id IS NOT NULL AND quantity > 0").join(dated, "order_id") \
        .select("order_id", "product_id", "quantity", "price", "day").distinct() \
        .groupBy("product_id", "day").agg(F.sum("quantity").alias("units"))


def last_full_day(sales: DataFrame) -> date | None:
    """The last day on which at least a quarter of the average number of products sold.

    Corrected orders may carry dates after the last day that was fully loaded.
    """
    days = sales.groupBy("day").agg(F.count("*").alias("n"))
    return days.join(days.agg((F.avg("n") / 4).alias("least"))).where("n >= least").agg(F.max("day")).first()[0]


def calendar_curve(sales: DataFrame, origin: date, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Relative total sales of each day up to ``horizon`` days after ``origin``: ``day, curve``.

    Growth is a straight line through the logarithms of the daily totals up to
    ``origin``, which a few bulk orders hardly move; a weekday's factor is its
    mean distance from that line. The curve is 1 at the origin, apart from the weekday.
    """
    age = F.datediff(F.lit(origin), "day")
    days = sales.where(age.between(0, CURVE_DAYS - 1)).groupBy("day").agg(F.log(F.sum("units")).alias("log")) \
        .withColumn("t", -age)
    line = days.agg(F.coalesce(F.regr_slope("log", "t"), F.lit(0.0)).alias("slope"), F.avg("log").alias("log_mean"), F.avg("t").alias("t_mean"))
    distance = F.col("log") - F.col("log_mean") - F.col("slope") * (F.col("t") - F.col("t_mean"))
    weekdays = days.join(F.broadcast(line)).groupBy(F.weekday("day").alias("weekday")).agg(F.avg(distance).alias("weekday_log"))
    first = sales.agg(F.min("day").alias("first"))
    # Before the days that the line was drawn through, it goes on level.
    t = F.greatest(-age, F.lit(-CURVE_DAYS))
    calendar = first.select(F.explode(F.sequence("first", F.lit(origin + timedelta(horizon)))).alias("day"))
    return calendar.join(F.broadcast(line)).withColumn("weekday", F.weekday("day")).join(F.broadcast(weekdays), "weekday", "left") \
        .select("day", F.exp(F.col("slope") * t + F.coalesce("weekday_log", F.lit(0.0))).alias("curve"))


def _weight(age: Column, half_life: int) -> Column:
    return F.pow(F.lit(0.5), age / half_life)


def _days_after(origin: date, horizon: int) -> Column:
    return F.sequence(F.lit(origin + timedelta(1)), F.lit(origin + timedelta(horizon)))


def product_levels(sales: DataFrame, curve: DataFrame, origin: date, half_lives: Sequence[int]) -> DataFrame:
    """Units a day at the level of ``origin`` for each product: ``product_id, level_<half life>, spread_<half life>``.

    Days without sales count as zero from the product's first sale on; their
    weights form a geometric series, so they need no rows. ``spread`` is the
    standard deviation of a day's units around the level.
    """
    age = F.datediff(F.lit(origin), "day")
    known = sales.where(age >= 0).join(F.broadcast(curve), "day").withColumn("age", age).withColumn("rate", F.col("units") / F.col("curve"))
    sums = [F.sum(_weight(F.col("age"), h) * F.col("rate") ** power).alias(f"sum{power}_{h}") for h in half_lives for power in (1, 2)]
    totals = known.groupBy("product_id").agg((F.max("age") + 1).alias("days"), *sums)
    columns = []
    for h in half_lives:
        weights = (1 - _weight(F.col("days"), h)) / (1 - 0.5 ** (1 / h))
        level = F.col(f"sum1_{h}") / weights
        columns += [level.alias(f"level_{h}"), F.sqrt(F.greatest(F.lit(0.0), F.col(f"sum2_{h}") / weights - level * level)).alias(f"spread_{h}")]
    return totals.select("product_id", *columns)


def backtest(sales: DataFrame, origin: date, half_lives: Sequence[int] = HALF_LIVES, horizon: int = HORIZON_DAYS) -> dict[str, float]:
    """Mean squared error of a day's forecast over the ``horizon`` days after ``origin``.

    One entry per half-life, by its number as text, and ``last_week`` for
    repeating the last seven days before the forecast. Every product sold by
    then is judged on every day, those without sales included.
    """
    curve = calendar_curve(sales, origin, horizon)
    levels = product_levels(sales, curve, origin, half_lives)
    week = sales.where(F.datediff(F.lit(origin), "day").between(0, 6)) \
        .select("product_id", F.weekday("day").alias("weekday"), F.col("units").alias("week_before"))
    grid = levels.select("*", F.explode(_days_after(origin, horizon)).alias("day")).join(F.broadcast(curve), "day").withColumn("weekday", F.weekday("day")) \
        .join(sales, ["product_id", "day"], "left").join(week, ["product_id", "weekday"], "left")
    units = F.coalesce("units", F.lit(0))
    errors = [F.avg((F.col(f"level_{h}") * F.col("curve") - units) ** 2).alias(str(h)) for h in half_lives]
    return grid.agg(*errors, F.avg((F.coalesce("week_before", F.lit(0)) - units) ** 2).alias("last_week")).first().asDict()


def forecast_demand(sales: DataFrame, horizon: int = HORIZON_DAYS, half_lives: Sequence[int] = HALF_LIVES) -> DataFrame:
    """Expected units per product for each of the ``horizon`` days after the history.

    ``sales`` has ``product_id, day, units``, one row per product and day. The
    half-life with the smallest error over the last ``horizon`` known days is
    used. Returns ``product_id, day, expected_units, spread``; the spread, a
    standard deviation, sizes the safety stock.
    """
    origin = last_full_day(sales)
    if origin is None:
        return sales.select("product_id", "day", F.lit(0.0).alias("expected_units"), F.lit(0.0).alias("spread"))
    errors = backtest(sales, origin - timedelta(horizon), half_lives, horizon)
    best = min(half_lives, key=lambda h: (errors[str(h)] is None, errors[str(h)]))
    curve = calendar_curve(sales, origin, horizon)
    levels = product_levels(sales, curve, origin, [best])
    return levels.withColumn("day", F.explode(_days_after(origin, horizon))).join(F.broadcast(curve), "day") \
        .select("product_id", "day", (F.col(f"level_{best}") * F.col("curve")).alias("expected_units"),
                (F.col(f"spread_{best}") * F.col("curve")).alias("spread"))


def daily_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units each product will sell on each of the next 28 days, for replenishment."""
    w = Warehouse.of(spark, data_dir)
    return forecast_demand(stored(daily_units(w.staging.order_lines, w.dim_orders), "daily-units"))
