"""Learned models on made-up sales with a known pattern, odd rows included."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from shopstar.models import demand, risk, segments

START = date(2025, 1, 6)  # a Monday


def test_forecasts_follow_weekdays_and_beat_last_week(spark):
    rng = random.Random(3)
    rates = {"a": 40, "b": 8, "c": 1}
    rows = [(p, START + timedelta(d), n) for d in range(140) for p, rate in rates.items()
            if (n := round(rate * (3 if d % 7 == 5 else 1) * rng.uniform(0.4, 1.6)))]
    sales = spark.createDataFrame(rows, "product_id string, day date, units long").coalesce(2).persist()
    errors = demand.backtest(sales, START + timedelta(111), [28])
    assert errors["28"] < 0.7 * errors["last_week"]
    levels = demand.product_levels(sales, demand.calendar_curve(sales, START + timedelta(139)), START + timedelta(139), [28])
    level = {r.product_id: r.level_28 for r in levels.collect()}
    assert abs(level["a"] / level["b"] - 5) < 1


def test_history_ends_before_stray_corrected_orders(spark):
    rows = [(p, START + timedelta(d)) for d in range(10) for p in range(8)] + [(0, START + timedelta(20))]
    assert demand.last_full_day(spark.createDataFrame(rows, "product_id long, day date")) == START + timedelta(9)


def test_repeated_deliveries_and_odd_lines_are_no_demand(spark):
    lines = spark.createDataFrame([(1, "o", "p", 2, 1.0), (2, "o", "p", 2, 1.0), (3, "o", "p", 3, 1.0), (4, "o", None, 1, 1.0),
                                   (5, "o", "p", -1, 1.0), (6, "o", "p", None, 1.0), (7, "undated", "p", 9, 1.0)],
                                  "order_item_id long, order_id string, product_id string, quantity int, price double")
    orders = spark.createDataFrame([("o", datetime(2025, 1, 6, 9)), ("undated", None)], "order_id string, order_date timestamp")
    assert [tuple(r) for r in demand.daily_units(lines, orders).collect()] == [("p", START, 5)]


def test_risky_baskets_rank_first_and_history_never_looks_ahead(spark):
    rng = random.Random(5)
    orders, lines = [], []
    for i in range(900):
        dear = rng.random() < 0.3
        bad = rng.random() < (0.7 if dear else 0.05)
        orders.append((f"o{i}", f"c{i % 90}", datetime(2025, 1, 1) + timedelta(hours=7 * i), "Returned " if bad else "completed"))
        lines.append((f"o{i}", "p", 1, 900.0 if dear else 20.0))
    orders += [("odd", None, None, None), ("x1", "x", datetime(2025, 1, 1), "CANCELLED"), ("x2", "x", datetime(2025, 1, 11), "R"),
               ("x3", "x", datetime(2025, 2, 5), "pending")]
    features = risk.order_features(
        spark.createDataFrame(orders, "order_id string, customer_id string, order_date timestamp, status string").coalesce(2),
        spark.createDataFrame(lines, "order_id string, product_id string, quantity int, price double").coalesce(2),
        spark.createDataFrame([("x", date(2024, 12, 31))], "customer_id string, signup_date date")).persist()
    x3 = features.where("order_id = 'x3'").first()
    # Only the first order is old enough for its end to be known: (1 + 1) / (1 + 10).
    assert (x3.bad, round(x3.earlier_bad_share, 6), x3.days_since_last, x3.days_since_signup) == (None, round(2 / 11, 6), 25, 36)
    scored = risk.score_orders(features).persist()
    assert scored.where("risk BETWEEN 0 AND 1").count() == len(orders)
    assert risk.ranking_quality(scored) > 0.75


def test_segments_separate_groups_and_repeat(spark):
    rng = random.Random(9)
    rows = [(f"c{i}", rng.randint(1, 9) + 300 * (i % 2), 40 - 38 * (i % 2), 9000.0 - 8900 * (i % 2), 3.0, 9 - 8 * (i % 2), 0.2 + 0.8 * (i % 2)) for i in range(60)]
    behaviour = spark.createDataFrame(rows, ["customer_id", *segments.MEASURES])
    found, separation = segments.cluster_customers(behaviour, (2, 3))
    assert separation[2] > 0.9 and separation[2] > separation[3]
    assert {(r.segment, int(r.customer_id[1:]) % 2) for r in found.collect()} == {(1, 0), (2, 1)}
    again, _ = segments.cluster_customers(behaviour.orderBy(F.desc("customer_id")), (2,))
    assert found.select("customer_id", "segment").exceptAll(again.select("customer_id", "segment")).isEmpty()
