"""Operators on small rows built here, odd rows included, against plain Python."""

from __future__ import annotations

import decimal
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopstar.functions import assignment_cast, text_key
from shopstar.operators.dedupe import ascending_nulls_last, latest_per_key
from shopstar.operators.graph import connected_components, pagerank
from shopstar.operators.merge import MergeError, insert_if_absent, upsert
from shopstar.operators.star import fact_candidates
from shopstar.schema import PRICE

D = decimal.Decimal


def test_upsert_inserts_replaces_and_keeps(spark):
    target = spark.createDataFrame([("1", "a", 10), ("2", "b", 20), ("3", "c", None)], "k string, v string, n int")
    source = spark.createDataFrame([("2", None, 99), ("4", "d", 40)], "k string, v string, n int")
    got = sorted(tuple(r) for r in upsert(target, source, ["k"]).collect())
    # Matched key 2 takes the whole source row, its null included.
    assert got == [("1", "a", 10), ("2", None, 99), ("3", "c", None), ("4", "d", 40)]


def test_upsert_refuses_repeated_or_null_source_keys(spark):
    target = spark.createDataFrame([("1", 1)], "k string, n int")
    for rows in ([("2", 1), ("2", 2)], [(None, 1)]):
        with pytest.raises(MergeError):
            upsert(target, spark.createDataFrame(rows, "k string, n int"), ["k"])


def test_insert_if_absent_leaves_existing_rows(spark):
    target = spark.createDataFrame([("2024-01-01", 1)], "d string, n int")
    source = spark.createDataFrame([("2024-01-01", 7), ("2024-01-02", 2), ("2024-01-02", 2), (None, 3)],
                                   "d string, n int")
    got = sorted(tuple(r) for r in insert_if_absent(target, source, ["d"]).collect())
    assert got == [("2024-01-01", 1), ("2024-01-02", 2)]


def test_latest_per_key_takes_first_in_order(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 3, "y"), ("a", None, "z"), ("b", 2, None), (None, 5, "n")],
                               "k string, v int, s string")
    order = [F.col("v").desc_nulls_first(), *ascending_nulls_last(["s"])]
    got = {r.k: (r.v, r.s) for r in latest_per_key(df, ["k"], order).collect()}
    # Null keys are set aside, not kept as a group.
    assert got == {"a": (None, "z"), "b": (2, None)}


def test_assignment_cast_rounds_half_away_from_zero(spark):
    rows = [("1.005",), ("-1.005",), ("2.5",), (" 7 ",), ("abc",), ("1e3",), ("",), (None,),
            ("99999999.995",), ("12345678.994",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r.v for r in df.select(assignment_cast(F.col("t"), PRICE).alias("v")).collect()]
    assert got == [D("1.01"), D("-1.01"), D("2.50"), D("7.00"), None, None, None, None, None, D("12345678.99")]


def test_text_key_folds_case_and_outer_space(spark):
    df = spark.createDataFrame([("  Completed\t",), ("COMPLETED",), (None,)], "s string")
    assert [r.k for r in df.select(text_key(F.col("s")).alias("k")).collect()] == ["completed", "completed", None]


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)]
    parent = list(range(60))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(a)] = find(b)
    groups: dict[int, list[int]] = {}
    for n in range(60):
        groups.setdefault(find(n), []).append(n)
    want = {n: min(g) for g in groups.values() for n in g}
    nodes = spark.createDataFrame([(n,) for n in range(60)], "id int")
    e = spark.createDataFrame(edges, "src int, dst int")
    got = {r.id: r.component for r in connected_components(nodes, e).collect()}
    assert got == want


def test_a_chain_of_many_nodes_is_one_component(spark):
    nodes = spark.range(300)
    edges = nodes.where("id > 0").selectExpr("id AS src", "id - 1 AS dst")
    assert {row.component for row in connected_components(nodes, edges).collect()} == {0}


def test_pagerank_matches_power_iteration(spark):
    edges = [(0, 1, 3.0), (1, 2, 1.0), (2, 0, 2.0), (2, 3, 5.0), (4, 5, 1.0)]
    n = 6
    w = np.zeros((n, n))
    for a, b, x in edges:
        w[a, b] += x
        w[b, a] += x
    p = w / w.sum(axis=1, keepdims=True)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = 0.15 / n + 0.85 * p.T @ r
    got = {row.id: row.score for row in pagerank(spark.createDataFrame(edges, "src int, dst int, weight double")).collect()}
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for i in range(n):
        assert got[i] == pytest.approx(r[i], abs=1e-9)


def test_pagerank_collects_no_table_on_the_driver(spark):
    session = spark.newSession()
    # Any broadcast table is too large for this session.
    session.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    edges = session.createDataFrame([(0, 1, 3.0), (1, 2, 1.0)], "src int, dst int, weight double")
    assert pagerank(edges, tol=0.1).count() == 3


def test_facts_of_one_product_are_joined_without_sorting_them(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    lines = session.createDataFrame([(i, f"o{i % 3}", "p1" if i < 50 else "p2" if i < 52 else None, 2, D("3.00")) for i in range(54)],
                                    "order_item_id long, order_id string, product_id string, quantity int, price decimal(10,2)")
    orders = session.sql("SELECT * FROM VALUES ('o0', 'c1', TIMESTAMP_NTZ'2024-05-06 07:08:09'), ('o1', 'c2', NULL) "
                         "AS t(order_id, customer_id, order_date)")
    products, customers = session.createDataFrame([("p1",)], "product_id string"), session.createDataFrame([("c1",)], "customer_id string")
    facts = fact_candidates(lines, orders, products, customers)
    assert {r.order_item_id: r.reason for r in facts.collect()} == {
        i: "unknown_product" if i in (50, 51) else "unknown_customer" if i % 3 else None for i in range(54) if i % 3 < 2}
    plan = facts._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
