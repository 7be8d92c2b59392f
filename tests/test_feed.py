"""Feed response validation and normalisation against a plain-Python reading.

The response bodies below are made up for the test; several are deliberately
malformed.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json
import re

from shopstar.sources.feed import feed_file_validation, normalize_feed_products, product_feed_ingest, product_feed_scan

BODIES = {
    "ok.json": '[{"id": 7, "title": "Lamp", "category": "Home", "price": 12.345},'
               ' {"id": "A-1", "title": null, "price": "3.5"}]',
    "empty.json": "[]",
    "nulls.json": '[{"id": 1, "title": "T", "category": null, "price": 2.005}]',
    "truncated.json": '[{"id": 1, "title": "T", "price": 2',
    "object.json": '{"id": 1, "title": "T", "price": 2}',
    "scalars.json": "[1, 2]",
    "no_id.json": '[{"title": "T", "price": 1}]',
    "null_id.json": '[{"id": null, "title": "T", "price": 1}]',
    "no_title.json": '[{"id": 1, "price": 1}]',
    "no_price.json": '[{"id": 1, "title": "T"}]',
    "null_price.json": '[{"id": 1, "title": "T", "price": null}]',
    "bad_price.json": '[{"id": 1, "title": "T", "price": "cheap"}, {"id": 2, "title": "U", "price": 1}]',
    "mixed.json": '[{"id": 3, "title": "ok", "price": 1}, {"title": "x", "price": 1}]',
}

NUMBER = re.compile(r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$")


def _price(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        text = repr(v)
    elif isinstance(v, str) and NUMBER.match(v):
        text = v.strip()
    else:
        return None
    return decimal.Decimal(text).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)


def _reason(body: str):
    try:
        items = json.loads(body)
    except ValueError:
        return "not_json", None
    if not isinstance(items, list) or not all(isinstance(o, dict) for o in items):
        return "not_array", None
    checks = [("missing_id", lambda o: "id" not in o), ("null_id", lambda o: o["id"] is None),
              ("missing_title", lambda o: "title" not in o), ("missing_price", lambda o: "price" not in o),
              ("null_price", lambda o: o["price"] is None), ("bad_price", lambda o: _price(o["price"]) is None)]
    for name, broken in checks:
        if any(broken(o) for o in items):
            return name, len(items)
    return None, len(items)


def _normalized(body: str):
    items = json.loads(body)
    for pos, o in enumerate(items):
        pid = o.get("id")
        yield (pos, None if pid is None else str(pid), o.get("title"),
               o.get("category") if "category" in o else "Misc", _price(o.get("price")))


def _feed(spark):
    at = dt.datetime(2024, 5, 1, 12, 0)
    return spark.createDataFrame([(name, body, at) for name, body in BODIES.items()],
                                 "file_name string, body string, fetched_at timestamp_ntz")


def test_validation_gives_first_broken_rule(spark):
    got = {r.file_name: (r.status, r.reason, r.item_count) for r in feed_file_validation(_feed(spark)).collect()}
    want = {}
    for name, body in BODIES.items():
        reason, n = _reason(body)
        want[name] = ("accepted" if reason is None else "rejected", reason, n)
    assert got == want


def test_normalize_covers_every_object_of_array_bodies(spark):
    got = sorted((r.file_name, r.item_pos, r.product_id, r.name, r.category, r.price)
                 for r in normalize_feed_products(_feed(spark)).collect())
    want = sorted((name, *row) for name, body in BODIES.items()
                  if _reason(body)[0] not in ("not_json", "not_array") for row in _normalized(body))
    assert got == want


def test_ingest_stages_only_accepted_responses(spark):
    rows, rejected = product_feed_ingest(_feed(spark))
    accepted = {n for n, b in BODIES.items() if _reason(b)[0] is None}
    got = sorted((r.file_name, r.item_pos, r.product_id, r.price) for r in rows.collect())
    want = sorted((n, pos, pid, price) for n in accepted for pos, pid, _, _, price in _normalized(BODIES[n]))
    assert got == want
    assert {r.file_name for r in rejected.collect()} == set(BODIES) - accepted


def test_scan_keeps_values_as_written(spark):
    # Responses made up for the test, with number texts and quotes that are easy to get wrong.
    bodies = {"a": r'[{"id": 007e1, "title": "x"}]', "b": "[]", "c": "{}",
              "d": r'[{"id": 7, "title": "say \"n\": 5, ok", "price": 12.50, "category": null}, {"id": "08", "price": "1.0", "title": ": 3, ", "rate": 1}]'}
    rows = spark.createDataFrame([(n, b, None) for n, b in bodies.items()], "file_name string, body string, fetched_at timestamp_ntz")
    assert sorted(map(tuple, product_feed_scan(rows).collect()), key=str) == sorted([
        ("a", None, False, None, None, None, None, None), ("c", None, False, None, None, None, None, None),
        ("d", 0, True, "7", 'say "n": 5, ok', None, True, "12.50"), ("d", 1, True, "08", ": 3, ", None, False, "1.0")], key=str)
