"""Hard negatives against scoring all rows with whole numbers in plain Python."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopstar.llm import negatives


@pytest.mark.parametrize("width,size", [(1, 9), (64, 300), (3000, 40), (5, 40_000_000)])
def test_scores_from_remainders_are_exact(width, size):
    rng = np.random.default_rng(width)
    one, two = (rng.integers(-size, size + 1, (n, width)) for n in (7, 11))
    one[0], two[0] = size, -size
    bound = int(max((m.astype(object) ** 2).sum(1).max() for m in (one, two)))
    primes = negatives.small_primes(width, bound)
    assert (primes[0] // 2) ** 2 * min(width, negatives.CHUNK) < 2 ** 24
    assert (negatives.exact_scores(one, two, primes, bound) == one @ two.T).all()


def by_definition(rows, positives, hard):
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v, *_ in rows
             if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, label, vector in whole:
        if anchor % 5:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in whole)
        for p, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:positives]:
            window = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p]
            found += [(anchor, positive, rank + 1, i, -p, -s) for rank, (s, i, _) in enumerate(window[:hard])]
    return sorted(found)


def test_negatives_match_scoring_all_rows(spark, monkeypatch):
    # Vectors made up for the test: clusters, copies, and rows that must take no part.
    rng = random.Random(2)
    centres = [[rng.gauss(0, 0.5) for _ in range(6)] for _ in range(4)]
    rows = [(i, rng.randrange(4), [x + rng.gauss(0, 0.3) for x in centres[rng.randrange(4)]]) for i in range(230)]
    rows += [(i, i % 3, rows[7][2]) for i in range(230, 262)] + [rows[20], (25, 2, rows[11][2])]
    rows += [(300, 1, None), (305, None, rows[0][2]), (310, 1, [0.1, None]), (315, 2, [math.nan, 1.0]), (320, 0, [math.inf]),
             (None, 1, rows[0][2]), (325, 1, []), (330, 3, [0.9, -0.4]), (335, 9, rows[1][2])]
    table = spark.createDataFrame([(*r, "clash", 0) for r in rows], "vec_id long, label int, embedding array<double>, ids string, rank int")
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 40)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 30)
    for positives, hard in ((5, 3), (2, 1)):
        got = negatives.mine_negatives(table.repartition(3), F.col("vec_id") % 5 == 0, positives, hard)
        assert sorted(map(tuple, got.collect())) == by_definition(rows, positives, hard)
    assert negatives.mine_negatives(table.limit(0), F.col("vec_id") % 5 == 0).collect() == []
