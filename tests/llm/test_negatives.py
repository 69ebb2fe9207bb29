"""Hard negatives against a loop over all pairs."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from seatline.llm.negatives import hard_negatives, packed_scores

FIELDS = "vec_id bigint, embedding array<float>, label int, score bigint, slot string"


def slow_negatives(rows, every, positives, negatives, low, high):
    usable = {}
    for i, vector, label in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(256 * x) for x in vector])
            usable[i] = min(usable.get(i, row), row)
    out = []
    for a in (i for i in usable if i % every == 0):
        label, vector = usable[a]
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (other, v) in usable.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            hard = [s for s in scored if s[2] != label and low * -p <= 100 * -s[0] <= high * -p][:negatives]
            out += [(a, positive, n, i, -p, -s) for n, (s, i, _) in enumerate(hard, 1)]
    return Counter(out)


def test_matches_all_pairs(spark):
    rng = np.random.default_rng(2)
    vectors = np.round(rng.normal(size=(700, 6)) * rng.choice([0.1, 1, 5], (700, 1)), 1).astype(np.float32)
    rows = [(i, [float(x) for x in v], int(rng.integers(3))) for i, v in enumerate(vectors)]
    rows += [(700 + i, rows[i][1], rows[i][2]) for i in range(40)]  # ties
    rows += [(None, [1.0], 1), (800, None, 1), (810, [1.0, None], 1), (820, [math.nan], 1), (830, [math.inf, 1.0], 1), (840, [1.0] * 6, None)]
    rows += [(850, [], 1), (860, [2.0, 1.0], 2), (10, [9.0] * 6, 2), (10, [9.0] * 6, 2)]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], FIELDS).repartition(5)
    for args in ((5, 10, (30, 90)), (2, 3, (50, 100))):
        got = Counter(tuple(r) for r in hard_negatives(df, F.col("vec_id") % 10 == 0, *args).collect())
        assert got == slow_negatives(rows, 10, *args[:2], *args[2])
        assert got
    assert hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_scores_are_exact_at_any_size():
    rng = np.random.default_rng(3)
    for high in (1, 2, 150, 10**5, 10**7, 2**26):
        for low in (-high, 0, high - 1):
            a, x = rng.integers(low, high, (5, 64)), rng.integers(low, high, (37, 64))
            want = a.astype(object) @ x.T.astype(object)
            assert (packed_scores(a, x) == want).all()
