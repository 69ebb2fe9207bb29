"""Exact percentiles and running sums agree with a brute-force computation on small rows."""

import random

import numpy as np

from seatline.operators.ordering import exact_percentiles, running_sum


def test_exact_percentiles_with_ties_nulls_and_one_row_groups(spark):
    rng = random.Random(11)
    rows = [("hot", float(rng.choice([5, 5, 5, 7, 9, 120, 200, 201]))) for _ in range(3000)]
    rows += [("wide", float(rng.randrange(0, 100000))) for _ in range(700)]
    rows += [("single", 42.0), (None, 3.0), (None, 8.0), ("wide", None), ("nulls_only", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: (r["p50"], r["p95"], r["p99"]) for r in exact_percentiles(df, ["k"], "v", [0.5, 0.95, 0.99]).collect()}
    want = {}
    for key in {k for k, _ in rows}:
        xs = [v for k, v in rows if k == key and v is not None]
        if xs:
            want[key] = tuple(float(np.percentile(xs, q)) for q in (50, 95, 99))
    assert set(got) == set(want)
    for key, vals in want.items():
        assert np.allclose(got[key], vals), (key, got[key], vals)


def test_running_sum_matches_a_loop(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "a", "a", "b", None]), i, rng.randrange(-5, 10)) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, o bigint, v bigint")
    got = {r["o"]: r["before"] for r in running_sum(df, ["k"], ["o"], df["v"], "before").collect()}
    totals, want = {}, {}
    for k, o, v in sorted(rows, key=lambda r: r[1]):
        want[o] = totals.get(k, 0)
        totals[k] = totals.get(k, 0) + v
    assert got == want
