"""Min-label components agree with a union-find over the same edges."""

import random

from seatline.operators.components import min_label_components


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in parent}


def test_chain_star_and_random_edges(spark):
    rng = random.Random(7)
    chain = [(i + 1, i) for i in range(100, 164)]          # a long path, worst case for plain propagation
    shuffled_chain = [(b, a) if rng.random() < 0.5 else (a, b) for a, b in chain]
    star = [(500, 500 + k) for k in range(1, 20)]          # one hub
    loops = [(900, 900), (901, 902), (902, 901)]            # self edge and a repeated pair
    noise = [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(150)]
    edges = shuffled_chain + star + loops + noise
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r["node"]: r["label"] for r in min_label_components(df).collect()}
    assert got == _union_find(edges)
