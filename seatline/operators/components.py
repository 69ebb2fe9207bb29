"""Connected components of a small edge list by min-label propagation.

Each round a node takes the smallest label among itself and its neighbours, then
the label of its label (shortcutting, so a long chain converges in a number of
rounds that grows with the log of its length rather than the length); the
labels are checkpointed every round so lineage stays short, and the loop stops
when a round changes nothing (at most one row per round reaches the driver).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def min_label_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, label) for every node of ``edges``; label is the smallest node id of its component."""
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    e = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint(eager=True)
    labels = e.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("label"))
    while True:
        msgs = e.join(labels, e["b"] == labels["node"]).select(F.col("a").alias("node"), F.col("label"))
        known = labels.select("node", "label", F.col("label").alias("_old")).unionByName(msgs, allowMissingColumns=True)
        hop = known.groupBy("node").agg(F.min("label").alias("label"), F.max("_old").alias("_old"))
        via = hop.select(F.col("node").alias("_via"), F.col("label").alias("_jump"))
        new = (
            hop.join(via, hop["label"] == via["_via"], "left")
            .select("node", F.least(F.col("label"), F.coalesce(F.col("_jump"), F.col("label"))).alias("label"), "_old")
            .checkpoint(eager=True)
        )
        labels = new.drop("_old")
        if new.filter(F.col("label") != F.col("_old")).isEmpty():
            return labels
