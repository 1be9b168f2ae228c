"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import store


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node it can reach.

    Returns (node, component).  Each round gives a node the smallest label
    among its neighbours, then replaces a label by that label's own label,
    which halves the distance left; rounds end when no label changes.  A node
    with very many edges is only a hot key of a join whose other side has one
    row a node, which adaptive execution splits, and of a minimum that is
    partly taken before the shuffle.
    """
    both = store(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = store(both.groupBy(F.col("a").alias("node"))
                   .agg(F.least(F.min("b"), F.col("node")).alias("component")), "labels")
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy("a")
                .agg(F.min("component").alias("near")))
        lower = (labels.join(near, labels.node == near.a)
                 .select("node", F.least("component", "near").alias("component"),
                         F.col("component").alias("was")))
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("beyond"))
        new = store(lower.join(jump, lower.component == jump.via)
                    .select("node", F.least("component", "beyond").alias("component"), "was"),
                    "labels")
        labels = new.select("node", "component")
        if new.where("component <> was").isEmpty():
            return labels
