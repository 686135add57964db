"""Connected components of an undirected graph held as an edge DataFrame.

Min-label propagation with shortcutting: every node starts with the least of
itself and its neighbours as label; each round a node takes the least label
among itself and its neighbours, then jumps to the label of its label.  Labels
only decrease, so at the fixpoint every component carries its least node.
Shortcutting halves label chains each round, so long chains converge in a
logarithmic number of rounds.  Each round's labels are checkpointed to cut the lineage,
and the loop stops when a round changes no label.  Each stored label keeps the
one before it, so the check reads stored rows only, and no further than the first
change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.session import work_root


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """``edges(src, dst)`` (and optional isolated ``nodes(node)``) to ``(node, component)``."""
    work_root(edges.sparkSession)  # makes sure a checkpoint folder is set
    e = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct().checkpoint()
    first = both.select(F.col("src").alias("node"), F.least("src", "dst").alias("component"))
    if nodes is not None:
        first = first.unionByName(nodes.select("node", F.col("node").alias("component")))
    labels = first.groupBy("node").agg(F.min("component").alias("component")).checkpoint()
    while True:
        offered = both.join(labels, both["src"] == labels["node"]).select(both["dst"].alias("node"), labels["component"])
        best = labels.withColumn("before", F.col("component")).unionByName(offered, allowMissingColumns=True).groupBy(
            "node"
        ).agg(F.min("component").alias("component"), F.min("before").alias("before"))
        hop = best.select(F.col("node").alias("via"), F.col("component").alias("next"))
        jumped = best.join(hop, best["component"] == hop["via"], "left").select(
            "node", F.least("component", "next").alias("component"), "before"
        )
        stored = jumped.checkpoint()
        labels = stored.select("node", "component")
        if stored.where(F.col("component") < F.col("before")).isEmpty():
            return labels
