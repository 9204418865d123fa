"""Linking tracking numbers into multi-package shipments.

A carrier bills each package of a multi-package shipment under its own
tracking number and names the shipment's lead package beside it. Following
these links transitively gives connected components; each component is one
shipment.

Components are found with iterative minimum-label propagation plus pointer
jumping (a node adopts the label of its label), expressed as joins and
grouped minimums. Each round is a fixed number of shuffles over the edge
list; the number of rounds grows with the logarithm of the longest chain in
practice. Labels are checkpointed every round so the plan does not grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightledger.session import ensure_checkpoint_dir


def link_edges(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """Undirected edges (both directions, distinct) from rows linking two values."""
    linked = pairs.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    forward = linked.select(F.col(a).alias("src"), F.col(b).alias("dst"))
    backward = linked.select(F.col(b).alias("src"), F.col(a).alias("dst"))
    return forward.unionByName(backward).distinct()


def nodes_of(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """Every non-NULL value of either column, once."""
    return (pairs.select(F.col(a).alias("node")).unionByName(pairs.select(F.col(b).alias("node")))
            .where(F.col("node").isNotNull()).distinct())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, label`` where label is the smallest node of the node's component.

    Text is compared in binary order. Runs until the labels settle, which they
    must: a label only ever gets smaller.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    edges = edges.checkpoint()
    while True:
        # Each node takes the smallest label among itself and its neighbours.
        offered = (edges.join(labels.withColumnRenamed("node", "src"), "src")
                   .select(F.col("dst").alias("node"), "label"))
        propagated = (labels.unionByName(offered)
                      .groupBy("node").agg(F.min("label").alias("label")))
        # Pointer jumping: a node's label is a node of the same component,
        # so the label's own label is a valid, often smaller, label.
        jumped = (propagated.alias("p")
                  .join(propagated.alias("q"), F.col("p.label") == F.col("q.node"), "left")
                  .select(F.col("p.node").alias("node"),
                          F.least(F.col("p.label"), F.coalesce(F.col("q.label"), F.col("p.label")))
                          .alias("label")))
        new_labels = jumped.checkpoint()
        changed = (new_labels.alias("n").join(labels.alias("o"), "node")
                   .where(F.col("n.label") != F.col("o.label")).limit(1).count())
        labels = new_labels
        if changed == 0:
            return labels


def linked_shipment_groups(lines: DataFrame, tracking: str = "tracking_number",
                           lead: str = "lead_shipment_number") -> DataFrame:
    """One row per tracking or lead number: its group id (smallest member) and
    the group's size."""
    pairs = lines.select(tracking, lead)
    labels = connected_components(nodes_of(pairs, tracking, lead), link_edges(pairs, tracking, lead))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes, "label")
            .select(F.col("node").alias("tracking_number"), F.col("label").alias("group_id"),
                    F.col("group_size").cast("bigint")))
