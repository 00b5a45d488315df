"""Order families: connected components of orders linked by shared parents or rollup keys.

Links are modelled through hub nodes (one per parent order id and one per
child-order rollup key) instead of order pairs, so a parent with many orders
adds one edge per order, never one per pair.  Labels start as the order id
and repeatedly take the smallest label reachable through a hub; each round
also jumps every label to its own label's label, which shortens long chains.
Every round's labels are checkpointed to the cluster's checkpoint folder so
the lineage stays short and an executor loss only repeats one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tatlens.streaming.paths import checkpoint_root


def family_edges(order_facts: DataFrame, child_orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct order nodes and (order, hub) edges."""
    nodes = order_facts.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    by_parent = order_facts.where(F.col("parent_order_id").isNotNull()).select(
        "order_id", F.concat(F.lit("P:"), F.col("parent_order_id")).alias("hub"))
    by_rollup = child_orders.where(F.col("link_id").isNotNull()).select(
        F.col("external_id").alias("order_id"), F.concat(F.lit("L:"), F.col("link_id").cast("string")).alias("hub"))
    edges = by_parent.unionByName(by_rollup).join(nodes, "order_id").distinct()
    return nodes, edges


def connected_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node id of each node's component, as (order_id, label).

    Each round carries the previous label along, so the convergence test is
    a filter over the checkpointed round rather than another join.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    edges = edges.checkpoint()
    labels = nodes.select("order_id", F.col("order_id").alias("label")).checkpoint()
    while True:
        hub_min = edges.join(labels, "order_id").groupBy("hub").agg(F.min("label").alias("hl"))
        via_hub = edges.join(hub_min, "hub").groupBy("order_id").agg(F.min("hl").alias("hl"))
        step = labels.join(via_hub, "order_id", "left").select(
            "order_id", F.col("label").alias("old"), F.least("label", F.coalesce("hl", "label")).alias("label"))
        parent = step.select(F.col("order_id").alias("__o"), F.col("label").alias("__pl"))
        jumped = step.join(parent, step["label"] == parent["__o"], "left").select(
            "order_id", "old", F.least("label", F.coalesce("__pl", "label")).alias("label")).checkpoint()
        labels = jumped.select("order_id", "label")
        if jumped.where(F.col("label") != F.col("old")).limit(1).count() == 0:
            return labels


def order_family_groups(order_facts: DataFrame, child_orders: DataFrame) -> DataFrame:
    """Per order: its family id (smallest order id of the family) and family size."""
    nodes, edges = family_edges(order_facts, child_orders)
    labels = connected_labels(nodes, edges)
    sizes = labels.groupBy(F.col("label").alias("group_id")).agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, labels["label"] == sizes["group_id"]).select("order_id", "group_id", "group_size")
