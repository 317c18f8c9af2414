"""Connected components by iterative graph contraction, materializing each step to shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.partitioning import HotKeys, find_hot_keys, skew_join
from encore.storage.scratch import materialize


def relabel(
    labels: DataFrame, mapping: DataFrame, heavy: HotKeys | None = None
) -> DataFrame:
    """Replace each `component` that appears as a `node` in `mapping` with that node's component.

    Rows with a hot key in `heavy` are not shuffled. Hot keys are detected if not provided.
    """
    lookup = mapping.select(
        F.col("node").alias("component"), F.col("component").alias("_merged")
    )
    joined = skew_join(labels, lookup, "component", "left", heavy)
    return joined.withColumn("component", F.coalesce("_merged", "component")).select(
        labels.columns
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for every endpoint of the edges (`node`, `other`).

    A component is identified by one of its nodes. Each iteration maps every node to the smallest in
    its neighbourhood and keeps only edges between different groups. When node ids are hashes, the
    graph shrinks by a constant factor per iteration, even for chains. Minima are pre-aggregated,
    and the edges of a high-degree node are never shuffled into a single task.
    """
    edges = materialize(edges.select("node", "other"))
    mappings = []
    while not edges.isEmpty():
        endpoints = edges.select(
            F.explode(F.array("node", "other")).alias("node"),
            F.least("node", "other").alias("low"),
        )
        mapping = materialize(
            endpoints.groupBy("node").agg(F.min("low").alias("component"))
        )
        mappings.append(mapping)
        hot_keys = find_hot_keys(endpoints, "node")
        for _ in ("node", "other"):
            joined = skew_join(edges, mapping, "node", heavy=hot_keys)
            edges = joined.selectExpr("other AS node", "component AS other")
        cross_edges = edges.filter("node != other")
        canonical_edges = cross_edges.selectExpr(
            "least(node, other) AS node", "greatest(node, other) AS other"
        )
        edges = materialize(canonical_edges.distinct())
    if not mappings:
        return edges.toDF("node", "component")
    labels = mappings.pop()
    for previous_mapping in reversed(mappings):
        labels = materialize(relabel(previous_mapping, labels))
    return labels
