"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tabgauge.llm.scratch import checkpoint_table
from tabgauge.scale.joins import is_broadcastable, join_lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Find connected components from undirected edges ``(a, b)`` between 64-bit integer nodes.

    Each step merges every node into its minimum-priority neighbour. Priorities are rehashed at
    every step, so even a long chain shrinks by a constant fraction per step. Adjacency lists and
    component members are never collected, so either may be as large as the graph.

    Returns:
        A DataFrame of ``node`` and ``component``, the id of a representative node. Nodes that
        have only self-loops are excluded.
    """
    contractions = []
    edges = checkpoint_table(_normalize_edges(edges))
    while not edges.isEmpty():
        mapping = checkpoint_table(
            _min_priority_neighbours(edges, step=len(contractions))
        )
        can_broadcast = is_broadcastable(mapping)
        for endpoint in ("a", "b"):
            edges = join_lookup(
                edges,
                mapping.toDF(endpoint, "component"),
                [endpoint],
                small=can_broadcast,
            )
            edges = edges.drop(endpoint).withColumnRenamed("component", endpoint)
        edges = checkpoint_table(_normalize_edges(edges))
        contractions.append((mapping, can_broadcast))

    labels, can_broadcast = (
        contractions.pop() if contractions else (edges.toDF("node", "component"), True)
    )
    for mapping, can_broadcast_mapping in reversed(contractions):
        final_labels = labels.toDF("component", "final")
        joined = join_lookup(
            mapping, final_labels, ["component"], "left", can_broadcast
        )
        labels = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
        labels = checkpoint_table(labels)
        can_broadcast = can_broadcast_mapping
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter("a < b").distinct()


def _min_priority_neighbours(edges: DataFrame, step: int) -> DataFrame:
    def priority(node: str) -> Column:
        return xxhash64(lit(step), node)

    min_endpoint = when(priority("a") < priority("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer", priority("offer")).alias("component")
    )
