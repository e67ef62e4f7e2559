"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It converges in a
logarithmic number of iterations even on a long chain, and the number of edges never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators.joins import skew_safe_join
from waybill.workspace import materialize


def _min_parent_per_node(edges: DataFrame, of: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(of)).agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge to its parent's minimum parent, if there is one."""
    joined = skew_safe_join(
        edges, _min_parent_per_node(edges, of="parent"), "parent", spread_by="node"
    )
    return joined.select("node", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame, like: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and link its other parents to that one."""
    joined = skew_safe_join(
        edges,
        _min_parent_per_node(edges, of="node"),
        "node",
        spread_by="parent",
        like=like,
    )
    node = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined.select(node.alias("node"), F.col("lowest").alias("parent")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("has_parent", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.sum("has_parent").alias("parents"), F.count("*").alias("edges")
    )
    return (
        degrees.agg(F.count_if((F.col("parents") > 0) & (F.col("edges") > 1))).first()[
            0
        ]
        == 0
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the undirected, two-column ``edges`` to its ``component``.

    A component is identified by its minimum node. That node and isolated nodes get no output row.
    """
    endpoint_cols = edges.columns
    directed_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("parent"),
    )
    forest = materialize(directed_edges.filter(F.col("node") != F.col("parent")))
    while not _has_converged(forest):
        forest = materialize(_small_star(_large_star(forest), like=forest))
    return forest.withColumnRenamed("parent", "component")
