"""Distributed connected components using alternating large-star and small-star rounds.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neighbours are
pre-aggregated to their minimum before each shuffle and high-degree nodes are salted, so no task has
to hold an entire component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.llm.workspace import Workspace
from tallymart.operators.joins import lookup


def _min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_alias)).agg(
        F.min("low").alias("least")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    nodes = endpoints.groupBy("node").agg(
        F.bool_or("is_leaf").alias("is_leaf"), F.count("*").alias("n")
    )
    return nodes.where("is_leaf AND n > 1").isEmpty()


def _contract_stars(edges: DataFrame) -> DataFrame:
    """Run large-star then small-star, linking larger then smaller neighbours to the minimum one."""
    large_star_df = lookup(edges, _min_neighbours(edges, "low"), "low").select(
        "high", F.coalesce("least", "low").alias("low")
    )
    joined_df = lookup(
        large_star_df,
        _min_neighbours(large_star_df, "high"),
        "high",
        "inner",
        like=edges,
    )
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(
        new_high.alias("high"), F.col("least").alias("low")
    ).distinct()


def connected_components(input_edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Compute (node, component) assignments from (left, right) edges.

    Each component is identified by its smallest node. That node has no output row, so any node
    missing from the result is its own component ID.
    """
    endpoints = F.greatest("left", "right").alias("high"), F.least(
        "left", "right"
    ).alias("low")
    edges = input_edges.select(*endpoints).where("high > low")
    while not _is_star_forest(edges):
        edges = workspace.store(_contract_stars(edges))
    return edges.toDF("node", "component")
