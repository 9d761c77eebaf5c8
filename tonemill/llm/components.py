"""Connected components by alternating star contractions (Kiveris et al., 2014)."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonemill.llm.lanes import with_group_aggregates
from tonemill.storage import Workspace


def find_component_roots(edge_list_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``node, root`` for each non-root node in a two-column edge list.

    ``root`` is the smallest node in the component. The edge count never increases, and the number
    of iterations grows with the logarithm of the component's size, not with its diameter.
    """
    src_col, dst_col = edge_list_df.columns
    edges = edge_list_df.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    for contract in itertools.cycle([_small_star, _large_star]):
        edges = workspace.stage(edges.where(F.col("node") != F.col("root")).distinct())
        if _is_star_forest(edges):
            return edges
        edges = contract(edges)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    with_min_df = with_group_aggregates(
        edges, "node", "root", F.min("root").alias("smallest")
    )
    new_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return with_min_df.select(new_node.alias("node"), F.col("smallest").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_node = F.min(F.least("node", "neighbour")).alias("smallest")
    with_min_df = with_group_aggregates(
        _symmetrize_edges(edges), "node", "neighbour", min_node
    )
    larger_neighbours_df = with_min_df.where(F.col("neighbour") > F.col("node"))
    return larger_neighbours_df.select(
        F.col("neighbour").alias("node"), F.col("smallest").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour is a leaf."""
    is_inner = (F.count("*") > 1) & (F.min("neighbour") < F.col("node"))
    nodes_df = _symmetrize_edges(edges).groupBy("node").agg(is_inner.alias("is_inner"))
    return nodes_df.where("is_inner").count() == 0


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = F.stack(F.lit(2), "node", "root", "root", "node")
    return edges.select(both_directions.alias("node", "neighbour"))
