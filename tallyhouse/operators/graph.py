"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in the length of the longest path, and the edge list never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import with_group_stats
from tallyhouse.plans.scratch import checkpoint_iteration, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its connected component.

    `edges` has two columns of non-null nodes. Root nodes have no row of their own in the output.
    """
    src, dst = map(F.col, edges.columns)
    oriented_edges = edges.where(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    oriented_edges = materialize(oriented_edges.distinct(), "links")
    while not _is_star_forest(oriented_edges):
        oriented_edges = checkpoint_iteration(
            oriented_edges, _large_star(oriented_edges), "links"
        )
        oriented_edges = checkpoint_iteration(
            oriented_edges, _small_star(oriented_edges), "links"
        )
    return oriented_edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has exactly one edge."""
    has_smaller_neighbour = F.col("neighbour") < F.col("node")
    by_node = _symmetrize_edges(edges).groupBy("node")
    node_status = by_node.agg(
        (F.bool_or(has_smaller_neighbour) & (F.count("*") > 1)).alias("unsettled")
    )
    return node_status.where("unsettled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbour = {"smallest": F.min("neighbour")}
    with_min = with_group_stats(
        _symmetrize_edges(edges), ["node"], min_neighbour, ["neighbour"]
    )
    return with_min.where(F.col("neighbour") > F.col("node")).select(
        F.col("neighbour").alias("node"), F.least("node", "smallest").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    with_min = with_group_stats(edges, ["node"], {"smallest": F.min("root")}, ["root"])
    child = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return with_min.select(
        child.alias("node"), F.col("smallest").alias("root")
    ).distinct()
