"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, least

from flowwarden.operators.joins import with_group_aggregates
from flowwarden.session import materialize


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Given integer edges (a, b), map each non-root `node` to its `root`, the minimum id in its component.

    Neither step increases the edge count, and each component converges to a star in O(log^2 n) iterations. Both steps
    need only a node's minimum neighbour, so a high-degree node's neighbours are never collected in one partition.
    """
    edges_df = edges_df.selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS other"
    ).where("node <> other")
    edges_df = materialize(edges_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(materialize(_large_star(edges_df))))
    return edges_df.withColumnRenamed("other", "root")


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges_df, "node", "other", least=(F.min, least("node", "other"))
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour(_symmetrize_edges(edges_df))
        .where("other > node")
        .selectExpr("other AS node", "least AS other")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbour_df = _with_min_neighbour(edges_df)
    return min_neighbour_df.selectExpr(
        "if(other = least, node, other) AS node", "least AS other"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    nodes_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(F.min("other").alias("least"), count("*").alias("links"))
    )
    return nodes_df.where("least < node AND links > 1").count() == 0
