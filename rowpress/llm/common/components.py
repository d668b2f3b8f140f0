"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from rowpress.llm.common.frames import materialize
from rowpress.storage import ManagedFolder


def connected_components(edges: DataFrame, folder: ManagedFolder) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has the same two columns, with ``root`` less than ``node``. A long chain converges in a
    logarithmic number of iterations. Each step aggregates the minimum neighbour without collecting adjacency lists.
    """
    edges = materialize(edges.distinct(), folder)
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), folder)
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, other)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), count("*").alias("degree"))
    )
    return nodes.filter("least < node AND degree > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return edges.join(min_neighbours, "root", "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(edges.groupBy("node").agg(F.min("root").alias("least")), "node")
    return joined.selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    ).distinct()
