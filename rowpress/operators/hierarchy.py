"""Traverse a parent-child hierarchy of any depth using pointer jumping.

In each pass a row skips over the path its ancestors have already resolved, so the number of passes
is logarithmic in the depth. Rows leave the active set once they reach a root, and each pass is
materialized in the cluster's shared folder.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    try_element_at,
    when,
)

from rowpress.operators.ordering import add_row_index
from rowpress.storage import create_scratch_folder

# Maximum number of ancestors stored per row. Deeper trees are ordered in bands of this height.
BAND_HEIGHT = 64

_JUMPS_PER_PASS = 3


class _TraversalResult(NamedTuple):
    rooted: DataFrame
    max_depth: int


def find_roots(
    nodes: DataFrame, key: str = "id", parent: str = "parent_id"
) -> DataFrame:
    """Return the key, ``root_id`` and ``depth`` of every row connected to a root.

    A root is a row whose parent is null or missing. Rows in a cycle and their descendants are excluded.
    """
    edges = nodes.select(col(key).alias("node"), col(parent).alias("link"))
    return _traverse_ancestors(edges).rooted.select(
        col("node").alias(key), col("top").alias("root_id"), "depth"
    )


def depth_first_order(
    nodes: DataFrame,
    key: str = "id",
    parent: str = "parent_id",
    band: int = BAND_HEIGHT,
) -> DataFrame:
    """Return the key, ``depth`` and ``position`` of every row connected to a root.

    Sorting by ``position`` gives a pre-order traversal, with siblings ordered by key.
    The position is the row's path from the root. If paths are longer than ``band``, each
    segment of that many levels is replaced by its rank among all segments. This preserves the
    order while reducing the forest's depth by a factor of ``band``.
    """
    if band < 2:
        raise ValueError(f"a band of {band} cannot flatten a tree")
    edges = nodes.select(col(key).alias("node"), col(parent).alias("link"))
    rooted_df, max_depth = _traverse_ancestors(edges, trail=band + 1)
    rooted_df = rooted_df.withColumn("origin", struct(col("node").alias(key), "depth"))
    while max_depth > band:
        rooted_df, max_depth = _traverse_ancestors(
            _flatten_bands(rooted_df, band), trail=band + 1
        )
    return rooted_df.select("origin.*", col("trail").alias("position"))


def _flatten_bands(rooted_df: DataFrame, band: int) -> DataFrame:
    """Relabel each node with the rank of its in-band path, and reparent it to its nearest ancestor above the band."""
    segment_length = col("depth") % band + 1
    segments_df = rooted_df.select(
        "origin",
        col("node").alias("old_node"),
        try_element_at("trail", -segment_length - 1).alias("above"),
        F.slice("trail", -segment_length, segment_length).alias("stretch"),
    )
    ranked_df = add_row_index(segments_df.orderBy("stretch").drop("stretch"), "node")
    id_mapping_df = ranked_df.select(
        col("old_node").alias("above"), col("node").alias("link")
    )
    edges = ranked_df.join(id_mapping_df, "above", "left").select(
        "node", "link", "origin"
    )
    return create_scratch_folder(rooted_df.sparkSession, "hierarchy").table(edges)


def _traverse_ancestors(edges: DataFrame, trail: int = 0) -> _TraversalResult:
    """Follow ``link`` from each ``node`` to its root (``top``), keeping the last ``trail`` nodes of its path."""
    folder = create_scratch_folder(edges.sparkSession, "hierarchy")
    initial_cols = {"top": col("node"), "depth": lit(0)} | (
        {"trail": array("node")} if trail else {}
    )
    ancestor = struct("node", "link", *initial_cols).alias("up")
    jump_cols = _pointer_jump_columns(trail)
    # Resolved rows join to themselves to avoid skew on a null join key.
    join_condition = coalesce("link", "node") == col("up.node")
    is_resolved = isnull("link")
    metrics = F.max(when(is_resolved, col("depth"))).alias("deepest"), count(
        "link"
    ).alias("n_climbing")
    active_df = edges.withColumns(initial_cols)
    resolved_dfs = []
    max_hops = 1
    max_depth = 0
    while True:
        ancestors_df = reduce(DataFrame.unionByName, resolved_dfs, active_df).select(
            ancestor
        )
        for _ in range(_JUMPS_PER_PASS):
            active_df = (
                active_df.join(ancestors_df, join_condition, "left")
                .withColumns(jump_cols)
                .drop("up")
            )
        progress = Observation()
        state_df = folder.table(active_df.observe(progress, *metrics))
        resolved_dfs.append(state_df.filter(is_resolved))
        active_df = state_df.filter(~is_resolved)
        max_hops = max_hops * (_JUMPS_PER_PASS + 1)
        max_depth = max(max_depth, progress.get["deepest"] or 0)
        # Depths are contiguous, so if no row reached this pass's depth limit, all remaining rows lead to cycles.
        if not progress.get["n_climbing"] or max_depth < max_hops - 2:
            return _TraversalResult(
                reduce(DataFrame.unionByName, resolved_dfs), max_depth
            )


def _pointer_jump_columns(trail: int) -> dict[str, Column]:
    """Return the column updates for one jump, extending a row's path with that of the ancestor ``up``, if matched."""
    can_jump = isnotnull("link") & isnotnull("up.node")
    new_values = {"top": col("up.top"), "depth": col("depth") + col("up.depth") + 1}
    if trail:
        path = concat("up.trail", "trail")
        new_values["trail"] = F.slice(
            path, greatest(size(path) - trail + 1, lit(1)), trail
        )
    updates = {
        name: when(can_jump, value).otherwise(col(name))
        for name, value in new_values.items()
    }
    return updates | {"link": when(can_jump, col("up.link"))}
