"""Nest associated records into a row, so that a field list can reference them by path."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_sort,
    bool_or,
    col,
    collect_list,
    count,
    lit,
    row_number,
    struct,
    zeroifnull,
)

from rowpress.functions.literals import exact_column


def with_parent(
    children: DataFrame,
    parents: DataFrame,
    *,
    foreign_key: str,
    key: str = "id",
    name: str,
) -> DataFrame:
    """Add each row's parent as the struct column ``name``, or null if the foreign key has no match.

    There is no broadcast hint: Spark broadcasts the parents only if it measures them as small,
    and otherwise splits the skewed partition of a parent with very many children. Parent fields
    that no path references are pruned from the scan.
    """
    nested_df = parents.select(_row_struct(parents).alias(name))
    return children.join(
        nested_df, children[foreign_key] == nested_df[name][key], "left"
    )


def with_children(
    parents: DataFrame,
    children: DataFrame,
    *,
    foreign_key: str,
    key: str = "id",
    name: str,
    order_by: Sequence[str | Column],
    positions: int,
) -> DataFrame:
    """Add each row's child count as ``<name>_count`` and its first ``positions`` children as the array ``name``.

    A field list references only a fixed number of array elements, so no more are collected. Each
    task applies this limit per parent before the shuffle, however many children a parent has.
    """
    linked_df = children.filter(col(foreign_key).isNotNull())
    parent_key = col(foreign_key).alias(key)
    position = row_number().over(Window.partitionBy(foreign_key).orderBy(*order_by))
    ranked_df = linked_df.select(
        parent_key, position.alias("position"), _row_struct(children).alias("child")
    )
    sorted_children = array_sort(
        collect_list(struct("position", "child")),
        lambda a, b: a["position"] - b["position"],
    )
    lists_df = (
        ranked_df.filter(col("position") <= positions)
        .groupBy(key)
        .agg(sorted_children["child"].alias(name))
    )
    count_col = f"{name}_count"
    counts_df = linked_df.groupBy(parent_key).agg(count("*").alias(count_col))
    return (
        parents.join(counts_df, key, "left")
        .join(lists_df, key, "left")
        .withColumn(count_col, zeroifnull(count_col))
    )


def find_orphaned_keys(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return the distinct values of ``key`` that appear in ``children`` but not in ``parents``.

    Each task shuffles a key once, however many children share it. No other child columns are shuffled.
    """
    keys_df = parents.select(key, lit(True).alias("of_parent")).union(
        children.select(key, lit(False))
    )
    return (
        keys_df.groupBy(key)
        .agg(bool_or("of_parent").alias("has_parent"))
        .filter(~col("has_parent"))
        .select(key)
    )


def _row_struct(df: DataFrame) -> Column:
    return struct(*map(exact_column, df.columns))
