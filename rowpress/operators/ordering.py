"""Compute positions in a global ordering without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    try_element_at,
    when,
    zeroifnull,
)

from rowpress.functions.literals import array_literal
from rowpress.storage import checkpoint

# Number of low bits in monotonically_increasing_id() that hold the row's position within its partition.
_POSITION_BITS = 33


def add_row_index(ordered_df: DataFrame, output_col: str) -> DataFrame:
    """Add a zero-based row index, preserving the DataFrame's partitioning and order.

    The DataFrame is checkpointed so that the row counts and later reads see the same partitions.
    """
    checkpointed_df = checkpoint(
        ordered_df.withColumn(output_col, monotonically_increasing_id())
    )
    local_index_df = checkpointed_df.withColumns(
        {
            "_block": shiftright(output_col, _POSITION_BITS),
            output_col: col(output_col).bitwiseAND(2**_POSITION_BITS - 1),
        }
    )
    offsets = _compute_block_offsets(local_index_df, "_block", count("*"))
    return _add_block_offsets(local_index_df, "_block", output_col, offsets).drop(
        "_block"
    )


def add_prefix_sum(
    df: DataFrame, value_col: str, output_col: str, *, block: str, order_by: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``value_col``: its total over all preceding rows.

    ``block`` must number contiguous ranges of the ordering from 0, each small enough for one task.
    """
    preceding_rows = (
        Window.partitionBy(block)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_sum_df = df.withColumn(
        output_col, zeroifnull(F.sum(value_col).over(preceding_rows))
    )
    return _add_block_offsets(
        local_sum_df,
        block,
        output_col,
        _compute_block_offsets(df, block, zeroifnull(F.sum(value_col))),
    )


def _add_block_offsets(
    df: DataFrame, block: str, column: str, offsets: Mapping[int, int]
) -> DataFrame:
    """Convert block-local values to global ones by adding each block's offset. There is only one offset per task."""
    offset_array = array_literal(
        (offsets.get(block_id) for block_id in range(max(offsets, default=0) + 1)),
        "bigint",
    )
    return df.withColumn(
        column, col(column) + get(offset_array, col(block).cast("int"))
    )


def range_bucket_index(key: Column, boundaries: Sequence[int]) -> Column:
    """Count the ascending ``boundaries`` that are <= ``key`` using binary search. A null key returns 0."""
    boundary_array = array_literal(boundaries, "bigint")
    strides = array_literal(
        (2**power for power in reversed(range(len(boundaries).bit_length()))), "int"
    )

    def advance(index: Column, stride: Column) -> Column:
        return when(
            try_element_at(boundary_array, index + stride) <= key, index + stride
        ).otherwise(index)

    return aggregate(strides, lit(0), advance)


def _compute_block_offsets(
    df: DataFrame, block: str, total_expr: Column
) -> dict[int, int]:
    totals = sorted(df.groupBy(block).agg(total_expr).collect())
    return dict(
        zip(
            (row[0] for row in totals),
            accumulate((row[1] for row in totals), initial=0),
        )
    )
