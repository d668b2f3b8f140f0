"""Apply a change feed of upserts and deletes to a table, and compute its net effect on an export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, equal_null, isnull, when

from rowpress.status import ADDED, CHANGED, REMOVED


def latest_per_key(
    changes_df: DataFrame, key: str, version: Sequence[str]
) -> DataFrame:
    """Return the latest change for each key, as ordered by the ``version`` columns.

    Each task shuffles only its own latest row per key, so a frequently updated key does not
    cause partition skew.
    """
    row_number = F.row_number().over(
        Window.partitionBy(key).orderBy(*map(desc, version))
    )
    return (
        changes_df.withColumn("_recency", row_number)
        .filter(col("_recency") == 1)
        .drop("_recency")
    )


def apply_changes(
    target_df: DataFrame, latest_df: DataFrame, key: str, is_delete: Column
) -> DataFrame:
    """Apply one change per key to the table: a delete removes the row, and any other change upserts the full row."""
    unchanged_df = target_df.join(latest_df.select(key), key, "left_anti").select(
        target_df.columns
    )
    return unchanged_df.unionByName(
        latest_df.filter(~is_delete).select(target_df.columns)
    )


def compute_net_changes(
    target_df: DataFrame,
    latest_df: DataFrame,
    key: str,
    is_delete: Column,
    export_expr: Column,
) -> DataFrame:
    """Return the keys whose exported value differs after applying one change per key.

    ``export_expr`` is that value, such as the row's CSV line, and must be non-null. The result has the key,
    ``kind``, ``before`` and ``after``. Only target rows that have a change are evaluated.
    """
    before_df = target_df.join(latest_df.select(key), key, "left_semi").select(
        key, export_expr.alias("before")
    )
    after_df = latest_df.select(key, when(~is_delete, export_expr).alias("after"))
    change_type = (
        when(isnull("before"), ADDED).when(isnull("after"), REMOVED).otherwise(CHANGED)
    )
    changed_df = after_df.join(before_df, key, "left").filter(
        ~equal_null("before", "after")
    )
    return changed_df.select(key, change_type.alias("kind"), "before", "after")
