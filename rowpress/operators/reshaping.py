"""Build reports whose columns depend on the data: dynamic pivots and crosstabs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    map_from_entries,
    struct,
    transform,
    try_element_at,
    zeroifnull,
)

from rowpress.dialect import DEFAULT_DIALECT, Dialect
from rowpress.functions.literals import array_literal
from rowpress.plans.datasets import Dataset
from rowpress.plans.document import Document
from rowpress.plans.fields import Spread

MAX_COLUMNS = 1_000_000


def exact_sum(column: str, scale: int = 0) -> Column:
    """Sum a column as a decimal to avoid overflowing its own type. Return zero if there are no values."""
    return zeroifnull(F.sum(col(column).cast(f"decimal(38,{scale})")))


def pivot_map_column(
    df: DataFrame, key: str, map_col: str, dialect: Dialect = DEFAULT_DIALECT
) -> Document:
    """Pivot a map column into a document with ``key``, then one column per distinct map key in code point order."""
    map_keys = [
        row[0]
        for row in _collect_pivot_columns(
            df.select(explode(F.map_keys(map_col))).distinct()
        )
    ]
    values = transform(
        array_literal(map_keys, "string"),
        lambda map_key: try_element_at(map_col, map_key),
    )
    return Document(
        Dataset(df, [key, Spread(values)], key),
        header=[key, *map_keys],
        dialect=dialect,
    )


def crosstab(
    dimension_df: DataFrame,
    fact_df: DataFrame,
    *,
    key: str,
    labels: Sequence[str],
    foreign_key: str,
    across: Column,
    dialect: Dialect = DEFAULT_DIALECT,
) -> Document:
    """Build a document of fact counts per dimension row, pivoted on the string ``across``, with row and column totals.

    Facts are aggregated before the join, and those without a matching dimension row are excluded.
    """
    counts_df = fact_df.groupBy(
        col(foreign_key).alias(key), across.alias("heading")
    ).count()
    counts_df = counts_df.join(dimension_df.select(key), key, "left_semi")
    totals = _collect_pivot_columns(counts_df.groupBy("heading").agg(F.sum("count")))
    headings = [heading for heading, _ in totals]
    per_key_df = counts_df.groupBy(key).agg(
        map_from_entries(collect_list(struct("heading", "count"))).alias("counts"),
        F.sum("count").alias("total"),
    )
    cells = transform(
        array_literal(headings, "string"),
        lambda name: zeroifnull(try_element_at("counts", name)),
    )
    column_totals = [total for _, total in totals]
    return Document(
        Dataset(
            dimension_df.join(per_key_df, key, "left"),
            [key, *labels, Spread(cells), ("total", "%d")],
            key,
        ),
        header=[key, *labels, *headings, "total"],
        footer=[
            "Totals",
            *[None] * len(labels),
            *map(str, [*column_totals, sum(column_totals)]),
        ],
        dialect=dialect,
    )


def _collect_pivot_columns(columns_df: DataFrame) -> list[Row]:
    """Collect and sort one row per pivot column. The count is limited because they form a single header record."""
    rows = columns_df.take(MAX_COLUMNS + 1)
    if len(rows) > MAX_COLUMNS:
        raise ValueError(
            f"the report would have more than {MAX_COLUMNS} columns; export one record per value instead"
        )
    return sorted(rows)
