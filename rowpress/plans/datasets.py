"""Datasets: a DataFrame, its sort order and how each row is rendered as a line."""

from __future__ import annotations

import copy
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, ifnull, lit, when

from rowpress.dialect import DEFAULT_DIALECT, Dialect
from rowpress.errors import InvalidOption
from rowpress.functions.cells import append_eol, replace_lf_with_eol
from rowpress.plans.fields import Field, csv_line, has_cells

Order = str | Column | Sequence[str | Column]

RECORD_TYPE = "record_type"


class Dataset:
    """Records that are rendered with the same field list.

    Args:
        df: Any table or query result.
        fields: The fields to export, see :mod:`rowpress.plans.fields`. Defaults to all columns.
        order_by: The sort order of the records in a document. Rows with equal sort keys cannot be
            split across tasks and have no defined order, so end it with a unique column. If omitted,
            the DataFrame's existing order is preserved, and a single document needs no shuffle.
    """

    def __init__(
        self, df: DataFrame, fields: Sequence[Field] | None = None, order_by: Order = ()
    ):
        if not isinstance(df, DataFrame):
            raise TypeError(f"{df!r} is not a DataFrame")
        self.frame = df
        self.fields = fields
        self.order_by = (
            [order_by] if isinstance(order_by, (str, Column)) else list(order_by)
        )

    def with_default_fields(self, fields: Sequence[Field] | None) -> Dataset:
        """Return a copy of this dataset that uses ``fields`` unless it already has a field list."""
        dataset = copy.copy(self)
        dataset.fields = fields if self.fields is None else self.fields
        return dataset

    def gives_record(self) -> Column | None:
        """Return the filter condition for exported rows, or None if all rows are exported."""
        return has_cells(self.frame, self.fields)

    def rows(self) -> DataFrame:
        """Return the rows to export."""
        condition = self.gives_record()
        return self.frame if condition is None else self.frame.filter(condition)

    def ordered_rows(self, *group_cols: str) -> DataFrame:
        """Return the rows sorted by ``group_cols``, if any, and then in document order.

        Lines are rendered after this sort. Spark reads a sort's input twice, once to sample the range
        partition boundaries, so rendering first would run the expensive step twice.
        """
        if group_cols and not self.order_by:
            raise InvalidOption(
                "order_by", f"grouping by {group_cols} would lose the frame's own order"
            )
        sort_cols = [*group_cols, *self.order_by]
        return self.rows().orderBy(*sort_cols) if sort_cols else self.rows()

    def line(self, dialect: Dialect) -> Column:
        """Render a row as a line, without the terminator."""
        return csv_line(self.frame, self.fields, dialect)

    def content(self, dialect: Dialect) -> Column:
        """Return a row's text as written to the document, without the terminator."""
        return replace_lf_with_eol(self.line(dialect), dialect)

    def record(self, dialect: Dialect) -> Column:
        """Return a row's text, including the terminator."""
        return append_eol(self.content(dialect), dialect)

    def lines(
        self, *passthrough_cols: str | Column, dialect: Dialect = DEFAULT_DIALECT
    ) -> DataFrame:
        """Select ``passthrough_cols`` and each record's ``line``, without sorting or shuffling."""
        return self.rows().select(*passthrough_cols, self.line(dialect).alias("line"))


class Interleaved(Dataset):
    """Multiple record types in one sort order, such as order headers followed by their line items.

    The DataFrames are unioned by column name, and each record keeps the fields of its own dataset.
    ``order_by`` may use ``RECORD_TYPE``, the index of a record's dataset in ``types``.
    """

    def __init__(self, types: Sequence[Dataset], order_by: Order):
        tagged_dfs = (
            dataset.rows().withColumn(RECORD_TYPE, lit(index))
            for index, dataset in enumerate(types)
        )
        union_df = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            tagged_dfs,
        )
        super().__init__(union_df, order_by=order_by)
        self.types = types

    def gives_record(self) -> None:
        return None

    def line(self, dialect: Dialect) -> Column:
        record_type = col(RECORD_TYPE)
        return coalesce(
            *(
                when(record_type == index, dataset.line(dialect))
                for index, dataset in enumerate(self.types)
            )
        )


class Verbatim(Dataset):
    """Lines preformatted by the caller. They are terminated and encoded, but otherwise written unchanged."""

    def __init__(
        self, df: DataFrame, text: str | Column = "line", order_by: Order = ()
    ):
        super().__init__(df, order_by=order_by)
        self.text = text

    def gives_record(self) -> None:
        return None

    def line(self, dialect: Dialect) -> Column:
        return ifnull(self.text, lit(""))

    def content(self, dialect: Dialect) -> Column:
        return self.line(dialect)
