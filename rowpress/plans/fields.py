"""Field lists: select a record's cells and render them as a CSV line.

A field is one of:

* a dotted path, such as ``"account.address.city"``; strings are always treated as paths;
* a ``Column``;
* a function that takes the whole record as a struct column and returns a ``Column``. This can be
  a Spark UDF, or a plain Python function wrapped in :func:`python_cell`;
* any of the above paired with a printf-style pattern, such as ``("id", "%08d")``;
* :class:`Spread`, to expand array elements or map values into separate cells;
* ``None``, for a null cell.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    concat_ws,
    lit,
    map_values,
    size,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from rowpress.dialect import DEFAULT_DIALECT, Dialect
from rowpress.errors import InvalidOption
from rowpress.functions.cells import format_cell
from rowpress.functions.literals import exact_column
from rowpress.functions.paths import TypedColumn, missing_value, resolve_path
from rowpress.functions.values import NESTED_TYPES

Source = str | Column | Callable[[Column], Column] | None


@dataclass(frozen=True, eq=False)
class Spread:
    """An array or map expanded to one cell per value, in stored order. Null or empty collections produce no cells."""

    source: Source


Field = Source | tuple[Source, str | None] | Spread


class MissingFieldWarning(UserWarning):
    """A requested top-level field is not in the dataset, so its cell is null in every record."""


def csv_line(
    df: DataFrame,
    fields: Sequence[Field] | None = None,
    dialect: Dialect = DEFAULT_DIALECT,
) -> Column:
    """Render each row as a CSV line, without the terminator. Defaults to all columns in schema order."""
    if fields is None:
        cells = [
            format_cell(_require_scalar(value, name), dialect)
            for name, value in zip(df.columns, _all_column_values(df))
        ]
    elif isinstance(fields, str):
        raise InvalidOption("fields", f"{fields!r} must be a list of fields")
    else:
        cells = [_render_field_cells(df, field, dialect) for field in fields]
    return concat_ws(dialect.delimiter, *cells)


def has_cells(df: DataFrame, fields: Sequence[Field] | None) -> Column | None:
    """Return a predicate for rows with at least one cell (null cells count), or None if it always holds."""
    selected_fields = df.columns if fields is None else fields
    if not all(isinstance(field, Spread) for field in selected_fields):
        return None
    return reduce(
        or_,
        (size(_resolve_list(df, field).column) > 0 for field in selected_fields),
        lit(False),
    )


def python_cell(
    func: Callable[[dict], Any],
    returns: str = "string",
    reads: Sequence[str] | None = None,
) -> Callable[[Column], Column]:
    """Create a field from a Python function that takes a record as a dict and returns one value.

    Records are sent to Python in Arrow batches. Listing the top-level fields that the function
    uses in ``reads`` lets Spark prune the other columns.
    """

    def apply_udf(record: Column) -> Column:
        result_type = DataType.fromDDL(returns)
        arrow_type = to_arrow_type(result_type)

        @arrow_udf(result_type)
        def computed_cell(records: pa.Array) -> pa.Array:
            return pa.array(
                [func(row) for row in records.to_pylist(maps_as_pydicts="lossy")],
                arrow_type,
            )

        return computed_cell(
            record
            if reads is None
            else struct(*(record[name].alias(name) for name in reads))
        )

    return apply_udf


def _all_column_values(df: DataFrame) -> list[TypedColumn]:
    """Return all columns in schema order, resolving them by position if there are duplicate names."""
    if len(set(map(str.lower, df.columns))) == len(df.columns):
        return [
            TypedColumn(exact_column(field.name), field.dataType) for field in df.schema
        ]
    positional_schema = StructType(
        [
            StructField(f"cell_{index}", field.dataType)
            for index, field in enumerate(df.schema)
        ]
    )
    row = struct("*").cast(positional_schema)
    return [TypedColumn(row[field.name], field.dataType) for field in positional_schema]


def _render_field_cells(df: DataFrame, field: Field, dialect: Dialect) -> Column:
    if isinstance(field, Spread):
        items, dtype = _resolve_list(df, field)
        return transform(
            items,
            lambda item: format_cell(
                _require_scalar(TypedColumn(item, dtype.elementType), field.source),
                dialect,
            ),
        )
    if not isinstance(field, (tuple, list)):
        field = (field,)
    if len(field) not in (1, 2):
        raise InvalidOption("fields", f"{field!r} must be a field and a pattern")
    source, *pattern = field
    return format_cell(
        _require_scalar(_resolve_value(df, source), source), dialect, *pattern
    )


def _resolve_value(df: DataFrame, source: Source) -> TypedColumn:
    if source is None:
        return missing_value()
    if isinstance(source, str):
        if "." not in source and source not in df.columns:
            warnings.warn(
                f"the dataset has no field {source!r}; its cells are null",
                MissingFieldWarning,
                stacklevel=4,
            )
        return resolve_path(df.schema, source)
    column = (
        source(struct(*map(exact_column, df.columns))) if callable(source) else source
    )
    if not isinstance(column, Column):
        raise InvalidOption(
            "fields",
            f"{source!r} is no path and gives no Column; wrap plain Python in python_cell",
        )
    return TypedColumn(column, df.select(column).schema[0].dataType)


def _resolve_list(df: DataFrame, field: Spread) -> TypedColumn:
    value = _resolve_value(df, field.source)
    if isinstance(value.dtype, MapType):
        return TypedColumn(map_values(value.column), ArrayType(value.dtype.valueType))
    if not isinstance(value.dtype, ArrayType):
        raise InvalidOption(
            "fields",
            f"{field.source!r} is no list or map, so it cannot be spread over cells",
        )
    return value


def _require_scalar(value: TypedColumn, source: Source) -> TypedColumn:
    if isinstance(value.dtype, NESTED_TYPES):
        message = f"{source!r} holds {value.dtype.typeName()} values, which cannot be cells; address their members"
        raise InvalidOption("fields", message)
    return value
