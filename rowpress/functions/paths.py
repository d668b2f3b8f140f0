"""Resolve dotted paths against a schema into null-safe column expressions at plan time."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, try_element_at
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NullType,
    StructType,
    VariantType,
)

from rowpress.functions.json_values import is_array_index, get_member
from rowpress.functions.literals import exact_column


class TypedColumn(NamedTuple):
    """A column and its data type, which determines how it is formatted."""

    column: Column
    dtype: DataType


def missing_value() -> TypedColumn:
    """Return a null literal representing a value that is not in the schema."""
    return TypedColumn(lit(None), NullType())


def resolve_path(schema: StructType, path: str) -> TypedColumn:
    """Resolve a dotted path such as ``parcels.1.sku`` to a typed column.

    Each dot-separated segment is a struct field, a map or JSON key, or a zero-based array index.
    Names must match exactly and wildcards are not supported. A path that is missing from the
    schema or from an individual record resolves to null.
    """
    root, *segments = path.split(".")
    if root not in schema.names:
        return missing_value()
    value = TypedColumn(exact_column(root), schema[root].dataType)
    for segment in segments:
        value = _resolve_step(value, segment)
    return value


def _resolve_step(value: TypedColumn, segment: str) -> TypedColumn:
    column, dtype = value
    if isinstance(dtype, StructType) and segment in dtype.names:
        return TypedColumn(column.getField(segment), dtype[segment].dataType)
    if isinstance(dtype, ArrayType) and is_array_index(segment):
        return TypedColumn(get(column, int(segment)), dtype.elementType)
    if isinstance(dtype, MapType):
        return TypedColumn(
            try_element_at(column, lit(segment).try_cast(dtype.keyType)),
            dtype.valueType,
        )
    if isinstance(dtype, VariantType):
        return TypedColumn(get_member(column, segment), dtype)
    return missing_value()
