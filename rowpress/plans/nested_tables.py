"""Normalize a nested table into flat parent and child documents based on its schema."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, map_entries, posexplode
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from rowpress.dialect import DEFAULT_DIALECT, Dialect
from rowpress.errors import InvalidOption
from rowpress.functions.literals import exact_column
from rowpress.plans.datasets import Dataset
from rowpress.plans.document import Document

# A leaf field's header name, column expression and data type.
Leaf = tuple[str, Column, DataType]


def linked_documents(
    df: DataFrame, name: str, key: str, dialect: Dialect = DEFAULT_DIALECT
) -> dict[str, Document]:
    """Build a root document ``name`` for scalar fields, and a child per array or map, named by its dotted path.

    Structs are flattened to their leaf fields, whose dotted paths form the header. Each child record starts
    with its parent row's unique ``key`` and its zero-based ``position``. Records of nested collections also
    include the positions of their enclosing elements. Records are sorted ascending by those columns.
    """
    leaves = [
        leaf
        for field in df.schema
        for leaf in _iter_leaf_fields(
            field.name, exact_column(field.name), field.dataType
        )
    ]
    documents = [(name, _build_document(df, leaves, [exact_column(key)], dialect))]
    documents += _iter_collection_documents(
        df, "", [(key, exact_column(key), df.schema[key].dataType)], leaves, dialect
    )
    if len(dict(documents)) < len(documents):
        raise InvalidOption(
            "name",
            f"two of the documents {[path for path, _ in documents]} would share a name",
        )
    return dict(documents)


def _iter_collection_documents(
    df: DataFrame,
    prefix: str,
    parent_keys: list[Leaf],
    leaves: list[Leaf],
    dialect: Dialect,
) -> Iterator[tuple[str, Document]]:
    """Recursively yield ``(path, document)`` for each array or map in ``leaves``."""
    for leaf_name, column, dtype in leaves:
        if not isinstance(dtype, (ArrayType, MapType)):
            continue
        path = prefix + leaf_name
        entries = map_entries(column) if isinstance(dtype, MapType) else column
        key_cols = [f"link_{index}" for index in range(len(parent_keys) + 1)]
        exploded_df = df.select(
            *(key[1] for key in parent_keys), posexplode(entries)
        ).toDF(*key_cols, "element")
        key_headers = [*(key[0] for key in parent_keys), "position"]
        *foreign_keys, position = (
            (header, col(field.name), field.dataType)
            for header, field in zip(key_headers, exploded_df.schema)
        )
        element_leaves = list(
            _iter_leaf_fields(
                "", col("element"), exploded_df.schema["element"].dataType
            )
        )
        yield path, _build_document(
            exploded_df, [*foreign_keys, position, *element_leaves], key_cols, dialect
        )
        yield from _iter_collection_documents(
            exploded_df,
            f"{path}.",
            [*foreign_keys, (f"{path}.position", *position[1:])],
            element_leaves,
            dialect,
        )


def _iter_leaf_fields(path: str, column: Column, dtype: DataType) -> Iterator[Leaf]:
    if not isinstance(dtype, StructType):
        yield path or "value", column, dtype
        return
    for field in dtype:
        yield from _iter_leaf_fields(
            f"{path}.{field.name}" if path else field.name,
            column.getField(field.name),
            field.dataType,
        )


def _build_document(
    df: DataFrame, leaves: list[Leaf], order_by: list, dialect: Dialect
) -> Document:
    header, columns, _ = zip(
        *(leaf for leaf in leaves if not isinstance(leaf[2], (ArrayType, MapType)))
    )
    return Document(Dataset(df, columns, order_by), header=header, dialect=dialect)
