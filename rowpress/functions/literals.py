"""Helpers for safely embedding identifiers and Python values in Spark expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def exact_column(name: str) -> Column:
    """Reference a top-level column by name, even if the name contains dots or backticks."""
    return col(quote_identifier(name))


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal sent to the JVM as one value, whereas ``lit`` would send each element separately."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def create_small_dataframe(
    spark: SparkSession, rows: list[dict], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame with a DDL schema. Rows are sent as Arrow, so reading them needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def escape_char_class(characters: Iterable[str]) -> str:
    """Escape characters for use inside a Java regex character class."""
    return "".join(rf"\x{{{ord(character):X}}}" for character in sorted(characters))
