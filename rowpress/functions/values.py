"""Convert typed values to strings, selecting the format from the Spark type at plan time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    format_number,
    ifnull,
    lit,
    raise_error,
    replace,
    struct,
    substring_index,
    to_csv,
    translate,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from rowpress.charset import Charset
from rowpress.dialect import Dialect
from rowpress.functions.charsets import decode
from rowpress.functions.json_values import scalar_to_text
from rowpress.functions.numbers import format_decimal, format_float
from rowpress.functions.paths import TypedColumn

TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)
FLOAT_TYPES = (FloatType, DoubleType)
NESTED_TYPES = (StructType, ArrayType, MapType)

# Options that make ``to_csv`` return a single formatted value without quoting or trimming.
_VERBATIM_CSV_OPTIONS = {
    "sep": "\x01",
    "quote": "\x02",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def to_text(value: TypedColumn, dialect: Dialect) -> Column:
    """Convert a scalar value to a string, preserving nulls.

    True becomes ``1`` and false an empty string. Floats have at most 14 significant digits, decimals
    keep their scale, and binary values are decoded from the dialect's source encoding.
    """
    column, dtype = value
    if isinstance(dtype, StringType):
        return column if dtype.isUTF8BinaryCollation() else column.cast(StringType())
    if isinstance(dtype, BooleanType):
        return when(column, "1").when(~column, "")
    if isinstance(dtype, FLOAT_TYPES):
        return _with_decimal_mark(format_float(as_double(value)), dialect)
    if isinstance(dtype, DecimalType):
        if dialect.thousands_mark:
            separators = dialect.thousands_mark + dialect.decimal_mark
            return translate(format_number(column, dtype.scale), ",.", separators)
        return _with_decimal_mark(format_decimal(column, dtype.scale), dialect)
    if isinstance(dtype, TIMESTAMP_TYPES):
        if dialect.timestamp_format:
            return _format_wall_clock(column, dialect.timestamp_format)
        return substring_index(column.cast("string"), ".", 1)
    if isinstance(dtype, DateType) and dialect.date_format:
        return _format_wall_clock(column, dialect.date_format)
    if isinstance(dtype, BinaryType):
        decode_error = raise_error(
            f"a binary value is not valid {dialect.source_encoding}"
        )
        return when(
            column.isNotNull(),
            ifnull(
                decode(column, Charset.named(dialect.source_encoding)), decode_error
            ),
        )
    if isinstance(dtype, VariantType):
        return scalar_to_text(column)
    return column.cast("string")


def type_alphabet(dtype: DataType, dialect: Dialect) -> str | None:
    """Return the characters a formatted value of this type can contain, or None if they are unrestricted."""
    if isinstance(dtype, (IntegralType, BooleanType, NullType)):
        return "-0123456789"
    if isinstance(dtype, NumericType):
        return "+-0123456789AEFIN" + dialect.decimal_mark + dialect.thousands_mark
    if isinstance(dtype, DateType) and not dialect.date_format:
        return "+-0123456789"
    if isinstance(dtype, TIMESTAMP_TYPES) and not dialect.timestamp_format:
        return "+-0123456789 :"
    return None


def as_double(value: TypedColumn) -> Column:
    """Cast a number to double. Single-precision floats are cast via string to avoid spurious digits."""
    column, dtype = value
    return (column.cast("string") if isinstance(dtype, FloatType) else column).cast(
        "double"
    )


def _with_decimal_mark(text: Column, dialect: Dialect) -> Column:
    return (
        text
        if dialect.decimal_mark == "."
        else replace(text, lit("."), lit(dialect.decimal_mark))
    )


def _format_wall_clock(column: Column, pattern: str) -> Column:
    """Format a date or timestamp as stored.

    ``date_format`` converts wall-clock values through the session time zone, which shifts those that
    fall in a daylight-saving gap. The CSV formatter does not.
    """
    format_options = dict.fromkeys(
        ("timestampFormat", "timestampNTZFormat", "dateFormat"), pattern
    )
    return when(
        column.isNotNull(),
        to_csv(struct(column), {**_VERBATIM_CSV_OPTIONS, **format_options}),
    )
