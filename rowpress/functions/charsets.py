"""Encode string columns and decode binary columns in a given charset.

Charsets that Spark supports are converted in the JVM. Others, such as Windows-1252 and
Shift-JIS, fall back to Python codecs in an Arrow UDF.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    lit,
    octet_length,
    regexp_replace,
    regexp_substr,
    replace,
    try_validate_utf8,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, DataType, IntegerType, StringType

from rowpress.charset import Charset

# Spark's names for the wide Unicode encodings that it writes without a byte order mark.
_WIDE_ENCODINGS = {
    "utf-16-le": "UTF-16LE",
    "utf-16-be": "UTF-16BE",
    "utf-32-be": "UTF-32",
}

# Characters outside ASCII and Latin-1. Both encode every other character as one byte equal to its code point.
_UNENCODABLE_PATTERNS = {"ascii": r"[^\x00-\x7F]", "iso8859-1": r"[^\x00-\xFF]"}


def encode(text: Column, charset: Charset, lenient: bool = False) -> Column:
    """Encode a string column. On an unmappable code point, return null, or substitute one ``?`` if lenient."""
    if charset.codec == "utf-8":
        return text.cast("binary")
    if charset.codec in _WIDE_ENCODINGS:
        return F.encode(text, _WIDE_ENCODINGS[charset.codec])
    if pattern := _UNENCODABLE_PATTERNS.get(charset.codec):
        encodable_text = (
            regexp_replace(text, pattern, "?")
            if lenient
            else when(~text.rlike(pattern), text)
        )
        return F.encode(encodable_text, "ISO-8859-1")
    return _apply_transcode_udf(
        lambda value: charset.encode(value, lenient), text, BinaryType()
    )


def decode(data: Column, charset: Charset) -> Column:
    """Decode a binary column, returning null for invalid, incomplete or unassigned byte sequences."""
    if charset.codec == "utf-8":
        return try_validate_utf8(data.cast("string"))
    if charset.codec == "iso8859-1":
        return F.decode(data, "ISO-8859-1")
    return _apply_transcode_udf(charset.decode, data, StringType())


def first_unmappable(text: Column, charset: Charset) -> Column:
    """Return the first code point that the charset cannot encode, or null if there is none."""
    if charset.is_unicode:
        return lit(None).cast("int")
    if pattern := _UNENCODABLE_PATTERNS.get(charset.codec):
        return F.ascii(regexp_substr(text, lit(pattern)))
    return _apply_transcode_udf(charset.first_unmappable, text, IntegerType())


def count_replaced(text: Column, encoded: Column) -> Column:
    """Count the characters replaced with ``?`` by lenient encoding to a single-byte charset."""

    def count_question_marks(value: Column) -> Column:
        return octet_length(value) - octet_length(replace(value, lit("?")))

    return count_question_marks(encoded.cast("string")) - count_question_marks(text)


def _apply_transcode_udf(
    convert: Callable, column: Column, result_type: DataType
) -> Column:
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def transcode(values: pa.Array) -> pa.Array:
        return pa.array(
            [None if value is None else convert(value) for value in values.to_pylist()],
            arrow_type,
        )

    return transcode(column)
