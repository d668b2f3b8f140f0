"""Exact number formatting and parsing that never raises on a row's value."""

from __future__ import annotations

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    format_number,
    format_string,
    ifnull,
    isnan,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    rint,
    substring_index,
    when,
    zeroifnull,
)

from rowpress.functions.evaluation import apply_lambdas

SIGNIFICANT_DIGITS = 14

_LONG_MAX = 2**63 - 1
_LEADING_NUMBER_PATTERN = r"^\s*+([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?)"

# The smallest positive double, 2 ** -1074, in units of 1e-324.
_SMALLEST_DOUBLE = "4.94065645841246544177"

_NUMBER_PARTS_LAMBDA = """number -> named_struct(
    'sign', regexp_extract(number, '^-?', 0),
    'digits', regexp_replace(number, '^[-+0.]+|[.]|[eE].*', ''),
    'shift', zeroifnull(try_cast(regexp_extract(number, '[eE](.+)', 1) AS DOUBLE))
             - length(regexp_extract(number, '[.]([0-9]*)', 1)))"""

# Twenty digits already exceed the 64-bit range, so no more are needed to clamp the value.
_INTEGER_PART_LAMBDA = """part -> CAST(
    part.sign || '0' || rpad(part.digits, int(greatest(least(length(part.digits) + part.shift, 20), 0)), '0')
    AS DECIMAL(20, 0))"""

# Cap zero padding: an 11-character exponent could otherwise expand to a gigabyte of zeros.
_MAX_PADDING_ZEROS = 1_000_000

_PLAIN_DECIMAL_LAMBDA = f"""part -> CASE
    WHEN part.digits = '' THEN '0'
    WHEN greatest(part.shift, -part.shift - length(part.digits)) > {_MAX_PADDING_ZEROS} THEN NULL
    WHEN part.shift >= 0 THEN part.sign || part.digits || repeat('0', int(part.shift))
    ELSE part.sign || trim(TRAILING '.' FROM trim(TRAILING '0' FROM
        ifnull(nullif(left(part.digits, length(part.digits) + int(part.shift)), ''), '0') || '.'
        || lpad(right(part.digits, int(-part.shift)), int(-part.shift), '0')))
END"""


def format_plain_decimal(number: Column) -> Column:
    """Format a numeric string without an exponent or trailing fractional zeros. String operations preserve precision.

    Non-numeric strings and numbers that would need over a million padding zeros are returned unchanged.
    """
    return ifnull(
        when(
            number.rlike("[0-9]$"),
            apply_lambdas(number, _NUMBER_PARTS_LAMBDA, _PLAIN_DECIMAL_LAMBDA),
        ),
        number,
    )


def is_finite(value: Column) -> Column:
    """Return whether a double is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def format_non_finite(value: Column) -> Column:
    """Format a non-finite double as ``NAN``, ``INF`` or ``-INF``. Return null for finite values."""
    return (
        when(isnan(value), "NAN")
        .when(value == math.inf, "INF")
        .when(value == -math.inf, "-INF")
    )


def format_float(value: Column) -> Column:
    """Format a double with at most 14 significant digits: ``17``, ``0.3``, ``1.0E+25``, ``-2.5E-9``, ``NAN``.

    Integers and values with at most seven digits on each side of the decimal point use a cast as a fast path.
    """
    magnitude = F.abs(value)
    return (
        when(magnitude == 0, substring_index(value.cast("string"), ".", 1))
        .when(
            (magnitude < 1e14) & (magnitude == rint(magnitude)),
            value.cast("bigint").cast("string"),
        )
        .when(
            magnitude.between(1e-3, 1e7) & (magnitude == rint(magnitude * 1e7) / 1e7),
            value.cast("string"),
        )
        .otherwise(
            ifnull(
                format_non_finite(value), format_significant(value, SIGNIFICANT_DIGITS)
            )
        )
    )


def format_significant(value: Column, digits: int) -> Column:
    """Format a finite double rounded to ``digits`` significant digits, without trailing fractional zeros.

    Uses scientific notation for magnitudes below 0.0001 or when the integer part would need more digits.
    """
    scale = digits + 3
    notation_lambda = f"""text -> CASE
        WHEN int(substring_index(text, 'E', -1)) BETWEEN -4 AND {digits - 1}
        THEN format_number(CAST(text AS DECIMAL(38, {scale})), '0.{"#" * scale}')
        ELSE regexp_replace(text, '^-?[0-9](?=E)', '$0.0')
    END"""
    return apply_lambdas(format_scientific(value, "#" * (digits - 1)), notation_lambda)


def format_scientific(value: Column, fraction_pattern: str) -> Column:
    """Format a finite double with a signed, unpadded exponent, using a ``fraction_pattern`` such as ``00`` or ``###``.

    The exact binary value is rounded half to even. Java's DecimalFormat only does this when it
    receives every digit, so whole numbers are passed as integers and subnormals as decimals.
    """
    pattern = f"'0.{fraction_pattern}E0'" if fraction_pattern else "'0E0'"
    significand = "CAST(bigint(number * pow(2, 537) * pow(2, 537)) AS DECIMAL(16, 0))"
    subnormal = f"format_number({significand} * {_SMALLEST_DOUBLE}, {pattern})"
    format_lambda = f"""number -> CASE
        WHEN number = rint(number) AND abs(number) < pow(2, 63) THEN format_number(bigint(number), {pattern})
        WHEN abs(number) >= {sys.float_info.min}D THEN format_number(number, {pattern})
        ELSE substring_index({subnormal}, 'E', 1) || 'E' || (int(substring_index({subnormal}, 'E', -1)) - 324)
    END"""
    return regexp_replace(apply_lambdas(value, format_lambda), r"E(?=\d)", "E+")


def format_fixed_point(value: Column, scale: int) -> Column:
    """Format a double to ``scale`` decimal places, rounding its shortest representation half away from zero.

    Zero is unsigned, and non-finite values return null.
    """
    overflow_fallback = when(is_finite(value), format_string(f"%.{scale}f", value))
    return ifnull(
        format_decimal(value.try_cast(f"decimal(38,{scale})"), scale), overflow_fallback
    )


def format_decimal(value: Column, scale: int) -> Column:
    """Format a decimal in plain notation. Outside ANSI mode, a cast can use scientific notation above scale 6."""
    return (
        value.cast("string")
        if scale <= 6
        else replace(format_number(value, scale), lit(","))
    )


def parse_leading_double(text: Column) -> Column:
    """Parse a string's numeric prefix as a double, skipping leading ASCII whitespace; null if there is none."""
    return regexp_extract(text, _LEADING_NUMBER_PATTERN, 1).try_cast("double")


def parse_leading_integer(text: Column) -> Column:
    """Parse a string's numeric prefix, truncated toward zero and clamped to 64 bits; 0 if there is none.

    Exponents are applied by shifting the decimal point in the string, as a double loses precision beyond 16 digits.
    """
    is_long_or_scientific = text.rlike(r"^\s*+[+-]?(?:\d{19}|[\d.]++[eE])")
    shifted = apply_lambdas(
        regexp_extract(text, _LEADING_NUMBER_PATTERN, 1),
        _NUMBER_PARTS_LAMBDA,
        _INTEGER_PART_LAMBDA,
    )
    integer_part = regexp_extract(text, r"^\s*+([+-]?\d+)", 1)
    parsed = when(is_long_or_scientific, clamp_to_long(shifted)).when(
        integer_part != "", integer_part.cast("bigint")
    )
    return zeroifnull(parsed)


def clamp_to_long(number: Column) -> Column:
    """Truncate a decimal or finite double toward zero and clamp it to the signed 64-bit range."""
    return ifnull(
        number.try_cast("bigint"),
        when(number > 0, _LONG_MAX).when(number < 0, -_LONG_MAX - 1),
    )
