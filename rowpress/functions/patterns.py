"""Apply printf-style patterns to columns.

Spark's ``format_string`` fails on a type mismatch, prints nulls as ``null`` and counts UTF-16 code
units. This module coerces each value to the type the conversion requires, treats null as zero or
an empty string, and measures widths in code points.
"""

from __future__ import annotations

import re
import string
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char,
    concat,
    conv,
    format_string,
    greatest,
    ifnull,
    length,
    lit,
    lpad,
    pmod,
    regexp_replace,
    replace,
    rpad,
    substring,
    translate,
    when,
)
from pyspark.sql.types import BooleanType, DecimalType, IntegralType, NumericType

from rowpress.dialect import Dialect
from rowpress.errors import InvalidOption
from rowpress.functions import numbers
from rowpress.functions.paths import TypedColumn
from rowpress.functions.values import FLOAT_TYPES, as_double, to_text

_TOKEN = re.compile(
    r"(?P<text>[^%]+)|%(?P<percent>%)"
    r"|%(?P<numbered>1\$)?(?P<flags>(?:[-+ 0]|'.)*)(?P<width>\d*)(?:\.(?P<precision>\d*))?l?(?P<kind>.?)",
    re.ASCII | re.DOTALL,
)
_CONVERSION_TYPES = frozenset("sdubxXocfFeEgG")
_UNSIGNED_BASES = {"u": 10, "b": 2, "o": 8, "x": 16, "X": 16}
_DEFAULT_PRECISION = 6
_DOUBLE_DIGITS = 17


class _ConversionSpec(NamedTuple):
    kind: str
    width: int
    precision: int | None
    padding: str
    left_aligned: bool
    always_signed: bool


def apply_pattern(value: TypedColumn, pattern: str, dialect: Dialect) -> Column:
    """Format a value with a pattern such as ``%012d``, ``$%.2f`` or ``%-12.12s``. Never returns null.

    Supported conversions are ``s d u b o x X c f F e E g G``. Supported flags are ``-`` (left-align),
    ``+`` (always show the sign), and ``0``, space or ``'c`` (pad with that character). To use the
    value more than once, give the additional conversions an argument index, as in ``%d (%1$x)``.
    """
    parts = [
        lit(part) if isinstance(part, str) else _apply_conversion(value, part, dialect)
        for part in _parse_pattern(pattern)
    ]
    return parts[0] if len(parts) == 1 else concat(*parts)


def pattern_alphabet(pattern: str) -> str | None:
    """Return the characters a pattern can produce, or None if they are unrestricted."""
    characters = ""
    for part in _parse_pattern(pattern):
        if isinstance(part, str):
            characters += part
        elif part.kind in "sc":
            return None
        else:
            characters += (
                string.hexdigits + "+-.IN" + (part.padding if part.width else "")
            )
    return characters


def _parse_pattern(pattern: str) -> list[str | _ConversionSpec]:
    parts, unnumbered_count = [], 0
    for token in _TOKEN.finditer(pattern):
        if token["kind"] is None:
            parts.append(token["text"] or token["percent"])
            continue
        if token["kind"] not in _CONVERSION_TYPES:
            raise InvalidOption(
                "fields",
                f"pattern {pattern!r} has the unsupported conversion {token[0]!r}",
            )
        unnumbered_count += not token["numbered"]
        flags = re.findall(r"'.|.", token["flags"], re.DOTALL)
        pad_chars = [" "] + [flag[-1] for flag in flags if flag not in ("-", "+")]
        precision = None if token["precision"] is None else int(token["precision"] or 0)
        width = int(token["width"] or 0)
        parts.append(
            _ConversionSpec(
                token["kind"],
                width,
                precision,
                pad_chars[-1],
                "-" in flags,
                "+" in flags,
            )
        )
    if unnumbered_count > 1:
        raise InvalidOption(
            "fields", f"pattern {pattern!r} asks for more than one value"
        )
    return parts


def _apply_conversion(
    value: TypedColumn, spec: _ConversionSpec, dialect: Dialect
) -> Column:
    kind, precision = spec.kind, spec.precision
    if kind == "s":
        text = ifnull(to_text(value, dialect), lit(""))
        return _pad(text if precision is None else substring(text, 1, precision), spec)
    if kind in "fFeEgG":
        return _pad_signed(_apply_float_conversion(value, spec, dialect), spec)
    integer = _as_integer(value, dialect)
    if kind == "c":
        return char(pmod(integer, lit(256)))
    if spec.left_aligned and spec.padding == "0":
        spec = spec._replace(padding=" ")
    if kind == "d":
        return _pad_signed(integer.cast("string"), spec)
    digits = (
        F.hex(integer)
        if kind in "xX"
        else conv(F.hex(integer), 16, _UNSIGNED_BASES[kind])
    )
    return _pad(translate(digits, "ABCDEF", "abcdef") if kind == "x" else digits, spec)


def _as_integer(value: TypedColumn, dialect: Dialect) -> Column:
    column, dtype = value
    if isinstance(dtype, (IntegralType, BooleanType)):
        integer = column.cast("bigint")
    elif isinstance(dtype, DecimalType):
        integer = numbers.clamp_to_long(column)
    elif isinstance(dtype, FLOAT_TYPES):
        integer = when(numbers.is_finite(column), numbers.clamp_to_long(column))
    else:
        integer = numbers.parse_leading_integer(to_text(value, dialect))
    return ifnull(integer, lit(0))


def _apply_float_conversion(
    value: TypedColumn, spec: _ConversionSpec, dialect: Dialect
) -> Column:
    kind = spec.kind
    precision = _DEFAULT_PRECISION if spec.precision is None else spec.precision
    if kind in "fF" and isinstance(value.dtype, (IntegralType, DecimalType)):
        return _format_exact_fixed_point(value, precision)
    is_numeric = isinstance(value.dtype, (NumericType, BooleanType))
    number = ifnull(
        (
            as_double(value)
            if is_numeric
            else numbers.parse_leading_double(to_text(value, dialect))
        ),
        lit(0.0),
    )
    if kind in "fF":
        # Adding zero normalises -0.0 to 0.0.
        text = format_string(f"%.{precision}f", number + 0.0)
    elif kind in "eE":
        text = numbers.format_scientific(number, "0" * precision)
    else:
        text = numbers.format_significant(
            number, min(max(precision, 1), _DOUBLE_DIGITS)
        )
    return ifnull(
        numbers.format_non_finite(number),
        translate(text, "E", "e") if kind in "eg" else text,
    )


def _format_exact_fixed_point(value: TypedColumn, decimal_places: int) -> Column:
    """Format an integer or decimal, rounding half away from zero, without casting to double."""
    scale = value.dtype.scale if isinstance(value.dtype, DecimalType) else 0
    number = ifnull(value.column, lit(0).cast(value.dtype))
    if decimal_places <= scale:
        return numbers.format_decimal(F.round(number, decimal_places), decimal_places)
    return concat(
        numbers.format_decimal(number, scale),
        lit(("" if scale else ".") + "0" * (decimal_places - scale)),
    )


def _pad_signed(text: Column, spec: _ConversionSpec) -> Column:
    if spec.always_signed:
        text = replace(concat(lit("+"), text), lit("+-"), lit("-"))
    padded = _pad(text, spec)
    if spec.width and spec.padding == "0":
        return regexp_replace(padded, "^(0++)([+-])", "$2$1")
    return padded


def _pad(text: Column, spec: _ConversionSpec) -> Column:
    if not spec.width:
        return text
    pad = rpad if spec.left_aligned else lpad
    return pad(text, greatest(length(text), lit(spec.width)), spec.padding)
