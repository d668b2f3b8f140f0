"""Column expressions for CSV formatting: line breaks, quoting, nulls and record terminators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    contains,
    ifnull,
    lit,
    regexp_replace,
    replace,
    rlike,
    substring,
    when,
)
from pyspark.sql.types import BinaryType, StringType, VariantType

from rowpress.dialect import Dialect
from rowpress.functions.evaluation import let
from rowpress.functions.json_values import json_type_of
from rowpress.functions.literals import escape_char_class
from rowpress.functions.paths import TypedColumn
from rowpress.functions.patterns import apply_pattern, pattern_alphabet
from rowpress.functions.values import TIMESTAMP_TYPES, type_alphabet, to_text

# Leading characters that make a spreadsheet application treat a cell as a formula.
FORMULA_PREFIXES = ("=", "+", "-", "@", "\t", "\r")


def format_cell(
    value: TypedColumn, dialect: Dialect, pattern: str | None = None
) -> Column:
    """Format a scalar value as an escaped CSV cell. The result is never null.

    Skips the scan for special characters when the data type determines quoting: for example,
    an integer needs no quotes, and a timestamp always contains a space.
    """
    text = (
        apply_pattern(value, pattern, dialect) if pattern else to_text(value, dialect)
    )
    if dialect.guard_formulas:
        text = _escape_formula(text, value)
    alphabet = (
        pattern_alphabet(pattern) if pattern else type_alphabet(value.dtype, dialect)
    )
    if alphabet is not None and set(alphabet).isdisjoint(
        dialect.quote_triggers | {"\r", "\n"}
    ):
        escaped = text
    elif (
        alphabet
        and isinstance(value.dtype, TIMESTAMP_TYPES)
        and not pattern
        and dialect.quote not in alphabet
    ):
        escaped = concat(lit(dialect.quote), text, lit(dialect.quote))
    elif isinstance(value.dtype, VariantType):
        # Escaping references its input several times, and this expression is too large to duplicate.
        escaped = let(text, lambda bound_text: escape(bound_text, dialect))
    else:
        escaped = escape(text, dialect)
    return ifnull(escaped, lit(dialect.literal_cell(None)))


def escape(text: Column, dialect: Dialect) -> Column:
    """Replace line breaks, then quote the string if it contains a special character, doubling embedded quotes.

    Single-byte searches are much cheaper than replacements or regexes, so they provide a fast path
    for the common cases: most strings contain neither a quote nor CR, and most long ones contain a space.
    """
    if not dialect.quote:
        return replace_line_breaks(text, dialect.newline)
    quote = lit(dialect.quote)
    if dialect.newline == "\n":
        needs_rewrite = _contains_char(text, dialect.quote) | _contains_char(text, "\r")
        body = _normalize_line_breaks(text)
    else:
        text = replace_line_breaks(text, dialect.newline)
        needs_rewrite = _contains_char(text, dialect.quote)
        body = text
    needs_quoting = _contains_char(text, " ") | rlike(
        text, lit(f"[{escape_char_class(dialect.quote_triggers)}]")
    )
    return (
        when(
            needs_rewrite,
            concat(quote, regexp_replace(body, dialect.unescaped_quote, "$0$0"), quote),
        )
        .when(needs_quoting, concat(quote, text, quote))
        .otherwise(text)
    )


def replace_line_breaks(text: Column, replacement: str) -> Column:
    """Replace each CRLF, lone CR and lone LF in a single pass, without rescanning the replacement."""
    if replacement == "\n":
        return when(_contains_char(text, "\r"), _normalize_line_breaks(text)).otherwise(
            text
        )
    escaped_replacement = replacement.replace("\\", r"\\").replace("$", r"\$")
    replaced = regexp_replace(text, r"\r\n?|\n", escaped_replacement)
    return when(
        _contains_char(text, "\n") | _contains_char(text, "\r"), replaced
    ).otherwise(text)


def replace_lf_with_eol(line: Column, dialect: Dialect) -> Column:
    """Replace the LFs inside a line's cells with the dialect's record terminator."""
    if dialect.eol == "\n":
        return line
    return replace(line, lit("\n"), lit(dialect.eol))


def append_eol(content: Column, dialect: Dialect) -> Column:
    """Append the dialect's record terminator."""
    return concat(content, lit(dialect.eol))


def looks_like_formula(text: Column) -> Column:
    """Return whether a spreadsheet application would evaluate the string as a formula; false for null."""
    return ifnull(substring(text, 1, 1).isin(*FORMULA_PREFIXES), lit(False))


def _contains_char(text: Column, character: str) -> Column:
    return contains(text, lit(character))


def _normalize_line_breaks(text: Column) -> Column:
    return regexp_replace(text, r"\r\n?", "\n")


def _escape_formula(text: Column, source: TypedColumn) -> Column:
    """Escape formulas only in values stored as text, so negative numbers stay numeric."""
    if isinstance(source.dtype, (StringType, BinaryType)):
        is_formula = looks_like_formula(text)
    elif isinstance(source.dtype, VariantType):
        is_formula = looks_like_formula(text) & (
            json_type_of(source.column) == "string"
        )
    else:
        return text
    return when(is_formula, concat(lit("'"), text)).otherwise(text)
