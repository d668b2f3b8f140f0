"""Format-preserving pseudonymisation of PII, using only Spark SQL expressions.

A value that passes its format's validation is parsed into *symbols*, each with its own radix. A keyed
Feistel network permutes that mixed-radix domain, and the result is rendered in the original layout.
A pseudonym is therefore a valid value itself, equal values get equal pseudonyms across documents without
a shuffle or lookup table, distinct values never collide, and the mapping is reversible with the key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    date_add,
    datediff,
    element_at,
    floor,
    format_string,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from rowpress.functions.evaluation import let

_FEISTEL_ROUNDS = 10
_MIN_DATE = "1900-01-01"
# The 73,049 days of the years 1900 to 2099, factored into two radices.
_DAY_RADICES = (17, 4297)
# A match must not be adjacent to a letter or digit, except for the T separator in an ISO 8601 timestamp.
_VALUE_START = r"(?<![A-Za-z0-9])"
_VALUE_END = r"(?:(?![A-Za-z0-9])|(?=T\d\d:))"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"


@dataclass(frozen=True)
class PiiFormat:
    """A type of PII, detected by ``pattern`` and validated by ``is_valid``.

    ``read`` parses a match into symbols, as structs of ``value`` and ``radix``. ``write(original, values)``
    formats new symbol values in the layout of the original.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def _make_symbol(value: Column, radix: Column | int) -> Column:
    return struct(
        value.cast("long").alias("value"), lit(radix).cast("long").alias("radix")
    )


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit(r"\d"), 0).cast("array<long>")


def _replace_matches(value: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``replacements``."""
    parts = zip_with(
        split(value, pattern),
        replacements,
        lambda part, replacement: concat_ws("", part, replacement),
    )
    return array_join(parts, "")


def _luhn_remainder(digits: Column) -> Column:
    weighted_digits = transform(
        F.reverse(digits),
        lambda digit, index: when(
            (index % 2 == 1) & (digit < 9), 2 * digit % 9
        ).otherwise(digit),
    )
    return (
        aggregate(weighted_digits, lit(0).cast("long"), lambda acc, digit: acc + digit)
        % 10
    )


def _parse_card(value: Column) -> Column:
    return transform(
        _extract_digits(substring(value, 2, length(value) - 2)),
        lambda digit: _make_symbol(digit, 10),
    )


def _format_card(value: Column, middle: Column) -> Column:
    payload = array_prepend(middle, _extract_digits(value)[0])
    return _replace_matches(
        value,
        r"\d",
        array_append(payload, (10 - _luhn_remainder(array_append(payload, 0))) % 10),
    )


def _country_code(phone: Column) -> Column:
    """Extract the plus sign and country code, assuming a one-digit code if no separator delimits it."""
    return regexp_extract(phone, r"^\+(\d{1,3}(?!\d)|\d)", 0)


def _national_number(phone: Column) -> Column:
    return substr(phone, length(_country_code(phone)) + 1)


def _parse_ssn(value: Column) -> Column:
    area, group, serial = (split(value, "-")[part].cast("long") for part in range(3))
    area_index = area - 1 - (area > 666).cast("long")
    return array(
        _make_symbol(area_index, 898),
        _make_symbol(group - 1, 99),
        _make_symbol(serial - 1, 9999),
    )


def _format_ssn(_: Column, values: Column) -> Column:
    area = values[0] + 1 + (values[0] >= 665).cast("long")
    return format_string("%03d-%02d-%04d", area, values[1] + 1, values[2] + 1)


def _select_by_octet_length(octet: Column, choices: Sequence[int]) -> Column:
    return element_at(lit(list(choices)), length(octet))


def _parse_ipv4(value: Column) -> Column:
    return transform(
        split(value, r"\."),
        lambda octet: _make_symbol(
            octet.cast("long") - _select_by_octet_length(octet, (0, 10, 100)),
            _select_by_octet_length(octet, (10, 90, 156)),
        ),
    )


def _format_ipv4(value: Column, values: Column) -> Column:
    octets = zip_with(
        split(value, r"\."),
        values,
        lambda octet, offset: offset + _select_by_octet_length(octet, (0, 10, 100)),
    )
    return array_join(octets.cast("array<string>"), ".")


def _build_date_format(pattern: str, field_order: str) -> PiiFormat:
    """Build the format for dates in ``field_order``. A date maps to the same pseudonym in every layout."""
    min_date = lit(_MIN_DATE).cast("date")

    def to_day_offset(value: Column) -> Column:
        fields = split(value, r"\D")
        return datediff(
            concat_ws(
                "-", *(fields[field_order.index(part)] for part in "ymd")
            ).try_cast("date"),
            min_date,
        )

    def parse_date(value: Column) -> Column:
        day_offset, (high_radix, low_radix) = to_day_offset(value), _DAY_RADICES
        return array(
            _make_symbol(floor(day_offset / low_radix), high_radix),
            _make_symbol(day_offset % low_radix, low_radix),
        )

    def format_date(value: Column, values: Column) -> Column:
        date = date_add(min_date, (values[0] * _DAY_RADICES[1] + values[1]).cast("int"))
        fields = split(date.cast("string"), "-")
        return _replace_matches(
            value, r"\d+", array(*(fields["ymd".index(part)] for part in field_order))
        )

    def is_valid(value: Column) -> Column:
        return to_day_offset(value).between(0, _DAY_RADICES[0] * _DAY_RADICES[1] - 1)

    return PiiFormat("date", pattern, is_valid, parse_date, format_date)


def _local_part_characters(email: Column) -> Column:
    return regexp_extract_all(substring_index(email, "@", 1), lit("[A-Za-z0-9]"), 0)


def _alphabet_start(character: Column) -> Column:
    return (
        when(character >= "a", ord("a"))
        .when(character >= "A", ord("A"))
        .otherwise(ord("0"))
    )


def _parse_email(value: Column) -> Column:
    return transform(
        _local_part_characters(value),
        lambda char: _make_symbol(
            F.ascii(char) - _alphabet_start(char), when(char >= "A", 26).otherwise(10)
        ),
    )


def _format_email(value: Column, values: Column) -> Column:
    characters = zip_with(
        _local_part_characters(value),
        values,
        lambda char, offset: F.char(_alphabet_start(char) + offset),
    )
    local_part = _replace_matches(
        substring_index(value, "@", 1), "[A-Za-z0-9]", characters
    )
    return concat_ws("@", local_part, substring_index(value, "@", -1))


def standard_formats() -> list[PiiFormat]:
    """Return the default PII formats. The table lists what each one matches and what it preserves.

    ====== ===================================================== ==============================
    email  an address with a dotted domain                       domain, punctuation and case
    card   13 to 19 digits that pass the Luhn check              first digit and grouping
    phone  ``+`` and 8 to 15 digits, or the North American form  country code and grouping
    ssn    a structurally valid US Social Security number        validity
    ipv4   four octets without leading zeros                     digits per octet
    date   yyyy-mm-dd, dd.mm.yyyy or mm/dd/yyyy, 1900 to 2099    layout
    ====== ===================================================== ==============================
    """
    return [
        PiiFormat(
            "email",
            r"[A-Za-z0-9][\w.%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}+\.){1,16}[A-Za-z]{2,63}+",
            lambda value: lit(True),
            _parse_email,
            _format_email,
        ),
        PiiFormat(
            "card",
            r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
            lambda value: _luhn_remainder(_extract_digits(value)) == 0,
            _parse_card,
            _format_card,
        ),
        PiiFormat(
            "phone",
            r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|\+[1-9](?:(?:[ .-]|\) ?| ?\()?\d){7,14}",
            lambda value: size(_extract_digits(value)).between(8, 15),
            lambda value: transform(
                _extract_digits(_national_number(value)),
                lambda digit: _make_symbol(digit, 10),
            ),
            lambda value, digits: concat(
                _country_code(value),
                _replace_matches(_national_number(value), r"\d", digits),
            ),
        ),
        PiiFormat(
            "ssn",
            r"\d{3}-\d{2}-\d{4}",
            lambda value: ~value.rlike("^(000|666|9)|-00-|-0000"),
            _parse_ssn,
            _format_ssn,
        ),
        PiiFormat(
            "ipv4",
            r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)",
            lambda value: value.rlike(rf"^{_OCTET_PATTERN}(\.{_OCTET_PATTERN}){{3}}$"),
            _parse_ipv4,
            _format_ipv4,
        ),
        _build_date_format(r"\d{4}-\d{2}-\d{2}", "ymd"),
        _build_date_format(r"\d{2}\.\d{2}\.\d{4}", "dmy"),
        _build_date_format(r"\d{2}/\d{2}/\d{4}", "mdy"),
    ]


def pseudonymise(
    docs: DataFrame,
    key: str,
    formats: Sequence[PiiFormat] | None = None,
    reverse: bool = False,
) -> DataFrame:
    """Replace PII with pseudonyms, returning ``doc_id``, ``text`` and the replaced values' ``kinds`` in order.

    Values that fail validation or are part of a longer word or number are left unchanged. Null text stays
    null, with empty ``kinds``, and rows are not deduplicated. ``reverse`` restores the original values.
    A digest of ``key`` appears in the query plan, so Spark's logs are as sensitive as the key itself.
    """
    formats = standard_formats() if formats is None else formats
    candidate_pattern = (
        f"{_VALUE_START}(?:{'|'.join(fmt.pattern for fmt in formats)}){_VALUE_END}"
    )
    permute = partial(
        _feistel_permute, hashlib.sha256(key.encode()).hexdigest(), reverse
    )

    def pseudonymise_match(value: Column) -> Column:
        branches = []
        for fmt in formats:
            is_valid = when(value.rlike(f"^(?:{fmt.pattern})$"), fmt.is_valid(value))
            pseudonym = let(
                permute(fmt.kind, fmt.read(value)), partial(fmt.write, value)
            )
            branches.append(
                when(
                    is_valid,
                    struct(pseudonym.alias("text"), lit(fmt.kind).alias("kind")),
                )
            )
        return coalesce(
            *branches,
            struct(value.alias("text"), lit(None).cast("string").alias("kind")),
        )

    text = col("text").cast("string")
    replacements = transform(
        regexp_extract_all(coalesce(text, lit("")), lit(candidate_pattern), 0),
        pseudonymise_match,
    )
    pseudonymised_text = when(
        size("found") > 0, _replace_matches(text, candidate_pattern, col("found.text"))
    ).otherwise(text)
    return docs.select("doc_id", "text", replacements.alias("found")).select(
        "doc_id",
        pseudonymised_text.alias("text"),
        array_compact("found.kind").alias("kinds"),
    )


def _feistel_permute(secret: str, reverse: bool, kind: str, symbols: Column) -> Column:
    """Permute symbols, split into even- and odd-indexed halves. Each round shifts one half by a hash of the other."""
    rounds = list(range(_FEISTEL_ROUNDS))

    def apply_network(symbols: Column) -> Column:
        def apply_round(values: Column, round_number: Column) -> Column:
            fixed_half = F.filter(
                values, lambda _, index: (index + round_number) % 2 == 1
            ).cast("string")
            digest = sha2(
                concat_ws(
                    " ", lit(secret), lit(kind), round_number, size(values), fixed_half
                ),
                256,
            )

            def shift_symbol(digest: Column, value: Column, index: Column) -> Column:
                radix = symbols[index]["radix"]
                shifted = value + pmod(xxhash64(digest, index), radix) * (
                    -1 if reverse else 1
                )
                return when(
                    (index + round_number) % 2 == 0, pmod(shifted, radix)
                ).otherwise(value)

            return let(
                digest, lambda digest: transform(values, partial(shift_symbol, digest))
            )

        return aggregate(
            lit(rounds[::-1] if reverse else rounds), symbols["value"], apply_round
        )

    return let(symbols, apply_network)
