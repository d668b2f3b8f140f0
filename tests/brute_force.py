"""Character-by-character reference implementation of the export rules in pure Python, independent of the library."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

# Python codec for each charset supported in saved profiles.
CODECS = {
    "UTF-8": "utf-8",
    "UTF-16LE": "utf-16-le",
    "UTF-16BE": "utf-16-be",
    "UTF-32LE": "utf-32-le",
    "UTF-32BE": "utf-32-be",
    "US-ASCII": "ascii",
    "ISO-8859-1": "latin-1",
    "WINDOWS-1252": "cp1252",
    "SJIS": "shift_jis",
}

MALFORMED = object()


def float_text(value: float) -> str:
    if not math.isfinite(value):
        return str(value).upper()
    mantissa, _, exponent = f"{value:.14g}".partition("e")
    return (
        f"{mantissa}{'' if '.' in mantissa else '.0'}E{int(exponent):+d}"
        if exponent
        else mantissa
    )


def text(value, null: str = "") -> str:
    if value is None:
        return null
    if isinstance(value, bool):
        return "1" if value else ""
    if isinstance(value, float):
        return float_text(value)
    if isinstance(value, datetime):
        return value.isoformat(" ", "seconds")
    return str(value)


def line(values, delimiter=",", quote='"', escape="\\", newline="\n", null="") -> str:
    cells = []
    for value in values:
        cell = re.sub("\r\n|\r|\n", lambda _: newline, text(value, null))
        if quote and any(
            char in cell for char in delimiter + quote + escape + " \t\r\n"
        ):
            pairs = zip([None, *cell], cell)
            escaped = "".join(
                2 * char if char == quote and prev_char != escape else char
                for prev_char, char in pairs
            )
            cell = quote + escaped + quote
        cells.append(cell)
    return delimiter.join(cells)


def fits(char: str, codec: str) -> bool:
    return char.encode(codec, "ignore").decode(codec) == char


def encode(content: str, codec: str, lenient: bool = False) -> bytes | None:
    unmappable = {char for char in set(content) if not fits(char, codec)}
    if unmappable and not lenient:
        return None
    return content.translate(dict.fromkeys(map(ord, unmappable), "?")).encode(codec)


def whole_number(cell: str | None) -> int:
    match = re.match(
        r"[ \t\n\r\v\f]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+))([eE]([+-]?[0-9]+))?",
        cell or "",
    )
    if not match:
        return 0
    exponent = max(-1000, min(1000, int(match[4] or 0)))
    return max(
        -(2**63),
        min(
            2**63 - 1,
            math.trunc(Fraction(Decimal(match[1])) * Fraction(10) ** exponent),
        ),
    )


def parse_json(payload: str | None):
    """Parse JSON without losing numeric precision, returning ``MALFORMED`` for invalid input."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(payload, parse_float=Decimal, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return MALFORMED


def json_cell(value):
    if isinstance(value, (dict, list)):
        return None
    if not isinstance(value, Decimal):
        return value
    integer_part, _, fractional_part = f"{value or Decimal(0):f}".partition(".")
    return f"{integer_part}.{fractional_part.rstrip('0')}".rstrip(".")


def expected_profile_export(
    profile: dict, articles: list[dict]
) -> tuple[str, bytes | None]:
    """Return the expected status and bytes from exporting ``articles`` with a saved profile."""
    defaults = {
        "delimiter": ",",
        "enclosure": '"',
        "newline": "\n",
        "eol": "\n",
        "null_text": "",
    }
    options = defaults | {
        name: value for name, value in profile.items() if value is not None
    }
    delimiter = options["delimiter"]
    quote = options["enclosure"]
    codec = CODECS.get(options.get("csv_encoding", "UTF-8").upper())
    mode = options.get("transcoding", "strict")
    can_quote = len(delimiter.encode()) == len(quote.encode()) == 1
    if not codec or mode not in ("strict", "lenient") or (quote and not can_quote):
        return "invalid", None
    data = [
        [article.get(path) for path in options.get("paths", article)]
        for article in articles
    ]
    records = filter(None, [options.get("header"), *data, options.get("footer")])
    lines = [
        line(
            record,
            delimiter,
            quote,
            newline=options["newline"],
            null=options["null_text"],
        )
        for record in records
    ]
    if lines and options.get("set_separator"):
        lines.insert(0, "sep=" + delimiter)
    bom = "\ufeff" if lines and options.get("bom") and codec.startswith("utf") else ""
    csv_text = bom + "".join(csv_line + "\n" for csv_line in lines).replace(
        "\n", options["eol"]
    )
    content = encode(csv_text, codec, mode == "lenient")
    return ("failed", None) if content is None else ("written", content)
