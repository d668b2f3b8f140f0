"""CSV dialect options that control how values are serialized to bytes."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from rowpress.charset import Charset
from rowpress.errors import InvalidOption

_TEXT_OPTIONS = (
    "delimiter",
    "quote",
    "escape",
    "newline",
    "eol",
    "null",
    "encoding",
    "source_encoding",
)


@dataclass(frozen=True)
class Dialect:
    """A validated set of CSV options.

    Options are applied to each record in this order: nulls are filled, line breaks are replaced,
    cells are quoted and joined, LF is appended, every LF becomes ``eol``, and the text is encoded.

    Attributes:
        delimiter: Cell separator. One ASCII character when quoting is enabled, any string otherwise.
        quote: Encloses cells that need quoting and is doubled inside them. Empty disables quoting.
        escape: A quote directly after this character is not doubled. Leave empty for RFC 4180.
        newline: Replaces each CRLF, CR or LF inside a cell.
        eol: Record terminator. Also replaces any LFs remaining inside cells.
        null: Placeholder for null values, processed like any other string.
        bom: Start the document with the byte order mark of its encoding, if it has one.
        separator_hint: Write ``sep=`` and the delimiter, or the given string, before the first record.
        encoding: Charset of the document.
        source_encoding: Charset of binary columns.
        transcoding: How to handle characters that ``encoding`` cannot represent: ``strict`` fails
            the document and ``lenient`` writes ``?``.
        timestamp_format: Spark datetime pattern; defaults to ``yyyy-MM-dd HH:mm:ss``.
        date_format: Spark datetime pattern; defaults to ``yyyy-MM-dd``.
        decimal_mark: Decimal separator for decimals and floats.
        thousands_mark: Thousands separator for decimals. Empty disables grouping.
        guard_formulas: Prefix formula-like strings with an apostrophe to prevent CSV injection.
    """

    delimiter: str = ","
    quote: str = '"'
    escape: str = "\\"
    newline: str = "\n"
    eol: str = "\n"
    null: str = ""
    bom: bool = False
    separator_hint: bool | str = False
    encoding: str = "UTF-8"
    source_encoding: str = "UTF-8"
    transcoding: str = "strict"
    timestamp_format: str | None = None
    date_format: str | None = None
    decimal_mark: str = "."
    thousands_mark: str = ""
    guard_formulas: bool = False

    def __post_init__(self):
        for option in _TEXT_OPTIONS:
            self._require(option, isinstance(getattr(self, option), str), "text")
        for option in ("bom", "guard_formulas"):
            self._require(
                option, isinstance(getattr(self, option), bool), "true or false"
            )
        if self.quote:
            self._require(
                "quote",
                _is_single_ascii_char(self.quote),
                "empty or one ASCII character",
            )
            self._require(
                "delimiter",
                _is_single_ascii_char(self.delimiter),
                "one ASCII character while quoting is on",
            )
            self._require(
                "escape",
                not self.escape or _is_single_ascii_char(self.escape),
                "empty or one ASCII character",
            )
        for option in ("encoding", "source_encoding"):
            self._require(option, _is_charset(getattr(self, option)), "a known charset")
        self._require(
            "transcoding",
            self.transcoding in ("strict", "lenient"),
            "'strict' or 'lenient'",
        )
        self._require("decimal_mark", len(self.decimal_mark) == 1, "one character")
        self._require(
            "thousands_mark", len(self.thousands_mark) <= 1, "empty or one character"
        )

    def _require(self, option: str, is_valid: bool, expected: str) -> None:
        if not is_valid:
            raise InvalidOption(option, f"{getattr(self, option)!r} must be {expected}")

    @property
    def charset(self) -> Charset:
        """The charset specified by ``encoding``."""
        return Charset.named(self.encoding)

    @property
    def lenient(self) -> bool:
        """Whether unmappable characters are replaced with ``?``."""
        return self.transcoding == "lenient"

    @property
    def mark(self) -> bytes:
        """The BOM to write before the first record, or empty bytes if none applies."""
        charset = self.charset
        return charset.mark if self.bom or charset.always_marked else b""

    @property
    def separator_line(self) -> str | None:
        """The ``sep=`` delimiter hint for spreadsheet applications, or None if disabled."""
        if not self.separator_hint:
            return None
        return "sep=" + (
            self.separator_hint
            if isinstance(self.separator_hint, str)
            else self.delimiter
        )

    @property
    def quote_triggers(self) -> frozenset[str]:
        """The characters that require a cell to be quoted."""
        return frozenset(
            self.delimiter + self.quote + self.escape + " \t\r\n" if self.quote else ""
        )

    @property
    def unescaped_quote(self) -> str:
        """A regex, valid in Python and Java, matching the unescaped quotes that must be doubled."""
        quote = rf"\x{ord(self.quote):02X}"
        return rf"{quote}(?<!\x{ord(self.escape):02X}{quote})" if self.escape else quote

    def literal_cell(self, text: str | None) -> str:
        """Format a string literal, such as a column header, as a CSV cell."""
        text = self.newline.join(
            re.split(r"\r\n|\r|\n", self.null if text is None else text)
        )
        if self.quote_triggers.isdisjoint(text):
            return text
        return (
            self.quote + re.sub(self.unescaped_quote, r"\g<0>\g<0>", text) + self.quote
        )

    def literal_line(self, cells: Sequence[str | None]) -> str:
        """Format string literals as a CSV line without a terminator."""
        return self.delimiter.join(map(self.literal_cell, cells))

    def literal_record(self, line: str) -> bytes | None:
        """Terminate and encode a literal line. Return None if strict encoding fails."""
        return self.charset.encode(
            line.replace("\n", self.eol) + self.eol, self.lenient
        )


def _is_single_ascii_char(text: str) -> bool:
    return len(text) == 1 and text.isascii()


def _is_charset(name: str) -> bool:
    try:
        Charset.named(name)
    except (LookupError, ValueError):
        return False
    return True


DEFAULT_DIALECT = Dialect()
RFC_4180_QUOTING = Dialect(escape="")
