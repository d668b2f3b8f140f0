"""Charset lookup, byte order marks (BOMs) and checks for unmappable characters."""

from __future__ import annotations

import codecs
from dataclasses import dataclass

# Only Unicode encodings have a BOM.
_BOMS = {
    "utf-8": codecs.BOM_UTF8,
    "utf-16-le": codecs.BOM_UTF16_LE,
    "utf-16-be": codecs.BOM_UTF16_BE,
    "utf-32-le": codecs.BOM_UTF32_LE,
    "utf-32-be": codecs.BOM_UTF32_BE,
}

# These codecs would prepend a BOM to every record, so map them to their BOM-less equivalents.
_BOM_CODEC_TO_BASE = {
    "utf-8-sig": "utf-8",
    "utf-16": "utf-16-be",
    "utf-32": "utf-32-be",
}

# Python text codecs that are not charsets.
_NON_CHARSET_CODECS = {
    "idna",
    "punycode",
    "raw-unicode-escape",
    "undefined",
    "unicode-escape",
}

# Characters that encode but do not round-trip: yen and overline decode as \ and ~.
_NON_ROUND_TRIP_CHARS = {"shift_jis": "¥‾", "euc_jp": "¥‾"}


@dataclass(frozen=True)
class Charset:
    """A character encoding, identified by its Python codec name."""

    codec: str
    always_marked: bool = False

    @classmethod
    def named(cls, name: str) -> Charset:
        """Look up a charset by case-insensitive name or alias, or raise ``LookupError``."""
        codec = codecs.lookup(name).name
        if codec in _NON_CHARSET_CODECS:
            raise LookupError(f"{name} is not a charset")
        "".encode(codec)
        return cls(
            _BOM_CODEC_TO_BASE.get(codec, codec),
            always_marked=codec in _BOM_CODEC_TO_BASE,
        )

    @property
    def mark(self) -> bytes:
        """The BOM, or empty bytes if the charset has none."""
        return _BOMS.get(self.codec, b"")

    @property
    def is_unicode(self) -> bool:
        """Whether the charset can encode every Unicode character."""
        return self.codec in _BOMS

    def encode(self, text: str, lenient: bool = False) -> bytes | None:
        """Encode a string. On an unmappable character, return None, or substitute ``?`` if lenient."""
        for character in _NON_ROUND_TRIP_CHARS.get(self.codec, ""):
            text = text.replace(character, "\N{REPLACEMENT CHARACTER}")
        try:
            return text.encode(self.codec, "replace" if lenient else "strict")
        except UnicodeEncodeError:
            return None

    def first_unmappable(self, text: str) -> int | None:
        """Return the first code point that the charset cannot encode, or None."""
        if self.encode(text) is not None:
            return None
        return next(
            ord(character) for character in text if self.encode(character) is None
        )

    def decode(self, data: bytes) -> str | None:
        """Decode bytes, returning None for invalid, incomplete or unassigned byte sequences."""
        try:
            return data.decode(self.codec)
        except UnicodeDecodeError:
            return None
