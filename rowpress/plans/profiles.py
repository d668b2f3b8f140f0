"""Export profiles: sets of options that an application stores in a table or a JSON file."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from itertools import batched
from typing import Any

from pyspark.sql import DataFrame

from rowpress.dialect import Dialect
from rowpress.errors import InvalidOption
from rowpress.plans.datasets import Dataset
from rowpress.plans.document import Document

# Each profile in a group adds a column to the group's query plan and an open file to each task.
PROFILES_PER_GROUP = 64

# Encodings allowed in a saved profile (case-insensitive).
PROFILE_ENCODINGS = (
    "UTF-8",
    "UTF-16LE",
    "UTF-16BE",
    "UTF-32LE",
    "UTF-32BE",
    "US-ASCII",
    "ISO-8859-1",
    "WINDOWS-1252",
    "SJIS",
)

# Map Document and Dialect argument names to their profile option names.
_DOCUMENT_OPTIONS = {"fields": "paths", "header": "header", "footer": "footer"}
_DIALECT_OPTIONS = {
    "delimiter": "delimiter",
    "quote": "enclosure",
    "newline": "newline",
    "eol": "eol",
    "null": "null_text",
    "bom": "bom",
    "separator_hint": "set_separator",
    "encoding": "csv_encoding",
    "source_encoding": "data_encoding",
    "transcoding": "transcoding",
}
_PROFILE_OPTION_NAMES = _DOCUMENT_OPTIONS | _DIALECT_OPTIONS


def document_from_options(
    source: Dataset | DataFrame,
    options: Mapping[str, Any],
    allowed_encodings: Collection[str] | None = None,
) -> Document:
    """Build a document from a source and profile options. Null options use their defaults.

    Any standard charset is accepted unless restricted by ``allowed_encodings``, whose names must be uppercase.
    Invalid options raise ``InvalidOption`` with the profile option name before any data is read.
    """
    for option in options:
        if option not in _PROFILE_OPTION_NAMES.values():
            raise InvalidOption(option, "there is no such option")

    def build_kwargs(option_names: Mapping[str, str]) -> dict[str, Any]:
        return {
            arg: options[name]
            for arg, name in option_names.items()
            if options.get(name) is not None
        }

    try:
        dialect = Dialect(**build_kwargs(_DIALECT_OPTIONS))
        if (
            allowed_encodings is not None
            and dialect.encoding.upper() not in allowed_encodings
        ):
            raise InvalidOption(
                "encoding",
                f"{dialect.encoding!r} must be one of {', '.join(allowed_encodings)}",
            )
        return Document(source, dialect=dialect, **build_kwargs(_DOCUMENT_OPTIONS))
    except InvalidOption as error:
        raise InvalidOption(
            _PROFILE_OPTION_NAMES[error.option], error.problem
        ) from None


def iter_profile_groups(
    profiles_df: DataFrame, key: str = "profile_id"
) -> Iterator[dict[Any, dict[str, Any]]]:
    """Yield profile options by key, in groups small enough for one query plan each.

    The options determine the plan, so they are fetched to the driver first, one partition at a time.
    """
    option_cols = [
        name for name in _PROFILE_OPTION_NAMES.values() if name in profiles_df.columns
    ]
    for rows in batched(
        profiles_df.select(key, *option_cols).toLocalIterator(), PROFILES_PER_GROUP
    ):
        yield {row[key]: {name: row[name] for name in option_cols} for row in rows}
