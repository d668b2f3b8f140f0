"""Detect CSV download requests and build safe filenames."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    ifnull,
    length,
    lit,
    make_valid_utf8,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    rtrim,
    substring,
    substring_index,
    when,
)

MEDIA_TYPE = "text/csv"
EXTENSION = ".csv"

# File systems limit filenames to 255 bytes.
_MAX_NAME_BYTES = 255


def is_csv_request(url_path: Column, accept: Column) -> Column:
    """Return whether a request is for CSV, based on its path extension or accepted media type."""
    return url_path.endswith(EXTENSION) | accept.eqNullSafe(MEDIA_TYPE)


def download_name(url_path: Column, filename: Column) -> Column:
    """Return ``filename`` if provided, otherwise the last URL path segment with the CSV extension."""
    last_segment = substring_index(rtrim(url_path, lit("/")), "/", -1)
    stem = ifnull(nullif(last_segment, lit("")), lit("index"))
    return (
        when(filename != "", filename)
        .when(stem.endswith(EXTENSION), stem)
        .otherwise(concat(stem, lit(EXTENSION)))
    )


def sanitize_filename(name: Column) -> Column:
    """Make a name a single non-hidden path segment: separators, control characters and leading dots become ``-``.

    Names over the file system limit are truncated just enough to fit, preserving the extension.
    """
    sanitized = regexp_replace(name, r"^[._]+|[/\\:\p{Cntrl}]", "-")
    extension = regexp_extract(sanitized, r"(\.\w{1,16}){1,2}\z", 0)
    stem_bytes = substring(
        sanitized.cast("binary"), 1, _MAX_NAME_BYTES - length(extension)
    )
    stem = regexp_replace(make_valid_utf8(stem_bytes.cast("string")), r"\uFFFD\z", "")
    return when(octet_length(sanitized) <= _MAX_NAME_BYTES, sanitized).otherwise(
        concat(stem, extension)
    )
