"""Month, day and hour labels for wall-clock timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, ifnull, lit, regexp_replace, unix_date

UNDATED = "undated"


def month_label(timestamp_col: str) -> Column:
    """Format a timestamp as ``yyyy-MM``, or ``undated`` if null."""
    return _format_period_label(col(timestamp_col).cast("date"), r"-\d+$")


def day_label(timestamp_col: str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd``, or ``undated`` if null."""
    return ifnull(col(timestamp_col).cast("date").cast("string"), lit(UNDATED))


def hour_label(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour and format it as ``yyyy-MM-dd HH:mm:ss``, or ``undated`` if null."""
    return _format_period_label(col(timestamp_col), ":.*", ":00:00")


def label_to_epoch_day(label_col: str) -> Column:
    """Convert a day or hour label to days since the Unix epoch, or null for ``undated``."""
    return unix_date(col(label_col).try_cast("date"))


def _format_period_label(
    value: Column, suffix_pattern: str, replacement: str = ""
) -> Column:
    return ifnull(
        regexp_replace(value.cast("string"), suffix_pattern, replacement), lit(UNDATED)
    )
