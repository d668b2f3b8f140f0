"""Jobs that profile source data before an export or validate the output files afterwards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rowpress import Dataset, Dialect, Document, FileSet, write_parts
from rowpress.dialect import RFC_4180_QUOTING
from rowpress.jobs.deliveries import export_monthly_archive
from rowpress.operators import audits
from rowpress.operators.verification import (
    check_files,
    verify_round_trip,
    reconcile_uploads,
)
from rowpress.sources.tables import read_table
from rowpress.storage import PathLike, resolve_target_folder

CANDIDATE_DIALECTS = {
    "standard": RFC_4180_QUOTING,
    "one line each": Dialect(newline=r"\n"),
    "bare tabs": Dialect(delimiter="\t", quote=""),
    "tilde ends": Dialect(newline=" ", eol="~"),
}


def audit_dialect_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each text column that are unsafe or ambiguous in some CSV dialects.

    The counts show which options are safe: no quoting, a tilde terminator, ``NULL`` as the null marker, or
    backslash escaping. Returns one row per ``source_column``.
    """
    columns = ["articles.title", "articles.body", "authors.name", "posts.title"]
    return audits.count_dialect_hazards(_read_text_columns(spark, data_dir, columns))


def profile_cell_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the UTF-8 byte length and cardinality of the exported text columns.

    Consumers use this to size their columns. Returns one row per ``source_column``; the count and the maximum
    are exact.
    """
    return audits.cell_widths(
        _read_text_columns(
            spark, data_dir, ["articles.title", "articles.body", "posts.title"]
        )
    )


def audit_charset_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the article characters that cannot be encoded in each of four non-Unicode charsets.

    This shows what a lenient export would replace with ``?``. Returns ``csv_encoding``, ``code_point``,
    ``n_occurrences``, ``n_articles`` and ``first_id`` (the first affected article).
    """
    encodings = ["US-ASCII", "ISO-8859-1", "Windows-1252", "SJIS"]
    unencodable = audits.find_unencodable_characters(
        read_table(spark, data_dir, "articles"), "id", ["title", "body"], encodings
    )
    return unencodable.withColumnsRenamed(
        {"n_rows": "n_articles", "first_key": "first_id"}
    )


def audit_row_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each dataset's field counts to detect ragged rows before delivery.

    Returns one row per ``dataset_id`` with its most common and maximum widths and counts of records that differ.
    """
    return audits.profile_row_widths(
        read_table(spark, data_dir, "dataset_rows"), "dataset_id", "cells"
    )


def estimate_export_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of the article export in three encodings, without sorting or writing it.

    Useful for planning storage and transfer. Returns ``csv_encoding``, ``n_records`` and ``est_bytes``.
    """
    articles = Dataset(read_table(spark, data_dir, "articles"), ["id", "title", "body"])
    return audits.measure_export_sizes(
        articles, ["UTF-8", "UTF-16LE", "ISO-8859-1"]
    ).withColumnRenamed("n_bytes", "est_bytes")


def compare_dialects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate dialects by article export size and the number of records a line-based reader would split.

    Returns ``dialect``, ``n_records``, ``n_bytes`` and ``n_multiline``.
    """
    articles = Dataset(read_table(spark, data_dir, "articles"), ["id", "title", "body"])
    return audits.dialect_costs(articles, CANDIDATE_DIALECTS)


def verify_delivered_files(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Write the monthly post archive, then decompress each file and validate it against the manifest.

    Run before delivering the archive. Returns ``file_name``, ``n_records``, ``md5`` and ``finding``.
    """
    folder = resolve_target_folder(spark, target)
    export_monthly_archive(spark, data_dir, folder)
    return check_files(FileSet(spark, folder)).select(
        "file_name", "n_records", "md5", "finding"
    )


def reconcile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile previously delivered files against their manifests to identify those that must be resent.

    Returns each ``delivery_id`` and ``path`` with its ``finding``, the ``file_id`` to use and ``n_uploads``.
    """
    uploads, manifest = (
        read_table(spark, data_dir, name)
        for name in ("delivered_files", "delivery_manifest")
    )
    return reconcile_uploads(uploads, manifest, ["delivery_id", "path"])


def round_trip_check(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Export the articles as standard CSV, read them back, and check whether each article's text is unchanged.

    CSV cannot represent nulls, and carriage returns are normalised. Returns the parsed ``id``, ``title`` and
    ``body``, and an ``intact`` flag.
    """
    articles = read_table(spark, data_dir, "articles")
    fields = ["id", "title", "body"]
    document = Document(
        Dataset(articles, fields, order_by="id"),
        header=fields,
        dialect=RFC_4180_QUOTING,
    )
    return verify_round_trip(
        write_parts(document, resolve_target_folder(spark, target)),
        articles,
        "id",
        ["title", "body"],
    )


def _read_text_columns(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    column_refs = {name: name.split(".") for name in names}
    return {
        name: read_table(spark, data_dir, table).select(column)
        for name, (table, column) in column_refs.items()
    }
