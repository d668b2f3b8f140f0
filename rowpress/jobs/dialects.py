"""Export jobs for custom CSV dialects: delimiters, quoting, null tokens, line endings and regional formats."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowpress import (
    Dataset,
    Dialect,
    Document,
    export_each,
    write_file,
    write_parts,
    write_parts_together,
)
from rowpress.dialect import RFC_4180_QUOTING
from rowpress.functions.cells import looks_like_formula
from rowpress.functions.literals import create_small_dataframe
from rowpress.plans.profiles import PROFILE_ENCODINGS, iter_profile_groups
from rowpress.sources.tables import read_table
from rowpress.storage import PathLike, resolve_target_folder

TAB_FEED_DIALECT = Dialect(delimiter="\t", newline=r"\r\n", eol="~", bom=True)
SPREADSHEET_DIALECT = Dialect(
    delimiter=";", eol="\r\n", bom=True, separator_hint=True, encoding="UTF-16LE"
)
DECIMAL_COMMA_DIALECT = Dialect(
    delimiter=";",
    timestamp_format="dd.MM.yyyy HH:mm",
    date_format="dd.MM.yyyy",
    decimal_mark=",",
    thousands_mark=".",
)


def null_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each post with three different null tokens. Empty strings, zero and false are unchanged.

    A null token lets consumers distinguish nulls from empty strings. Returns ``id`` and one line per token.
    """
    posts = Dataset(
        read_table(spark, data_dir, "posts"), ["id", "title", "hits", "pinned"]
    )
    tokens = {"line_null": "NULL", "line_not_set": "not set", "line_zero": "0"}
    return _render_dialect_variants(
        posts, {name: Dialect(null=token) for name, token in tokens.items()}
    )


def replace_newlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each article with embedded newlines removed, escaped, or normalized to CRLF.

    The first two keep each record on one physical line. Returns ``id`` and one line per variant.
    """
    articles = Dataset(read_table(spark, data_dir, "articles"), ["id", "title", "body"])
    tokens = {"line_removed": "", "line_escaped": r"\n", "line_crlf": "\r\n"}
    return _render_dialect_variants(
        articles, {name: Dialect(newline=token) for name, token in tokens.items()}
    )


def custom_delimiter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each article with tab, semicolon and pipe delimiters, quoting values that contain the active one.

    The other two characters are treated as ordinary text, except that tabs always require quoting. Returns
    ``id`` and one line per delimiter.
    """
    articles = Dataset(
        read_table(spark, data_dir, "articles"),
        ["id", "author_id", "title", "published"],
    )
    delimiters = {"line_tab": "\t", "line_semicolon": ";", "line_pipe": "|"}
    return _render_dialect_variants(
        articles,
        {name: Dialect(delimiter=delimiter) for name, delimiter in delimiters.items()},
    )


def quote_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each article with single quotes and with RFC 4180 quoting, which treats backslashes as literals.

    Cells are quoted only when necessary. Returns ``id``, ``line_single`` and ``line_standard``.
    """
    articles = Dataset(read_table(spark, data_dir, "articles"), ["id", "title", "body"])
    return _render_dialect_variants(
        articles, {"line_single": Dialect(quote="'"), "line_standard": RFC_4180_QUOTING}
    )


def unquoted_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each article with quoting disabled, which also allows multi-character delimiters.

    Intended for consumers that simply split on the delimiter; delimiters inside values are not escaped.
    Returns ``id``, ``line_comma`` and ``line_bars``.
    """
    articles = Dataset(
        read_table(spark, data_dir, "articles"), ["id", "title", "body", "created"]
    )
    return _render_dialect_variants(
        articles,
        {
            "line_comma": Dialect(quote=""),
            "line_bars": Dialect(quote="", delimiter="||"),
        },
    )


def line_terminator(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Export articles with four record terminators, sorting only once, and return each record in every variant.

    The terminator also replaces newlines inside cells. Each document is written to its own directory.
    """
    articles = Dataset(
        read_table(spark, data_dir, "articles"), ["id", "title", "body"], order_by="id"
    )
    terminators = {"crlf": "\r\n", "tilde": "~", "tag": "<EOL>", "none": ""}
    documents = {
        name: Document(articles, dialect=Dialect(eol=eol))
        for name, eol in terminators.items()
    }
    output_dir = resolve_target_folder(spark, target)
    write_parts_together(
        {output_dir / name: document for name, document in documents.items()}
    )
    record_columns = (
        document.record().alias(f"record_{name}")
        for name, document in documents.items()
    )
    return articles.rows().select("id", *record_columns)


def export_regional_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render posts with day-first dates and decimal commas.

    The delimiter is a semicolon, so amounts need no quoting. Returns ``id`` and ``line``.
    """
    posts = Dataset(
        read_table(spark, data_dir, "posts"),
        ["id", "title", "created", "expires", "tip"],
    )
    return posts.lines("id", dialect=DECIMAL_COMMA_DIALECT)


def export_formula_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render posts with formula-like titles escaped to prevent CSV injection, and flag the affected rows.

    Titles are untrusted user input. Numeric values are unchanged. Returns ``id``,
    ``guarded`` and ``line``.
    """
    posts = Dataset(
        read_table(spark, data_dir, "posts"), ["id", "title", "hits", "tip"]
    )
    return posts.lines(
        "id",
        looks_like_formula(col("title")).alias("guarded"),
        dialect=Dialect(guard_formulas=True),
    )


def export_tab_feed(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Export articles as a tab-delimited feed with no CR or LF, using escaped newlines and a tilde terminator.

    Returns ``record_no`` and ``bytes_hex`` read back from the output. The first record includes the BOM.
    """
    articles = Dataset(
        read_table(spark, data_dir, "articles"), ["id", "title", "body"], order_by="id"
    )
    return write_parts(
        Document(articles, dialect=TAB_FEED_DIALECT),
        resolve_target_folder(spark, target),
    ).hex_dump()


def export_spreadsheet_file(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Export posts to ``sheet.csv`` in a format that spreadsheet applications open without an import dialog.

    The BOM identifies the encoding and the ``sep=`` line declares the delimiter. Returns ``record_no`` and
    ``bytes_hex``.
    """
    fields = ["id", "title", "created", "tip"]
    posts = Dataset(read_table(spark, data_dir, "posts"), fields, order_by="id")
    document = Document(posts, header=fields, dialect=SPREADSHEET_DIALECT)
    return write_file(
        document, resolve_target_folder(spark, target) / "sheet.csv", indexed=True
    ).hex_dump()


def export_by_profile(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Export articles once per saved profile, using a shared sort, and report the status of each export.

    Profiles configure a consumer's format without code changes. Returns ``profile_id``, ``status``
    (``written``, ``failed`` or ``invalid``), and the ``n_bytes`` and ``md5`` of the document in each
    ``<profile_id>`` directory.
    """
    articles = Dataset(read_table(spark, data_dir, "articles"), order_by="id")
    output_dir = resolve_target_folder(spark, target).require_unused()
    status_rows = []
    for profiles in iter_profile_groups(read_table(spark, data_dir, "export_profiles")):
        exports = {
            output_dir / str(profile_id): options
            for profile_id, options in profiles.items()
        }
        results = export_each(articles, exports, PROFILE_ENCODINGS).values()
        status_rows += [
            {"profile_id": profile_id, **result._asdict()}
            for profile_id, result in zip(profiles, results)
        ]
    return create_small_dataframe(
        spark,
        status_rows,
        "profile_id bigint, status string, n_bytes bigint, md5 string",
    )


def _render_dialect_variants(
    dataset: Dataset, dialects: Mapping[str, Dialect]
) -> DataFrame:
    return (
        dataset.rows()
        .select("id", *map(dataset.line, dialects.values()))
        .toDF("id", *dialects)
    )
