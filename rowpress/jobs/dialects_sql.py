"""DuckDB SQL for the results of :mod:`rowpress.jobs.dialects`."""

from rowpress.jobs.sql_fragments import (
    LF,
    BOM,
    document,
    format_boolean,
    line,
    section,
    format_timestamp,
)

_ARTICLE_COLUMNS = ("id", "title", "body")


def _dialect_variants_query(
    table: str, columns: tuple[str, ...], **dialects: dict[str, str]
) -> str:
    line_exprs = ", ".join(
        f"{line(*columns, **options)} AS {name}" for name, options in dialects.items()
    )
    return f"SELECT id, {line_exprs} FROM {table}"


NULL_TOKENS = _dialect_variants_query(
    "posts",
    ("id", "title", "hits", format_boolean("pinned")),
    line_null={"null": "NULL"},
    line_not_set={"null": "not set"},
    line_zero={"null": "0"},
)

LINE_BREAK_TOKENS = _dialect_variants_query(
    "articles",
    _ARTICLE_COLUMNS,
    line_removed={"newline": ""},
    line_escaped={"newline": r"\n"},
    line_crlf={"newline": "\r\n"},
)

DELIMITERS = _dialect_variants_query(
    "articles",
    ("id", "author_id", "title", "published"),
    line_tab={"delimiter": "\t"},
    line_semicolon={"delimiter": ";"},
    line_pipe={"delimiter": "|"},
)

QUOTING_STYLES = _dialect_variants_query(
    "articles",
    _ARTICLE_COLUMNS,
    line_single={"quote": "'"},
    line_standard={"escape": ""},
)

UNQUOTED_LINES = _dialect_variants_query(
    "articles",
    (*_ARTICLE_COLUMNS, format_timestamp("created")),
    line_comma={"quote": ""},
    line_bars={"quote": "", "delimiter": "||"},
)

TERMINATED_RECORDS = f"""
    SELECT id,
           replace(record, {LF}, chr(13) || {LF}) AS record_crlf,
           replace(record, {LF}, '~') AS record_tilde,
           replace(record, {LF}, '<EOL>') AS record_tag,
           replace(record, {LF}, '') AS record_none
    FROM (SELECT id, {line(*_ARTICLE_COLUMNS)} || {LF} AS record FROM articles)
"""

_GROUPED_TIP = """
    CASE WHEN tip < 0 THEN '-' ELSE '' END
    || replace(format('{:,}', trunc(abs(tip))::BIGINT), ',', '.') || ',' || right(tip::VARCHAR, 2)
"""
_DECIMAL_COMMA_LINE = line(
    "id",
    "title",
    "strftime(created, '%d.%m.%Y %H:%M')",
    "strftime(expires, '%d.%m.%Y')",
    _GROUPED_TIP,
    delimiter=";",
)

DECIMAL_COMMA_POSTS = f"SELECT id, {_DECIMAL_COMMA_LINE} AS line FROM posts"

FORMULA_ESCAPED_POSTS = rf"""
    SELECT id, guarded, {line("id", "CASE WHEN guarded THEN chr(39) || title ELSE title END", "hits", "tip")} AS line
    FROM (SELECT *, coalesce(regexp_matches(title, '^[-=+@\t\r]'), false) AS guarded FROM posts)
"""

_FEED_LINES = document(
    section(line(*_ARTICLE_COLUMNS, delimiter="\t", newline=r"\r\n"), "articles", "id")
)

TAB_FEED_BYTES = f"""
    SELECT record_no, hex(encode(CASE record_no WHEN 1 THEN {BOM} ELSE '' END || line || '~')) AS bytes_hex
    FROM ({_FEED_LINES})
"""
