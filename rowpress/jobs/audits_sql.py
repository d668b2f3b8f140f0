"""DuckDB reference queries for :mod:`rowpress.jobs.audits`."""

from rowpress.jobs.deliveries_sql import MONTHLY_CONTENTS
from rowpress.jobs.sql_fragments import LF, line

_HAZARD_COUNTS = r"""
    count(*) AS n_cells,
    count(*) FILTER (cell IS NULL) AS n_null,
    count(*) FILTER (cell = '') AS n_empty,
    count(*) FILTER (regexp_matches(cell, '[,"\\ \t\r\n]')) AS n_quoted,
    count(*) FILTER (regexp_matches(cell, '[\r\n]')) AS n_multiline,
    count(*) FILTER (regexp_matches(cell, '[,\r\n]')) AS n_unsafe_unquoted,
    count(*) FILTER (regexp_matches(cell, '\\("|\z)')) AS n_backslash_risk,
    count(*) FILTER (contains(cell, '~')) AS n_tilde,
    count(*) FILTER (cell = 'NULL') AS n_null_lookalike
"""

DIALECT_HAZARDS = f"""
    SELECT 'articles.title' AS source_column, {_HAZARD_COUNTS} FROM (SELECT title AS cell FROM articles)
    UNION ALL SELECT 'articles.body', {_HAZARD_COUNTS} FROM (SELECT body AS cell FROM articles)
    UNION ALL SELECT 'authors.name', {_HAZARD_COUNTS} FROM (SELECT name AS cell FROM authors)
    UNION ALL SELECT 'posts.title', {_HAZARD_COUNTS} FROM (SELECT title AS cell FROM posts)
"""

ROW_WIDTHS = """
    WITH widths AS (SELECT dataset_id, nullif(len(cells), 0)::INTEGER AS width FROM dataset_rows),
    usual AS (
        SELECT dataset_id, width AS usual_width FROM widths WHERE width IS NOT NULL GROUP BY dataset_id, width
        QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY count(*) DESC, width) = 1
    )
    SELECT dataset_id, count(width) AS n_records, count(*) - count(width) AS n_skipped, usual_width,
           max(width) AS max_width, count(*) FILTER (width < usual_width) AS n_shorter,
           count(*) FILTER (width > usual_width) AS n_longer
    FROM widths LEFT JOIN usual USING (dataset_id)
    GROUP BY dataset_id, usual_width
"""

EXPORT_SIZES = rf"""
    SELECT unnest(['UTF-8', 'UTF-16LE', 'ISO-8859-1']) AS csv_encoding, n_records,
           coalesce(unnest([bytes, 2 * units, points]), 0)::BIGINT AS est_bytes
    FROM (
        SELECT count(*) AS n_records, sum(strlen(record)) AS bytes, sum(length(record)) AS points,
               sum(length(regexp_replace(record, '[^\x00-\x{{FFFF}}]', '..', 'g'))) AS units
        FROM (SELECT {line("id", "title", "body")} || {LF} AS record FROM articles)
    )
"""

_ARTICLE_COLUMNS = ("id", "title", "body")
_ESCAPED_NEWLINE_LINE = line(*_ARTICLE_COLUMNS, newline=r"\n")
_UNQUOTED_TSV_LINE = line(*_ARTICLE_COLUMNS, delimiter="\t", quote="")

DIALECT_COSTS = f"""
    SELECT dialect, count(line) AS n_records, coalesce(sum(strlen(line) + 1), 0)::BIGINT AS n_bytes,
           count(*) FILTER (contains(line, eol)) AS n_multiline
    FROM (VALUES ('standard', {LF}), ('one line each', {LF}), ('bare tabs', {LF}), ('tilde ends', '~')) d(dialect, eol)
    LEFT JOIN (
        SELECT 'standard' AS dialect, {line(*_ARTICLE_COLUMNS, escape="")} AS line FROM articles
        UNION ALL SELECT 'one line each', {_ESCAPED_NEWLINE_LINE} FROM articles
        UNION ALL SELECT 'bare tabs', {_UNQUOTED_TSV_LINE} FROM articles
        UNION ALL SELECT 'tilde ends', {line(*_ARTICLE_COLUMNS, newline=" ")} FROM articles
    ) USING (dialect)
    GROUP BY dialect
"""

VERIFIED_ARCHIVE = f"""
    SELECT period || '/posts.csv.gz' AS file_name, n_records, md5, 'intact' AS finding FROM ({MONTHLY_CONTENTS})
"""

ROUND_TRIP_ARTICLES = rf"""
    SELECT id,
           regexp_replace(coalesce(articles.title, ''), '\r\n?', {LF}, 'g') AS title,
           regexp_replace(coalesce(articles.body, ''), '\r\n?', {LF}, 'g') AS body,
           coalesce(NOT contains(articles.title || articles.body, chr(13)), false) AS intact
    FROM articles
"""
