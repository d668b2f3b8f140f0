"""DuckDB reference queries for :mod:`rowpress.jobs.changes`."""

from rowpress.jobs.sql_fragments import content, line, month_label, format_timestamp

CHANGE_LINE = line(
    "change_id", "article_id", "op", format_timestamp("changed_at"), "title"
)

LATEST_CHANGES = """(
    SELECT * FROM article_changes
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY changed_at DESC, change_id DESC) = 1
)"""

_MERGED_ARTICLES = f"""(
    SELECT * FROM articles WHERE id NOT IN (SELECT article_id FROM article_changes)
    UNION ALL
    SELECT article_id, author_id, title, body, published, created FROM {LATEST_CHANGES} WHERE op <> 'delete'
)"""

CHANGES_BY_RUN = f"""
    SELECT run_no, row_number() OVER (PARTITION BY run_no ORDER BY changed_at, change_id) AS record_no,
           {CHANGE_LINE} AS line
    FROM (SELECT DISTINCT *, if(received_at < TIMESTAMP '2025-01-15', 1, 2) AS run_no FROM article_changes)
"""

_ARTICLE_LINE = line("id", "title", "body", "published")

NET_DELTA = f"""
    SELECT id, CASE WHEN was IS NULL THEN 'added' WHEN became IS NULL THEN 'removed' ELSE 'changed' END AS kind,
           coalesce(became, was) AS line
    FROM (SELECT id, {_ARTICLE_LINE} AS was FROM articles)
    FULL JOIN (SELECT id, {_ARTICLE_LINE} AS became FROM {_MERGED_ARTICLES}) USING (id)
    WHERE was IS DISTINCT FROM became
"""

_PERIOD_CONTENT = content(line("id", "title", "published"), "id")
_PERIOD_FILE = (
    f"{month_label('created')} AS period, count(*) AS n, md5({_PERIOD_CONTENT}) AS md5"
)

REFRESHED_MONTHS = f"""
    SELECT period,
           CASE WHEN was.md5 IS NULL THEN 'created' WHEN became.md5 IS NULL THEN 'removed'
                WHEN was.md5 = became.md5 THEN 'kept' ELSE 'rewritten' END AS outcome,
           coalesce(became.n, 0) AS n_records, became.md5
    FROM (SELECT {_PERIOD_FILE} FROM articles GROUP BY period) was
    FULL JOIN (SELECT {_PERIOD_FILE} FROM {_MERGED_ARTICLES} GROUP BY period) became USING (period)
"""
