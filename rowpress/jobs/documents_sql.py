"""DuckDB SQL for the results of :mod:`rowpress.jobs.documents`."""

from rowpress.jobs.sql_fragments import (
    content,
    document,
    line,
    list_line,
    section,
    format_timestamp,
    text,
)

ALL_ARTICLES = document(
    section(
        line(
            "id", "author_id", "title", "body", "published", format_timestamp("created")
        ),
        "articles",
        "id",
    )
)

PUBLISHED_NEWEST_FIRST = document(
    section(
        line("id", "author_id", "title", format_timestamp("created")),
        "articles WHERE published = 'Y'",
        "created DESC NULLS LAST, id",
    )
)

AUTHOR_DIRECTORY = document(
    section(text('"Author ID","Name, or ""pen name"""')),
    section(line("id", "name"), "authors", "id"),
)

POSTS_WITH_HEADER_AND_FOOTER = document(
    section(text('"Column 1","Column 2","Column 3"')),
    section(line("title", "hits", "tip"), "posts", "id"),
    section(text("Totals,400,$3000")),
)

POSTS_WITH_TOTALS = document(
    section(text("id,title,hits,tip")),
    section(line("id", "title", "hits", "tip"), "posts", "id"),
    section(
        line(
            "'Totals'", "count(*)", "coalesce(sum(hits), 0)", "coalesce(sum(tip), 0.00)"
        ),
        "posts",
    ),
)

THREE_DATASETS = document(
    section(text("id,text")),
    section(line("id", "name"), "authors", "id"),
    section(
        line("id", "title", "published", format_timestamp("created")), "articles", "id"
    ),
    section(list_line("cells"), "dataset_rows WHERE len(cells) > 0", "row_id"),
    section(text("end")),
)

ARTICLES_GROUPED_BY_AUTHOR = document(
    section(
        "entry",
        """(SELECT id AS author, 0 AS slot, 0 AS article, concat('# ', name) AS entry FROM authors
            UNION ALL
            SELECT author_id, 1, id, concat(id, ';', title) FROM articles WHERE author_id IN (SELECT id FROM authors)
            UNION ALL
            SELECT id, 2, 0, '' FROM authors)""",
        "author, slot, article",
    )
)

POSTS_LISTING = document(
    section(text('"Post ID",Title,Created')),
    section(line("id", "title", format_timestamp("created")), "posts", "id"),
)

_ESCAPED_NEWLINE_CONTENT = content(line("id", "title", "body", newline=r"\r\n"), "id")

ARTICLES_FILE_SUMMARY = f"""
    SELECT 'articles.csv' AS file_name, n_records, strlen(content) AS n_bytes, md5(content) AS md5
    FROM (SELECT count(*) AS n_records, {_ESCAPED_NEWLINE_CONTENT} AS content FROM articles)
"""

ARTICLES_WITH_HEADER_AND_FOOTER = document(
    section(text("id,title,body")),
    section(line("id", "title", "body"), "articles", "id"),
    section(text("end")),
)
