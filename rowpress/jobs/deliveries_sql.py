"""DuckDB SQL for the results of :mod:`rowpress.jobs.deliveries`."""

from rowpress.jobs.sql_fragments import (
    LF,
    BOM,
    content,
    line,
    list_line,
    month_label,
    format_timestamp,
)

_ARTICLE_LINES = (
    f"(SELECT id, author_id, {line('id', 'title', 'body')} AS line FROM articles)"
)

FILES_PER_AUTHOR = f"""
    SELECT coalesce(owner::VARCHAR, 'unassigned') || '.csv' AS file_name, n_records,
           strlen(content) AS n_bytes, md5(content) AS md5
    FROM (
        SELECT authors.id AS owner, count(line) AS n_records, {content("line", "lines.id", "id,title,body")} AS content
        FROM authors FULL JOIN {_ARTICLE_LINES} lines ON authors.id = author_id
        GROUP BY owner
    )
"""

_MONTH_CONTENT = content(
    line("id", "article_id", "title", format_timestamp("created")),
    "id",
    "id,article_id,title,created",
)

MONTHLY_CONTENTS = f"""
    SELECT period, n_records, strlen(content) AS n_bytes, md5(content) AS md5
    FROM (
        SELECT {month_label("created")} AS period, count(*) AS n_records, {_MONTH_CONTENT} AS content
        FROM posts GROUP BY period
    )
"""

FILES_PER_REPORT = f"""
    SELECT report_id, CASE WHEN bad_name IS NULL THEN 'written' ELSE 'refused' END AS status, bad_name,
           CASE WHEN bad_name IS NULL THEN n END AS n_records, CASE WHEN bad_name IS NULL THEN md5(content) END AS md5
    FROM (
        SELECT report_id, arg_min(name, dataset_id) FILTER (scalar_value IS NOT NULL) AS bad_name,
               count(line) AS n, {content("line", "dataset_id, row_id")} AS content
        FROM datasets
        LEFT JOIN (SELECT *, {list_line("cells")} AS line FROM dataset_rows WHERE len(cells) > 0) USING (dataset_id)
        GROUP BY report_id
    )
"""

FILES_PER_DATASET = f"""
    SELECT dataset_id, n_records, strlen(content) AS n_bytes, md5(content) AS md5
    FROM (
        SELECT dataset_id, count(line) AS n_records,
               CASE count(line) WHEN 0 THEN '' ELSE {BOM} || {content("line", "row_id", "sep=;")} END AS content
        FROM datasets
        LEFT JOIN (SELECT *, {list_line("cells", ";")} AS line FROM dataset_rows WHERE len(cells) > 0)
            USING (dataset_id)
        WHERE scalar_value IS NULL
        GROUP BY dataset_id
    )
"""

FILES_PER_REQUEST = f"""
    WITH wanted AS (
        SELECT DISTINCT request_id, author_id, download_name,
               coalesce(regexp_extract_all(url_path, '[^/]+')[-1], 'index') AS piece
        FROM export_requests WHERE ends_with(url_path, '.csv') OR accept = 'text/csv'
    )
    SELECT request_id,
           coalesce(nullif(download_name, ''), CASE WHEN ends_with(piece, '.csv') THEN piece ELSE piece || '.csv' END)
               AS file_name,
           count(line) AS n_records, md5({content("line", "id", "id,title,created")}) AS md5
    FROM wanted LEFT JOIN (SELECT *, {line("id", "title", format_timestamp("created"))} AS line FROM articles) USING (author_id)
    GROUP BY request_id, file_name
"""

THOUSAND_RECORD_FILES = f"""
    SELECT (place - 1) // 1000 + 1 AS file_no, arg_min(id, place) AS first_id, arg_max(id, place) AS last_id,
           count(*) AS n_records, md5({content(line("id", "title", "published"), "place", "id,title,published")}) AS md5
    FROM (SELECT *, row_number() OVER (ORDER BY created NULLS LAST, id) AS place FROM articles)
    GROUP BY file_no
"""

AUTHOR_BUNDLES = f"""
    WITH records AS (
        SELECT id AS author_id, 1 AS kind, id, {line("'author'", "id", "name")} AS line FROM authors
        UNION ALL SELECT author_id, 2, id, {line("'article'", "id", "title", "body")} FROM articles
        UNION ALL SELECT author_id, 3, posts.id, {line("'post'", "posts.id", "posts.title", "article_id", "hits")}
        FROM posts JOIN articles ON articles.id = article_id
    )
    SELECT author_id, (place - 1) // 200 + 1 AS file_no, count(*) AS n_records,
           md5({content("line", "place", "kind,id,text")}) AS md5
    FROM (SELECT *, row_number() OVER (PARTITION BY author_id ORDER BY kind, id) AS place FROM records)
    WHERE author_id IN (SELECT id FROM authors)
    GROUP BY author_id, file_no
"""

RECORD_OFFSETS = f"""
    SELECT id, (strlen({BOM} || 'id,title,body' || {LF}) + sum(n_bytes) OVER so_far - n_bytes)::BIGINT AS byte_offset,
           n_bytes, (2 + sum(n_lines) OVER so_far - n_lines)::BIGINT AS first_line
    FROM (SELECT id, strlen(line) + 1 AS n_bytes, len(string_split(line, {LF})) AS n_lines FROM {_ARTICLE_LINES})
    WINDOW so_far AS (ORDER BY id)
"""
