"""DuckDB reference queries for :mod:`rowpress.jobs.associations`."""

from rowpress.jobs.sql_fragments import document, line, section, format_timestamp

ARTICLES_WITH_AUTHORS = document(
    section(
        line("title", "body", "name"),
        "articles LEFT JOIN authors ON authors.id = author_id",
        "articles.id",
    )
)

_AUTHOR_LINE = line(
    "id",
    "name",
    "coalesce(len(own), 0)",
    "own[1].title",
    format_timestamp("own[1].created"),
    "own[2].title",
    "own[3].title",
)

AUTHORS_WITH_NEWEST_ARTICLES = f"""
    SELECT id, {_AUTHOR_LINE} AS line
    FROM authors LEFT JOIN (
        SELECT author_id, list(struct_pack(title, created) ORDER BY created DESC NULLS LAST, id) AS own
        FROM articles GROUP BY author_id
    ) ON author_id = id
"""

_PRICE = "CASE WHEN isfinite(l_extendedprice) THEN l_extendedprice::VARCHAR::DECIMAL(38, 2) END"
_ORDER_LINE = line(
    "l_orderkey",
    "l_linenumber",
    format_timestamp("l_shipdate"),
    _PRICE,
    "o_orderpriority",
    "c_name",
    "n_name",
    "p_name",
    "s_name",
)

FLAT_ORDER_LINES = f"""
    SELECT l_orderkey, {_ORDER_LINE} AS line
    FROM lineitem
    LEFT JOIN orders ON o_orderkey = l_orderkey
    LEFT JOIN customer ON c_custkey = o_custkey
    LEFT JOIN nation ON n_nationkey = c_nationkey
    LEFT JOIN part ON p_partkey = l_partkey
    LEFT JOIN supplier ON s_suppkey = l_suppkey
"""

_POSTS_WITH_HIERARCHY = """
    posts LEFT JOIN (
        WITH RECURSIVE tree AS (
            SELECT id, id AS root_id, title AS root_title, 0 AS depth, [id] AS path
            FROM posts WHERE NOT EXISTS (SELECT 1 FROM posts parent WHERE parent.id = posts.parent_id)
            UNION ALL
            SELECT posts.id, root_id, root_title, depth + 1, list_append(path, posts.id)
            FROM posts JOIN tree ON tree.id = posts.parent_id
        ) SELECT * FROM tree
    ) USING (id)
"""

POSTS_WITH_ROOTS = f"""
    SELECT id, root_id, depth, {line("id", "title", "depth", "root_id", "root_title")} AS line FROM {_POSTS_WITH_HIERARCHY}
"""

THREADS_IN_READING_ORDER = document(
    section(
        line("id", "parent_id", "depth", "title"),
        _POSTS_WITH_HIERARCHY,
        "path NULLS LAST, id",
    )
)
