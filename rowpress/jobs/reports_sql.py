"""DuckDB reference queries for the jobs in :mod:`rowpress.jobs.reports`."""

from rowpress.jobs.sql_fragments import document, line, list_line, month_label, section

_ORDER_RECORDS = f"""(
    SELECT o_orderkey, 0 AS kind, NULL AS l_linenumber, NULL AS l_partkey, NULL AS l_returnflag,
           {line("'H'", "o_orderkey", "o_orderstatus", "o_orderpriority")} AS entry
    FROM orders
    UNION ALL
    SELECT o_orderkey, 1, l_linenumber, l_partkey, l_returnflag,
           {line("'D'", "l_linenumber", "l_partkey", "l_returnflag")}
    FROM lineitem JOIN orders ON o_orderkey = l_orderkey
)"""

ORDERS_WITH_LINES = document(
    section(
        "entry",
        _ORDER_RECORDS,
        "o_orderkey, kind, l_linenumber NULLS LAST, l_partkey NULLS LAST, l_returnflag NULLS LAST",
    ),
    section(
        line("'T'", "count(*) FILTER (kind = 0)", "count(*) FILTER (kind = 1)"),
        _ORDER_RECORDS,
    ),
)

_TIPS = "(SELECT author_id, posts.* FROM posts LEFT JOIN articles ON articles.id = article_id)"
_TIP_AGGREGATES = ("count(*)", "NULL", "coalesce(sum(tip), 0.00)")
_STATEMENT = f"""(
    SELECT author_id, 0 AS kind, id, {line("author_id", "id", "title", "tip")} AS entry FROM {_TIPS}
    UNION ALL
    SELECT author_id, 1, NULL, {line("'Subtotal'", *_TIP_AGGREGATES)} FROM {_TIPS} GROUP BY author_id
)"""

TIPS_WITH_SUBTOTALS = document(
    section("entry", _STATEMENT, "author_id NULLS LAST, kind, id"),
    section(line("'Total'", *_TIP_AGGREGATES), "posts"),
)

_MONTH_COUNTS = """
    [len(list_filter(own, lambda one: one = heading))::VARCHAR FOR heading IN headings] || [len(own)::VARCHAR]
"""
_CROSSTAB = document(
    section(list_line("['id', 'name'] || headings || ['total']"), "overall"),
    section(list_line(f"[id::VARCHAR, name] || {_MONTH_COUNTS}"), "per_author", "id"),
    section(list_line(f"['Totals', NULL] || {_MONTH_COUNTS}"), "overall"),
)

ARTICLES_BY_AUTHOR_AND_MONTH = f"""
    WITH counted AS (
        SELECT author_id, {month_label("created")} AS period
        FROM articles WHERE created IS NOT NULL AND author_id IN (SELECT id FROM authors)
    ), overall AS (
        SELECT coalesce(list(period), []) AS own, list_sort(list_distinct(own)) AS headings FROM counted
    ), per_author AS (
        SELECT id, name, (SELECT headings FROM overall) AS headings,
               (SELECT coalesce(list(period), []) FROM counted WHERE author_id = id) AS own
        FROM authors
    ) {_CROSSTAB}
"""

_ATTRIBUTE_TABLE = document(
    section(list_line("['record_id'] || headings"), "found"),
    section(
        list_line("[record_id::VARCHAR] || [attrs[heading] FOR heading IN headings]"),
        "(SELECT *, (SELECT headings FROM found) AS headings FROM user_items)",
        "record_id",
    ),
)

ONE_COLUMN_PER_ATTRIBUTE = f"""
    WITH found AS (
        SELECT list_sort(coalesce(list(DISTINCT name), [])) AS headings
        FROM (SELECT unnest(map_keys(attrs)) AS name FROM user_items)
    ) {_ATTRIBUTE_TABLE}
"""
