"""DuckDB SQL for the results of :mod:`rowpress.jobs.fields`."""

from rowpress.jobs.sql_fragments import (
    document,
    line,
    list_line,
    section,
    format_timestamp,
    text,
)

SHARED_FIELD_LIST = f"""
    SELECT 'authors' AS dataset, id, {line("NULL", "id", "name", "id", "NULL")} AS line FROM authors
    UNION ALL SELECT 'articles', id, {line("title", "id", "NULL", "id", "NULL")} FROM articles
    UNION ALL SELECT 'posts', id, {line("title", "id", "NULL", "id", "NULL")} FROM posts
"""

FLAT_SHOP_RECORDS = document(
    section(
        line(
            "coalesce(account.id, 0)",
            "account.username",
            format_timestamp("account.created"),
            "item.name",
            "item.type",
        ),
        "user_items",
        "record_id",
    )
)

ATTRIBUTE_VALUES = document(
    section(
        list_line("map_values(attrs)"),
        "user_items WHERE cardinality(attrs) > 0",
        "record_id",
    )
)

_SCALAR_PATHS = """record_id account.id account.username account.created account.address.city account.address.zip
    item.name item.type item.price""".split()


def _document_with_header(name: str, header: str, records_sql: str) -> str:
    return f"SELECT {text(name)} AS document, * FROM ({document(section(text(header)), records_sql)})"


def _exploded_section(array_expr: str, *cell_exprs: str) -> str:
    source = f"(SELECT record_id, unnest({array_expr}) AS one, unnest(range(len({array_expr}))) AS number FROM user_items)"
    return section(
        line("record_id", "number", *cell_exprs), source, "record_id, number"
    )


_SCALAR_LINE = line(
    *(
        format_timestamp(path) if path.endswith("created") else path
        for path in _SCALAR_PATHS
    )
)
_ATTRIBUTES = _exploded_section("map_entries(attrs)", "one.key", "one.value")

LINKED_SHOP_DOCUMENTS = f"""
    {_document_with_header("user_items", ",".join(_SCALAR_PATHS), section(_SCALAR_LINE, "user_items", "record_id"))}
    UNION ALL {_document_with_header("tags", "record_id,position,value", _exploded_section("tags", "one"))}
    UNION ALL {_document_with_header("parcels", "record_id,position,sku,qty", _exploded_section("parcels", "one.sku", "one.qty"))}
    UNION ALL {_document_with_header("attrs", "record_id,position,key,value", _ATTRIBUTES)}
"""

_NESTED_PATHS_LINE = line(
    "account.address.city",
    "account.address.zip",
    "tags[1]",
    "tags[3]",
    "parcels[2].sku",
    "parcels[2].qty",
    "attrs['color']",
    "attrs['0']",
    "NULL",
    "NULL",
)

VALUES_AT_PATHS = f"SELECT record_id, {_NESTED_PATHS_LINE} AS line FROM user_items"

POSITIONAL_RECORDS = f"""
    SELECT row_id, len(cells)::INTEGER AS n_cells, {list_line("cells")} AS line FROM dataset_rows WHERE len(cells) > 0
"""

_FORMATTED_LINE = line(
    "printf('%012d', id)",
    "printf('%+d', coalesce(hits, 0))",
    "lower(hex(coalesce(hits, 0)::BIGINT))",
    "'$' || coalesce(tip, 0.00)",
    "trunc(coalesce(tip, 0.00))::BIGINT",
    "coalesce(hits, 0) || '.00'",
    "rpad(coalesce(title, ''), 12, ' ')",
    "hits",
    null="NULL",
)

FORMATTED_POSTS = f"SELECT id, {_FORMATTED_LINE} AS line FROM posts"

FIXED_WIDTH_POSTS = r"""
    SELECT id,
           lpad(id::VARCHAR, 20, ' ')
           || rpad(regexp_replace(coalesce(title, ''), '\r\n|\r|\n', ' ', 'g'), 30, ' ')
           || coalesce(strftime(created, '%Y%m%d'), repeat(' ', 8))
           || lpad(coalesce(hits, 0)::VARCHAR, 11, ' ')
           || lpad(coalesce(tip, 0.00)::VARCHAR, 14, ' ') AS line
    FROM posts
"""

_COMPUTED_LINE = line(
    "account.username",
    "concat('my-', item.name)",
    "item.price::DECIMAL(38, 2) * coalesce(list_sum([parcel.qty FOR parcel IN parcels]), 0)::BIGINT",
    "CASE WHEN tags IS NOT NULL THEN coalesce(list_aggregate(tags, 'string_agg', '|'), '') END",
    null="NULL",
)

COMPUTED_SHOP_CELLS = f"SELECT record_id, {_COMPUTED_LINE} AS line FROM user_items"
