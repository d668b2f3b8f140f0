"""DuckDB SQL fragments for the ``*_sql`` modules, which define expected job results independently of Spark."""

from __future__ import annotations

LF = "chr(10)"
BOM = "chr(65279)"


def text(value: str) -> str:
    """Quote a value as a SQL string literal."""
    return "'" + value.replace("'", "''") + "'"


def format_timestamp(value: str) -> str:
    """Return SQL that formats a timestamp for export."""
    return f"strftime({value}, '%Y-%m-%d %H:%M:%S')"


def month_label(value: str) -> str:
    """Return SQL that formats a timestamp as ``YYYY-MM``, or ``undated`` if it is null."""
    return f"coalesce(strftime({value}, '%Y-%m'), 'undated')"


def format_boolean(value: str) -> str:
    """Return SQL that formats true as ``1`` and false as an empty string."""
    return f"CASE {value} WHEN true THEN '1' WHEN false THEN '' END"


def format_cell(
    value: str,
    delimiter: str = ",",
    quote: str = '"',
    escape: str = "\\",
    newline: str = "\n",
    null: str = "",
) -> str:
    """Return SQL that formats an expression as a CSV cell."""
    coalesced = f"coalesce(CAST({value} AS VARCHAR), {text(null)})"
    normalized = rf"replace(regexp_replace({coalesced}, '\r\n?', {LF}, 'g'), {LF}, {text(newline)})"
    if not quote:
        return normalized
    special_chars = "".join(
        rf"\x{ord(character):02X}"
        for character in delimiter + quote + escape + " \t\r\n"
    )
    escaped = f"replace({normalized}, {text(quote)}, {text(2 * quote)})"
    if escape:
        escaped = (
            f"replace({escaped}, {text(escape + 2 * quote)}, {text(escape + quote)})"
        )
    quoted = f"{text(quote)} || {escaped} || {text(quote)}"
    return f"CASE WHEN regexp_matches({normalized}, '[{special_chars}]') THEN {quoted} ELSE {normalized} END"


def line(*values: str, delimiter: str = ",", **options: str) -> str:
    """Return SQL that formats expressions as a CSV line. ``options`` are passed to :func:`format_cell`."""
    return f"concat_ws({text(delimiter)}, {', '.join(format_cell(value, delimiter, **options) for value in values)})"


def list_line(values: str, delimiter: str = ",") -> str:
    """Return SQL that formats a list of strings as a CSV line."""
    return f"array_to_string([{format_cell('item', delimiter)} FOR item IN {values}], {text(delimiter)})"


def content(record: str, order_by: str, header: str | None = None) -> str:
    """Return an aggregate expression that concatenates a group's records into the full document text."""
    body = f"coalesce(string_agg({record} || {LF}, '' ORDER BY {order_by}), '')"
    return body if header is None else f"{text(header)} || {LF} || {body}"


def section(record: str, source: str = "(VALUES (1))", order_by: str = "NULL") -> str:
    """Return a query that numbers a source's records in sort order. The default source yields one literal record."""
    return f"SELECT row_number() OVER (ORDER BY {order_by}) AS place, {record} AS line FROM {source}"


def document(*sections: str) -> str:
    """Return a query that concatenates the sections in order, selecting ``record_no`` and ``line``."""
    union_sql = " UNION ALL ".join(
        f"SELECT {i} AS section_no, * FROM ({query})"
        for i, query in enumerate(sections)
    )
    return f"SELECT row_number() OVER (ORDER BY section_no, place) AS record_no, line FROM ({union_sql})"
