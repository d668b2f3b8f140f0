"""Write a document together with an index of its record offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length, replace

from rowpress.operators.ordering import add_prefix_sum
from rowpress.plans.document import Document
from rowpress.sinks.parts import write_parts
from rowpress.storage import Location, materialize_table


def write_with_offset_index(
    document: Document, folder: Location, key: str
) -> DataFrame:
    """Write part files to ``document`` and a Parquet table to ``index``, and return that table.

    The table has the key, ``byte_offset``, ``n_bytes`` and ``first_line`` (1-based) of each data record.
    Positions are relative to the whole document, and line numbers include newlines embedded in cells.
    """
    record = document.record()
    n_lines = octet_length(record) - octet_length(replace(record, lit("\n")))
    written = write_parts(
        document, folder / "document", keys=[key, n_lines.alias("n_lines")]
    )
    n_header_lines = document.dialect.charset.decode(document.framing().opening).count(
        "\n"
    )
    index_df = add_prefix_sum(
        written.index(),
        "n_lines",
        "lines_before",
        block="part_no",
        order_by="record_no",
    )
    first_line = col("lines_before") + n_header_lines + 1
    return materialize_table(
        index_df.select(key, "byte_offset", "n_bytes", first_line.alias("first_line")),
        folder / "index",
    )
