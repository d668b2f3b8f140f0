"""Jobs that select, flatten, format and compute the fields of a record."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, array_join, col, lit, size, zeroifnull

from rowpress import (
    Dataset,
    Dialect,
    Document,
    Spread,
    linked_documents,
    python_cell,
    write_parts,
    write_parts_together,
)
from rowpress.functions.cells import replace_line_breaks
from rowpress.sources.tables import read_table
from rowpress.storage import PathLike, resolve_target_folder

EXPLICIT_NULL_DIALECT = Dialect(null="NULL")


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the same fields from authors, articles and posts. Missing fields emit a warning and are null.

    Fields can be reordered or repeated, and names are case-sensitive. Returns ``dataset``, ``id`` and ``line``.
    """
    fields = ["title", "id", "name", "id", "Title"]
    line_dfs = (
        Dataset(read_table(spark, data_dir, name), fields).lines(
            lit(name).alias("dataset"), "id"
        )
        for name in ("authors", "articles", "posts")
    )
    return reduce(DataFrame.union, line_dfs)


def export_nested_records(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Flatten the nested account and item structs in ``user_items`` and export them as CSV.

    A null at any level of a path yields an empty cell without dropping the record. Returns ``record_no`` and
    ``line`` read back from the output.
    """
    fields = [
        ("account.id", "%d"),
        "account.username",
        "account.created",
        "item.name",
        "item.type",
    ]
    items = Dataset(
        read_table(spark, data_dir, "user_items"), fields, order_by="record_id"
    )
    return write_parts(Document(items), resolve_target_folder(spark, target)).lines()


def export_nested_tables(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Export nested ``user_items`` records as normalized relational tables, without an explicit field list.

    Scalar fields go to the ``user_items`` document, and each array or map to a child document keyed by
    ``record_id``. Returns ``document``, ``record_no`` and ``line`` read back from the output.
    """
    documents = linked_documents(
        read_table(spark, data_dir, "user_items"), "user_items", key="record_id"
    )
    output_dir = resolve_target_folder(spark, target)
    outputs = write_parts_together(
        {output_dir / name: document for name, document in documents.items()}
    ).values()
    line_dfs = (
        output.lines().select(lit(name).alias("document"), "*")
        for name, output in zip(documents, outputs)
    )
    return reduce(DataFrame.union, line_dfs)


def export_map_records(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Export the values of each item's attribute map as one record, in map entry order.

    Keys are not written or aligned across records, and items with no attributes are skipped. Returns
    ``record_no`` and ``line`` read back from the output.
    """
    attributes = Dataset(
        read_table(spark, data_dir, "user_items"),
        [Spread("attrs")],
        order_by="record_id",
    )
    return write_parts(
        Document(attributes), resolve_target_folder(spark, target)
    ).lines()


def flatten_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract values from structs, arrays and maps by dotted path. Unresolved paths yield null.

    Dots are always path separators and wildcards are not supported, so the last two paths never match.
    Returns ``record_id`` and ``line``.
    """
    paths = [
        "account.address.city",
        "account.address.zip",
        "tags.0",
        "tags.2",
        "parcels.1.sku",
        "parcels.1.qty",
        "attrs.color",
        "attrs.0",
        "attrs.ship.via",
        "tags.{n}",
    ]
    return Dataset(read_table(spark, data_dir, "user_items"), paths).lines("record_id")


def skip_empty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render variable-length positional records, skipping only those with no cells.

    Records are not padded to a common length. Returns ``row_id``, ``n_cells`` and ``line``.
    """
    records = Dataset(read_table(spark, data_dir, "dataset_rows"), [Spread("cells")])
    return records.lines("row_id", size("cells").alias("n_cells"))


def stringify_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize one column of each scalar type in the posts table to text.

    The output is independent of the session time zone and locale. Returns ``id`` and ``line``.
    """
    fields = ["id", "created", "expires", "hits", "tip", "pinned", "score"]
    return Dataset(read_table(spark, data_dir, "posts"), fields).lines("id")


def format_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format post fields with printf-style patterns for padding, sign, radix and decimal precision.

    Formatting runs before null substitution, so only the last field can be ``NULL``. Returns ``id`` and
    ``line``.
    """
    fields = [
        ("id", "%012d"),
        ("hits", "%+d"),
        ("hits", "%x"),
        ("tip", "$%.2f"),
        ("tip", "%d"),
        ("hits", "%.2f"),
        ("title", "%-12.12s"),
        "hits",
    ]
    return Dataset(read_table(spark, data_dir, "posts"), fields).lines(
        "id", dialect=EXPLICIT_NULL_DIALECT
    )


def format_loose_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce mixed text and numeric values to integers: ``12 pcs`` becomes 12 and ``n/a`` becomes 0.

    This allows manually entered columns to be exported as integers without parse errors. Returns ``row_id``
    and ``line``.
    """
    fields = [("cells.0", "%d"), ("cells.1", "%d"), ("cells.2", "%d")]
    return Dataset(read_table(spark, data_dir, "dataset_rows"), fields).lines("row_id")


def export_fixed_width(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Export posts as 83-character fixed-width records, with no delimiters or quoting.

    Intended for consumers that parse fields by position. Returns ``id`` and ``line`` read back from the output.
    """
    single_line_title = replace_line_breaks(col("title"), " ")
    fields = [
        ("id", "%20d"),
        (single_line_title, "%-30.30s"),
        ("created", "%8s"),
        ("hits", "%11d"),
        ("tip", "%14.2f"),
    ]
    posts = Dataset(read_table(spark, data_dir, "posts"), fields, order_by="id")
    document = Document(
        posts, dialect=Dialect(delimiter="", quote="", timestamp_format="yyyyMMdd")
    )
    return write_parts(
        document, resolve_target_folder(spark, target), keys=["id"]
    ).keyed_lines()


def computed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a nested field alongside fields computed from the record by Spark expressions and Python code.

    Computed fields use the same null token and quoting as source fields. Returns ``record_id`` and ``line``.
    """
    fields = [
        "account.username",
        python_cell(owned_name, reads=["item"]),
        shipped_value,
        lambda record: array_join(record["tags"], "|"),
    ]
    return Dataset(read_table(spark, data_dir, "user_items"), fields).lines(
        "record_id", dialect=EXPLICIT_NULL_DIALECT
    )


def owned_name(record: dict) -> str:
    """Return the item name prefixed with ``my-``, treating a missing name as an empty string."""
    return "my-" + ((record["item"] or {}).get("name") or "")


def shipped_value(record: Column) -> Column:
    """Return the item price times the total quantity across its parcels, or null if the price is null."""
    total_quantity = aggregate(
        record["parcels"]["qty"],
        lit(0).cast("bigint"),
        lambda total, qty: total + zeroifnull(qty),
    )
    return record["item"]["price"] * zeroifnull(total_quantity)
