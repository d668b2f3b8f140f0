"""Jobs that process the schemaless JSON feed. The feed contains duplicate rows, so each job deduplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from rowpress import Dataset, Dialect, Spread, csv_line
from rowpress.functions.json_values import is_object_payload, with_parsed_json
from rowpress.operators import schemaless
from rowpress.sinks.quarantine import write_with_quarantine
from rowpress.sources.tables import read_table
from rowpress.status import OK
from rowpress.storage import PathLike, resolve_target_folder

DECLARED_FIELDS = {
    "qty": "integer",
    "price": "number",
    "paid": "boolean",
    "note": "string",
}


def optional_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a fixed set of paths from each JSON object, using ``NULL`` for missing or non-scalar values.

    Records are never dropped because their keys or types differ. Returns ``record_id`` and
    ``line``.
    """
    paths = [
        "account.id",
        "account.username",
        "item.name",
        "item.type",
        "tags.2",
        "qty",
        "paid",
    ]
    parsed = with_parsed_json(
        _read_json_feed(spark, data_dir).filter(is_object_payload("payload")),
        "payload",
        "record",
    )
    objects = Dataset(
        parsed.filter(isnotnull("record")), [f"record.{path}" for path in paths]
    )
    return objects.lines("record_id", dialect=Dialect(null="NULL")).distinct()


def export_keyed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render flat JSON records without a field list, preserving each record's key order.

    Returns ``record_id``, ``status`` (the reason when a record has no line) and ``line``.
    """
    records = schemaless.own_values(_read_json_feed(spark, data_dir), "payload")
    line = when(col("status") == OK, csv_line(records, [Spread("values")]))
    return records.select("record_id", "status", line.alias("line")).distinct()


def export_validated_json(
    spark: SparkSession, data_dir: str, target: PathLike | None = None
) -> DataFrame:
    """Export the JSON records whose fields match their declared types, and quarantine the rest.

    This ensures that a consumer with typed columns can load every value. Returns ``record_id``, ``status``
    and ``line``.
    """
    records = _read_json_feed(spark, data_dir).distinct()
    validated = schemaless.validate(records, "payload", DECLARED_FIELDS)
    line = csv_line(
        validated, ["record_id", *(f"record.{name}" for name in DECLARED_FIELDS)]
    )
    return write_with_quarantine(
        validated,
        line,
        resolve_target_folder(spark, target),
        key="record_id",
        evidence=["payload"],
    )


def discover_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON feed, listing each scalar path with its type and record count.

    The feed has no schema, so use this to build a field list. Returns ``path``, ``kind``, ``n_records``,
    ``first_record_id`` and ``reachable`` (whether a field list can reference the path).
    """
    records = _read_json_feed(spark, data_dir).distinct()
    return schemaless.compute_path_coverage(
        records, "record_id", "payload"
    ).withColumnRenamed("first_key", "first_record_id")


def _read_json_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "json_records").select("record_id", "payload")
