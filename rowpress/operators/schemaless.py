"""Validate, flatten and profile JSON records that have no fixed schema."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bool_or,
    col,
    count,
    create_map,
    exists,
    explode,
    inline,
    is_variant_null,
    isnull,
    lit,
    size,
    struct,
    transform,
    when,
)

from rowpress.errors import InvalidOption
from rowpress.functions.json_values import (
    is_integer,
    json_type_of,
    extract_leaves,
    get_member,
    members_in_source_order,
    is_object_payload,
    with_parsed_json,
)
from rowpress.status import OK

_DECLARABLE_TYPES = ("integer", "number", "boolean", "string")
_CONTAINER_TYPES = ("object", "array")


def validate(df: DataFrame, payload_col: str, declared: Mapping[str, str]) -> DataFrame:
    """Validate top-level fields against their declared types, adding the parsed ``record`` and a ``status``.

    Supported types are ``integer``, ``number``, ``boolean`` and ``string``; values are never coerced.
    Declared fields may be absent or null, and other keys are ignored. The status is ``malformed``,
    ``not_object``, ``bad_type`` or ``ok``.
    """
    record = col("record")
    type_checks = (
        _has_type(record, key, expected_type) for key, expected_type in declared.items()
    )
    status = (
        when(record.isNull(), "malformed")
        .when(~is_object_payload(payload_col), "not_object")
        .when(reduce(and_, type_checks, lit(True)), OK)
        .otherwise("bad_type")
    )
    return (
        with_parsed_json(df, payload_col, "record")
        .withColumn("status", status)
        .drop("record_json")
    )


def own_values(df: DataFrame, payload_col: str) -> DataFrame:
    """Add each flat record's ``values`` in source order, and its ``status``.

    The status is ``skipped`` for a null or empty record, ``invalid`` for malformed JSON or a bare scalar,
    ``nested`` if any member is an object or array, and ``ok`` otherwise.
    """
    record, values = col("record"), col("values")
    status = (
        when(isnull(payload_col) | is_variant_null(record), "skipped")
        .when(values.isNull(), "invalid")
        .when(size(values) == 0, "skipped")
        .when(
            exists(values, lambda value: json_type_of(value).isin(*_CONTAINER_TYPES)),
            "nested",
        )
        .otherwise(OK)
    )
    parsed_df = with_parsed_json(df, payload_col, "record")
    values_df = parsed_df.withColumn(
        "values", members_in_source_order(col("record_json"), record)
    )
    return values_df.withColumn("status", status).drop("record", "record_json")


def compute_path_coverage(df: DataFrame, key: str, payload_col: str) -> DataFrame:
    """Return one row per scalar ``path`` and JSON type (``kind``) in the records, at any depth.

    ``n_records`` counts the matching records and ``first_key`` is their minimum key. ``reachable`` is true
    if a field list can address the path in at least one record. JSON keys containing a dot are not addressable.
    """

    def get_typed_paths(reachable: bool) -> Column:
        matching_leaves = F.filter(
            "leaves", lambda leaf: leaf["reachable"] == reachable
        )
        return transform(
            matching_leaves,
            lambda leaf: struct(
                leaf["path"].alias("path"), json_type_of(leaf["value"]).alias("kind")
            ),
        )

    paths_df = (
        with_parsed_json(df, payload_col, "record")
        .select(key, extract_leaves(col(payload_col), col("record")).alias("leaves"))
        .select(
            key,
            get_typed_paths(True).alias("plain"),
            get_typed_paths(False).alias("dotted"),
        )
    )
    # Deduplicate paths within each record. Only keys containing a dot can produce duplicates.
    deduplicated_paths = create_map(
        lit(True), col("plain"), lit(False), array_except("dotted", "plain")
    )
    return (
        paths_df.select(key, explode(deduplicated_paths).alias("reachable", "places"))
        .select(key, "reachable", inline("places"))
        .groupBy("path", "kind")
        .agg(
            count("*").alias("n_records"),
            F.min(key).alias("first_key"),
            bool_or("reachable").alias("reachable"),
        )
    )


def _has_type(record: Column, key: str, expected_type: str) -> Column:
    if expected_type not in _DECLARABLE_TYPES:
        raise InvalidOption(
            "declared",
            f"the type {expected_type!r} of {key!r} must be one of {', '.join(_DECLARABLE_TYPES)}",
        )
    value = get_member(record, key)
    json_type = json_type_of(value)
    return (
        (json_type == "null") | is_integer(value)
        if expected_type == "integer"
        else json_type.isin("null", expected_type)
    )
