"""Read schemaless JSON records using Spark's variant type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    explode_outer,
    flatten,
    get,
    ifnull,
    json_object_keys,
    lit,
    map_entries,
    regexp_extract_all,
    replace,
    schema_of_variant,
    size,
    str_to_map,
    struct,
    substring,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from rowpress.functions.evaluation import let
from rowpress.functions.json_text import (
    FLATTENED_MARKER,
    NUMBER_MARKER,
    PATH_STEP_MARKER,
    prepare_json_payload,
)
from rowpress.functions.literals import quote_identifier
from rowpress.functions.numbers import format_plain_decimal

# Maps variant type prefixes to JSON type names. Every other type is a number.
_JSON_TYPE_NAMES = "OBJE:object,ARRA:array,STRI:string,BOOL:boolean,VOID:null"

_NODES_SCHEMA = "array<struct<path:string,reachable:boolean,value:variant>>"


def with_parsed_json(df: DataFrame, payload_col: str, output_col: str) -> DataFrame:
    """Parse JSON text into the variant column ``output_col``; null unless it is exactly one valid value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in a two-element array with its own hash as a sentinel. The value is emitted by a generator so
    downstream filters reuse it instead of parsing the text again. The preprocessed text
    (see :mod:`rowpress.functions.json_text`) is added as ``<output_col>_json``.
    """
    df = df.withColumn(f"{output_col}_json", prepare_json_payload(col(payload_col)))
    sentinel = xxhash64(payload_col)
    wrapped = concat(
        lit("["), f"{output_col}_json", lit(","), sentinel.cast("string"), lit("]")
    )

    def unwrap(pair: Column) -> Column:
        return when(
            try_variant_get(pair, "$[1]", "bigint") == sentinel,
            try_variant_get(pair, "$[0]", "variant"),
        )

    return df.withColumn(
        output_col, explode_outer(transform(array(try_parse_json(wrapped)), unwrap))
    )


def is_object_payload(payload_col: str) -> Column:
    """Return whether a payload is a JSON object, assuming it is valid JSON."""
    return col(payload_col).rlike(r"^\s*\{")


def json_type_of(value: Column) -> Column:
    """Return ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null`` (JSON null or missing)."""
    type_prefix = substring(ifnull(schema_of_variant(value), lit("VOID")), 1, 4)
    json_type = ifnull(
        try_element_at(str_to_map(lit(_JSON_TYPE_NAMES)), type_prefix), lit("number")
    )
    return let(
        json_type,
        lambda kind: when(
            (kind == "string") & _is_marked_number(value), "number"
        ).otherwise(kind),
    )


def is_integer(value: Column) -> Column:
    """Return whether a parsed value is a number written without a fraction or exponent."""
    return (schema_of_variant(value) == "BIGINT") | value.try_cast("string").rlike(
        f"^{NUMBER_MARKER}-?[0-9]+$"
    )


def get_member(value: Column, step: str) -> Column:
    """Look up an object member by exact key, or an array element by index if the path step is numeric."""
    by_key = try_variant_get(value, "$", f"struct<{quote_identifier(step)}: variant>")[
        step
    ]
    return (
        ifnull(by_key, get(_as_array(value), int(step)))
        if is_array_index(step)
        else by_key
    )


def is_array_index(step: str) -> bool:
    """Return whether a path step is an array index: digits only, with no leading zero."""
    return step.isdecimal() and str(int(step)) == step and int(step) < 2**31


def members_in_source_order(payload: Column, value: Column) -> Column:
    """Return array or object members in source order. Key order comes from the payload, as variants sort keys."""
    keys = json_object_keys(payload)
    optional_map = array_compact(array(_as_map(value)))
    ordered_members = transform(
        optional_map, lambda members: transform(keys, lambda key: members[key])
    )
    return ifnull(_as_array(value), get(ordered_members, 0))


def scalar_to_text(value: Column) -> Column:
    """Convert a JSON scalar to cell text. Return null for nulls, objects and arrays.

    Strings are unescaped, numbers are plain decimals without trailing fractional zeros, true is
    ``1`` and false is an empty string.
    """

    def format_scalar(value: Column, variant_type: Column) -> Column:
        text = value.cast("string")
        is_long_number = (variant_type == "DOUBLE") | _is_marked_number(value)
        return (
            when(
                variant_type == "BOOLEAN",
                when(value.cast("boolean"), "1").otherwise(""),
            )
            .when(
                (variant_type == "BIGINT") | variant_type.startswith("DECIMAL"),
                to_json(value),
            )
            .when(variant_type.endswith(">"), None)
            .when(
                is_long_number, format_plain_decimal(replace(text, lit(NUMBER_MARKER)))
            )
            .otherwise(text)
        )

    return let(
        value,
        lambda value: let(
            schema_of_variant(value), lambda schema: format_scalar(value, schema)
        ),
    )


def extract_leaves(payload: Column, value: Column) -> Column:
    """Return ``(path, reachable, value)`` for every scalar in an object or array, at any depth.

    Paths join keys and indices with dots, so a leaf under a key containing a dot is not
    ``reachable`` by its path. The traversal is breadth-first: each aggregate step expands one
    level, and the number of opening brackets in the payload is an upper bound on the depth.
    """
    root = array(struct(lit(None), lit(True), value)).cast(_NODES_SCHEMA)
    initial = struct(
        _expand_nodes(root).cast(_NODES_SCHEMA).alias("level"),
        array().cast(_NODES_SCHEMA).alias("found"),
    )
    return aggregate(regexp_extract_all(payload, lit(r"[\[{]"), 0), initial, _descend)[
        "found"
    ]


def _descend(state: Column, _: Column) -> Column:
    level = state["level"]
    scalars = F.filter(
        level,
        lambda node: _as_array(node["value"]).isNull()
        & _as_map(node["value"]).isNull(),
    )
    next_state = struct(
        _expand_nodes(level).alias("level"),
        concat(state["found"], scalars).alias("found"),
    )
    return when(size(level) == 0, state).otherwise(next_state)


def _expand_nodes(nodes: Column) -> Column:
    return flatten(array_compact(transform(nodes, _child_nodes)))


def _child_nodes(node: Column) -> Column:
    array_entries = transform(
        _as_array(node["value"]),
        lambda item, index: struct(
            index.cast("string").alias("key"), item.alias("value")
        ),
    )
    flattened = try_variant_get(
        node["value"],
        f"$['{FLATTENED_MARKER}']",
        "array<struct<key:string,value:variant>>",
    )
    return transform(
        coalesce(flattened, map_entries(_as_map(node["value"])), array_entries),
        lambda entry: struct(
            concat_ws(
                ".",
                node["path"],
                replace(entry["key"], lit(PATH_STEP_MARKER), lit(".")),
            ).alias("path"),
            (node["reachable"] & ~entry["key"].contains(".")).alias("reachable"),
            entry["value"].alias("value"),
        ),
    )


def _is_marked_number(value: Column) -> Column:
    return value.cast("string").startswith(NUMBER_MARKER)


def _as_array(value: Column) -> Column:
    return try_variant_get(value, "$", "array<variant>")


def _as_map(value: Column) -> Column:
    return try_variant_get(value, "$", "map<string,variant>")
