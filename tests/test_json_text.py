"""Tests for the fallback parsing of JSON that Spark rejects, using Python's parser as the reference."""

from __future__ import annotations

import subprocess
import sys
from itertools import accumulate
from pathlib import Path

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from rowpress.functions.json_text import flatten_deep_json, prepare_json_payload
from rowpress.functions.numbers import format_plain_decimal
from rowpress.operators.schemaless import compute_path_coverage
from tests.brute_force import MALFORMED, parse_json
from tests.helpers import assert_rows_equal

JSON_FRAGMENTS = [
    *"[]{},: ",
    '"',
    '"a"',
    '"a":',
    '"\\x"',
    "0",
    "-1.5e3",
    "01",
    "null",
    "[]",
    '{"b":1}',
]

DEEP_EXPORT_SCRIPT = """
from rowpress.operators.schemaless import own_values
from rowpress.session import build_session

rows = [('{"k":' * depth + "1" + "}" * depth,) for depth in (998, 990, 501, 500)]
records = build_session("local[1]").createDataFrame(rows, "payload string")
assert own_values(records, "payload").select("status").collect() == [("nested",)] * 4
"""


@settings(deadline=None, max_examples=3000)
@given(st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=7).map("".join))
def test_flatten_deep_json_preserves_valid_json_and_rejects_malformed(text):
    flattened = flatten_deep_json(text)
    assert (MALFORMED if flattened is None else parse_json(flattened)) == parse_json(
        text
    )
    assert (flattened is None) == (parse_json(text) is MALFORMED)


def test_path_coverage_handles_fifty_thousand_nesting_levels(spark):
    records = spark.createDataFrame(
        [(1, '{"k":' * 50_000 + "true" + "}" * 50_000)], "id int, payload string"
    )
    assert_rows_equal(
        compute_path_coverage(records, "id", "payload"),
        [(".".join("k" * 50_000), "boolean", 1, 1, True)],
    )


def test_deeply_nested_records_do_not_crash_jvm():
    # Use a fresh JVM because stack usage per nesting level depends on what has been JIT-compiled.
    command = [sys.executable, "-c", DEEP_EXPORT_SCRIPT]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 0, result.stderr[:2000]


def test_prepare_json_payload_limits_nesting_to_500_levels(spark):
    # The invalid UTF-8 byte is intentional and simulates corrupt input.
    rows = [
        (b"[" * depth + leaf + b"]" * depth,)
        for depth in (500, 501, 998, 999)
        for leaf in (b"", b"1", b'"\xff"')
    ]
    payloads = spark.createDataFrame(rows, "payload binary").select(
        prepare_json_payload(col("payload").cast("string"))
    )
    for (text,) in payloads.collect():
        assert (
            max(
                accumulate(
                    (character in "[{") - (character in "]}") for character in text
                )
            )
            <= 500
        )


def test_path_coverage_preserves_deep_paths_and_counts_duplicate_keys_once(spark):
    innermost_by_depth = {
        500: '{"a":1}',
        501: '{"a":1}',
        600: '{"a":1,"a":2}',
        1200: '{"a":1,"a":2}',
    }
    rows = [
        (depth, '{"k":' * (depth - 1) + obj + "}" * (depth - 1))
        for depth, obj in innermost_by_depth.items()
    ]
    records = spark.createDataFrame(rows, "id int, payload string")
    expected = [
        ("k." * (depth - 1) + "a", "number", 1, depth, True)
        for depth in innermost_by_depth
    ]
    assert_rows_equal(compute_path_coverage(records, "id", "payload"), expected)


def test_format_plain_decimal_preserves_numbers_too_long_to_expand(spark):
    numbers = ["1e999999999", "-5e-99999999999999999999", "0e999999999", "NaN"]
    formatted_df = spark.createDataFrame(numbers, "string").select(
        format_plain_decimal(col("value"))
    )
    assert [text for (text,) in formatted_df.collect()] == [*numbers[:2], "0", "NaN"]
