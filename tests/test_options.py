"""Check that options work in any combination and invalid ones are reported by name before any data is read."""

from __future__ import annotations

import random

import pytest

from rowpress import (
    Dataset,
    Dialect,
    InvalidOption,
    UnmappableText,
    export,
    export_each,
)
from rowpress.functions.literals import create_small_dataframe
from rowpress.plans import profiles
from tests import brute_force as brute
from tests import odd_site
from tests.helpers import read_output_files, read_concatenated_parts, md5


@pytest.mark.parametrize(
    ("option", "value"),
    [
        ("delimiter", "||"),
        ("delimiter", "§"),
        ("delimiter", ""),
        ("quote", "''"),
        ("quote", "“"),
        ("escape", "ab"),
        ("eol", None),
        ("bom", "false"),
        ("encoding", "UTF-9"),
        ("encoding", "base64"),
        ("source_encoding", "idna"),
        ("transcoding", "skip"),
        ("decimal_mark", ""),
    ],
)
def test_dialect_reports_invalid_option_name(option, value):
    with pytest.raises(InvalidOption) as exc_info:
        Dialect(**{option: value})
    assert exc_info.value.option == option


@pytest.mark.parametrize(
    ("option", "value"),
    [
        ("enclosure", "ab"),
        ("csv_encoding", "KOI9-R"),
        ("header", "id"),
        ("paths", "id"),
        ("colour", "red"),
    ],
)
def test_export_reports_invalid_option_name_before_reading_data(
    spark, tmp_path, option, value
):
    unreadable_df = spark.range(1).selectExpr(
        "string(raise_error('the data was read')) AS id"
    )
    with pytest.raises(InvalidOption) as exc_info:
        export(unreadable_df, {option: value}, tmp_path / "out.csv")
    assert exc_info.value.option == option
    assert not list(tmp_path.iterdir())


def test_unset_options_use_defaults(spark, tmp_path):
    result = export(
        spark.range(2),
        {"delimiter": None, "header": ["No."], "eol": "\r\n"},
        tmp_path / "out.csv",
    )
    assert read_output_files(tmp_path) == {"out.csv": b"No.\r\n0\r\n1\r\n"}
    assert (result.n_records, result.n_bytes, result.md5) == (
        2,
        11,
        md5(b"No.\r\n0\r\n1\r\n"),
    )


def test_export_accepts_any_encoding_but_profiles_enforce_allowlist(spark, tmp_path):
    source = spark.createDataFrame([("あｱé",)], "a string")
    options = {"csv_encoding": "euc-jp"}
    export(source, options, tmp_path / "out.csv")
    export(source, {"csv_encoding": "EUCJP"}, tmp_path / "parts", single_file=False)
    expected = bytes.fromhex("A4A2 8EB1 8FABB1 0A")
    assert (
        (tmp_path / "out.csv").read_bytes()
        == read_concatenated_parts(tmp_path / "parts")
        == expected
    )
    (outcome,) = export_each(
        source, {tmp_path / "saved": options}, profiles.PROFILE_ENCODINGS
    ).values()
    assert outcome.status == "invalid" and "csv_encoding" in outcome.problem


def test_iter_profile_groups_yields_all_profiles_in_bounded_batches(spark):
    groups = list(profiles.iter_profile_groups(spark.range(10_500).toDF("profile_id")))
    assert [profile_id for group in groups for profile_id in group] == list(
        range(10_500)
    )
    assert max(map(len, groups)) == profiles.PROFILES_PER_GROUP


def test_export_each_isolates_failures(spark, tmp_path):
    source = Dataset(spark.createDataFrame([("é",)], "a string"))
    exports = {
        "bad": {"transcoding": "?"},
        "narrow": {"csv_encoding": "us-ascii"},
        "odd": {"paths": [["a", "%y"]]},
        "fine": {},
    }
    outcomes = export_each(
        source, {tmp_path / name: options for name, options in exports.items()}
    )
    assert [outcome.status for outcome in outcomes.values()] == [
        "invalid",
        "failed",
        "invalid",
        "written",
    ]
    assert {
        path.name: read_concatenated_parts(path) for path in tmp_path.iterdir()
    } == {"fine": "é\n".encode()}
    with pytest.raises(UnmappableText):
        export(source, exports["narrow"], tmp_path / "narrow")


@pytest.mark.parametrize("seed", range(2))
def test_random_option_sets_match_brute_force(spark, tmp_path, seed):
    choose = random.Random(seed).choice
    columns = {
        "n": [None, -10],
        "at": odd_site.TIMESTAMPS,
        "score": odd_site.SCORES,
        "tip": odd_site.MONEY,
    }
    rows = [
        {"text": text} | {name: choose(values) for name, values in columns.items()}
        for text in odd_site.TEXTS
    ]
    source = create_small_dataframe(
        spark,
        rows,
        "text string, n int, at timestamp_ntz, score double, tip decimal(12,2)",
    )
    choices = {
        "delimiter": list(",; -.:0E\n\r\\"),
        "enclosure": ["", *"\"' -.:1N\n\r\\"],
        "newline": ["", "\n", "\r", "\r\n", '\\"', "$0"],
        "eol": ["", "\n", "\r\n", "\n\n", "¶"],
        "null_text": ["", "0", '"\r'],
        "header": [None, ["a b", None]],
        "set_separator": [False, True],
        "bom": [False, True],
        "csv_encoding": list(brute.CODECS),
        "transcoding": ["lenient", "lenient", "strict"],
    }
    exports = {
        tmp_path / str(i): {name: choose(values) for name, values in choices.items()}
        for i in range(12)
    }
    for target, outcome in export_each(source.checkpoint(), exports).items():
        content = read_concatenated_parts(target) if target.exists() else None
        assert (outcome.status, content) == brute.expected_profile_export(
            exports[target], rows
        ), exports[target]
