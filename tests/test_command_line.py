"""Test the CLI using the shared test SparkSession."""

from __future__ import annotations

import pytest

from rowpress import __main__ as command_line
from tests.helpers import read_concatenated_parts, sample_dir


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)
    return lambda *args: command_line.main(list(map(str, args)))


def test_export_writes_part_files_or_single_file(spark, run, tmp_path):
    spark.createDataFrame([(2, "b c"), (1, None)], "id int, text string").write.parquet(
        str(tmp_path / "table")
    )
    options = [
        "--order-by",
        "id",
        "--options",
        '{"paths": [["id", "%02d"], "text"], "delimiter": ";"}',
    ]
    run("export", tmp_path / "table", tmp_path / "parts", *options)
    run("export", tmp_path / "table", tmp_path / "one.csv", "--single-file", *options)
    assert (
        read_concatenated_parts(tmp_path / "parts")
        == (tmp_path / "one.csv").read_bytes()
        == b'01;\n02;"b c"\n'
    )


def test_job_writes_to_target_directory(spark, run, tmp_path):
    data_dir = sample_dir("sf0.001")
    run(
        "run",
        "write_named_file",
        data_dir,
        "--target",
        tmp_path,
        "--save-result",
        tmp_path / "result",
    )
    assert (
        spark.read.parquet(str(tmp_path / "result")).first().n_bytes
        == (tmp_path / "articles.csv").stat().st_size
    )


def test_invalid_option_prints_error_and_exits_nonzero(run, capsys):
    with pytest.raises(SystemExit, match="1"):
        run("run", "null_token", "anywhere", "--target", "elsewhere")
    assert "null_token delivers no files" in capsys.readouterr().err


def test_lists_jobs_with_descriptions(run, capsys):
    run("jobs")
    assert "export_table: Export every column" in capsys.readouterr().out
