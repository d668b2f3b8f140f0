"""Shared test helpers."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from rowpress.sources.tables import SCHEMAS


def sample_dir(name: str) -> str:
    """Return the folder of a generated sample dataset, such as ``sf0.001``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read a table's rows, deduplicated and sorted by the first column."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    rows_by_key = {row[table.column_names[0]]: row for row in table.to_pylist()}
    return [rows_by_key[key] for key in sorted(rows_by_key)]


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    actual_counts = Counter(map(tuple, df.collect()))
    expected_counts = Counter(map(tuple, expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"unexpected {str(extra[:3]):.900}, missing {str(missing[:3]):.900}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(query)
        assert df.columns == result.columns
        assert_rows_equal(df, result.fetchall())


def list_part_files(folder: Path) -> list[Path]:
    return sorted(folder.glob("part-*"))


def read_concatenated_parts(folder: Path) -> bytes:
    return b"".join(part.read_bytes() for part in list_part_files(folder))


def read_output_files(folder: Path) -> dict[str, bytes]:
    """Read all files under a folder, keyed by relative path, excluding manifests and metadata."""
    paths = (path.relative_to(folder) for path in folder.rglob("*") if path.is_file())
    return {
        str(path): (folder / path).read_bytes()
        for path in sorted(paths)
        if path.parts[0] not in ("_manifest", "_meta")
    }


def stat_signatures(files: Iterable[Path]) -> dict[Path, tuple[int, int]]:
    """Return each file's inode and mtime, to detect rewrites even when the content is unchanged."""
    return {file: (file.stat().st_ino, file.stat().st_mtime_ns) for file in files}


def md5(content: bytes) -> str:
    return hashlib.md5(content).hexdigest()


def executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
