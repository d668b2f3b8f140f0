"""Tests for refreshing the monthly files on disk after merging the change feed."""

from __future__ import annotations

from datetime import datetime

import pytest

from rowpress.jobs import changes
from tests import odd_site
from tests.helpers import assert_rows_equal, read_output_files, stat_signatures, md5


def test_files_match_report_and_refresh_is_idempotent(spark, data_dir, tmp_path):
    months_dir = tmp_path / "months"
    outcomes = changes.upsert_and_refresh_files(spark, data_dir, tmp_path).collect()
    remaining = [row for row in outcomes if row.outcome != "removed"]
    digests = {
        name: md5(content) for name, content in read_output_files(months_dir).items()
    }
    assert digests == {f"{row.period}.csv": row.md5 for row in remaining}

    signatures_before = stat_signatures(months_dir.glob("*.csv"))
    rerun_df = changes.upsert_and_refresh_files(spark, data_dir, tmp_path)
    assert_rows_equal(
        rerun_df, [(row.period, "kept", row.n_records, row.md5) for row in remaining]
    )
    first_df, second_df = (
        spark.read.parquet(str(version_dir))
        for version_dir in (tmp_path / "articles").iterdir()
    )
    assert_rows_equal(second_df, first_df.collect())
    assert stat_signatures(months_dir.glob("*.csv")) == signatures_before


def test_refresh_applies_new_changes_after_crash(spark, tmp_path, monkeypatch):
    def run_refresh(*titles: str):
        may = datetime(2024, 5, 1)
        june = datetime(2024, 6, 1)
        base_change = {
            "article_id": 1,
            "op": "update",
            "changed_at": june,
            "created": may,
        }
        feed = [
            base_change | {"change_id": change_id, "title": title}
            for change_id, title in enumerate(titles)
        ]
        articles = [{"id": 1, "created": may}, {"id": 2, "created": june}]
        odd_site.write_tables(tmp_path, {"articles": articles, "article_changes": feed})
        return changes.upsert_and_refresh_files(spark, str(tmp_path), tmp_path / "out")

    def simulate_crash(*_, **__):
        raise RuntimeError("made-up crash")

    run_refresh("first")
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patch.setattr(changes, "export_periods", simulate_crash)
        run_refresh("first", "second")
    assert_rows_equal(
        run_refresh("first", "second").select("period", "outcome"),
        [("2024-05", "rewritten"), ("2024-06", "kept")],
    )
    assert read_output_files(tmp_path / "out" / "months") == {
        "2024-05.csv": b"1,second,\n",
        "2024-06.csv": b"2,,\n",
    }
