"""Tests for streaming exports with restarts, late data and replayed micro-batches."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from rowpress import Document
from rowpress.jobs import streams
from rowpress.sources.tables import SCHEMAS, read_table_stream
from rowpress.storage import resolve_location
from rowpress.streaming import exports
from rowpress.streaming.merged_table import MergedTable
from tests import odd_site
from tests.helpers import (
    assert_rows_equal,
    read_output_files,
    stat_signatures,
    read_concatenated_parts,
    md5,
    list_part_files,
)


def make_timestamp(day: int, hour: int = 0) -> datetime:
    return datetime(2025, 1, day, hour)


def make_change_event(
    change_id: int, article_id: int, op: str, change_day: int, title: str | None = None
) -> dict:
    return {
        "change_id": change_id,
        "article_id": article_id,
        "op": op,
        "changed_at": make_timestamp(change_day),
        "title": title,
        "author_id": 1,
    }


@pytest.fixture
def target(tmp_path) -> Path:
    return tmp_path / "export"


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that writes rows to a new source file and returns the table's streaming DataFrame."""

    def add_source_file(table: str, rows: list):
        folder = tmp_path / "feed"
        folder.mkdir(exist_ok=True)
        odd_site.write_table(
            folder / f"{len(list(folder.iterdir()))}.parquet", table, rows
        )
        return read_table_stream(spark, folder, table, files_per_batch=1)

    return add_source_file


@pytest.fixture
def run_with_crash(monkeypatch):
    """Provide a function that crashes a job between the batch write and the checkpoint commit, then restarts it."""
    original_each_batch = exports._each_batch

    def each_batch_with_crash(stream_df, folder, batch_handler):
        def handle_and_crash(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            raise RuntimeError("made-up crash")

        return original_each_batch(stream_df, folder, handle_and_crash)

    def crash_and_restart(job, *args):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(exports, "_each_batch", each_batch_with_crash)
            job(*args)
        return job(*args)

    return crash_and_restart


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (streams.append_changes, ["article_changes"]),
        (streams.keep_daily_files, ["json_records"]),
        (streams.keep_article_snapshot, ["article_changes", "authors"]),
        (streams.feed_legacy_receiver, ["posts"]),
        (
            streams.serve_export_requests,
            ["export_requests", "export_profiles", "articles"],
        ),
        (streams.keep_hourly_report, ["events"]),
    ],
)
def test_job_returns_same_schema_before_and_after_first_batch(
    spark, tmp_path, arrive, target, job, tables
):
    stream_table, *static_tables = tables
    static_dfs = [spark.createDataFrame([], SCHEMAS[name]) for name in static_tables]
    (tmp_path / "feed").mkdir()
    initial_df = job(
        read_table_stream(spark, tmp_path / "feed", stream_table), target, *static_dfs
    )
    assert (
        initial_df.isEmpty()
        and initial_df.dtypes
        == job(arrive(stream_table, []), target, *static_dfs).dtypes
    )


def test_append_changes_writes_each_change_exactly_once(arrive, run_with_crash, target):
    streams.append_changes(
        arrive("article_changes", [make_change_event(2, 1, "update", 9)] * 2), target
    )
    stats_before = stat_signatures(list_part_files(target / "document"))
    stream_df = arrive(
        "article_changes",
        [
            make_change_event(2, 1, "update", 9),
            make_change_event(1, 1, "insert", 1, "late"),
        ],
    )
    run_with_crash(streams.append_changes, stream_df, target)
    assert stat_signatures(stats_before) == stats_before
    assert read_concatenated_parts(target / "document").decode().splitlines() == [
        "\ufeffchange_id,article_id,op,changed_at,title",
        '2,1,update,"2025-01-09 00:00:00",',
        '1,1,insert,"2025-01-01 00:00:00",late',
    ]


def test_stateful_stream_handles_batch_replay(spark, arrive, run_with_crash, target):
    def append_new_names(authors_df) -> None:
        names_df = authors_df.select("name").distinct()
        exports.run_until_caught_up(
            exports.stream_to_document(
                names_df, resolve_location(spark, target), Document, "name"
            )
        )

    run_with_crash(append_new_names, arrive("authors", [(1, "ada")]))
    append_new_names(arrive("authors", [(2, "ada"), (3, "ben")]))
    assert read_concatenated_parts(target / "document") == b"ada\nben\n"


def test_late_record_rewrites_only_its_daily_file(arrive, run_with_crash, target):
    streams.keep_daily_files(
        arrive(
            "json_records",
            [(5, make_timestamp(1), "a"), (6, make_timestamp(2), "b"), (7, None, "c")],
        ),
        target,
    )
    unaffected_stats = stat_signatures(
        [target / "files" / "2025-01-02.csv", target / "files" / "undated.csv"]
    )
    stream_df = arrive(
        "json_records", [(5, make_timestamp(1), "a"), (4, make_timestamp(1), "z")]
    )
    manifest = run_with_crash(streams.keep_daily_files, stream_df, target)
    expected = b'record_id,sent_at,payload\n4,"2025-01-01 00:00:00",z\n5,"2025-01-01 00:00:00",a\n'
    assert stat_signatures(unaffected_stats) == unaffected_stats
    assert read_output_files(target / "files")["2025-01-01.csv"] == expected
    assert_rows_equal(
        manifest.select("file_name", "md5"),
        [
            (name, md5(data))
            for name, data in read_output_files(target / "files").items()
        ],
    )


def test_stale_update_does_not_undo_delete(spark, arrive, run_with_crash, target):
    authors_df = spark.createDataFrame([(1, "ada")], SCHEMAS["authors"])
    large_id = 2**40
    initial_changes = [
        make_change_event(1, 1, "delete", 5),
        make_change_event(2, 2, "update", 5, "old"),
        make_change_event(3, large_id, "insert", 5, "far"),
    ]
    streams.keep_article_snapshot(
        arrive("article_changes", initial_changes), target, authors_df
    )
    stream_df = arrive(
        "article_changes",
        [
            make_change_event(4, 1, "update", 4, "stale"),
            make_change_event(5, 2, "update", 5),
        ],
    )
    snapshot_df = run_with_crash(
        streams.keep_article_snapshot, stream_df, target, authors_df
    )
    assert_rows_equal(
        snapshot_df, [(2, 5, "2,,,ada"), (large_id, 3, f"{large_id},far,,ada")]
    )


def test_each_post_is_written_or_quarantined_exactly_once(
    arrive, run_with_crash, target
):
    streams.feed_legacy_receiver(
        arrive("posts", [{"id": 1, "title": "9€"}, {"id": 2, "title": "é\x81表"}]),
        target,
    )
    stream_df = arrive("posts", [{"id": 3}, {"id": 4, "title": "😀"}])
    outcomes_df = run_with_crash(streams.feed_legacy_receiver, stream_df, target)
    assert read_concatenated_parts(target / "document") == b"1,9\x80,\n3,,\n"
    expected = [
        (1, "written", None),
        (2, "quarantined", 0x81),
        (3, "written", None),
        (4, "quarantined", 0x1F600),
    ]
    assert_rows_equal(outcomes_df.drop("bytes_hex"), expected)


def test_no_request_is_served_twice(spark, arrive, run_with_crash, target):
    def make_request(
        request_id: int, profile_id: int | None, file_name: str | None = None
    ) -> tuple:
        return (
            request_id,
            make_timestamp(1),
            "/articles",
            None,
            file_name,
            1,
            profile_id,
        )

    profiles_df = spark.createDataFrame(
        [(1, None), (2, "US-ASCII")], "profile_id bigint, csv_encoding string"
    )
    articles_df = spark.createDataFrame(
        [(2, 1, "é"), (1, 1, "a"), (3, 2, "b")],
        "id int, author_id bigint, title string",
    )
    stream_df = arrive(
        "export_requests",
        [
            make_request(1, 1),
            make_request(2, 2),
            make_request(3, 9),
            make_request(4, None),
        ],
    )
    streams.serve_export_requests(stream_df, target, profiles_df, articles_df)
    stats_before = stat_signatures([target / "files" / "1" / "articles.csv"])
    stream_df = arrive(
        "export_requests", [make_request(1, 1), make_request(5, 1, "../../up.csv")]
    )
    outcomes_df = run_with_crash(
        streams.serve_export_requests, stream_df, target, profiles_df, articles_df
    )
    assert_rows_equal(
        outcomes_df.drop("md5"),
        [(1, "written"), (2, "failed"), (3, "invalid"), (5, "written")],
    )
    assert stat_signatures(stats_before) == stats_before
    assert read_output_files(target / "files") == dict.fromkeys(
        ["1/articles.csv", "5/--..-up.csv"], "1,1,a\n2,1,é\n".encode()
    )


def test_late_events_update_hourly_aggregates_without_double_counting(
    arrive, run_with_crash, target
):
    def make_event(
        event_time: datetime | None, user_id: int | None, event_type: str = "view"
    ) -> dict:
        return {
            "event_id": 1,
            "ts": event_time,
            "user_id": user_id,
            "event_type": event_type,
        }

    streams.keep_hourly_report(
        arrive(
            "events",
            [
                make_event(make_timestamp(2, 5), 1),
                make_event(make_timestamp(1, 9), 1),
                make_event(None, 1),
            ],
        ),
        target,
    )
    late_events = [
        make_event(make_timestamp(1, 9), 1, "error"),
        make_event(make_timestamp(1, 9), 2),
        make_event(make_timestamp(1, 9), None),
    ]
    run_with_crash(streams.keep_hourly_report, arrive("events", late_events), target)
    assert (
        target / "summary.csv"
    ).read_bytes() == b'"2025-01-01 09:00:00",4,2,1\n"2025-01-02 05:00:00",1,1,0\n'


def test_sparse_updates_to_large_snapshot_write_only_changed_rows(
    spark, arrive, target
):
    def run_and_count_state_rows(changes: list[dict]) -> int:
        stream_df = arrive("article_changes", changes)
        exports.run_until_caught_up(
            exports.stream_to_snapshot(
                stream_df, resolve_location(spark, target), "article_id", ["change_id"]
            )
        )
        return sum(
            pq.read_metadata(file).num_rows
            for file in (target / "state").rglob("*.parquet")
        )

    assert (
        run_and_count_state_rows(
            [
                make_change_event(0, article_id, "insert", 1)
                for article_id in range(50_000)
            ]
        )
        == 50_000
    )
    for change_id in (1, 2, 3):
        assert (
            run_and_count_state_rows(
                [
                    make_change_event(change_id, article_id, "update", 1)
                    for article_id in range(0, 50_000, 500)
                ]
            )
            == 50_000 + 100 * change_id
        )
    snapshot = exports.snapshot_table(
        spark, resolve_location(spark, target), "article_id", ["change_id"]
    )
    assert_rows_equal(
        snapshot.read().groupBy("change_id").count(), [(0, 49_900), (3, 100)]
    )


def test_batch_reads_only_affected_partitions_and_compaction_retains_old_files(
    spark, tmp_path
):
    def open_table() -> MergedTable:
        return MergedTable(
            spark,
            resolve_location(spark, tmp_path),
            lambda df: df.distinct(),
            expr("id div 10"),
        )

    open_table().append(0, spark.range(12))
    first_batch_paths = list(tmp_path.glob("batch-*"))
    for _ in range(2):
        open_table().append(1, spark.range(11, 13))
    assert open_table().leftovers() == []
    for _ in range(2):
        assert_rows_equal(open_table().last_batch(), [(11,), (12,)])
        assert_rows_equal(open_table().last_touched(), [(10,), (11,), (12,)])
        assert (
            open_table().beside(spark.range(1)).count() == 10
            and open_table().read().count() == 13
        )
        open_table().compact()
    assert (
        set(first_batch_paths)
        < {Path(folder.path) for folder in open_table().leftovers()}
        and first_batch_paths[0].exists()
    )
    assert (
        len({Path(file).parents[1] for file in open_table().read().inputFiles()}) == 1
    )
    with pytest.raises(RuntimeError, match="ahead of the stream"):
        open_table().append(0, spark.range(1))
