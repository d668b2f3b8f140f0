"""Test that each job's output files match its result rows and that output from separate runs is never mixed."""

from __future__ import annotations

import gzip

import pytest

from rowpress import FileSet
from rowpress.jobs import audits, changes, charsets, deliveries, dialects
from rowpress.operators.verification import check_files
from tests.helpers import (
    read_output_files,
    stat_signatures,
    read_concatenated_parts,
    md5,
)

PATH_TEMPLATE_BY_JOB = {
    deliveries.export_files_per_author: "{file_name}",
    deliveries.export_monthly_archive: "{period}/posts.csv.gz",
    deliveries.concat_all_datasets: "{report_id}.csv",
    deliveries.separator_hint: "{dataset_id}.csv",
    deliveries.export_author_bundles: "{author_id}/{file_no:012d}.csv",
    deliveries.export_split_by_rows: "{file_no:012d}.csv",
}
OTHER_FULL_EXPORTS = [
    deliveries.export_requested_files,
    deliveries.export_split_by_bytes,
    charsets.transcode_strict,
    dialects.export_by_profile,
    audits.verify_delivered_files,
]

pytestmark = pytest.mark.parametrize("data_dir", ["odd"], indirect=True)


@pytest.mark.parametrize("job", PATH_TEMPLATE_BY_JOB, ids=lambda job: job.__name__)
def test_reported_checksums_match_output_files(spark, data_dir, tmp_path, job):
    rows = job(spark, data_dir, tmp_path).collect()
    checksums = {
        PATH_TEMPLATE_BY_JOB[job].format_map(row): row.md5 for row in rows if row.md5
    }
    files = read_output_files(tmp_path).items()
    assert checksums == {
        name: md5(gzip.decompress(data) if name.endswith(".gz") else data)
        for name, data in files
    }
    assert {row.finding for row in check_files(FileSet(spark, tmp_path)).collect()} == {
        "intact"
    }


@pytest.mark.parametrize(
    "job", [*PATH_TEMPLATE_BY_JOB, *OTHER_FULL_EXPORTS], ids=lambda job: job.__name__
)
def test_rerun_on_same_target_fails_before_writing(spark, data_dir, tmp_path, job):
    job(spark, data_dir, tmp_path)
    signatures_before = stat_signatures(tmp_path.rglob("*"))
    with pytest.raises(FileExistsError, match="already holds files"):
        job(spark, data_dir, tmp_path)
    assert stat_signatures(tmp_path.rglob("*")) == signatures_before


def test_writes_one_file_per_request_with_matching_checksum(spark, data_dir, tmp_path):
    rows = deliveries.export_requested_files(spark, data_dir, tmp_path).collect()
    file_checksums = [
        (int(name.split("/")[0]), md5(data))
        for name, data in read_output_files(tmp_path).items()
    ]
    assert rows and sorted(file_checksums) == sorted(
        (row.request_id, row.md5) for row in rows
    )


def test_writes_one_document_per_line_terminator(spark, data_dir, tmp_path):
    rows = sorted(dialects.line_terminator(spark, data_dir, tmp_path).collect())
    for name in ("crlf", "tilde", "tag", "none"):
        assert (
            read_concatenated_parts(tmp_path / name).decode()
            == "".join(row[f"record_{name}"] for row in rows)
            != ""
        )


def test_writes_one_document_per_change_type(spark, data_dir, tmp_path):
    rows = sorted(changes.export_net_delta(spark, data_dir, tmp_path).collect())
    for change_type in ("added", "changed", "removed"):
        lines = [row.line + "\n" for row in rows if row.kind == change_type]
        assert lines and read_concatenated_parts(
            tmp_path / change_type
        ).decode() == "".join(lines)
