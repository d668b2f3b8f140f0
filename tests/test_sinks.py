"""Tests for sink output, including behaviour after task and job failures."""

from __future__ import annotations

import random
import subprocess
import sys
import zlib
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext, cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    lit,
    spark_partition_id,
    when,
)

from rowpress import (
    BrokenDelivery,
    Dataset,
    Dialect,
    Document,
    FileSet,
    IncrementalExport,
    InvalidOption,
    Spread,
    UnmappableText,
    csv_name,
    linked_documents,
    open_parts,
    python_cell,
    split_by_bytes,
    split_by_rows,
    write_bulk,
    write_file,
    write_parts,
    write_parts_together,
    write_resumable,
)
from rowpress.operators.verification import check_files, verify_round_trip
from rowpress.sinks.file_set import sorted_records
from rowpress.sinks.parts import PartFolder, append_parts, move_idempotent
from rowpress.sinks.rendering import PartWriter, StagingPaths
from rowpress.sinks.requests import FileRequestHandler
from rowpress.storage import resolve_location, create_scratch_folder, get_shared_root
from tests.helpers import (
    assert_rows_equal,
    read_output_files,
    executed_plan,
    stat_signatures,
    read_concatenated_parts,
    md5,
    list_part_files,
    settings,
)


def encode_lines(values) -> bytes:
    return "".join(f"{value}\n" for value in values).encode()


def create_shuffled_df(spark, num_rows: int, num_partitions: int = 5):
    return spark.range(num_rows).repartition(num_partitions, "id")


def make_failing_field(failing_id: int, should_fail):
    """Build a field that returns the record ID, but raises on ``failing_id`` when ``should_fail()`` is true."""

    def get_id_or_fail(record: dict) -> int:
        if record["id"] == failing_id and should_fail():
            raise RuntimeError("made-up task failure")
        return record["id"]

    return python_cell(get_id_or_fail, returns="bigint")


def patch_publish_to_fail(monkeypatch):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(PartFolder, "publish", raise_interrupt)


@pytest.mark.parametrize(("partitions", "least_files"), [(1, 3), (7, 4)])
def test_write_parts_content_is_independent_of_partitioning(
    spark, tmp_path, partitions, least_files
):
    document = Document(
        Dataset(create_shuffled_df(spark, 999, partitions), order_by="id"),
        header=["n"],
        footer=["end"],
    )
    written = write_parts(document, tmp_path / "a folder", keys=["id"])
    files = list_part_files(tmp_path / "a folder")
    assert len(files) >= least_files and read_concatenated_parts(
        tmp_path / "a folder"
    ) == encode_lines(["n", *range(999), "end"])
    assert [part.md5 for part in written.parts] == [
        md5(file.read_bytes()) for file in files
    ]
    assert_rows_equal(
        open_parts(spark, tmp_path / "a folder").keyed_lines(),
        [(record_id, str(record_id)) for record_id in range(999)],
    )


def test_write_parts_rejects_non_empty_folder(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        write_parts(Document(spark.range(1)), tmp_path)
    assert read_output_files(tmp_path) == {"notes.txt": b"mine"}


def test_write_parts_rejects_key_colliding_with_index_column(spark, tmp_path):
    with pytest.raises(InvalidOption, match="n_bytes"):
        write_parts(
            Document(spark.range(1).toDF("n_bytes")), tmp_path, keys=["n_bytes"]
        )


def test_task_retry_leaves_no_partial_or_duplicate_output(spark, tmp_path):
    flaky_field = make_failing_field(
        700, lambda: TaskContext.get().attemptNumber() == 0
    )
    document = Document(
        Dataset(
            create_shuffled_df(spark, 999).withColumn("all", lit("x")),
            [flaky_field],
            "id",
        )
    )
    write_parts(document, tmp_path / "parts")
    FileSet(spark, tmp_path / "files").write(document, by=["all"], name=csv_name("all"))
    assert b"".join(read_output_files(tmp_path / "parts").values()) == encode_lines(
        range(999)
    )
    assert read_output_files(tmp_path / "files") == {"x.csv": encode_lines(range(999))}


def test_move_is_idempotent_but_raises_on_missing_file(spark, tmp_path):
    folder = resolve_location(spark, tmp_path)
    (tmp_path / "staged").write_bytes(b"x")
    for _ in range(2):
        move_idempotent(folder / "staged", folder / "final")
    with pytest.raises(FileNotFoundError):
        move_idempotent(folder / "staged", folder / "other")
    assert read_output_files(tmp_path) == {"final": b"x"}


def test_task_runs_on_executor_without_package_installed(spark, tmp_path):
    staging = StagingPaths(resolve_location(spark, tmp_path), None)
    pickled_task = cloudpickle.dumps(lambda: PartWriter(staging, b"mark").close())
    executor_script = "import pickle, sys; sys.modules['rowpress'] = None; pickle.load(sys.stdin.buffer)()"
    subprocess.run(
        [sys.executable, "-c", executor_script],
        input=pickled_task,
        check=True,
        timeout=300,
    )
    assert list(read_output_files(tmp_path).values()) == [b"mark"]


def test_strict_encoding_failure_leaves_no_part_files(spark, tmp_path):
    df = spark.range(500).selectExpr("if(id = 321, 'é', 'e')")
    with pytest.raises(UnmappableText):
        write_parts(Document(df, dialect=Dialect(encoding="ascii")), tmp_path)
    assert not list(tmp_path.iterdir())


def test_write_file_overwrites_atomically(spark, tmp_path):
    write_file(Document(spark.range(500)), tmp_path / "out.csv")
    with pytest.raises(Exception, match="made-up task failure"):
        write_file(
            Document(spark.range(900), fields=[make_failing_field(800, lambda: True)]),
            tmp_path / "out.csv",
        )
    assert read_output_files(tmp_path) == {"out.csv": encode_lines(range(500))}
    write_file(Document(spark.range(2)), tmp_path / "out.csv")
    assert read_output_files(tmp_path) == {"out.csv": encode_lines(range(2))}


@pytest.mark.parametrize("gzip", [False, True])
def test_file_spanning_tasks_has_single_header_and_footer(spark, tmp_path, gzip):
    df = create_shuffled_df(spark, 3000).selectExpr(
        "id", "if(id < 2000, 5, id % 10) AS owner"
    )
    document = Document(
        Dataset(df, ["id"], "id"),
        header=["n"],
        footer=["end"],
        dialect=Dialect(bom=True),
    )
    manifest = FileSet(spark, tmp_path).write(
        document,
        by=["owner"],
        name=csv_name("owner"),
        expected=spark.range(11).toDF("owner"),
        gzip=gzip,
    )
    ids_by_owner = {
        owner: [n for n in range(3000) if (5 if n < 2000 else n % 10) == owner]
        for owner in range(11)
    }
    files = read_output_files(tmp_path)
    assert len(files) == manifest.count() == 11
    for entry in manifest.collect():
        expected = encode_lines(["\ufeffn", *ids_by_owner[entry.owner], "end"])
        # zlib reads a single gzip member, and checks its length and checksum.
        assert (
            zlib.decompress(files[entry.file_name], wbits=31)
            if gzip
            else files[entry.file_name]
        ) == expected
        assert entry[2:] == (
            "written",
            len(ids_by_owner[entry.owner]),
            len(expected),
            md5(expected),
            len(files[entry.file_name]),
        )


@pytest.mark.parametrize("name", ["../out.csv", "/out.csv", "", None])
def test_file_name_must_resolve_inside_output_folder(spark, tmp_path, name):
    with pytest.raises(Exception, match="does not name a path inside"):
        FileSet(spark, tmp_path / "set").write(
            Document(spark.range(1)), by=["id"], name=lit(name).cast("string")
        )
    assert not list(tmp_path.rglob("*.csv"))


def test_refresh_rewrites_only_changed_files_and_deletes_nothing(spark, tmp_path):
    def write(rows: list[tuple], **kwargs):
        document = Document(
            spark.createDataFrame(rows, "owner string, value int"), fields=["value"]
        )
        return file_set.write(document, by=["owner"], name=csv_name("owner"), **kwargs)

    file_set = FileSet(spark, tmp_path)
    write([("same", 1), ("changed", 2), ("emptied", 3)])
    stats_before = stat_signatures([tmp_path / "same.csv"])
    write([("same", 1), ("changed", 4), ("new", 5)], replacing=file_set.manifest())
    expected_statuses = [
        ("same", "kept"),
        ("changed", "rewritten"),
        ("emptied", "removed"),
        ("new", "written"),
    ]
    assert_rows_equal(file_set.manifest().select("owner", "status"), expected_statuses)
    assert stat_signatures(stats_before) == stats_before
    assert read_output_files(tmp_path) == {
        "same.csv": b"1\n",
        "changed.csv": b"4\n",
        "emptied.csv": b"3\n",
        "new.csv": b"5\n",
    }


def test_check_files_detects_missing_altered_and_unlisted_files(spark, tmp_path):
    file_set = FileSet(spark, tmp_path)
    file_set.write(
        Document(spark.range(4)),
        by=["id"],
        name=concat(csv_name("id"), lit(".gz")),
        gzip=True,
    )
    # The files are deliberately corrupted for the test.
    (tmp_path / "1.csv.gz").replace(tmp_path / "2.csv.gz")
    (tmp_path / "3.csv.gz").write_bytes(b"not gzip")
    (tmp_path / "old" / "older").mkdir(parents=True)
    unlisted_files = ["stray.csv", "old/older/.empty"]
    for name in unlisted_files:
        (tmp_path / name).touch()
    expected_findings = {
        f"{n}.csv.gz": finding
        for n, finding in enumerate(["intact", "missing", "altered", "altered"])
    }
    expected_findings |= dict.fromkeys(unlisted_files, "unlisted")
    assert_rows_equal(
        check_files(file_set).select("file_name", "finding"), expected_findings.items()
    )


def test_file_set_preserves_sort_order_and_splits_skewed_key_across_partitions(
    spark, tmp_path
):
    df = (
        create_shuffled_df(spark, 3000)
        .selectExpr("id", "if(id % 10 = 0, id % 100, 7) AS owner")
        .orderBy(desc("id"))
    )
    document = Document(df, fields=["id"])
    FileSet(spark, tmp_path).write(document, by=["owner"], name=csv_name("owner"))
    assert read_output_files(tmp_path)["7.csv"] == encode_lines(
        n for n in reversed(range(3000)) if n % 10
    )
    with create_scratch_folder(spark) as staging:
        (records_df,) = sorted_records(document, ["owner"], (), staging)
        partition_ids_df = records_df.select(spark_partition_id().alias("task"))
        assert (
            partition_ids_df.groupBy("task").count().agg(F.max("count")).first()[0]
            < 1600
        )


@pytest.mark.parametrize(
    "keys", [[("a-b", "c"), ("a", "b-c")], [("x", None), (None, "x")]]
)
def test_file_set_rejects_file_name_collision_between_keys(spark, tmp_path, keys):
    document = Document(
        Dataset(
            spark.createDataFrame(keys, "one string, two string").coalesce(1),
            order_by="one",
        )
    )
    with pytest.raises(Exception, match="would both be written") as exc_info:
        FileSet(spark, tmp_path).write(
            document, by=["one", "two"], name=csv_name("one", "two")
        )
    assert all(
        str({"one": one, "two": two}) in str(exc_info.value) for one, two in keys
    )
    assert not list(tmp_path.glob("*.csv"))


def test_reprocessed_request_output_matches_reported_checksum(spark, tmp_path):
    schema = "request_id int, download_name string, style_no int, id int"
    requests_df = spark.createDataFrame([(1, "é" * 200 + ".csv.gz", 0, 0)], schema)
    for title in ("old", "new"):
        document = Document(Dataset(spark.range(1), [lit(title)], "id"))
        (entry,) = (
            FileRequestHandler(
                FileSet(spark, tmp_path), lambda _: [{0: document}], "id"
            )
            .serve(requests_df)
            .collect()
        )
    assert read_output_files(tmp_path) == {f"1/{'é' * 124}.csv.gz": b"new\n"}
    assert (entry.md5, len(entry.download_name)) == (md5(b"new\n"), 207)


def render_title_files(articles_df, order_by, folder: Path) -> dict[str, bytes]:
    """Render requests for author 7 in two styles, a null author, an author without articles, and an unknown style."""
    spark = articles_df.sparkSession
    titles = Dataset(articles_df, ["id", "title"], order_by)
    styles = {
        0: Document(titles),
        1: Document(titles, dialect=Dialect(encoding="SJIS", transcoding="lenient")),
    }
    rows = [
        (1, "a", 0, 7),
        (2, "a", 1, 7),
        (3, "a", 0, None),
        (4, "a", 0, 9),
        (5, "a", 2, 7),
    ]
    requests_df = spark.createDataFrame(
        rows, "request_id int, download_name string, style_no int, author int"
    )
    FileRequestHandler(FileSet(spark, folder), lambda _: [styles], "author").serve(
        requests_df
    )
    return read_output_files(folder)


@pytest.fixture
def odd_articles(spark):
    rows = [
        (3, 7, "é"),
        (1, 7, None),
        (3, 7, "é"),
        (None, 7, ""),
        (4, None, "x"),
        (5, 8, "y"),
    ]
    return spark.createDataFrame(rows, "id int, author int, title string")


def test_requested_records_are_read_once(spark, odd_articles, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    files = render_title_files(
        odd_articles.mapInArrow(count_rows, odd_articles.schema), "id", tmp_path
    )
    assert files == {
        "1/a": ",\n1,\n3,é\n3,é\n".encode(),
        "2/a": b",\n1,\n3,?\n3,?\n",
        "3/a": b"",
        "4/a": b"",
    }
    assert rows_read.value == odd_articles.count()


def test_requested_records_can_be_ordered_by_expression(odd_articles, tmp_path):
    assert (
        render_title_files(odd_articles, odd_articles["id"].desc(), tmp_path)["2/a"]
        == b"3,?\n3,?\n1,\n,\n"
    )


def test_writers_support_multiple_datasets(spark, tmp_path):
    first_df, second_df = (
        create_shuffled_df(spark, num_rows).withColumn("owner", col("id") % 2)
        for num_rows in (50, 30)
    )
    datasets = {
        "first": Dataset(first_df, ["id"], "id"),
        "second": Dataset(second_df, ["id", "id"], "id"),
    }
    lines = [*range(50), *(f"{n},{n}" for n in range(30))]
    document = Document(datasets, header=["n"])
    FileSet(spark, tmp_path / "set").write(
        document, by=["owner"], name=csv_name("owner")
    )
    assert read_output_files(tmp_path / "set") == {
        f"{owner}.csv": encode_lines(["n", *lines[owner::2]]) for owner in (0, 1)
    }
    split_by_rows(document, tmp_path / "rows", 30)
    assert list(read_output_files(tmp_path / "rows").values()) == [
        encode_lines(["n", *lines[offset : offset + 30]]) for offset in (0, 30, 60)
    ]
    split_by_bytes(document, tmp_path / "bytes", 100)
    assert b"".join(
        content[2:] for content in read_output_files(tmp_path / "bytes").values()
    ) == encode_lines(lines)
    assert not write_resumable(document, tmp_path / "resumed", share=0.7)
    assert write_resumable(document, tmp_path / "resumed")
    assert read_concatenated_parts(tmp_path / "resumed") == encode_lines(["n", *lines])
    write_bulk(Document(datasets), tmp_path / "bulk")
    assert read_concatenated_parts(tmp_path / "bulk") == encode_lines(lines)


def test_nested_collections_produce_documents_linked_by_ancestor_positions(
    spark, tmp_path
):
    df = spark.sql(
        "SELECT 7 AS id, named_struct('n', 1, 'boxes', array(map('a', array(5, 6)), NULL)) AS shop"
    )
    write_parts_together(
        {
            tmp_path / name: document
            for name, document in linked_documents(df, "shops", "id").items()
        }
    )
    assert {
        folder.name: read_concatenated_parts(folder).decode().split()
        for folder in tmp_path.iterdir()
    } == {
        "shops": ["id,shop.n", "7,1"],
        "shop.boxes": ["id,position", "7,0", "7,1"],
        "shop.boxes.value": ["id,shop.boxes.position,position,key", "7,0,0,a"],
        "shop.boxes.value.value": [
            "id,shop.boxes.position,shop.boxes.value.position,position,value",
            "7,0,0,0,5",
            "7,0,0,1,6",
        ],
    }


def test_write_bulk_supports_custom_terminator_and_codec_but_rejects_bom_without_header(
    spark, tmp_path
):
    df = spark.createDataFrame([("a\nb",), (None,)], "text string").coalesce(1)
    totals = write_bulk(
        Document(df, dialect=Dialect(eol="¶~")), tmp_path / "bulk", "gzip"
    )
    assert (
        zlib.decompress(read_concatenated_parts(tmp_path / "bulk"), wbits=31).decode()
        == '"a¶~b"¶~¶~'
    )
    assert totals == {"n_records": 2, "n_bytes": 13}
    with pytest.raises(InvalidOption, match="no header"):
        write_bulk(Document(df, dialect=Dialect(bom=True)), tmp_path / "other")


@pytest.mark.parametrize("count", [0, 1, 500])
def test_write_bulk_writes_header_and_footer_once(spark, tmp_path, count):
    dataset = Dataset(create_shuffled_df(spark, count), order_by="id")
    dialect = Dialect(bom=True, separator_hint=True)
    totals = write_bulk(
        Document(dataset, header=["n"], footer=["end"], dialect=dialect),
        tmp_path / "bulk",
    )
    expected = encode_lines(["\ufeffsep=,", "n", *range(count), "end"])
    assert read_concatenated_parts(tmp_path / "bulk") == expected and totals == {
        "n_records": count,
        "n_bytes": len(expected),
    }


def test_split_by_rows_spans_partition_boundaries(spark, tmp_path):
    split_by_rows(
        Document(Dataset(create_shuffled_df(spark, 1003), order_by="id"), header=["n"]),
        tmp_path,
        70,
    )
    assert list(read_output_files(tmp_path).values()) == [
        encode_lines(["n", *range(1003)[offset : offset + 70]])
        for offset in range(0, 1003, 70)
    ]


@pytest.mark.parametrize("limit", [3, 60, 700, 9000, 10**6])
def test_split_by_bytes_leaves_no_adjacent_files_mergeable_within_limit(
    spark, tmp_path, limit
):
    rng = random.Random(limit)
    texts = ["x" * rng.choice([0, 1, 5, 20, 57, 58, 200]) for _ in range(600)]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    split_by_bytes(Document(Dataset(df, ["text"], "id"), header=["h"]), tmp_path, limit)
    bodies = [
        content.removeprefix(b"h\n") for content in read_output_files(tmp_path).values()
    ]
    assert b"".join(bodies) == encode_lines(texts)
    assert all(len(body) + 2 <= limit or body.count(b"\n") == 1 for body in bodies)
    assert all(len(first + second) + 2 > limit for first, second in pairwise(bodies))


def test_splitting_leaves_no_staged_records(spark, tmp_path):
    shared_root = Path(get_shared_root(spark).path)
    paths_before = set(shared_root.rglob("*"))
    df = spark.range(400).selectExpr(
        "id", "array_join(transform(sequence(1, 99), n -> sha(id || n)), '') AS text"
    )
    split_by_rows(
        Document(Dataset(df, order_by="id")), tmp_path / "rows", 100, keys=["id"]
    )
    split_by_bytes(
        Document(Dataset(df, order_by="id")), tmp_path / "bytes", 300_000, keys=["id"]
    )
    assert (
        sum(
            path.stat().st_size
            for path in set(shared_root.rglob("*")) - paths_before
            if path.is_file()
        )
        < 50_000
    )
    assert not list(tmp_path.rglob("_staging*"))


def test_encoding_error_fails_only_affected_split_file(spark, tmp_path):
    dataset = Dataset(spark.range(6), [when(col("id") == 3, "é").otherwise("e")], "id")
    manifest = split_by_rows(
        Document(dataset, dialect=Dialect(encoding="ascii")), tmp_path, 2
    ).manifest
    assert_rows_equal(
        manifest.select("file_no", "status"),
        [(1, "written"), (2, "failed"), (3, "written")],
    )
    assert list(read_output_files(tmp_path).values()) == [b"e\ne\n"] * 2


def test_split_by_rows_rejects_non_empty_folder(spark, tmp_path):
    split_by_rows(Document(spark.range(3)), tmp_path, 1)
    with pytest.raises(FileExistsError):
        split_by_rows(Document(spark.range(2)), tmp_path, 1)


def test_max_bytes_must_exceed_header_size(spark, tmp_path):
    with pytest.raises(InvalidOption, match="max_bytes"):
        split_by_bytes(Document(spark.range(1), header=["heading"]), tmp_path, 8)


def test_resume_preserves_completed_parts(spark, tmp_path):
    document = Document(
        Dataset(create_shuffled_df(spark, 900), order_by="id"),
        header=["n"],
        footer=["end"],
    )
    assert not write_resumable(document, tmp_path, records_per_part=100, share=0.3)
    partial_stats = stat_signatures(list_part_files(tmp_path))
    assert len(partial_stats) == 3 and not (tmp_path / "_SUCCESS").exists()
    assert write_resumable(document, tmp_path, records_per_part=100)
    assert stat_signatures(partial_stats) == partial_stats
    assert read_concatenated_parts(tmp_path) == encode_lines(["n", *range(900), "end"])
    final_stats = stat_signatures(tmp_path.rglob("*"))
    assert (
        write_resumable(document, tmp_path)
        and stat_signatures(tmp_path.rglob("*")) == final_stats
    )


def test_export_resumes_after_crash(spark, tmp_path):
    recovery_marker = tmp_path / "repaired"
    folder = tmp_path / "out"
    document = Document(
        Dataset(
            create_shuffled_df(spark, 900),
            [make_failing_field(650, lambda: not recovery_marker.exists())],
            "id",
        )
    )
    with pytest.raises(Exception, match="made-up task failure"):
        write_resumable(document, folder, records_per_part=100)
    assert 0 < len(list_part_files(folder)) < 9 and not (folder / "_SUCCESS").exists()
    recovery_marker.touch()
    assert write_resumable(document, folder, records_per_part=100)
    assert read_concatenated_parts(folder) == encode_lines(range(900))


def test_resume_requires_same_options(spark, tmp_path):
    def build_document(pattern: str = "%d", **options) -> Document:
        fields = [("id", pattern), Spread(array("id"))]
        return Document(
            Dataset(spark.range(100), fields, "id"), dialect=Dialect(**options)
        )

    write_resumable(build_document(), tmp_path, share=0.5)
    for changed_document in (build_document("%x"), build_document(eol="~")):
        with pytest.raises(FileExistsError, match="other input files or options"):
            write_resumable(changed_document, tmp_path)
    assert write_resumable(build_document(), tmp_path)


def test_resume_requires_same_query_and_input_files(spark, tmp_path):
    def build_document(remainder: int) -> Document:
        return Document(
            Dataset(
                spark.read.parquet(str(table_path)).filter(f"id % 2 = {remainder}"),
                order_by="id",
            )
        )

    table_path = tmp_path / "a table.parquet"
    pq.write_table(pa.table({"id": range(40)}), table_path)
    write_resumable(build_document(0), tmp_path / "out", share=0.2)
    with pytest.raises(FileExistsError, match="another query"):
        write_resumable(build_document(1), tmp_path / "out")
    assert not write_resumable(build_document(0), tmp_path / "out", share=0.2)
    pq.write_table(pa.table({"id": range(1, 41)}), table_path)
    with pytest.raises(FileExistsError, match="other input files"):
        write_resumable(build_document(0), tmp_path / "out")


def test_export_resumes_in_another_process(spark, tmp_path):
    pq.write_table(pa.table({"id": range(40)}), tmp_path / "table.parquet")
    query = f"SELECT * FROM parquet.`{tmp_path}/table.parquet` WHERE exists(array(id), n -> n % 2 = 0)"
    write_resumable(
        Document(Dataset(spark.sql(query), order_by="id")), tmp_path / "out", share=0.5
    )
    script = f"""if True:
        from rowpress import Dataset, Document, session, write_resumable
        rows = session.build_session("local[1]", {{"spark.sql.session.timeZone": "Europe/Berlin"}}).sql({query!r})
        write_resumable(Document(Dataset(rows, order_by="id")), "{tmp_path}/out")"""
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[1],
        check=True,
        timeout=300,
    )
    assert read_concatenated_parts(tmp_path / "out") == encode_lines(range(0, 40, 2))


def test_incremental_export_reads_and_deduplicates_only_new_rows(spark, tmp_path):
    def build_document(new_rows_df) -> Document:
        plans.append(executed_plan(new_rows_df))
        return Document(Dataset(new_rows_df, order_by="id"))

    pq.write_table(
        pa.table({"id": [*range(100), 99, None], "text": ["x"] * 102}),
        tmp_path / "feed.parquet",
    )
    source_df = spark.read.parquet(str(tmp_path / "feed.parquet"))
    plans = []
    export = IncrementalExport(spark, tmp_path / "out", "id")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        counts = [
            export.run(df, build_document).n_records
            for df in (
                source_df.filter("id < 97"),
                source_df.dropna(),
                source_df,
                source_df,
            )
        ]
    assert counts == [97, 3, 1, 0]
    join_subplan = plans[1].partition("LeftSemi")[2]
    assert (
        "GreaterThanOrEqual(id,97)" in join_subplan and "Aggregate" not in join_subplan
    )
    assert "FileScan" not in plans[3]


def test_append_parts_is_idempotent_after_interrupted_run(spark, tmp_path, monkeypatch):
    def append_batch(batch_id: int, start: int, stop: int) -> None:
        append_parts(
            Document(spark.range(start, stop), dialect=Dialect(bom=True)),
            tmp_path,
            batch_id,
        )

    append_batch(0, 0, 0)
    append_batch(1, 0, 5)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch_publish_to_fail(patch)
        append_batch(2, 5, 9)
    append_batch(2, 5, 9)
    append_batch(2, 5, 9)
    assert read_concatenated_parts(tmp_path) == b"\xef\xbb\xbf" + encode_lines(range(9))


def test_incremental_export_commits_progress_only_after_successful_write(
    spark, tmp_path, monkeypatch
):
    def run_export(ids: list[int], field="id"):
        source_df = spark.createDataFrame(
            [(record_id,) for record_id in ids], "id bigint"
        )
        IncrementalExport(spark, tmp_path, "id").run(
            source_df, lambda new_rows_df: Document(Dataset(new_rows_df, [field], "id"))
        )

    run_export([5, 6, 6])
    with pytest.raises(Exception, match="made-up task failure"):
        run_export([5, 6, 7], make_failing_field(7, lambda: True))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch_publish_to_fail(patch)
        run_export([5, 6, 7])
    for _ in range(3):
        run_export([5, 6, 7, 1])
    assert [
        read_concatenated_parts(folder) for folder in sorted(tmp_path.iterdir())
    ] == [b"5\n6\n", b"7\n", b"1\n", b""]


# The records are deliberately corrupted for the test.
@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        (b"", "'lost': 1"),
        (b"0,a\n0,a\n", "'repeated': 2"),
        (b"0,a\n77,a\n", "'unknown': 1"),
        (b"0,a,b\n", None),
        (b"0\n", None),
    ],
)
def test_verify_round_trip_detects_corruption(spark, tmp_path, damaged, complaint):
    source_df = spark.range(2, numPartitions=2).withColumn("text", lit("a"))
    written = write_parts(Document(source_df, header=source_df.columns), tmp_path)
    list_part_files(tmp_path)[1].write_bytes(damaged)
    with pytest.raises(
        BrokenDelivery if complaint else Exception, match=complaint or "MALFORMED"
    ):
        verify_round_trip(written, source_df, "id", ["text"])
