"""Verify an export as a downstream consumer would: by checksum and with a standard CSV reader."""

from __future__ import annotations

import gzip
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    ifnull,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    max_by,
    md5,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from rowpress.errors import BrokenDelivery
from rowpress.sinks.file_set import FileSet
from rowpress.sinks.staging import rows_to_batches, compute_md5, batches_to_rows
from rowpress.sinks.written import WrittenDocument
from rowpress.sources.csv_files import read_csv
from rowpress.storage import create_scratch_folder


def check_files(file_set: FileSet) -> DataFrame:
    """Compare a file set's current manifest entries with its folder, returning a ``finding`` per file.

    The finding is ``intact``, ``missing``, ``altered`` or ``unlisted``; unlisted files have null manifest columns.
    Executors list the folder and re-read the stored files in chunks, decompressing those ending in ``.gz``.
    """
    folder = file_set.location

    def verify_file(
        file_name: str, expected_md5: str | None, is_stored: bool | None
    ) -> str:
        if not is_stored or expected_md5 is None:
            return "unlisted" if is_stored else "missing"
        try:
            actual_md5 = compute_md5(
                [folder / file_name], "gzip" if file_name.endswith(".gz") else None
            )
        except OSError:
            return "altered"
        return "intact" if actual_md5 == expected_md5 else "altered"

    @arrow_udf("string")
    def verify_file_udf(
        file_names: pa.Array, md5s: pa.Array, stored_flags: pa.Array
    ) -> pa.Array:
        return pa.array(
            map(
                verify_file,
                file_names.to_pylist(),
                md5s.to_pylist(),
                stored_flags.to_pylist(),
            ),
            pa.string(),
        )

    stored_df = _list_stored_files(file_set).withColumn("_is_stored", lit(True))
    all_files_df = file_set.share_out(
        file_set.manifest()
        .filter(isnotnull("md5"))
        .join(stored_df, "file_name", "full")
    )
    finding = verify_file_udf.asNondeterministic()("file_name", "md5", "_is_stored")
    return all_files_df.withColumn("finding", finding).drop("_is_stored")


def reconcile_uploads(
    uploads_df: DataFrame, manifest_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Reconcile uploads with the sender's manifest on ``join_keys``, returning one ``finding`` per key.

    ``uploads_df`` has ``file_id``, ``path`` and ``content``, which is gzipped if the path ends in ``.gz``.
    ``manifest_df`` has ``entry_id`` and the uncompressed ``n_bytes`` and ``md5``; the latest entry per key is used.
    A key is ``intact`` if any of its uploads matches that entry, ``altered`` if none matches but one is readable,
    and otherwise ``unreadable``, ``missing`` or ``unlisted``. ``file_id`` identifies the best upload (intact first,
    then readable), with ties going to the highest ID.
    Sizes and checksums are computed before the join, so file contents are never shuffled.
    """

    @arrow_udf("string")
    def gzip_fingerprint_udf(contents: pa.Array) -> pa.Array:
        return pa.array(
            [_decompressed_size_and_md5(content.as_py()) for content in contents],
            pa.string(),
        )

    content = col("content")
    is_gzipped = col("path").endswith(".gz")
    plain_fingerprint = when(
        ~is_gzipped, concat(length(content).cast("string"), lit(" "), md5(content))
    )
    actual_df = uploads_df.select(
        *join_keys,
        "file_id",
        ifnull(
            plain_fingerprint, gzip_fingerprint_udf(when(is_gzipped, content))
        ).alias("found"),
    )
    expected_fingerprint = max_by(concat_ws(" ", "n_bytes", lower("md5")), "entry_id")
    finding = (
        when(isnull("claim"), "unlisted")
        .when(isnull("file_id"), "missing")
        .when(isnull("found"), "unreadable")
        .when(col("found") == col("claim"), "intact")
        .otherwise("altered")
    )
    best_upload = F.max(
        struct(
            finding == "intact", isnotnull("found"), "file_id", finding.alias("finding")
        )
    )
    joined_df = actual_df.join(
        manifest_df.groupBy(*join_keys).agg(expected_fingerprint.alias("claim")),
        list(join_keys),
        "full",
    )
    findings_df = joined_df.groupBy(*join_keys).agg(
        best_upload.alias("best"), count("file_id").alias("n_uploads")
    )
    return findings_df.select(*join_keys, "best.finding", "best.file_id", "n_uploads")


def verify_round_trip(
    written: WrittenDocument, source_df: DataFrame, key: str, text_cols: Sequence[str]
) -> DataFrame:
    """Read back a document's part files and compare each record with its source row.

    The document must be comma-separated, with a header of ``key`` and ``text_cols``. The result has those
    columns as read, with empty cells as empty strings, plus an ``intact`` flag. Missing, duplicate or
    unexpected records raise ``BrokenDelivery``, and a record with the wrong column count fails the read.
    """
    spark = written.spark
    column_names = [key, *text_cols]
    string_fields = [StructField(name, StringType()) for name in column_names]

    def read_parts(is_data: bool, fields: list[StructField]) -> DataFrame:
        paths = [
            (written.folder / part.file).uri
            for part in written.parts
            if part.is_data == is_data
        ]
        return read_csv(
            spark, paths, StructType(fields), eol=written.dialect.eol, header=False
        )

    if [list(row) for row in read_parts(False, string_fields).take(2)] != [
        column_names
    ]:
        raise BrokenDelivery(
            f"{written.folder} does not have the one header {column_names}"
        )

    # Hash the source side of the join so the text columns are shuffled only once.
    row_hash = sha2(to_json(struct(*text_cols)), 256)
    count_per_key = count("*").over(Window.partitionBy(key))
    exported_df = (
        read_parts(True, [source_df.schema[key], *string_fields[1:]])
        .fillna("", list(text_cols))
        .withColumn("_copies", count_per_key)
    )
    joined_df = exported_df.join(
        source_df.select(key, row_hash.alias("_digest")), key, "full"
    )
    error_counts = Observation()
    observed_df = joined_df.observe(
        error_counts,
        count_if(isnull("_copies")).alias("lost"),
        count_if(col("_copies") > 1).alias("repeated"),
        count_if(isnull("_digest")).alias("unknown"),
    )
    result_df = create_scratch_folder(spark, "read-back").table(
        observed_df.select(*column_names, (row_hash == col("_digest")).alias("intact"))
    )
    if any(error_counts.get.values()):
        raise BrokenDelivery(
            f"{written.folder} does not match its source: {error_counts.get}"
        )
    return result_df


def _decompressed_size_and_md5(content: bytes | None) -> str | None:
    """Return the decompressed size and MD5 across all members of a gzip file, read in chunks.

    Returns None if the content is empty, truncated, corrupt or not gzip.
    """
    try:
        with gzip.open(io.BytesIO(content or b"")) as stream:
            digest = hashlib.file_digest(
                stream, partial(hashlib.md5, usedforsecurity=False)
            )
            return f"{stream.tell()} {digest.hexdigest()}" if content else None
    except (OSError, EOFError, zlib.error):
        return None


def _list_stored_files(file_set: FileSet) -> DataFrame:
    """List each ``file_name`` under a file set's folder, excluding the manifest. Subfolders are listed in parallel."""
    folder = file_set.location

    def list_top_level(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_infos = (
            info
            for _ in batches
            for info in folder.filesystem.get_file_info(fs.FileSelector(folder.path))
        )
        rows = (
            {"file_name": info.base_name, "is_file": info.is_file}
            for info in file_infos
        )
        return rows_to_batches(
            rows, pa.schema({"file_name": pa.string(), "is_file": pa.bool_()})
        )

    def list_recursively(subfolder: str) -> list[str]:
        file_infos = folder.filesystem.get_file_info(
            fs.FileSelector((folder / subfolder).path, recursive=True)
        )
        return [
            info.path.removeprefix(f"{folder.path}/")
            for info in file_infos
            if info.is_file
        ]

    def expand_subfolders(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        listings = (
            [row["file_name"]] if row["is_file"] else list_recursively(row["file_name"])
            for row in batches_to_rows(batches)
        )
        rows = ({"file_name": name} for names in listings for name in names)
        return rows_to_batches(rows, pa.schema({"file_name": pa.string()}))

    top_level_df = file_set.spark.range(1, numPartitions=1).mapInArrow(
        list_top_level, "file_name string, is_file boolean"
    )
    return file_set.share_out(
        top_level_df.filter(col("file_name") != "_manifest")
    ).mapInArrow(expand_subfolders, "file_name string")
