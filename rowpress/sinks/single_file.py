"""Write each document as a single file with a given name.

Sorting, rendering and encoding are distributed, as for part files. Only the final concatenation
is sequential, which a single file and its MD5 require: one task streams the encoded bytes in
small chunks. Prefer part files if the consumer accepts them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from rowpress.errors import UnmappableText
from rowpress.functions.literals import create_small_dataframe
from rowpress.plans.document import Document
from rowpress.sinks.rendering import Part, StagingPaths, key_schema, stage_documents
from rowpress.sinks.staging import StagedFile, batches_to_rows
from rowpress.sinks.written import WrittenDocument
from rowpress.storage import (
    Location,
    ManagedFolder,
    PathLike,
    resolve_location,
    create_scratch_folder,
)


@dataclass(frozen=True, kw_only=True)
class WrittenFile(WrittenDocument):
    """A document written as a single file, with that file's MD5 checksum."""

    md5: str

    def summary(self) -> DataFrame:
        """Return one row with ``file_name``, ``n_records`` (data records only), ``n_bytes`` and ``md5``."""
        row = {
            "file_name": self.single_file,
            "n_records": self.n_records,
            "n_bytes": self.n_bytes,
            "md5": self.md5,
        }
        return create_small_dataframe(
            self.spark,
            [row],
            "file_name string, n_records bigint, n_bytes bigint, md5 string",
        )


def write_file(
    document: Document,
    path: PathLike,
    *,
    indexed: bool = False,
    keys: Sequence[str | Column] = (),
) -> WrittenFile:
    """Write a document as a single file, atomically replacing any existing file at that path.

    If ``indexed`` is set or ``keys`` are given, an index is stored in the cluster's shared folder so
    that the result can read the records back. Only the output file is placed in the target folder.
    """
    written = write_files_together({path: document}, indexed=indexed, keys=keys)[path]
    if written is None:
        raise UnmappableText(document.dialect.encoding)
    return written


def write_files_together(
    documents: Mapping[PathLike, Document],
    *,
    indexed: bool = False,
    keys: Sequence[str | Column] = (),
) -> dict[PathLike, WrittenFile | None]:
    """Write several documents, each as its own file, reading and sorting shared datasets once.

    A document that cannot be encoded in its strict charset maps to None and produces no file.
    The others are still written.
    """
    if not documents:
        return {}
    spark = next(iter(documents.values())).spark
    targets = [resolve_location(spark, path) for path in documents]
    key_schemas = {
        path: key_schema(document, keys) for path, document in documents.items()
    }
    index_folder = (
        create_scratch_folder(spark, "index").location if indexed or keys else None
    )
    written = dict.fromkeys(documents)
    with ExitStack() as stack:
        folders = [
            stack.enter_context(ManagedFolder(target.parent, "_staging")).location
            for target in targets
        ]
        staged = stage_documents(
            list(documents.values()),
            [StagingPaths(folder, index_folder) for folder in folders],
            keys,
        )
        merged_files = iter(
            _concat_parts(
                spark, [pair for pair in zip(folders, staged) if pair[1] is not None]
            )
        )
        for (path, document), target, parts in zip(documents.items(), targets, staged):
            if parts is not None:
                merged_file, md5 = next(merged_files)
                merged_file.move_to(target)
                written[path] = WrittenFile(
                    spark,
                    target.parent,
                    index_folder,
                    parts,
                    document.dialect,
                    key_schemas[path],
                    target.name,
                    md5=md5,
                )
    return written


def _concat_parts(
    spark: SparkSession, staged: Sequence[tuple[Location, list[Part]]]
) -> list[tuple[Location, str]]:
    """Concatenate each document's parts in a separate task, and return the staged files with their MD5s."""

    def merge_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in batches_to_rows(batches):
            folder, parts = staged[row["id"]]
            with StagedFile(folder) as merged_file:
                for part in parts:
                    merged_file.copy(folder / part.file, 0, part.n_bytes)
            yield pa.record_batch(
                {
                    "id": [row["id"]],
                    "file": [merged_file.location.name],
                    "md5": [merged_file.md5],
                }
            )

    tasks_df = spark.range(len(staged), numPartitions=max(len(staged), 1))
    results = sorted(
        tasks_df.mapInArrow(merge_parts, "id bigint, file string, md5 string").collect()
    )
    return [
        (folder / result.file, result.md5)
        for (folder, _), result in zip(staged, results)
    ]
