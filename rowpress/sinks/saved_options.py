"""Entry points for configuration-driven exports, defined by a source, an option set and a target."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from rowpress.errors import InvalidOption, UnmappableText
from rowpress.plans.datasets import Dataset
from rowpress.plans.profiles import document_from_options
from rowpress.sinks.parts import write_parts, write_encodable_documents
from rowpress.sinks.single_file import write_file
from rowpress.sinks.staging import compute_md5, batches_to_rows
from rowpress.sinks.written import WrittenDocument
from rowpress.status import FAILED, INVALID, WRITTEN
from rowpress.storage import PathLike, resolve_location


class ExportResult(NamedTuple):
    """The result of one export: size and MD5 if its status is ``written``, otherwise an error message."""

    status: str
    n_bytes: int | None = None
    md5: str | None = None
    problem: str | None = None


def export(
    source: Dataset | DataFrame,
    options: Mapping[str, Any],
    target: PathLike,
    *,
    single_file: bool = True,
) -> WrittenDocument:
    """Write a source as a single file or as part files. Options are validated before any data is read."""
    return (write_file if single_file else write_parts)(
        document_from_options(source, options), target
    )


def export_each(
    source: Dataset | DataFrame,
    exports: Mapping[PathLike, Mapping[str, Any]],
    encodings: Collection[str] | None = None,
) -> dict[PathLike, ExportResult]:
    """Write a source as part files to several new or empty folders in one pass, each with its own options.

    An ``invalid`` or ``failed`` export leaves no output and does not affect the others.
    ``encodings`` restricts the allowed charset names, as in :func:`document_from_options`.
    """
    spark = (source.frame if isinstance(source, Dataset) else source).sparkSession
    results = {}
    documents = {}
    for target, options in exports.items():
        resolve_location(spark, target).require_unused()
        try:
            documents[target] = document_from_options(source, options, encodings)
            results[target] = ExportResult(
                FAILED, problem=str(UnmappableText(documents[target].dialect.encoding))
            )
        except InvalidOption as error:
            results[target] = ExportResult(INVALID, problem=str(error))
    written = write_encodable_documents(documents)
    for (target, document), md5 in zip(
        written.items(), _compute_checksums(list(written.values()))
    ):
        results[target] = ExportResult(WRITTEN, document.n_bytes, md5)
    return results


def _compute_checksums(documents: Sequence[WrittenDocument]) -> list[str]:
    """Compute the MD5 of each document, using one task per document because MD5 is inherently sequential."""
    part_files = [
        [document.folder / part.file for part in document.parts]
        for document in documents
    ]

    def hash_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in batches_to_rows(batches):
            yield pa.record_batch(
                {"id": [row["id"]], "md5": [compute_md5(part_files[row["id"]])]}
            )

    if not documents:
        return []
    tasks_df = documents[0].spark.range(len(part_files), numPartitions=len(part_files))
    return [
        row.md5
        for row in sorted(
            tasks_df.mapInArrow(hash_documents, "id bigint, md5 string").collect()
        )
    ]
