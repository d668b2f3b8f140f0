"""Render documents into staged parts: one per task and document, in one Spark job."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from rowpress.errors import InvalidOption
from rowpress.plans.document import Document
from rowpress.sinks.staging import StagedFile, rows_to_batches, concat_binary_values
from rowpress.storage import Location

# The columns that locate a record in a written document.
POSITION_COLUMNS = ("part_no", "record_no", "byte_offset", "n_bytes")

_TASK_REPORT_SCHEMA = pa.schema(
    {
        "document": pa.int32(),
        "section": pa.int32(),
        "partition": pa.int32(),
        "n_unfit": pa.int64(),
        "file": pa.string(),
        "index_file": pa.string(),
        "n_records": pa.int64(),
        "n_bytes": pa.int64(),
        "md5": pa.string(),
    }
)


class Part(NamedTuple):
    """Metadata for a part file, which holds a sequence of complete records.

    ``start`` is the byte offset of the first record, nonzero only if there is a byte order mark.
    ``index_file`` lists the size of each record and the requested key columns.
    """

    file: str
    index_file: str | None
    n_records: int
    n_bytes: int
    md5: str
    start: int = 0
    is_data: bool = True


class StagingPaths(NamedTuple):
    """Staging locations for a document's part files and optional index files."""

    parts: Location
    indexes: Location | None


class PartWriter:
    """Streams batches of encoded records into a staged part and its index."""

    def __init__(self, staging: StagingPaths, bom: bytes = b""):
        self.n_unfit = 0
        self._n_records = 0
        self._start = len(bom)
        self._file = StagedFile(staging.parts)
        self._file.write(bom)
        self._index = (
            staging.indexes and staging.indexes / f"{uuid.uuid4().hex}.parquet"
        )
        self._index_writer = None

    def write(self, records: pa.Array, keys: dict[str, pa.Array]) -> None:
        """Append records with their key columns. A null record means encoding failed and invalidates the part."""
        self.n_unfit += records.null_count
        self._n_records += len(records)
        if not self.n_unfit:
            self._file.write(concat_binary_values(records))
        if self._index:
            index_batch = pa.record_batch(
                {**keys, "n_bytes": pc.binary_length(records).cast(pa.int64())}
            )
            self._index_writer = self._index_writer or pq.ParquetWriter(
                self._index.path, index_batch.schema, filesystem=self._index.filesystem
            )
            self._index_writer.write_batch(index_batch)

    def close(self, is_data: bool = True) -> Part:
        """Close the files and return the part's metadata."""
        self._file.close()
        if self._index_writer:
            self._index_writer.close()
        file = self._file
        index_file = self._index and self._index.name
        return Part(
            file.location.name,
            index_file,
            self._n_records,
            file.n_bytes,
            file.md5,
            self._start,
            is_data,
        )


def stage_documents(
    documents: Sequence[Document],
    staging_paths: Sequence[StagingPaths],
    keys: Sequence[str | Column] = (),
) -> list[list[Part] | None]:
    """Stage each document and return its parts in order, or None for a document that fails strict encoding.

    Datasets with the same rows and order are read and sorted once, even when shared across documents.
    The driver collects one report per task and document, never the records themselves.
    """
    framings = [
        None if callable(document.footer) else document.framing()
        for document in documents
    ]
    reports = _render(documents, staging_paths, keys)
    staged_parts = []
    for doc_id, (document, framing, staging) in enumerate(
        zip(documents, framings, staging_paths)
    ):
        parts = [
            Part(row.file, row.index_file, row.n_records, row.n_bytes, row.md5)
            for row in reports[doc_id]
        ]
        n_records = sum(part.n_records for part in parts)
        framing = (framing or document.framing(n_records)).around(n_records)
        if not framing.fits or any(row.n_unfit for row in reports[doc_id]):
            staged_parts.append(None)
            continue
        header = stage_literals(staging, framing.head, framing.mark)
        footer = stage_literals(staging, framing.tail)
        staged_parts.append(header + parts + footer)
    return staged_parts


def stage_literals(
    staging: StagingPaths, records: Sequence[bytes], bom: bytes = b""
) -> list[Part]:
    """Stage a document's header or footer as one part. Return an empty list if there is nothing to write."""
    if not records and not bom:
        return []
    writer = PartWriter(staging, bom)
    writer.write(pa.array(records, pa.binary()), {})
    return [writer.close(is_data=False)]


def key_schema(document: Document, keys: Sequence[str | Column]) -> StructType:
    """Return the schema of the key columns in a document's index, rejecting reserved names."""
    schema = (
        document.datasets[0].frame.select(*keys).schema.toNullable()
        if keys
        else StructType()
    )
    if conflicts := sorted(
        {*POSITION_COLUMNS, "data", "line"}.intersection(schema.names)
    ):
        raise InvalidOption(
            "keys",
            f"the index has its own use for the names {conflicts}; give these keys an alias",
        )
    return schema


def _render(
    documents: Sequence[Document], staging_paths: Sequence[StagingPaths], keys: Sequence
) -> dict[int, list]:
    """Run the Spark job and return each document's task reports, sorted by section and partition."""
    sources, outputs = {}, defaultdict(dict)
    for doc_id, document in enumerate(documents):
        for section, dataset in enumerate(document.datasets):
            df = dataset.rows()
            source_key = (id(df), *map(str, dataset.order_by))
            sources.setdefault(source_key, (df, dataset))
            outputs[source_key][doc_id, section] = document.encoded(section)
    report_dfs = [
        _write(dataset.ordered_rows(), outputs[source_key], staging_paths, keys)
        for source_key, (_, dataset) in sources.items()
    ]
    reports = defaultdict(list)
    for row in sorted(
        reduce(DataFrame.union, report_dfs).collect() if report_dfs else []
    ):
        reports[row.document].append(row)
    return reports


def _write(
    df: DataFrame,
    outputs: dict[tuple[int, int], Column],
    staging_paths: Sequence[StagingPaths],
    keys: Sequence,
) -> DataFrame:
    """Write one part per partition and output column. ``outputs`` is keyed by (document, section)."""
    output_ids, n_keys = list(outputs), len(keys)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writers = []
        for batch in filter(len, batches):
            writers = writers or [
                PartWriter(staging_paths[doc_id]) for doc_id, _ in output_ids
            ]
            key_columns = dict(zip(batch.schema.names[:n_keys], batch.columns))
            for writer, records in zip(writers, batch.columns[n_keys:]):
                writer.write(records, key_columns)
        partition_id = TaskContext.get().partitionId()
        reports = (
            {
                "document": doc_id,
                "section": section,
                "partition": partition_id,
                "n_unfit": writer.n_unfit,
            }
            | writer.close()._asdict()
            for (doc_id, section), writer in zip(output_ids, writers)
        )
        return rows_to_batches(reports, _TASK_REPORT_SCHEMA)

    columns = (column.alias(f"record_{i}") for i, column in enumerate(outputs.values()))
    return df.select(*keys, *columns).mapInArrow(
        write_partition, from_arrow_schema(_TASK_REPORT_SCHEMA)
    )
