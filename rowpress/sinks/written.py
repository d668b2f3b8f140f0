"""Read the records of a written document in parallel, using its index.

Record boundaries cannot be derived from the bytes alone: the terminator may be empty or occur in
the data, and a custom layout can have any format. The index stores the size of every record.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, length, lit, substring, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from rowpress.dialect import Dialect
from rowpress.functions.charsets import decode
from rowpress.functions.literals import create_small_dataframe
from rowpress.sinks.rendering import POSITION_COLUMNS, Part
from rowpress.storage import Location

_SPAN_SCHEMA = "file string, index_file string, start bigint, part_no bigint, record_no bigint, byte_offset bigint"
_BATCH_BYTES = 32 << 20


@dataclass(frozen=True)
class WrittenDocument:
    """A document stored in ``folder``, either as part files or concatenated into a single file."""

    spark: SparkSession
    folder: Location
    indexes: Location | None
    parts: Sequence[Part]
    dialect: Dialect
    keys: StructType
    single_file: str | None = None

    @property
    def n_bytes(self) -> int:
        """The total size of the document in bytes."""
        return sum(part.n_bytes for part in self.parts)

    @property
    def n_records(self) -> int:
        """The number of data records, without separator line, header and footer."""
        return sum(part.n_records for part in self.parts if part.is_data)

    def lines(self) -> DataFrame:
        """Return the 1-based ``record_no`` and the ``line``, without its terminator, for every record."""
        return self.records().select("record_no", self._line())

    def keyed_lines(self) -> DataFrame:
        """Return the key columns and the ``line`` of every data record."""
        return self.records(data_only=True).select(*self.keys.names, self._line())

    def hex_dump(self) -> DataFrame:
        """Return each record's ``record_no`` and ``bytes_hex``. Concatenated in order, the bytes form the document."""
        data = col("data")
        if self.parts and self.parts[0].start:
            with (
                self.folder / (self.single_file or self.parts[0].file)
            ).open_read() as stream:
                bom = stream.read(self.parts[0].start)
            data = when(col("record_no") == 1, concat(lit(bom), data)).otherwise(data)
        return self.records().select("record_no", F.hex(data).alias("bytes_hex"))

    def records(self, data_only: bool = False) -> DataFrame:
        """Return the columns of :meth:`index` plus each record's bytes as ``data``."""
        return self._scan(data_only, with_data=True)

    def index(self) -> DataFrame:
        """Return the keys, ``part_no``, ``record_no``, ``byte_offset`` and ``n_bytes`` of every data record."""
        return self._scan(data_only=True, with_data=False)

    def index_files(self) -> list[str]:
        """Return the URIs of the Parquet files that store the keys and sizes of the data records."""
        return [
            (self.indexes / part.index_file).uri for part in self.parts if part.is_data
        ]

    def _line(self) -> Column:
        data = col("data")
        charset = self.dialect.charset
        content = substring(
            data, 1, length(data) - len(self.dialect.literal_record(""))
        )
        return (
            content.cast("string")
            if charset.codec == "utf-8"
            else decode(content, charset)
        ).alias("line")

    def _scan(self, data_only: bool, with_data: bool) -> DataFrame:
        if self.indexes is None:
            raise ValueError("this document was written without an index")
        folder = self.folder
        index_folder = self.indexes
        single_file = self.single_file
        fields = [
            *self.keys,
            *(StructField(name, LongType()) for name in POSITION_COLUMNS),
        ]
        schema = StructType(fields + [StructField("data", BinaryType())] * with_data)
        arrow_schema = to_arrow_schema(schema)

        def read_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for span in batch.to_pylist():
                    column_batches = _locate_records(
                        index_folder / span["index_file"], span
                    )
                    if with_data:
                        start = span["byte_offset"] if single_file else span["start"]
                        column_batches = _attach_record_data(
                            column_batches,
                            folder / (single_file or span["file"]),
                            start,
                        )
                    yield from (
                        _conform_to_schema(columns, arrow_schema)
                        for columns in column_batches
                    )

        return self._spans(data_only).mapInArrow(read_parts, schema)

    def _spans(self, data_only: bool) -> DataFrame:
        """Return one row per non-empty part, with the record number and document offset of its first record."""
        record_nos = accumulate((part.n_records for part in self.parts), initial=1)
        offsets = accumulate((part.n_bytes for part in self.parts), initial=0)
        spans = [
            part._asdict()
            | {
                "part_no": part_no,
                "record_no": record_no,
                "byte_offset": offset + part.start,
            }
            for part_no, (part, record_no, offset) in enumerate(
                zip(self.parts, record_nos, offsets)
            )
            if part.n_records and (part.is_data or not data_only)
        ]
        return create_small_dataframe(self.spark, spans, _SPAN_SCHEMA)


def _locate_records(index_file: Location, span: dict) -> Iterator[dict]:
    """Yield the index entries of one part with their document positions, in batches of bounded size."""
    record_no = span["record_no"]
    offset = span["byte_offset"]
    with index_file.open_read() as stream:
        for entries in pq.ParquetFile(stream).iter_batches(use_threads=False):
            sizes = entries["n_bytes"].to_numpy()
            byte_offsets = offset + np.cumsum(sizes) - sizes
            batch_bounds = [
                0,
                *(np.flatnonzero(np.diff(byte_offsets // _BATCH_BYTES)) + 1),
                len(sizes),
            ]
            for start, stop in zip(batch_bounds, batch_bounds[1:]):
                yield dict(zip(entries.schema.names, entries[start:stop].columns)) | {
                    "part_no": np.full(stop - start, span["part_no"]),
                    "record_no": np.arange(record_no + start, record_no + stop),
                    "byte_offset": byte_offsets[start:stop],
                }
            record_no, offset = record_no + len(sizes), offset + int(sizes.sum())


def _attach_record_data(
    column_batches: Iterable[dict], file: Location, start: int
) -> Iterator[dict]:
    with file.open_read() as stream:
        stream.seek(start)
        for columns in column_batches:
            offsets = np.concatenate(
                ([0], np.cumsum(columns["n_bytes"].to_numpy()))
            ).astype(np.int32)
            content = stream.read_buffer(int(offsets[-1]))
            if len(content) != offsets[-1]:
                raise EOFError(f"{file} is shorter than its index says")
            data = pa.Array.from_buffers(
                pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), content]
            )
            yield columns | {"data": data}


def _conform_to_schema(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    """Build a batch with the given schema, filling missing columns with nulls (header and footer have no keys)."""
    n_rows = len(columns["record_no"])
    return pa.record_batch(
        [columns.get(field.name, pa.nulls(n_rows, field.type)) for field in schema],
        schema,
    )
