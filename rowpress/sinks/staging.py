"""Executor-side helpers for streaming encoded records into uniquely named staging files.

Each task attempt writes to new file names and returns them in its result. Only files from the
attempts that Spark accepts are published, so lost executors and speculative execution do not
affect the output.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa

from rowpress.storage import Location

_COPY_BUFFER_BYTES = 4 << 20
_ROWS_PER_BATCH = 4096

# A gzip header with deflate compression and no file name or timestamp.
_GZIP_HEADER = bytes.fromhex("1f8b08000000000000ff")


class StagedFile:
    """A staging file writer that tracks the size and MD5 of its content."""

    def __init__(self, folder: Location):
        self.location = folder / uuid.uuid4().hex
        self.n_bytes = 0
        self.stored_bytes = 0
        self._stream = self.location.open_write()
        self._digest = hashlib.md5(usedforsecurity=False)

    def __enter__(self) -> StagedFile:
        return self

    def __exit__(self, *exc_info) -> None:
        self.close()

    @property
    def md5(self) -> str:
        """The MD5 of the content written so far, in lowercase hex."""
        return self._digest.hexdigest()

    def write(self, content: bytes | pa.Buffer) -> None:
        """Append content."""
        self._count(content)
        self._store(content)

    def seam(self) -> int:
        """Return the current offset in the stored file, for use as a :meth:`copy` boundary."""
        return self.stored_bytes

    def copy(self, source: Location, start: int, end: int) -> None:
        """Append the bytes between two :meth:`seam` offsets of another staged file of the same type."""
        for chunk in _read_chunks(source, start, end):
            self.write(chunk)

    def close(self) -> None:
        """Finalize and close the file."""
        self._stream.close()

    def _count(self, content: bytes | pa.Buffer) -> None:
        self._digest.update(content)
        self.n_bytes += len(content)

    def _store(self, data: bytes | pa.Buffer) -> None:
        self._stream.write(data)
        self.stored_bytes += len(data)


class StagedGzip(StagedFile):
    """A single-member gzip file whose segments can be compressed by parallel tasks.

    :meth:`seam` performs a full flush of the deflate stream, so the compressed bytes between two
    flush points can be copied into another file without recompression.
    """

    def __init__(self, folder: Location):
        super().__init__(folder)
        self._deflater = zlib.compressobj(wbits=-zlib.MAX_WBITS)
        self._crc = 0
        self._store(_GZIP_HEADER)

    def write(self, content: bytes | pa.Buffer) -> None:
        self._count(content)
        self._store(self._deflater.compress(content))

    def seam(self) -> int:
        self._store(self._deflater.flush(zlib.Z_FULL_FLUSH))
        return self.stored_bytes

    def copy(self, source: Location, start: int, end: int) -> None:
        self.seam()
        inflater = zlib.decompressobj(wbits=-zlib.MAX_WBITS)
        for chunk in _read_chunks(source, start, end):
            self._store(chunk)
            while content := inflater.decompress(chunk, _COPY_BUFFER_BYTES):
                self._count(content)
                chunk = inflater.unconsumed_tail

    def close(self) -> None:
        self._store(
            self._deflater.flush() + struct.pack("<II", self._crc, self.n_bytes % 2**32)
        )
        super().close()

    def _count(self, content: bytes | pa.Buffer) -> None:
        super()._count(content)
        self._crc = zlib.crc32(content, self._crc)


def concat_binary_values(records: pa.Array) -> bytes | pa.Buffer:
    """Return the concatenated values of a binary array. This is zero-copy, as Arrow stores them contiguously."""
    if not len(records):
        return b""
    _, offsets, data = records.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if pa.types.is_large_binary(records.type) else np.int32
    )
    return data[offsets[records.offset] : offsets[records.offset + len(records)]]


def compute_md5(files: Iterable[Location], compression: str | None = None) -> str:
    """Compute the MD5 of the files' concatenated contents, reading them in chunks."""
    digest = hashlib.md5(usedforsecurity=False)
    for file in files:
        with pa.input_stream(file.open_read(), compression=compression) as stream:
            while chunk := stream.read(_COPY_BUFFER_BYTES):
                digest.update(chunk)
    return digest.hexdigest()


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the rows of Arrow batches as dicts. Use only for file-level metadata, never for data records."""
    for batch in batches:
        yield from batch.to_pylist()


def rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert dicts to Arrow batches; the inverse of :func:`batches_to_rows`.

    Keys not in the schema are ignored, and missing fields are null.
    """
    rows = iter(rows)
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)


def _read_chunks(source: Location, start: int, end: int) -> Iterator[bytes]:
    with source.open_read() as stream:
        stream.seek(start)
        while start < end:
            chunk = stream.read(min(_COPY_BUFFER_BYTES, end - start))
            if not chunk:
                raise EOFError(f"{source} ends before byte {end}")
            start += len(chunk)
            yield chunk
