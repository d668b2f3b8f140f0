"""Store documents as folders of part files. Concatenating the parts in name order yields the document.

Each folder also contains ``_meta/index`` (the size of each record), ``_meta/receipts`` (commit records
with the record count, size and MD5 of each part) and, once the document is complete, ``_SUCCESS``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack

from pyspark.sql import Column, SparkSession
from pyspark.sql.types import StructType

from rowpress.dialect import Dialect
from rowpress.errors import InvalidOption, UnmappableText
from rowpress.plans.document import Document
from rowpress.sinks.rendering import Part, StagingPaths, key_schema, stage_documents
from rowpress.sinks.written import WrittenDocument
from rowpress.storage import Location, ManagedFolder, PathLike, resolve_location

_RENAME_THREADS = 16


class PartFolder:
    """A folder that receives the parts of one document in numbered batches.

    A batch is committed once its commit record is written. The record lists the staged
    files, so a later run can finish publishing them if this one is interrupted.
    """

    def __init__(self, location: Location):
        self.location = location
        self.meta = location / "_meta"
        self.indexes = self.meta / "index"

    @property
    def is_complete(self) -> bool:
        """Whether every part of the document has been published."""
        return (self.location / "_SUCCESS").exists()

    def mark_complete(self) -> None:
        """Write the ``_SUCCESS`` marker to signal that the document is complete."""
        (self.location / "_SUCCESS").open_write().close()

    def has_started(self) -> bool:
        """Return whether any part has been published. A marker file avoids relisting a growing folder."""
        marker = self.meta / "started"
        if not marker.exists() and any(
            name.startswith("part-") for name in self.location.names()
        ):
            marker.open_write().close()
        return marker.exists()

    def describe(self, dialect: Dialect, keys: StructType) -> None:
        """Write the format metadata that readers need: encoding, line ending and key schema."""
        metadata = {
            "encoding": dialect.encoding,
            "eol": dialect.eol,
            "keys": keys.jsonValue(),
        }
        (self.meta / "format.json").write_json(metadata)

    def instalments(self) -> list[int]:
        """Return the IDs of the committed batches, in document order."""
        return [
            int(name.removesuffix(".json"))
            for name in (self.meta / "receipts").names()
            if name.endswith(".json")
        ]

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return self._receipt(batch_id).exists()

    def accept(self, batch_id: int, staging: Location, parts: Sequence[Part]) -> None:
        """Write the commit record for a batch of staged parts."""
        self._receipt(batch_id).write_json(
            {"staging": staging.name, "parts": [part._asdict() for part in parts]}
        )

    def publish(self, batch_id: int, staging: Location | None = None) -> None:
        """Move the files of a committed batch to their final paths. This is idempotent.

        Files are moved from ``staging``, which defaults to the subfolder named in the commit record.
        """
        commit = self._receipt(batch_id).read_json()
        staging = staging or self.location / commit["staging"]
        moves = []
        for part_no, staged_part in enumerate(commit["parts"]):
            final_part = _assign_part_names(Part(**staged_part), batch_id, part_no)
            moves.append(
                (
                    staging / staged_part["index_file"],
                    self.indexes / final_part.index_file,
                )
            )
            moves.append(
                (staging / staged_part["file"], self.location / final_part.file)
            )
        with ThreadPoolExecutor(_RENAME_THREADS) as pool:
            list(pool.map(lambda move: move_idempotent(*move), moves))

    def open(self, spark: SparkSession) -> WrittenDocument:
        """Open the document formed by the committed batches."""
        metadata = (self.meta / "format.json").read_json()
        parts = [
            _assign_part_names(Part(**staged_part), batch_id, part_no)
            for batch_id in self.instalments()
            for part_no, staged_part in enumerate(
                self._receipt(batch_id).read_json()["parts"]
            )
        ]
        dialect = Dialect(encoding=metadata["encoding"], eol=metadata["eol"])
        keys = StructType.fromJson(metadata["keys"])
        return WrittenDocument(spark, self.location, self.indexes, parts, dialect, keys)

    def _receipt(self, batch_id: int) -> Location:
        return self.meta / "receipts" / f"{batch_id:09d}.json"


def write_parts(
    document: Document, folder: PathLike, keys: Sequence[str | Column] = ()
) -> WrittenDocument:
    """Write a document as part files into a new or empty folder.

    ``keys`` are columns to store in the index, so records can be traced back to their source rows.
    """
    return write_parts_together({folder: document}, keys)[folder]


def write_parts_together(
    documents: Mapping[PathLike, Document], keys: Sequence[str | Column] = ()
) -> dict[PathLike, WrittenDocument]:
    """Write several documents, each into its folder, reading and sorting shared datasets once."""
    folders = _require_unused_folders(documents)
    _commit_batch(list(documents.values()), folders, 0, keys)
    for folder in folders:
        folder.mark_complete()
    return {
        path: folder.open(document.spark)
        for (path, document), folder in zip(documents.items(), folders)
    }


def write_encodable_documents(
    documents: Mapping[PathLike, Document],
) -> dict[PathLike, WrittenDocument]:
    """Like :func:`write_parts_together`, but skip documents that cannot be encoded in their strict charset.

    Parts are staged in sibling folders, so no output folder is created for a skipped document.
    """
    folders = _require_unused_folders(documents)
    written = {}
    with ExitStack() as cleanup:
        staging_dirs = [
            cleanup.enter_context(
                ManagedFolder(target.location.parent, "_staging")
            ).location
            for target in folders
        ]
        staged_parts = stage_documents(
            list(documents.values()),
            [StagingPaths(staging, staging) for staging in staging_dirs],
        )
        for (path, document), folder, staging, parts in zip(
            documents.items(), folders, staging_dirs, staged_parts
        ):
            if parts is not None:
                folder.describe(document.dialect, StructType())
                folder.accept(0, staging, parts)
                folder.publish(0, staging)
                folder.mark_complete()
                written[path] = folder.open(document.spark)
    return written


def append_parts(
    document: Document,
    folder: PathLike,
    batch_id: int,
    keys: Sequence[str | Column] = (),
) -> bool:
    """Append a batch to a document. This is idempotent for a given ``batch_id``.

    The byte order mark, separator line and header are written with the first batch that produces output.
    Returns False, without reading the data, if the batch was already committed.
    """
    if document.footer is not None:
        raise InvalidOption(
            "footer", "a growing document has no end to put a footer at"
        )
    target = PartFolder(resolve_location(document.spark, folder))
    if target.has(batch_id):
        target.publish(batch_id)
        return False
    _commit_batch([document], [target], batch_id, keys, data_only=target.has_started())
    return True


def open_parts(spark: SparkSession, folder: PathLike) -> WrittenDocument:
    """Open a document previously exported to a folder."""
    return PartFolder(resolve_location(spark, folder)).open(spark)


def move_idempotent(source: Location, target: Location) -> None:
    """Move a staged file to its target, unless an earlier attempt already moved it."""
    try:
        source.move_to(target)
    except OSError:
        if source.exists() or not target.exists():
            raise


def _require_unused_folders(documents: Mapping[PathLike, Document]) -> list[PartFolder]:
    return [
        PartFolder(resolve_location(document.spark, path).require_unused())
        for path, document in documents.items()
    ]


def _commit_batch(
    documents: list[Document],
    folders: list[PartFolder],
    batch_id: int,
    keys: Sequence,
    data_only: bool = False,
) -> None:
    schemas = [key_schema(document, keys) for document in documents]
    with ExitStack() as on_failure:
        staging_dirs = [
            on_failure.enter_context(ManagedFolder(folder.location, "_staging"))
            for folder in folders
        ]
        staged_parts = stage_documents(
            documents,
            [StagingPaths(tmp.location, tmp.location) for tmp in staging_dirs],
            keys,
        )
        for document, parts in zip(documents, staged_parts):
            if parts is None:
                raise UnmappableText(document.dialect.encoding)
        on_failure.pop_all()
    for document, schema, folder, staging, parts in zip(
        documents, schemas, folders, staging_dirs, staged_parts
    ):
        folder.describe(document.dialect, schema)
        folder.accept(
            batch_id,
            staging.location,
            [part for part in parts if part.is_data or not data_only],
        )
        folder.publish(batch_id)
        staging.discard()


def _assign_part_names(part: Part, batch_id: int, part_no: int) -> Part:
    stem = f"part-{batch_id:09d}-{part_no:08d}"
    return part._replace(file=f"{stem}.csv", index_file=f"{stem}.parquet")
