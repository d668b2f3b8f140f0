"""Write many files in one run: one document per customer, month or request.

Rows are range-partitioned by file and then by record order, so a file that holds a third of all
rows is sorted, rendered and compressed by a third of the tasks. Each task stages a *segment* of
every file in its partition. A second stage, which shuffles only segment metadata, renames
single-segment files and concatenates the segments of the others.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowpress.errors import InvalidOption
from rowpress.functions.charsets import encode
from rowpress.plans.document import Document, Framing
from rowpress.sinks.parts import move_idempotent
from rowpress.sinks.staging import (
    StagedFile,
    StagedGzip,
    rows_to_batches,
    concat_binary_values,
    compute_md5,
    batches_to_rows,
)
from rowpress.status import FAILED, KEPT, REMOVED, REWRITTEN, WRITTEN
from rowpress.storage import (
    Location,
    ManagedFolder,
    PathLike,
    resolve_location,
    materialize_table,
)

_METRICS_SCHEMA = "n_records bigint, n_bytes bigint, md5 string, stored_bytes bigint"
_LOCATION_SCHEMA = "position bigint, staged string, start bigint, end bigint"
_SEGMENT_SCHEMA = f"file_name string, style bigint, n_unfit bigint, {_LOCATION_SCHEMA}, {_METRICS_SCHEMA}"
_MANIFEST_ENTRY_SCHEMA = f"file_name string, status string, {_METRICS_SCHEMA}"


class FileSet:
    """A folder of documents with a manifest.

    Each write returns its manifest entries and, once all files are written, stores them as a new
    Parquet table under ``_manifest``. An entry has the key columns, ``file_name``, ``status``,
    ``n_records`` (data only), ``n_bytes`` and ``md5`` of the content, and ``stored_bytes``. A file
    that cannot be encoded in its strict charset has the status ``failed`` and is not written.
    """

    def __init__(self, spark: SparkSession, folder: PathLike):
        self.spark = spark
        self.location = resolve_location(spark, folder)

    @classmethod
    def create(cls, spark: SparkSession, folder: PathLike) -> FileSet:
        """Create a file set for a full export. Requires an unused folder, since stale files would look current."""
        return cls(spark, resolve_location(spark, folder).require_unused())

    def write(
        self,
        document: Document,
        *,
        by: Sequence[str],
        name: Column,
        expected: DataFrame | None = None,
        replacing: DataFrame | None = None,
        gzip: bool = False,
    ) -> DataFrame:
        """Write one file per key, each with the document's byte order mark, header and footer.

        Args:
            document: Each file gets its rows from every dataset in turn, in that dataset's order.
            by: The key columns that determine which file a row belongs to.
            name: The file path relative to the folder, computed from the key columns. The write
                fails if two keys map to the same path.
            expected: Keys that get a file even if they have no rows.
            replacing: Manifest entries of files that this write supersedes. Unchanged files are
                ``kept`` untouched and changed files are ``rewritten``. Files left without rows
                are marked ``removed``; the folder's owner is responsible for deleting them.
            gzip: Compress the files.
        """
        file_columns = _file_columns(by, name, lit(0))
        file_type = StagedGzip if gzip else StagedFile
        with ManagedFolder(self.location, "_staging") as staging:
            writer = _SegmentWriter(
                self.location, staging.location, {0: document.framing()}, file_type
            )
            segments_df = writer.stage_all(
                sorted_records(document, by, (), staging), file_columns
            )
            return self._deliver(writer, segments_df, file_columns, expected, replacing)

    def write_in_styles(
        self,
        df: DataFrame,
        styles: Mapping[int, Document],
        *,
        style_by: str,
        by: Sequence[str],
        order_by: Sequence[str | Column],
        name: Column,
        expected: DataFrame | None = None,
    ) -> DataFrame:
        """Like :meth:`write`, but format each file in the style selected by its key column ``style_by``.

        The documents define fields, dialect, header and footer; ``df`` must have their datasets' columns.

        Spark evaluates a sort's input twice. If ``order_by`` has only plain column names, the rendered records
        are therefore materialized before sorting, so that any scan or join upstream of ``df`` runs once.
        """
        style_col = col(style_by)
        for style_id, style in styles.items():
            if (condition := style.only_dataset.gives_record()) is not None:
                df = df.where((style_col != style_id) | condition)
        text_exprs = (
            when(style_col == style_id, style.record())
            for style_id, style in styles.items()
        )
        text = coalesce(*text_exprs, lit(None).cast("string"))
        sort_keys = [*by, *order_by]
        framings = {style_id: style.framing() for style_id, style in styles.items()}
        file_columns = _file_columns(by, name, style_col)
        with ManagedFolder(self.location, "_staging") as staging:
            if all(isinstance(key, str) and key in df.columns for key in sort_keys):
                df, text = staging.table(
                    df.select(*dict.fromkeys(sort_keys), text.alias("_text"))
                ), col("_text")
            records_df = df.orderBy(*sort_keys).select(
                *by, _encode_with_style(text, style_col, styles).alias("data")
            )
            writer = _SegmentWriter(
                self.location, staging.location, framings, StagedFile
            )
            return self._deliver(
                writer,
                writer.stage_all([records_df], file_columns),
                file_columns,
                expected,
            )

    def assemble(
        self,
        segments_df: DataFrame,
        staging: Location,
        framing: Framing,
        *,
        by: Sequence[str],
        name: Column,
    ) -> DataFrame:
        """Concatenate already staged segments into one file per key, ordered by ``position``.

        A segment is the byte range ``start`` to ``end`` of the file ``staged``, and has ``n_records`` and ``n_unfit``.
        """
        columns = _file_columns(by, name, lit(0))
        location_cols = StructType.fromDDL(_LOCATION_SCHEMA).names
        writer = _SegmentWriter(self.location, staging, {0: framing}, StagedFile)
        return self._deliver(
            writer,
            segments_df.select(*columns, *location_cols, "n_records", "n_unfit"),
            columns,
        )

    def copy_from(self, source: FileSet, entries_df: DataFrame) -> DataFrame:
        """Copy each entry's ``source_name`` in ``source`` to its ``file_name`` in this file set.

        Skips entries whose status is not ``written`` and targets that already have a matching MD5.
        """
        source_folder = source.location
        target_folder = self.location
        with ManagedFolder(target_folder, "_staging") as staging_folder:
            staging = staging_folder.location

            def copy_files(
                batches: Iterable[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    for entry in batch.to_pylist():
                        target = target_folder / entry["file_name"]
                        if entry["status"] == WRITTEN and not (
                            target.exists() and compute_md5([target]) == entry["md5"]
                        ):
                            with StagedFile(staging) as staged_file:
                                staged_file.copy(
                                    source_folder / entry["source_name"],
                                    0,
                                    entry["stored_bytes"],
                                )
                            staged_file.location.move_to(target)
                    yield batch

            return self._enter(
                self.share_out(entries_df)
                .mapInArrow(copy_files, entries_df.schema)
                .drop("source_name")
            )

    @property
    def has_manifest(self) -> bool:
        """Whether any write has been completed."""
        manifest_dir = self.location / "_manifest"
        return any(
            (manifest_dir / name / "_SUCCESS").exists() for name in manifest_dir.names()
        )

    def manifest(self) -> DataFrame:
        """Return the latest manifest entry for each file across all writes."""
        manifest_dir = self.location / "_manifest"
        entries_df = self.spark.read.parquet(
            *((manifest_dir / name).uri for name in manifest_dir.names())
        )
        latest_entry = max_by(struct(*entries_df.columns), "_metadata.file_path")
        return (
            entries_df.groupBy("file_name")
            .agg(latest_entry.alias("entry"))
            .select("entry.*")
        )

    def share_out(self, files_df: DataFrame) -> DataFrame:
        """Repartition file metadata by file name. The rows are so small that Spark would otherwise use one task."""
        return files_df.repartition(
            int(self.spark.conf.get("spark.sql.shuffle.partitions")), "file_name"
        )

    def _deliver(
        self,
        writer: _SegmentWriter,
        segments_df: DataFrame,
        file_columns: Sequence[Column],
        expected: DataFrame | None = None,
        replacing: DataFrame | None = None,
    ) -> DataFrame:
        if expected is not None:
            placeholders_df = expected.select(
                *file_columns, lit(True).alias("is_expected")
            )
            segments_df = segments_df.unionByName(
                placeholders_df, allowMissingColumns=True
            )
        if replacing is not None:
            superseded_df = replacing.select(*file_columns, col("md5").alias("old_md5"))
            segments_df = segments_df.unionByName(
                superseded_df, allowMissingColumns=True
            )
        partitioned_df = self.share_out(segments_df).sortWithinPartitions(
            "file_name", "position"
        )
        entries_df = _map_to_rows(
            partitioned_df, writer.deliver, _MANIFEST_ENTRY_SCHEMA
        )
        return self._enter(entries_df.select("key.*", *entries_df.columns[1:]))

    def _enter(self, entries_df: DataFrame) -> DataFrame:
        return materialize_table(
            entries_df, (self.location / "_manifest").next_numbered()
        )


def csv_name(*keys: str | Column) -> Column:
    """Build a ``.csv`` file name by joining the key values with hyphens, skipping nulls."""
    return concat(concat_ws("-", *keys), lit(".csv"))


def sorted_records(
    document: Document,
    by: Sequence[str],
    keys: Sequence[str | Column],
    staging: ManagedFolder,
) -> list[DataFrame]:
    """Return one DataFrame per dataset with ``by``, ``keys`` and the encoded record as ``data``.

    Rows are sorted by ``by`` and then in dataset order. When grouping a dataset without ``order_by``, it is first
    materialized with a row ID, which preserves the input order and lets the sort split a large group.
    """
    section_dfs = []
    for section, dataset in enumerate(document.datasets):
        columns = *by, *keys, document.encoded(section).alias("data")
        if by and not dataset.order_by:
            indexed_df = staging.table(
                dataset.rows().select(
                    *columns, monotonically_increasing_id().alias("_place")
                )
            )
            section_dfs.append(indexed_df.orderBy(*by, "_place").drop("_place"))
        else:
            section_dfs.append(dataset.ordered_rows(*by).select(*columns))
    if not section_dfs:
        raise InvalidOption("include", "files per key need at least one dataset")
    return section_dfs


def partition_start_position(section: int) -> int:
    """Return the current task's first position, such that positions sort by dataset and then by partition."""
    return (section << 22 | TaskContext.get().partitionId()) << 32


def _encode_with_style(
    text: Column, style_col: Column, styles: Mapping[int, Document]
) -> Column:
    """Encode a record in the selected style's charset, returning null if strict encoding fails."""
    candidates = (
        encode(
            when(style_col == style_id, text),
            style.dialect.charset,
            style.dialect.lenient,
        )
        for style_id, style in styles.items()
    )
    return coalesce(*candidates, lit(None).cast("binary"))


def _file_columns(by: Sequence[str], name: Column, style_col: Column) -> list[Column]:
    return [
        struct(*by).alias("key"),
        name.alias("file_name"),
        style_col.cast("bigint").alias("style"),
    ]


def _map_to_rows(
    df: DataFrame, func: Callable[..., Iterator[dict]], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches, producing rows with ``key`` and the columns in ``schema_ddl``."""
    schema = StructType(
        [df.schema["key"], *StructType.fromDDL(schema_ddl)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: rows_to_batches(func(batches), arrow_schema), schema
    )


@dataclass(frozen=True)
class _SegmentWriter:
    """Executor-side logic for staging segments and publishing the final files."""

    folder: Location
    staging: Location
    framings: Mapping[int, Framing]
    file_type: type[StagedFile]

    def stage_all(
        self, section_dfs: Sequence[DataFrame], file_columns: Sequence[Column]
    ) -> DataFrame:
        """Return a DataFrame that stages the sorted records and yields one metadata row per segment."""
        report_dfs = []
        for section, records_df in enumerate(section_dfs):
            keyed_df = records_df.select(*file_columns, "data")
            keys = [col("key")[name] for name in keyed_df.schema["key"].dataType.names]
            keyed_df = keyed_df.withColumn(
                "key_hash", xxhash64(*keys, *map(isnull, keys))
            )
            report_dfs.append(
                _map_to_rows(keyed_df, partial(self._stage, section), _SEGMENT_SCHEMA)
            )
        return reduce(DataFrame.union, report_dfs)

    def _stage(self, section: int, batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        """Stage each key's segment as a complete file, since most files have only one segment."""
        task_folder = (self.staging / uuid.uuid4().hex).make_folder()
        for position, (file_info, slices) in enumerate(
            groupby(_split_batches_by_key(batches), itemgetter(0)),
            partition_start_position(section),
        ):
            framing = self.framings[file_info["style"]]
            n_records = 0
            n_unencodable = 0
            with self.file_type(task_folder) as segment:
                segment.write(framing.opening)
                start = segment.seam()
                for _, records in slices:
                    n_records, n_unencodable = (
                        n_records + len(records),
                        n_unencodable + records.null_count,
                    )
                    segment.write(
                        b"" if n_unencodable else concat_binary_values(records)
                    )
                end = segment.seam()
                segment.write(framing.closing)
            staged_path = f"{task_folder.name}/{segment.location.name}"
            segment_location = {
                "position": position,
                "staged": staged_path,
                "start": start,
                "end": end,
            }
            yield file_info | segment_location | _file_metrics(segment, n_records) | {
                "n_unfit": n_unencodable
            }

    def deliver(self, batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        """Publish each file. A file has at most one segment per dataset and first-stage task."""
        for name, reports in groupby(batches_to_rows(batches), itemgetter("file_name")):
            reports = list(reports)
            if len(keys := sorted({repr(report["key"]) for report in reports})) > 1:
                raise ValueError(
                    f"the keys {keys[0]} and {keys[1]} would both be written to {name!r}"
                )
            yield {"key": reports[0]["key"], "file_name": name} | self._deliver(
                self.folder / name, reports
            )

    def _deliver(self, target: Location, reports: list[dict]) -> dict:
        segments = [report for report in reports if report["staged"]]
        old_md5 = next(
            (report["old_md5"] for report in reports if report.get("old_md5")), None
        )
        if not segments and not any(report.get("is_expected") for report in reports):
            return {"status": REMOVED, "n_records": 0}
        n_records = sum(segment["n_records"] for segment in segments)
        framing = self.framings[reports[0]["style"]].around(n_records)
        if not framing.fits or any(segment["n_unfit"] for segment in segments):
            return {"status": FAILED}
        if len(segments) == 1 and "md5" in segments[0]:
            staged_path = self.staging / segments[0]["staged"]
            entry = segments[0]
        else:
            with self.file_type(self.staging) as merged_file:
                merged_file.write(framing.opening)
                for segment in segments:
                    merged_file.copy(
                        self.staging / segment["staged"],
                        segment["start"],
                        segment["end"],
                    )
                merged_file.write(framing.closing)
            staged_path = merged_file.location
            entry = _file_metrics(merged_file, n_records)
        if entry["md5"] == old_md5:
            return entry | {"status": KEPT}
        move_idempotent(staged_path, target)
        return entry | {"status": REWRITTEN if old_md5 else WRITTEN}


def _split_batches_by_key(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, pa.Array]]:
    """Split batches at key boundaries, yielding each file's metadata and its slice of the records."""
    for batch in filter(len, batches):
        starts = [
            0,
            *(np.flatnonzero(np.diff(batch["key_hash"].to_numpy())) + 1).tolist(),
        ]
        file_infos = batch.drop_columns("data").take(starts).to_pylist()
        records = batch["data"]
        for file_info, start, stop in zip(
            file_infos, starts, [*starts[1:], len(batch)]
        ):
            yield file_info, records[start:stop]


def _file_metrics(file: StagedFile, n_records: int) -> dict:
    return {
        "n_records": n_records,
        "n_bytes": file.n_bytes,
        "md5": file.md5,
        "stored_bytes": file.stored_bytes,
    }
