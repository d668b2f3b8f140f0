"""Split an ordered export into numbered files that respect a consumer's row or size limit.

Each task streams its sorted records into one staged file and returns only metadata, such as keys
and sizes. File boundaries are planned from that metadata, each output file is assembled from its
byte ranges, and the staged files are removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    expr,
    format_string,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from rowpress.errors import InvalidOption
from rowpress.functions.literals import create_small_dataframe
from rowpress.plans.document import Document, Framing
from rowpress.sinks.file_set import FileSet, partition_start_position, sorted_records
from rowpress.sinks.staging import concat_binary_values
from rowpress.storage import Location, ManagedFolder, PathLike, create_scratch_folder

_TASK_REPORT_SCHEMA = "block bigint, position bigint, staged string, start bigint, n_bytes bigint, file_no bigint"


class SplitExport(NamedTuple):
    """The file ``manifest`` and the record-to-file mapping in ``placement``: keys, ``n_bytes`` and ``file_no``."""

    manifest: DataFrame
    placement: DataFrame


def split_by_rows(
    document: Document,
    folder: PathLike,
    max_records: int,
    keys: Sequence[str | Column] = (),
    *,
    by: Sequence[str] = (),
) -> SplitExport:
    """Write files of exactly ``max_records`` data records to a new or empty folder; the last may have fewer.

    A file can span multiple datasets. With ``by``, the output is partitioned by those columns into
    subfolders, each with its own file sequence. The placement also includes each record's 0-based
    ``row_no`` within its sequence.
    """
    if max_records < 1:
        raise InvalidOption("max_records", f"{max_records} must be positive")
    file_set = FileSet.create(document.spark, folder)
    with ManagedFolder(file_set.location, "_staging") as staging:
        metadata_df = _stage(document, by, keys, staging).withColumn(
            "series", struct(lit(0), *by)
        )
        block_stats_df = metadata_df.groupBy("series", "block").agg(
            count("*").alias("n"), F.min("position").alias("first")
        )
        n_preceding = F.sum("n").over(
            Window.partitionBy("series").orderBy("block")
        ) - col("n")
        offsets_df = block_stats_df.select(
            "series", "block", (n_preceding - col("first")).alias("shift")
        )
        assigned_df = metadata_df.join(offsets_df, ["series", "block"]).withColumn(
            "row_no", col("position") + col("shift")
        )
        assigned_df = assigned_df.withColumn(
            "file_no", expr(f"row_no div {max_records:d}") + 1
        ).drop("series", "shift")
        return _write_numbered_files(
            assigned_df, by, document.framing(), file_set, staging.location
        )


def split_by_bytes(
    document: Document,
    folder: PathLike,
    max_bytes: int,
    keys: Sequence[str | Column] = (),
) -> SplitExport:
    """Write files of at most ``max_bytes``, including header and footer, to a new or empty folder.

    Records are never split, and an oversized record gets its own file. Each task packs its own sorted
    partition into files, and the last file of one partition is merged with the first of the next if they
    fit together. No two adjacent files can then be merged, so the file count is less than twice that of
    an optimal sequential packing.
    """
    framing = document.framing()
    max_data_bytes = max_bytes - len(framing.opening) - len(framing.closing)
    if max_data_bytes < 1:
        raise InvalidOption(
            "max_bytes", f"{max_bytes} leaves no room beside header and footer"
        )
    file_set = FileSet.create(document.spark, folder)
    with ManagedFolder(file_set.location, "_staging") as staging:
        metadata_df = _stage(document, (), keys, staging, max_data_bytes)
        file_sizes_df = metadata_df.groupBy("block", "file_no").agg(
            F.sum(zeroifnull("n_bytes")).alias("size")
        )
        block_stats_df = file_sizes_df.groupBy("block").agg(
            count("*").alias("n_files"),
            min_by("size", "file_no").alias("first_size"),
            max_by("size", "file_no").alias("last_size"),
        )
        first_file_nos = _first_file_numbers(
            sorted(block_stats_df.collect()), max_data_bytes
        )
        offsets = [
            {"block": block, "shift": file_no}
            for block, file_no in first_file_nos.items()
        ]
        assigned_df = metadata_df.join(
            create_small_dataframe(
                document.spark, offsets, "block bigint, shift bigint"
            ),
            "block",
        )
        assigned_df = assigned_df.withColumn(
            "file_no", col("file_no") + col("shift")
        ).drop("shift")
        return _write_numbered_files(
            assigned_df, (), framing, file_set, staging.location
        )


def _stage(
    document: Document,
    by: Sequence[str],
    keys: Sequence[str | Column],
    staging: ManagedFolder,
    room: int | None = None,
) -> DataFrame:
    """Stage all records and materialize one metadata row per record.

    If ``room`` (the maximum data bytes per file) is given, ``file_no`` numbers the files within each task.
    """
    metadata_dfs = []
    for section, records_df in enumerate(sorted_records(document, by, keys, staging)):
        schema = StructType(
            [*records_df.drop("data").schema, *StructType.fromDDL(_TASK_REPORT_SCHEMA)]
        )
        if len({*schema.names, "series", "shift", "row_no"}) < len(schema) + 3:
            raise InvalidOption(
                "keys",
                f"give an alias to the one that is named like a column of {_TASK_REPORT_SCHEMA!r}",
            )
        metadata_dfs.append(
            records_df.mapInArrow(
                partial(_stage_partition, staging.location, section, room), schema
            )
        )
    return staging.table(reduce(DataFrame.union, metadata_dfs))


def _stage_partition(
    folder: Location, section: int, room: int | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block = position = partition_start_position(section)
    staged_name = uuid.uuid4().hex
    assign_files = _make_file_assigner(room) if room else np.zeros_like
    with (folder / staged_name).open_write() as stream:
        for batch in filter(len, batches):
            n_bytes = pc.binary_length(batch["data"]).cast(pa.int64())
            sizes = n_bytes.fill_null(0).to_numpy()
            metadata = {
                "block": np.full(len(batch), block),
                "position": position + np.arange(len(batch)),
                "staged": pa.repeat(staged_name, len(batch)),
                "start": stream.tell() + np.cumsum(sizes) - sizes,
                "n_bytes": n_bytes,
                "file_no": assign_files(sizes),
            }
            stream.write(concat_binary_values(batch["data"].drop_null()))
            position += len(batch)
            yield pa.record_batch(
                dict(zip(batch.schema.names[:-1], batch.columns)) | metadata
            )


def _write_numbered_files(
    assigned_df: DataFrame,
    by: Sequence[str],
    framing: Framing,
    file_set: FileSet,
    staging: Location,
) -> SplitExport:
    byte_ranges_df = assigned_df.groupBy(*by, "file_no", "staged").agg(
        F.min("position").alias("position"),
        F.min("start").alias("start"),
        F.max(col("start") + col("n_bytes")).alias("end"),
        count("*").alias("n_records"),
        count_if(isnull("n_bytes")).alias("n_unfit"),
    )
    file_name = concat_ws("/", *by, format_string("%012d.csv", "file_no"))
    manifest_df = file_set.assemble(
        byte_ranges_df, staging, framing, by=[*by, "file_no"], name=file_name
    )
    placement_df = assigned_df.drop("block", "position", "staged", "start")
    return SplitExport(
        manifest_df,
        create_scratch_folder(file_set.spark, "placement").table(placement_df),
    )


def _make_file_assigner(room: int) -> Callable[[np.ndarray], np.ndarray]:
    """Return a stateful function that maps successive record sizes to 0-based file numbers.

    It starts a new file when the next record would take the current one over ``room`` bytes.
    """
    file_no = free_bytes = -1

    def assign_files(sizes: np.ndarray) -> np.ndarray:
        nonlocal file_no, free_bytes
        end_offsets, file_nos, start = np.cumsum(sizes), np.empty_like(sizes), 0
        while start < len(sizes):
            if sizes[start] > free_bytes:
                file_no, free_bytes = file_no + 1, room
            start_offset = int(end_offsets[start] - sizes[start])
            stop = max(
                start + 1,
                np.searchsorted(end_offsets, start_offset + free_bytes, side="right"),
            )
            file_nos[start:stop] = file_no
            start, free_bytes = stop, free_bytes - (
                int(end_offsets[stop - 1]) - start_offset
            )
        return file_nos

    return assign_files


def _first_file_numbers(block_stats: Sequence[Row], room: int) -> dict[int, int]:
    """Map each block to its first file number, reusing the previous file if both fit in ``room`` bytes."""
    first_file_nos = {}
    last_file_no = 0
    last_size = room + 1
    for stats in block_stats:
        can_merge = last_size + stats.first_size <= room
        first_file_nos[stats.block] = last_file_no if can_merge else last_file_no + 1
        last_file_no = first_file_nos[stats.block] + stats.n_files - 1
        last_size = stats.last_size + (
            last_size if can_merge and stats.n_files == 1 else 0
        )
    return first_file_nos
