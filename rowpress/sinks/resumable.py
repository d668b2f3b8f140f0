"""Resumable exports that can be interrupted at any point and restarted without rewriting completed parts."""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate
from urllib.parse import unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_xor, get, percentile_approx, xxhash64
from pyspark.sql.types import IntegralType, StructType

from rowpress.errors import InvalidOption, UnmappableText
from rowpress.functions.literals import array_literal, exact_column
from rowpress.operators.ordering import range_bucket_index
from rowpress.plans.datasets import Dataset
from rowpress.plans.document import Document, Framing
from rowpress.sinks.parts import PartFolder
from rowpress.sinks.rendering import PartWriter, StagingPaths, stage_literals
from rowpress.storage import Location, ManagedFolder, PathLike, resolve_location

RECORDS_PER_PART = 2_000_000


def write_resumable(
    document: Document,
    folder: PathLike,
    *,
    records_per_part: int = RECORDS_PER_PART,
    share: float = 1.0,
) -> bool:
    """Start or resume writing a document as part files, and return whether the export is complete.

    The first run range-partitions each dataset on its first sort column, which must be an integer,
    and persists the range bounds. Each task writes and commits one range. A later run with the same
    arguments reads, sorts and writes only the uncommitted ranges.

    Args:
        document: The document to write. Its datasets must be ordered. Resuming fails if the query,
            options or input files have changed.
        folder: A new or empty folder, or the folder of the export to resume.
        records_per_part: Target record count per part. Parts are smaller if needed to use all cores.
        share: Fraction of all parts to write in this run, for spreading a long export over several runs.
    """
    target = PartFolder(resolve_location(document.spark, folder))
    framing = document.framing()
    if not framing.fits:
        raise UnmappableText(document.dialect.encoding)
    range_bounds = _get_or_create_range_bounds(
        target, document, _compute_fingerprint(document, framing), records_per_part
    )
    if target.is_complete:
        return True
    *range_offsets, n_ranges = accumulate(
        (len(bounds) + 1 for bounds in range_bounds), initial=0
    )
    committed = set(target.instalments())
    pending = [
        range_no for range_no in range(1, n_ranges + 1) if range_no not in committed
    ]
    selected = pending[: math.ceil(share * n_ranges)]
    target.describe(document.dialect, StructType())
    staging = ManagedFolder(target.location, "_staging")
    for section, (bounds, offset) in enumerate(zip(range_bounds, range_offsets)):
        if range_nos := [
            range_no - offset
            for range_no in selected
            if 0 < range_no - offset <= len(bounds) + 1
        ]:
            _write_ranges(
                document, section, target, staging.location, bounds, range_nos, offset
            )
    if selected == pending:
        _finalize_document(
            target,
            staging.location,
            framing.around(target.open(document.spark).n_records),
            n_ranges,
        )
    staging.discard()
    return target.is_complete


def _finalize_document(
    target: PartFolder, staging: Location, framing: Framing, n_ranges: int
) -> None:
    """Add the header and footer, publish all parts and mark the document complete.

    This includes parts that an interrupted run committed but did not publish.
    """
    staging_paths = StagingPaths(staging, staging)
    target.accept(0, staging, stage_literals(staging_paths, framing.head, framing.mark))
    target.accept(n_ranges + 1, staging, stage_literals(staging_paths, framing.tail))
    for commit_no in target.instalments():
        target.publish(commit_no)
    target.mark_complete()


def _get_or_create_range_bounds(
    target: PartFolder, document: Document, fingerprint: str, records_per_part: int
) -> list[list[int]]:
    ranges_file = target.meta / "ranges.json"
    if not ranges_file.exists():
        target.location.require_unused()
        range_bounds = [
            _compute_range_bounds(dataset, records_per_part)
            for dataset in document.datasets
        ]
        ranges_file.write_json({"fingerprint": fingerprint, "cuts": range_bounds})
    ranges = ranges_file.read_json()
    if ranges["fingerprint"] != fingerprint:
        raise FileExistsError(
            f"{target.location} holds an export of another query, other input files or options"
        )
    return ranges["cuts"]


def _compute_range_bounds(dataset: Dataset, records_per_part: int) -> list[int]:
    key, df = _range_key(dataset), dataset.rows()
    n_parts = max(
        2,
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(df.count() / records_per_part),
    )
    probabilities = array_literal((i / n_parts for i in range(1, n_parts)), "double")
    quantiles = percentile_approx(
        key, probabilities, accuracy=max(10_000, 10 * n_parts)
    )
    return sorted(set(df.select(quantiles).first()[0] or []))


def _range_key(dataset: Dataset) -> Column:
    key = dataset.order_by[0] if dataset.order_by else None
    if not isinstance(key, str) or not isinstance(
        dataset.frame.schema[key].dataType, IntegralType
    ):
        raise InvalidOption(
            "order_by",
            "a resumable export must be ordered first by the name of an integer column",
        )
    return exact_column(key)


def _compute_fingerprint(document: Document, framing: Framing) -> str:
    """Hash the queries, input file metadata and options.

    Lambda variable suffixes are stripped because PySpark renumbers them on every run.
    """
    components = [document.dialect, framing]
    for section, dataset in enumerate(document.datasets):
        expressions = re.sub(
            r"\b([xyz])_\d+", r"\1", str([document.record(section), *dataset.order_by])
        )
        components += (
            expressions,
            dataset.frame.dtypes,
            _normalized_logical_plan(dataset.frame),
            _hash_input_metadata(dataset.frame),
        )
    return hashlib.sha256(repr(components).encode()).hexdigest()


def _normalized_logical_plan(df: DataFrame) -> str:
    """Return the full canonicalized logical plan as JSON, without session-specific JVM IDs."""
    return re.sub(
        r'"jvmId":"[^"]*"',
        "",
        df._jdf.queryExecution().analyzed().canonicalized().toJSON(),
    )


def _hash_input_metadata(df: DataFrame) -> int | None:
    """Hash the paths, sizes and modification times of a DataFrame's input files."""
    paths = [
        re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", unquote(uri)) for uri in df.inputFiles()
    ]
    if not paths:
        return None
    files_df = df.sparkSession.read.format("binaryFile").load(paths)
    return files_df.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def _write_ranges(
    document: Document,
    section: int,
    target: PartFolder,
    staging: Location,
    bounds: list[int],
    range_nos: Sequence[int],
    range_offset: int,
) -> None:
    """Write the given ranges of one dataset, one task per range. Range numbers are 1-based."""
    dataset = document.datasets[section]
    encoding = document.dialect.encoding

    def write_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in filter(len, batches):
            writer = writer or PartWriter(StagingPaths(staging, staging))
            writer.write(batch["data"], {})
            if writer.n_unfit:
                raise UnmappableText(encoding)
        commit_no = range_offset + range_nos[TaskContext.get().partitionId()]
        target.accept(commit_no, staging, [writer.close()] if writer else [])
        target.publish(commit_no)
        yield pa.record_batch({"number": [commit_no]})

    key, df = _range_key(dataset), dataset.rows()
    # Simple range predicates are pushed down to the scan, which can then skip the files of completed ranges.
    if range_nos[0] > 1:
        df = df.filter(key >= bounds[range_nos[0] - 2])
    if range_nos[-1] <= len(bounds):
        df = df.filter(key.isNull() | (key < bounds[range_nos[-1] - 1]))
    partition_ids = {range_no: i for i, range_no in enumerate(range_nos)}
    partition_lookup = array_literal(
        (partition_ids.get(range_no) for range_no in range(1, len(bounds) + 2)), "int"
    )
    partition_id = get(partition_lookup, range_bucket_index(key, bounds))
    sorted_df = (
        df.filter(partition_id.isNotNull())
        .repartitionById(len(range_nos), partition_id)
        .sortWithinPartitions(*dataset.order_by)
    )
    sorted_df.select(document.encoded(section).alias("data")).mapInArrow(
        write_range, "number bigint"
    ).collect()
