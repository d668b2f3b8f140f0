"""Streaming exports.

Each export returns a stream writer that checkpoints under the export's own folder.
Start it with any trigger, or pass it to :func:`run_until_caught_up`. Writes are idempotent:
replaying a micro-batch after a failure does not change output that was already written.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    isnotnull,
    lit,
    pmod,
    shiftright,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from rowpress.functions.calendar import day_label, label_to_epoch_day, hour_label
from rowpress.functions.charsets import first_unmappable
from rowpress.operators.changes import latest_per_key
from rowpress.plans.document import Document
from rowpress.sinks.file_set import FileSet, csv_name
from rowpress.sinks.parts import append_parts
from rowpress.sinks.requests import FileRequestHandler
from rowpress.sinks.single_file import write_file
from rowpress.storage import Location
from rowpress.streaming.merged_table import MergedTable

DocumentBuilder = Callable[[DataFrame], Document]
BatchHandler = Callable[[DataFrame, int], object]

# Subfolders of a streaming export.
DOCUMENT = "document"
FILES = "files"
STATE = "state"
QUARANTINE = "quarantine"
PROGRESS = "progress"

# Keyed state co-locates ranges of 2 ** 16 consecutive keys, in at most 4096 partitions.
_KEY_RUN_BITS = 16
_KEY_PARTITIONS = 4096


def run_until_caught_up(*writers: DataStreamWriter) -> None:
    """Run streaming queries until all available data is processed, then stop them."""
    queries = [writer.trigger(availableNow=True).start() for writer in writers]
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def has_started(folder: Location) -> bool:
    """Return whether the export in ``folder`` has committed a batch. It has no output files until then."""
    return bool((folder / PROGRESS / "commits").names())


def stream_to_document(
    stream: DataFrame,
    folder: Location,
    build_document: DocumentBuilder,
    key: str,
    *,
    once_per_key: bool = False,
) -> DataStreamWriter:
    """Append each batch to ``document`` as part files indexed by ``key``, writing the BOM and header once.

    With ``once_per_key``, rows are deduplicated by integer key across all batches, with no time limit.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not append_parts(
            build_document(batch_df), folder / DOCUMENT, batch_id, keys=[key]
        ):
            # A stateful query only commits its state once the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()

    return (
        _foreach_deduplicated_batch(stream, folder, key, append_batch)
        if once_per_key
        else _each_batch(stream, folder, append_batch)
    )


def stream_with_quarantine(
    stream: DataFrame, folder: Location, build_document: DocumentBuilder, key: str
) -> list[DataStreamWriter]:
    """Append records that are encodable in the document's charset and route the rest to ``quarantine``.

    The quarantine is a Parquet table holding each rejected row in full, plus its first ``bad_code_point``.
    """
    document = build_document(stream)
    bad_code_point = first_unmappable(document.record(), document.dialect.charset)
    quarantined_df = stream.withColumn("bad_code_point", bad_code_point).filter(
        isnotnull("bad_code_point")
    )
    sink_options = {
        "path": (folder / QUARANTINE).uri,
        "checkpointLocation": (folder / f"{QUARANTINE}-{PROGRESS}").uri,
    }
    return [
        stream_to_document(
            stream.filter(bad_code_point.isNull()), folder, build_document, key
        ),
        quarantined_df.writeStream.format("parquet").options(**sink_options),
    ]


def stream_to_daily_files(
    stream: DataFrame,
    folder: Location,
    build_document: DocumentBuilder,
    key: str,
    timestamp: str,
) -> DataStreamWriter:
    """Maintain one file per day in ``files``, deduplicated by key. Each batch rewrites only the affected days."""
    records_table = daily_records_table(stream.sparkSession, folder, key)
    file_set = FileSet(stream.sparkSession, folder / FILES)

    def refresh_daily_files(batch_df: DataFrame, batch_id: int) -> None:
        records_table.append(batch_id, batch_df)
        file_set.write(
            build_document(records_table.last_touched()),
            by=["day"],
            name=csv_name("day"),
        )

    return _each_batch(
        stream.withColumn("day", day_label(timestamp)), folder, refresh_daily_files
    )


def daily_records_table(spark: SparkSession, folder: Location, key: str) -> MergedTable:
    """Return the state table for :func:`stream_to_daily_files`."""
    return MergedTable(
        spark,
        folder / STATE,
        lambda df: df.dropDuplicates([key]),
        label_to_epoch_day("day"),
    )


def stream_to_snapshot(
    stream: DataFrame, folder: Location, key: str, version: Sequence[str]
) -> DataStreamWriter:
    """Upsert changes into :func:`snapshot_table`, keeping the highest ``version`` per key.

    Each batch stores only its latest change per key. Deletes are retained as tombstones, so a
    late-arriving older change cannot override them.
    """
    table = snapshot_table(stream.sparkSession, folder, key, version)
    return _each_batch(
        stream, folder, lambda batch_df, batch_id: table.append(batch_id, batch_df)
    )


def snapshot_table(
    spark: SparkSession, folder: Location, key: str, version: Sequence[str]
) -> MergedTable:
    """Return the state table for :func:`stream_to_snapshot`."""
    return MergedTable(
        spark,
        folder / STATE,
        lambda changes_df: latest_per_key(changes_df, key, version),
    )


def seen_keys_table(spark: SparkSession, folder: Location, key: str) -> MergedTable:
    """Return the state table for exports that deduplicate by integer key."""
    partition_expr = pmod(shiftright(key, _KEY_RUN_BITS), lit(_KEY_PARTITIONS))
    return MergedTable(spark, folder / STATE, partition=partition_expr)


class HourlySummary:
    """Maintains ``summary.csv`` with hourly counts of rows, distinct visitors and flagged rows.

    An exact distinct count requires storing each hour's visitors. Per-visitor counts are
    partitioned by day, and each batch re-aggregates only the affected days.
    """

    def __init__(
        self, stream: DataFrame, folder: Location, build_document: DocumentBuilder
    ):
        self._stream = stream
        self._folder = folder
        self._describe = build_document
        spark = stream.sparkSession
        state_folder = folder / STATE
        self._sums = [F.sum(name).alias(name) for name in ("n_rows", "n_flagged")]
        self.visits = MergedTable(
            spark,
            state_folder / "visits",
            self._by_visitor,
            label_to_epoch_day("hour_start"),
        )
        self.hours = MergedTable(
            spark,
            state_folder / "hours",
            lambda df: latest_per_key(df, "hour_start", ["as_of"]),
        )

    def writer(
        self, timestamp: str, visitor: str, is_flagged: Column
    ) -> DataStreamWriter:
        """Return a writer that updates ``hours`` with ``hour_start``, ``n_rows``, ``n_visitors`` and ``n_flagged``."""
        visits_df = self._stream.filter(isnotnull(timestamp)).select(
            hour_label(timestamp).alias("hour_start"),
            col(visitor).alias("visitor"),
            lit(1).alias("n_rows"),
            when(is_flagged, 1).otherwise(0).alias("n_flagged"),
        )
        return _each_batch(visits_df, self._folder, self._update)

    def _by_visitor(self, visits_df: DataFrame) -> DataFrame:
        return visits_df.groupBy("hour_start", "visitor").agg(*self._sums)

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.visits.append(batch_id, batch_df)
        agg_exprs = (
            *self._sums,
            count("visitor").alias("n_visitors"),
            lit(batch_id).cast("bigint").alias("as_of"),
        )
        self.hours.append(
            batch_id, self.visits.last_touched().groupBy("hour_start").agg(*agg_exprs)
        )
        write_file(self._describe(self.hours.read()), self._folder / "summary.csv")


def serve_request_stream(
    requests_df: DataFrame, folder: Location, handler: FileRequestHandler
) -> DataStreamWriter:
    """Serve each ``request_id`` once, no matter how late a duplicate arrives."""
    return _foreach_deduplicated_batch(
        requests_df, folder, "request_id", lambda batch_df, _: handler.serve(batch_df)
    )


def _each_batch(
    stream: DataFrame, folder: Location, handle: BatchHandler
) -> DataStreamWriter:
    return stream.writeStream.foreachBatch(handle).option(
        "checkpointLocation", (folder / PROGRESS).uri
    )


def _foreach_deduplicated_batch(
    stream: DataFrame, folder: Location, key: str, handle: BatchHandler
) -> DataStreamWriter:
    """Call ``handle`` with one row per key first seen in the batch. A replayed batch yields the same rows."""
    seen_keys = seen_keys_table(stream.sparkSession, folder, key)

    def handle_new_keys(batch_df: DataFrame, batch_id: int) -> None:
        keys_df = batch_df.select(key).distinct()
        join_condition = equal_null(key, "_listed")
        seen_keys.append(
            batch_id,
            keys_df.join(
                seen_keys.beside(keys_df).toDF("_listed"), join_condition, "left_anti"
            ),
        )
        handle(
            batch_df.join(
                seen_keys.last_batch().toDF("_listed"), join_condition, "left_semi"
            ).dropDuplicates([key]),
            batch_id,
        )

    return _each_batch(stream, folder, handle_new_keys)
