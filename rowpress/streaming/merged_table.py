"""A merge-on-read Parquet table built by appending micro-batches.

Streams with unbounded lateness cannot use a watermark, so their state would stay on the
executors indefinitely. This table keeps it in storage instead. Each batch writes only its own
rows and reads only the affected partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import ifnull, lit
from pyspark.sql.types import StructType

from rowpress.storage import Location, ManagedFolder

_NULL_PARTITION = -(2**63)


class MergedTable:
    """A merge-on-read table with one folder per batch. A batch is committed once ``current.json`` lists it.

    Args:
        merge_fn: Merges rows from any number of batches, e.g. by deduplicating or aggregating them.
        partition: A coarse integer partition key, such as an epoch day. Rows to be merged must share it.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
        partition: Column | None = None,
    ):
        self.spark = spark
        self.location = location
        self._combine = merge_fn
        self._number = (
            lit(0)
            if partition is None
            else ifnull(partition.cast("bigint"), lit(_NULL_PARTITION))
        )
        self._current = location / "current.json"

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Merge the rows within a batch and append them, unless the batch is already committed."""
        state = self._state()
        if batch_id < state["batch_id"]:
            raise RuntimeError(
                f"{self.location} is ahead of the stream, whose saved progress must have been lost"
            )
        if batch_id > state["batch_id"]:
            df, folders = self._combine(df), state["folders"]
            new_folders = self._write(df, f"batch-{batch_id}")
            folders |= {
                name: folders.get(name, []) + paths
                for name, paths in new_folders.items()
            }
            schema = df.schema.jsonValue()
            self._current.write_json(
                {
                    "batch_id": batch_id,
                    "schema": schema,
                    "folders": folders,
                    "last": new_folders,
                }
            )

    def read(self) -> DataFrame:
        """Return the merged rows of all partitions."""
        return self._merged(self._state()["folders"])

    def last_batch(self) -> DataFrame:
        """Return the rows appended by the last batch."""
        return self._read(self._state()["last"].values())

    def last_touched(self) -> DataFrame:
        """Return the merged rows of the partitions affected by the last batch."""
        return self._merged(self._state()["last"])

    def beside(self, df: DataFrame) -> DataFrame:
        """Return the merged rows of the partitions that the rows in ``df`` map to."""
        if not self._state()["folders"]:
            return df.limit(0)
        return self._merged(
            f"partition={value}"
            for (value,) in df.select(self._number).distinct().collect()
        )

    def compact(self) -> None:
        """Compact the merged rows into one folder to speed up reads. Run only while the stream is stopped."""
        state = self._state()
        if state["folders"]:
            self._current.write_json(
                state
                | {"folders": self._write(self.read(), f"batch-{state['batch_id']}")}
            )

    def leftovers(self) -> list[Location]:
        """List folders orphaned by compaction or a crash, for the owner to delete between runs."""
        state = self._state()
        path_groups = *state["folders"].values(), *state["last"].values()
        orphaned = set(self.location.names()) - {
            path.split("/")[0] for paths in path_groups for path in paths
        }
        return [
            self.location / name
            for name in sorted(orphaned)
            if name.startswith("batch-")
        ]

    def _state(self) -> dict:
        return (
            self._current.read_json()
            if self._current.exists()
            else {"batch_id": -1, "folders": {}, "last": {}}
        )

    def _write(self, df: DataFrame, label: str) -> dict[str, list[str]]:
        """Write ``df`` to a new folder and return the relative path of each partition."""
        folder = ManagedFolder(self.location, label).location
        partitioned_df = df.withColumn("partition", self._number).hint(
            "rebalance", "partition"
        )
        partitioned_df.write.partitionBy("partition").parquet(folder.uri, mode="append")
        return {
            name: [f"{folder.name}/{name}"]
            for name in folder.names()
            if name.startswith("partition=")
        }

    def _merged(self, partitions: Iterable[str]) -> DataFrame:
        folders = self._state()["folders"]
        return self._combine(self._read(folders.get(name, []) for name in partitions))

    def _read(self, path_groups: Iterable[list[str]]) -> DataFrame:
        paths = [(self.location / path).uri for paths in path_groups for path in paths]
        return self.spark.read.schema(
            StructType.fromJson(self._state()["schema"])
        ).parquet(*paths)
