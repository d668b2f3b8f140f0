"""Parquet tables partitioned by shard. Tasks read their partition directly, so the tables are never shuffled."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rowpress.llm.common import exchange
from rowpress.llm.common.frames import eager_shuffle_cleanup, task_count
from rowpress.storage import Location


@dataclass(frozen=True)
class ShardedTable:
    """A table in which each partition holds one shard's columns, packed by :func:`exchange.pack_arrays`."""

    location: Location
    n_shards: int

    def add(self, packed_df: DataFrame) -> None:
        """Append packed shards to the table."""
        with eager_shuffle_cleanup(packed_df.sparkSession):
            packed_df.write.mode("append").partitionBy("block").parquet(
                self.location.uri
            )

    def read(self, shard: int, n_columns: int) -> list[np.ndarray]:
        """Read the first ``n_columns`` columns of a shard, returning empty arrays if it has no data."""
        partition = self.location / f"block={shard}"
        files = [
            pq.ParquetFile((partition / name).open_read())
            for name in partition.names()
            if name.startswith("part-")
        ]
        if files:
            return exchange.unpack_arrays(
                pa.concat_tables(file.read(use_threads=False) for file in files),
                n_columns,
            )
        if not self.location.exists():
            raise FileNotFoundError(f"the table {self.location} is gone")
        return list(np.zeros((n_columns, 0), np.int64))

    def for_each_shard(
        self, spark: SparkSession, func: Callable[[int], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each shard id on the executors and return the resulting rows."""

        def process_shards(batches):
            for shard in (
                shard for batch in batches for shard in batch["id"].to_pylist()
            ):
                yield from func(shard).to_batches()

        shards_df = spark.range(
            self.n_shards, numPartitions=task_count(spark, self.n_shards)
        )
        return shards_df.mapInArrow(process_shards, schema)
