"""DataFrame utilities for input cleaning, materialization and distributed prefix sums."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    max_by,
    octet_length,
    struct,
    xxhash64,
)

from rowpress.functions.literals import exact_column
from rowpress.llm.common.memory import release_freed_memory
from rowpress.llm.common.words import slices
from rowpress.storage import ManagedFolder, create_scratch_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as soon as each action finishes instead of waiting for garbage collection."""
    return _temporary_conf_default(spark, _SHUFFLE_CLEANUP_CONF, "true")


def arrow_batch_limit(
    spark: SparkSession, max_bytes: int
) -> AbstractContextManager[None]:
    """Limit Arrow batches to about ``max_bytes``. A task holds several off-heap copies of each batch."""
    return _temporary_conf_default(spark, _BATCH_BYTES_CONF, str(max_bytes))


@contextmanager
def _temporary_conf_default(
    spark: SparkSession, setting: str, value: str
) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session already sets it."""
    previous = spark.conf.get(setting, None)
    spark.conf.set(setting, previous or value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(setting)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession, n_shards: int, n_passes: int = 1) -> int:
    """Return the tasks per pass: its share of shuffle partitions, at least one per core, capped at ``n_shards``."""
    return min(
        n_shards,
        max(
            shuffle_partitions(spark) // n_passes, spark.sparkContext.defaultParallelism
        ),
    )


def materialize(df: DataFrame, folder: ManagedFolder | None = None) -> DataFrame:
    """Materialize a DataFrame as a table in shared storage so that it survives executor loss.

    If ``folder`` is omitted, a new scratch folder is created and retained. Use this for tables that back a result.
    """
    with eager_shuffle_cleanup(df.sparkSession):
        return (folder or create_scratch_folder(df.sparkSession, "corpus")).table(df)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate by ``doc_id``, keeping the greatest row when compared column by column."""
    docs = docs.filter(col("doc_id").isNotNull())
    if (
        docs.groupBy("doc_id")
        .agg(count("*").alias("rows"))
        .filter("rows > 1")
        .isEmpty()
    ):
        return docs
    sort_key = struct(
        *(
            exact_column(name)
            for name, dtype in docs.dtypes
            if not re.search("map<|variant", dtype)
        )
    )
    return (
        docs.groupBy("doc_id")
        .agg(max_by(struct("*"), sort_key).alias("row"))
        .select("row.*")
    )


def prepare_texts(docs: DataFrame) -> DataFrame:
    """Return non-null ``doc_id`` and ``text`` columns, deduplicated by id."""
    text = coalesce(col("text").cast("string"), lit(""))
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), text.alias("text"))
    )


def total_text_bytes(texts: DataFrame) -> int:
    """Return the corpus size in bytes, which operators use to choose their shard count."""
    return texts.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 1)).first()[0] or 0


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to texts in blocks of bounded size."""

    def apply_in_blocks(texts):
        results = pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slices(texts)] or [func(texts)]
        )
        release_freed_memory()
        return results

    return arrow_udf(apply_in_blocks, return_type)


def compute_id_bounds(df: DataFrame) -> list[int]:
    """Sample sorted ids, at most eight per shuffle partition, that split the rows into similarly sized ranges."""
    shuffled_ids = df.select("doc_id").distinct().orderBy(xxhash64("doc_id"))
    return sorted(
        row.doc_id for row in shuffled_ids.take(8 * shuffle_partitions(df.sparkSession))
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    bucket: Column,
    order_by: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over preceding rows with the same non-null ``by`` columns.

    ``bucket`` must be non-decreasing along ``order_by``. Buckets are summed independently and only
    their totals are combined, so groups can be arbitrarily large. ``df`` is scanned twice.
    """
    df = df.withColumn("_bucket", bucket)
    across_buckets = (
        Window.partitionBy(*by)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    within_bucket = (
        Window.partitionBy(*by, "_bucket")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = df.groupBy(*by, "_bucket").agg(F.sum(value).alias("total"))
    offsets = totals.select(
        *by,
        "_bucket",
        (F.sum("total").over(across_buckets) - col("total")).alias("_base"),
    )
    joined = df.join(offsets, [*by, "_bucket"])
    return joined.withColumn(
        output_col, col("_base") + F.sum(value).over(within_bucket) - value
    ).drop("_bucket", "_base")
