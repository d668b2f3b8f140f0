"""Incrementally export a source, writing each row exactly once despite late or duplicate arrivals."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, equal_null, isnull, lit

from rowpress.plans.document import Document
from rowpress.sinks.parts import PartFolder, append_parts
from rowpress.sinks.written import WrittenDocument
from rowpress.storage import (
    ManagedFolder,
    PathLike,
    resolve_location,
    create_scratch_folder,
)

_RUN_PREFIX = "run-"


class IncrementalExport:
    """A folder with one document per run.

    Progress is tracked by the keys in the indexes of completed documents. It advances in the same
    step that completes a document and, unlike a high-water mark, cannot skip late-arriving rows.
    """

    def __init__(self, spark: SparkSession, folder: PathLike, key: str):
        self.spark = spark
        self.location = resolve_location(spark, folder)
        self.key = key

    def documents(self) -> dict[int, WrittenDocument]:
        """Return the completed documents keyed by run ID, starting at 1."""
        run_names = [
            name for name in self.location.names() if name.startswith(_RUN_PREFIX)
        ]
        run_ids = [int(name.removeprefix(_RUN_PREFIX)) for name in run_names]
        return {
            run_id: self._folder(run_id).open(self.spark)
            for run_id in run_ids
            if self._folder(run_id).is_complete
        }

    def run(
        self, source_df: DataFrame, build_document: Callable[[DataFrame], Document]
    ) -> WrittenDocument:
        """Write the next document by applying ``build_document`` to the rows not yet exported.

        Rows are deduplicated by key. If the previous run was interrupted while publishing its
        document, this run completes that document.
        """
        completed_runs = self.documents()
        index_files = [
            file
            for document in completed_runs.values()
            for file in document.index_files()
        ]
        folder = self._folder(max(completed_runs, default=0) + 1)
        with create_scratch_folder(self.spark, "new-keys") as scratch:
            new_df = (
                self._unexported(source_df, index_files, scratch)
                if index_files
                else source_df
            )
            append_parts(
                build_document(new_df.dropDuplicates([self.key])),
                folder.location,
                0,
                keys=[self.key],
            )
        folder.mark_complete()
        return folder.open(self.spark)

    def _unexported(
        self, source_df: DataFrame, index_files: list[str], scratch: ManagedFolder
    ) -> DataFrame:
        """Return unexported rows: anti-join on keys alone, then push the new keys' range down to the source scan."""
        keys_df = source_df.select(self.key)
        key = col(self.key)
        exported_df = (
            self.spark.read.schema(keys_df.schema).parquet(*index_files).toDF("_other")
        )
        join_condition = equal_null(key, "_other")
        new_keys_df = scratch.table(
            keys_df.join(exported_df, join_condition, "left_anti").toDF("_other")
        )
        min_key, max_key, n_null = new_keys_df.agg(
            F.min("_other"), F.max("_other"), count_if(isnull("_other"))
        ).first()
        in_range = key.between(lit(min_key), lit(max_key)) | (
            key.isNull() & lit(n_null > 0)
        )
        return source_df.filter(in_range).join(new_keys_df, join_condition, "left_semi")

    def _folder(self, run_id: int) -> PartFolder:
        return PartFolder(self.location / f"{_RUN_PREFIX}{run_id:06d}")
