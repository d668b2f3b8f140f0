"""Write one file per download request.

Many requests ask for the same document. Each distinct document is rendered once and its bytes
are copied, which avoids joining individual requests with their records.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, equal_null, ifnull, lit, sha2

from rowpress.errors import InvalidOption
from rowpress.functions.downloads import sanitize_filename
from rowpress.plans.document import Document
from rowpress.sinks.file_set import FileSet, csv_name
from rowpress.status import INVALID
from rowpress.storage import create_scratch_folder

Styles = Mapping[int, Document]


class FileRequestHandler:
    """Exports the records that match each request's selector value, in the requested style.

    Args:
        file_set: The output file set. Files are written to ``<request_id>/<sanitized download name>``.
        load_styles: Takes the requested ``style_no`` values and returns groups of styles keyed by number.
            Each group is rendered in one pass, and its documents must share a single ordered dataset.
        selector: The join key, present in both the dataset and the requests, that selects a request's records.
    """

    def __init__(
        self,
        file_set: FileSet,
        load_styles: Callable[[DataFrame], Iterable[Styles]],
        selector: str,
    ):
        self.files = file_set
        self.selector = selector
        self._styles = load_styles

    def serve(self, requests_df: DataFrame) -> DataFrame:
        """Write the files for already deduplicated requests and return their manifest entries.

        A request has ``request_id``, ``download_name``, ``style_no`` and the selector column. It is
        ``invalid`` if its style does not exist, and gets no records if its selector is null.
        """
        with create_scratch_folder(self.files.spark, "requests") as scratch:
            requests_df = scratch.table(
                requests_df.select(
                    "request_id", "download_name", "style_no", self.selector
                )
            )
            keys_df = scratch.table(
                requests_df.select("style_no", self.selector).distinct()
            )
            source_files = FileSet(self.files.spark, scratch.location / "documents")
            manifest_dfs = [
                self._render(source_files, keys_df, group)
                for group in self._styles(keys_df.select("style_no"))
            ]
            manifest_df = reduce(
                DataFrame.union,
                manifest_dfs or [self._render(source_files, keys_df, {})],
            )
            return self.files.copy_from(
                source_files, self._entries(requests_df, manifest_df)
            )

    def _render(
        self, source_files: FileSet, keys_df: DataFrame, styles: Styles
    ) -> DataFrame:
        dataset = next((document.only_dataset for document in styles.values()), None)
        if dataset and not dataset.order_by:
            raise InvalidOption(
                "order_by",
                "records are joined with their requests, which keeps no order by itself",
            )
        keys_df = keys_df.filter(col("style_no").isin(*styles))
        return source_files.write_in_styles(
            dataset.frame.join(keys_df, self.selector) if dataset else keys_df,
            styles,
            style_by="style_no",
            by=[self.selector, "style_no"],
            order_by=dataset.order_by if dataset else [],
            name=csv_name("style_no", sha2(col(self.selector).cast("string"), 256)),
            expected=keys_df,
        )

    def _entries(self, requests_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
        """Join each request to its document's manifest entry and assign a per-request file name."""
        column_mapping = {
            "style_no": "_style",
            self.selector: "_selected",
            "file_name": "source_name",
        }
        join_condition = (col("style_no") == col("_style")) & equal_null(
            self.selector, "_selected"
        )
        return (
            requests_df.join(
                manifest_df.withColumnsRenamed(column_mapping), join_condition, "left"
            )
            .drop("_style", "_selected")
            .withColumn(
                "file_name",
                concat_ws("/", "request_id", sanitize_filename(col("download_name"))),
            )
            .withColumn("status", ifnull("status", lit(INVALID)))
        )
