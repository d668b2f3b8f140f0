"""Write records with Spark's built-in text writer, for loaders that accept a folder of files.

No index or checksum is produced. In exchange, records stay in the JVM, only the cluster's output committer
renames files, and the cluster's compression codecs are available, which suits object stores.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, octet_length, zeroifnull

from rowpress.errors import InvalidOption
from rowpress.plans.document import Document
from rowpress.storage import PathLike


def write_bulk(
    document: Document, folder: PathLike, compression: str | None = None
) -> dict[str, int]:
    """Write a UTF-8 document to a new folder, with the header first and the footer last in file name order.

    Returns ``n_records`` (data records only) and ``n_bytes`` (uncompressed size).
    """
    dialect = document.dialect
    framing = document.framing()
    if dialect.charset.codec != "utf-8":
        raise InvalidOption("encoding", "a bulk export is always UTF-8")
    if not dialect.eol:
        raise InvalidOption("eol", "a bulk export needs a terminator")
    if framing.opening and not (framing.head and framing.has_header_or_footer):
        raise InvalidOption(
            "header",
            "with no header, a bulk export can have neither mark nor separator line",
        )
    if not document.datasets:
        raise InvalidOption("include", "a bulk export needs at least one dataset")

    def build_framing_dfs(framing_bytes: bytes) -> list[DataFrame]:
        content = lit(framing_bytes.decode().removesuffix(dialect.eol)).alias("content")
        return (
            [document.spark.range(1, numPartitions=1).select(content)]
            if framing_bytes
            else []
        )

    header_dfs = build_framing_dfs(framing.opening)
    footer_dfs = build_framing_dfs(framing.closing)
    data_dfs = [
        dataset.ordered_rows().select(document.content(index).alias("content"))
        for index, dataset in enumerate(document.datasets)
    ]
    metrics = Observation()
    n_records = count("*") - len(header_dfs + footer_dfs)
    n_bytes = zeroifnull(F.sum(octet_length("content") + len(dialect.eol.encode())))
    records_df = reduce(DataFrame.union, header_dfs + data_dfs + footer_dfs)
    observed_df = records_df.observe(
        metrics, n_records.alias("n_records"), n_bytes.alias("n_bytes")
    )
    observed_df.write.text(str(folder), compression, lineSep=dialect.eol)
    return metrics.get
