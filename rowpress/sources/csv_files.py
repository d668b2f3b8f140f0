"""Read standard CSV, including multiline fields, without whitespace trimming or schema inference."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: str | StructType,
    *,
    delimiter: str = ",",
    quote: str = '"',
    eol: str = "\n",
    header: bool = True,
) -> DataFrame:
    """Read UTF-8 CSV files that escape quotes by doubling them. Empty fields are read as null.

    The read fails if a header does not match the schema, or if a record has the wrong field count
    or types. Multiline CSV files are not splittable, so each file is read by a single task.
    """
    return spark.read.csv(
        paths if isinstance(paths, str) else list(paths),
        schema=schema,
        sep=delimiter,
        quote=quote,
        escape=quote,
        lineSep=eol,
        header=header,
        enforceSchema=False,
        multiLine=True,
        mode="FAILFAST",
        unescapedQuoteHandling="RAISE_ERROR",
    )
