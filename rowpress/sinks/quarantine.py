"""Export valid rows and quarantine invalid rows with the columns needed to repair them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from rowpress.plans.datasets import Verbatim
from rowpress.plans.document import Document
from rowpress.sinks.parts import write_parts
from rowpress.status import OK
from rowpress.storage import Location, create_scratch_folder, materialize_table


def write_with_quarantine(
    validated_df: DataFrame,
    line: Column,
    folder: Location,
    *,
    key: str,
    evidence: Sequence[str],
) -> DataFrame:
    """Write rows whose ``status`` is ``ok`` to ``document``, sorted by key, and the rest to ``quarantine``.

    The quarantine is a Parquet table of key, status and the ``evidence`` columns. Validation runs
    once: its results are materialized and returned as key, ``status`` and ``line``.
    """
    is_ok = col("status") == OK
    evidence_cols = (when(~is_ok, col(name)).alias(name) for name in evidence)
    results_df = validated_df.select(
        key, "status", when(is_ok, line).alias("line"), *evidence_cols
    )
    results_df = create_scratch_folder(validated_df.sparkSession, "verdicts").table(
        results_df
    )
    write_parts(
        Document(Verbatim(results_df.filter(is_ok), order_by=key)), folder / "document"
    )
    materialize_table(results_df.filter(~is_ok).drop("line"), folder / "quarantine")
    return results_df.drop(*evidence)
