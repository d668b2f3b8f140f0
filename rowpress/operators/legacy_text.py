"""Decode binary records using their declared charset, or detect the charset from their bytes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    get,
    ifnull,
    isnotnull,
    lit,
    struct,
    when,
)

from rowpress.charset import Charset
from rowpress.functions.charsets import decode
from rowpress.functions.literals import array_literal
from rowpress.status import OK

# There are ten byte classes: two for ASCII (split at 0x40) and one for each high nibble from 8 to F.
_N_CLASSES = 10
_N_CONTEXTS = _N_CLASSES**3
_SMOOTHING = 0.1


def resolve_declared_encoding(declared: Column, encodings: Sequence[str]) -> Column:
    """Return the entry in ``encodings`` that matches the declared name, ignoring ASCII case, or null if none does."""
    return coalesce(
        *(when(declared.rlike(rf"(?i)\A\Q{name}\E\z"), name) for name in encodings)
    )


def decode_declared(
    df: DataFrame, encoding_col: str, columns: Sequence[str], encodings: Sequence[str]
) -> DataFrame:
    """Decode the binary columns into the struct ``decoded``, using each row's declared charset.

    ``status`` is ``unknown_encoding`` if the charset is not in ``encodings``, ``malformed`` if any bytes
    are invalid in that charset, and ``ok`` otherwise.
    """
    encoding = col("_encoding")

    def decode_column(column: str) -> Column:
        return coalesce(
            *(
                decode(when(encoding == name, col(column)), Charset.named(name))
                for name in encodings
            )
        )

    is_malformed = reduce(
        or_, (isnotnull(column) & col("decoded")[column].isNull() for column in columns)
    )
    status = (
        when(encoding.isNull(), "unknown_encoding")
        .when(is_malformed, "malformed")
        .otherwise(OK)
    )
    return (
        df.withColumn(
            "_encoding", resolve_declared_encoding(col(encoding_col), encodings)
        )
        .withColumn(
            "decoded",
            struct(*(decode_column(column).alias(column) for column in columns)),
        )
        .withColumn("status", status)
        .drop("_encoding")
    )


@dataclass(frozen=True)
class CharsetModel:
    """A naive Bayes classifier that detects charsets from the context around non-ASCII bytes.

    Latin text has isolated high bytes among letters, Cyrillic has runs of them, and multi-byte
    charsets pair lead and trail bytes from characteristic ranges. Each context is counted once per
    record, so one long mislabelled record cannot outweigh the others.
    """

    log_priors: dict[str, float]
    log_likelihoods: dict[str, list[float]]

    @classmethod
    def train(
        cls,
        labelled_df: DataFrame,
        label_col: str,
        data: Column,
        encodings: Sequence[str],
    ) -> CharsetModel:
        """Train by counting contexts per label in one pass. There are at most 1,000 context counts per encoding."""
        record_marker = lit(_N_CONTEXTS)
        contexts = explode(
            array_append(_byte_class_trigrams(data), record_marker)
        ).alias("context")
        training_df = labelled_df.filter(col(label_col).isin(*encodings))
        counts_df = (
            training_df.select(label_col, contexts)
            .groupBy(label_col, "context")
            .count()
        )
        counts_by_encoding = {
            name: np.full(_N_CONTEXTS + 1, _SMOOTHING) for name in encodings
        }
        for name, context, count in counts_df.collect():
            counts_by_encoding[name][context] += count
        return cls(
            {
                name: float(np.log(counts[-1]))
                for name, counts in counts_by_encoding.items()
            },
            {
                name: np.log(counts[:-1] / counts[:-1].sum()).tolist()
                for name, counts in counts_by_encoding.items()
            },
        )

    def with_guess(
        self, df: DataFrame, data: Column, output_col: str = "guess"
    ) -> DataFrame:
        """Add a column with the most likely encoding of each row's bytes."""

        def score_encoding(encoding: str) -> Column:
            weights = array_literal(self.log_likelihoods[encoding], "double")
            prior = lit(self.log_priors[encoding])
            score = aggregate(
                "_contexts", prior, lambda acc, context: acc + get(weights, context)
            )
            return struct(score.alias("score"), lit(encoding).alias("encoding"))

        best = array_max(array(*map(score_encoding, self.log_priors)))
        return (
            df.withColumn("_contexts", _byte_class_trigrams(data))
            .withColumn(output_col, best["encoding"])
            .drop("_contexts")
        )


def _byte_class_trigrams(data: Column) -> Column:
    """Return each value's distinct byte-class trigrams that are centred on a non-ASCII byte."""

    @arrow_udf("array<int>")
    def byte_contexts(values: pa.Array) -> pa.Array:
        values = values.cast(pa.large_binary())
        _, offsets, data_buffer = values.buffers()
        offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
        octets = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
        classes = np.where(octets < 0x80, octets >> 6, (octets >> 4) - 6)
        non_ascii_indices = np.flatnonzero(octets >= 0x80)
        keys = (
            np.searchsorted(offsets - offsets[0], non_ascii_indices, side="right") - 1
        )
        for shift in (-1, 0, 1):
            keys = keys * _N_CLASSES + classes[non_ascii_indices + shift]
        rows, contexts = np.divmod(np.unique(keys), _N_CONTEXTS)
        starts = np.searchsorted(rows, np.arange(len(values) + 1))
        return pa.ListArray.from_arrays(
            starts.astype(np.int32), contexts.astype(np.int32)
        )

    padding = lit(b" ")
    return byte_contexts(concat(padding, ifnull(data, padding), padding))
