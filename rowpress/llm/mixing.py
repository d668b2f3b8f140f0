"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled once per epoch, and the resulting word stream is split into
fixed-size blocks. The mix is a sequence of slots. Slot t is assigned the golden-ratio point t / phi mod 1,
which the cumulative weights map to a source. A source's k-th slot gets its k-th block. As a result, any
contiguous range of slots, however short, contains the sources in nearly their target proportions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sqrt,
    xxhash64,
)

from rowpress.functions.literals import create_small_dataframe
from rowpress.llm.common.frames import (
    deduplicate_by_id,
    materialize,
    with_exclusive_prefix_sum,
)
from rowpress.operators.ordering import range_bucket_index

_MAX_SOURCES = 1_000_000
_SOURCE_SCHEMA = (
    "name string, source_size long, rows long, number int, target double, quota long"
)
_BUCKET_ROWS = 1 << 12
_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]


class MixResult(NamedTuple):
    """The output of :func:`mix_sources`.

    ``sizes`` has ``doc_id``, ``source``, ``size``, ``source_size`` and ``target`` for every document.

    ``pieces`` is the mix, to be read in ``slot`` and ``offset`` order. Each row is a span of ``n_words``
    words from document ``doc_id``, starting at ``first_word``, along with its ``source`` and ``epoch``.
    """

    sizes: DataFrame
    pieces: DataFrame


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = 2048,
    seed: int = 0,
) -> MixResult:
    """Sample ``volume`` times the corpus word count, drawing from each ``source`` in proportion to its weight.

    ``weights`` is a mapping from source to weight (default 0), or a callable that computes weights from the
    list of all sources in code point order, null last. Each source is capped at ``max_epochs`` times its size
    and contributes exactly its target, rounded down. A document repeats only after its source is exhausted.

    Null is treated as its own source, and texts with no words are never sampled. Rows with a null id are
    dropped, and duplicate ids keep the longest text. Raises ``ValueError`` for more than a million sources.
    """
    spark = docs.sparkSession
    word_counts_df = docs.select(
        "doc_id", word_count("text").alias("size"), col("source").cast("string")
    )
    sizes_df = deduplicate_by_id(materialize(word_counts_df))
    source_stats = (
        sizes_df.groupBy("source")
        .agg(F.sum("size").alias("size"), count("*").alias("rows"))
        .take(_MAX_SOURCES + 1)
    )
    if len(source_stats) > _MAX_SOURCES:
        raise ValueError(
            f"there are more than {_MAX_SOURCES:,} sources; group them first"
        )
    source_stats.sort(key=lambda row: (row.source is None, row.source))
    source_names = [row.source for row in source_stats]
    source_weights = (
        weights(source_names)
        if callable(weights)
        else [weights.get(name, 0) for name in source_names]
    )
    targets = compute_capped_targets(
        [row.size for row in source_stats], source_weights, volume, max_epochs
    )
    source_rows = [
        {
            "name": name,
            "source_size": size,
            "rows": n_rows,
            "number": i,
            "target": float(target),
            "quota": int(target),
        }
        for i, ((name, size, n_rows), target) in enumerate(zip(source_stats, targets))
    ]
    sources_df = create_small_dataframe(spark, source_rows, _SOURCE_SCHEMA)
    doc_stats_df = sizes_df.join(
        broadcast(sources_df), col("source").eqNullSafe(col("name"))
    )
    schedule_df = build_schedule(
        spark, [-(-int(target) // block_words) for target in targets]
    )
    spans_df = _pack_blocks(doc_stats_df, block_words, seed).join(
        schedule_df, ["number", "block"]
    )
    return MixResult(
        doc_stats_df.select("doc_id", "source", "size", "source_size", "target"),
        spans_df.select(
            "slot", "offset", "source", "doc_id", "epoch", "first_word", "n_words"
        ),
    )


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], volume: float, max_epochs: float
) -> list[Fraction]:
    """Allocate the volume by weight, redistributing any excess over a source's cap to the others by weight."""
    if len(weights) != len(sizes) or min([volume, max_epochs, *weights]) < 0:
        raise ValueError(
            "each source needs a weight, and weights, volume and max_epochs must not be negative"
        )
    volume, max_epochs, *weights = (
        Fraction(str(value)) for value in (volume, max_epochs, *weights)
    )
    caps = [max_epochs * size for size in sizes]
    remaining_words = volume * sum(sizes)
    remaining_weight = sum(weights)
    targets = [Fraction(0)] * len(sizes)
    for source_idx in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: caps[i] / weights[i],
    ):
        targets[source_idx] = min(
            caps[source_idx], remaining_words * weights[source_idx] / remaining_weight
        )
        remaining_words = remaining_words - targets[source_idx]
        remaining_weight = remaining_weight - weights[source_idx]
    return targets


def build_schedule(spark: SparkSession, block_counts: Sequence[int]) -> DataFrame:
    """Assign each ``slot`` a source index (``number``) and its rank among that source's slots (``block``).

    The n points are rounded to an n-cell lattice with exactly one point per cell. Every source therefore
    gets its exact block count, even if it is so small that random sampling would miss it.
    """
    n_slots = sum(block_counts)
    point = (
        col("slot").cast("decimal(18,0)")
        * _golden_ratio_stride(n_slots)
        % max(n_slots, 1)
    ).cast("long")
    slots_df = (
        spark.range(n_slots)
        .toDF("slot")
        .withColumn("number", range_bucket_index(point, list(accumulate(block_counts))))
    )
    bucket = floor(col("slot") / max(_BUCKET_ROWS, math.isqrt(n_slots)))
    return with_exclusive_prefix_sum(
        slots_df, "block", lit(1), bucket, ["slot"], by=["number"]
    )


def _golden_ratio_stride(n: int) -> int:
    """Find a stride near n / phi that is coprime to n. Small continued fraction terms keep the discrepancy low."""

    def sum_partial_quotients(stride: int) -> int:
        total, dividend = 0, n
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal_stride = round(n * _INVERSE_GOLDEN_RATIO)
    candidates = sorted(
        range(max(1, ideal_stride - 64), ideal_stride + 65),
        key=lambda stride: abs(stride - ideal_stride),
    )
    return min(
        (stride for stride in candidates if math.gcd(stride, n) == 1),
        key=sum_partial_quotients,
    )


def _pack_blocks(doc_stats_df: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Concatenate each source's shuffled epochs up to its quota, splitting documents at block boundaries."""
    doc_epochs_df = (
        doc_stats_df.filter("size > 0 AND quota > 0")
        .withColumn("epoch", expr("explode(sequence(0L, (quota - 1) DIV source_size))"))
        .withColumn("draw", xxhash64(lit(seed), "epoch", "doc_id"))
    )
    n_buckets = ceil(sqrt("rows"))
    bucket = col("epoch") * n_buckets + pmod("draw", n_buckets)
    offsets_df = with_exclusive_prefix_sum(
        doc_epochs_df, "start", col("size"), bucket, ["draw", "doc_id"], by=["number"]
    )
    block_start = col("block") * block_words
    span_start = greatest("start", block_start)
    span_end = least("end", block_start + block_words)
    return (
        offsets_df.filter("start < quota")
        .withColumn("end", least(col("start") + col("size"), "quota"))
        .withColumn(
            "block",
            expr(
                f"explode(sequence(start DIV {block_words:d}, (end - 1) DIV {block_words:d}))"
            ),
        )
        .withColumns(
            {
                "offset": span_start - block_start,
                "first_word": span_start - col("start"),
                "n_words": span_end - span_start,
            }
        )
    )
