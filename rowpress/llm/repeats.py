"""Exact substring deduplication using prefix doubling, as in suffix array construction.

Each position has a rank that identifies the first h bytes of its suffix, so the pair of ranks at i and
i + h identifies 2h bytes. Spark shuffles the pairs, each shard groups the ones it receives, and equal
pairs get the same new rank. Positions are dropped once they are unique, and doubling stops at the threshold.
The rank of a group of equal prefixes is its earliest position, since the order between groups is never
needed. A substring therefore has an earlier occurrence if and only if its rank is less than its position.

Two prefilters reduce the number of positions to rank. Only the first of a set of identical texts is
ranked, and a substring whose minimizer occurs once in the corpus is known to be unique.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, sort_array

from rowpress.llm.common import arrays, exchange
from rowpress.llm.common.frames import (
    compute_id_bounds,
    prepare_texts,
    materialize,
    task_count,
    with_exclusive_prefix_sum,
)
from rowpress.llm.common.words import blocks
from rowpress.operators.ordering import range_bucket_index
from rowpress.storage import ManagedFolder, create_scratch_folder

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_HASH_BATCH_SIZE = 1 << 15


class _Block(NamedTuple):
    """Text spans sorted by their global ``positions``, with one value per byte.

    ``values`` initially holds the raw bytes. After a doubling step it holds 0 for a unique prefix and
    1 + position - rank otherwise, which is constant along a duplicate span and so compresses very well.
    """

    doc_ids: np.ndarray
    starts: np.ndarray
    positions: np.ndarray
    lengths: np.ndarray
    values: np.ndarray


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 100,
    shard_records: int = exchange.RECORDS_PER_SHARD,
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs earlier in the corpus.

    Earlier means under a smaller ``doc_id``, or at a smaller offset in the same text, including overlaps.
    Matching uses the original UTF-8 bytes and never crosses document boundaries. Returns ``doc_id``,
    ``n_bytes``, the maximal removed ``spans`` (``start``, ``end`` exclusive) and the ``kept`` bytes,
    which may contain partial characters. Nothing is removed from null or short texts. Rows with a null
    id are dropped, and rows that share an id are deduplicated by keeping the greatest text.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    texts = prepare_texts(docs)
    with create_scratch_folder(docs.sparkSession, "repeats") as folder:
        digests = materialize(
            texts.selectExpr(
                "doc_id", "octet_length(text) AS end", "sha2(text, 256) AS digest"
            ),
            folder,
        )
        canonical_ids = materialize(
            digests.groupBy("digest")
            .agg(F.min("doc_id").alias("doc_id"))
            .drop("digest"),
            folder,
        )
        duplicate_docs = digests.filter(col("end") >= min_bytes).join(
            canonical_ids, "doc_id", "anti"
        )
        n_bytes = digests.agg(F.sum("end")).first()[0] or 0
        candidates = materialize(
            _find_candidate_spans(
                _shuffle_join(texts, canonical_ids, "semi"),
                n_bytes,
                min_bytes,
                shard_records,
            ),
            folder,
        )
        candidate_spans = materialize(
            _extract_spans(_shuffle_join(texts, candidates, "inner")), folder
        )
        duplicate_spans = _find_duplicate_spans(
            candidate_spans, min_bytes, shard_records, folder
        )
        spans_to_remove = duplicate_spans.union(
            duplicate_docs.selectExpr("doc_id", "0 AS start", "end")
        )
        spans_by_doc = materialize(
            spans_to_remove.groupBy("doc_id").agg(
                sort_array(collect_list(array("start", "end"))).alias("found")
            )
        )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return _shuffle_join(texts, spans_by_doc, "left").mapInArrow(_remove_spans, schema)


def _shuffle_join(texts: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """Force a sort-merge join. ``other`` grows with the corpus and is far larger in memory than on disk, so it must not be broadcast."""
    return texts.join(other.hint("merge"), "doc_id", how)


def _find_candidate_spans(
    texts: DataFrame, n_bytes: int, min_bytes: int, shard_records: int
) -> DataFrame:
    """Return, per document, the spans that cover every ``min_bytes`` window that may have a duplicate.

    Equal windows have the same minimizer. Consecutive windows that share a minimizer form a segment, and
    equal windows never share a segment, so if a minimizer has only one segment, its windows are unique.
    """

    def extract_segment_keys(block):
        data, lengths = arrays.column_bytes(block["text"])
        n_windows = np.maximum(lengths - min_bytes + 1, 0)
        minimizers, is_segment_start = _compute_minimizers(data, min_bytes)
        doc_offsets = arrays.offsets(lengths)[:-1]
        is_segment_start[doc_offsets[n_windows > 0]] = True
        segment_offsets = np.flatnonzero(is_segment_start)
        doc_indices = np.searchsorted(doc_offsets, segment_offsets, "right") - 1
        in_bounds = segment_offsets - doc_offsets[doc_indices] < n_windows[doc_indices]
        segment_offsets = segment_offsets[in_bounds]
        doc_indices = doc_indices[in_bounds]
        segment_sizes = np.diff(
            arrays.offsets(n_windows)[doc_indices]
            + segment_offsets
            - doc_offsets[doc_indices],
            append=n_windows.sum(),
        )
        return arrays.mix64(minimizers[segment_offsets]), [
            block["doc_id"].to_numpy(),
            n_windows,
            segment_sizes,
        ]

    def build_candidate_spans(context, counts, keys):
        doc_ids, n_windows, segment_sizes = context
        doc_offsets = arrays.offsets(n_windows)
        segment_offsets = arrays.offsets(segment_sizes)[:-1]
        doc_indices = np.searchsorted(doc_offsets, segment_offsets, "right") - 1
        starts = segment_offsets - doc_offsets[doc_indices]
        is_candidate = counts > 1
        is_run_start = (
            arrays.changes(doc_indices)
            | arrays.changes(is_candidate)
            | arrays.changes(starts // (shard_records // 4 + 1))
        )
        run_starts, n_segments = arrays.find_runs(is_run_start)
        is_candidate_run = is_candidate[run_starts]
        min_hashes = np.minimum.reduceat(arrays.mix64(keys), run_starts).view(np.int64)
        span_fields = np.stack(
            [
                starts[run_starts],
                arrays.list_sums(segment_sizes, n_segments) + min_bytes - 1,
                min_hashes,
            ],
            axis=1,
        )
        n_spans = np.bincount(
            doc_indices[run_starts][is_candidate_run], minlength=len(doc_ids)
        )
        candidates = pa.table(
            {
                "doc_id": doc_ids,
                "stretches": arrays.to_binary_array(
                    span_fields[is_candidate_run], 3 * n_spans
                ),
            }
        )
        return candidates.filter(n_spans > 0)

    n_segments = 2 * n_bytes // (min_bytes - _kmer_length(min_bytes) + 2)
    n_shards = exchange.shard_count(n_segments, shard_records)
    return exchange.with_frequencies(
        texts,
        n_shards,
        extract_segment_keys,
        build_candidate_spans,
        "doc_id long, stretches binary",
    )


def _kmer_length(min_bytes: int) -> int:
    """Return the k-mer length used for minimizers, which is always a power of two."""
    return 1 << (2 * min_bytes // 3).bit_length() - 1


def _compute_minimizers(
    data: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimum k-mer hash, and a mask of the windows that start a segment."""
    kmer_length = _kmer_length(min_bytes)
    kmers_per_window = min_bytes - kmer_length + 1
    n_windows = max(len(data) - min_bytes + 1, 0)
    minimizers = np.empty(n_windows, np.uint64)
    last_kmer_is_min = np.empty(n_windows, bool)
    for start in range(0, n_windows, _HASH_BATCH_SIZE):
        end = min(start + _HASH_BATCH_SIZE, n_windows)
        width = min(kmer_length, 8)
        hashes = arrays.mix64(
            arrays.sliding_uint64_view(data[start : end + min_bytes - 1])
            << 64 - 8 * width
        )
        while width < kmer_length:
            hashes = (
                hashes[:-width] * (arrays.GOLDEN_RATIO_64 + np.uint64(2 * width))
                + hashes[width:]
            )
            width *= 2
        rolling_min, n_covered = hashes, 1
        while n_covered < kmers_per_window:
            step = min(n_covered, kmers_per_window - n_covered)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            n_covered = n_covered + step
        minimizers[start:end] = rolling_min[: end - start]
        last_kmer_is_min[start:end] = (hashes[kmers_per_window - 1 :] == rolling_min)[
            : end - start
        ]
    return minimizers, last_kmer_is_min | arrays.changes(minimizers)


def _extract_spans(candidates: DataFrame) -> DataFrame:
    """Explode candidates to one row per span. Spans that share text tend to have the same ``family`` min-hash."""

    def explode_spans(batches):
        for block in blocks(batches):
            rows = []
            for doc_id, data, packed_spans in _iter_documents(block, "stretches"):
                for start, length, min_hash in (
                    np.frombuffer(packed_spans, np.int64).reshape(-1, 3).tolist()
                ):
                    rows.append(
                        (doc_id, start, length, min_hash, data[start : start + length])
                    )
            yield pa.record_batch(
                list(zip(*rows)),
                names=["doc_id", "start", "length", "family", "content"],
            )

    return candidates.mapInArrow(
        explode_spans,
        "doc_id long, start long, length long, family long, content binary",
    )


def _find_duplicate_spans(
    candidate_spans: DataFrame,
    min_bytes: int,
    shard_records: int,
    folder: ManagedFolder,
) -> DataFrame:
    """Rank every position in the candidate spans, and return the spans of substrings that also occur earlier."""
    n_shards = exchange.shard_count(
        candidate_spans.agg(F.sum("length")).first()[0] or 0, shard_records
    )
    # Ranks compress so well that Spark's size-based partitioning would create too few tasks.
    n_tasks = task_count(candidate_spans.sparkSession, n_shards)
    bucket = range_bucket_index(col("doc_id"), compute_id_bounds(candidate_spans))
    positioned_spans = with_exclusive_prefix_sum(
        candidate_spans, "position", col("length"), bucket, ["doc_id", "start"]
    )
    # Co-locate similar spans in one block, so their rank pairs are deduplicated before being shuffled.
    clustered_spans = positioned_spans.repartitionByRange(
        "family", "position"
    ).sortWithinPartitions("family", "position")
    state = materialize(
        clustered_spans.mapInArrow(_build_initial_blocks, exchange.MESSAGE_SCHEMA),
        folder,
    )
    for step, (current_length, target_length) in enumerate(
        pairwise(_prefix_lengths(min_bytes))
    ):
        if state.isEmpty():
            break
        state = materialize(
            _prefix_doubling_step(
                state.repartition(n_tasks, "block"),
                current_length,
                target_length,
                step == 0,
                n_shards,
            ),
            folder,
        )

    def build_duplicate_spans(_, messages):
        block = _Block(*exchange.unpack_arrays(messages))
        duplicate_indices = np.flatnonzero(block.values > 1)
        run_starts, n_windows = arrays.find_runs(
            arrays.changes(duplicate_indices - np.arange(len(duplicate_indices)))
        )
        span_offsets = arrays.offsets(block.lengths)
        span_indices = (
            np.searchsorted(span_offsets, duplicate_indices[run_starts], "right") - 1
        )
        starts = (
            block.starts[span_indices]
            + duplicate_indices[run_starts]
            - span_offsets[span_indices]
        )
        return pa.table(
            {
                "doc_id": block.doc_ids[span_indices],
                "start": starts,
                "end": starts + n_windows + min_bytes - 1,
            }
        )

    return exchange.for_each(
        state, "block", build_duplicate_spans, "doc_id long, start long, end long"
    )


def _prefix_lengths(min_bytes: int) -> list[int]:
    """Return prefix lengths that double up to ``min_bytes``, e.g. 7, 13, 25, 50, 100. The first fits in a 64-bit word."""
    lengths = [(min_bytes + 1) // 2, min_bytes]
    while lengths[0] > 8:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _build_initial_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block_id, rows in exchange.numbered(
        blocks(batches, "content", exchange.RECORDS_PER_SHARD)
    ):
        rows = rows.sort_by("position")
        span_columns = [
            rows[name].to_numpy() for name in ("doc_id", "start", "position", "length")
        ]
        yield from exchange.pack_arrays(
            _Block(*span_columns, arrays.column_bytes(rows["content"])[0]), block_id
        ).to_batches()


def _prefix_doubling_step(
    state: DataFrame,
    current_length: int,
    target_length: int,
    from_bytes: bool,
    n_shards: int,
) -> DataFrame:
    """Extend prefix ranks from ``current_length`` to ``target_length`` bytes, dropping blocks with only unique prefixes."""
    offset = target_length - current_length

    def build_rank_requests(block_id, messages):
        block = _Block(*exchange.unpack_arrays(messages))
        positions = arrays.ranges(block.positions, block.lengths)
        is_active = positions + target_length <= np.repeat(
            block.positions + block.lengths, block.lengths
        )
        if from_bytes:
            active_indices = np.flatnonzero(is_active)
            words = arrays.sliding_uint64_view(block.values.astype(np.uint8))
            pairs = [
                words[active_indices] << 64 - 8 * current_length,
                words[active_indices + current_length] << 64 - 8 * offset,
            ]
        else:
            is_active &= (block.values > 0) & np.roll(block.values > 0, -offset)
            active_indices = np.flatnonzero(is_active)
            ranks = positions + 1 - block.values
            pairs = [ranks[active_indices], ranks[active_indices + offset]]
        first_occurrences = arrays.first_occurrence_indices(pairs)
        distinct_indices, group_ids = arrays.assign_group_ids(first_occurrences)
        distinct_pairs = [half[distinct_indices] for half in pairs]
        records = [
            *distinct_pairs,
            positions[active_indices[distinct_indices]],
            np.bincount(group_ids) > 1,
        ]
        context = [
            exchange.encode_group_offsets(first_occurrences),
            *block._replace(values=is_active),
        ]
        return exchange.build_requests(
            records,
            arrays.hash_to_bucket(arrays.row_hashes(distinct_pairs), n_shards),
            block_id,
            context,
        )

    def rank_pairs(_, records):
        distinct_indices, group_ids = arrays.distinct(records[:2])
        positions = records[2]
        min_positions = positions[distinct_indices]
        np.minimum.at(min_positions, group_ids, positions)
        has_duplicates = (
            arrays.group_sums(group_ids, 1 + records[3], len(distinct_indices)) > 1
        )
        return [(positions + 1 - min_positions[group_ids]) * has_duplicates[group_ids]]

    def update_ranks(block_id, context, responses):
        group_offsets = context[0]
        block = _Block(*context[1:])
        active_indices = np.flatnonzero(block.values)
        positions = arrays.ranges(block.positions, block.lengths)[active_indices]
        group_values = responses[0][exchange.decode_group_ids(group_offsets)]
        block.values[active_indices] = (
            group_values
            + positions
            - positions[np.arange(len(active_indices)) - group_offsets]
        ) * (group_values > 0)
        return exchange.pack_arrays(block, block_id).slice(
            0, None if group_values.any() else 0
        )

    requests = exchange.for_each(
        state, "block", build_rank_requests, exchange.MESSAGE_SCHEMA
    )
    return exchange.process_requests(
        requests, (4, 1), rank_pairs, update_ranks, exchange.MESSAGE_SCHEMA
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        sizes = []
        removed_spans = []
        deduplicated_texts = []
        for _, data, spans in _iter_documents(block, "found"):
            bounds = []
            for start, end in spans or ():
                if bounds and start <= bounds[-1]:
                    bounds[-1] = max(bounds[-1], end)
                else:
                    bounds += start, end
            sizes.append(len(data))
            removed_spans.append(list(zip(bounds[::2], bounds[1::2])))
            deduplicated_texts.append(
                b"".join(
                    data[start:end]
                    for start, end in zip([0, *bounds[1::2]], [*bounds[::2], len(data)])
                )
            )
        columns = {
            "doc_id": block["doc_id"],
            "n_bytes": sizes,
            "spans": pa.array(removed_spans, _SPANS_TYPE),
            "kept": deduplicated_texts,
        }
        yield pa.record_batch(columns)


def _iter_documents(block: pa.RecordBatch, column: str) -> Iterator[tuple]:
    """Iterate over each document's id, text bytes and value in ``column``."""
    return zip(
        block["doc_id"].to_pylist(),
        block["text"].cast(pa.binary()).to_pylist(),
        block[column].to_pylist(),
    )
