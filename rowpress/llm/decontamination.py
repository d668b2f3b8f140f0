"""Benchmark contamination detection: BM25 retrieval with block-max WAND, followed by verification.

Benchmark items are indexed, and every passage of every document is a query. Each item's BM25 weights are
normalized to sum to one, so a score is the weighted fraction of the item found in the passage and one
threshold applies to all items. Every item that reaches it is retrieved. Scores ignore word order, so each
candidate is then verified by the n-gram overlap of its question and of its answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    xxhash64,
)

from rowpress.llm.common import arrays
from rowpress.llm.common.frames import materialize
from rowpress.llm.common.words import (
    TokenizedTexts,
    blocks,
    tokenize_alphanumeric,
    hash_shingles,
)

_K1, _B = 1.2, 0.75
_MIN_STRIDE = 64
_BOUNDS_BATCH_SIZE = 1 << 18
_ROUNDING_TOLERANCE = 1e-9
_LEAK_STRUCT = pa.struct(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


class Bm25Index:
    """An inverted index over the word hashes of items, supporting batched queries.

    Blocks are aligned across posting lists: each covers the same ``block_size`` consecutive
    items (Dimopoulos, Nepomnyachiy and Suel, 2013). A query skips every block whose maxima sum to less
    than the threshold, and runs WAND with those maxima on the remaining blocks.
    """

    def __init__(self, hashes: np.ndarray, lengths: np.ndarray, block_size: int = 16):
        self.n_items = len(lengths)
        self.n_blocks = -(-len(lengths) // block_size)
        self.terms, term = np.unique(hashes, return_inverse=True)
        self.postings, term_freq = np.unique(
            term * self.n_items + arrays.parent_indices(lengths), return_counts=True
        )
        term, self.items = np.divmod(self.postings, self.n_items)
        doc_freq = np.bincount(term)[term]
        idf = np.log1p((self.n_items - doc_freq + 0.5) / (doc_freq + 0.5))
        saturation = term_freq + _K1 * (
            1 - _B + _B * lengths[self.items] / lengths.mean()
        )
        weights = idf * term_freq * (_K1 + 1) / saturation
        self.impacts = weights / np.bincount(self.items, weights)[self.items]

        block = self.items // block_size
        self.block_starts, self.block_lengths = arrays.find_runs(
            arrays.changes(term) | arrays.changes(block)
        )
        self.block_numbers = block[self.block_starts]
        self.block_maxima = np.maximum.reduceat(self.impacts, self.block_starts)
        self.first_blocks, self.blocks_per_term = arrays.find_runs(
            arrays.changes(term[self.block_starts])
        )

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[Hits]:
        """Yield every (query, item, score) that reaches the threshold, in batches.

        ``queries`` and ``terms`` pair query ids with indices into :attr:`terms`. Duplicate pairs count once.
        """
        pairs = np.sort(queries << 32 | terms)
        pairs = pairs[arrays.changes(pairs)]
        queries, terms = pairs >> 32, pairs & 0xFFFFFFFF
        starts, n_terms = arrays.find_runs(arrays.changes(queries))
        costs = arrays.list_sums(self.blocks_per_term[terms], n_terms) + self.n_blocks
        for first, n_queries in zip(
            *arrays.find_runs(
                arrays.changes(arrays.offsets(costs)[:-1] // _BOUNDS_BATCH_SIZE)
            )
        ):
            batch = slice(first, first + n_queries)
            batch_terms = terms[starts[first] :][: n_terms[batch].sum()]
            n_blocks = self.blocks_per_term[batch_terms]
            block = arrays.ranges(self.first_blocks[batch_terms], n_blocks)
            pair_ids = (
                np.repeat(
                    arrays.parent_indices(n_terms[batch]) * self.n_blocks, n_blocks
                )
                + self.block_numbers[block]
            )
            is_candidate = (
                np.bincount(pair_ids, self.block_maxima[block])
                >= threshold - _ROUNDING_TOLERANCE
            )
            candidates = np.flatnonzero(is_candidate[pair_ids])
            for hit_pair_ids, items, scores in self._wand(
                pair_ids[candidates], block[candidates], threshold
            ):
                yield queries[starts[batch]][
                    hit_pair_ids // self.n_blocks
                ], items, scores

    def _wand(
        self, pair_ids: np.ndarray, block: np.ndarray, threshold: float
    ) -> Iterator[Hits]:
        """Run WAND on all (query, block) pairs in lockstep, advancing their cursors one pivot per iteration."""
        cursor = self.block_starts[block]
        while len(cursor):
            order = arrays.stable_argsort(pair_ids * self.n_items + self.items[cursor])
            pair_ids, block, cursor = pair_ids[order], block[order], cursor[order]
            starts, n_cursors = arrays.find_runs(arrays.changes(pair_ids))
            upper_bounds = np.cumsum(self.block_maxima[block])
            upper_bounds -= np.repeat(np.append(0, upper_bounds)[starts], n_cursors)
            candidates = np.where(
                upper_bounds >= threshold - _ROUNDING_TOLERANCE,
                self.items[cursor],
                self.n_items,
            )
            pivots = np.minimum.reduceat(candidates, starts)
            gap = np.repeat(pivots, n_cursors) - self.items[cursor]
            target, end = (
                self.postings[cursor] + gap,
                self.block_starts[block] + self.block_lengths[block],
            )
            pruned = np.repeat(pivots == self.n_items, n_cursors)
            before_pivot = (gap > 0) & ~pruned
            cursor[before_pivot], cursor[pruned] = (
                np.searchsorted(self.postings, target[before_pivot]),
                end[pruned],
            )
            on_pivot = (cursor < end) & (
                self.postings.take(cursor, mode="clip") == target
            )
            scores = arrays.list_sums(
                self.impacts.take(cursor, mode="clip") * on_pivot, n_cursors
            )
            is_hit = scores >= threshold - _ROUNDING_TOLERANCE
            yield pair_ids[starts[is_hit]], pivots[is_hit], scores[is_hit]
            cursor += on_pivot
            pair_ids, block, cursor = (
                values[cursor < end] for values in (pair_ids, block, cursor)
            )


class _BenchmarkIndex:
    """Benchmark items bucketed by length, with one BM25 index per bucket.

    Each bucket is queried with sliding-window passages two strides long and one stride apart. The stride is at
    least as long as the bucket's items, so any occurrence of an item is fully contained in one passage.
    """

    def __init__(self, items: pa.Table):
        self.ids = items["item_id"].to_pylist()
        parts = [
            text
            for pair in zip(items["question"].to_pylist(), items["answer"].to_pylist())
            for text in pair
        ]
        words = tokenize_alphanumeric(pa.array(parts, pa.string()))
        self.hashes = words.hashes
        self.bounds = arrays.offsets(words.counts)
        lengths = words.counts.reshape(-1, 2).sum(axis=1)
        strides = np.full(len(lengths), _MIN_STRIDE)
        while (strides < lengths).any():
            strides[strides < lengths] *= 4
        self.classes = []
        for stride in np.unique(strides[lengths > 0]):
            in_bucket = (strides == stride) & (lengths > 0)
            index = Bm25Index(
                self.hashes[np.repeat(in_bucket, lengths)], lengths[in_bucket]
            )
            self.classes.append((stride, np.flatnonzero(in_bucket), index))

    def parts(self, item: int) -> list[np.ndarray]:
        """Return the word hashes of an item's question and answer."""
        return [
            self.hashes[self.bounds[part] : self.bounds[part + 1]]
            for part in (2 * item, 2 * item + 1)
        ]

    def retrieve(
        self, words: TokenizedTexts, threshold: float
    ) -> dict[int, dict[int, float]]:
        """Return the candidate items for each text, with each item's best score across passages."""
        candidates = {}
        first_indices, inverse = arrays.distinct([words.hashes])
        for stride, bucket_items, index in self.classes:
            passage_offsets = arrays.offsets(-(-words.counts // stride))
            terms = arrays.find_sorted(index.terms, words.hashes[first_indices])[
                inverse
            ]
            in_vocab = np.flatnonzero(terms >= 0)
            stride_idx = arrays.ranges(0, words.counts)[in_vocab] // stride
            passages = (
                passage_offsets[arrays.parent_indices(words.counts)[in_vocab]]
                + stride_idx
            )
            terms = terms[in_vocab]
            queries = np.append(passages, passages[stride_idx > 0] - 1), np.append(
                terms, terms[stride_idx > 0]
            )
            for hit_passages, hit_items, hit_scores in index.search(
                *queries, threshold
            ):
                hit_texts = np.searchsorted(passage_offsets, hit_passages, "right") - 1
                for text_idx, item, score in zip(
                    hit_texts.tolist(),
                    bucket_items[hit_items].tolist(),
                    hit_scores.tolist(),
                ):
                    best_scores = candidates.setdefault(text_idx, {})
                    best_scores[item] = max(min(score, 1.0), best_scores.get(item, 0.0))
        return candidates


@dataclass(frozen=True)
class ContaminationDetector:
    """Finds documents that contain a benchmark item, ignoring case and punctuation.

    An item is retrieved when a passage scores at least ``min_score``. The overlap of its question or answer is
    the fraction of its words covered by ``run_words``-grams that also occur in the document. The item has
    leaked if the parts reaching ``min_overlap`` have at least ``min_words`` covered words in total, or if a shorter
    item is fully covered. Items are indexed in batches of about ``index_bytes``, with one corpus scan per batch.
    """

    min_score: float = 0.4
    run_words: int = 4
    min_overlap: float = 0.5
    min_words: int = 8
    index_bytes: int = 8 << 20

    def find(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return one row per document row and leaked item, with both ids, ``score`` and both overlaps.

        ``items`` must have ``item_id``, ``question`` and ``answer``. The overlap of a null or empty part is
        null. Texts and items with no words never match, and duplicate rows are reported separately.
        """
        texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
        items = items.select(col("item_id").cast("long"), "question", "answer")
        n_bytes = (
            items.agg(
                F.sum(octet_length(concat_ws(" ", "item_id", "question", "answer")))
            ).first()[0]
            or 0
        )
        n_batches = n_bytes // self.index_bytes + 1
        batches = (
            items.filter(pmod(xxhash64("*"), lit(n_batches)) == i).toArrow()
            for i in range(n_batches)
        )
        return reduce(
            DataFrame.union,
            [
                materialize(self._scan(texts, _BenchmarkIndex(batch)))
                for batch in batches
            ],
        )

    def _scan(self, texts: DataFrame, index: _BenchmarkIndex) -> DataFrame:
        def scan_partition(batches):
            for block in blocks(batches):
                words = tokenize_alphanumeric(block["text"])
                leaks = []
                offsets = arrays.offsets(words.counts)
                for text_idx, scores in index.retrieve(words, self.min_score).items():
                    hashes = words.hashes[offsets[text_idx] : offsets[text_idx + 1]]
                    for item, score in scores.items():
                        if overlaps := self._verify(index.parts(item), hashes):
                            leaks.append(
                                (
                                    block["doc_id"][text_idx].as_py(),
                                    index.ids[item],
                                    score,
                                    *overlaps,
                                )
                            )
                yield pa.RecordBatch.from_struct_array(pa.array(leaks, _LEAK_STRUCT))

        schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
        return texts.mapInArrow(scan_partition, schema)

    def _verify(self, parts: list[np.ndarray], text: np.ndarray) -> list[float | None]:
        """Return the overlap of each part if the item has leaked into the text, otherwise an empty list."""
        covered = [
            self._covered_words(part, text) if len(part) else 0 for part in parts
        ]
        n_matched = sum(
            n for n, part in zip(covered, parts) if n >= self.min_overlap * len(part)
        )
        if n_matched < min(self.min_words, sum(map(len, parts))):
            return []
        return [n / len(part) if len(part) else None for n, part in zip(covered, parts)]

    def _covered_words(self, part: np.ndarray, text: np.ndarray) -> int:
        width = min(self.run_words, len(part))
        part_ngrams, text_ngrams = (
            hash_shingles(hashes, np.array([len(hashes)]), width)[0]
            for hashes in (part, text)
        )
        return np.count_nonzero(
            np.convolve(
                arrays.find_sorted(np.sort(text_ngrams), part_ngrams) >= 0,
                np.ones(width),
            )
        )


def split_question_answer(items: DataFrame) -> DataFrame:
    """Split ``text`` into ``question`` and ``answer``. The answer is the last sentence, if there are several."""
    answer = regexp_extract("text", r"(?s)^.*[.?!]\s+(\S.*)$", 1)
    return items.withColumn("answer", answer).selectExpr(
        "item_id", "left(text, length(text) - length(answer)) AS question", "answer"
    )
