"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, 2008).

A signature is a stopword plus a chain of the content words that follow it. Stopwords occur mostly in
prose, so boilerplate such as menus and lists contributes little to an article's fingerprint. Fingerprints
are partitioned by length so that similar ones fall in the same or adjacent partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    col,
    concat_ws,
    explode,
    greatest,
    least,
    lit,
    when,
    xxhash64,
)

from rowpress.llm.common import arrays
from rowpress.llm.common.frames import make_text_udf
from rowpress.llm.common.regions import JaccardSimilarityJoin, append_mark_if
from rowpress.llm.common.words import tokenize_alphanumeric, hash_shingles
from rowpress.operators.ordering import range_bucket_index
from rowpress.storage import ManagedFolder

# Articles, auxiliary verbs, and the most frequent prepositions and conjunctions of English, German, French and Spanish.
COMMON_WORDS = """
    a an and are as at be been but by can do for from had has have in is it of on or that the there this to was were
    will with
    als auf das dem den der des die ein eine für hat im ist mit nicht sich sind und von war wird zu
    au avec dans de du est et la le les ne par pas pour que qui sont sur un une
    al con del el en es las lo los no para por se son su una y
"""

_MAX_SET_SIZE = 1 << 31


@dataclass(frozen=True, kw_only=True)
class SpotSignatures(JaccardSimilarityJoin):
    """Computes and compares text fingerprints, and finds all near duplicates with :meth:`link`.

    Each word in ``anchors`` starts a chain of ``chain_length`` content words, taken with a stride of
    ``spot_distance``. Chains are truncated at the end of the text. Case and punctuation are ignored.
    A text with no chains falls back to shingles of ``chain_length + 1`` words, so that such texts do not
    all match each other. A null text, or one with no words, has an empty fingerprint.
    """

    anchors: str = COMMON_WORDS
    chain_length: int = 2
    spot_distance: int = 1

    def fingerprint(self, text: Column | str) -> Column:
        """Return the sorted, distinct 64-bit signatures of the full text."""

        def compute_fingerprints(texts):
            signatures, sizes = self.sets_of(texts)
            return arrays.to_list_array(signatures.view(np.int64), sizes)

        return make_text_udf(compute_fingerprints, "array<long>")(text)

    def partition(self, size: Column) -> Column:
        """Return the length partition for a fingerprint with ``size`` signatures."""
        bounds = [0]
        while bounds[-1] < _MAX_SET_SIZE:
            bounds.append(bounds[-1] * 100 // min(self.percent, 99) + 1)
        return range_bucket_index(size - 1, bounds)

    def matches(self, left: Column, right: Column) -> Column:
        """Check whether two fingerprints meet the ``percent`` similarity threshold. A length filter prunes most pairs."""
        sizes = F.size(left).cast("long"), F.size(right).cast("long")
        within_one_partition = (
            F.abs(self.partition(sizes[0]) - self.partition(sizes[1])) <= 1
        )
        is_candidate = within_one_partition & (
            100 * least(*sizes) >= self.percent * greatest(*sizes)
        )
        overlap = F.size(array_intersect(left, right)).cast("long")
        return when(
            is_candidate,
            (100 + self.percent) * overlap >= self.percent * (sizes[0] + sizes[1]),
        ).otherwise(False)

    def sets_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = tokenize_alphanumeric(texts)
        is_anchor = (
            arrays.find_sorted(
                np.sort(tokenize_alphanumeric(pa.array([self.anchors])).hashes),
                words.hashes,
            )
            >= 0
        )
        content_hashes = np.append(words.hashes[~is_anchor], np.uint64(0))
        anchor_indices = np.flatnonzero(is_anchor)
        doc_indices = arrays.parent_indices(words.counts)[anchor_indices]
        content_ends = np.cumsum(arrays.list_sums(~is_anchor, words.counts))[
            doc_indices
        ]
        content_starts = anchor_indices - np.arange(len(anchor_indices))
        chain_indices = [
            content_starts + step * self.spot_distance - 1
            for step in range(1, self.chain_length + 1)
        ]
        chains = [
            content_hashes[np.where(indices < content_ends, indices, -1)]
            for indices in chain_indices
        ]
        has_chain = chain_indices[0] < content_ends
        n_chains = np.bincount(doc_indices[has_chain], minlength=len(texts))

        use_shingles = n_chains == 0
        shingles, n_shingles = hash_shingles(
            words.hashes[np.repeat(use_shingles, words.counts)],
            words.counts * use_shingles,
            self.chain_length + 1,
        )
        is_shingle = np.repeat(use_shingles, n_chains + n_shingles)
        signatures = np.empty(len(is_shingle), np.uint64)
        signatures[is_shingle] = shingles
        signatures[~is_shingle] = arrays.row_hashes(
            [words.hashes[anchor_indices], *chains]
        )[has_chain]
        return arrays.sort_and_deduplicate_lists(signatures, n_chains + n_shingles)

    def divide(
        self, assignments: DataFrame, sets: DataFrame, folder: ManagedFolder
    ) -> DataFrame:
        """Assign each fingerprint to its own length partition and replicate it to the next one."""
        region = concat_ws("/", "region", self.partition(col("size")) + col("step"))
        return assignments.withColumn("step", explode(lit([0, 1]))).select(
            region.alias("region"),
            "doc_id",
            "size",
            append_mark_if(col("step") == 1, xxhash64(region)),
            "certain",
        )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints, from 0 to 1. Two empty fingerprints have similarity 1."""
    union_size = F.size(array_union(left, right))
    return when(left == right, 1.0).otherwise(
        (F.size(left) + F.size(right)) / union_size - 1
    )
