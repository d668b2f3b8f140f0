"""A bag-of-subwords toxicity classifier (Joulin et al., 2016; Bojanowski et al., 2017).

A word's vector is the mean of the embeddings of its character n-grams and of the word itself, so an
unseen misspelling shares most of its vector with the original word. A text's vector is the mean over
its words, and a linear softmax layer turns that into probabilities. The embeddings and softmax layer
are trained jointly on a bounded sample; texts are scored on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from rowpress.functions.literals import create_small_dataframe
from rowpress.llm.common import arrays
from rowpress.llm.common.frames import make_text_udf
from rowpress.llm.common.words import tokenize_alphanumeric, slices

_N_BUCKETS = 1 << 21
_NGRAM_LENGTHS = (3, 4, 5, 6)
_CONTRAST = np.array([-1.0, 1.0])
# A subword contributes about 1/1000 of its text's mean, so embeddings need a much higher learning rate than the softmax.
_EMBEDDING_RATE = 150.0
_OUTPUT_RATE = 0.01
_BIAS_RATE = 0.15


class _SubwordBags(NamedTuple):
    """A sparse batch of texts: each has ``n_words`` distinct ``words``, and each word has ``n_subwords`` hash buckets.

    ``shares`` holds, for each (text, word) pair, the weight of one of the word's subwords in the text's mean.
    """

    n_words: np.ndarray
    words: np.ndarray
    shares: np.ndarray
    n_subwords: np.ndarray
    subwords: np.ndarray

    def average(self, values: np.ndarray) -> np.ndarray:
        """Average per-bucket values over each word's subwords, then over each text's words."""
        per_word = arrays.list_sums(values[self.subwords], self.n_subwords)
        return arrays.list_sums(per_word[self.words] * self.shares, self.n_words)

    def distribute(self, values: np.ndarray, n_buckets: int) -> np.ndarray:
        """Backpropagate gradients from texts to subword buckets. This is the transpose of :meth:`average`."""
        per_word = arrays.group_sums(
            self.words,
            np.repeat(values, self.n_words) * self.shares,
            len(self.n_subwords),
        )
        return arrays.group_sums(
            self.subwords, np.repeat(per_word, self.n_subwords), n_buckets
        )

    def within(self, buckets: np.ndarray) -> _SubwordBags:
        """Restrict and reindex the bags to the given sorted buckets. All others count as zero in the means."""
        kept_indices = np.flatnonzero(
            (np.bincount(buckets, minlength=_N_BUCKETS) > 0)[self.subwords]
        )
        n_subwords = np.diff(
            np.searchsorted(kept_indices, arrays.offsets(self.n_subwords))
        )
        return self._replace(
            n_subwords=n_subwords,
            subwords=np.searchsorted(buckets, self.subwords[kept_indices]),
        )


class _AdamOptimizer:
    """An Adam optimizer that updates a parameter array in place (Kingma and Ba, 2015)."""

    def __init__(self, values: np.ndarray, learning_rate: np.ndarray | float):
        self.values, self._rate = values, learning_rate
        self._mean = self._square = self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean = 0.8 * self._mean + 0.2 * gradient
        self._square = 0.95 * self._square + 0.05 * gradient**2
        rms = np.sqrt(self._square / (1 - 0.95**self._steps)) + 1e-12
        self.values -= self._rate * self._mean / (1 - 0.8**self._steps) / rms


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier: non-zero ``embeddings``, their subword ``buckets``, and the softmax ``output`` and ``bias``."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 8000,
        max_bytes: int = 16 << 20,
        **fit_kwargs: float,
    ) -> ToxicityModel:
        """Train on a sample of the documents that have a ``label`` in ``labels`` (1 for toxic, 0 for clean).

        The sample is capped at ``max_rows`` untruncated texts and ``max_bytes``, with half of each limit per
        class. Sampling is done on IDs to avoid shuffling text. Duplicate rows are used once, and rows with
        nulls are skipped. ``fit_kwargs`` are passed to :meth:`fit`.
        """
        spark = docs.sparkSession
        texts = docs.select(col("doc_id").cast("long"), "text").dropna()
        labels = labels.select(col("doc_id").cast("long"), col("label").cast("int"))
        matched_labels = labels.join(docs.select("doc_id"), "doc_id", "semi")
        class_dfs = (
            matched_labels.filter(col("label") == label).orderBy(xxhash64("doc_id"))
            for label in (0, 1)
        )
        candidates = [
            row for class_df in class_dfs for row in class_df.take(max_rows // 2)
        ]

        def fetch_texts(rows: Sequence[Row], key_schema: str) -> DataFrame:
            keys_df = broadcast(
                create_small_dataframe(
                    spark, [row.asDict() for row in rows], f"{key_schema}, label int"
                )
            )
            return texts.withColumn("digest", xxhash64("text")).join(
                keys_df, keys_df.columns[:-1]
            )

        sizes = fetch_texts(candidates, "doc_id long").groupBy(
            "digest", "label", octet_length("text").alias("size")
        )
        selected = []
        remaining_bytes = [max_bytes // 2] * 2
        for row in sorted(sizes.agg(F.min("doc_id").alias("doc_id")).take(max_rows)):
            if row.size <= remaining_bytes[row.label]:
                selected.append(row)
                remaining_bytes[row.label] -= row.size
        sample = fetch_texts(selected, "doc_id long, digest long").distinct().toArrow()
        sample = sample.sort_by([("digest", "ascending"), ("label", "ascending")])
        return cls.fit(
            sample["text"].combine_chunks(), sample["label"].to_numpy(), **fit_kwargs
        )

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        dimensions: int = 16,
        steps: int = 60,
        min_evidence: float = 6.0,
    ) -> ToxicityModel:
        """Minimise the class-balanced cross-entropy with full-batch updates.

        Only a few percent of the words make a text toxic, and unconstrained embeddings would overfit to the
        rest. Each subword's learning rate therefore scales with its association with toxic texts, and is zero
        below a log-likelihood ratio of ``min_evidence``. If either class is missing, all scores are 0.5.
        """
        if len(np.unique(labels)) < 2:
            return cls(
                np.zeros(0, np.int64),
                np.zeros((0, dimensions)),
                np.zeros((dimensions, 2)),
                np.zeros(2),
            )
        buckets, lr_scales = _select_toxic_subwords(texts, labels, min_evidence)
        batches = [
            (rows, _build_subword_bags(texts[rows]).within(buckets))
            for rows in slices(texts)
        ]
        sample_weights = 1 / np.bincount(labels)[labels]
        embeddings = _AdamOptimizer(
            np.zeros((len(buckets), dimensions)), _EMBEDDING_RATE * lr_scales[:, None]
        )
        output = _AdamOptimizer(
            np.random.default_rng(0).normal(size=(dimensions, 2)) / dimensions,
            _OUTPUT_RATE / dimensions,
        )
        bias = _AdamOptimizer(np.zeros(2), _BIAS_RATE)
        for _ in range(steps):
            projection = output.values @ _CONTRAST
            subword_logits = embeddings.values @ projection
            logits = (
                np.concatenate([bags.average(subword_logits) for _, bags in batches])
                + bias.values @ _CONTRAST
            )
            errors = (_positive_class_probability(logits) - labels) * sample_weights
            subword_grads = sum(
                bags.distribute(errors[rows], len(buckets)) for rows, bags in batches
            )
            output.step(np.outer(subword_grads @ embeddings.values, _CONTRAST))
            embeddings.step(np.outer(subword_grads, projection))
            bias.step(errors.sum() * _CONTRAST)
        return cls(buckets, embeddings.values, output.values, bias.values)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        bags = _build_subword_bags(texts)
        subword_logits = np.zeros(_N_BUCKETS)
        subword_logits[self.buckets] = self.embeddings @ self.output @ _CONTRAST
        return _positive_class_probability(
            bags.average(subword_logits) + self.bias @ _CONTRAST
        )

    def score(self, text: Column | str) -> Column:
        """Return the toxicity probability of the full text. Null texts and texts without words use only the bias."""
        return make_text_udf(
            lambda texts: pa.array(self.probabilities(texts)), "double"
        )(text)


def _positive_class_probability(logit_diff: np.ndarray) -> np.ndarray:
    """Apply the sigmoid. Two classes need only the logit difference, so embeddings are projected before averaging."""
    return 0.5 + 0.5 * np.tanh(logit_diff / 2)


def _select_toxic_subwords(
    texts: pa.Array, labels: np.ndarray, min_evidence: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets significantly overrepresented in toxic texts, and their association strengths from 0 to 1."""
    clean, toxic = np.zeros((2, _N_BUCKETS), np.float32)
    for rows in slices(texts):
        unweighted_bags = _build_subword_bags(texts[rows])._replace(
            shares=np.float32(1)
        )
        for label, counts in enumerate((clean, toxic)):
            counts += unweighted_bags.distribute(
                (labels[rows] == label).astype(np.float32), _N_BUCKETS
            )
    base_rate = (toxic.sum() + 1) / (toxic.sum() + clean.sum() + 2)
    buckets = np.flatnonzero(toxic > base_rate * (toxic + clean))
    clean, toxic, counts = (
        clean[buckets],
        toxic[buckets],
        clean[buckets] + toxic[buckets],
    )
    llr = toxic * np.log(toxic / counts / base_rate) + clean * np.log(
        np.maximum(clean, 1) / counts / (1 - base_rate)
    )
    strengths = (llr - min_evidence) / (min_evidence - counts * np.log(base_rate))
    return buckets[strengths > 0], strengths[strengths > 0]


def _build_subword_bags(texts: pa.Array) -> _SubwordBags:
    words = tokenize_alphanumeric(texts)
    first_indices, vocab_ids = arrays.distinct([words.hashes])
    vocab_bytes = words.data[
        arrays.ranges(words.starts[first_indices], words.lengths[first_indices] + 1)
    ]
    n_subwords, subwords = _hash_subwords(vocab_bytes, words.hashes[first_indices])
    pairs = np.sort(arrays.parent_indices(words.counts) << 32 | vocab_ids)
    starts, term_counts = arrays.find_runs(arrays.changes(pairs))
    text_ids = pairs[starts] >> 32
    word_ids = pairs[starts] & 0xFFFFFFFF
    weights = term_counts / words.counts[text_ids] / n_subwords[word_ids]
    return _SubwordBags(
        np.bincount(text_ids, minlength=len(texts)),
        word_ids,
        weights,
        n_subwords,
        subwords,
    )


def _hash_subwords(
    vocab_bytes: np.ndarray, word_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's subword count and hash buckets. Each word must be followed by a space, the boundary marker."""
    code_points = np.frombuffer(
        (" " + vocab_bytes.tobytes().decode()).encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    spaces = np.flatnonzero(code_points == ord(" "))
    ngram_counts = [
        np.maximum(np.diff(spaces) + 2 - length, 0) for length in _NGRAM_LENGTHS
    ]
    n_subwords = 1 + sum(ngram_counts)
    subwords = np.empty(n_subwords.sum(), np.int32)
    offsets = arrays.offsets(n_subwords)[:-1]
    subwords[offsets] = arrays.hash_to_bucket(word_hashes, _N_BUCKETS)
    offsets = offsets + 1
    ngram_hashes = code_points * arrays.GOLDEN_RATIO_64
    for (prev_length, length), n in zip(pairwise((1, *_NGRAM_LENGTHS)), ngram_counts):
        for shift in range(prev_length, length):
            ngram_hashes = arrays.mix64(ngram_hashes[:-1] + code_points[shift:])
        subwords[arrays.ranges(offsets, n)] = arrays.hash_to_bucket(
            ngram_hashes[arrays.ranges(spaces[:-1], n)], _N_BUCKETS
        )
        offsets += n
    return n_subwords, subwords
