"""Corpus vocabulary: word counts, unigram probabilities, and compact ids that make n-grams cheap to shuffle."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rowpress.llm.common import arrays, exchange
from rowpress.llm.common.words import tokenize_whitespace
from rowpress.llm.katz.discounts import (
    apply_discounts,
    good_turing_discounts,
    normalise,
)
from rowpress.llm.katz.tables import ShardedTable

_END_TOKEN_HASH = arrays.GOLDEN_RATIO_64
_UNKNOWN_TOKEN_ID = 0


class TokenBlock(NamedTuple):
    """A tokenized block of texts. ``ids`` has one id per distinct word; ``places`` is each token's index into it."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    places: np.ndarray
    ids: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """A table of word hashes and counts, with each shard sorted by count.

    Ids are grouped by count: words in the id range starting at ``first_ids[i]`` occur ``counts[i]`` times.
    A task can therefore derive a word's count from its id, and N tokens have fewer than sqrt(2N) distinct
    counts. Ids are contiguous, so frequent words keep small ids regardless of the number of shards.
    """

    table: ShardedTable
    first_ids: list[int]
    counts: list[int]
    discounts: list[float]
    n_tokens: int
    n_words: int
    total: int
    unknown_probability: float

    @classmethod
    def count(cls, texts: DataFrame, table: ShardedTable) -> Vocabulary:
        """Build the vocabulary of a corpus, writing its word counts to ``table``."""

        def emit_partial_counts(_, block):
            hashes = _hash_tokens(block["text"])[0]
            first_idx, group_ids = arrays.distinct([hashes])
            return exchange.route_to_shards(
                [hashes[first_idx], np.bincount(group_ids)],
                arrays.hash_to_bucket(hashes[first_idx], table.n_shards),
            )

        def aggregate_counts(shard, messages):
            hashes, counts = arrays.sum_by_key(exchange.decode_messages(messages, 2))
            sort_idx = arrays.stable_argsort(counts)
            return exchange.pack_arrays([hashes[sort_idx], counts[sort_idx]], shard)

        def build_histogram(shard):
            distinct_counts, frequencies = np.unique(
                table.read(shard, 2)[1], return_counts=True
            )
            return pa.table(
                {
                    "shard": np.full(len(distinct_counts), shard),
                    "seen": distinct_counts,
                    "words": frequencies,
                }
            )

        def pack_offsets(shard, rows):
            return exchange.pack_arrays(
                [rows.sort_by("seen")["offset"].to_numpy()], shard
            )

        table.add(
            exchange.for_each(
                exchange.map_text_blocks(texts, emit_partial_counts),
                "shard",
                aggregate_counts,
                exchange.MESSAGE_SCHEMA,
            )
        )
        histogram_df = table.for_each_shard(
            texts.sparkSession, build_histogram, "shard long, seen long, words long"
        )
        offset = F.sum("words").over(Window.partitionBy("seen").orderBy("shard")) - col(
            "words"
        )
        offsets_df = histogram_df.withColumn("offset", offset)
        _compute_id_offsets(table).add(
            exchange.for_each(
                offsets_df, "shard", pack_offsets, exchange.MESSAGE_SCHEMA
            )
        )
        counts_of_counts = sorted(
            histogram_df.groupBy("seen").sum("words").collect(), reverse=True
        )
        discounts = good_turing_discounts(Counter(dict(counts_of_counts)))
        counts, n_words = np.array(counts_of_counts, np.int64).reshape(-1, 2).T
        total, unknown_mass = normalise(
            counts @ n_words, (counts - apply_discounts(counts, discounts)) @ n_words
        )
        return cls(
            table,
            first_ids=arrays.offsets([1, *n_words])[:-1].tolist(),
            counts=[0, *counts.tolist()],
            discounts=discounts,
            n_tokens=int(counts @ n_words),
            n_words=int(n_words.sum()),
            total=int(total),
            unknown_probability=float(unknown_mass),
        )

    def end_and_frequent(
        self, spark: SparkSession, min_count: int
    ) -> tuple[int, list[int]]:
        """Return the end token's id, and the sorted ids of that token and all words seen ``min_count`` times or more."""

        def select_ids(shard):
            hashes, counts = self.table.read(shard, 2)
            is_end = hashes.view(np.uint64) == _END_TOKEN_HASH
            mask = is_end | (counts >= min_count)
            return pa.table(
                {"is_end": is_end[mask], "id": self._ids(shard, [hashes[mask]])[0]}
            )

        rows = self.table.for_each_shard(
            spark, select_ids, "is_end boolean, id long"
        ).collect()
        return next((row.id for row in rows if row.is_end), _UNKNOWN_TOKEN_ID), sorted(
            row.id for row in rows
        )

    def tokenise(
        self,
        texts: DataFrame,
        func: Callable[[int, TokenBlock], pa.Table],
        n_tasks: int,
    ) -> DataFrame:
        """Tokenize each block of texts and return the messages produced by ``func(block_id, tokens)``."""

        def request_ids(block_id, block):
            hashes, lengths = _hash_tokens(block["text"])
            first_idx, inverse = arrays.distinct([hashes])
            state = [block["doc_id"].to_numpy(), lengths, inverse]
            return exchange.build_requests(
                [hashes[first_idx]],
                arrays.hash_to_bucket(hashes[first_idx], self.table.n_shards),
                block_id,
                state,
            )

        def handle_responses(block_id, state, responses):
            return func(block_id, TokenBlock(*state, *responses))

        requests_df = exchange.map_text_blocks(texts, request_ids)
        return exchange.process_requests(
            requests_df,
            (1, 1),
            self._ids,
            handle_responses,
            exchange.MESSAGE_SCHEMA,
            n_tasks,
        )

    def counts_of(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the corpus count of each word."""
        return np.array(self.counts)[
            np.searchsorted(self.first_ids, word_ids, "right") - 1
        ]

    def probabilities(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the unigram probability of each word."""
        known_probs = (
            apply_discounts(self.counts_of(word_ids), self.discounts) / self.total
        )
        return np.where(
            word_ids == _UNKNOWN_TOKEN_ID, self.unknown_probability, known_probs
        )

    def _ids(self, shard: int, hashes: exchange.Fields) -> list[np.ndarray]:
        """Look up the ids of word hashes that belong to the given shard."""
        (stored_hashes, counts), (offsets,) = self.table.read(
            shard, 2
        ), _compute_id_offsets(self.table).read(shard, 1)
        starts, lengths = arrays.find_runs(arrays.changes(counts))
        first_id_by_count = dict(zip(self.counts, self.first_ids))
        shard_first_ids = (
            np.array(
                [first_id_by_count[count] for count in counts[starts].tolist()],
                np.int64,
            )
            + offsets
        )
        word_ids = arrays.ranges(shard_first_ids, lengths)
        return [
            np.append(word_ids, _UNKNOWN_TOKEN_ID)[
                arrays.find_rows([stored_hashes], hashes)
            ]
        ]


def _compute_id_offsets(word_table: ShardedTable) -> ShardedTable:
    """Return the id offsets table: per shard and count (ascending), how many words in earlier shards have that count."""
    return ShardedTable(
        word_table.location.parent / f"{word_table.location.name}_offsets",
        word_table.n_shards,
    )


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes, with an end token appended to each text, and the token count per text."""
    words = tokenize_whitespace(texts)
    return (
        np.insert(words.hashes, np.cumsum(words.counts), _END_TOKEN_HASH),
        words.counts + 1,
    )
