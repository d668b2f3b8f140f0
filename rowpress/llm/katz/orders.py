"""Counts, backoff weights and lookups for a single n-gram order.

N-grams are stored as arrays with one row per word position and are sharded by context. To avoid skew,
a *hot* (high-frequency) context is distributed across all shards by also hashing the next word.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rowpress.llm.common import arrays, exchange
from rowpress.llm.common.frames import task_count
from rowpress.llm.katz.discounts import (
    MAX_DISCOUNTED_COUNT,
    apply_discounts,
    good_turing_discounts,
    normalise,
)
from rowpress.llm.katz.tables import ShardedTable
from rowpress.llm.katz.vocabulary import Vocabulary
from rowpress.storage import Location

_STATISTIC_STRUCT = pa.struct(
    {"kind": pa.string(), "key": pa.list_(pa.int64()), "value": pa.float64()}
)


class _ShardCounts(NamedTuple):
    """The n-gram counts of one shard, grouped by context with hot contexts first.

    Each context has ``n_followers`` entries in ``words`` and ``counts``. ``log_unseen`` is the log of the
    lower-order probability mass of the words that never follow the context.
    """

    n_followers: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    log_unseen: np.ndarray
    contexts: list[np.ndarray]


@dataclass(frozen=True)
class NgramOrder:
    """The n-grams of order ``width`` (at least 2) stored in a model's folder."""

    location: Location
    n_shards: int
    width: int
    end_id: int
    hot_contexts: list[list[int]]
    discounts: list[float] | None = None

    def grams(self, token_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Build the n-gram ending at each token, left-padding each text with end tokens."""
        ngrams = np.empty((self.width, len(token_ids)), np.int64)
        ngrams[-1] = token_ids
        for row in range(self.width - 2, -1, -1):
            ngrams[row, 1:] = ngrams[row + 1, :-1]
            ngrams[row, arrays.offsets(lengths)[:-1]] = self.end_id
        return ngrams

    def send_to_look_up(
        self, records: exchange.Fields, ngrams: np.ndarray, sender_id: int
    ) -> pa.Table:
        """Build the messages that route each record to its n-gram's shard."""
        return exchange.route_with_salting(
            records, self._shards_of(ngrams), self.n_shards, sender_id
        )

    def look_up(self, shard: int, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's probability (its context's backoff weight if unseen) and a mask of unseen n-grams."""
        (counts, context_idx), (totals, log_weights) = self._find(
            shard, ngrams
        ), self._table("weights").read(shard, 2)
        is_seen = counts > 0
        factors = np.ones(len(counts))
        use_backoff_weight = (context_idx >= 0) & ~is_seen
        factors[use_backoff_weight] = np.exp(
            _decode_float32_bits(log_weights[context_idx[use_backoff_weight]])
        )
        factors[is_seen] = (
            apply_discounts(counts[is_seen], self.discounts)
            / totals[context_idx[is_seen]]
        )
        return factors, ~is_seen

    def counts_and_totals(
        self, shard: int, ngrams: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's count and its context's normalizing total. The n-grams must occur in the corpus."""
        (counts, context_idx), (totals,) = self._find(shard, ngrams), self._table(
            "weights"
        ).read(shard, 1)
        return counts, totals[context_idx]

    def count(
        self,
        tokens: DataFrame,
        vocab: Vocabulary,
        lower_order: NgramOrder | Vocabulary,
        passes: int,
    ) -> None:
        """Count and store the n-grams in ``tokens``, processing a subset of the shards in each pass.

        ``tokens`` has one message per block, containing each token's id and document id.

        Backoff weights need each n-gram's lower-order probability. Orders 3 and above fetch it during the
        shuffle. Floats compress poorly, so it is encoded as two small integers: the lower-order count, and the
        delta between that context's total and its upper bound. For a lower-order bigram the delta is 0 or 1.
        """
        width, is_bigram = self.width, self.width == 2

        def get_max_totals(last_word_ids):
            return vocab.counts_of(last_word_ids) + 1

        def emit_partial_counts(pass_idx, block_id, messages):
            token_ids = exchange.decode_messages(messages, 2)[0]
            ngrams = self.grams(
                token_ids, np.diff(np.flatnonzero(token_ids == self.end_id), prepend=-1)
            )
            ngrams = ngrams.compress(
                self._shards_of(ngrams) % passes == pass_idx, axis=1
            )
            first_idx, group_ids = arrays.distinct(ngrams)
            ngrams = ngrams.take(first_idx, axis=1)
            counts = np.bincount(group_ids)
            if is_bigram:
                return exchange.route_to_shards(
                    [*ngrams, counts], self._shards_of(ngrams)
                )
            return lower_order.send_to_look_up([*ngrams, counts], ngrams[1:], block_id)

        def add_lower_order_stats(shard, _, messages):
            ngrams, counts = _merged(exchange.decode_messages(messages, width + 1))
            lower_counts, lower_totals = lower_order.counts_and_totals(
                shard, ngrams[1:]
            )
            total_deltas = get_max_totals(ngrams[-2]) - lower_totals
            return exchange.route_to_shards(
                [*ngrams, counts, lower_counts, total_deltas], self._shards_of(ngrams)
            )

        def get_lower_order_probs(records, indices):
            if is_bigram:
                return lower_order.probabilities(records[1][indices])
            totals = get_max_totals(records[width - 2][indices]) - records[-1][indices]
            return apply_discounts(records[-2][indices], lower_order.discounts) / totals

        def aggregate_counts(shard, messages):
            records = exchange.decode_messages(
                messages, width + 1 if is_bigram else width + 3
            )
            records = records.take(arrays.stable_argsort(records[0]), axis=1)
            contexts = np.append(self._hot(), records[: width - 1], axis=1)
            words = records[width - 1]
            first_context_idx, context_idx = arrays.distinct(contexts)
            context_idx = context_idx[len(self.hot_contexts) :]
            first_idx, group_ids = arrays.distinct([context_idx, words])
            sort_idx = arrays.stable_argsort(context_idx[first_idx])
            counts = arrays.group_sums(group_ids, records[width], len(first_idx))[
                sort_idx
            ]
            first_idx = first_idx[sort_idx]
            n_followers = np.bincount(
                context_idx[first_idx], minlength=len(first_context_idx)
            )
            log_unseen = np.log1p(
                -arrays.list_sums(
                    get_lower_order_probs(records, first_idx), n_followers
                )
            )
            return exchange.pack_arrays(
                [
                    n_followers,
                    words[first_idx],
                    counts,
                    _encode_float32_bits(log_unseen),
                    *contexts[:, first_context_idx],
                ],
                shard,
            )

        n_tasks = task_count(tokens.sparkSession, self.n_shards, passes)
        for pass_idx in range(passes):
            partials_df = exchange.map_stored_blocks(
                tokens, partial(emit_partial_counts, pass_idx)
            )
            routed_df = (
                partials_df
                if is_bigram
                else exchange.map_salted_shards(
                    partials_df, add_lower_order_stats, n_tasks
                )
            )
            self._table("counts").add(
                exchange.for_each(
                    routed_df,
                    "shard",
                    aggregate_counts,
                    exchange.MESSAGE_SCHEMA,
                    n_tasks,
                )
            )

    def weigh(
        self, spark: SparkSession, hot_threshold: int
    ) -> tuple[NgramOrder, list[list[int]]]:
        """Compute and store each context's total and backoff weight.

        Returns a copy of this order with its discounts set, and the next order's hot contexts: the n-grams
        seen at least ``hot_threshold`` times, plus the n-gram made up of end tokens.
        """
        counts_of_counts, hot_sums, frequent_ngrams = self._tally(spark, hot_threshold)
        discounts = good_turing_discounts(counts_of_counts)
        n_hot = len(self.hot_contexts)

        def compute_weights(shard):
            n_followers, _, counts, log_unseen = self._table("counts").read(shard, 4)
            totals = arrays.list_sums(counts, n_followers)[n_hot:]
            discount_sums = arrays.list_sums(
                counts - apply_discounts(counts, discounts), n_followers
            )[n_hot:]
            totals, backoff_mass = normalise(
                np.append(hot_sums[:, 1:].sum(axis=1).astype(np.int64), totals),
                np.append(hot_sums @ (1 - np.array(discounts)), discount_sums),
            )
            log_unseen = np.append(
                np.log1p(-hot_sums[:, 0]), _decode_float32_bits(log_unseen[n_hot:])
            )
            return exchange.pack_arrays(
                [totals, _encode_float32_bits(np.log(backoff_mass) - log_unseen)], shard
            )

        self._table("weights").add(
            self._table("counts").for_each_shard(
                spark, compute_weights, exchange.MESSAGE_SCHEMA
            )
        )
        return replace(self, discounts=discounts), sorted(
            map(list, frequent_ngrams | {(self.end_id,) * self.width})
        )

    def _tally(
        self, spark: SparkSession, hot_threshold: int
    ) -> tuple[Counter[int], np.ndarray, set[tuple]]:
        """Aggregate statistics across shards: frequencies of low counts, hot context sums and frequent n-grams.

        For each hot context, column 0 of the sums is the lower-order probability mass of its next words.
        The remaining columns hold its token counts, bucketed by n-gram count.
        """
        n_hot = len(self.hot_contexts)

        def compute_stats(shard):
            n_followers, words, counts, log_unseen, contexts = self._read(shard)
            context_idx = arrays.parent_indices(n_followers)
            frequent_idx = np.flatnonzero(counts >= hot_threshold)
            ngrams = np.stack(
                [
                    *(ids[context_idx[frequent_idx]] for ids in contexts),
                    words[frequent_idx],
                ],
                axis=1,
            )
            sums = np.zeros((n_hot, MAX_DISCOUNTED_COUNT + 1))
            is_hot = context_idx < n_hot
            np.add.at(
                sums,
                (context_idx[is_hot], np.minimum(counts[is_hot], MAX_DISCOUNTED_COUNT)),
                counts[is_hot],
            )
            sums[: len(log_unseen), 0] = -np.expm1(
                _decode_float32_bits(log_unseen[:n_hot])
            )
            rows = [
                ("frequency", [count], n)
                for count, n in enumerate(
                    np.bincount(counts[counts <= MAX_DISCOUNTED_COUNT])
                )
            ]
            rows += [("frequent", ngram, 0) for ngram in ngrams.tolist()]
            rows += [
                ("hot", index, sums[*index]) for index in np.argwhere(sums).tolist()
            ]
            return pa.Table.from_struct_array(pa.array(rows, _STATISTIC_STRUCT))

        stats_df = self._table("counts").for_each_shard(
            spark, compute_stats, "kind string, key array<long>, value double"
        )
        counts_of_counts = Counter()
        hot_sums = np.zeros((n_hot, MAX_DISCOUNTED_COUNT + 1))
        frequent_ngrams = set()
        for kind, key, value in stats_df.groupBy("kind", "key").sum("value").collect():
            if kind == "frequency":
                counts_of_counts[key[0]] = int(value)
            elif kind == "frequent":
                frequent_ngrams.add(tuple(key))
            else:
                hot_sums[*key] = value
        return counts_of_counts, hot_sums, frequent_ngrams

    def _find(self, shard: int, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's count (0 if unseen) and its context's index in the shard (-1 if unseen)."""
        stored = self._read(shard)
        n_followers = stored.n_followers
        context_idx = arrays.find_rows(
            stored.contexts if len(n_followers) else self._hot(), ngrams[:-1]
        )
        queried_idx = np.flatnonzero(
            np.bincount(context_idx + 1)[1 : len(n_followers) + 1]
        )
        row_idx = arrays.ranges(
            arrays.offsets(n_followers)[queried_idx], n_followers[queried_idx]
        )
        match_idx = arrays.find_rows(
            [np.repeat(queried_idx, n_followers[queried_idx]), stored.words[row_idx]],
            [context_idx, ngrams[-1]],
        )
        return np.append(stored.counts[row_idx], 0)[match_idx], context_idx

    def _table(self, name: str) -> ShardedTable:
        return ShardedTable(self.location / f"{name}/order={self.width}", self.n_shards)

    def _read(self, shard: int) -> _ShardCounts:
        columns = self._table("counts").read(shard, self.width + 3)
        return _ShardCounts(*columns[:4], columns[4:])

    def _hot(self) -> np.ndarray:
        return (
            np.array(self.hot_contexts, np.int64).reshape(-1, self.width - 1).T.copy()
        )

    def _shards_of(self, ngrams: np.ndarray) -> np.ndarray:
        hashes = arrays.mix64(
            reduce(
                lambda acc, ids: acc * arrays.GOLDEN_RATIO_64 + ids,
                ngrams[:-1].view(np.uint64),
            )
        )
        hot_idx = np.flatnonzero(arrays.find_rows(self._hot(), ngrams[:-1]) >= 0)
        hashes[hot_idx] = arrays.row_hashes([hashes[hot_idx], ngrams[-1][hot_idx]])
        return arrays.hash_to_bucket(hashes, self.n_shards)


def _merged(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and their summed counts. The last field of each record is its count."""
    first_idx, group_ids = arrays.distinct(records[:-1])
    return records[:-1].take(first_idx, axis=1), arrays.group_sums(
        group_ids, records[-1], len(first_idx)
    )


def _encode_float32_bits(log_values: np.ndarray) -> np.ndarray:
    """Encode log values as float32 bit patterns. Single precision is standard for n-gram models."""
    return log_values.astype(np.float32).view(np.uint32)


def _decode_float32_bits(bits: np.ndarray) -> np.ndarray:
    return bits.astype(np.uint32).view(np.float32).astype(np.float64)
