"""Train a Katz backoff language model one n-gram order at a time, and score documents with it."""

from __future__ import annotations

from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from rowpress.llm.common import arrays, exchange
from rowpress.llm.common.frames import (
    prepare_texts,
    materialize,
    task_count,
    total_text_bytes,
)
from rowpress.llm.katz.orders import NgramOrder
from rowpress.llm.katz.tables import ShardedTable
from rowpress.llm.katz.vocabulary import TokenBlock, Vocabulary
from rowpress.storage import (
    ManagedFolder,
    PathLike,
    resolve_location,
    create_scratch_folder,
)

_MAX_HOT_CONTEXTS = 100_000
_BYTES_PER_TOKEN = 6
_TOKENS_PER_WORD_RECORD = 4
# Log probabilities are summed as integer multiples of this unit, so the result is independent of summation order.
_LOG_UNIT = 2.0**-28
_SCORE_COLUMNS = ("doc_id", "n_tokens", "n_known", "base_score", "score")


@dataclass(frozen=True)
class KatzModel:
    """A persisted Katz backoff model.

    Tokenization splits on ASCII whitespace, lowercases A-Z and appends an end token, so a null or empty
    text yields only the end token. Rows with a null id are dropped, and duplicate ids are deduplicated by
    keeping the maximum text. A model trained on an empty corpus has an empty vocabulary and scores
    every text as 0.
    """

    words: Vocabulary
    orders: list[NgramOrder]

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        path: PathLike,
        order: int = 3,
        passes: int = 4,
        shard_records: int = exchange.RECORDS_PER_SHARD,
        token_folder: ManagedFolder | None = None,
    ) -> KatzModel:
        """Count all n-grams up to ``order`` and write the model to ``path``, which must be unused.

        Orders 3 and above are shuffled in ``passes`` batches to reduce peak scratch space.
        If an empty ``token_folder`` is given, the tokenized texts are saved there for reuse by :meth:`score`.
        """
        spark = docs.sparkSession
        texts = prepare_texts(docs)
        location = resolve_location(spark, path).require_unused()
        if token_folder:
            token_folder.location.require_unused()
        n_shards = exchange.shard_count(
            total_text_bytes(texts) // _BYTES_PER_TOKEN, shard_records
        )
        n_vocab_shards = max(
            n_shards // _TOKENS_PER_WORD_RECORD, task_count(spark, n_shards, passes)
        )
        vocab = Vocabulary.count(
            texts, ShardedTable(location / "words", n_vocab_shards)
        )
        hot_threshold = max(shard_records // 8, vocab.n_tokens // _MAX_HOT_CONTEXTS) + 1
        end_id, frequent_ids = vocab.end_and_frequent(spark, hot_threshold)
        levels = [vocab]
        hot_contexts = [[word_id] for word_id in frequent_ids]
        with (
            nullcontext(token_folder)
            if token_folder
            else create_scratch_folder(spark, "tokens")
        ) as folder:
            tokens = materialize(
                vocab.tokenise(texts, _encode_token_block, task_count(spark, n_shards)),
                folder,
            )
            for width in range(2, order + 1):
                level = NgramOrder(location, n_shards, width, end_id, hot_contexts)
                level.count(
                    tokens, vocab, levels[-1], min(passes, n_shards) if width > 2 else 1
                )
                level, hot_contexts = level.weigh(spark, hot_threshold)
                levels.append(level)
        metadata = [
            vars(vocab) | {"table": n_vocab_shards},
            *(vars(level) | {"location": None} for level in levels[1:]),
        ]
        (location / "model.json").write_json(metadata)
        return cls(vocab, levels[1:])

    @classmethod
    def open(cls, spark: SparkSession, path: PathLike) -> KatzModel:
        """Load a model written by a completed :meth:`train` call."""
        location = resolve_location(spark, path)
        vocab_meta, *orders_meta = (location / "model.json").read_json()
        vocab = Vocabulary(
            **vocab_meta
            | {"table": ShardedTable(location / "words", vocab_meta["table"])}
        )
        return cls(
            vocab, [NgramOrder(**meta | {"location": location}) for meta in orders_meta]
        )

    def score(
        self,
        docs: DataFrame,
        passes: int = 4,
        token_folder: ManagedFolder | None = None,
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each document.

        ``score`` is the log10 probability of the whole text. ``base_score`` is the same quantity under a
        baseline unigram model with add-0.5 smoothing. Documents are processed in ``passes`` batches,
        capped at the model's shard count.

        If the ``token_folder`` populated by :meth:`train` is given, the training texts are also scored from
        their saved tokens. In that case, ``docs`` should exclude the training documents.
        """

        def aggregate_scores(_, messages):
            *count_columns, base_score, score = arrays.sum_by_key(
                exchange.decode_messages(messages, len(_SCORE_COLUMNS))
            )
            return pa.table(
                [*count_columns, base_score.view(np.float64), score * _LOG_UNIT],
                names=_SCORE_COLUMNS,
            )

        texts, score_dfs = prepare_texts(docs), []
        schema = (
            "doc_id long, n_tokens long, n_known long, base_score double, score double"
        )
        n_shards = [self.words.table, *self.orders][-1].n_shards
        passes, n_tasks = min(passes, n_shards), task_count(
            docs.sparkSession, n_shards, passes
        )
        for pass_idx in range(passes):
            batch_df = texts.filter(pmod(xxhash64("doc_id"), lit(passes)) == pass_idx)
            messages_df = self.words.tokenise(batch_df, self._start, n_tasks)
            if token_folder:
                blocks_df = _read_stored_blocks(docs.sparkSession, token_folder)
                blocks_df = blocks_df.filter(
                    pmod(xxhash64("block"), lit(passes)) == pass_idx
                )
                messages_df = messages_df.union(
                    exchange.map_stored_blocks(blocks_df, self._start_stored)
                )
            for order in reversed(self.orders):
                messages_df = exchange.map_salted_shards(
                    messages_df, partial(self._evaluate, order), n_tasks
                )
            score_dfs.append(
                materialize(
                    exchange.for_each(
                        messages_df, "shard", aggregate_scores, schema, n_tasks
                    )
                )
            )
        return reduce(DataFrame.union, score_dfs)

    def _start(self, block: int, tokens: TokenBlock) -> pa.Table:
        """Route a block's tokens to the highest order. Per-document partial sums use negative shard ids."""
        (doc_ids, lengths, inverse, word_ids), vocab = tokens, self.words
        counts = vocab.counts_of(word_ids)
        base_log_probs = np.log10(
            (counts + 0.5) / (vocab.n_tokens + 0.5 * (vocab.n_words + 1))
        )
        n_known, base_scores = (
            arrays.list_sums(values[inverse], lengths)
            for values in (counts > 0, base_log_probs)
        )
        ngrams = (
            self.orders[-1].grams(word_ids[inverse], lengths)
            if self.orders
            else word_ids[None, inverse]
        )
        messages = self._descend(ngrams, np.repeat(doc_ids, lengths), block)
        return pa.concat_tables(
            [
                self._to_sums([doc_ids, lengths, n_known, base_scores, 0 * lengths]),
                messages,
            ]
        )

    def _start_stored(self, block: int, messages: pa.Table) -> pa.Table:
        token_ids, doc_ids = exchange.decode_messages(messages, 2)
        (starts, lengths), (first_idx, inverse) = arrays.find_runs(
            arrays.changes(doc_ids)
        ), arrays.distinct([token_ids])
        return self._start(
            block, TokenBlock(doc_ids[starts], lengths, inverse, token_ids[first_idx])
        )

    def _evaluate(
        self, order: NgramOrder, shard: int, sender_id: int, messages: pa.Table
    ) -> pa.Table:
        """Run one backoff step: score the seen n-grams and route the unseen ones to the next lower order."""
        if shard < 0:
            return self._to_sums(
                arrays.sum_by_key(
                    exchange.decode_messages(messages, len(_SCORE_COLUMNS))
                )
            )
        records = exchange.decode_messages(messages, order.width + 1)
        factors, is_unseen = order.look_up(shard, records[:-1])
        unseen = records[1:].compress(is_unseen, axis=1)
        return pa.concat_tables(
            [
                self._multiply(records[-1], factors),
                self._descend(unseen[:-1], unseen[-1], sender_id),
            ]
        )

    def _descend(
        self, ngrams: np.ndarray, doc_ids: np.ndarray, sender_id: int
    ) -> pa.Table:
        if len(ngrams) == 1:
            return self._multiply(doc_ids, self.words.probabilities(ngrams[0]))
        return self.orders[len(ngrams) - 2].send_to_look_up(
            [*ngrams, doc_ids], ngrams, sender_id
        )

    def _multiply(self, doc_ids: np.ndarray, factors: np.ndarray) -> pa.Table:
        doc_ids, log_sums = arrays.sum_by_key(
            [doc_ids, np.rint(np.log10(factors) / _LOG_UNIT).astype(np.int64)]
        )
        return self._to_sums(
            [doc_ids, *np.zeros((3, len(log_sums)), np.int64), log_sums]
        )

    def _to_sums(self, sums: exchange.Fields) -> pa.Table:
        return exchange.route_to_shards(
            sums,
            -1
            - arrays.hash_to_bucket(arrays.mix64(sums[0]), self.words.table.n_shards),
        )


def _encode_token_block(block: int, tokens: TokenBlock) -> pa.Table:
    """Encode a block as a single message containing each token's id and document id."""
    records = [tokens.ids[tokens.places], np.repeat(tokens.doc_ids, tokens.lengths)]
    return exchange.encode_messages(records, [len(tokens.places)], -1, block)


def _read_stored_blocks(spark: SparkSession, folder: ManagedFolder) -> DataFrame:
    return spark.read.schema(exchange.MESSAGE_SCHEMA).parquet(
        folder.location.uri, recursiveFileLookup=True
    )
