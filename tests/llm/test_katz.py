"""Test the persisted Katz model against a dictionary-based reference implementation."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from rowpress.llm.common import exchange
from rowpress.llm.common.frames import prepare_texts
from rowpress.llm.katz import KatzModel
from rowpress.llm.katz.discounts import good_turing_discounts
from rowpress.storage import create_scratch_folder
from tests.llm import corpus

END_TOKEN = " "


class ReferenceKatz:
    def __init__(self, texts: list[str], order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for ngram in self.grams(text):
                for start in range(order):
                    self.followers[ngram[start:-1]][ngram[-1]] += 1
        frequencies = [Counter() for _ in range(order)]
        for context, counts in self.followers.items():
            frequencies[len(context)].update(counts.values())
        self.discounts = list(map(good_turing_discounts, frequencies))
        self.distribution = cache(self.distribution)

    def grams(self, text: str) -> list[tuple]:
        tokens = [END_TOKEN] * (self.order - 1) + corpus.spaced(text) + [END_TOKEN]
        return list(zip(*(tokens[start:] for start in range(self.order))))

    def distribution(self, context: tuple) -> tuple[dict, float]:
        counts = self.followers.get(context, Counter())
        discounted = {
            word: n * self.discounts[len(context)][min(n, 6)]
            for word, n in counts.items()
        }
        total = counts.total() + (discounted == counts)
        lower_mass = (
            sum(self.probability(context[1:], word) for word in counts)
            if context
            else 0
        )
        return {word: n / total for word, n in discounted.items()}, (
            1 - sum(discounted.values()) / total
        ) / (1 - lower_mass)

    def probability(self, context: tuple, word: str) -> float:
        seen_probs, backoff_weight = self.distribution(context)
        return seen_probs.get(word) or backoff_weight * (
            self.probability(context[1:], word) if context else 1
        )

    def row(self, doc_id: int, text: str) -> tuple:
        unigrams = self.followers[()]
        ngrams = self.grams(text)
        denominator = unigrams.total() + 0.5 * (len(unigrams) + 1)
        baseline = math.fsum(
            math.log10((unigrams[ngram[-1]] + 0.5) / denominator) for ngram in ngrams
        )
        score = math.fsum(
            math.log10(self.probability(ngram[:-1], ngram[-1])) for ngram in ngrams
        )
        n_known = sum(ngram[-1] in unigrams for ngram in ngrams)
        return (
            doc_id,
            len(ngrams),
            n_known,
            pytest.approx(baseline),
            pytest.approx(score, rel=1e-6, abs=1e-8 * len(ngrams)),
        )


def generate_texts(seed: int, n_texts: int) -> list[tuple[int, str]]:
    rng = random.Random(seed)
    return [
        (1000 * seed + i, corpus.generate_text(rng, rng.randrange(150)))
        for i in range(n_texts)
    ]


def test_discounts_match_good_turing_formula_where_valid():
    frequencies = Counter({1: 1000, 2: 300, 3: 150, 4: 130, 5: 60, 6: 40})
    correction = 6 * 40 / 1000
    expected = [
        1,
        (0.6 - correction) / (1 - correction),
        (0.75 - correction) / (1 - correction),
        1,
    ]
    assert good_turing_discounts(frequencies)[:4] == pytest.approx(expected)
    assert set(good_turing_discounts(Counter())) == {1}


def test_reference_model_is_normalised():
    model = ReferenceKatz([text for _, text in generate_texts(1, 100)], 3)
    for context in [
        (END_TOKEN, END_TOKEN),
        ("the", "the"),
        ("of", "word7"),
        ("never", "seen"),
    ]:
        assert math.fsum(
            model.probability(context, word) for word in [*model.followers[()], "?"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("order, shard_records", [(1, 10**6), (3, 2500), (4, 10**6)])
def test_scores_match_reference_for_seen_unseen_and_edge_case_texts(
    spark, tmp_path, order, shard_records
):
    training = generate_texts(1, 150) + corpus.EDGE_CASE_ROWS
    eval_rows = training[100:] + generate_texts(2, 30)
    KatzModel.train(
        corpus.frame(spark, training),
        tmp_path,
        order,
        passes=2,
        shard_records=shard_records,
    )
    scores_df = KatzModel.open(spark, tmp_path).score(
        corpus.frame(spark, eval_rows), passes=2
    )
    reference = ReferenceKatz(list(corpus.deduplicate_by_id(training).values()), order)
    assert corpus.sorted_rows(scores_df) == [
        reference.row(*row) for row in corpus.deduplicate_by_id(eval_rows).items()
    ]


@pytest.mark.parametrize("training", [[], [(1, None)]], ids=["no rows", "no words"])
def test_trains_on_empty_corpus_and_refuses_to_overwrite(spark, tmp_path, training):
    model = KatzModel.train(corpus.frame(spark, training), tmp_path)
    expected = ReferenceKatz([""] * len(training), 3).row(1, "some words")
    assert corpus.sorted_rows(
        model.score(corpus.frame(spark, [(1, "some words")]))
    ) == [expected]
    assert model.score(corpus.frame(spark, [])).isEmpty()
    with pytest.raises(FileExistsError):
        KatzModel.train(corpus.frame(spark, training), tmp_path)


def test_word_ids_are_contiguous_and_ordered_by_frequency(spark, tmp_path):
    training = generate_texts(1, 150) + corpus.EDGE_CASE_ROWS
    docs_df = corpus.frame(spark, training)
    vocab = KatzModel.train(docs_df, tmp_path, order=1, shard_records=1000).words
    assert vocab.table.n_shards > 1
    blocks = vocab.tokenise(
        prepare_texts(docs_df),
        lambda block, tokens: exchange.pack_arrays([tokens.ids], block),
        2,
    )
    ids = sorted(set(exchange.decode_messages(blocks.toArrow(), 1)[0].tolist()))
    counts = (
        ReferenceKatz(list(corpus.deduplicate_by_id(training).values()), 1)
        .followers[()]
        .values()
    )
    assert ids == list(range(1, len(counts) + 1))
    assert vocab.counts_of(ids).tolist() == sorted(counts, reverse=True)


def test_context_shuffle_sends_each_trigram_once_as_small_integers(
    spark, tmp_path, monkeypatch
):
    shuffles = []
    original_for_each = exchange.for_each

    def for_each_spy(messages_df, *args):
        shuffles.append(messages_df.toArrow())
        return original_for_each(messages_df, *args)

    monkeypatch.setattr(exchange, "for_each", for_each_spy)
    training = generate_texts(1, 60) + corpus.EDGE_CASE_ROWS
    model = KatzModel.train(corpus.frame(spark, training), tmp_path, passes=1)
    assert (
        exchange.decode_messages(shuffles[-1], 6).view("uint64").max()
        <= model.words.n_tokens
    )
    successors = ReferenceKatz(
        list(corpus.deduplicate_by_id(training).values()), 3
    ).followers
    assert sum(shuffles[-1]["size"].to_pylist()) == sum(
        len(successors[ctx]) for ctx in successors if len(ctx) == 2
    )


@pytest.mark.parametrize(
    "training",
    [generate_texts(1, 60) + corpus.EDGE_CASE_ROWS, []],
    ids=["odd rows", "no rows"],
)
def test_training_texts_are_scored_from_cached_tokens(spark, tmp_path, training):
    held_out = generate_texts(2, 10)
    with create_scratch_folder(spark) as folder:
        model = KatzModel.train(
            corpus.frame(spark, training),
            tmp_path,
            3,
            1,
            shard_records=2500,
            token_folder=folder,
        )
        actual_df = model.score(
            corpus.frame(spark, held_out), passes=2, token_folder=folder
        )
    expected_df = model.score(corpus.frame(spark, training + held_out), passes=1)
    assert corpus.sorted_rows(actual_df) == corpus.sorted_rows(expected_df)
