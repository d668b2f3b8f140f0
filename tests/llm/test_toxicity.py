"""Test the toxicity classifier on held-out texts. The insults are synthetic test data."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from rowpress.llm.toxicity import ToxicityModel
from tests.llm import corpus

INSULTS = ["blockheaded", "nincompoop", "dummköpfig"]
MISSPELLED = ["blockheadedd", "nincompooop", "DUMMKÖPFIK", "blokheaded"]


def generate_labelled_texts(seed: int, insults: list[str]) -> list[tuple[str, int]]:
    rng, rows = random.Random(seed), []
    for i in range(300):
        words = corpus.generate_text(rng, rng.randint(20, 200)).split()
        is_toxic = i % 5 == 0
        for _ in range(is_toxic * (2 + len(words) // 40)):
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        rows.append((" ".join(words), int(is_toxic)))
    return rows


def table(spark, rows: corpus.Rows):
    return corpus.frame(
        spark,
        [(n, *row) for n, row in enumerate(rows)],
        "doc_id int, text string, label int",
    )


@pytest.fixture(scope="module")
def model(spark):
    df = table(
        spark,
        [*generate_labelled_texts(1, INSULTS), (None, 1), ("", 0), ("text", None)],
    )
    df = df.union(df.filter("doc_id < 9")).union(
        df.filter("doc_id < 3").withColumn("doc_id", lit(None))
    )
    return ToxicityModel.train(df, df)


@pytest.mark.parametrize(
    "insults", [INSULTS, MISSPELLED], ids=["as trained", "never seen"]
)
def test_held_out_accuracy(spark, model, insults):
    predictions = (
        table(spark, generate_labelled_texts(2, insults))
        .select("label", model.score("text"))
        .collect()
    )
    assert np.mean([(score >= 0.7) == label for label, score in predictions]) > 0.98


def test_edge_case_texts_score_low_and_long_texts_are_not_truncated(spark, model):
    scores = [
        score
        for (score,) in corpus.frame(spark, corpus.EDGE_CASE_ROWS)
        .select(model.score("text"))
        .collect()
    ]
    assert len(scores) == len(corpus.EDGE_CASE_ROWS) and all(
        0 <= score < 0.5 for score in scores
    )
    assert scores[0] == scores[1] == scores[2]
    assert (
        model.probabilities(pa.array(["fine " * 500_000 + "nincompoop " * 30_000]))[0]
        > 0.7
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(
        ToxicityModel, "fit", lambda texts, labels: list(zip(texts.to_pylist(), labels))
    )
    df = table(spark, generate_labelled_texts(1, INSULTS))
    sample = ToxicityModel.train(df, df, max_rows=20)
    assert sample == ToxicityModel.train(
        df.repartition(7), df.repartition(3), max_rows=20
    )
    assert sorted(label for _, label in sample) == [0] * 10 + [1] * 10
    assert (
        4000
        < sum(
            len(text.encode())
            for text, _ in ToxicityModel.train(df, df, max_bytes=5000)
        )
        <= 5000
    )


@pytest.mark.parametrize(
    "rows",
    [[], [("fine", 0)], [("", 0), (" ", 1)]],
    ids=["no rows", "one class", "no words"],
)
def test_degenerate_training_data_gives_neutral_scores(spark, rows):
    untrained = ToxicityModel.train(table(spark, rows), table(spark, rows))
    assert untrained.probabilities(pa.array(["nincompoop", None])).tolist() == [
        0.5,
        0.5,
    ]
    assert corpus.frame(spark, []).select(untrained.score("text")).collect() == []
