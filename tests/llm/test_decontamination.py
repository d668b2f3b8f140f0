"""Tests for retrieval against exhaustive scoring, and for distinguishing injected leaks from near misses."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from rowpress.llm.decontamination import (
    Bm25Index,
    ContaminationDetector,
    split_question_answer,
)
from tests.llm import corpus

ITEM_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize(
    "threshold, block_items", [(0.15, 16), (0.4, 4), (0.7, 1), (1.0, 64)]
)
def test_wand_retrieves_exactly_the_items_above_the_threshold(threshold, block_items):
    rng = random.Random(7)
    items, queries = (
        [
            [int(300 ** rng.random()) for _ in range(rng.randint(1, max_length))]
            for _ in range(150)
        ]
        for max_length in (20, 90)
    )
    doc_freqs = Counter(term for item in items for term in set(item))
    mean_length = np.mean([len(item) for item in items])
    expected = {}
    for item_id, item in enumerate(items):
        length_norm = 1.2 * (0.25 + 0.75 * len(item) / mean_length)
        idf = {
            term: math.log(
                1 + (len(items) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            for term in item
        }
        weights = {
            term: idf[term] * tf * 2.2 / (tf + length_norm)
            for term, tf in Counter(item).items()
        }
        for query_id, terms in enumerate(queries):
            score = sum(weights.get(term, 0) for term in set(terms)) / sum(
                weights.values()
            )
            if score >= threshold - 1e-9:
                expected[query_id, item_id] = score

    index = Bm25Index(
        np.concatenate(items), np.array([len(item) for item in items]), block_items
    )
    indexed_terms = [
        (query_id, term)
        for query_id, terms in enumerate(queries)
        for term in terms
        if doc_freqs[term]
    ]
    query_id, term = np.array(indexed_terms).T
    hits = [
        hit
        for batch in index.search(
            query_id, np.searchsorted(index.terms, term), threshold
        )
        for hit in zip(*batch)
    ]
    assert expected and len(hits) == len(expected)
    assert {
        (query_id, item_id): score for query_id, item_id, score in hits
    } == pytest.approx(expected)


@pytest.mark.parametrize(
    "finder",
    [ContaminationDetector(), ContaminationDetector(index_bytes=5000)],
    ids=["one lot", "several lots"],
)
def test_detects_leaks_at_any_position(spark, finder):
    rng = random.Random(8)
    items = [
        (item_id, corpus.generate_text(rng, 30), corpus.generate_text(rng, 12))
        for item_id in range(30)
    ]
    items += [
        (30, corpus.generate_text(rng, 400), None),
        (31, None, None),
        (32, "", "?!"),
        (33, "Grüße 世界", ""),
    ]
    item_texts = [f"{question}\nAnswer: {answer}" for _, question, answer in items]
    docs = [
        (
            n,
            f"{corpus.generate_text(rng, 40 + 7 * n)} {item_texts[n]} {corpus.generate_text(rng, 5 * n)}",
        )
        for n in range(20)
    ]
    docs += [
        (20, item_texts[20].upper().replace(" ", "!! ")),
        (21, corpus.mutate_text(rng, item_texts[21], 2)),
        (22, items[22][1]),
        (30, f"{corpus.generate_text(rng, 9000)} {items[30][1]}"),
        (101, " ".join(sorted(item_texts[23].split()))),
        (102, " ".join(item_texts[24].split()[:7])),
        (103, corpus.generate_text(rng, 20_000)),
    ]
    docs += docs[:1] + corpus.EDGE_CASE_ROWS
    matches = finder.find(
        corpus.frame(spark, docs), corpus.frame(spark, items, ITEM_SCHEMA)
    ).collect()
    assert sorted(row[:2] for row in matches) == [
        (-3, 33),
        (0, 0),
        *((n, n) for n in [*range(23), 30]),
    ]
    leaks = {row.doc_id: row for row in matches}
    assert all(leaks[n][2:] == (pytest.approx(1), 1, 1) for n in range(21))
    assert leaks[22][3:] == (1, 0) and leaks[30][3:] == (1, None)


def test_handles_empty_documents_or_items(spark):
    docs_df = corpus.frame(spark, corpus.EDGE_CASE_ROWS)
    items_df = corpus.frame(spark, [(None, "a text", "an id")], ITEM_SCHEMA)
    assert [
        row[:2] for row in ContaminationDetector().find(docs_df, items_df).collect()
    ] == [(None, None)]
    assert ContaminationDetector().find(docs_df.limit(0), items_df).isEmpty()
    assert ContaminationDetector().find(docs_df, items_df.limit(0)).isEmpty()


def test_split_uses_last_sentence_as_answer(spark):
    items_df = spark.createDataFrame(
        [(1, "A b. C?\nD e."), (2, "One only."), (3, None)], "item_id long, text string"
    )
    expected = [(1, "A b. C?\n", "D e."), (2, "One only.", ""), (3, None, None)]
    assert corpus.sorted_rows(split_question_answer(items_df)) == expected
