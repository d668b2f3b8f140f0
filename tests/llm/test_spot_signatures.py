"""Test spot signatures against a reference implementation, and their matching against an all-pairs comparison."""

from __future__ import annotations

import random
from functools import partial
from itertools import combinations_with_replacement

import pytest
from pyspark.sql.functions import col, size

from rowpress.llm.spot_signatures import SpotSignatures, jaccard_similarity
from tests.llm import corpus


def signatures(spots: SpotSignatures, text: str | None) -> set[tuple]:
    words = corpus.tokenize_alphanumeric(text)
    anchors = set(spots.anchors.split())
    chain_signatures = set()
    content_words = [word for word in words if word not in anchors]
    content_index = 0
    for word in words:
        if word not in anchors:
            content_index += 1
            continue
        window = content_words[
            content_index : content_index + spots.spot_distance * spots.chain_length
        ]
        if chain := window[spots.spot_distance - 1 :: spots.spot_distance]:
            chain_signatures.add(("chain", word, *chain))
    starts = range(max(len(words) - spots.chain_length, bool(words)))
    return chain_signatures or {
        tuple(words[start : start + spots.chain_length + 1]) for start in starts
    }


@pytest.mark.parametrize(
    "spots",
    [SpotSignatures(), SpotSignatures(chain_length=3, spot_distance=2, percent=50)],
)
def test_jaccard_similarity_and_pruned_matching_agree_with_reference(spark, spots):
    rng = random.Random(5)
    base_text = corpus.generate_text(rng, 300)
    texts = [text for _, text in corpus.EDGE_CASE_ROWS[:9]] + [
        "of the",
        base_text,
        base_text[:900],
    ]
    texts += [corpus.mutate_text(rng, base_text, n_edits) for n_edits in (2, 20)]
    pairs = list(combinations_with_replacement(texts, 2))
    pairs_df = spark.createDataFrame(pairs, "a string, b string").select(
        *(spots.fingerprint(c).alias(c) for c in "ab")
    )
    result_df = pairs_df.select(
        size("a"),
        jaccard_similarity(col("a"), col("b")),
        spots.matches(col("a"), col("b")),
    )
    for pair, row in zip(pairs, result_df.collect(), strict=True):
        a, b = (signatures(spots, text) for text in pair)
        expected = len(a & b) / len(a | b) if a | b else 1
        assert tuple(row) == (
            len(a),
            pytest.approx(expected),
            100 * len(a & b) >= spots.percent * len(a | b),
        )


def test_fingerprint_ignores_navigation_boilerplate(spark):
    article = "The cat sat on the warm mat, and a dog slept by the old door."
    pages_df = corpus.frame(
        spark,
        [(1, article), (2, f"HOME | NEWS | SPORT\n{article.upper()}\nContact | Jobs")],
    )
    assert pages_df.select(SpotSignatures().fingerprint("text")).distinct().count() == 1


def test_finds_all_near_duplicates(spark):
    spots = SpotSignatures(percent=70, region_load=9000)
    rows = corpus.generate_near_duplicates(2) + corpus.EDGE_CASE_ROWS
    expected = corpus.brute_force_components(
        rows, partial(signatures, spots), spots.percent
    )
    assert corpus.sorted_rows(spots.link(corpus.frame(spark, rows))) == expected


def test_empty_input(spark):
    assert (
        corpus.frame(spark, []).select(SpotSignatures().fingerprint("text")).collect()
        == []
    )
    assert SpotSignatures().link(corpus.frame(spark, [])).isEmpty()
