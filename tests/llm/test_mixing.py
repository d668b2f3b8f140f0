"""Test source mixing: capped targets, proportional scheduling and block packing."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from rowpress.llm.mixing import compute_capped_targets, mix_sources, build_schedule
from tests.llm import corpus

SCHEMA = "doc_id long, text string, source string"


def test_excess_over_cap_is_redistributed():
    assert compute_capped_targets([10, 100, 890], [3, 1, 2], 1.5, 2) == [20, 200, 1280]
    assert compute_capped_targets([100, 100, 0, 50], [3, 1, 2, 0], 0.8, 2) == [
        150,
        50,
        0,
        0,
    ]
    assert compute_capped_targets([5, 7], [1, 1], 9, 2) == [10, 14]
    with pytest.raises(ValueError, match="negative"):
        compute_capped_targets([5], [-1], 1, 1)


@pytest.mark.parametrize("n_blocks", [[1], [6000, 0, 1, 2500, 1499]])
def test_every_schedule_prefix_preserves_source_proportions(spark, n_blocks):
    slots, sources, blocks = np.array(
        corpus.sorted_rows(
            build_schedule(spark, n_blocks).select("slot", "number", "block")
        )
    ).T
    assert slots.tolist() == list(range(sum(n_blocks)))
    for source, target_blocks in enumerate(n_blocks):
        assert blocks[sources == source].tolist() == list(range(target_blocks))
        assert (
            np.abs(
                np.cumsum(sources == source) - (slots + 1) * target_blocks / len(slots)
            ).max()
            < 4
        )


def test_blocks_have_fixed_size_and_sources_meet_targets(spark):
    rng = random.Random(2)
    sources = ["hot"] * 6 + ["Z", "é", None, "unwanted"]
    rows = [
        (doc_id, corpus.generate_text(rng, rng.randrange(200)), rng.choice(sources))
        for doc_id in range(300)
    ]
    rows += [(*row, "odd") for row in corpus.EDGE_CASE_ROWS] + [(999, None, "silent")]
    weights = {"hot": 1, "Z": 2, "é": 0.05, None: 1, "odd": 1, "silent": 5}
    mix, repartitioned_mix = (
        mix_sources(
            corpus.frame(spark, rows, SCHEMA).repartition(n),
            weights,
            1.1,
            max_epochs=2,
            block_words=64,
        )
        for n in (1, 5)
    )
    sizes = {row.doc_id: row for row in mix.sizes.collect()}
    n_words = {
        doc_id: len(corpus.spaced(text))
        for doc_id, text in corpus.deduplicate_by_id(rows).items()
    }
    assert {doc_id: row.size for doc_id, row in sizes.items()} == n_words
    chunks = sorted(mix.pieces.collect())
    assert chunks == sorted(repartitioned_mix.pieces.collect())

    by_source = Counter()
    by_slot = Counter()
    by_document = Counter()
    slot_sources = {}
    for chunk in chunks:
        assert chunk.offset == by_slot[chunk.slot]
        assert slot_sources.setdefault(chunk.slot, chunk.source) == chunk.source
        assert (
            by_document[chunk.doc_id]
            == chunk.epoch * sizes[chunk.doc_id].size + chunk.first_word
        )
        assert (
            chunk.epoch
            == by_source[chunk.source] // sizes[chunk.doc_id].source_size
            < 2
        )
        for word_counts, key in (
            (by_source, chunk.source),
            (by_slot, chunk.slot),
            (by_document, chunk.doc_id),
        ):
            word_counts[key] += chunk.n_words
    assert by_source == Counter({row.source: int(row.target) for row in sizes.values()})
    assert by_source["unwanted"] == 0 and by_source["Z"] == 2 * sum(
        r.size for r in sizes.values() if r.source == "Z"
    )
    assert max(by_slot.values()) == 64 and sum(
        block_size < 64 for block_size in by_slot.values()
    ) <= len(by_source)


def test_empty_input(spark):
    assert all(df.isEmpty() for df in mix_sources(corpus.frame(spark, [], SCHEMA), {}))
