"""Test substring deduplication against a brute-force reference that tracks every substring seen."""

from __future__ import annotations

import random
import re

import pytest

from rowpress.llm.repeats import remove_duplicate_substrings
from tests.llm import corpus


def brute_force_remove_duplicates(rows: corpus.Rows, min_bytes: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in corpus.deduplicate_by_id(rows).items():
        data = text.encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                duplicate_mask[start : start + min_bytes] = b"\1" * min_bytes
            seen.add(data[start : start + min_bytes])
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(data),
                [run.span() for run in re.finditer(b"\1+", duplicate_mask)],
                deduplicated,
            )
        )
    return results


def test_removes_duplicate_substrings_of_at_least_100_bytes(spark):
    rng = random.Random(4)
    passage = "".join(rng.choices("abcdefgh", k=100))
    boundary_rows = [
        (20_001, f"1{passage}2"),
        (20_002, f"3{passage[:99]}4"),
        (20_003, f"5{passage}6"),
        (20_004, passage[:50]),
        (20_005, passage[50:]),
        (20_006, "abc" * 34 + "a"),
        (20_007, "é" * 51),
        (20_008, "z" * 100),
    ]
    rows = corpus.generate_near_duplicates() + corpus.EDGE_CASE_ROWS + boundary_rows
    result_df = remove_duplicate_substrings(
        corpus.frame(spark, rows), shard_records=20_000
    )
    assert corpus.sorted_rows(result_df) == brute_force_remove_duplicates(rows, 100)


@pytest.mark.parametrize("min_bytes", [2, 13, 24])
def test_periodic_and_random_repeats_over_a_binary_alphabet(spark, min_bytes):
    rng = random.Random(min_bytes)

    def make_segment() -> str:
        return "".join(rng.choices("ab", k=rng.randint(1, 12))) * rng.choice(
            [1, 1, 1, 2, 5]
        )

    rows = [
        (i, "".join(make_segment() for _ in range(rng.randrange(12))))
        for i in rng.sample(range(999), 150)
    ]
    result_df = remove_duplicate_substrings(
        corpus.frame(spark, rows), min_bytes, shard_records=300
    )
    assert corpus.sorted_rows(result_df) == brute_force_remove_duplicates(
        rows, min_bytes
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "short")]], ids=["no rows", "no strings"]
)
def test_empty_input_and_texts_below_minimum_length(spark, rows):
    assert corpus.sorted_rows(
        remove_duplicate_substrings(corpus.frame(spark, rows))
    ) == brute_force_remove_duplicates(rows, 100)
