"""Test the metric-space join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rowpress.llm.common import arrays
from rowpress.llm.common.regions import ASSIGNMENT_SCHEMA
from rowpress.llm.metric_join import MetricJoin
from rowpress.storage import create_scratch_folder
from tests.llm import corpus


def shingle_set(width: int, text: str) -> set[tuple]:
    words = corpus.spaced(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def sets_of(join: MetricJoin, texts: list[str]) -> list[np.ndarray]:
    elements, sizes = join.sets_of(pa.array(texts))
    return np.split(elements, arrays.offsets(sizes)[1:-1])


@pytest.mark.parametrize(
    "join",
    [
        MetricJoin(),
        MetricJoin(
            shingle_words=2,
            percent=85,
            region_load=9000,
            shard_records=5000,
            leaf_sets=3,
        ),
    ],
    ids=["default", "tiny tasks"],
)
def test_components_and_link_counts_match_brute_force(spark, join):
    rows = corpus.generate_near_duplicates() + corpus.EDGE_CASE_ROWS
    expected = corpus.brute_force_components(
        rows, partial(shingle_set, join.shingle_words), join.percent
    )
    assert corpus.sorted_rows(join.link(corpus.frame(spark, rows))) == expected
    assert max(Counter(row[2] for row in expected).values()) > 50


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(40)]
    texts = words[:17], words[:20], words[20:36], words[20:39]
    linked = MetricJoin(shingle_words=1, percent=85).link(
        corpus.frame(spark, list(enumerate(map(" ".join, texts))))
    )
    assert corpus.sorted_rows(linked) == [
        (0, 17, 0, 1),
        (1, 20, 0, 1),
        (2, 16, 2, 0),
        (3, 19, 3, 0),
    ]


def test_empty_input(spark):
    assert MetricJoin().link(corpus.frame(spark, [])).isEmpty()


def assert_similar_pairs_compared_once(
    groups: list[list[tuple[int, set]]], sets: list[np.ndarray]
) -> None:
    comparisons = Counter(
        (a, b)
        for group in groups
        for (a, x), (b, y) in combinations(sorted(group), 2)
        if not x & y
    )
    shingles = list(map(set, sets))
    similar = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(shingles), 2)
        if 5 * len(x & y) >= 4 * len(x | y)
    ]
    assert similar and all(comparisons[pair] == 1 for pair in similar)
    assert len(comparisons) < len(sets) ** 2 / 5


def generate_chained_clusters() -> list[str]:
    """Generate six well-separated clusters, each a chain of overlapping sliding windows over a word sequence."""
    streams = [
        corpus.generate_text(random.Random(seed), 140).split() for seed in range(6)
    ]
    return [
        " ".join(stream[start : start + 60])
        for stream in streams
        for start in range(0, 40, 2)
    ]


def test_in_task_partitioning_prunes_most_pairs_without_false_negatives():
    join = MetricJoin(leaf_sets=4, n_pivots=24)
    sets = sets_of(join, generate_chained_clusters())
    groups = join.divide_in_task(sets, [np.zeros(0, np.int64)] * len(sets))
    assert_similar_pairs_compared_once(
        [list(zip(members.tolist(), map(set, marks))) for members, marks in groups],
        sets,
    )


def partition_with_spark(spark, join: MetricJoin, sets: list[np.ndarray]):
    sets_df = spark.createDataFrame(
        [(i, s.tobytes()) for i, s in enumerate(sets)], "doc_id long, elements binary"
    )
    assignments_df = spark.createDataFrame(
        [("all", i, len(s), [], False) for i, s in enumerate(sets)], ASSIGNMENT_SCHEMA
    )
    return join.divide(assignments_df, sets_df, create_scratch_folder(spark))


def test_spark_partitioning_prunes_most_pairs_without_false_negatives(spark):
    join = MetricJoin(region_load=6000, n_pivots=24)
    groups = {}
    sets = sets_of(join, generate_chained_clusters())
    for row in partition_with_spark(spark, join, sets).collect():
        groups.setdefault((row.region, row.certain), []).append(
            (row.doc_id, set(row.marks))
        )
    assert_similar_pairs_compared_once(list(groups.values()), sets)


def test_large_dense_cluster_is_only_compared_with_its_outliers(spark):
    join = MetricJoin(region_load=20_000)
    rng = random.Random(9)
    original = corpus.generate_text(rng, 200)
    texts = [
        corpus.mutate_text(rng, original, n_edits) for n_edits in [1] * 2000 + [5] * 3
    ]
    assignments_df = partition_with_spark(spark, join, sets_of(join, texts))
    assert assignments_df.filter("certain").count() == 2000
    tile_sizes = [
        row["count"]
        for row in join.tiles(assignments_df.filter("NOT certain"))
        .groupBy("tile")
        .count()
        .collect()
    ]
    assert sum(tile_sizes) < 1.5 * len(texts) and max(tile_sizes) < 40
