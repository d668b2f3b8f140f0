"""Tests for operator edge cases the site tables do not cover: deep trees, many blocks and noisy labels."""

from __future__ import annotations

import random
from bisect import bisect_right
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc

from rowpress.operators import reshaping
from rowpress.operators.hierarchy import find_roots, depth_first_order
from rowpress.operators.legacy_text import CharsetModel
from rowpress.operators.ordering import (
    add_row_index,
    range_bucket_index,
    add_prefix_sum,
)
from rowpress.operators.sampling import deterministic_sample
from tests.helpers import assert_rows_equal


def paths_from_roots(parents: dict[int, int | None]) -> list[list[int]]:
    paths = []
    for node in parents:
        path = [node]
        while parents[path[-1]] in parents and len(path) <= len(parents):
            path.append(parents[path[-1]])
        if len(path) <= len(parents):
            paths.append(path[::-1])
    return sorted(paths)


def generate_hierarchy_with_cycles(seed: int) -> dict[int, int | None]:
    rng = random.Random(seed)
    ids = rng.sample(range(-500, 500), 400)
    parents = {
        node: ids[max(0, i - rng.choice([1, 1, 1, 2, 9]))] for i, node in enumerate(ids)
    }
    return parents | {
        ids[0]: None,
        ids[150]: 9999,
        ids[380]: ids[390],
        ids[390]: ids[380],
        ids[399]: ids[399],
    }


@pytest.mark.parametrize("top", [None, -1])
@pytest.mark.parametrize("length", [1, 3, 4, 5, 16, 17, 1100])
def test_find_roots_handles_any_chain_length(spark, length, top):
    parents = {0: top, -7: -7} | {node: node - 1 for node in range(1, length)}
    nodes = spark.createDataFrame(list(parents.items()), "id bigint, parent_id bigint")
    assert_rows_equal(find_roots(nodes), [(node, 0, node) for node in range(length)])


@pytest.mark.parametrize("band", [3, 64])
def test_depth_first_order_handles_trees_deeper_than_band_size(spark, band):
    parents = generate_hierarchy_with_cycles(band)
    nodes = spark.createDataFrame(list(parents.items()), "id bigint, parent_id bigint")
    rows = depth_first_order(nodes, band=band).orderBy("position").collect()
    assert [(row.id, row.depth) for row in rows] == [
        (path[-1], len(path) - 1) for path in paths_from_roots(parents)
    ]
    assert (
        max(row.depth for row in rows) > band
        and max(len(row.position) for row in rows) <= band + 1
    )


def test_row_index_and_prefix_sum_span_partitions(spark):
    indexed_df = add_row_index(spark.range(500).orderBy(desc("id")), "place")
    assert_rows_equal(indexed_df, [(499 - i, i) for i in range(500)])
    blocks = spark.range(50).selectExpr("id", "2 * (id div 7) AS block")
    prefix_sums = add_prefix_sum(blocks, "id", "before", block="block", order_by="id")
    assert_rows_equal(
        prefix_sums.select("id", "before"),
        zip(range(50), accumulate(range(50), initial=0)),
    )


@pytest.mark.parametrize("n_cuts", [0, 1, 4, 7])
def test_range_bucket_index_matches_bisect_right(spark, n_cuts):
    boundaries = [3 * i for i in range(n_cuts)]
    bucketed_df = spark.range(-1, 22).select(
        "id", range_bucket_index(col("id"), boundaries)
    )
    assert_rows_equal(
        bucketed_df, [(key, bisect_right(boundaries, key)) for key in range(-1, 22)]
    )


def test_deterministic_sample_is_independent_of_partitioning(spark):
    def sample_ids(n_partitions: int, seed: int = 0) -> set[int]:
        df = spark.range(20_000, numPartitions=n_partitions)
        return {row.id for row in deterministic_sample(df, "id", 0.05, seed).collect()}

    assert sample_ids(1) == sample_ids(7) != sample_ids(7, seed=1)
    assert 850 < len(sample_ids(1)) < 1150


def test_charset_model_is_robust_to_label_noise(spark):
    # The vocabulary and the incorrect labels are synthetic test data.
    words = {
        "latin-1": ["café", "über", "mañana"],
        "cp1251": ["Привет", "мир"],
        "shift_jis": ["あなた", "表", "ｱｲ"],
    }
    words["utf-8"] = [word for codec_words in words.values() for word in codec_words]
    rng, rows = random.Random(5), []
    for row_id in range(400):
        codec = rng.choice(list(words))
        label = rng.choice(list(words)) if row_id % 20 == 1 else codec
        rows.append(
            (
                row_id,
                codec,
                label,
                " ".join(
                    rng.choices(words[codec], k=500 if label != codec else 3)
                ).encode(codec),
            )
        )
    df = spark.createDataFrame(rows, "id int, codec string, label string, data binary")
    model = CharsetModel.train(
        df.filter("id % 4 > 0"), "label", col("data"), list(words)
    )
    assert (
        model.with_guess(df.filter("id % 4 = 0"), col("data"))
        .filter("guess = codec")
        .count()
        >= 95
    )


def test_pivot_raises_when_max_columns_exceeded(spark, monkeypatch):
    monkeypatch.setattr(reshaping, "MAX_COLUMNS", 5)
    with pytest.raises(ValueError, match="more than 5 columns"):
        reshaping.pivot_map_column(
            spark.range(6).selectExpr("id", "map(string(id), 1) AS entries"),
            "id",
            "entries",
        )
