"""Tests for the helpers shared by the corpus operators."""

from __future__ import annotations

import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from rowpress.llm.common import arrays, exchange, words
from rowpress.llm.common.components import connected_components
from rowpress.llm.common.frames import (
    deduplicate_by_id,
    materialize,
    with_exclusive_prefix_sum,
)
from rowpress.operators.ordering import range_bucket_index
from rowpress.storage import create_scratch_folder
from tests.llm import corpus

INTEGERS = st.one_of(st.integers(-3, 3), st.integers(-(2**63), 2**63 - 1))


@settings(deadline=None)
@given(
    st.lists(
        st.one_of(st.none(), st.text("aB é\x00\t\x85.", max_size=40)),
        min_size=1,
        max_size=6,
    )
)
def test_token_hashes_match_iff_tokens_match(texts):
    tokens = words.tokenize_whitespace(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in corpus.spaced(text)]
    assert tokens.counts.tolist() == [len(corpus.spaced(text)) for text in texts]
    assert arrays.first_occurrence_indices([tokens.hashes]).tolist() == [
        expected.index(word) for word in expected
    ]


def test_tokenize_alphanumeric_ignores_case_punctuation_and_invalid_utf8():
    # The invalid UTF-8 byte is intentional.
    texts = pa.array(["«ÉTÉ»—it’s 42!".encode(), b"\xc3\xa9t\xc3\xa9\xffit s 42"]).view(
        pa.string()
    )
    first, second = words.tokenize_alphanumeric(texts).hashes.reshape(2, 4)
    assert first.tolist() == second.tolist()


def test_grouping_is_exact_when_hashes_collide(monkeypatch):
    rows = np.random.default_rng(1).integers(0, 30, (2, 2000)) << 58
    first_indices = {}
    expected = [
        first_indices.setdefault(row, i) for i, row in enumerate(zip(*rows.tolist()))
    ]
    assert arrays.first_occurrence_indices(rows).tolist() == expected
    monkeypatch.setattr(
        arrays, "row_hashes", lambda columns: np.zeros(len(columns[0]), np.uint64)
    )
    assert arrays.first_occurrence_indices(rows).tolist() == expected


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(-2, 2), INTEGERS, INTEGERS), max_size=30),
    st.sampled_from([1, 9]),
)
def test_short_and_packed_messages_round_trip(rows, n_copies):
    records = np.array(rows * n_copies, np.int64).reshape(-1, 3).T.copy()
    decoded = exchange.decode_messages(exchange.route_to_shards(records, records[0]), 3)
    assert list(map(tuple, decoded.T.tolist())) == sorted(
        rows * n_copies, key=lambda row: row[0]
    )


def test_salting_splits_skewed_shard():
    shards = np.append(np.zeros(3000, np.int64), np.arange(6000) % 60)
    messages = pa.concat_tables(
        exchange.route_with_salting([shards], shards, 60, sender)
        for sender in range(200)
    )
    group_sizes = (
        messages.group_by(["shard", "block"])
        .aggregate([("size", "sum")])["size_sum"]
        .to_numpy()
    )
    assert group_sizes.max() < group_sizes.sum() / 15


def test_retried_task_emits_same_messages_regardless_of_row_order(spark):
    def collect_messages(rows: corpus.Rows) -> list:
        texts_df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
        return exchange.map_text_blocks(
            texts_df,
            lambda n, block: exchange.pack_arrays([block["doc_id"].to_numpy()], n),
        ).collect()

    rows = corpus.generate_near_duplicates()
    assert (
        collect_messages(rows) == collect_messages(rows[::-1])
        and len(collect_messages(rows)) > 1
    )


def test_deduplicate_by_id_supports_arbitrary_columns(spark):
    df = spark.range(4).selectExpr(
        "nullif(id % 2, 0) AS doc_id", "map(id, 1) AS row", "id AS `a.b`"
    )
    assert corpus.sorted_rows(deduplicate_by_id(df)) == [(1, {3: 1}, 3)]


def test_prefix_sum_accumulates_per_group_across_buckets(spark):
    df = spark.range(300).selectExpr("id", "id % 3 AS team")
    bucket = range_bucket_index(col("id"), [7, 8, 150])
    prefix_sums_df = with_exclusive_prefix_sum(
        df, "before", col("id"), bucket, ["id"], by=["team"]
    )
    teams = [range(team, 300, 3) for team in range(3)]
    expected = [pair for ids in teams for pair in zip(ids, accumulate(ids, initial=0))]
    assert corpus.sorted_rows(prefix_sums_df.select("id", "before")) == sorted(expected)


def test_connected_components_handles_long_chains(spark):
    nodes = random.Random(3).sample(range(1000), 120)
    chains = nodes[:90], nodes[90:]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    with create_scratch_folder(spark) as folder:
        roots_df = connected_components(
            spark.createDataFrame(edges * 2, "node long, root long"), folder
        )
        assert corpus.sorted_rows(roots_df) == sorted(
            (n, min(chain)) for chain in chains for n in chain if n > min(chain)
        )


def test_materialize_preserves_session_config(spark):
    original_conf = dict(spark.conf.getAll)
    assert materialize(spark.range(9).repartition(2)).count() == 9
    assert dict(spark.conf.getAll) == original_conf
