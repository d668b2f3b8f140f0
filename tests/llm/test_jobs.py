"""End-to-end tests for the built-in jobs on the sample tables."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter

import pytest

from rowpress.llm import jobs, jobs_sql
from tests.helpers import assert_matches_sql, sample_dir, read_table_rows
from tests.llm import corpus
from tests.llm.test_katz import ReferenceKatz
from tests.llm.test_repeats import brute_force_remove_duplicates


@pytest.fixture(scope="module")
def tables() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="module")
def texts(tables) -> dict[int, str]:
    return corpus.deduplicate_by_id(
        (row["doc_id"], row["text"]) for row in read_table_rows(tables, "documents")
    )


def test_shingle_components(spark, tables):
    assert_matches_sql(
        jobs.shingle_components(spark, tables), jobs_sql.SHINGLE_COMPONENTS, tables
    )


def test_benchmark_leaks(spark, tables, texts):
    items = [
        " ".join(corpus.tokenize_alphanumeric(row["text"]))
        for row in read_table_rows(tables, "benchmark")
    ]
    expected = {
        doc_id: sum(
            item in " ".join(corpus.tokenize_alphanumeric(text)) for item in items
        )
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.n_items for row in jobs.benchmark_leaks(spark, tables).collect()
    } == expected


def test_katz_scores(spark, tables, texts):
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    model = ReferenceKatz(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids], 3
    )
    scores_df = jobs.katz_scores(spark, tables)
    assert corpus.sorted_rows(scores_df.drop("held_out", "train_tokens")) == [
        model.row(*row) for row in texts.items()
    ]
    held_out_rows = scores_df.filter("held_out").collect()
    assert {row.doc_id for row in held_out_rows} == held_out_ids and held_out_rows[
        0
    ].train_tokens == model.followers[()].total()
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )


def test_repeated_passages(spark, tables, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_remove_duplicates(
            texts.items(), 100
        )
    ]
    assert corpus.sorted_rows(jobs.repeated_passages(spark, tables)) == expected


def test_source_mix(spark, tables):
    sources = {
        row["doc_id"]: row["source"] for row in read_table_rows(tables, "documents")
    }
    rows = jobs.source_mix(spark, tables).collect()
    sampled_sizes = Counter()
    for row in rows:
        assert row.taken <= 2 * row.size
        sampled_sizes[sources[row.doc_id]] += row.taken
    targets = {sources[row.doc_id]: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    assert dict(sampled_sizes) == pytest.approx(targets, abs=1)


def test_toxicity_scores_on_held_out_labels(spark):
    tables = sample_dir("sf0.01")
    labels = {row["doc_id"]: row["toxic"] for row in read_table_rows(tables, "labels")}
    predictions = jobs.toxicity_scores(spark, tables).filter("held_out").collect()
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in predictions
        if row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] >= 4 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 30 * confusion_matrix[0, 1]
    )


def test_pseudonymous_documents(spark, tables, texts):
    rows = jobs.pseudonymous_documents(spark, tables).collect()
    assert any(row.n_replaced for row in rows)
    for row in rows:
        assert len(row.text) == len(texts[row.doc_id]) and (
            row.text != texts[row.doc_id]
        ) == bool(row.n_replaced)
