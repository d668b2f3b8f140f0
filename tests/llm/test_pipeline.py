"""Test the pipeline end to end on a synthetic corpus with injected toxic, duplicate and contaminated documents."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

import pytest

import corpus_pipeline
from rowpress.llm import jobs
from rowpress.llm.common.frames import materialize
from tests.llm import corpus

TOXIC = set(range(0, 200, 5))
COPIES = {201, 202}
LEAKS = {203}


def write_tables(spark, folder, docs: corpus.Rows, benchmark_items: corpus.Rows) -> str:
    rows = [
        (doc_id, text, None, ["a", "b", None][len(text or "") % 3], None)
        for doc_id, text in docs
    ]
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id, _ in docs[:150]]
    for name, table_rows, schema in [
        (
            "documents",
            rows,
            "doc_id long, text string, lang string, source string, n_chars long",
        ),
        ("labels", labels + [(160, None)] * bool(docs), "doc_id long, toxic int"),
        ("benchmark", benchmark_items, "item_id long, text string"),
    ]:
        spark.createDataFrame(table_rows, schema).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def test_each_stage_drops_only_the_expected_documents(spark, tmp_path):
    rng = random.Random(6)
    texts = [
        corpus.generate_text(rng, 150) + " nincompoop" * 4 * (doc_id in TOXIC)
        for doc_id in range(201)
    ]
    benchmark_item = f"{corpus.generate_text(rng, 25)}? {corpus.generate_text(rng, 6)}."
    texts += [
        texts[1],
        corpus.mutate_text(rng, texts[2], 1),
        f"{corpus.generate_text(rng, 300)} {benchmark_item}",
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        [*enumerate(texts), *corpus.EDGE_CASE_ROWS],
        [(1, benchmark_item), (2, None)],
    )
    docs_df = corpus.with_conflicting_columns(
        jobs.read_table(spark, data_dir, "documents")
    )
    input_counts = Counter(row.doc_id for row in docs_df.collect())
    stage_counts = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, data_dir))
        assert output_df.dtypes == docs_df.dtypes and set(output_df.collect()) <= set(
            docs_df.collect()
        )
        docs_df, stage_counts[name] = output_df, Counter(
            row.doc_id for row in output_df.collect()
        )

    assert set(input_counts - stage_counts["toxicity"]) == TOXIC
    assert set(stage_counts["toxicity"]) - set(stage_counts["near_duplicates"]) == {
        *COPIES,
        -4,
        None,
    }
    assert set(stage_counts["near_duplicates"].values()) == {1}
    assert (
        set(stage_counts["near_duplicates"] - stage_counts["decontamination"]) == LEAKS
    )
    assert set(stage_counts["mixing"].values()) == {1, 2}
    token_rows = (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
        .orderBy("start")
        .collect()
    )
    assert [row.doc_id for row in token_rows] == sorted(
        stage_counts["mixing"].elements()
    )
    assert [row.start for row in token_rows] == list(
        accumulate((row.n_tokens for row in token_rows[:-1]), initial=0)
    )


@pytest.mark.parametrize("docs", [[], [(1, None)]], ids=["no rows", "no words"])
def test_empty_corpus_produces_empty_output(spark, tmp_path, docs):
    result_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, docs, []))
    assert (
        result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result_df.isEmpty()
    )
