"""Test the corpus operators' executor memory usage outside the JVM heap. All texts are synthetic."""

from __future__ import annotations

import mmap
import tracemalloc
from pathlib import Path

import pyarrow as pa

from rowpress.llm import token_files
from rowpress.llm.common.frames import arrow_batch_limit
from rowpress.llm.common.words import blocks
from rowpress.llm.mixing import mix_sources
from tests.llm.test_token_files import WORD_PIECES, tokenizer_file


def resident_bytes() -> int:
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


def test_memory_freed_during_batch_is_released_to_os():
    for _ in blocks([pa.record_batch({"text": ["a"]})]):
        # Interleave retained and freed buffers so the allocator cannot simply trim the top of the heap.
        buffers = [b"x" * size for size in [1 << 16] * 1024]
        peak_rss = resident_bytes()
        buffers = buffers[31::32]
    assert resident_bytes() < peak_rss - (32 << 20)


def test_encoder_peak_memory_is_under_twice_the_output_size():
    encode = token_files._Encoder(
        tokenizer_file(WORD_PIECES).read_text(encoding="utf-8")
    )
    texts = pa.array(["0123456789 " * 1000] * 50)
    encode(texts)
    tracemalloc.start()
    try:
        ids, lengths = encode(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert lengths.tolist() == [10_000] * 50
    assert peak_bytes < 2 * ids.nbytes


def test_token_writer_receives_long_texts_in_frame_sized_batches(
    spark, tmp_path, monkeypatch
):
    def blocks_with_size_check(batches, size):
        for batch in batches:
            if batch.nbytes > size + (1 << 20):
                raise RuntimeError(f"got a batch of {batch.nbytes} bytes")
            yield from blocks([batch], size=size)

    monkeypatch.setattr(token_files, "blocks", blocks_with_size_check)
    docs_df = spark.range(24).selectExpr(
        "id DIV 24 AS doc_id", "repeat('information ', 40000) AS text"
    )
    original_conf = dict(spark.conf.getAll)
    index_df = token_files.write_tokens(
        docs_df, tmp_path, tokenizer_file(WORD_PIECES), end_id=2
    )
    assert sum(frame.n_tokens for frame in index_df.collect()) == 24 * 40_001
    assert dict(spark.conf.getAll) == original_conf


def test_arrow_batch_limit_preserves_existing_session_config(spark):
    session = spark.newSession()
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.set(conf_key, "1m")
    with arrow_batch_limit(session, 4 << 20):
        assert session.conf.get(conf_key) == "1m"
    assert session.conf.get(conf_key) == "1m"


def test_mixing_starts_no_python_workers(spark, capsys):
    docs_df = spark.range(9).selectExpr(
        "id AS doc_id", "'a b' AS text", "nullif(id % 3, 0) AS source"
    )
    mix_sources(docs_df, {"1": 1, None: 2}).pieces.explain()
    plan = capsys.readouterr().out
    assert (
        "Physical Plan" in plan and "ExistingRDD" not in plan and "Python" not in plan
    )
