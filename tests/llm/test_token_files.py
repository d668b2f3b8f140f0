"""Test Simple-8b round trips, and compare token files with the tokenizer's output on whole texts."""

from __future__ import annotations

import os
import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from rowpress.llm import simple8b, token_files
from rowpress.llm.token_files import parse_frame, read_tokens, write_tokens
from tests.llm import corpus

WORD_PIECES = "word_bpe_49k.json"
BYTE_PIECES = "byte_bpe_50k.json"


def tokenizer_file(name: str) -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(f"set TOKENIZER_DIR to the folder that holds {name}", pytrace=False)
    return Path(os.environ["TOKENIZER_DIR"]) / name


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 64), st.integers(0, 700)), max_size=8),
    st.integers(0, 4),
)
def test_round_trip_and_block_decoding_for_any_bit_width(runs, block):
    rng = random.Random(0)
    values = np.array(
        [rng.getrandbits(width) for width, n in runs for _ in range(n)] + [2**60 - 1],
        np.uint64,
    )
    encoded = simple8b.encode(values)
    assert simple8b.decode(encoded).tolist() == values.tolist()
    expected = values[block * simple8b.BLOCK_VALUES :][: simple8b.BLOCK_VALUES]
    assert (
        simple8b.decode(encoded, slice(block, block + 1)).tolist() == expected.tolist()
    )


def test_selectors_pack_values_greedily():
    encoded = simple8b.encode(
        np.array([0] * 360 + [1] * 60 + [2**15 - 1] * 4 + [2**63, 5, 6], np.uint64)
    )
    assert (encoded.words >> 60).tolist() == [0, 1, 2, 12, 15, 14]
    assert encoded.words[-1] == 14 << 60 | 6 << 30 | 5 and encoded.escapes.tolist() == [
        2**63
    ]
    assert not len(simple8b.decode(simple8b.encode(np.zeros(0, np.uint32))))


@pytest.mark.parametrize("name", [WORD_PIECES, BYTE_PIECES])
def test_token_files_match_tokenizer_output(spark, tmp_path, name):
    tokenizer_path = tokenizer_file(name)
    edge_cases = [
        "It's ΟΔΟΣ  e\u0301 \u0301x",
        "a<|endoftext|>b <|STARTOFTEXT|> x.y,z..'s",
        ".a",
        ",a.\u0301",
    ]
    edge_cases.append("\u2028\x1c\x85 3.14\r\n'll İ")
    rows = (
        corpus.generate_near_duplicates()
        + corpus.EDGE_CASE_ROWS
        + list(enumerate(edge_cases, 20_000))
    )
    index_df = write_tokens(
        corpus.frame(spark, rows), tmp_path, tokenizer_path, end_id=2
    )

    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    docs = sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    token_ids = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for _, text in docs
    ]
    starts = accumulate(map(len, token_ids), initial=0)
    expected = [
        (row[0], start, len(ids), np.array(ids, "<u4").tobytes())
        for row, start, ids in zip(docs, starts, token_ids)
    ]
    assert corpus.sorted_rows(read_tokens(spark, tmp_path)) == expected

    data = b"".join(file.read_bytes() for file in sorted(tmp_path.glob("*.s8b")))
    decoded_ids = []
    for frame in index_df.orderBy("start").collect():
        decoded_ids += simple8b.decode(parse_frame(data[: frame.n_bytes])[2]).tolist()
        with pytest.raises(ValueError, match="cut off"):
            parse_frame(data[: frame.n_bytes - 8])
        data = data[frame.n_bytes :]
    assert not data and decoded_ids == [token for ids in token_ids for token in ids]


def test_task_retry_after_file_write_is_idempotent(spark, tmp_path, monkeypatch):
    original_write_part = token_files._write_part

    def write_and_fail_once(*args):
        yield from original_write_part(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up task failure")

    monkeypatch.setattr(token_files, "_write_part", write_and_fail_once)
    write_tokens(
        corpus.frame(spark, [(n, "a") for n in range(9)]),
        tmp_path,
        tokenizer_file(WORD_PIECES),
        2,
    )
    assert corpus.sorted_rows(read_tokens(spark, tmp_path).drop("ids")) == [
        (n, 2 * n, 2) for n in range(9)
    ]
    assert all(
        file.name == "_index" or file.suffix == ".s8b" for file in tmp_path.iterdir()
    )


def test_writes_empty_input_and_refuses_to_overwrite(spark, tmp_path):
    args = corpus.frame(spark, []), tmp_path, tokenizer_file(WORD_PIECES), 2
    write_tokens(*args)
    assert read_tokens(spark, tmp_path).isEmpty()
    with pytest.raises(FileExistsError):
        write_tokens(*args)
