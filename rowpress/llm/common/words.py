"""Vectorized tokenization of Arrow text batches into hashed words and shingles.

Words and shingles are identified by 64-bit hashes, so two distinct values collide with
a probability of 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowpress.llm.common import arrays
from rowpress.llm.common.memory import release_freed_memory

BLOCK_BYTES = 2 << 20

_SPACE = ord(" ")
_WHITESPACE_TRANSLATION = bytes(
    _SPACE if bytes([byte]).isspace() else byte for byte in range(256)
).lower()
_ALPHANUMERIC_TRANSLATION = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else _SPACE for byte in range(256)
).lower()
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """A tokenized batch: word ``counts`` per text, plus each word's hash and byte range in ``data``."""

    hashes: np.ndarray
    counts: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def slices(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Split a column at row boundaries into slices of about ``size`` bytes to bound task memory."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    for start, length in zip(
        *arrays.find_runs(arrays.changes(arrays.offsets(lengths)[:-1] // size))
    ):
        yield slice(int(start), int(start + length))


def blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's rows in batches containing about ``size`` bytes of ``column``."""
    for batch in batches:
        for row_slice in slices(batch[column], size):
            yield batch[row_slice]
        release_freed_memory()


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace, lowercasing A-Z only."""
    return _tokenize(texts, _WHITESPACE_TRANSLATION)


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lowercase runs of Unicode letters, marks and digits, treating punctuation as a delimiter."""
    lowered = pc.utf8_lower(replace_invalid_utf8(texts))
    return _tokenize(
        pc.replace_substring_regex(lowered, r"[^\x00-\x7f\pL\pM\pN]", " "),
        _ALPHANUMERIC_TRANSLATION,
    )


def replace_invalid_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 bytes, which Spark allows in strings, with U+FFFD."""
    try:
        texts.validate(full=True)
        return texts
    except pa.ArrowInvalid:
        return pa.array(
            [
                (text or b"").decode(errors="replace")
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        )


def hash_shingles(
    hashes: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every shingle of ``width`` consecutive words, and the shingle count per text.

    A text with fewer words produces a single shingle of all its words. A text with no words produces none.
    """
    starts = arrays.offsets(counts + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[arrays.ranges(starts[:-1], counts)] = hashes
    rolling_hashes = padded[: starts[-1]].copy()
    for offset in range(1, width):
        rolling_hashes *= arrays.GOLDEN_RATIO_64
        rolling_hashes += padded[offset : starts[-1] + offset]
    n_shingles = np.maximum(counts - width + 1, counts > 0)
    return (
        arrays.mix64(rolling_hashes[arrays.ranges(starts[:-1], n_shingles)]),
        n_shingles,
    )


def _tokenize(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    space_terminated = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", b" "
    )
    raw, text_lengths = arrays.column_bytes(space_terminated)
    data = np.frombuffer(raw.tobytes().translate(translation_table), np.uint8)
    boundaries = np.flatnonzero(np.diff(data != _SPACE, prepend=False))
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - starts
    counts = np.diff(np.searchsorted(starts, arrays.offsets(text_lengths)))
    return TokenizedTexts(
        _hash_words(data, starts, lengths), counts, data, starts, lengths
    )


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash the first eight bytes of all words at once, then mix in the remaining 8-byte chunks of longer words."""
    uint64_view = arrays.sliding_uint64_view(data)
    hashes = arrays.mix64(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_words = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, n_extra_chunks)
    offsets = 8 * arrays.ranges(1, n_extra_chunks)
    chunks = (
        uint64_view[starts[word_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
    )
    hashes[long_words] += arrays.list_sums(
        arrays.row_hashes([chunks, offsets]), n_extra_chunks
    )
    return arrays.mix64(hashes)
