"""Simple-8b encoding (Anh and Moffat, 2010) of unsigned 64-bit integers, in NumPy.

The top four bits of each 64-bit word are a selector, which gives the count and bit width of the values
packed into the other 60. A value too large for 60 bits is escaped: it is written as an all-ones sentinel
and stored in full in a separate array. Words never cross block boundaries, and the offset of each block's
first word is recorded, so encoding is vectorized across blocks and any block can be decoded independently.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from rowpress.llm.common import arrays

BLOCK_VALUES = 960

# Values per word and bits per value, indexed by selector. The first two selectors encode runs of zeros.
_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
_WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
_ESCAPE = (1 << 60) - 1


class EncodedBlocks(NamedTuple):
    """Encoded values. ``word_offsets`` and ``escape_offsets`` hold each block's start, followed by the last block's end."""

    words: np.ndarray
    word_offsets: np.ndarray
    escapes: np.ndarray
    escape_offsets: np.ndarray


def encode(values: np.ndarray) -> EncodedBlocks:
    """Encode values by greedily packing as many as fit into each word."""
    values = values.astype(np.uint64)
    escape_indices = np.flatnonzero(values >= _ESCAPE)
    escapes, values[escape_indices] = values[escape_indices], _ESCAPE
    selectors = _densest_selectors(values)
    block_offsets = np.append(np.arange(0, len(values), BLOCK_VALUES), len(values))
    is_word_start = np.zeros(len(values), bool)
    cursors = block_offsets[:-1]
    ends = block_offsets[1:]
    while len(cursors):
        is_word_start[cursors] = True
        cursors = cursors + _COUNTS[selectors[cursors]]
        cursors, ends = cursors[cursors < ends], ends[cursors < ends]
    word_starts = np.flatnonzero(is_word_start)
    selectors = selectors[word_starts]
    words = selectors.astype(np.uint64) << 60
    for selector in range(2, 16):
        word_indices = np.flatnonzero(selectors == selector)
        value_offsets = word_starts[word_indices]
        payload = words[word_indices]
        for slot in range(_COUNTS[selector]):
            payload |= values[slot:][value_offsets] << slot * _WIDTHS[selector]
        words[word_indices] = payload
    return EncodedBlocks(
        words,
        np.searchsorted(word_starts, block_offsets),
        escapes,
        np.searchsorted(escape_indices, block_offsets),
    )


def decode(encoded: EncodedBlocks, blocks: slice = slice(None)) -> np.ndarray:
    """Decode the values in a range of blocks."""
    start_block, end_block, _ = blocks.indices(len(encoded.word_offsets) - 1)
    words = encoded.words[
        encoded.word_offsets[start_block] : encoded.word_offsets[end_block]
    ].view(np.uint64)
    selectors = (words >> 60).astype(np.uint8)
    word_starts = arrays.offsets(_COUNTS[selectors])
    values = np.zeros(word_starts[-1], np.uint64)
    for selector in range(2, 16):
        word_indices = np.flatnonzero(selectors == selector)
        width = _WIDTHS[selector]
        value_offsets = word_starts[word_indices]
        payload = words[word_indices]
        for slot in range(_COUNTS[selector]):
            values[slot:][value_offsets] = payload >> slot * width & (1 << width) - 1
    values[values == _ESCAPE] = encoded.escapes[
        encoded.escape_offsets[start_block] : encoded.escape_offsets[end_block]
    ].view(np.uint64)
    return values


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return, for each start position, the selector that packs the most values without crossing a block boundary.

    If a selector fits, all higher ones do too, so the best selector equals the number that do not fit.
    """
    n_blocks = -(-len(values) // BLOCK_VALUES)
    selectors = np.full((n_blocks, BLOCK_VALUES), 15, np.uint8)
    fits_width = np.zeros(selectors.size, bool)
    clipped = np.minimum(values, 1 << 30).astype(np.uint32)
    for count, width in zip(_COUNTS[-2::-1].tolist(), _WIDTHS[-2::-1]):
        fits_width[: len(values)] = clipped < 1 << width
        window_fits = fits_width.reshape(selectors.shape)
        n_covered = 1
        while n_covered < count:
            step = min(n_covered, count - n_covered)
            window_fits = window_fits[:, :-step] & window_fits[:, step:]
            n_covered = n_covered + step
        if not window_fits.any():
            break
        selectors[:, : window_fits.shape[1]] -= window_fits.view(np.uint8)
    return selectors.ravel()
