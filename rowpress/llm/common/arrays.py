"""NumPy utilities for ragged lists, stored as a flat array of values and an array of list lengths."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.view(np.uint64)
    values = values ^ values >> 30
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def row_hashes(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Hash each row of equal-length 64-bit columns."""
    hashes = mix64(columns[0])
    for column in columns[1:]:
        hashes = mix64(hashes + GOLDEN_RATIO_64 + column.view(np.uint64))
    return hashes


def hash_to_bucket(hashes: np.ndarray, n: int) -> np.ndarray:
    """Map each hash to a bucket in ``[0, n)`` using its upper 32 bits."""
    return ((hashes >> 32) * np.uint64(n) >> 32).view(np.int64)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` for the given starts and lengths."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def list_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each list, returning zero for empty lists. For booleans, count the true values."""
    sums = np.zeros(len(lengths), np.int64 if values.dtype == bool else values.dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, offsets(lengths)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first element and wherever a value differs from the previous one."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def find_runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable argsort of integers, using a much faster radix or packed value-index sort when they fit."""
    bits = len(values).bit_length()
    magnitude = max(int(values.max(initial=0)), -int(values.min(initial=0)))
    if magnitude < 1 << 15:
        return np.argsort(values.astype(np.int16), kind="stable")
    if magnitude.bit_length() + bits > 63:
        return np.argsort(values, kind="stable")
    return np.sort(values << bits | np.arange(len(values))) & (1 << bits) - 1


def first_occurrence_indices(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return the index of the first occurrence of each row of 64-bit columns.

    Each row is compared with the first row in its hash table slot. Collisions are resolved by
    rehashing only the mismatched rows with a different hash, so the result is exact.
    """
    columns = [column.view(np.uint64) for column in columns]
    first_indices, pending = _probe_hash_slots(columns, _multiplicative_hashes(columns))
    while len(pending):
        remaining = [column[pending] for column in columns]
        matches, collisions = _probe_hash_slots(
            remaining,
            row_hashes([remaining[0] + np.uint64(len(pending)), *remaining[1:]]),
        )
        first_indices[pending] = pending[matches]
        pending = pending[collisions]
    return first_indices


def assign_group_ids(first_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's first row index and each row's group ID, given :func:`first_occurrence_indices` output."""
    is_first = first_indices == np.arange(len(first_indices))
    return np.flatnonzero(is_first), (np.cumsum(is_first) - 1)[first_indices]


def distinct(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct row, in input order, and each row's group ID."""
    return assign_group_ids(first_occurrence_indices(columns))


def group_sums(group_ids: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum the values by group, preserving their dtype."""
    sums = np.zeros(n_groups, values.dtype)
    np.add.at(sums, group_ids, values)
    return sums


def sum_by_key(columns: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Group by the first column and return its distinct values with the sums of the other columns."""
    unique_indices, group_ids = distinct(columns[:1])
    return [
        columns[0][unique_indices],
        *(group_sums(group_ids, values, len(unique_indices)) for values in columns[1:]),
    ]


def find_rows(table: Sequence[np.ndarray], queries: Sequence[np.ndarray]) -> np.ndarray:
    """Return each query row's index among the distinct rows of ``table``, or -1. Both are lists of 64-bit columns."""
    size = len(table[0])
    bits = max(len(table[0]).bit_length() + 1, 16)
    if not size:
        return np.full(len(queries[0]), -1)
    slots, query_slots = (
        (_multiplicative_hashes(rows) >> 64 - bits).view(np.int64)
        for rows in (table, queries)
    )
    slot_to_row = np.full(1 << bits, -1, np.int32)
    slot_to_row[slots] = np.arange(size, dtype=np.int32)
    indices = slot_to_row.take(query_slots).astype(np.int64)
    is_mismatch = reduce(
        or_,
        (
            column.take(indices) != query
            for column, query in zip(table, queries, strict=True)
        ),
    )
    # Resolve hash collisions by searching all table rows that map to the affected slots.
    unresolved = np.flatnonzero(is_mismatch & (indices >= 0))
    has_collision = np.zeros(1 << bits, bool)
    has_collision[query_slots[unresolved]] = True
    candidates = np.flatnonzero(has_collision.take(slots))
    first_indices = first_occurrence_indices(
        [
            np.append(column[candidates], query[unresolved])
            for column, query in zip(table, queries)
        ]
    )
    indices[unresolved] = np.append(candidates, -1)[
        np.minimum(first_indices[len(candidates) :], len(candidates))
    ]
    return indices


def find_sorted(table: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query value in a small sorted array, or -1 if it is missing."""
    if not len(table):
        return np.full(len(queries), -1)
    indices = np.minimum(np.searchsorted(table, queries), len(table) - 1)
    return np.where(table[indices] == queries, indices, -1)


def sort_and_deduplicate_lists(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each list, returning the new values and lengths."""
    values, bounds = values.copy(), offsets(lengths)
    for segment in np.split(values, bounds[1:-1]):
        segment.sort()
    is_first = changes(values)
    is_first[bounds[:-1][lengths > 0]] = True
    return values[is_first], list_sums(is_first, lengths)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Convert ragged lists to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Convert ragged lists to an Arrow binary array, which Spark transfers as opaque bytes."""
    bounds = pa.array(offsets(lengths) * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, bounds, pa.py_buffer(values.tobytes())]
    )


def column_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of a string or binary column and each value's length. Nulls are treated as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(0, np.int64)
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(column) + 1, 8 * column.offset)
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], np.diff(bounds)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the little-endian 64-bit word at each byte offset, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def _multiplicative_hashes(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a multiplicative hash of each row. Only the high bits are well distributed."""
    hashes = columns[0].view(np.uint64) * GOLDEN_RATIO_64
    for column in columns[1:]:
        hashes += column.view(np.uint64)
        hashes *= _MULTIPLIERS[0]
    return hashes


def _probe_hash_slots(
    columns: Sequence[np.ndarray], hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the first row in each row's hash slot, and the indices of rows that differ from it."""
    bits = len(hashes).bit_length() + 1
    slots = (hashes >> 64 - bits).view(np.int64)
    table = np.full(1 << bits, len(hashes), np.uint32)
    np.minimum.at(table, slots, np.arange(len(hashes), dtype=np.uint32))
    first_indices = table.take(slots).astype(np.int64)
    return first_indices, np.flatnonzero(
        reduce(or_, (column.take(first_indices) != column for column in columns))
    )
