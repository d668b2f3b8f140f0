"""Shuffle per-token or per-byte integer records without the overhead of one Spark row per record.

Each task splits its input into *blocks*. A block's records for the same *shard* are batched into one
row, called a *message*. Spark shuffles and groups the messages, and each shard is sized to fit in a task.
Records are two-dimensional int64 arrays with one row per field. Callers pre-aggregate each block by
key, so even a hot key contributes only one record per block to its shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, when

from rowpress.llm.common import arrays
from rowpress.llm.common.words import blocks

MESSAGE_SCHEMA = "shard long, block long, size long, plain binary, packed binary"
RECORDS_PER_SHARD = 750_000

# Messages with fewer records are not worth compressing. They are sliced from a single buffer instead.
_COMPRESSION_THRESHOLD = 32

Fields = Sequence[np.ndarray]


def shard_count(n_records: int, shard_records: int) -> int:
    """Return the number of shards to use for ``n_records``, given a target of ``shard_records`` per shard."""
    return n_records // shard_records + 1


def encode_messages(
    records: Fields,
    sizes: Sequence[int],
    shard: np.ndarray | int,
    block: np.ndarray | int,
) -> pa.Table:
    """Serialize records into consecutive messages of the given sizes.

    A packed message has a header listing the non-zero byte planes, followed by those planes compressed.
    """
    fields = [_as_int64(field) for field in records]
    sizes = np.asarray(sizes, np.int64)
    is_short = sizes < _COMPRESSION_THRESHOLD
    bounds = arrays.offsets(sizes)
    plain_indices = arrays.ranges(bounds[:-1][is_short], sizes[is_short])
    plain = arrays.to_binary_array(
        np.stack([field[plain_indices] for field in fields], axis=1),
        is_short * sizes * len(fields),
    )
    plane_ids = np.flatnonzero(
        np.array([np.bitwise_or.reduce(field) for field in fields], "<i8").view(
            np.uint8
        )
    )
    planes = np.empty((len(plane_ids), bounds[-1]), np.uint8)
    for plane, plane_id in zip(planes, plane_ids):
        plane[:] = fields[plane_id // 8].view(np.uint8)[plane_id % 8 :: 8]
    header = bytes([len(plane_ids), *plane_ids])
    compress = zstandard.ZstdCompressor(level=1).compress
    packed = [None] * len(sizes)
    for i in np.flatnonzero(~is_short):
        packed[i] = header + compress(
            planes[:, bounds[i] : bounds[i + 1]].copy().tobytes()
        )
    routing_columns = {
        "shard": shard + np.zeros_like(sizes),
        "block": block + np.zeros_like(sizes),
    }
    return pa.table(
        {
            **routing_columns,
            "size": sizes,
            "plain": plain,
            "packed": pa.array(packed, pa.binary()),
        }
    )


def decode_messages(messages: pa.Table, n_fields: int) -> np.ndarray:
    """Deserialize messages into records, preserving their order."""
    sizes = messages["size"].to_numpy()
    is_short = sizes < _COMPRESSION_THRESHOLD
    bounds = arrays.offsets(sizes)
    planes = np.zeros((8 * n_fields, bounds[-1]), np.uint8)
    used_plane_ids = set()
    decompress = zstandard.ZstdDecompressor().decompress
    for i, packed in zip(
        np.flatnonzero(~is_short), messages["packed"].drop_null().to_pylist()
    ):
        plane_ids = list(packed[1 : 1 + packed[0]])
        payload = np.frombuffer(decompress(packed[1 + packed[0] :]), np.uint8)
        planes[plane_ids, bounds[i] : bounds[i + 1]] = payload.reshape(
            len(plane_ids), sizes[i]
        )
        used_plane_ids.update(plane_ids)
    records = np.zeros((n_fields, bounds[-1]), "<i8")
    for plane_id in used_plane_ids:
        records[plane_id // 8].view(np.uint8)[plane_id % 8 :: 8] = planes[plane_id]
    plain = np.frombuffer(arrays.column_bytes(messages["plain"])[0], "<i8")
    records[:, arrays.ranges(bounds[:-1][is_short], sizes[is_short])] = plain.reshape(
        -1, n_fields
    ).T
    return records


def route_to_shards(records: Fields, shards: np.ndarray, block: int = 0) -> pa.Table:
    """Batch records into one message per destination shard."""
    order = arrays.stable_argsort(shards)
    starts, sizes = arrays.find_runs(arrays.changes(shards[order]))
    return encode_messages(
        [field[order] for field in records], sizes, shards[order[starts]], block
    )


def route_with_salting(
    records: Fields, shards: np.ndarray, n_shards: int, sender_id: int
) -> pa.Table:
    """Like :func:`route_to_shards`, for records that need not be co-located, such as lookups in a stored table.

    Skewed shards are salted in proportion to their load; see :func:`map_salted_shards`.
    """
    messages = route_to_shards(records, shards)
    n_salts = (messages["size"].to_numpy() - 1) * n_shards // (2 * len(shards) + 1) + 1
    salts = arrays.hash_to_bucket(
        arrays.row_hashes(
            [messages["shard"].to_numpy(), np.full(len(messages), sender_id)]
        ),
        n_salts,
    )
    return messages.set_column(1, "block", [salts])


def pack_arrays(parts: Fields, block: int) -> pa.Table:
    """Encode arrays of any length as block-local messages, marked by negative shard IDs."""
    return pa.concat_tables(
        encode_messages([part], [len(part)], -1 - i, block)
        for i, part in enumerate(parts)
    )


def unpack_arrays(messages: pa.Table, n_arrays: int | None = None) -> list[np.ndarray]:
    """Decode the arrays from the single :func:`pack_arrays` result in ``messages``, or only the first ``n_arrays``."""
    parts = messages.filter(pc.less(messages["shard"], 0)).sort_by(
        [("shard", "descending")]
    )
    return [
        decode_messages(parts.slice(i, 1), 1)[0] for i in range(n_arrays or len(parts))
    ]


def numbered(items: Iterable) -> Iterator[tuple[int, object]]:
    """Enumerate the current task's blocks with IDs that are unique across partitions."""
    return enumerate(items, TaskContext.get().partitionId() << 32)


def for_each(
    sent: DataFrame,
    key: str,
    work: Callable[[int, pa.Table], pa.Table],
    schema: str,
    n_tasks: int | None = None,
) -> DataFrame:
    """Apply ``work(key_value, messages)`` to each ``shard`` or ``block`` group. By default Spark chooses ``n_tasks``."""
    grouped = _group_messages(sent, [key], n_tasks)
    return grouped.applyInArrow(
        lambda messages: work(messages[key][0].as_py(), messages), schema
    )


def map_stored_blocks(
    stored_blocks: DataFrame, work: Callable[[int, pa.Table], pa.Table]
) -> DataFrame:
    """Map each single-message block to new messages with ``work(block_id, message)``, without a shuffle."""

    def process_partition(batches):
        for row in (
            pa.table(batch[i : i + 1]) for batch in batches for i in range(len(batch))
        ):
            yield from work(row["block"][0].as_py(), row).to_batches()

    return stored_blocks.mapInArrow(process_partition, MESSAGE_SCHEMA)


def map_salted_shards(
    sent: DataFrame, work: Callable[[int, int, pa.Table], pa.Table], n_tasks: int
) -> DataFrame:
    """Map each salted shard to new messages with ``work(shard, sender_id, messages)``, using a unique ``sender_id``."""

    def process_salted_shard(messages):
        shard = messages["shard"][0].as_py()
        salt = messages["block"][0].as_py()
        return work(shard, (salt << 32) + shard, messages)

    return _group_messages(sent, ["shard", "block"], n_tasks).applyInArrow(
        process_salted_shard, MESSAGE_SCHEMA
    )


def map_text_blocks(
    texts: DataFrame, work: Callable[[int, pa.RecordBatch], pa.Table]
) -> DataFrame:
    """Map each block of texts to messages with ``work(block_id, block)``.

    Each partition is sorted first, so a retried task produces the same blocks as the original attempt.
    """

    def process_partition(batches):
        for block_id, block in numbered(blocks(batches)):
            yield from work(block_id, block).to_batches()

    return texts.sortWithinPartitions(*texts.columns).mapInArrow(
        process_partition, MESSAGE_SCHEMA
    )


def build_requests(
    records: Fields, shards: np.ndarray, block: int, context: Fields
) -> pa.Table:
    """Build a block's requests for :func:`process_requests`, with the context needed to handle the responses."""
    return pa.concat_tables(
        [
            route_to_shards(records, shards, block),
            pack_arrays([shards, *context], block),
        ]
    )


def process_requests(
    requests: DataFrame,
    field_counts: tuple[int, int],
    respond: Callable[[int, np.ndarray], Fields],
    finalize: Callable[[int, list[np.ndarray], np.ndarray], pa.Table],
    schema: str,
    n_tasks: int | None = None,
) -> DataFrame:
    """Perform a two-shuffle join by routing requests to their shards and responses back to their blocks.

    ``respond(shard, records)`` returns one response per request. ``finalize(block, context, responses)`` receives
    them in request order. ``field_counts`` holds the number of fields in a request and in a response.
    """

    def process_shard(messages):
        shard = messages["shard"][0].as_py()
        if shard < 0:
            return messages
        messages = messages.sort_by("block")
        responses = respond(shard, decode_messages(messages, field_counts[0]))
        return encode_messages(
            responses, messages["size"].to_numpy(), shard, messages["block"].to_numpy()
        )

    def process_block(block, messages):
        shards, *context = unpack_arrays(messages)
        responses = np.empty((field_counts[1], len(shards)), np.int64)
        response_messages = messages.filter(
            pc.greater_equal(messages["shard"], 0)
        ).sort_by("shard")
        responses[:, arrays.stable_argsort(shards)] = decode_messages(
            response_messages, field_counts[1]
        )
        return finalize(block, context, responses)

    grouped = _group_messages(
        requests, ["shard", when(col("shard") < 0, col("block"))], n_tasks
    )
    return for_each(
        grouped.applyInArrow(process_shard, MESSAGE_SCHEMA),
        "block",
        process_block,
        schema,
        n_tasks,
    )


def with_frequencies(
    texts: DataFrame,
    n_shards: int,
    extract_hashes: Callable[[pa.RecordBatch], tuple[np.ndarray, Fields]],
    finalize: Callable[[list[np.ndarray], np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Compute the corpus-wide frequency of every hash in each block.

    ``extract_hashes(block)`` returns the hashes and a context. ``finalize(context, counts, hash_ids)`` receives
    each hash's count and, for counts above 1, a compact ID that is consistent across blocks. Only 32 hash bits
    are shuffled besides the shard ID, so a few hashes in ten thousand collide and share an ID and count.
    Counts are therefore upper bounds, and a count of 1 is exact.
    """

    def build_count_requests(block_id, block):
        hashes, context = extract_hashes(block)
        first_indices = arrays.first_occurrence_indices([hashes])
        unique_indices, group_ids = arrays.assign_group_ids(first_indices)
        records = [hashes[unique_indices] & 0xFFFFFFFF, np.bincount(group_ids) - 1]
        return build_requests(
            records,
            arrays.hash_to_bucket(hashes[unique_indices], n_shards),
            block_id,
            [encode_group_offsets(first_indices), *context],
        )

    def count_hashes(shard, records):
        unique_indices, group_ids = arrays.distinct(records[:1])
        n_duplicates = (
            arrays.group_sums(group_ids, records[1] + 1, len(unique_indices)) - 1
        )
        hash_ids = (np.cumsum(n_duplicates > 0) * n_shards + shard) * (n_duplicates > 0)
        return [n_duplicates[group_ids], hash_ids[group_ids]]

    def finalize_block(_, context, responses):
        group_ids = decode_group_ids(context[0])
        return finalize(
            context[1:], responses[0][group_ids] + 1, responses[1][group_ids]
        )

    return process_requests(
        map_text_blocks(texts, build_count_requests),
        (2, 2),
        count_hashes,
        finalize_block,
        schema,
    )


def encode_group_offsets(first_indices: np.ndarray) -> np.ndarray:
    """Encode :func:`arrays.first_occurrence_indices` output as backward offsets, which compress well in a context."""
    return np.arange(len(first_indices)) - first_indices


def decode_group_ids(group_offsets: np.ndarray) -> np.ndarray:
    """Decode each row's group ID from the output of :func:`encode_group_offsets`."""
    return arrays.assign_group_ids(np.arange(len(group_offsets)) - group_offsets)[1]


def _group_messages(
    sent: DataFrame, keys: Sequence[str | Column], n_tasks: int | None
) -> GroupedData:
    return (sent.repartition(n_tasks, *keys) if n_tasks else sent).groupBy(*keys)


def _as_int64(field: np.ndarray) -> np.ndarray:
    """Convert to int64, reinterpreting the bits of 8-byte values and casting narrower integers."""
    return (
        np.ascontiguousarray(field).view("<i8")
        if field.itemsize == 8
        else field.astype("<i8")
    )
