"""Write a tokenized corpus to Simple-8b files and read it back.

An output folder contains ``part-*.s8b`` files and the Parquet table ``_index``. Read in name order, the files
hold the documents in ascending ``doc_id`` order. The index is written last, so it is also the completion marker.
Each file is a sequence of frames, and no document spans two frames. All numbers are 64-bit little-endian:

    frame = "S8BTOKEN", the lengths of the six arrays, then the arrays:
            document ids, tokens per document, words, word offsets per block, escapes, escape offsets per block
"""

from __future__ import annotations

import os
import uuid
from array import array
from collections.abc import Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from tokenizers import Tokenizer

from rowpress.llm import simple8b
from rowpress.llm.common import arrays
from rowpress.llm.common.frames import (
    arrow_batch_limit,
    shuffle_partitions,
    materialize,
    with_exclusive_prefix_sum,
)
from rowpress.llm.common.memory import release_freed_memory
from rowpress.llm.common.words import blocks, replace_invalid_utf8
from rowpress.storage import (
    Location,
    PathLike,
    resolve_location,
    create_scratch_folder,
    materialize_table,
)

_MAGIC = b"S8BTOKEN"
_N_ARRAYS = 6
_INDEX_DIR = "_index"
_FRAME_INDEX_SCHEMA = (
    "part long, offset long, n_bytes long, n_documents long, n_tokens long"
)
_FRAME_TEXT_BYTES = 4 << 20
_CACHE_BYTES = 64 << 20
_ENCODE_BATCH_SIZE = 1024
_PROBE_TEXT = " It's  a\tprobe,\r\n of 12.5\x0bÉtés.\x0c \u0301 … etc., e.g. we'll...' "


class _Encoder:
    """Encodes texts as token ids, caching the ids per distinct word if the tokenizer encodes words independently."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        probe = _PROBE_TEXT + " ".join(
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        ids_per_word = self._encode(_split_words(pa.array([probe])).flatten())
        self.by_word = (
            self._encode(pa.array([probe])).flatten() == ids_per_word.flatten()
        )
        self.memo = pa.schema(
            {"word": pa.string(), "ids": ids_per_word.type}
        ).empty_table()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the token count per text."""
        if not self.by_word:
            return _flatten_with_lengths(self._encode(replace_invalid_utf8(texts)))
        words, text_offsets = _dictionary_encode_words(replace_invalid_utf8(texts))
        release_freed_memory()
        ids = self._recall(words.dictionary).take(words.indices)
        release_freed_memory()
        return _flatten_with_lengths(
            pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        hit_indices = pc.index_in(self.memo["word"], words)
        cached_ids = self.memo["ids"].filter(hit_indices.is_valid())
        hit_indices = hit_indices.drop_null().to_numpy()
        miss_indices = np.flatnonzero(
            np.bincount(hit_indices, minlength=len(words)) == 0
        )
        new_entries = pa.table(
            {
                "word": words.take(miss_indices),
                "ids": self._encode(words.take(miss_indices)),
            }
        )
        if self.memo.nbytes < _CACHE_BYTES:
            self.memo = pa.concat_tables([self.memo, new_entries])
        ids = pa.concat_arrays([*cached_ids.chunks, *new_entries["ids"].chunks])
        return ids.take(arrays.stable_argsort(np.append(hit_indices, miss_indices)))

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        ids, lengths = array("I"), []
        for batch in batched(texts.to_numpy(zero_copy_only=False), _ENCODE_BATCH_SIZE):
            ids_per_text = [
                encoding.ids
                for encoding in self.tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            ids.extend(chain.from_iterable(ids_per_text))
            lengths += map(len, ids_per_text)
        return arrays.to_list_array(np.array(ids, np.uint32), lengths)


def write_tokens(
    docs: DataFrame, path: PathLike, tokenizer_file: str | os.PathLike, end_id: int
) -> DataFrame:
    """Tokenize each text without truncation, append ``end_id``, and write the ids to the unused folder ``path``.

    ``tokenizer_file`` is a definition for the ``tokenizers`` library and must be readable on the driver.
    No special tokens are added, and a null or empty text produces only ``end_id``. Rows with a duplicate
    ``doc_id`` are all written, ordered by text; rows with a null ``doc_id`` are dropped. Returns the
    index, with one row per frame.
    """
    spark = docs.sparkSession
    folder = resolve_location(spark, path).require_unused().make_folder()
    # Python workers retain broadcast values between tasks, so the encoder and its cache are reused too.
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def write_partition(batches):
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = _Encoder(state["definition"])
        yield from _write_part(
            blocks(batches, size=_FRAME_TEXT_BYTES), state["encoder"], end_id, folder
        )

    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    # Range partitioning samples its key columns, so use the text only to sort within partitions.
    partitioned_docs = (
        docs.select(col("doc_id").cast("long"), text)
        .dropna()
        .repartitionByRange("doc_id")
    )
    texts = partitioned_docs.sortWithinPartitions("doc_id", "text")
    with create_scratch_folder(
        spark, "token-frames"
    ) as scratch_folder, arrow_batch_limit(spark, _FRAME_TEXT_BYTES):
        frames = materialize(
            texts.mapInArrow(write_partition, _FRAME_INDEX_SCHEMA), scratch_folder
        )
        broadcast_state.unpersist()
        index = with_exclusive_prefix_sum(
            frames, "start", col("n_tokens"), col("part"), ["offset"]
        )
        return materialize_table(index, folder / _INDEX_DIR)


def read_tokens(spark: SparkSession, path: PathLike) -> DataFrame:
    """Read token files into one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus. ``ids`` holds little-endian unsigned 32-bit
    integers that can be loaded with ``numpy.frombuffer``.
    """
    folder = resolve_location(spark, path)

    def read_frames(batches):
        for frame in (row for batch in batches for row in batch.to_pylist()):
            with _part_file(folder, frame["part"]).open_read() as file:
                doc_ids, lengths, encoded = parse_frame(
                    file.read_at(frame["n_bytes"], frame["offset"])
                )
            ids = arrays.to_binary_array(
                simple8b.decode(encoded).astype("<u4"), lengths
            )
            starts = frame["start"] + arrays.offsets(lengths)[:-1]
            yield pa.record_batch(
                {"doc_id": doc_ids, "start": starts, "n_tokens": lengths, "ids": ids}
            )
        release_freed_memory()

    index = spark.read.schema(f"{_FRAME_INDEX_SCHEMA}, start long").parquet(
        (folder / _INDEX_DIR).uri
    )
    partitioned_index = index.repartition(shuffle_partitions(spark), "part", "offset")
    return partitioned_index.mapInArrow(
        read_frames, "doc_id long, start long, n_tokens long, ids binary"
    )


def parse_frame(frame: bytes) -> tuple[np.ndarray, np.ndarray, simple8b.EncodedBlocks]:
    """Parse a frame into document ids, token counts per document and encoded token ids."""
    values = np.frombuffer(frame, "<i8", len(frame) // 8)
    sizes = values[1 : 1 + _N_ARRAYS]
    body = values[1 + _N_ARRAYS :]
    if (
        not frame.startswith(_MAGIC)
        or len(sizes) < _N_ARRAYS
        or sizes.sum() != len(body)
    ):
        raise ValueError("the token file is cut off or damaged")
    doc_ids, lengths, *encoded = np.split(body, np.cumsum(sizes)[:-1])
    return doc_ids, lengths, simple8b.EncodedBlocks(*encoded)


def _write_part(
    texts: Iterator[pa.RecordBatch], encode: _Encoder, end_id: int, folder: Location
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a temporary file and rename it, so task retries leave one complete, byte-identical file."""
    first_block = next(texts, None)
    if first_block is None:
        return
    part = TaskContext.get().partitionId()
    temp_path = folder / f".{uuid.uuid4().hex}"
    frames = []
    with temp_path.open_write() as file:
        for block in chain([first_block], texts):
            ids, lengths = encode(block["text"])
            ids = np.insert(ids, np.cumsum(lengths), end_id)
            frame_arrays, offset = [
                block["doc_id"].to_numpy(),
                lengths + 1,
                *simple8b.encode(ids),
            ], file.tell()
            file.writelines(
                [
                    _MAGIC,
                    np.array([len(values) for values in frame_arrays], "<i8"),
                    *frame_arrays,
                ]
            )
            sizes = {
                "n_bytes": file.tell() - offset,
                "n_documents": len(block),
                "n_tokens": len(ids),
            }
            frames.append({"part": part, "offset": offset, **sizes})
    temp_path.move_to(_part_file(folder, part))
    yield pa.RecordBatch.from_pylist(frames)


def _part_file(folder: Location, part: int) -> Location:
    return folder / f"part-{part:09d}.s8b"


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, pa.Array]:
    """Return the dictionary-encoded words of all texts, and each text's start offset followed by the final end offset."""
    words_per_text = _split_words(texts)
    return pc.dictionary_encode(words_per_text.flatten()), pa.array(
        arrays.offsets(words_per_text.value_lengths().to_numpy())
    )


def _split_words(texts: pa.Array) -> pa.ListArray:
    """Split on whitespace, and between a letter and a period or comma to avoid caching three variants of each word."""
    data, lengths = arrays.column_bytes(texts)
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    split_points = (
        before_punctuation[(data[before_punctuation] | 0x20) - np.uint8(ord("a")) < 26]
        + 1
    )
    lengths = lengths + np.diff(np.searchsorted(split_points, arrays.offsets(lengths)))
    return pc.ascii_split_whitespace(
        arrays.to_binary_array(np.insert(data, split_points, ord(" ")), lengths).view(
            pa.string()
        )
    )


def _flatten_with_lengths(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)
