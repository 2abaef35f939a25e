"""Best-fit sequence packing of token ids into training matrices.

Only documents longer than a row are split, into full rows and a remainder. Segments are then
assigned, longest first, to the fullest row with enough space, found in logarithmic time using a
segment tree over the rows' free capacities (Ding et al., "Fewer truncations improve language
modeling", ICML 2024). Padding is already negligible with thousands of segments, so each task
packs its own partition, one bounded pool at a time. Only underfilled rows are shuffled and
repacked together, so small partitions do not add padding.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import element_at, spark_partition_id

from playmart.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    run_offsets,
    concat_ranges,
)
from playmart.llm.tasks import chunks, map_partitions, sanitize_utf8
from playmart.llm.tokenization import ENCODING_CHUNK_BYTES, ID_DTYPE, encode
from playmart.llm.vocabulary import Vocabulary
from playmart.storage.scratch import new_scratch_path

POSITION_DTYPE = np.dtype("<u2")

_MATRIX_ROW_SCHEMA = "row_id long, ids binary, positions binary, cu_seqlens array<int>, doc_ids array<long>, starts array<long>"

# A row id is the partition id shifted left by _ROW_BITS, plus a counter. Repacked rows are offset by _REPACKED_IDS.
_ROW_BITS, _REPACKED_IDS = 32, 1 << 62

# Rows whose padding fraction exceeds this threshold are repacked.
_PADDING_TOLERANCE = 1 / 128


class CapacityTree:
    """Segment tree of rows keyed by free capacity. Each node stores the largest row capacity in its subtree."""

    def __init__(self, width: int):
        self._leaves = 1 << width.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._rows: list[list[int]] = [[] for _ in range(self._leaves)]

    def add(self, row: int, capacity: int) -> None:
        self._rows[capacity].append(row)
        self._refresh(capacity)

    def take_best(self, size: int) -> tuple[int, int] | None:
        """Pop the row with the smallest capacity that fits ``size``. Return (row, capacity), or None if none fits."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        capacity = node - self._leaves
        row = self._rows[capacity].pop()
        self._refresh(capacity)
        return row, capacity

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._largest[node] = capacity if self._rows[capacity] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_decreasing(sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each segment a row and an offset. Sizes must be between 1 and ``width``; ties keep their input order."""
    tree, num_rows = CapacityTree(width), 0
    rows, offsets = np.empty((2, len(sizes)), np.int64)
    order = np.argsort(-sizes, kind="stable")
    for segment, size in zip(order.tolist(), sizes[order].tolist()):
        row, capacity = tree.take_best(size) or (num_rows, width)
        num_rows = max(num_rows, row + 1)
        rows[segment], offsets[segment] = row, width - capacity
        tree.add(row, capacity - size)
    return rows, offsets


def pack_matrices(
    documents: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    width: int = 4096,
    pool_tokens: int = 1 << 22,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id`` and pack every token into exactly one matrix row.

    ``ids`` holds ``width`` little-endian 32-bit token ids, padded with ``eos_id``. ``positions`` holds
    ``width`` 16-bit position ids, which restart at 0 for each segment and are 0 in the padding.
    ``cu_seqlens`` holds 0 followed by each segment's end offset. ``doc_ids`` and ``starts`` give each
    segment's source document and its token offset in that document.

    A null or empty text produces only ``eos_id``. Rows with a null or duplicate ``doc_id`` are packed
    normally, and long texts span as many rows as needed. Other columns are dropped, and empty input
    returns no rows.
    """
    if not 0 < width <= 1 << 16:
        raise ValueError("width must be between 1 and 65536")
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def pack(segments: Iterator[pa.RecordBatch], row_id_offset: int) -> Iterator[dict]:
        for pool in _iter_pools(segments, pool_tokens):
            columns = _pack_pool(pool, eos_id, width)
            num_rows = len(columns["ids"])
            yield {
                "row_id": (pool["task"][0].as_py() << _ROW_BITS)
                + row_id_offset
                + np.arange(num_rows),
                **columns,
            }
            row_id_offset += num_rows

    def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        texts = chunks(batches, "text", min(ENCODING_CHUNK_BYTES, pool_tokens))
        return pack(
            (_encode_segments(chunk, broadcast_vocab.value, eos_id) for chunk in texts),
            0,
        )

    def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return pack(
            (_unpack_segments(chunk, width) for chunk in chunks(batches, "ids")),
            _REPACKED_IDS,
        )

    partition_id = spark_partition_id().alias("task")
    packed = map_partitions(
        documents.select("doc_id", sanitize_utf8().alias("text"), partition_id),
        pack_texts,
        _MATRIX_ROW_SCHEMA,
    )
    rows = write_matrices(packed, new_scratch_path(documents.sparkSession))
    is_underfilled = element_at("cu_seqlens", -1) < (1 - _PADDING_TOLERANCE) * width
    underfilled = rows.where(is_underfilled).drop("positions")
    repartitioned = underfilled.repartition(
        max(math.ceil(underfilled.count() * width / pool_tokens), 1), "row_id"
    )
    return rows.where(~is_underfilled).union(
        map_partitions(
            repartitioned.sortWithinPartitions("row_id").select("*", partition_id),
            repack,
            _MATRIX_ROW_SCHEMA,
        )
    )


def write_matrices(rows: DataFrame, output_dir: str) -> DataFrame:
    """Write the output of ``pack_matrices`` to a new Parquet directory and read it back."""
    rows.write.parquet(output_dir, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(output_dir)


def _encode_segments(
    texts: pa.RecordBatch, vocabulary: Vocabulary, eos_id: int
) -> pa.RecordBatch:
    """Encode each document as a single segment with its token ``ids`` and a ``start`` offset of 0."""
    ids = encode(texts["text"], vocabulary)
    ids_with_eos = RaggedArray(
        np.insert(ids.values, ids.offsets[1:], eos_id),
        ids.offsets + np.arange(ids.count + 1),
    )
    encoded = texts.drop_columns("text").append_column("ids", ids_with_eos.as_binary())
    return encoded.append_column("start", pa.repeat(0, len(texts)))


def _unpack_segments(rows: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Extract the segments from packed rows, dropping the padding."""
    cu_seqlens = rows["cu_seqlens"].flatten().to_numpy()
    sizes = np.diff(cu_seqlens)[cu_seqlens[1:] > 0]
    row_indices = rows["starts"].value_parent_indices().to_numpy()
    token_indices = concat_ranges(
        row_indices * width + cu_seqlens[cu_seqlens > 0] - sizes, sizes
    )
    return pa.record_batch(
        {
            "doc_id": rows["doc_ids"].flatten(),
            "task": rows["task"].take(row_indices),
            "ids": RaggedArray(
                RaggedArray.of(rows["ids"], ID_DTYPE).values[token_indices],
                lengths_to_offsets(sizes),
            ).as_binary(),
            "start": rows["starts"].flatten(),
        }
    )


def _iter_pools(
    segments: Iterator[pa.RecordBatch], pool_tokens: int
) -> Iterator[pa.Table]:
    """Buffer a partition's segments into tables of roughly ``pool_tokens`` tokens."""
    buffer, token_count = [], 0
    for batch in segments:
        buffer.append(batch)
        token_count += len(RaggedArray.of(batch["ids"], ID_DTYPE).values)
        if token_count >= pool_tokens:
            yield pa.Table.from_batches(buffer)
            buffer, token_count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _pack_pool(pool: pa.Table, pad_id: int, width: int) -> dict:
    documents = RaggedArray.of(pool["ids"], ID_DTYPE)
    segment_counts = -(-documents.lengths // width)
    doc_indices = np.repeat(np.arange(documents.count), segment_counts)
    starts = concat_ranges(np.zeros_like(segment_counts), segment_counts) * width
    sizes = np.minimum(documents.lengths[doc_indices] - starts, width)
    rows, offsets = best_fit_decreasing(sizes, width)

    row_boundaries = np.arange(rows.max() + 2) * width
    ids = np.full(row_boundaries[-1], pad_id, ID_DTYPE)
    positions = np.zeros(row_boundaries[-1], POSITION_DTYPE)
    token_indices = concat_ranges(rows * width + offsets, sizes)
    ids[token_indices], positions[token_indices] = documents.values, concat_ranges(
        np.zeros_like(sizes), sizes
    )

    order = np.lexsort((offsets, rows))
    list_offsets = run_offsets(rows[order])
    doc_ids = pool["doc_id"].take(doc_indices[order]).combine_chunks()
    return {
        "ids": RaggedArray(ids, row_boundaries).as_binary(),
        "positions": RaggedArray(positions, row_boundaries).as_binary(),
        "cu_seqlens": RaggedArray(
            np.insert((offsets + sizes)[order], list_offsets[:-1], 0),
            list_offsets + np.arange(len(list_offsets)),
        ).as_lists(),
        "doc_ids": pa.ListArray.from_arrays(list_offsets.astype(np.int32), doc_ids),
        "starts": RaggedArray(
            (pool["start"].to_numpy()[doc_indices] + starts)[order], list_offsets
        ).as_lists(),
    }
