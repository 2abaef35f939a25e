"""Utilities for ragged arrays: many short sequences stored contiguously in one buffer."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa


class RaggedArray(NamedTuple):
    """Variable-length rows in a flat array, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, array: pa.Array | pa.ChunkedArray, dtype=np.uint8) -> RaggedArray:
        """Build from an Arrow string or binary array, viewing its bytes as ``dtype``. Nulls become empty rows."""
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        if not len(array):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        array = array.cast(pa.large_binary())
        array = array.fill_null(b"") if array.null_count else array
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def cut_from(
        cls, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> RaggedArray:
        """Build by copying slices of ``values``, which may overlap."""
        return cls(values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths))

    @property
    def count(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(self.count), self.lengths)

    def at(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, indices: np.ndarray | pa.Array) -> RaggedArray:
        """Select the rows at the given indices."""
        return RaggedArray.of(self.as_binary().take(indices), self.values.dtype)

    def joined(self, group_offsets: np.ndarray) -> RaggedArray:
        """Concatenate the rows between consecutive ``group_offsets`` into one row per group."""
        return RaggedArray(self.values, self.offsets[group_offsets])

    def as_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one element per row."""
        values = np.ascontiguousarray(self.values)
        offsets = self.offsets.astype(np.int64) * values.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.view(np.uint8))]
        return pa.Array.from_buffers(pa.large_binary(), self.count, buffers)

    def as_lists(self) -> pa.Array:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where any key differs from its previous value."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal keys."""
    return np.append(np.flatnonzero(is_run_start(*keys)), len(keys[0]))


def group_by_key(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, RaggedArray]:
    """Return the sorted distinct keys and the values grouped by key."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    offsets = run_offsets(keys)
    return keys[offsets[:-1]], RaggedArray(values[order], offsets)


def count_pairs(
    row_ids: np.ndarray, items: np.ndarray, item_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (row id, item) pairs and their counts. Items must be below ``2 ** item_bits``."""
    pairs = np.sort((row_ids.astype(np.int64) << item_bits) | items.astype(np.int64))
    offsets = run_offsets(pairs)
    distinct = pairs[offsets[:-1]]
    return distinct >> item_bits, distinct & ((1 << item_bits) - 1), np.diff(offsets)


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length numeric Arrow lists to a float64 matrix with one row per list."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy().astype(np.float64).reshape(len(lists), -1)
