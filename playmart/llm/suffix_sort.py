"""Sparse suffix sorting using mergesort with logarithmic-time comparisons.

Prefix hashes test substring equality in constant time, so a binary search finds the longest
common prefix (LCP) of two suffixes, and the next byte determines their order. Hashes can collide,
so the result is verified against the raw bytes and the sort is retried with another base on failure.
Some long strings collide under every base, so the final fallback compares bytes directly.
All merges at the same level are vectorized together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from playmart.llm.arrays import RaggedArray, run_offsets
from playmart.llm.hashing import BASE, GOLDEN_RATIO_64, PrefixHashes

_HASH_BASES = (BASE, int(GOLDEN_RATIO_64))


class Suffixes:
    """Hash-based comparator for the suffixes of ``data`` that begin at ``starts``, truncated to ``lengths``."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        base: int = BASE,
    ):
        self._longest = int(lengths.max(initial=0))
        self._data = np.append(data, np.zeros(self._longest + 1, np.uint8))
        self._starts = starts
        self._lengths = lengths
        self._hashes = PrefixHashes(data, base)

    def common_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the LCP lengths of suffixes ``a`` and ``b``, assuming no hash collisions."""
        lcp = np.minimum(self._lengths[a], self._lengths[b])
        a, b = self._starts[a], self._starts[b]
        mismatches = np.flatnonzero(
            self._hashes.between(a, a + lcp) != self._hashes.between(b, b + lcp)
        )
        a = a[mismatches]
        b = b[mismatches]
        high = lcp[mismatches]
        low = np.zeros_like(high)
        for _ in range(self._longest.bit_length()):
            mid = (low + high) >> 1
            is_equal = self._hashes.between(a, a + mid) == self._hashes.between(
                b, b + mid
            )
            low = np.where(is_equal, mid, low)
            high = np.where(is_equal, high, mid)
        lcp[mismatches] = low
        return lcp

    def in_order(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        """Return whether suffix ``a`` <= suffix ``b`` for each pair, given their LCP lengths."""
        is_smaller = (
            self._data[self._starts[a] + lcp] < self._data[self._starts[b] + lcp]
        )
        return (lcp == self._lengths[a]) | ((lcp < self._lengths[b]) & is_smaller)

    def confirms(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> bool:
        """Check against the raw bytes that ``lcp`` is correct and suffix ``a`` <= suffix ``b`` for every pair."""
        return bool(
            (self.shared_bytes(a, b) == lcp).all() and self.in_order(a, b, lcp).all()
        )

    def shared_bytes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        windows = sliding_window_view(self._data, self._longest + 1)
        is_mismatch = windows[self._starts[a]] != windows[self._starts[b]]
        is_mismatch[
            np.arange(len(a)), np.minimum(self._lengths[a], self._lengths[b])
        ] = True
        return is_mismatch.argmax(axis=1)


class _LiteralSuffixes(Suffixes):
    common_extension = Suffixes.shared_bytes


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    group_keys: np.ndarray,
    bases: Iterable[int] = _HASH_BASES,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array, sorting within each run of equal ``group_keys``.

    The first entry of each group has an LCP of -1. Hash ``bases`` are tried until the order passes verification.
    """
    indices_by_group = RaggedArray(np.arange(len(starts)), run_offsets(group_keys))
    successors = np.flatnonzero(group_keys[1:] == group_keys[:-1]) + 1
    for comparator in _iter_suffix_comparators(data, starts, lengths, bases):
        order = _mergesort(comparator, indices_by_group)
        lcp = np.full(len(order), -1)
        lcp[successors] = comparator.common_extension(
            order[successors - 1], order[successors]
        )
        if comparator.confirms(
            order[successors - 1], order[successors], lcp[successors]
        ):
            break
    return order, lcp


def _iter_suffix_comparators(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, bases: Iterable[int]
) -> Iterator[Suffixes]:
    yield from (Suffixes(data, starts, lengths, base) for base in bases)
    yield _LiteralSuffixes(data, starts, lengths)


def _mergesort(comparator: Suffixes, indices_by_group: RaggedArray) -> np.ndarray:
    """Sort each group bottom-up, binary searching the left run for each right-run suffix's insertion point."""
    order, width = indices_by_group.values.copy(), 1
    group_positions = indices_by_group.values - np.repeat(
        indices_by_group.offsets[:-1], indices_by_group.lengths
    )
    while len(right := np.flatnonzero(group_positions & width)):
        run_positions = group_positions[right] & (width - 1)
        left_starts = right - run_positions - width
        low = left_starts.copy()
        high = left_starts + width
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) >> 1
            a, b = order[mid], order[right[active]]
            is_ordered = comparator.in_order(a, b, comparator.common_extension(a, b))
            low[active], high[active] = np.where(
                is_ordered, mid + 1, low[active]
            ), np.where(is_ordered, high[active], mid)

        # Keep insertion points non-decreasing; hash collisions could otherwise map two suffixes to the same slot.
        targets = np.maximum.accumulate(low) + run_positions
        merged = np.empty_like(order)
        is_occupied = np.zeros(len(order), bool)
        is_moved = np.zeros(len(order), bool)
        is_occupied[targets] = is_moved[right] = True
        merged[targets], merged[~is_occupied] = order[right], order[~is_moved]
        order, width = merged, 2 * width
    return order
