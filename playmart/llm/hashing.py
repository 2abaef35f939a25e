"""Vectorized 64-bit hashing of substrings, words and word n-grams over chunks of text."""

from __future__ import annotations

import functools
from typing import NamedTuple

import numpy as np

from playmart.llm.arrays import RaggedArray

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Any odd base has an inverse modulo 2^64.
BASE = 0xD6E8FEB86659FD93
_POWER_CACHE_SIZE = 1 << 21

# Character class of each byte. All non-ASCII bytes are treated as letters.
SPACE, LETTER, MARK = 0, 1, 2
BYTE_KINDS = np.array(
    [
        (
            SPACE
            if bytes([b]).isspace()
            else LETTER if b > 127 or bytes([b]).isalnum() else MARK
        )
        for b in range(256)
    ],
    np.uint8,
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


class PrefixHashes:
    """Polynomial prefix hashes modulo 2^64, for hashing any substring in constant time."""

    def __init__(self, values: np.ndarray, base: int = BASE):
        size = len(values)
        powers, self._inverses = (
            _get_cached_powers()
            if base == BASE and size < _POWER_CACHE_SIZE
            else _compute_powers(base, size + 1)
        )
        self._sums = np.zeros(size + 1, np.uint64)
        terms = self._sums[1:]
        np.add(values, np.uint64(1), out=terms)
        terms *= powers[:size]
        np.cumsum(terms, out=terms)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]

    def sliding(self, width: int) -> np.ndarray:
        """Return the rolling hash of every substring of length ``width``, indexed by start offset."""
        sums = self._sums[width:] - self._sums[:-width]
        return sums * self._inverses[: len(sums)]


class Words(NamedTuple):
    """Byte offsets of the words in a chunk, and the index of each word's source text (``owners``)."""

    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray

    def where(self, selection: np.ndarray) -> Words:
        return Words(*(column[selection] for column in self))


def find_words(texts: RaggedArray, split_marks: bool = False) -> Words:
    """Tokenize on ASCII whitespace. With ``split_marks``, each run of punctuation is a separate word."""
    return find_runs(
        texts,
        (BYTE_KINDS if split_marks else np.minimum(BYTE_KINDS, LETTER)).take(
            texts.values
        ),
    )


def find_runs(texts: RaggedArray, byte_classes: np.ndarray) -> Words:
    """Find runs of consecutive bytes with the same character class, excluding whitespace."""
    is_boundary = np.ones(len(byte_classes) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    non_space_runs = np.flatnonzero(byte_classes[boundaries[:-1]])
    starts = boundaries[non_space_runs]
    text_indices = np.repeat(
        np.arange(texts.count), np.diff(np.searchsorted(starts, texts.offsets))
    )
    return Words(starts, boundaries[non_space_runs + 1], text_indices)


def hash_ngrams(
    hashes: np.ndarray, text_indices: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every n-gram that does not cross a text boundary."""
    count = max(len(hashes) - n + 1, 0)
    ngram_hashes = np.full(count, n, np.uint64)
    for offset in range(n):
        ngram_hashes = ngram_hashes * GOLDEN_RATIO_64 + hashes[offset : offset + count]
    is_same_text = text_indices[:count] == text_indices[n - 1 : n - 1 + count]
    return mix64(ngram_hashes[is_same_text]), text_indices[:count][is_same_text]


def _compute_powers(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(
        np.cumprod(np.full(count, factor, np.uint64))
        for factor in (base, pow(base, -1, 1 << 64))
    )


@functools.cache
def _get_cached_powers() -> tuple[np.ndarray, np.ndarray]:
    return _compute_powers(BASE, _POWER_CACHE_SIZE)
