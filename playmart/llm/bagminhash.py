"""BagMinHash signatures, whose registers match with probability equal to the weighted Jaccard similarity.

Each element has one rate-1 Poisson process per integer unit of weight, and each point of a
process is assigned to a random register. A register stores the earliest point among the
processes covered by the bag's weights. The processes form a tree: a range of weight levels samples
its first point at their combined rate, and is split only if that point is early enough to affect
the signature (Ertl, "BagMinHash: minwise hashing algorithm for weighted sets", KDD 2018).
"""

from __future__ import annotations

import hashlib
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playmart.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    run_offsets,
    concat_ranges,
)
from playmart.llm.hashing import (
    GOLDEN_RATIO_64,
    PrefixHashes,
    find_words,
    mix64,
    hash_ngrams,
)

# Times are fixed-point integers, so sums do not depend on the order of addition.
_TICK_BITS = 40
_MAX_TIME = np.iinfo(np.int64).max

# Scripts written without spaces, and a lower bound on the UTF-8 lead byte of their characters.
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
_UNSPACED_LEAD = 0xE0

# Longer words can be crafted to collide under any polynomial hash modulo 2^64.
_SHORT_WORD_BYTES = 64


class Bags(NamedTuple):
    """The distinct elements of ``count`` multisets and their integer weights, sorted by bag."""

    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray
    count: int


class _PoissonProcesses(NamedTuple):
    """Combined processes for a bag entry's weight levels in ``(low, low + levels]``, with first arrival times."""

    entry: np.ndarray
    low: np.ndarray
    levels: np.ndarray
    time: np.ndarray

    def where(self, mask: np.ndarray) -> _PoissonProcesses:
        indices = np.flatnonzero(mask)
        return _PoissonProcesses(*(column[indices] for column in self))


def build_shingle_bags(texts: pa.Array, words_per_shingle: int) -> Bags:
    """Build a bag of lowercased word shingles per text. A text with too few words becomes a single shingle.

    In scripts written without spaces, each character counts as a word.
    """
    lowercased = RaggedArray.of(pc.utf8_lower(texts))
    if lowercased.values.max(initial=0) >= _UNSPACED_LEAD:
        lowercased = RaggedArray.of(
            pc.replace_substring_regex(pc.utf8_lower(texts), _UNSPACED, r" \1 ")
        )
    words = find_words(lowercased)
    hashes = mix64(PrefixHashes(lowercased.values).between(words.starts, words.ends))
    for word_idx in np.flatnonzero(words.ends - words.starts > _SHORT_WORD_BYTES):
        word_bytes = lowercased.values[words.starts[word_idx] : words.ends[word_idx]]
        hashes[word_idx] = int.from_bytes(
            hashlib.blake2b(word_bytes, digest_size=8).digest()
        )
    shingles, bag_ids = hash_ngrams(hashes, words.owners, words_per_shingle)

    word_counts = np.bincount(words.owners, minlength=lowercased.count)
    short_ids = np.flatnonzero(word_counts < words_per_shingle)
    short_hashes = np.zeros(len(short_ids), np.uint64)
    for pos in range(words_per_shingle - 1):
        active = word_counts[short_ids] > pos
        short_hashes[active] = mix64(
            short_hashes[active]
            + hashes[lengths_to_offsets(word_counts)[short_ids[active]] + pos]
        )
    shingles = np.append(shingles, short_hashes)
    bag_ids = np.append(bag_ids, short_ids)

    order = np.argsort((bag_ids << 44) | (shingles >> np.uint64(20)).view(np.int64))
    shingles = shingles[order]
    bag_ids = bag_ids[order]
    offsets = run_offsets(bag_ids, shingles)
    return Bags(
        bag_ids[offsets[:-1]],
        shingles[offsets[:-1]],
        np.diff(offsets),
        lowercased.count,
    )


def compute_signatures(bags: Bags, num_registers: int) -> np.ndarray:
    """Compute a signature of ``num_registers`` registers for each bag.

    Points are generated only up to a time cutoff by which a bag has most likely filled all its
    registers. Bags that have not are retried with double the cutoff, so it never affects the result.
    """
    registers = np.full((bags.count, num_registers), _MAX_TIME)
    total_weights = np.bincount(bags.owners, bags.weights, bags.count)
    cutoffs = (
        num_registers
        * (math.log(num_registers) + 3)
        * 2.0**_TICK_BITS
        / np.maximum(total_weights, 1)
    ).astype(np.int64)
    while len(bags.owners):
        _update_registers(
            bags, _generate_first_points(bags, cutoffs[bags.owners]), cutoffs, registers
        )
        unfilled = (registers == _MAX_TIME).any(axis=1)[bags.owners]
        bags, cutoffs = (
            Bags(*(column[unfilled] for column in bags[:3]), bags.count),
            2 * cutoffs,
        )
    return registers


def _generate_first_points(bags: Bags, cutoffs: np.ndarray) -> _PoissonProcesses:
    """Split the ranges (0, 1], (1, 2], (2, 4], ... into the single levels whose first point is within the cutoff."""
    num_ranges = np.frexp(bags.weights - 1)[1].astype(np.int64) + 1
    entry = np.repeat(np.arange(len(num_ranges)), num_ranges)
    depth = concat_ranges(np.zeros_like(num_ranges), num_ranges)
    low = (1 << depth) >> 1
    levels = np.maximum(low, 1)
    active = _PoissonProcesses(
        entry,
        low,
        levels,
        _exponential_wait_times(_derive_seeds(bags, entry, low, levels)) // levels,
    )
    leaves = []
    while len(active.entry):
        active = active.where(
            (active.time <= cutoffs[active.entry])
            & (active.low < bags.weights[active.entry])
        )
        leaves.append(active.where(active.levels == 1))
        entry, low, levels, time = active.where(active.levels > 1)

        # One half inherits the point. The other has no arrivals yet and is memoryless, so it restarts from this time.
        half = levels >> 1
        in_upper = (
            mix64(_derive_seeds(bags, entry, low, levels) + GOLDEN_RATIO_64)
            & np.uint64(1)
        ).astype(np.int64)
        sibling_low = low + (1 - in_upper) * half
        restarted = _PoissonProcesses(
            entry,
            sibling_low,
            half,
            time
            + _exponential_wait_times(_derive_seeds(bags, entry, sibling_low, half))
            // half,
        )
        active = _PoissonProcesses(
            *map(
                np.append,
                _PoissonProcesses(entry, low + in_upper * half, half, time),
                restarted,
            )
        )
    return _PoissonProcesses(*map(np.concatenate, zip(*leaves)))


def _update_registers(
    bags: Bags, leaves: _PoissonProcesses, cutoffs: np.ndarray, registers: np.ndarray
) -> None:
    """Update registers in place with each leaf's points up to the cutoff, sampled in batches of the expected count."""
    num_registers = registers.shape[1]
    bag_ids = bags.owners[leaves.entry]
    times = leaves.time
    rng_states = _derive_seeds(bags, *leaves[:3]) + GOLDEN_RATIO_64
    while len(times):
        counts = ((cutoffs[bag_ids] - times) >> _TICK_BITS) + 1
        offsets = lengths_to_offsets(counts)
        leaf_idx = np.repeat(np.arange(len(counts)), counts)
        draws = mix64(
            rng_states[leaf_idx]
            + (np.arange(len(leaf_idx)) - offsets[leaf_idx]).view(np.uint64)
            * GOLDEN_RATIO_64
        )
        elapsed = lengths_to_offsets(_exponential_wait_times(draws))
        points = (times - elapsed[offsets[:-1]])[leaf_idx] + elapsed[:-1]
        register_idx = bag_ids[leaf_idx] * num_registers + (
            (draws & np.uint64(0xFFFFFF)).view(np.int64) * num_registers >> 24
        )
        np.minimum.at(
            registers.reshape(-1),
            register_idx,
            np.where(points <= cutoffs[bag_ids][leaf_idx], points, _MAX_TIME),
        )

        times = times + np.diff(elapsed[offsets])
        rng_states = rng_states + counts.view(np.uint64) * GOLDEN_RATIO_64
        active = times <= cutoffs[bag_ids]
        bag_ids = bag_ids[active]
        times = times[active]
        rng_states = rng_states[active]


def _derive_seeds(
    bags: Bags, entry: np.ndarray, low: np.ndarray, levels: np.ndarray
) -> np.ndarray:
    """Seed each process from only its element and level range, so its points are the same in every bag."""
    return mix64(
        bags.elements[entry] + ((low << 32) | levels).view(np.uint64) * GOLDEN_RATIO_64
    )


def _exponential_wait_times(draws: np.ndarray) -> np.ndarray:
    """Convert the upper 40 bits of each draw to a fixed-point exponential waiting time with mean 1."""
    uniform = ((draws >> np.uint64(24)).view(np.int64) + 0.5) * 2.0**-40
    return (np.log(uniform) * -(2.0**_TICK_BITS)).astype(np.int64)
