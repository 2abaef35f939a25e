"""Byte-pair encoding (BPE) implemented as a transducer with bounded lookahead.

Future input can only change earlier tokens through a chain of merges of increasing rank,
each extending one token further left. The longest such chain in the merge list bounds the
lookahead (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023), so words of
any length can be encoded with a fixed-size sliding window. Operations are vectorised
across words.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from playmart.llm.arrays import RaggedArray, lengths_to_offsets, is_run_start
from playmart.llm.hashing import GOLDEN_RATIO_64

# Sentinel ranks for a pair with no merge rule and for the last symbol of a word.
_NO_RULE = np.int32(2**31 - 2)
_WORD_END = np.int32(2**31 - 1)

_SLOT_BITS = 20
_SLOT_COLLISION = -1

Merge = tuple[int, int, int]


def compute_lookahead(merges: Sequence[Merge], token_lengths: np.ndarray) -> int:
    """Return the maximum number of trailing bytes of a partial word whose tokens can still change.

    ``max_suffix[token]`` is the byte length of the longest unstable suffix starting with that
    token. A rule (left, right) extends any suffix that can start with ``right`` to include ``left``.
    """
    max_suffix = [0] * len(token_lengths)
    token_lengths = token_lengths.tolist()
    for left, right, merged in merges:
        max_suffix[left] = max(
            max_suffix[left], max_suffix[right] + token_lengths[left]
        )
        max_suffix[merged] = max(max_suffix[merged], max_suffix[left])
    return max(max_suffix)


class Transducer:
    """Applies BPE ``merges`` (left, right and merged ids, in priority order) to byte-level words.

    ``byte_ids`` maps each byte to its token id, and ``final`` to its id at the end of a word.
    """

    def __init__(
        self,
        merges: Sequence[Merge],
        byte_ids: Sequence[int],
        final: Sequence[int],
        vocabulary_size: int,
    ):
        self._inner = np.array(byte_ids, np.uint32)
        self._final = np.array(final, np.uint32)
        self._widths = np.ones(vocabulary_size, np.int64)
        used_ids = set()
        for left, right, merged in merges:
            if merged in used_ids:
                raise ValueError(
                    "A merge makes a token that an earlier merge uses, so no lookahead is sufficient"
                )
            used_ids |= {left, right}
            self._widths[merged] = self._widths[left] + self._widths[right]
        self.lookahead = compute_lookahead(merges, self._widths)
        self.window = 2 * (self.lookahead + int(self._widths.max()))

        left_ids, right_ids, self._merged = np.array(merges, np.uint32).reshape(-1, 3).T
        self._pairs = np.append(_pair_keys(left_ids, right_ids), np.uint64(2**64 - 1))
        self._by_pair = np.argsort(self._pairs).astype(np.int32)
        self._sorted_pairs = self._pairs[self._by_pair]
        slots = _hash_to_slots(self._pairs[:-1])
        self._rule_in_slot = np.full(1 << _SLOT_BITS, len(merges), np.int32)
        self._rule_in_slot[slots] = np.where(
            np.bincount(slots)[slots] > 1, _SLOT_COLLISION, np.arange(len(merges))
        )

    def advance(
        self, words: RaggedArray, finished: bool = True
    ) -> tuple[RaggedArray, np.ndarray]:
        """Return each word's stable tokens (those further input cannot change) and the number of bytes consumed.

        If ``finished``, words are encoded in full. Otherwise at most one window of each is left unconsumed.
        """
        lengths = words.lengths
        consumed = np.zeros(words.count, np.int64)
        ids = [np.empty(0, np.uint32)]
        word_indices = [np.empty(0, np.int64)]
        while len(
            active := np.flatnonzero(
                lengths - consumed > (0 if finished else self.window)
            )
        ):
            remaining = lengths[active] - consumed[active]
            is_last_window = remaining <= self.window
            windows = RaggedArray.cut_from(
                words.values,
                words.offsets[active] + consumed[active],
                np.minimum(remaining, self.window),
            )
            symbols = self._inner[windows.values]
            last_positions = windows.offsets[1:][is_last_window] - 1
            symbols[last_positions] = self._final[windows.values[last_positions]]

            tokens, starts = self._merge(symbols, windows.offsets)
            window_indices = windows.owners[starts]
            token_lengths = self._widths[tokens]
            is_stable = is_last_window[window_indices] | (
                starts + token_lengths
                <= windows.offsets[window_indices + 1] - self.lookahead
            )
            ids.append(tokens[is_stable])
            word_indices.append(active[window_indices[is_stable]])
            consumed[active] += np.bincount(
                window_indices[is_stable], token_lengths[is_stable], len(active)
            ).astype(np.int64)
        ids = np.concatenate(ids)
        word_indices = np.concatenate(word_indices)
        ordered_ids = ids[np.argsort(word_indices, kind="stable")]
        return (
            RaggedArray(
                ordered_ids,
                lengths_to_offsets(np.bincount(word_indices, minlength=words.count)),
            ),
            consumed,
        )

    def _merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply each window's highest-priority merge until none applies. Return the tokens and their start offsets."""
        tokens = symbols.copy()
        is_token_start = np.ones(len(symbols), bool)
        positions = np.arange(len(symbols), dtype=np.int32)
        ranks = np.append(self._ranks(symbols[:-1], symbols[1:]), _WORD_END)
        ranks[offsets[1:] - 1] = _WORD_END
        while len(symbols):
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            lengths = np.diff(offsets)
            can_merge = min_ranks < _NO_RULE
            matches = _drop_overlaps(
                np.flatnonzero(
                    ranks == np.repeat(np.where(can_merge, min_ranks, -1), lengths)
                )
            )
            tokens[positions[matches]] = symbols[matches] = self._merged[ranks[matches]]
            is_token_start[positions[matches + 1]] = False
            ranks[matches] = np.where(ranks[matches + 1] == _WORD_END, _WORD_END, -1)

            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[matches + 1] = False
            keep_indices = np.flatnonzero(keep_mask)
            symbols = symbols.take(keep_indices)
            ranks = ranks.take(keep_indices)
            positions = positions.take(keep_indices)
            offsets = np.append(0, np.flatnonzero(ranks == _WORD_END) + 1)
            merged_indices = np.searchsorted(keep_indices, matches)
            stale = np.concatenate([merged_indices - 1, merged_indices])
            stale = stale[ranks[stale] != _WORD_END]
            ranks[stale] = self._ranks(symbols[stale], symbols[stale + 1])
        starts = np.flatnonzero(is_token_start)
        return tokens[starts], starts

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank in the hash table, falling back to binary search on collisions."""
        pairs = _pair_keys(left_ids, right_ids)
        ranks = self._rule_in_slot.take(_hash_to_slots(pairs))
        collisions = np.flatnonzero(ranks == _SLOT_COLLISION)
        ranks[collisions] = self._by_pair[
            np.searchsorted(self._sorted_pairs, pairs[collisions])
        ]
        return np.where(self._pairs.take(ranks) == pairs, ranks, _NO_RULE)


def _pair_keys(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    return (left_ids.astype(np.uint64) << np.uint64(32)) | right_ids


def _hash_to_slots(pairs: np.ndarray) -> np.ndarray:
    return ((pairs * GOLDEN_RATIO_64) >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


def _drop_overlaps(matches: np.ndarray) -> np.ndarray:
    """Drop overlapping pairs in runs of a repeated symbol, keeping every other match from the left."""
    is_new_run = is_run_start(matches - np.arange(len(matches)))
    return (
        matches
        if is_new_run.all()
        else matches[
            (matches - np.maximum.accumulate(np.where(is_new_run, matches, 0))) % 2 == 0
        ]
    )
