"""Homomorphic fingerprints of a document's multiset of paragraphs.

Each paragraph is hashed to a wide vector, and the fingerprint is the lane-wise sum of the vectors
modulo 2^32 (Bellare and Micciancio's lattice hash). It is independent of paragraph order and can be
updated incrementally by adding or subtracting a paragraph's vector, without reading the rest of the
text. The first part of each vector is dense and makes equality checks reliable. The second is sparse,
with a single nonzero lane in one of 16 levels, each receiving half as many paragraphs as the previous
one. Whatever the length of two texts, some levels are populated but not saturated, and the matching
lanes in those levels estimate their overlap.

A fingerprint is a binary value of 640 little-endian unsigned 32-bit lanes. Paragraphs are the
non-empty substrings between separators. A null text has none, and a null fingerprint is treated as zero.
Long texts are not truncated. All rows, including duplicates, and their other columns are preserved.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, lit

from playmart.llm.arrays import RaggedArray, run_offsets
from playmart.llm.tasks import ship_package_to_executors, text_bytes

LANE_DTYPE = np.dtype("<u4")
DENSE_LANES, LEVELS, LEVEL_LANES = 128, 16, 32
NUM_LANES = DENSE_LANES + LEVELS * LEVEL_LANES

# Probability that a paragraph hashes to a given lane, per level. The last level includes the remaining tail.
_LANE_PROBABILITIES = (
    0.5 ** np.minimum(np.arange(1, LEVELS + 1), LEVELS - 1) / LEVEL_LANES
)

_PARAGRAPHS_PER_BATCH = 4096


class ParagraphHash:
    """Column functions to compute, update and compare fingerprints. None of them triggers a shuffle."""

    def __init__(self, spark: SparkSession, separator: str = "\n"):
        ship_package_to_executors(spark)
        self._separator = separator.encode()

    def of(self, text: Column | str) -> Column:
        """Compute the fingerprint of a full text."""
        return self.updated(lit(None).cast("binary"), inserted=text)

    def updated(
        self,
        fingerprint: Column | str,
        inserted: Column | str | None = None,
        deleted: Column | str | None = None,
    ) -> Column:
        """Return the fingerprint after adding the paragraphs in ``inserted`` and removing those in ``deleted``."""
        separator = self._separator

        def update(current: pa.Array, added: pa.Array, removed: pa.Array) -> pa.Array:
            return _serialize_lanes(
                _deserialize_lanes(current)
                + sum_paragraph_hashes(added, separator)
                - sum_paragraph_hashes(removed, separator)
            )

        changes = (
            text_bytes(lit("") if text is None else text)
            for text in (inserted, deleted)
        )
        return arrow_udf(update, "binary")(fingerprint, *changes)

    def likeness(self, first: Column | str, second: Column | str) -> Column:
        """Estimate Jaccard similarity from two fingerprints: 1 if equal, 0 if their texts share no paragraphs.

        The standard error is about 0.06 for up to millions of distinct paragraphs. A paragraph that
        occurs a different number of times in each text counts as a mismatch.
        """

        def compute_similarity(a: pa.Array, b: pa.Array) -> pa.Array:
            return pa.array(
                _estimate_similarity(_deserialize_lanes(a), _deserialize_lanes(b))
            )

        return arrow_udf(compute_similarity, "double")(first, second)

    def compared(self, first: Column | str, second: Column | str) -> Column:
        """Compute two texts' fingerprints (``first``, ``second``) and similarity (``likeness``) in a single pass."""
        separator = self._separator

        def compare(a: pa.Array, b: pa.Array) -> pa.Array:
            a = sum_paragraph_hashes(a, separator)
            b = sum_paragraph_hashes(b, separator)
            return pa.StructArray.from_arrays(
                [_serialize_lanes(a), _serialize_lanes(b), _estimate_similarity(a, b)],
                ["first", "second", "likeness"],
            )

        return arrow_udf(compare, "first binary, second binary, likeness double")(
            text_bytes(first), text_bytes(second)
        )


def sum_paragraph_hashes(texts: pa.Array, separator: bytes) -> np.ndarray:
    """Sum the paragraph hash vectors of each text, returning one row of lanes per text."""
    split_texts = pc.split_pattern(texts, separator)
    paragraphs = split_texts.flatten()
    text_indices = pc.list_parent_indices(split_texts).to_numpy()
    non_empty_indices = np.flatnonzero(pc.binary_length(paragraphs).to_numpy())
    sums = np.zeros((len(texts), NUM_LANES), LANE_DTYPE)
    for start in range(0, len(non_empty_indices), _PARAGRAPHS_PER_BATCH):
        batch_indices = non_empty_indices[start : start + _PARAGRAPHS_PER_BATCH]
        digest_size = (DENSE_LANES + 2) * LANE_DTYPE.itemsize
        digests = b"".join(
            hashlib.shake_128(paragraph).digest(digest_size)
            for paragraph in paragraphs.take(batch_indices).to_pylist()
        )
        vectors = np.frombuffer(digests, LANE_DTYPE).reshape(len(batch_indices), -1)
        row_indices = text_indices[batch_indices]
        run_starts = run_offsets(row_indices)[:-1]
        sums[row_indices[run_starts], :DENSE_LANES] += np.add.reduceat(
            vectors[:, :DENSE_LANES], run_starts, dtype=LANE_DTYPE
        )
        level_bits, lanes = np.divmod(vectors[:, -2], LEVEL_LANES)
        levels = LEVELS - 1 - np.frexp(level_bits % (1 << LEVELS - 1))[1]
        np.add.at(
            sums,
            (row_indices, DENSE_LANES + levels * LEVEL_LANES + lanes),
            vectors[:, -1],
        )
    return sums


def _estimate_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return 1 - (differing paragraphs / all paragraphs), estimating both counts from the sparse lanes."""
    sparse_a = a[:, DENSE_LANES:]
    sparse_b = b[:, DENSE_LANES:]
    diff_count = _estimate_paragraph_count(sparse_a != sparse_b)
    union_count = _estimate_paragraph_count((sparse_a != 0) | (sparse_b != 0))
    return np.where((a == b).all(axis=1), 1.0, 1 - diff_count / union_count)


def _estimate_paragraph_count(occupied_mask: np.ndarray) -> np.ndarray:
    """Return each row's maximum-likelihood count of distinct paragraphs, given the occupied lanes per level."""
    occupied_counts = occupied_mask.reshape(
        len(occupied_mask), LEVELS, LEVEL_LANES
    ).sum(axis=2)
    empty_lane_mass = (LEVEL_LANES - occupied_counts) @ _LANE_PROBABILITIES
    log_count = np.full(len(occupied_mask), 12.0)
    for step in 8 * 0.5 ** np.arange(16):
        load_factors = np.minimum(np.exp2(log_count)[:, None] * _LANE_PROBABILITIES, 50)
        log_count += np.where(
            (occupied_counts / np.expm1(load_factors)) @ _LANE_PROBABILITIES
            > empty_lane_mass,
            step,
            -step,
        )
    return np.exp2(log_count)


def _deserialize_lanes(fingerprints: pa.Array) -> np.ndarray:
    return RaggedArray.of(
        fingerprints.fill_null(bytes(NUM_LANES * LANE_DTYPE.itemsize)), LANE_DTYPE
    ).values.reshape(len(fingerprints), NUM_LANES)


def _serialize_lanes(lanes: np.ndarray) -> pa.Array:
    return (
        RaggedArray(lanes.ravel(), np.arange(len(lanes) + 1) * NUM_LANES)
        .as_binary()
        .cast(pa.binary())
    )
