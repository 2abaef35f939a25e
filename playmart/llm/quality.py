"""Quality classifier: logistic regression on hashed word n-grams, trained with follow-the-regularised-leader.

Updates use FTRL-Proximal (McMahan et al., "Ad click prediction: a view from the
trenches", KDD 2013). The optimiser state is two accumulators per feature, so shards are trained
in parallel and their accumulators are averaged after each round.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from playmart.llm.arrays import RaggedArray, count_pairs
from playmart.llm.hashing import (
    BYTE_KINDS,
    MARK,
    PrefixHashes,
    Words,
    find_words,
    mix64,
    hash_ngrams,
)
from playmart.llm.tasks import chunk_ranges, chunked_udf, map_groups, sanitize_utf8
from playmart.llm.training import SampleLimits, labelled_sample, sigmoid

_EXAMPLES_PER_SHARD = 2_000

# Smoothing term added to each text's n-gram count, so the bias dominates the score of very short texts.
_SHORT_TEXT_DAMPING = 64

# Character class of a word's first or last byte: 0 = lowercase or non-ASCII, 1 = uppercase, 2 = digit, 3 = punctuation.
_BYTE_SHAPES = np.array(
    [
        (
            3
            if BYTE_KINDS[b] == MARK
            else 2 if bytes([b]).isdigit() else int(bytes([b]).isupper())
        )
        for b in range(256)
    ],
    np.uint64,
)


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL learning rates and penalties for a model of ``2 ** bits`` weights over n-grams of up to ``order`` words.

    Training runs for ``rounds`` rounds, each with ``passes`` epochs over every shard.
    """

    bits: int = 18
    order: int = 2
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.01
    rounds: int = 3
    passes: int = 3

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights that minimise the regularised FTRL objective, given accumulators ``z`` and ``n``."""
        soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model with one weight per hashed feature, followed by the bias term."""

    weights: np.ndarray
    settings: FtrlSettings

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        text_indices, features, values = featurise(texts, self.settings)
        return sigmoid(
            np.bincount(text_indices, self.weights[features] * values, len(texts))
            + self.weights[-1]
        )


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    settings: FtrlSettings = FtrlSettings(),
    bound: SampleLimits = SampleLimits(),
) -> QualityModel:
    """Train on the ``text`` of documents whose ``doc_id`` has a ``label`` of 1 (high quality) or 0.

    ``bound`` caps the training sample; see ``labelled_sample`` for label edge cases. With no training
    examples, every text scores 0.5.
    """
    sc = documents.sparkSession.sparkContext
    state = np.zeros((2, (1 << settings.bits) + 1), np.float32)
    with labelled_sample(documents, labels, bound) as (examples, num_examples):
        num_shards = math.ceil(num_examples / _EXAMPLES_PER_SHARD)
        for _ in range(settings.rounds if num_examples else 0):
            broadcast_state = sc.broadcast(state)
            sharded = examples.withColumn("shard", pmod("key", lit(num_shards)))
            shard_results = map_groups(
                sharded,
                ["shard"],
                partial(_train_shard, broadcast_state, settings),
                "shard long, state binary",
            )
            shard_states = [
                np.frombuffer(row.state, np.float32)
                for row in sorted(shard_results.collect())
            ]
            state = np.mean(shard_states, axis=0).reshape(state.shape)
            broadcast_state.destroy()
    return QualityModel(settings.weights(*state), settings)


def score_quality(
    documents: DataFrame, model: QualityModel, column: str = "score"
) -> DataFrame:
    """Add or replace ``column`` with the probability that each row's ``text`` is high quality.

    Null or empty texts have no features and are scored by the bias alone. Long texts are not truncated,
    duplicate rows are each scored, and empty input gives empty output. Requires no shuffle.
    """
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    score_udf = chunked_udf(
        spark, lambda texts: broadcast_model.value.probabilities(texts), "double"
    )
    return documents.withColumn(column, score_udf(sanitize_utf8()))


def featurise(
    texts: pa.Array, settings: FtrlSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse feature vectors in COO format (text index, feature index, value), sorted by text.

    Features are n-grams of lowercased words and n-grams of word shapes, which generalise to unseen
    words. Each value is the square root of the feature's smoothed relative frequency in the text.
    """
    raw_bytes = RaggedArray.of(texts)
    words = find_words(raw_bytes, split_marks=True)
    word_hashes = mix64(
        PrefixHashes(RaggedArray.of(pc.ascii_lower(texts)).values).between(
            words.starts, words.ends
        )
    )
    ngrams = [
        hash_ngrams(hashes, words.owners, n)
        for hashes in (word_hashes, _hash_word_shapes(raw_bytes, words, word_hashes))
        for n in range(1, settings.order + 1)
    ]
    ngrams, ngram_text_indices = (np.concatenate(column) for column in zip(*ngrams))
    text_indices, features, counts = count_pairs(
        ngram_text_indices, ngrams >> np.uint64(64 - settings.bits), settings.bits
    )
    totals = (
        np.bincount(ngram_text_indices, minlength=raw_bytes.count) + _SHORT_TEXT_DAMPING
    )
    return text_indices, features, np.sqrt(counts / totals[text_indices])


def _hash_word_shapes(
    texts: RaggedArray, words: Words, word_hashes: np.ndarray
) -> np.ndarray:
    """Hash each word's first and last byte classes, and whether it is one byte or repeats one of the previous two words."""
    is_repeat = np.zeros(len(word_hashes), bool)
    for lag in (1, 2):
        is_repeat[lag:] |= (word_hashes[lag:] == word_hashes[:-lag]) & (
            words.owners[lag:] == words.owners[:-lag]
        )
    boundary_classes = (
        _BYTE_SHAPES[texts.values[words.starts]] * np.uint64(4)
        + _BYTE_SHAPES[texts.values[words.ends - 1]]
    )
    return mix64(
        boundary_classes * np.uint64(4)
        + (2 * (words.ends - words.starts == 1) + is_repeat).astype(np.uint64)
        + np.uint64(1)
    )


def _train_shard(start: Broadcast, settings: FtrlSettings, shard: pa.Table) -> dict:
    shard = shard.sort_by("key")
    texts = shard["text"].combine_chunks()
    vectors = []
    for offset, num_rows in chunk_ranges(texts):
        text_indices, features, values = featurise(
            texts.slice(offset, num_rows), settings
        )
        split_points = np.searchsorted(text_indices, np.arange(1, num_rows))
        for row_features, row_values in zip(
            np.split(features, split_points), np.split(values, split_points)
        ):
            features_with_bias = np.append(row_features, 1 << settings.bits).astype(
                np.int32
            )
            vectors.append(
                (features_with_bias, np.append(row_values, 1).astype(np.float32))
            )

    state = start.value.copy()
    z, n = state
    for _ in range(settings.passes):
        for (features, values), label in zip(vectors, shard["label"].to_pylist()):
            n_old = n[features]
            weights = settings.weights(z[features], n_old)
            gradient = (sigmoid(weights @ values) - label) * values
            n[features] = n_new = n_old + gradient**2
            z[features] += (
                gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / settings.alpha * weights
            )
    return {"shard": shard["shard"][:1], "state": [state.tobytes()]}
