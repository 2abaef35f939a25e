"""Toxicity classification with multiple-instance learning: a document is toxic if any sentence is.

Each sentence gets a logistic score from its cues (selected unigram, stem and bigram features),
and a leaky noisy-OR combines the scores. Labels are per document, so the model infers which
sentences are toxic during training.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from playmart.llm.arrays import (
    RaggedArray,
    count_pairs,
    lengths_to_offsets,
    is_run_start,
)
from playmart.llm.hashing import (
    BYTE_KINDS,
    GOLDEN_RATIO_64,
    LETTER,
    SPACE,
    PrefixHashes,
    find_words,
    mix64,
    hash_ngrams,
)
from playmart.llm.tasks import (
    chunked_udf,
    chunks,
    map_chunks,
    map_partitions,
    sanitize_utf8,
)
from playmart.llm.training import SampleLimits, labelled_sample, sigmoid

log = logging.getLogger(__name__)

# Byte lengths of the word prefixes used as stems to match inflected forms.
_STEM_BYTES = (4, 5, 6)
_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?"))

# Logit of a sentence with no cues. Low enough that even very long clean documents score low.
_CLEAN_LOGIT = -16.0
_FILTER_BITS = 20


@dataclass(frozen=True)
class NoisyOrSettings:
    """Feature selection and training hyperparameters for the noisy-OR model.

    Of the ``candidates`` most frequent features in toxic examples, the ``cues`` most discriminative
    get a weight. Set either limit to None to be bounded only by the sample. Training logs a warning
    if it reaches a limit.

    ``min_evidence`` is the minimum log-likelihood ratio of a cue. Cues at this threshold get the full
    ``l1`` penalty and stronger ones get less (adaptive lasso). Each of the ``steps`` iterations masks
    a ``dropout`` fraction of the cue occurrences, so the model learns every toxic term and stem
    rather than a minimal set that explains the examples.
    """

    candidates: int | None = 1 << 17
    cues: int | None = 4096
    min_evidence: float = 5.0
    steps: int = 400
    learning_rate: float = 0.25
    l1: float = 1.0
    dropout: float = 0.25


class Sentences(NamedTuple):
    """Sentences and feature hashes extracted from a chunk of texts.

    ``spans`` and ``owners`` give the bytes and text index of each sentence. ``holders`` gives the
    sentence index of each hash in ``features``.
    """

    spans: RaggedArray
    owners: np.ndarray
    features: np.ndarray
    holders: np.ndarray


@dataclass(frozen=True)
class Cues:
    """A sorted set of feature hashes."""

    hashes: np.ndarray

    def find(self, sentences: Sentences) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, cue index) matches, sorted by sentence."""
        candidates = np.flatnonzero(
            self._filter[sentences.features >> np.uint64(64 - _FILTER_BITS)]
        )
        features = sentences.features[candidates]
        cue_indices = np.minimum(
            np.searchsorted(self.hashes, features), len(self.hashes) - 1
        )
        is_match = self.hashes[cue_indices] == features
        return count_pairs(
            sentences.holders[candidates[is_match]], cue_indices[is_match], 32
        )[:2]

    @cached_property
    def _filter(self) -> np.ndarray:
        occupied = np.zeros(1 << _FILTER_BITS, bool)
        occupied[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True
        return occupied


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model with one weight per cue. ``leak`` is the baseline toxicity hazard, independent of the text."""

    cues: Cues
    weights: np.ndarray
    leak: float

    def logits(self, sentences: Sentences) -> np.ndarray:
        sentence_indices, cue_indices = self.cues.find(sentences)
        return _CLEAN_LOGIT + np.bincount(
            sentence_indices, self.weights[cue_indices], len(sentences.owners)
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        sentences = split_sentences(texts)
        hazards = np.bincount(
            sentences.owners, np.logaddexp(0, self.logits(sentences)), len(texts)
        )
        return -np.expm1(-self.leak - hazards)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: NoisyOrSettings = NoisyOrSettings(),
    bound: SampleLimits = SampleLimits(),
) -> ToxicityModel:
    """Fit a model on the ``text`` of documents whose ``doc_id`` has a ``label`` of 1 (toxic) or 0.

    ``bound`` limits the sample size; see ``labelled_sample`` for how invalid labels are handled.
    Cues are selected and matched on the executors, and only their occurrences are collected.
    If either class is missing, no cues are selected and every text scores roughly the fraction
    of toxic examples.
    """
    sc = documents.sparkSession.sparkContext
    with labelled_sample(documents, labels, bound) as (examples_df, _):
        cues, log_ratios = _select_cues(examples_df, settings)
        schema = (
            "key long, label int, sentences long, holders array<int>, cues array<int>"
        )
        bags = (
            map_chunks(examples_df, partial(_build_bags, sc.broadcast(cues)), schema)
            .toArrow()
            .sort_by("key")
        )
    weights, leak = _fit_noisy_or(
        bags, settings.l1 * (settings.min_evidence / log_ratios) ** 2, settings
    )
    is_active = weights > 0
    return ToxicityModel(Cues(cues.hashes[is_active]), weights[is_active], leak)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, column: str = "score"
) -> DataFrame:
    """Add or replace ``column`` with the probability that each row's ``text`` is toxic.

    Null or empty text has no sentences and is scored from the leak alone. Texts are never truncated,
    duplicate rows are each scored, and empty input gives empty output. Does not shuffle.
    """
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    score_udf = chunked_udf(
        spark, lambda texts: broadcast_model.value.probabilities(texts), "double"
    )
    return documents.withColumn(column, score_udf(sanitize_utf8()))


def find_toxic_sentences(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return sentences scoring at least ``threshold``: ``doc_id``, ``start`` (in bytes), ``sentence`` and ``score``."""
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def find_in_chunk(chunk: pa.RecordBatch) -> dict:
        sentences = split_sentences(chunk["text"])
        scores = sigmoid(broadcast_model.value.logits(sentences))
        toxic_indices = np.flatnonzero(scores >= threshold)
        doc_indices = sentences.owners[toxic_indices]
        return {
            "doc_id": chunk["doc_id"].take(doc_indices),
            "start": sentences.spans.offsets[toxic_indices]
            - RaggedArray.of(chunk["text"]).offsets[doc_indices],
            "sentence": pc.ascii_rtrim_whitespace(
                sentences.spans.as_binary().take(toxic_indices).cast(pa.string())
            ),
            "score": scores[toxic_indices],
        }

    texts_df = documents.select("doc_id", sanitize_utf8().alias("text"))
    return map_chunks(
        texts_df,
        find_in_chunk,
        "doc_id long, start long, sentence string, score double",
    )


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts into sentences and extract their hashed features.

    A sentence ends after a newline, or after the whitespace that follows ``.``, ``?`` or ``!``.
    """
    raw = RaggedArray.of(texts)
    data = raw.values
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:] = data == ord("\n")
    terminators = np.flatnonzero(_ENDS_SENTENCE.take(data[:-1]))
    terminators = terminators[
        (BYTE_KINDS[data[terminators + 1]] == SPACE)
        & ~np.isin(terminators + 1, raw.offsets)
    ]
    is_boundary[terminators + 2] = is_boundary[raw.offsets] = True
    spans = RaggedArray(data, np.flatnonzero(is_boundary))
    doc_indices = np.searchsorted(raw.offsets, spans.offsets[:-1], "right") - 1

    lowercased = RaggedArray.of(
        pc.utf8_lower(spans.as_binary().view(pa.large_string()))
    )
    words = find_words(lowercased, split_marks=True)
    words = words.where(BYTE_KINDS[lowercased.values[words.starts]] == LETTER)
    hashes = PrefixHashes(lowercased.values)
    word_hashes = mix64(hashes.between(words.starts, words.ends))
    features = [(word_hashes, words.owners), hash_ngrams(word_hashes, words.owners, 2)]
    for length in _STEM_BYTES:
        words = words.where(words.ends - words.starts >= length)
        features.append(
            (
                mix64(
                    hashes.between(words.starts, words.starts + length)
                    + GOLDEN_RATIO_64
                ),
                words.owners,
            )
        )
    return Sentences(
        spans, doc_indices, *(np.concatenate(column) for column in zip(*features))
    )


def _select_cues(
    examples_df: DataFrame, settings: NoisyOrSettings
) -> tuple[Cues, np.ndarray]:
    """Return the features most over-represented in toxic examples by log-likelihood ratio, along with those ratios."""
    frequent_features = (
        map_chunks(
            examples_df.where("label = 1"), _count_features, "feature long, texts long"
        )
        .groupBy("feature")
        .agg(F.sum("texts").alias("texts"))
        .where("texts > 1")
    )
    if settings.candidates is not None:
        frequent_features = frequent_features.orderBy(desc("texts"), "feature").limit(
            settings.candidates
        )
    frequent_features = frequent_features.toArrow()
    candidates = Cues(
        np.sort(frequent_features["feature"].to_numpy().astype(np.uint64))
    )
    broadcast_candidates = examples_df.sparkSession.sparkContext.broadcast(candidates)
    totals = (
        map_partitions(
            examples_df,
            partial(_count_texts_with_cues, broadcast_candidates),
            "label int, cue int, texts long",
        )
        .groupBy("label", "cue")
        .agg(F.sum("texts").alias("texts"))
        .toArrow()
    )
    counts = np.zeros((2, len(candidates.hashes) + 1))
    counts[totals["label"].to_numpy(), totals["cue"].to_numpy()] = totals[
        "texts"
    ].to_numpy()
    (clean_counts, toxic_counts), (num_clean, num_toxic) = counts[:, :-1], counts[:, -1]

    log_ratios = (
        _log_likelihood(toxic_counts, num_toxic)
        + _log_likelihood(clean_counts, num_clean)
        - _log_likelihood(toxic_counts + clean_counts, num_toxic + num_clean)
    )
    significant = np.flatnonzero(
        (log_ratios >= settings.min_evidence)
        & (toxic_counts * num_clean > 2 * clean_counts * num_toxic)
    )
    selected = np.sort(
        significant[
            np.argsort(-log_ratios[significant], kind="stable")[: settings.cues]
        ]
    )
    for name, count in (
        ("candidates", len(frequent_features)),
        ("cues", len(selected)),
    ):
        if count == getattr(settings, name):
            log.warning(
                "The toxicity model has reached its limit of %d %s; raise it or set it to None",
                count,
                name,
            )
    return Cues(candidates.hashes[selected]), log_ratios[selected]


def _log_likelihood(successes: np.ndarray, trials: float) -> np.ndarray:
    """Return the Bernoulli log-likelihood of ``successes`` in ``trials`` at the maximum-likelihood rate."""
    return sum(
        count * np.log(np.maximum(count, 1) / max(trials, 1))
        for count in (successes, trials - successes)
    )


def _count_features(chunk: pa.RecordBatch) -> dict:
    sentences = split_sentences(chunk["text"])
    doc_indices = sentences.owners[sentences.holders]
    order = np.lexsort((doc_indices, sentences.features))
    features = sentences.features[order]
    features, doc_counts = np.unique(
        features[is_run_start(features, doc_indices[order])], return_counts=True
    )
    return {"feature": features.view(np.int64), "texts": doc_counts}


def _count_texts_with_cues(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Count a partition's texts containing each cue, by label. The index after the last cue holds the total."""
    cues = shared.value
    counts = np.zeros((2, len(cues.hashes) + 1), np.int64)
    for chunk in chunks(batches, "text"):
        sentences = split_sentences(chunk["text"])
        labels = chunk["label"].to_numpy()
        sentence_indices, cue_indices = cues.find(sentences)
        doc_indices, cue_indices, _ = count_pairs(
            sentences.owners[sentence_indices], cue_indices, 32
        )
        np.add.at(counts, (labels[doc_indices], cue_indices), 1)
        counts[:, -1] += np.bincount(labels, minlength=2)
    labels, cue_indices = np.nonzero(counts)
    yield {"label": labels, "cue": cue_indices, "texts": counts[labels, cue_indices]}


def _build_bags(shared: Broadcast, chunk: pa.RecordBatch) -> dict:
    """Build one bag per example: its sentence count and cue occurrences, with sentences indexed from 0 in each bag."""
    sentences = split_sentences(chunk["text"])
    sentence_indices, cue_indices = shared.value.find(sentences)
    bag_sizes = np.bincount(sentences.owners, minlength=len(chunk))
    bag_offsets = lengths_to_offsets(bag_sizes)
    cue_offsets = np.searchsorted(sentence_indices, bag_offsets)
    return {
        "key": chunk["key"],
        "label": chunk["label"],
        "sentences": bag_sizes,
        "holders": RaggedArray(
            sentence_indices - bag_offsets[sentences.owners[sentence_indices]],
            cue_offsets,
        ).as_lists(),
        "cues": RaggedArray(cue_indices, cue_offsets).as_lists(),
    }


def _fit_noisy_or(
    bags: pa.Table, penalties: np.ndarray, settings: NoisyOrSettings
) -> tuple[np.ndarray, float]:
    """Maximise the penalised likelihood of the labels with Adam, keeping the weights non-negative.

    The clean-sentence logit starts high so that every cue gets a gradient, then anneals to its final value.
    """
    is_toxic = bags["label"].to_numpy() == 1
    bag_sizes = bags["sentences"].to_numpy()
    cue_indices = pc.list_flatten(bags["cues"]).to_numpy()
    occurrence_to_bag = np.repeat(
        np.arange(len(bags)), pc.list_value_length(bags["cues"]).to_numpy()
    )
    sentence_positions = (
        lengths_to_offsets(bag_sizes)[occurrence_to_bag]
        + pc.list_flatten(bags["holders"]).to_numpy()
    )
    is_new_sentence = is_run_start(sentence_positions)
    sentence_indices = np.cumsum(is_new_sentence) - 1
    sentence_to_bag = occurrence_to_bag[is_new_sentence]

    rng = np.random.default_rng(0)
    weights, first_moment, second_moment = np.zeros((3, len(penalties)))
    leak = (is_toxic.sum() + 1) / (len(bags) + 2)
    for step in range(1, settings.steps + 1):
        clean_logit = np.interp(step, [0, 0.7 * settings.steps], [-4.0, _CLEAN_LOGIT])
        keep_mask = rng.random(len(cue_indices)) >= settings.dropout
        logits = clean_logit + np.bincount(
            sentence_indices, weights[cue_indices] * keep_mask, len(sentence_to_bag)
        )
        hazards = leak + np.bincount(
            sentence_to_bag, np.logaddexp(0, logits), len(bags)
        )
        hazard_grads = np.where(is_toxic, np.exp(-hazards) / np.expm1(-hazards), 1.0)
        gradient = (
            np.bincount(
                cue_indices,
                (hazard_grads[sentence_to_bag] * sigmoid(logits))[sentence_indices]
                * keep_mask,
                len(weights),
            )
            + penalties
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.02 * (gradient**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.98**step)) + 1e-9)
        )
        weights = np.maximum(weights - settings.learning_rate * update, 0)
        # Re-estimate the leak as the expected fraction of documents made toxic by it rather than by a sentence.
        leak = (np.sum(leak / -np.expm1(-hazards[is_toxic])) + 0.5) / (len(bags) + 2)
    return weights, float(leak)
