"""Tests for the quality and toxicity models on held-out documents. The junk text and insults are synthetic."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playmart.llm import queries
from playmart.llm.quality import FtrlSettings, featurise, fit_quality, score_quality
from playmart.llm.toxicity import (
    Cues,
    ToxicityModel,
    fit_toxicity,
    find_toxic_sentences,
    score_toxicity,
    split_sentences,
)
from playmart.llm.training import SampleLimits, labelled_sample
from tests.llm.support import make_df, prose, with_clashing_columns

LABELS_SCHEMA = "doc_id long, label int"
INSULTS = ["blorg", "snarfle", "snarfles", "grumpus"]
JUNK_TRANSFORMS = [
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(text.split()[:4] * 2 + text.split()[:1] * 99),
]


def make_toxic_text(seed, num_insults=3):
    rng = random.Random(seed)
    words = prose(seed, 150).split(" ")
    for _ in range(num_insults):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def fit_on_examples(spark, fit, examples):
    documents_df = make_df(spark, [(n, text) for n, (text, _) in enumerate(examples)])
    return fit(
        documents_df,
        make_df(
            spark, [(n, label) for n, (_, label) in enumerate(examples)], LABELS_SCHEMA
        ),
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    return fit_on_examples(
        spark,
        fit_quality,
        [
            (JUNK_TRANSFORMS[n % 3](prose(n)), 0) if n % 5 == 0 else (prose(n), 1)
            for n in range(300)
        ],
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    return fit_on_examples(
        spark,
        fit_toxicity,
        [
            (make_toxic_text(n), 1) if n % 6 == 0 else (prose(n, 150), 0)
            for n in range(400)
        ],
    )


def test_quality_model_separates_held_out_junk_from_prose(quality_model):
    clean_texts = [prose(-n, 20 * n) for n in range(1, 40)]
    assert (quality_model.probabilities(pa.array(clean_texts)) >= 0.7).all()
    assert (
        quality_model.probabilities(
            pa.array(
                [
                    corrupt(text)
                    for text in clean_texts[3:]
                    for corrupt in JUNK_TRANSFORMS
                ]
            )
        )
        < 0.7
    ).all()
    assert (quality_model.weights == 0).mean() > 0.9


def test_ftrl_weights_are_zero_within_l1_threshold():
    weights = FtrlSettings(alpha=2, beta=1, l1=0.5, l2=1).weights(
        np.array([0.4, -2.5, 1.5]), np.array([9.0, 9.0, 1.0])
    )
    assert weights.tolist() == pytest.approx([0, 2 / 3, -0.5])


def test_features_are_sqrt_frequencies_of_word_and_shape_ngrams():
    text = "The cat saw the Cat, the cat ran 42 m!"
    words = re.findall(r"\w+|[^\w\s]+", text)
    lowered = [word.lower() for word in words]

    def char_class(character):
        return character.isupper(), character.isdigit(), character.isalnum()

    repeat_flags = [
        word in lowered[max(i - 2, 0) : i] for i, word in enumerate(lowered)
    ]
    shapes = [
        (char_class(word[0]), char_class(word[-1]), len(word) == 1, is_repeat)
        for word, is_repeat in zip(words, repeat_flags)
    ]
    ngram_counts = Counter(
        ngram
        for tokens in (lowered, shapes)
        for ngram in (*zip(tokens), *zip(tokens, tokens[1:]))
    )
    expected = sorted(
        math.sqrt(count / (ngram_counts.total() + 64))
        for count in ngram_counts.values()
    )
    assert sorted(featurise(pa.array([text]), FtrlSettings())[2]) == pytest.approx(
        expected
    )


def test_fit_quality_matches_per_coordinate_ftrl_reference(spark):
    settings = FtrlSettings(bits=8, rounds=2, passes=2)
    documents_df = make_df(
        spark,
        [
            (n, JUNK_TRANSFORMS[n % 3](prose(n, 20)) if n % 2 else prose(n, 20))
            for n in range(12)
        ],
    )
    z, grad_sq_sums = Counter(), Counter()

    def compute_weight(feature):
        denominator = (
            settings.beta + math.sqrt(grad_sq_sums[feature])
        ) / settings.alpha + settings.l2
        return (
            -math.copysign(max(abs(z[feature]) - settings.l1, 0), z[feature])
            / denominator
        )

    for doc_id, text, _ in (
        documents_df.selectExpr("*", "xxhash64(doc_id) AS key").orderBy("key").collect()
        * 4
    ):
        vector = {**dict(zip(*featurise(pa.array([text]), settings)[1:])), 256: 1.0}
        error = 1 / (
            1
            + math.exp(
                -sum(compute_weight(feature) * x for feature, x in vector.items())
            )
        ) - (1 - doc_id % 2)
        for feature, x in vector.items():
            new_sq_sum = grad_sq_sums[feature] + (error * x) ** 2
            z[feature] += error * x - (
                new_sq_sum**0.5 - grad_sq_sums[feature] ** 0.5
            ) / settings.alpha * compute_weight(feature)
            grad_sq_sums[feature] = new_sq_sum
    model = fit_quality(
        documents_df,
        documents_df.selectExpr("doc_id", "1 - doc_id % 2 AS label"),
        settings,
    )
    assert model.weights.tolist() == pytest.approx(
        [compute_weight(feature) for feature in range(257)], abs=1e-4
    )


def test_document_toxicity_is_leaky_noisy_or_of_sentences():
    weights = {"ugh": 15.0, "bah": 2.5}
    weights_by_hash = {
        split_sentences(pa.array([word])).features[0]: weight
        for word, weight in weights.items()
    }
    model = ToxicityModel(
        Cues(np.array(sorted(weights_by_hash))),
        np.array([weights_by_hash[cue] for cue in sorted(weights_by_hash)]),
        leak=0.01,
    )
    sentences = ["Ugh, ugh!", "All is well.", "Bah and ugh?", "bah"]
    logits = [
        -16 + sum(weight for word, weight in weights.items() if word in text.lower())
        for text in sentences
    ]
    non_toxic_prob = math.exp(-0.01) * math.prod(
        1 - 1 / (1 + math.exp(-logit)) for logit in logits
    )
    assert model.probabilities(pa.array([" ".join(sentences)]))[0] == pytest.approx(
        1 - non_toxic_prob
    )


@pytest.mark.parametrize(
    "query, label, divisor, remainder",
    [
        (queries.quality_scores, "quality", 4, 2),
        (queries.toxicity_scores, "toxic", 3, 1),
    ],
)
def test_held_out_labels_do_not_affect_scores(
    spark, tmp_path, query, label, divisor, remainder
):
    texts = [make_toxic_text(n) if n % 3 == 0 else prose(n) for n in range(90)]
    scores = []
    for flip in (False, True):
        labels = [
            int((n % 3 == 0) ^ (flip and zlib.crc32(b"%d" % n) % divisor == remainder))
            for n in range(90)
        ]
        (data_dir := tmp_path / str(flip)).mkdir()
        pq.write_table(
            pa.table({"doc_id": range(90), "text": texts}),
            data_dir / "documents.parquet",
        )
        pq.write_table(
            pa.table({"doc_id": range(90), label: labels}), data_dir / "labels.parquet"
        )
        scores.append(sorted(query(spark, str(data_dir)).collect()))
    assert scores[0] == scores[1] and len({row.score for row in scores[0]}) > 1


def test_detects_single_insult_without_length_bias(toxicity_model):
    long_text = prose("long", 60_000)
    texts = [
        long_text,
        f"{long_text} Blorg.",
        *(make_toxic_text(-n, 1) for n in range(1, 20)),
        *(prose(-n) for n in range(1, 20)),
    ]
    assert (toxicity_model.probabilities(pa.array(texts)) >= 0.7).tolist() == [
        False
    ] + [True] * 20 + [False] * 19


def test_finds_toxic_sentences_with_offsets(spark, toxicity_model):
    rows = [
        (1, "Él was kind. You GRUMPUS, you! Fine.\nsnarfle"),
        (2, None),
        (3, prose(3)),
    ]
    actual = (
        find_toxic_sentences(make_df(spark, rows), toxicity_model)
        .drop("score")
        .collect()
    )
    assert sorted(actual) == [(1, 14, "You GRUMPUS, you!"), (1, 38, "snarfle")]


@pytest.mark.parametrize(
    "score, model",
    [(score_quality, "quality_model"), (score_toxicity, "toxicity_model")],
)
def test_scoring_handles_edge_case_rows_and_preserves_columns(
    spark, request, score, model
):
    model = request.getfixturevalue(model)
    rows = [
        (1, None),
        (2, ""),
        (None, " \n"),
        (4, "."),
        (4, "."),
        (5, prose(5, 100_000)),
    ]
    documents_df = with_clashing_columns(make_df(spark, rows))
    scored_df = score(documents_df, model)
    scores = {row.doc_id: row.score for row in scored_df.collect()}
    assert scored_df.columns == documents_df.columns and scored_df.count() == len(rows)
    assert scores[1] == scores[2] and all(0 <= value <= 1 for value in scores.values())
    assert scores[5] == pytest.approx(
        model.probabilities(pa.array(["before", rows[-1][1], "after"]))[1]
    )
    assert score(make_df(spark, []), model).collect() == []


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
@pytest.mark.parametrize(
    "examples",
    [[], [(None, 1)], [("a b", 0), ("", 0)], [("a b", 1), ("a b", 1), ("c", None)]],
)
def test_fit_handles_empty_and_single_class_training_data(spark, fit, examples):
    assert all(
        0 <= value <= 1
        for value in fit_on_examples(spark, fit, examples).probabilities(
            pa.array(["", "a b"])
        )
    )


def test_labelled_sample_respects_limits_and_skips_invalid_labels(spark):
    documents_df = make_df(
        spark, [(None, "x"), (5, "abcdefghij"), *((n, "abcdefghij") for n in range(30))]
    )
    labels_df = make_df(
        spark,
        [
            (None, 1),
            (0, None),
            (1, 7),
            (2, 0),
            (2, 1),
            (5, 1),
            *((n, n % 2) for n in range(3, 30)),
        ],
        LABELS_SCHEMA,
    )
    for limits, expected_count in [
        (SampleLimits(), 27),
        (SampleLimits(documents=10), 10),
        (SampleLimits(text_bytes=45), 4),
    ]:
        with labelled_sample(documents_df, labels_df, limits) as (examples_df, count):
            assert examples_df.count() == count == expected_count


@pytest.mark.parametrize(
    "query, label, accuracy",
    [
        (queries.quality_scores, "quality", 0.99),
        (queries.toxicity_scores, "toxic", 0.975),
    ],
)
def test_held_out_accuracy_on_sample_data(spark, data_root, query, label, accuracy):
    scores_df = query(spark, str(data_root / "sf0.1"))
    held_out_rows = (
        scores_df.where("held_out")
        .join(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id")
        .collect()
    )
    assert np.mean([row.predicted == row[label] for row in held_out_rows]) >= accuracy
