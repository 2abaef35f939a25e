"""Tests that fingerprints ignore paragraph order, count duplicates, and can be updated without the full text."""

import hashlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from playmart.llm.fingerprints import (
    DENSE_LANES,
    NUM_LANES,
    LEVEL_LANES,
    LEVELS,
    ParagraphHash,
)
from tests.llm.support import make_df, prose, with_clashing_columns

PARAGRAPHS = [prose(n, 12).replace("\n", " ") for n in range(30)]


def reference_fingerprint(text):
    lanes = [0] * NUM_LANES
    for paragraph in filter(None, (text or "").split("\n")):
        *dense_values, lane_hash, value = np.frombuffer(
            hashlib.shake_128(paragraph.encode()).digest(4 * DENSE_LANES + 8), "<u4"
        ).tolist()
        lanes[:DENSE_LANES] = map(sum, zip(lanes, dense_values))
        level = LEVELS - 1 - (lane_hash // LEVEL_LANES % 2 ** (LEVELS - 1)).bit_length()
        lanes[DENSE_LANES + level * LEVEL_LANES + lane_hash % LEVEL_LANES] += value
    return np.array([lane % 2**32 for lane in lanes], "<u4").tobytes()


def test_fingerprint_is_sum_of_paragraph_hashes(spark):
    texts = [
        None,
        "",
        "\n\n",
        "a",
        "a\nb",
        "b\n\na\n",
        "a\na\nb",
        "é漢",
        prose(1, 60_000),
        "x\n" * 9000,
        "a",
    ]
    documents_df = with_clashing_columns(make_df(spark, list(enumerate(texts))))
    actual = dict(
        documents_df.select("doc_id", ParagraphHash(spark).of("text")).collect()
    )
    assert actual == {
        doc_id: reference_fingerprint(text) for doc_id, text in enumerate(texts)
    }
    assert actual[4] == actual[5] != actual[6] and actual[0] == actual[1] == actual[2]
    assert make_df(spark, []).select(ParagraphHash(spark).of("text")).collect() == []


def test_incremental_update_matches_full_rehash(spark):
    old_text = "\n".join(PARAGRAPHS[:20])
    new_text = "\n".join(reversed(PARAGRAPHS[5:]))
    hasher = ParagraphHash(spark)
    updated_col = hasher.updated(
        hasher.of("text"),
        lit("\n".join(PARAGRAPHS[20:])),
        lit("\n".join(PARAGRAPHS[:5])),
    )
    assert make_df(spark, [(1, old_text)]).select(updated_col).first()[
        0
    ] == reference_fingerprint(new_text)


def test_similarity_approximates_paragraph_jaccard(spark):
    pairs = [
        ("\n".join(PARAGRAPHS[:15]), "\n".join(PARAGRAPHS[shift : 15 + shift]))
        for shift in (0, 5, 15)
    ]
    pairs_df = make_df(
        spark,
        [(n, *pair) for n, pair in enumerate([*pairs, (None, ""), (None, "a")])],
        "n int, a string, b string",
    )
    hasher = ParagraphHash(spark)
    result_df = pairs_df.select(
        "n",
        hasher.compared("a", "b")["likeness"],
        hasher.likeness(hasher.of("a"), hasher.of("b")),
    )
    _, from_texts, from_fingerprints = zip(*sorted(result_df.collect()))
    assert from_texts == from_fingerprints == (1, pytest.approx(0.5, abs=0.15), 0, 1, 0)


@pytest.mark.parametrize("count", [400, 5_000, 60_000])
def test_similarity_stays_accurate_on_long_texts(spark, count):
    def make_text(start):
        return "\n".join(f"paragraph {n}" for n in range(start, start + count))

    pairs = [
        (shift, make_text(0), make_text(shift))
        for shift in (count // 10, count // 2, count)
    ]
    result_df = make_df(spark, pairs, "n int, a string, b string").select(
        "n", ParagraphHash(spark).compared("a", "b")
    )
    similarities = [
        comparison.likeness for _, comparison in sorted(result_df.collect())
    ]
    assert similarities == [
        pytest.approx(9 / 11, abs=0.15),
        pytest.approx(1 / 3, abs=0.15),
        0,
    ]
