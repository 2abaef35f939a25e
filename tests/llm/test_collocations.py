"""Tests that collocation mining matches brute-force n-gram counting while pruning most trigrams."""

import random
import re
from collections import Counter, defaultdict

import pytest

from playmart.llm import collocations, queries
from playmart.llm.collocations import (
    CollocationSettings,
    PhraseSearch,
    mine_collocations,
)
from playmart.llm.phrases import count_unigrams_and_bigrams
from tests.llm.support import make_df, prose, with_clashing_columns

TEXTS_SCHEMA = "lang string, text string"


def count_all_ngrams(rows):
    counts = defaultdict(Counter)
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for clause in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", clause)
            for size in (1, 2, 3):
                counts["und" if lang is None else lang].update(
                    zip(*(words[offset:] for offset in range(size)))
                )
    return counts


def brute_force_collocations(rows, settings):
    ranking = []
    for lang, counts in count_all_ngrams(rows).items():
        candidates = {
            ngram: count
            for ngram, count in counts.items()
            if len(ngram) > 1 and count >= settings.min_count
        }
        absorbed_bigrams = {
            bigram
            for ngram, count in candidates.items()
            for bigram in (ngram[:2], ngram[1:])
            if len(ngram) == 3
            and 100 * count >= settings.absorbing_percent * counts[bigram]
        }
        total_words, scored = (
            sum(count for ngram, count in counts.items() if len(ngram) == 1),
            [],
        )
        for ngram in candidates.keys() - absorbed_bigrams:
            count, split_counts = counts[ngram], [
                (counts[ngram[:split]], counts[ngram[split:]])
                for split in range(1, len(ngram))
            ]
            score, _, left_count, right_count = min(
                (10**6 * count * count // (x * y), split, x, y)
                for split, (x, y) in enumerate(split_counts)
            )
            scored.append(
                (" ".join(ngram), count, left_count, right_count, total_words, score)
            )
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        ranking += [
            (lang, rank, *row) for rank, row in enumerate(scored[: settings.top], 1)
        ]
    return sorted(ranking)


def collect_sorted(df):
    return sorted(map(tuple, df.collect()))


def generate_texts(seed, num_documents=60):
    """Generate (lang, text) rows from a small, skewed vocabulary that includes some fixed phrases."""
    rng = random.Random(seed)
    words = [f"w{n}" for n in range(60)]
    vocabulary = [
        *words,
        *(" ".join(rng.sample(words, rng.choice([2, 3, 4]))) for _ in range(25)),
        ".",
        ",",
        "\n",
    ]
    rng.shuffle(vocabulary)
    weights = [1 / (rank + 3) for rank in range(len(vocabulary))]
    langs = ["en", "en", "de", None]
    return [
        (rng.choice(langs), " ".join(rng.choices(vocabulary, weights, k=150)))
        for _ in range(num_documents)
    ]


@pytest.mark.parametrize(
    "settings",
    [
        CollocationSettings(5, 3),
        CollocationSettings(40, 2, 20),
        CollocationSettings(3000, 4, 90),
    ],
)
def test_ranking_matches_brute_force(spark, many_tasks, settings):
    rows = generate_texts(settings.top)
    assert collect_sorted(
        mine_collocations(make_df(spark, rows, TEXTS_SCHEMA), settings)
    ) == brute_force_collocations(rows, settings)


def test_unigram_and_bigram_counts_are_exact_across_buckets(spark):
    rows = [(lang or "fr", text) for lang, text in generate_texts(2)]
    counts_df = count_unigrams_and_bigrams(
        make_df(spark, rows, TEXTS_SCHEMA), min_count=2, bucket_bytes=1000
    ).where("first IS NOT NULL")
    assert {
        (row.lang, *filter(None, (row.first, row.second))): row.a
        for row in counts_df.collect()
    } == {
        (lang, *ngram): count
        for lang, counts in count_all_ngrams(rows).items()
        for ngram, count in counts.items()
        if len(ngram) < 3 and count >= 2
    }


def test_score_bounds_prune_most_trigrams(spark):
    rows = [("en", text) for _, text in generate_texts(1)]
    settings = CollocationSettings(top=2, min_count=2)
    search = PhraseSearch(make_df(spark, rows, TEXTS_SCHEMA), settings)
    search.expand()
    num_frequent_trigrams = sum(
        len(ngram) == 3 and count >= 2
        for ngram, count in count_all_ngrams(rows)["en"].items()
    )
    assert search.is_settled() and search.triples[0].count() < num_frequent_trigrams / 2
    assert collect_sorted(search.finish()) == brute_force_collocations(rows, settings)


def test_search_continues_when_top_bigrams_are_absorbed_by_low_scoring_trigrams(spark):
    absorbed_texts = [f"the p{n} q{n}." * 4 for n in range(6)]
    background_texts = ["x y." * 3 + "x. y." * 3, "the." * 400]
    rows = [("en", text) for text in absorbed_texts + background_texts] + [
        ("de", "a b. a b. a b.")
    ]
    settings = CollocationSettings(1, 3)
    search = PhraseSearch(make_df(spark, rows, TEXTS_SCHEMA), settings)
    while not search.is_settled():
        search.expand()
    assert len(search.triples) == 2
    actual = collect_sorted(search.finish())
    assert actual == brute_force_collocations(rows, settings) and [
        row[2] for row in actual
    ] == ["a b", "x y"]


def test_ties_at_cutoff_are_broken_by_count_then_byte_order(spark):
    rows = [
        ("en", f"{word} {word}2." * count)
        for word, count in [("～", 3), ("🎵", 3), ("z", 3), ("é", 4), ("a", 3)]
    ]
    result_df = mine_collocations(
        make_df(spark, rows, TEXTS_SCHEMA), CollocationSettings(top=4, min_count=3)
    )
    assert [row[2] for row in collect_sorted(result_df)] == [
        "é é2",
        "a a2",
        "z z2",
        "～ ～2",
    ]


def test_handles_edge_case_rows(spark):
    texts = [
        None,
        "",
        " \t ",
        "Go GO\tgo  go go",
        "ÉTÉ Été été x\vÉtÉ ÉtÉ\fÉtÉ ÉtÉ\ra\0b c\x85d",
        prose(1, 200_000),
    ]
    rows = [(lang, text) for text in texts[:-1] for lang in (None, "und", "", "")] + [
        ("long", texts[-1])
    ]
    documents_df = with_clashing_columns(make_df(spark, rows, TEXTS_SCHEMA)).selectExpr(
        "*", "1 AS first", "2 AS a", "3 AS _digest"
    )
    settings = CollocationSettings(top=50, min_count=2)
    assert collect_sorted(
        mine_collocations(documents_df, settings)
    ) == brute_force_collocations(rows, settings)


def test_empty_input_returns_empty_result_with_expected_columns(spark):
    result_df = mine_collocations(make_df(spark, [], TEXTS_SCHEMA))
    assert result_df.isEmpty() and result_df.columns == [
        "lang",
        "rank",
        "phrase",
        "a",
        "l",
        "r",
        "n",
        "score",
    ]


def test_scores_are_exact_beyond_64_bits(spark):
    count = 3 * 10**14
    left_count = 3 * 10**14 + 1
    right_count = 6 * 10**14
    counts_df = make_df(
        spark, [(count, left_count, right_count)], "a long, l long, r long"
    )
    assert (
        counts_df.select(collocations._scaled_ratio(["a", "a"], ["l", "r"])).first()[0]
        == 499_999
    )


def test_query_matches_brute_force_on_sample_data(spark, data_root):
    data_dir = data_root / "sf0.01"
    rows = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("lang", "text")
        .collect()
    )
    result_df = queries.top_collocations(spark, str(data_dir))
    assert {
        dtype for name, dtype in result_df.dtypes if name not in ("lang", "phrase")
    } == {"bigint"}
    assert collect_sorted(result_df) == brute_force_collocations(
        rows, CollocationSettings()
    )
