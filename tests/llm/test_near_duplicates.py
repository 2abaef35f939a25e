"""Tests that BagMinHash is unbiased and that near-duplicate clusters match an all-pairs comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from playmart.llm import queries
from playmart.llm.bagminhash import Bags, compute_signatures
from playmart.llm.linking import EDGE_SCHEMA, find_connected_components
from playmart.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    compute_multiset_overlaps,
    cluster_near_duplicates,
)
from tests.llm.support import (
    replace_words,
    make_df,
    prose,
    thue_morse_pair,
    with_clashing_columns,
)


def shingles(text):
    words = (text or "").lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def reference_components(nodes, edges):
    components = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((components[a], components[b]))
        components = (
            {
                node: low if label == high else label
                for node, label in components.items()
            }
            if low != high
            else components
        )
    return components


def brute_force_clusters(rows):
    multisets = {doc_id: shingles(text) for doc_id, text in rows}
    overlaps = (
        (a, b, (multisets[a] & multisets[b]).total())
        for a, b in itertools.combinations(multisets, 2)
    )
    return reference_components(
        multisets,
        [
            (a, b)
            for a, b, n in overlaps
            if n / (multisets[a].total() + multisets[b].total() - n) >= 0.8
        ],
    )


def to_multisets(*weights):
    """Build one multiset per weight vector, over a shared set of elements."""
    multiset_ids, elements = np.nonzero(np.array(weights))
    return Bags(
        multiset_ids,
        elements.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03),
        np.array(weights)[multiset_ids, elements],
        len(weights),
    )


@pytest.mark.parametrize(
    "first, second",
    [
        ([1], [10]),
        ([5], [7]),
        ([3, 30, 0], [20, 7, 4]),
        ([1000, 1], [777, 300]),
        ([1] * 900 + [0] * 100, [0] * 100 + [1] * 900),
        (list(range(200)), list(range(200, 0, -1))),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(first, second):
    signature_size = 20_000
    similarity = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    a, b = compute_signatures(to_multisets(first, second), signature_size)
    assert (a == b).mean() == pytest.approx(
        similarity, abs=4 * (similarity * (1 - similarity) / signature_size) ** 0.5
    )


def test_union_signature_is_elementwise_minimum_of_signatures():
    weights = np.random.default_rng(0).integers(0, 40, (300, 6)) + [1, 0, 0, 0, 0, 0]
    assert (
        compute_signatures(to_multisets(*weights), 120).min(axis=0)
        == compute_signatures(to_multisets(weights.max(axis=0)), 120)
    ).all()


def test_overlaps_count_repeated_shingles():
    texts = [
        "a b c d e " * 9,
        "A b c d e " * 4 + "f",
        "",
        "a b",
        prose(1, 9000),
        replace_words(prose(1, 9000), 50),
    ]
    expected = [[(shingles(a) & shingles(b)).total() for b in texts] for a in texts]
    assert compute_multiset_overlaps(pa.array(texts), 5).tolist() == expected


@pytest.mark.parametrize("tile", [4, 128])
def test_clusters_match_brute_force(spark, many_tasks, tile):
    texts = [
        None,
        "",
        "  ",
        "Two words",
        "two  WORDS",
        "words two",
        "go " * 400,
        "go " * 390,
        "go " * 100,
    ]
    texts += (
        [prose("copy")] * 25
        + [prose(n) for n in range(25)]
        + [prose("long", 20_000), replace_words(prose("long", 20_000), 90)]
    )
    # Variants on both sides of the threshold, a chain of cumulative edits, and unrelated texts that share a passage.
    texts += [replace_words(prose("cloud", 200), 2 + n % 5, n) for n in range(70)]
    texts += itertools.accumulate(
        range(25),
        lambda text, n: replace_words(text, 3, n),
        initial=prose("chain", 200),
    )
    texts += [f"{prose('passage', 100)} {prose(-n, 14 + n % 20)}" for n in range(1, 60)]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    actual = cluster_near_duplicates(
        make_df(spark, rows), NearDuplicateSettings(tile=tile)
    ).collect()
    assert len(actual) == len(rows) and dict(actual) == brute_force_clusters(rows)


def test_handles_null_and_duplicate_ids_and_preserves_columns(spark):
    rows = [
        (None, prose(1)),
        (None, prose(1)),
        (3, prose(1)),
        (4, replace_words(prose(1), 1)),
        (5, prose(2)),
        (5, prose(2)),
        (6, None),
    ]
    documents_df = with_clashing_columns(make_df(spark, rows))
    assert Counter(cluster_near_duplicates(documents_df).collect()) == {
        (None, None): 2,
        (3, 3): 1,
        (4, 3): 1,
        (5, 5): 2,
        (6, 6): 1,
    }
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == {
        None: 2,
        3: 1,
        5: 1,
        6: 1,
    }
    assert drop_near_duplicates(make_df(spark, [])).count() == 0


def test_finds_connected_components_in_long_path_and_star_graphs(spark, many_tasks):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(2000, n) for n in range(1000, 1200)]
        + [(7, 7), (-5, 2**62)]
    )
    nodes = {node for edge in edges for node in edge}
    assert dict(
        find_connected_components(
            make_df(spark, edges, EDGE_SCHEMA), links_per_task=60
        ).collect()
    ) == reference_components(nodes, edges)


def test_query_matches_brute_force_on_sample_data(spark, data_root):
    data_dir = data_root / "sf0.001"
    rows = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert dict(
        queries.near_duplicate_classes(spark, str(data_dir)).collect()
    ) == brute_force_clusters(rows)


def test_thue_morse_strings_do_not_cause_hash_collisions():
    assert compute_multiset_overlaps(pa.array(thue_morse_pair()), 5).tolist() == [
        [1, 0],
        [0, 1],
    ]


def test_text_without_spaces_uses_character_shingles():
    text = "".join(chr(0x4E00 + n) for n in range(2000))
    assert compute_multiset_overlaps(
        pa.array([text, f"{text[:900]}雨{text[901:]}"]), 5
    ).tolist() == [[1996, 1991], [1991, 1996]]
