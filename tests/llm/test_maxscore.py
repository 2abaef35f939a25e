"""Tests that MaxScore matches brute-force top-k search while reading fewer postings."""

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from playmart.llm import queries
from playmart.llm.arrays import RaggedArray, lengths_to_offsets
from playmart.llm.maxscore import (
    SearchSettings,
    Segment,
    search_segments,
    build_posting_index,
    quantize_vectors,
    search_top_k,
)
from tests.llm.support import make_df, with_clashing_columns

WEIGHTS_SCHEMA = "vec_id long, weights array<long>"


def brute_force_top_k(rows, query_rows, k):
    scores = {query_id: {} for query_id, _ in query_rows}
    for query_id, query in query_rows:
        for vec_id, vector in rows:
            if vec_id != query_id:
                score = sum(a * b for a, b in zip(query, vector))
                scores[query_id][vec_id] = max(
                    score, scores[query_id].get(vec_id, score)
                )
    return sorted(
        (query_id, rank, *hit)
        for query_id, query_scores in scores.items()
        for rank, hit in enumerate(
            sorted(query_scores.items(), key=lambda hit: (-hit[1], hit[0]))[:k], 1
        )
    )


def collect_sorted(df):
    return sorted(map(tuple, df.collect()))


def make_segment(vectors, first_id=0):
    values = np.array([value for vector in vectors for value in vector], np.int64)
    segment = Segment.of(
        first_id + np.arange(len(vectors)),
        RaggedArray(values, lengths_to_offsets(list(map(len, vectors)))),
    )
    return Segment.from_row(segment.as_row())


vectors = st.lists(
    st.sampled_from([0, 0, 1, -1, 2, -3, 127, 128, -129, 2**40, -(2**62)]), max_size=6
)


@given(st.lists(vectors, min_size=1, max_size=30), vectors, st.integers(1, 4))
def test_pruning_preserves_top_k(rows, query, k):
    segments = [
        make_segment(rows[start : start + 5], start) for start in range(0, len(rows), 5)
    ]
    actual = search_segments(
        segments, 3, {term: weight for term, weight in enumerate(query) if weight}, k
    )
    assert list(actual.items()) == [
        row[2:] for row in brute_force_top_k(list(enumerate(rows)), [(3, query)], k)
    ]


def test_skips_most_postings_of_non_essential_terms():
    rng = np.random.default_rng(0)
    common_weights = rng.integers(1, 4, (4000, 20))
    rare_weights = rng.integers(50, 99, (4000, 10)) * (rng.random((4000, 10)) < 0.02)
    rows = np.hstack([common_weights, rare_weights])
    segments = [
        make_segment(rows[:200].tolist()),
        make_segment(rows[200:].tolist(), 200),
    ]
    actual = search_segments(segments, -1, dict.fromkeys(range(30), 1), 5)
    assert list(actual.values()) == sorted(rows.sum(axis=1), reverse=True)[:5]
    assert segments[1].postings_read < np.count_nonzero(rows[200:]) / 8


def test_threshold_from_other_shards_prunes_postings_and_results():
    rng = np.random.default_rng(2)
    common_weights = rng.integers(1, 4, (2000, 20))
    rare_weights = rng.integers(50, 99, (2000, 10)) * (rng.random((2000, 10)) < 0.02)
    rows = np.hstack([common_weights, rare_weights])
    query = dict.fromkeys(range(30), 1)
    baseline_segment = make_segment(rows.tolist())
    pruned_segment = make_segment(rows.tolist())
    threshold = int(rows.sum(axis=1).max())
    top_hits = {
        vec_id: score
        for vec_id, score in search_segments([baseline_segment], -1, query, 5).items()
        if score == threshold
    }
    assert (
        search_segments([pruned_segment], -1, query, 5, threshold) == top_hits
        and 0 < len(top_hits) < 5
    )
    assert pruned_segment.postings_read < baseline_segment.postings_read / 20


def test_handles_sparse_vectors_with_large_term_ids(spark):
    rng = np.random.default_rng(3)
    vocabulary = [-(2**62), *rng.integers(0, 2**62, 39).tolist()]
    dense_rows = list(
        enumerate(
            (rng.integers(-2, 6, (600, 40)) * (rng.random((600, 40)) < 0.06)).tolist()
        )
    )
    sparse_rows = [
        (vec_id, {term: x for term, x in zip(vocabulary, vector) if x})
        for vec_id, vector in dense_rows
    ]
    vectors_df = make_df(
        spark,
        [*sparse_rows, sparse_rows[0], (620, None), (640, {1: None})],
        "vec_id long, weights map<long, int>",
    )
    index = build_posting_index(
        vectors_df, SearchSettings(shard_cells=400, first_wave=1)
    )
    assert collect_sorted(
        search_top_k(index, vectors_df.where("vec_id % 20 = 0"), 4)
    ) == brute_force_top_k(dense_rows, dense_rows[::20], 4)


@pytest.mark.parametrize(
    "settings",
    [
        SearchSettings(),
        SearchSettings(shard_cells=2000, block_cells=150),
        SearchSettings(shard_cells=2000, block_cells=150, first_wave=1),
    ],
)
def test_ranking_matches_brute_force_across_shards_and_blocks(spark, settings):
    """Exercise tie-breaking: a third of the vectors are identical, and small weights cause many more ties."""
    rng = np.random.default_rng(1)
    rows = [
        (n, [3, 3, -3, 0, 3, 1] if n % 3 == 0 else rng.integers(-3, 4, 6).tolist())
        for n in range(1500)
    ]
    index = build_posting_index(make_df(spark, rows, WEIGHTS_SCHEMA), settings)
    assert collect_sorted(
        search_top_k(index, make_df(spark, rows[::25], WEIGHTS_SCHEMA), 5)
    ) == brute_force_top_k(rows, rows[::25], 5)
    num_populated_shards = index.segments.select("shard").distinct().count()
    assert (
        num_populated_shards
        == index.shards
        == math.ceil(1500 * 7 / settings.shard_cells)
    )


def test_handles_edge_case_rows_and_skips_invalid_vectors(spark):
    valid_rows = [(0, [0.5, -0.001])] * 2 + [
        (1, []),
        (2, [0.0]),
        (3, [-1.0, 2.0, 9.0]),
        (3, [1.0]),
        (-4, [-2.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [1.0]),
    ]
    vectors_df = quantize_vectors(
        with_clashing_columns(
            make_df(
                spark, valid_rows + invalid_rows, "vec_id long, embedding array<double>"
            )
        )
    )
    quantized_rows = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    vectors_df = with_clashing_columns(vectors_df)
    assert collect_sorted(
        search_top_k(build_posting_index(vectors_df), vectors_df, 9)
    ) == brute_force_top_k(quantized_rows, quantized_rows, 9)
    sharded_index = build_posting_index(
        vectors_df.selectExpr("*", "1 AS terms"),
        SearchSettings(shard_cells=3, first_wave=1),
    )
    assert collect_sorted(
        search_top_k(sharded_index, vectors_df.selectExpr("*", "99 AS floor"), 2)
    ) == brute_force_top_k(quantized_rows, quantized_rows, 2)


def test_returns_no_results_for_empty_inputs_or_self_match(spark):
    empty_df = make_df(spark, [], WEIGHTS_SCHEMA)
    single_row_df = make_df(spark, [(1, [1])], WEIGHTS_SCHEMA)
    assert all(
        search_top_k(build_posting_index(vectors_df), queries_df, 5).isEmpty()
        for vectors_df, queries_df in [
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        ]
    )


def test_raises_on_int64_score_overflow(spark):
    vectors_df = make_df(spark, [(1, [2**40]), (2, [2**40])], WEIGHTS_SCHEMA)
    with pytest.raises(Exception, match="too large"):
        search_top_k(build_posting_index(vectors_df), vectors_df, 1).collect()


def test_query_matches_brute_force_on_sample_data(spark, data_root):
    data_dir = data_root / "sf0.1"
    embedding_rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").collect()
    rows = [
        (row.vec_id, [math.floor(256 * x) for x in row.embedding])
        for row in embedding_rows
    ]
    result_df = queries.top_inner_products(spark, str(data_dir))
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert collect_sorted(result_df) == brute_force_top_k(
        rows, [row for row in rows if row[0] % 50 == 0], 5
    )
