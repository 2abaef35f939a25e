"""Tests for the vector index against brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest

from playmart.llm import queries
from playmart.llm.centroids import CentroidGraph, IndexSettings
from playmart.llm.neighbours import build_index, find_nearest_neighbours, recall, search
from tests.llm.support import make_df, with_clashing_columns

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_neighbours(vectors, query_ids, k=10):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    rows = []
    for query_id in query_ids:
        distances = np.sqrt(((matrix - matrix[ids == query_id]) ** 2).sum(axis=1))
        nearest_indices = [
            i for i in np.lexsort((ids, distances)) if ids[i] != query_id
        ][:k]
        rows += [
            (query_id, rank, ids[i], distances[i])
            for rank, i in enumerate(nearest_indices, 1)
        ]
    return rows


def compute_recall(actual, ground_truth):
    expected_scores = {
        (query_id, vec_id): score for query_id, _, vec_id, score in ground_truth
    }
    hits = [row for row in actual if (row.query_id, row.vec_id) in expected_scores]
    assert len(actual) == len(ground_truth)
    assert all(
        row.score == pytest.approx(expected_scores[row.query_id, row.vec_id], rel=1e-14)
        for row in hits
    )
    return len(hits) / len(ground_truth)


@pytest.fixture(scope="module")
def clustered():
    """Return vectors keyed by ID and clustered around 40 centroids. A third are duplicates of one vector."""
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40, 16))[rng.integers(0, 40, 4500)] + 0.3 * rng.normal(
        size=(4500, 16)
    )
    points[::3] = points[0]
    return dict(enumerate(points.tolist()))


def test_index_recall_pruning_and_replication(spark, many_tasks, clustered):
    vectors_df = with_clashing_columns(
        make_df(spark, list(clustered.items()), VECTORS_SCHEMA)
    )
    index = build_index(
        vectors_df, IndexSettings(sample=2000, shard_rows=300, query_block=30)
    )
    queries_df = vectors_df.where("vec_id % 50 = 0")
    ground_truth = brute_force_neighbours(clustered, range(0, 4500, 50))

    measured_recall = compute_recall(search(index, queries_df).collect(), ground_truth)
    assert measured_recall >= 0.9 and recall(index, queries_df) == pytest.approx(
        measured_recall
    )
    assert sorted(search(index, queries_df, exhaustive=True).collect()) == ground_truth
    assert (
        index.postings.select("vec_id").distinct().count()
        == 4500
        < index.sizes.sum()
        <= 4 * 4500
    )
    probe_counts = [
        len(index.graph.lists_for(np.array(clustered[n]), index.sizes, 11))
        for n in range(1, 300, 3)
    ]
    assert np.mean(probe_counts) < len(index.sizes) / 5


def test_beam_width_grows_until_queries_reach_their_own_cluster():
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(600, 64))
    sample = np.repeat(centroids, 8, axis=0) + 0.1 * rng.normal(size=(4800, 64))
    graph = CentroidGraph(sample, 600 * 64, IndexSettings(degree=4, beam=2))
    primary_list_ids = graph.postings(centroids)[:, 0]
    assert (
        np.mean(
            [
                list_id in graph.lists_for(query, np.full(600, 64), 11)
                for query, list_id in zip(centroids, primary_list_ids)
            ]
        )
        > 0.9
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {
        1: [1.0, 0.0],
        2: [0.0, 1.0],
        3: [-1.0, 0.0],
        4: [0.0, -1.0],
        9: [1.0, 0.0],
    }
    edge_case_rows = [
        (5, None),
        (6, [0.0, 0.0]),
        (7, [1.0, None]),
        (8, [math.nan, 1.0]),
        (10, [math.inf, 1.0]),
        (11, []),
        (12, [1.0]),
    ]
    vectors_df = make_df(
        spark,
        [*valid_vectors.items(), *edge_case_rows, (None, [1.0, 1.0]), (2, [0.0, 1.0])],
        VECTORS_SCHEMA,
    )
    assert sorted(
        find_nearest_neighbours(vectors_df, vectors_df).collect()
    ) == brute_force_neighbours(valid_vectors, valid_vectors)


def test_vectors_of_different_dimensions_are_searched_separately(spark):
    vectors_1d = {1: [1.0], 2: [3.0]}
    vectors_2d = {3: [1.0, 0.0], 4: [0.0, 1.0], 5: [2.0, 2.0]}
    vectors_df = make_df(spark, list((vectors_1d | vectors_2d).items()), VECTORS_SCHEMA)
    assert sorted(
        find_nearest_neighbours(vectors_df, vectors_df).collect()
    ) == brute_force_neighbours(vectors_1d, vectors_1d) + brute_force_neighbours(
        vectors_2d, vectors_2d
    )
    with pytest.raises(ValueError, match="lengths"):
        build_index(vectors_df)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0])]])
def test_returns_no_results_without_candidates(spark, rows):
    vectors_df = make_df(spark, rows, VECTORS_SCHEMA)
    assert find_nearest_neighbours(vectors_df, vectors_df).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_query_recall_is_at_least_90_percent(spark, data_root, scale):
    vectors = dict(
        spark.read.parquet(f"{data_root}/{scale}/embeddings.parquet")
        .select("vec_id", "embedding")
        .collect()
    )
    ground_truth = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )
    assert (
        compute_recall(
            queries.nearest_vectors(spark, str(data_root / scale)).collect(),
            ground_truth,
        )
        >= 0.9
    )
