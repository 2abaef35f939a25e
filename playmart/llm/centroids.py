"""In-memory part of the vector index: balanced centroids and a neighbour graph for searching them.

Follows the SPANN design (Chen et al., NeurIPS 2021) and is fitted on a bounded sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ROWS_PER_BATCH = 1024
_SPLIT_ROUNDS, _REFINING_ROUNDS = 4, 4
_TRIAL_QUERIES, _TRIAL_NEIGHBOURS = 256, 10


@dataclass(frozen=True)
class IndexSettings:
    """Settings for index training, layout and search.

    Training uses at most ``sample`` vectors and fits one centroid per ``list_size`` rows, capped at one per eight
    sampled vectors. Past that cap, posting lists grow and are still read in full, so scale the sample with the table.
    Each vector is assigned to up to ``replicas`` lists whose centroids are within ``closure`` times
    the distance to its nearest centroid. The graph has ``degree`` edges per centroid, and ``beam`` is the
    minimum beam width. The beam width and pruning ratio are tuned to reach ``recall`` on the sample.
    Each task holds about ``shard_rows`` postings and ``query_block`` queries.
    """

    sample: int = 50_000
    list_size: int = 64
    replicas: int = 4
    closure: float = 1.15
    degree: int = 24
    beam: int = 32
    recall: float = 0.97
    shard_rows: int = 4096
    query_block: int = 16_384


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances by matrix product. Due to rounding error, use only to select candidates."""
    return np.maximum(
        (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T, 0
    )


class CentroidGraph:
    """Assigns vectors to posting lists and selects the lists to probe for a query."""

    def __init__(self, sample: np.ndarray, rows: int, settings: IndexSettings):
        """Fit the graph on a non-empty ``sample`` drawn from a dataset of ``rows`` vectors."""
        self.settings = settings
        unique_vectors = np.unique(sample, axis=0)
        num_lists = np.clip(
            rows // settings.list_size, 1, max(len(unique_vectors) // 8, 1)
        )
        self.centroids = _refine_centroids(
            unique_vectors, np.array(_balanced_kmeans(unique_vectors, int(num_lists)))
        )
        # A ring through all centroids keeps the graph connected.
        ring = np.roll(np.arange(len(self.centroids)), 1)
        self._links = np.column_stack(
            [
                _find_nearest(self.centroids, self.centroids, settings.degree + 1)[0],
                ring,
            ]
        )
        trial_queries = np.random.default_rng(0).permutation(unique_vectors)[
            :_TRIAL_QUERIES
        ]
        self.ratio = self._sufficient_ratio(trial_queries, unique_vectors)
        self.beam = settings.beam
        while (
            self.beam < len(self.centroids)
            and self._share_reaching_home(trial_queries) < settings.recall
        ):
            self.beam *= 2

    def postings(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to its nearest list, plus replicas if near a cluster boundary. Rows are padded with -1.

        A list is skipped if its centroid is much closer to an already selected centroid than to the vector,
        since a query that probes one would usually probe the other.
        """
        nearest, distances = _find_nearest(
            vectors, self.centroids, 2 * self.settings.replicas
        )
        selected = distances <= self.settings.closure * distances[:, :1]
        for rank in range(1, nearest.shape[1]):
            centroid_distances = np.linalg.norm(
                self.centroids[nearest[:, :rank]]
                - self.centroids[nearest[:, rank, None]],
                axis=2,
            )
            is_redundant = (
                selected[:, :rank] & (centroid_distances < distances[:, rank, None] / 2)
            ).any(axis=1)
            selected[:, rank] &= ~is_redundant & (
                selected[:, :rank].sum(axis=1) < self.settings.replicas
            )
        return np.where(selected, nearest, -1)

    def lists_for(
        self, query: np.ndarray, list_sizes: np.ndarray, k: int
    ) -> np.ndarray:
        """Return the lists within the pruning ratio, plus more if they might hold fewer than ``k`` distinct vectors.

        Uses best-first search, expanding every centroid that is selected or in the beam.
        """
        num_centroids = len(self.centroids)
        distances = np.full(num_centroids, np.inf)
        expanded = np.zeros(num_centroids, bool)
        frontier = np.arange(0, num_centroids, int(num_centroids**0.5))
        while len(frontier):
            distances[frontier] = np.linalg.norm(
                self.centroids[frontier] - query, axis=1
            )
            visited = np.flatnonzero(np.isfinite(distances))
            visited = visited[np.argsort(distances[visited], kind="stable")]
            num_within_ratio = np.searchsorted(
                distances[visited],
                self.ratio * _reference_distance(distances[visited]),
                "right",
            )
            num_probes = max(
                num_within_ratio,
                np.searchsorted(
                    np.cumsum(list_sizes[visited]), k * self.settings.replicas
                )
                + 1,
            )
            candidates = visited[: max(num_probes, self.beam)]
            frontier = np.unique(self._links[candidates[~expanded[candidates]]])
            frontier, expanded[candidates] = (
                frontier[np.isinf(distances[frontier])],
                True,
            )
        return visited[:num_probes]

    def _share_reaching_home(self, queries: np.ndarray) -> float:
        """Measure nearest-centroid recall. Searches can miss because the graph routes poorly between distant clusters."""
        nearest_ids = _find_nearest(queries, self.centroids, 1)[0][:, 0]
        list_sizes = np.ones(len(self.centroids))
        return float(
            np.mean(
                [
                    nearest_id in self.lists_for(query, list_sizes, 0)
                    for query, nearest_id in zip(queries, nearest_ids)
                ]
            )
        )

    def _sufficient_ratio(self, queries: np.ndarray, sample: np.ndarray) -> float:
        """Find the smallest pruning ratio at which the trial queries reach the target recall on the sample."""
        ratios = [1.0]
        for query, neighbours in zip(
            queries, _find_nearest(queries, sample, _TRIAL_NEIGHBOURS + 1)[0]
        ):
            distances = np.linalg.norm(self.centroids - query, axis=1)
            required_radii = np.append(distances, np.inf)[
                self.postings(sample[neighbours[1:]])
            ].min(axis=1, initial=np.inf)
            ratios += list(
                required_radii / max(_reference_distance(np.sort(distances)), 1e-300)
            )
        return max(float(np.quantile(ratios, self.settings.recall)), 1.0)


def _reference_distance(sorted_distances: np.ndarray) -> float:
    """Return the second-nearest centroid's distance as the pruning baseline, since the nearest may be the query itself."""
    return sorted_distances[:2][-1]


def _find_nearest(
    vectors: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each vector's ``k`` nearest ``candidates``, nearest first."""
    k = min(k, len(candidates))
    batch_size = max(_ROWS_PER_BATCH**2 // len(candidates), 1)
    indices = np.empty((len(vectors), k), np.int64)
    distances = np.empty((len(vectors), k))
    for start in range(0, len(vectors), batch_size):
        sq_distances = squared_distances(
            vectors[start : start + batch_size], candidates
        )
        nearest = np.argpartition(sq_distances, k - 1, axis=1)[:, :k]
        nearest = np.take_along_axis(
            nearest, np.argsort(np.take_along_axis(sq_distances, nearest, 1), axis=1), 1
        )
        indices[start : start + batch_size] = nearest
        distances[start : start + batch_size] = (
            np.take_along_axis(sq_distances, nearest, 1) ** 0.5
        )
    return indices, distances


def _balanced_kmeans(points: np.ndarray, parts: int) -> list[np.ndarray]:
    """Compute ``parts`` centroids by bisecting k-means, placing each split so that cluster sizes stay balanced."""
    if parts == 1:
        return [points.mean(axis=0)]
    split_idx = len(points) * (parts // 2) // parts
    direction = points[len(points) // 2] - points.mean(axis=0)
    for _ in range(_SPLIT_ROUNDS):
        left, right = np.split(
            points[np.argsort(points @ direction, kind="stable")], [split_idx]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _balanced_kmeans(left, parts // 2) + _balanced_kmeans(
        right, parts - parts // 2
    )


def _refine_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Run a few k-means iterations to smooth the hierarchical split boundaries, keeping sizes roughly balanced."""
    for _ in range(_REFINING_ROUNDS):
        assignments = _find_nearest(points, centroids, 1)[0][:, 0]
        sums = centroids.copy()
        sizes = np.bincount(assignments, minlength=len(centroids)) + 1
        np.add.at(sums, assignments, points)
        centroids = sums / sizes[:, None]
    return centroids
