"""Exact top-k inner product search using MaxScore over a sharded inverted index.

Each vector dimension is a term, whose posting list holds the vectors that are nonzero in that
dimension. Each term has an upper bound on its contribution to a score. Terms whose bounds sum to less
than the current score threshold are non-essential: a vector with only those terms cannot enter the
top k. Only essential posting lists are traversed. The others are probed, largest bound first, for
the remaining candidates (Turtle and Flood, "Query evaluation: strategies and
optimizations", 1995).

A shard consists of segments of increasing size, ordered by id. Each segment has its own bounds, and the
threshold rises from one segment to the next. Queries run against the shards in blocks, and Spark merges the hits.
Shards are searched in waves of increasing size, each starting from the thresholds set by the merged hits of
earlier waves. The number of hits per query therefore grows with the number of waves, not the number of shards.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    map_entries,
    pmod,
    sequence,
    sort_array,
    transform,
    xxhash64,
)
from pyspark.sql.types import MapType

from playmart.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    run_offsets,
    concat_ranges,
)
from playmart.llm.tasks import map_cogroups, map_groups
from playmart.operators.joins import lookup_join
from playmart.operators.rows import top_per_group
from playmart.storage.scratch import release_spills, spill, spilled

_SEGMENT_SCHEMA = "shard long, segment int, ids binary, terms binary, offsets binary, holders binary, weights binary"
_HIT_SCHEMA = "query_id long, vec_id long, score long"

_POSTING_DTYPE = np.dtype("<i4")
_FIRST_SEGMENT = 128
_SEGMENT_GROWTH = 8
_WAVE_GROWTH = 4


@dataclass(frozen=True)
class SearchSettings:
    """Task sizing: about ``shard_cells`` vector components per shard and ``block_cells`` per query block.

    ``first_wave`` is the number of shards in the first wave, which is searched without a score threshold.
    """

    shard_cells: int = 1 << 19
    block_cells: int = 1 << 20
    first_wave: int = 8

    def __post_init__(self) -> None:
        if min(self.shard_cells, self.block_cells, self.first_wave) < 1:
            raise ValueError(
                "shard_cells, block_cells and first_wave must be at least 1"
            )


@dataclass(frozen=True)
class PostingIndex:
    """A sharded inverted index: its materialized ``segments`` and the number of ``shards``."""

    segments: DataFrame
    shards: int
    settings: SearchSettings


def quantize_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Return each ``vec_id`` with its ``embedding`` quantized to integer ``weights`` using floor(scale * x).

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    weights = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return vectors.where(is_finite).select("vec_id", weights.alias("weights"))


def build_posting_index(
    vectors: DataFrame, settings: SearchSettings = SearchSettings()
) -> PostingIndex:
    """Build an inverted index from ``vec_id`` and integer ``weights``, skipping rows with a null in either.

    The weights are either an array whose indices are the terms or, for sparse vectors, a map with integer keys.
    """
    with spilled(_deduplicate_vectors(vectors)) as unique_vectors:
        num_shards = _required_partitions(unique_vectors, settings.shard_cells)
        segments = map_groups(
            unique_vectors.withColumn(
                "shard", _partition_id(unique_vectors, num_shards)
            ),
            ["shard"],
            _build_inverted_index,
            _SEGMENT_SCHEMA,
        )
        return PostingIndex(spill(segments), num_shards, settings)


def search_top_k(index: PostingIndex, queries: DataFrame, k: int) -> DataFrame:
    """Return up to ``k`` vectors with the highest inner product for each query (``vec_id``, ``weights``).

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id, and zero
    and negative scores are ranked normally. A query never matches its own id. Duplicate ids on either side
    count once, with their highest score. Shorter vectors are treated as zero-padded. Queries containing a
    null are skipped, other columns are ignored, and the result is empty if either side is empty. Sums never
    overflow silently: a top-k score that exceeds 64 bits fails the job.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    with spilled(_deduplicate_vectors(queries)) as unique_queries:
        num_blocks = _required_partitions(unique_queries, index.settings.block_cells)
        first_wave, *remaining_waves = _iter_shard_waves(
            index.shards, index.settings.first_wave
        )
        top_hits = spill(
            _merged(
                _search_shards(
                    index,
                    first_wave,
                    unique_queries.withColumn("floor", lit(None).cast("long")),
                    num_blocks,
                    k,
                ),
                k,
            )
        )
        for wave in remaining_waves:
            thresholds = top_hits.where(col("rank") == k).selectExpr(
                "query_id AS vec_id", "score AS floor"
            )
            hits = _search_shards(
                index,
                wave,
                lookup_join(unique_queries, thresholds, ["vec_id"]),
                num_blocks,
                k,
            )
            previous_hits, top_hits = top_hits, spill(
                _merged(hits.unionByName(top_hits.drop("rank")), k)
            )
            release_spills(previous_hits)
    return top_hits


class Segment:
    """Posting lists for a subset of vectors. ``postings_read`` counts the postings traversed or probed by searches."""

    def __init__(
        self,
        ids: np.ndarray,
        terms: np.ndarray,
        holders: RaggedArray,
        weights: np.ndarray,
    ):
        """``holders`` contains one posting list per term: ascending indices into ``ids``, aligned with ``weights``."""
        self.ids, self.postings_read = ids, 0
        self._terms = terms
        self._holders = holders
        self._weights = RaggedArray(weights, holders.offsets)
        self._postings = [
            (holders.at(i).astype(np.intp), self._weights.at(i))
            for i in range(len(terms))
        ]
        self._extremes = [
            (int(values.min()), int(values.max())) for _, values in self._postings
        ]
        self._places = {
            term: term_index for term_index, term in enumerate(terms.tolist())
        }

    @classmethod
    def of(
        cls, ids: np.ndarray, vectors: RaggedArray, terms: np.ndarray | None = None
    ) -> Segment:
        """Build a segment from vectors. ``terms`` gives each value's term and defaults to its component index."""
        terms = _component_indices(vectors) if terms is None else terms
        nonzero_indices = np.flatnonzero(vectors.values)
        nonzero_indices = nonzero_indices[
            np.argsort(terms[nonzero_indices], kind="stable")
        ]
        term_offsets = run_offsets(terms[nonzero_indices])
        return cls(
            ids,
            terms[nonzero_indices[term_offsets[:-1]]],
            RaggedArray(vectors.owners[nonzero_indices], term_offsets),
            vectors.values[nonzero_indices],
        )

    @classmethod
    def from_row(cls, row: dict) -> Segment:
        ids, terms, offsets = (
            np.frombuffer(row[name], np.int64) for name in ("ids", "terms", "offsets")
        )
        deltas = np.frombuffer(row["holders"], _POSTING_DTYPE)
        weights = np.frombuffer(
            row["weights"],
            f"<i{len(row['weights']) // len(deltas) if len(deltas) else 1}",
        )
        return cls(
            ids,
            terms,
            RaggedArray(np.cumsum(deltas), offsets),
            weights.astype(np.int64),
        )

    def as_row(self) -> dict:
        """Serialize the segment. Postings are delta-encoded to compress well, and weights use the smallest dtype."""
        weights = self._weights.values
        weight_dtype = np.min_scalar_type(
            min(int(weights.min(initial=0)), -1 - int(weights.max(initial=0)))
        )
        return {
            "ids": self.ids.tobytes(),
            "terms": self._terms.tobytes(),
            "offsets": self._holders.offsets.tobytes(),
            "holders": np.diff(self._holders.values, prepend=0)
            .astype(_POSTING_DTYPE)
            .tobytes(),
            "weights": weights.astype(weight_dtype).tobytes(),
        }

    def reaching(
        self, query: dict[int, int], threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of vectors scoring at least ``threshold`` for a {term: weight} query."""
        term_bounds, max_abs_score = [], 0
        for term, query_weight in query.items():
            if (term_index := self._places.get(term)) is not None:
                low, high = sorted(
                    query_weight * weight for weight in self._extremes[term_index]
                )
                term_bounds.append((max(high, 0), term_index, query_weight))
                max_abs_score += max(high, -low)
        term_bounds.sort()
        cumulative_bounds = [0, *accumulate(bound for bound, _, _ in term_bounds)]
        num_non_essential = max(bisect_left(cumulative_bounds, threshold) - 1, 0)
        score_dtype = np.int64 if max_abs_score < 1 << 63 else object

        scores = np.zeros(len(self.ids), score_dtype)
        for _, term_index, query_weight in term_bounds[num_non_essential:]:
            postings, weights = self._postings[term_index]
            np.add.at(
                scores, postings, weights.astype(score_dtype, copy=False) * query_weight
            )
            self.postings_read += len(postings)

        candidates = np.flatnonzero(
            scores >= threshold - cumulative_bounds[num_non_essential]
        )
        scores = scores[candidates]
        while num_non_essential and len(candidates):
            num_non_essential -= 1
            _, term_index, query_weight = term_bounds[num_non_essential]
            postings, weights = self._postings[term_index]
            positions = postings[:-1].searchsorted(candidates)
            scores += (weights[positions] * (postings[positions] == candidates)).astype(
                score_dtype, copy=False
            ) * query_weight
            self.postings_read += len(candidates)
            is_competitive = scores >= threshold - cumulative_bounds[num_non_essential]
            candidates = candidates[is_competitive]
            scores = scores[is_competitive]
        return self.ids[candidates], scores


def search_segments(
    segments: list[Segment],
    query_id: int,
    query: dict[int, int],
    k: int,
    min_score: float = -math.inf,
) -> dict[int, int]:
    """Return the top ``k`` scores, keyed by vector id, that meet the ``min_score`` set by other shards.

    ``min_score`` is inclusive because a tie can still win on id. Within a shard, ids increase across
    segments, so a later vector must strictly exceed the shard's current k-th score.
    """
    top_scores: dict[int, int] = {}
    for segment in segments:
        ids, scores = segment.reaching(
            query, min(top_scores.values()) + 1 if len(top_scores) == k else min_score
        )
        hits = sorted(
            [*top_scores.items(), *zip(ids.tolist(), scores.tolist())],
            key=lambda hit: (-hit[1], hit[0]),
        )
        top_scores = {}
        for vec_id, score in hits:
            if vec_id != query_id:
                top_scores.setdefault(vec_id, score)
            if len(top_scores) == k:
                break
    return top_scores


def _iter_shard_waves(num_shards: int, first_wave_size: int) -> Iterator[range]:
    start, stop = 0, first_wave_size
    while start < num_shards:
        yield range(start, min(stop, num_shards))
        start, stop = stop, stop * _WAVE_GROWTH


def _search_shards(
    index: PostingIndex, shard_ids: range, queries: DataFrame, num_blocks: int, k: int
) -> DataFrame:
    """Return each shard's top ``k`` hits per query that meet the query's score threshold (``floor``)."""
    segments = index.segments.where(col("shard").between(shard_ids[0], shard_ids[-1]))
    return map_cogroups(
        segments.withColumn("block", _explode_partition_ids(range(num_blocks))),
        queries.withColumn("block", _partition_id(queries, num_blocks)).withColumn(
            "shard", _explode_partition_ids(shard_ids)
        ),
        ["shard", "block"],
        partial(_search_shard, k),
        _HIT_SCHEMA,
    )


def _merged(hits: DataFrame, k: int) -> DataFrame:
    unique_hits = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    top_hits = top_per_group(unique_hits, ["query_id"], [desc("score"), "vec_id"], k)
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Return distinct, non-null rows of ``vec_id`` and a ``weights`` array, plus sorted ``terms`` for map input."""
    columns = {"weights": col("weights")}
    if isinstance(vectors.schema["weights"].dataType, MapType):
        entries = sort_array(map_entries("weights"))
        columns = {"weights": entries["value"], "terms": entries["key"]}
    arrays = (
        values.cast("array<long>").alias(name) for name, values in columns.items()
    )
    rows = vectors.select(col("vec_id").cast("long"), *arrays)
    return rows.where(isnotnull("vec_id") & forall("weights", isnotnull)).distinct()


def _required_partitions(vectors: DataFrame, cells_per_partition: int) -> int:
    return math.ceil(
        (vectors.agg(F.sum(F.size("weights") + 1)).first()[0] or 1)
        / cells_per_partition
    )


def _partition_id(vectors: DataFrame, parts: int) -> Column:
    """Assign a partition by hashing all columns, which avoids skew when many distinct rows share a vector or id."""
    return pmod(xxhash64(*vectors.columns), lit(parts))


def _explode_partition_ids(parts: range) -> Column:
    return explode(sequence(lit(parts[0]).cast("long"), lit(parts[-1])))


def _component_indices(vectors: RaggedArray) -> np.ndarray:
    return concat_ranges(np.zeros_like(vectors.lengths), vectors.lengths)


def _extract_weights_and_terms(rows: pa.Table) -> tuple[RaggedArray, np.ndarray]:
    """Return the weights of each row and a flat array with the term of each weight."""
    weight_lists = rows["weights"].combine_chunks()
    weights = RaggedArray(
        weight_lists.flatten().to_numpy(),
        lengths_to_offsets(weight_lists.value_lengths().to_numpy()),
    )
    is_sparse = "terms" in rows.column_names
    return weights, (
        rows["terms"].combine_chunks().flatten().to_numpy()
        if is_sparse
        else _component_indices(weights)
    )


def _build_inverted_index(shard: pa.Table) -> dict:
    shard = shard.sort_by("vec_id")
    rows = []
    start = 0
    size = _FIRST_SEGMENT
    while start < len(shard):
        segment_vectors = shard.slice(start, size)
        segment = Segment.of(
            segment_vectors["vec_id"].to_numpy(),
            *_extract_weights_and_terms(segment_vectors),
        )
        rows.append(
            {
                "shard": shard["shard"][0].as_py(),
                "segment": len(rows),
                **segment.as_row(),
            }
        )
        start, size = start + size, size * _SEGMENT_GROWTH
    return {name: [row[name] for row in rows] for name in rows[0]}


def _search_shard(k: int, shard: pa.Table, queries: pa.Table) -> dict:
    if not len(shard) or not len(queries):
        return {}
    segments = [Segment.from_row(row) for row in shard.sort_by("segment").to_pylist()]
    (weights, terms), hits = _extract_weights_and_terms(queries), []
    terms = RaggedArray(terms, weights.offsets)
    for i, (query_id, min_score) in enumerate(
        zip(queries["vec_id"].to_pylist(), queries["floor"].to_pylist())
    ):
        query = {
            term: weight
            for term, weight in zip(terms.at(i).tolist(), weights.at(i).tolist())
            if weight
        }
        top_scores = search_segments(
            segments, query_id, query, k, -math.inf if min_score is None else min_score
        )
        hits += [(query_id, *hit) for hit in top_scores.items()]
    return dict(zip(("query_id", "vec_id", "score"), zip(*hits)))
