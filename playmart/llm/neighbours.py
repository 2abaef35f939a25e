"""Approximate nearest neighbour search over balanced posting lists.

The lists are concatenated and split into equal-sized shards, so small lists share a task and an
oversized list (e.g. from duplicate vectors) is spread over several. Queries are routed to the shards
that hold their lists, and each shard returns its top k per query. A shard is replicated
once per block of queries that probe it, and skipped if there are none.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from playmart.llm.arrays import (
    RaggedArray,
    to_matrix,
    lengths_to_offsets,
    is_run_start,
    group_by_key,
    run_offsets,
    concat_ranges,
)
from playmart.llm.centroids import CentroidGraph, IndexSettings, squared_distances
from playmart.llm.tasks import map_cogroups, map_partitions
from playmart.operators.joins import lookup_join
from playmart.storage.scratch import spill

_HIT_SCHEMA = "query_id long, vec_id long, score double"
_ROWS_AT_ONCE, _QUERIES_AT_ONCE = 1024, 32

# Relative to the squared norms, and well above the rounding error of a matrix product.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class VectorIndex:
    """Index of ``postings`` (``list``, ``vec_id``, ``embedding``) and list ``sizes``. ``graph`` is None if empty."""

    graph: CentroidGraph | None
    postings: DataFrame
    sizes: np.ndarray


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Run ``search`` with one index per dimension, since distance is only defined for vectors of equal dimension."""
    dims = [dim for dim, _ in _lengths(_filter_valid_vectors(vectors))] or [0]
    indexes = (
        build_index(vectors.where(size("embedding") == dim), settings) for dim in dims
    )
    return reduce(DataFrame.union, (search(index, queries, k) for index in indexes))


def build_index(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex:
    """Index each ``embedding`` by ``vec_id`` and materialize the postings. Raise ValueError if dimensions differ.

    Rows are skipped if their id or vector is null, or if the vector is all zeros or has a null or
    non-finite component. Other columns are ignored, and empty input produces an empty index.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    counts_by_dim = dict(_lengths(valid_vectors))
    if not counts_by_dim:
        return VectorIndex(
            None, valid_vectors.select(lit(0).alias("list"), "*"), np.zeros(0, np.int64)
        )
    if len(counts_by_dim) > 1:
        raise ValueError(
            f"One index cannot hold vectors of the lengths {sorted(counts_by_dim)}"
        )
    (num_rows,) = counts_by_dim.values()
    sample_key = pmod(xxhash64("vec_id", "embedding"), lit(num_rows))
    sample = (
        valid_vectors.where(sample_key < settings.sample)
        .orderBy(sample_key, "vec_id")
        .limit(settings.sample)
        .toArrow()
    )
    graph = CentroidGraph(
        to_matrix(
            (sample if len(sample) else valid_vectors.limit(1).toArrow())["embedding"]
        ),
        num_rows,
        settings,
    )
    broadcast_graph = vectors.sparkSession.sparkContext.broadcast(graph)

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in _slice_batches(batches):
            list_ids = broadcast_graph.value.postings(to_matrix(batch["embedding"]))
            assigned = batch.take(np.nonzero(list_ids >= 0)[0])
            yield {
                "list": list_ids[list_ids >= 0],
                "vec_id": assigned["vec_id"],
                "embedding": assigned["embedding"],
            }

    postings = spill(
        map_partitions(
            valid_vectors,
            build_postings,
            f"list int, vec_id long, embedding {dict(valid_vectors.dtypes)['embedding']}",
        )
    )
    list_counts = postings.groupBy("list").count().toArrow()
    sizes = np.zeros(len(graph.centroids), np.int64)
    sizes[list_counts["list"].to_numpy()] = list_counts["count"].to_numpy()
    return VectorIndex(graph, postings, sizes)


def search(
    index: VectorIndex, queries: DataFrame, k: int = 10, exhaustive: bool = False
) -> DataFrame:
    """Return the top ``k`` hits per query (``vec_id``, ``embedding``) as ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is the double-precision Euclidean distance, with ties broken by the smaller id.
    A query never matches its own id, and gets fewer than ``k`` hits only if no more exist. Rows
    that share an id are deduplicated by keeping the nearest. Queries are filtered as in ``build_index``, and
    skipped if their dimension differs from the index's. An ``exhaustive`` search scans every list, so it is exact.
    """
    spark = queries.sparkSession
    if index.graph is None:
        return spark.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double"
        )
    settings = index.graph.settings
    offsets = lengths_to_offsets(index.sizes)
    queries = _filter_valid_vectors(queries).where(
        size("embedding") == index.graph.centroids.shape[1]
    )
    broadcast_routing = spark.sparkContext.broadcast((index.graph, offsets))

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        starts = broadcast_routing.value[1]
        for batch in batches:
            list_ids = batch["list"].to_numpy()
            salt = batch["luck"].to_numpy()
            positions = starts[list_ids] + salt % (
                starts[list_ids + 1] - starts[list_ids]
            )
            yield {
                "shard": positions // settings.shard_rows,
                **{name: batch[name] for name in batch.schema.names},
            }

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return (
            _build_probes(batch, *broadcast_routing.value, k, exhaustive)
            for batch in _slice_batches(batches, _QUERIES_AT_ONCE)
        )

    vector_schema = f"vec_id long, embedding {dict(index.postings.dtypes)['embedding']}"
    postings = map_partitions(
        index.postings.withColumn("luck", xxhash64("vec_id", "embedding")),
        assign_shards,
        f"shard long, list int, {vector_schema}",
    )
    probes = spill(
        map_partitions(
            queries,
            route_queries,
            "shard long, lists array<int>, vec_id long, embedding array<double>",
        )
    )
    block_counts = probes.groupBy("shard").agg(
        ceil(count("*") / settings.query_block).alias("blocks")
    )
    replicated_postings = postings.join(block_counts, "shard").withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )
    salted_probes = lookup_join(probes, block_counts, ["shard"], "inner").withColumn(
        "block", pmod(xxhash64("vec_id"), "blocks")
    )
    search_shard = partial(_search_shard, k)
    hits = map_cogroups(
        replicated_postings.drop("blocks"),
        salted_probes.drop("blocks"),
        ["shard", "block"],
        search_shard,
        _HIT_SCHEMA,
    )
    nearest_first = Window.partitionBy("query_id").orderBy("score", "vec_id")
    unique_hits = hits.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    return unique_hits.select(
        "query_id", row_number().over(nearest_first).alias("rank"), "vec_id", "score"
    ).where(col("rank") <= k)


def recall(index: VectorIndex, queries: DataFrame, k: int = 10) -> float:
    """Compute the recall@k of ``search``, using an exhaustive search as ground truth."""
    hits = search(index, queries, k).select("query_id", "vec_id", lit(1.0).alias("hit"))
    ground_truth = search(index, queries, k, exhaustive=True).join(
        hits, ["query_id", "vec_id"], "left"
    )
    return ground_truth.agg(coalesce(avg(coalesce("hit", lit(0.0))), lit(1.0))).first()[
        0
    ]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    df = vectors.select(col("vec_id").cast("long"), "embedding")
    return df.where(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )


def _lengths(vectors: DataFrame) -> list[tuple[int, int]]:
    """Count the vectors of each embedding dimension."""
    return vectors.groupBy(size("embedding")).count().collect()


def _slice_batches(
    batches: Iterator[pa.RecordBatch], batch_size: int = _ROWS_AT_ONCE
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, batch_size)
        for batch in batches
        for start in range(0, len(batch), batch_size)
    )


def _build_probes(
    queries: pa.RecordBatch,
    graph: CentroidGraph,
    offsets: np.ndarray,
    k: int,
    exhaustive: bool,
) -> dict:
    """Return one row per query and shard, with the posting lists to scan in that shard."""
    sizes = np.diff(offsets)
    shard_rows = graph.settings.shard_rows
    lists_per_query = [
        (
            np.arange(len(sizes))
            if exhaustive
            else np.sort(graph.lists_for(query, sizes, k + 1))
        )
        for query in to_matrix(queries["embedding"])
    ]
    query_indices = np.repeat(
        np.arange(len(lists_per_query)), [len(ids) for ids in lists_per_query]
    )
    list_ids = np.concatenate(lists_per_query)
    first_shards = offsets[list_ids] // shard_rows
    shard_counts = np.where(
        sizes[list_ids] > 0,
        (offsets[list_ids + 1] - 1) // shard_rows - first_shards + 1,
        0,
    )
    query_indices = np.repeat(query_indices, shard_counts)
    list_ids = np.repeat(list_ids, shard_counts)
    shards = concat_ranges(first_shards, shard_counts)
    runs = run_offsets(query_indices, shards)
    probe_queries = queries.take(query_indices[runs[:-1]])
    return {
        "shard": shards[runs[:-1]],
        "lists": RaggedArray(list_ids, runs).as_lists(),
        "vec_id": probe_queries["vec_id"],
        "embedding": probe_queries["embedding"],
    }


def _search_shard(k: int, postings: pa.Table, probes: pa.Table) -> dict:
    if not len(postings) or not len(probes):
        return {}
    vectors = to_matrix(postings["embedding"])
    ids = postings["vec_id"].to_numpy()
    queries = to_matrix(probes["embedding"])
    query_ids = probes["vec_id"].to_numpy()
    probed_lists = probes["lists"].combine_chunks()
    list_ids, queries_by_list = group_by_key(
        probed_lists.flatten().to_numpy(),
        probed_lists.value_parent_indices().to_numpy(),
    )
    hits = [(query_ids[:0], ids[:0], np.empty(0))]
    for i, list_id in enumerate(list_ids):
        members = np.flatnonzero(postings["list"].to_numpy() == list_id)
        query_indices = queries_by_list.at(i)
        for start in range(
            0, len(query_indices) if len(members) else 0, _QUERIES_AT_ONCE
        ):
            batch = query_indices[start : start + _QUERIES_AT_ONCE]
            hits.append(
                _find_exact_nearest(
                    k, query_ids[batch], queries[batch], ids[members], vectors[members]
                )
            )
    return dict(
        zip(("query_id", "vec_id", "score"), _best(k, *map(np.concatenate, zip(*hits))))
    )


def _find_exact_nearest(
    k: int,
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
) -> tuple:
    """Select candidates by matrix product, allowing for rounding and duplicate ids, then rerank by exact distance."""
    approx_distances = squared_distances(queries, vectors)
    kth = min(k + len(ids) - len(np.unique(ids)), len(ids) - 1)
    tolerance = _ROUNDING_TOLERANCE * (
        (queries**2).sum(axis=1) + (vectors**2).sum(axis=1).max()
    )
    thresholds = np.partition(approx_distances, kth, axis=1)[:, kth] + tolerance
    rows, columns = np.nonzero(
        (approx_distances <= thresholds[:, None]) & (query_ids[:, None] != ids)
    )
    scores = np.sqrt(((queries[rows] - vectors[columns]) ** 2).sum(axis=1))
    return _best(k, query_ids[rows], ids[columns], scores)


def _best(k: int, query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> tuple:
    """Return the ``k`` distinct ids with the lowest scores for each query."""
    order = np.lexsort((scores, ids, query_ids))
    order = order[is_run_start(query_ids[order], ids[order])]
    order = order[np.lexsort((ids[order], scores[order], query_ids[order]))]
    runs = run_offsets(query_ids[order])
    order = order[concat_ranges(runs[:-1], np.minimum(np.diff(runs), k))]
    return query_ids[order], ids[order], scores[order]
