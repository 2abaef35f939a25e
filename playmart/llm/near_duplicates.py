"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingles.

1. Link exact duplicates to the copy with the smallest id, and process only that copy further.
2. Split BagMinHash signatures into LSH bands. Documents with a matching band share a bucket.
3. Verify each bucket's members against its pivot, the member with the smallest id. This takes linear
   time and connects nearly all of a duplicate group, regardless of its size.
4. Compare members that are still in different clusters, so that no edge within a bucket is
   missed: filter by signature first, then verify the remaining candidates exactly.

Verification uses the exact multiset overlap. It runs on tiles with a bounded number of
documents and emits only enough edges to connect the matches, never all pairs.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    sha2,
    struct,
    substring,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from playmart.llm.arrays import RaggedArray, run_offsets, concat_ranges
from playmart.llm.bagminhash import build_shingle_bags, compute_signatures
from playmart.llm.hashing import GOLDEN_RATIO_64, mix64
from playmart.llm.linking import (
    EDGE_SCHEMA,
    find_connected_components,
    build_star_edges,
)
from playmart.llm.tasks import (
    chunk_ranges,
    eager_shuffle_cleanup,
    map_chunks,
    map_groups,
    sanitize_utf8,
)
from playmart.operators.joins import broadcast_if_small, lookup_join, translate
from playmart.storage.scratch import release_spills, spill

# Each register's hash is truncated to two bytes.
_REGISTER_DTYPE = np.dtype("<u2")
_COLUMNS_PER_BATCH = 4096


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Shingle size (``words``), minimum similarity (``threshold``) and approximate documents per tile side (``tile``).

    With the default ``bands`` and ``rows``, a pair exactly at the threshold shares a bucket with
    probability 0.9999. At a similarity of 0.85, the false negative rate is below one in a million.
    """

    words: int = 5
    threshold: float = 0.8
    bands: int = 24
    rows: int = 5
    tile: int = 128

    @property
    def registers(self) -> int:
        return self.bands * self.rows

    @property
    def least_agreement(self) -> float:
        """Minimum number of matching registers: five standard deviations below the mean for a pair at the threshold."""
        mean = self.registers * self.threshold
        return mean - 5 * math.sqrt(mean * (1 - self.threshold))


def cluster_near_duplicates(
    documents: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id in its connected component of near-duplicates.

    Text is lowercased and split on whitespace, or into characters for scripts without spaces.
    Texts shorter than a shingle match if their words are equal, so null, empty and blank texts
    form one cluster. Texts are never truncated. Rows that share an id count as one document,
    linked to the matches of any of their texts. A null id gets a null ``class_id``. Other columns
    are ignored, and empty input produces no rows.
    """
    initial_labels = documents.select("doc_id", col("doc_id").alias("class_id"))
    return translate(initial_labels, "class_id", _assign_clusters(documents, settings))


def drop_near_duplicates(
    documents: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, with all its columns.

    Rows that share an id are deduplicated by keeping the longest text. All rows with a null id are kept.
    """
    duplicate_ids = (
        _assign_clusters(documents, settings)
        .where("node != class_id")
        .select(col("node").alias("doc_id"))
    )
    rank_column = uuid.uuid4().hex
    longest_first = Window.partitionBy("doc_id").orderBy(
        octet_length("text").desc(), "text"
    )
    ranked = documents.where(isnotnull("doc_id")).withColumn(
        rank_column, row_number().over(longest_first)
    )
    deduplicated = (
        ranked.where(col(rank_column) == 1)
        .drop(rank_column)
        .join(duplicate_ids, "doc_id", "left_anti")
    )
    return documents.where(isnull("doc_id")).unionByName(deduplicated)


def _assign_clusters(
    documents: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return the ``class_id`` of every ``node`` with at least one edge."""
    texts = documents.where(isnotnull("doc_id")).select(
        col("doc_id").alias("node"), sanitize_utf8().alias("text")
    )
    with eager_shuffle_cleanup(documents.sparkSession):
        return _cluster_texts(texts, settings)


def _cluster_texts(texts: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    hashed = texts.withColumn("digest", unhex(sha2("text", 256)))
    sketches = spill(
        map_chunks(
            hashed,
            partial(_compute_sketches, settings),
            "node long, digest binary, signature binary",
        )
    )
    unique_sketches = spill(
        sketches.groupBy("digest").agg(
            F.min("node").alias("node"), first("signature").alias("signature")
        )
    )
    exact_matches = lookup_join(
        sketches.select("digest", "node"),
        unique_sketches.select("digest", col("node").alias("a")),
        ["digest"],
    )

    members = spill(_find_candidate_buckets(unique_sketches, settings))
    candidate_ids = spill(members.select("node").distinct())
    candidate_texts = spill(
        texts.join(
            broadcast_if_small(candidate_ids, candidate_ids.count()),
            "node",
            "left_semi",
        )
    )
    pivot_edges = _verify_candidates(
        _build_pivot_tiles(members, settings), candidate_texts, settings
    )
    clusters = find_connected_components(
        pivot_edges.union(exact_matches.select("a", "node"))
    )

    unresolved = members.where("node != pivot AND size > 2").select(
        "bucket", "node", col("node").alias("class_id")
    )
    labelled = spill(translate(unresolved, "class_id", clusters))
    tiles = spill(_build_candidate_tiles(labelled, unique_sketches, settings))
    if not tiles.isEmpty():
        previous_clusters = clusters
        clusters = find_connected_components(
            _verify_candidates(tiles, candidate_texts, settings).union(clusters)
        )
        release_spills(previous_clusters)
    release_spills(
        sketches,
        unique_sketches,
        members,
        candidate_ids,
        candidate_texts,
        labelled,
        tiles,
    )
    return clusters


def _compute_sketches(settings: NearDuplicateSettings, chunk: pa.RecordBatch) -> dict:
    registers = compute_signatures(
        build_shingle_bags(chunk["text"], settings.words), settings.registers
    )
    truncated = RaggedArray(
        mix64(registers.view(np.uint64)).astype(_REGISTER_DTYPE).ravel(),
        np.arange(len(chunk) + 1) * settings.registers,
    )
    return {
        "node": chunk["node"],
        "digest": chunk["digest"],
        "signature": truncated.as_binary(),
    }


def _find_candidate_buckets(
    sketches: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return ``bucket``, ``node`` and the bucket's ``pivot`` and ``size`` for LSH buckets with multiple members."""
    band_bytes = settings.rows * _REGISTER_DTYPE.itemsize
    band_hashes = [
        xxhash64(lit(band), substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(settings.bands)
    ]
    members = sketches.select("node", explode(array(*band_hashes)).alias("bucket"))
    candidate_buckets = (
        members.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), F.count("*").alias("size"))
        .where("size > 1")
    )
    return lookup_join(members, candidate_buckets, ["bucket"], "inner")


def _num_splits(size: Column | str, settings: NearDuplicateSettings) -> Column:
    return ceil(try_divide(size, lit(settings.tile)))


def _build_pivot_tiles(
    members: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Split each pivot's bucket members into tiles that include the pivot, deduplicating pairs across buckets."""
    pairs = (
        members.where("node != pivot")
        .groupBy("pivot", "node")
        .agg(_num_splits(F.max("size"), settings).alias("parts"))
    )
    tile = xxhash64("pivot", "parts", pmod(xxhash64("node"), "parts")).alias("tile")
    return pairs.select(tile, explode(array("pivot", "node")).alias("node")).distinct()


def _build_candidate_tiles(
    members: DataFrame, sketches: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Build tiles covering every cross-cluster pair in a bucket that passes the signature filter.

    Members outside a bucket's largest cluster are hashed into ``open`` partitions, and that cluster into ``closed``
    ones. Each open partition is paired with every other partition; two closed partitions need no comparison.
    """
    largest = F.max(struct("count", "class_id"))
    buckets = (
        members.groupBy("bucket", "class_id")
        .count()
        .groupBy("bucket")
        .agg(
            largest["class_id"].alias("largest"),
            _num_splits(largest["count"], settings).alias("closed"),
            _num_splits(F.sum("count") - largest["count"], settings).alias("open"),
        )
        .where("open > 0")
    )
    is_open = col("class_id") != col("largest")
    salt = xxhash64("node", "bucket")
    partition_id = when(is_open, pmod(salt, "open")).otherwise(
        col("open") + pmod(salt, "closed")
    )
    partner_ids = sequence(
        lit(0), col("open") - 1 + when(is_open, col("closed")).otherwise(0)
    )
    with_signatures = lookup_join(
        lookup_join(members, buckets, ["bucket"], "inner"),
        sketches.drop("digest"),
        ["node"],
        "inner",
    )
    paired = with_signatures.select(
        "bucket",
        "node",
        "class_id",
        "signature",
        partition_id.alias("part"),
        explode(partner_ids).alias("partner"),
    )
    # Skip self-pairs: an open partition's members are already compared when it is paired with a closed one.
    tiled = paired.where("part != partner").withColumns(
        {"low": least("part", "partner"), "high": greatest("part", "partner")}
    )
    return map_groups(
        tiled,
        ["bucket", "low", "high"],
        partial(_filter_candidates, settings),
        "tile long, node long",
    ).distinct()


def _filter_candidates(settings: NearDuplicateSettings, tile: pa.Table) -> dict:
    """Keep members that may match another cluster. The tile id is their hash, so identical tiles deduplicate."""
    registers = RaggedArray.of(tile["signature"], _REGISTER_DTYPE).values.reshape(
        len(tile), -1
    )
    cluster_ids = tile["class_id"].to_numpy()
    match_counts = (registers[:, None] == registers[None]).sum(axis=2)
    is_candidate = (
        (match_counts >= settings.least_agreement)
        & (cluster_ids[:, None] != cluster_ids[None])
    ).any(axis=1)
    nodes = np.unique(tile["node"].to_numpy()[is_candidate])
    return {
        "tile": np.full(
            len(nodes),
            mix64(nodes.view(np.uint64) + GOLDEN_RATIO_64).view(np.int64).sum(),
        ),
        "node": nodes,
    }


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    return map_groups(
        lookup_join(tiles, texts, ["node"], "inner"),
        ["tile"],
        partial(_find_tile_edges, settings),
        EDGE_SCHEMA,
    )


def _find_tile_edges(settings: NearDuplicateSettings, tile: pa.Table) -> dict:
    overlaps = compute_multiset_overlaps(tile["text"].combine_chunks(), settings.words)
    sizes = overlaps.diagonal()
    a, b = np.nonzero(
        np.triu(
            overlaps / (sizes[:, None] + sizes[None] - overlaps) >= settings.threshold,
            1,
        )
    )
    nodes = tile["node"].to_numpy()
    return build_star_edges(nodes[a], nodes[b])


def compute_multiset_overlaps(texts: pa.Array, shingle_size: int) -> np.ndarray:
    """Return the pairwise intersection sizes of the shingle multisets of a small batch of texts.

    Treating each occurrence of a shingle as a distinct item turns the sum of minimum counts into
    a count of shared items, which is computed as a product of binary matrices.
    """
    text_indices, items = [], []
    for chunk_start, count in chunk_ranges(texts):
        bags = build_shingle_bags(texts.slice(chunk_start, count), shingle_size)
        occurrence = concat_ranges(np.zeros_like(bags.weights), bags.weights).view(
            np.uint64
        )
        text_indices.append(chunk_start + np.repeat(bags.owners, bags.weights))
        items.append(
            np.repeat(bags.elements, bags.weights) + occurrence * GOLDEN_RATIO_64
        )
    text_indices = np.concatenate(text_indices)
    items = np.concatenate(items)
    order = np.argsort(items)
    counts = np.diff(run_offsets(items[order]))
    rows = text_indices[order][np.repeat(counts > 1, counts)]
    columns = np.repeat(np.arange(np.count_nonzero(counts > 1)), counts[counts > 1])

    overlaps = np.zeros((len(texts), len(texts)))
    batch_offsets = run_offsets(columns // _COLUMNS_PER_BATCH)
    for start, end in zip(batch_offsets, batch_offsets[1:]):
        incidence = np.zeros(
            (len(texts), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        overlaps += incidence @ incidence.T
    np.fill_diagonal(overlaps, np.bincount(text_indices, minlength=len(texts)))
    return overlaps
