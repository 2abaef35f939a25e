"""BM25 over token ids, using a persisted, sharded inverted index with exact search across all shards."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from playmart.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from playmart.llm.tasks import chunks, map_groups, map_partitions
from playmart.storage.scratch import new_scratch_path

# Standard BM25 parameters for term frequency saturation and document length normalization.
K1, B = 1.2, 0.75

# Above this fraction of matching query-document pairs, a term is cheaper to score by matrix product than by postings.
_COMMON_TERM_FRACTION = 1 / 300

# Maximum number of cells in a shard's common-term matrix and in one block of scores.
_MATRIX_CELLS, _BLOCK_CELLS = 1 << 23, 1 << 20

# Hits each shard returns beyond its proportional share, because top documents are not evenly distributed.
_EXTRA_HITS = 8

_QUERIES_PER_MERGE = 64

# Document number = (shard id << PLACE_BITS) + position in shard; shard id = (bucket << _SHARD_BITS) + split index.
PLACE_BITS, _SHARD_BITS = 24, 12

# Number of consecutive documents whose ids are stored in one row, keyed by the first document's number.
_BUNDLE_SIZE = 64

# Broadcast the remaining lengths (4 bytes each) for up to this many documents. Larger corpora shuffle the index.
_BROADCAST_DOCUMENTS = 1 << 23

_INDEX_SCHEMA = "shard long, postings binary, bundle long, doc_ids array<long>, ids binary, lengths array<int>"
_RESULTS_SCHEMA = "group long, seeds binary, hits binary, floors binary"

NEIGHBOUR_DTYPE = np.dtype([("number", "<i8"), ("left", "<i4")])
_HIT_DTYPE = np.dtype([("rank", "<i8"), ("neighbour", NEIGHBOUR_DTYPE)])

# The multiplier is odd, which makes the hash a bijection on 32-bit integers.
_HASH_MULTIPLIER = 0x9E3779B1


class TermCounts(NamedTuple):
    """The distinct ``terms`` of each document and their term frequencies."""

    terms: RaggedArray
    counts: np.ndarray

    @classmethod
    def of(cls, documents: RaggedArray) -> TermCounts:
        sorted_terms = documents.values.copy()
        for start, end in zip(
            documents.offsets[:-1].tolist(), documents.offsets[1:].tolist()
        ):
            sorted_terms[start:end].sort()
        is_start = np.ones(len(sorted_terms) + 1, bool)
        is_start[1:-1] = sorted_terms[1:] != sorted_terms[:-1]
        is_start[documents.offsets] = True
        offsets = np.flatnonzero(is_start)
        return cls(
            RaggedArray(
                sorted_terms[offsets[:-1]], np.searchsorted(offsets, documents.offsets)
            ),
            np.diff(offsets),
        )


class Postings(NamedTuple):
    """Posting lists by term id: list ``sizes``, document positions (``holders``) and term frequencies (``counts``)."""

    sizes: np.ndarray
    holders: np.ndarray
    counts: np.ndarray
    document_lengths: np.ndarray

    @classmethod
    def of(cls, documents: RaggedArray, vocabulary_size: int) -> Postings:
        terms, counts = TermCounts.of(documents)
        order = np.argsort(terms.values, kind="stable")
        sizes = np.bincount(terms.values, minlength=vocabulary_size)
        return cls(
            sizes,
            _downcast(terms.owners).take(order),
            _downcast(counts).take(order),
            documents.lengths,
        )

    @classmethod
    def from_cell(cls, blob: pa.Scalar) -> Postings:
        stream = io.BytesIO(blob.as_py())
        return cls(*(np.load(stream) for _ in cls._fields))

    def as_cell(self) -> bytes:
        stream = io.BytesIO()
        for values in self:
            np.save(stream, _downcast(values))
        return stream.getvalue()

    def among(self, positions: np.ndarray) -> Postings:
        """Filter the postings to the documents at ``positions``, reindexing them in the given order."""
        position_map = np.full(len(self.document_lengths), -1, np.int32)
        position_map[positions] = np.arange(len(positions))
        new_positions = position_map.take(self.holders)
        selected = np.flatnonzero(new_positions >= 0)
        sizes = np.diff(np.searchsorted(selected, lengths_to_offsets(self.sizes)))
        return Postings(
            sizes,
            new_positions.take(selected),
            self.counts.take(selected),
            self.document_lengths.take(positions),
        )


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide document count, token count and per-term document frequencies (``holders``)."""

    documents: int
    tokens: int
    holders: np.ndarray

    @classmethod
    def gather(cls, shards_df: DataFrame, vocabulary_size: int) -> CorpusStatistics:
        """Aggregate the ``postings`` of all shards. Each task's output and the result have at most one row per term."""

        def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            totals = np.zeros(vocabulary_size + 2, np.int64)
            for postings in (
                Postings.from_cell(blob)
                for batch in batches
                for blob in batch["postings"]
            ):
                totals[:-2] += postings.sizes
                totals[-2:] += len(
                    postings.document_lengths
                ), postings.document_lengths.sum(dtype=np.int64)
            yield {"term": np.flatnonzero(totals), "total": totals[totals > 0]}

        partial_totals_df = map_partitions(
            shards_df.select("postings"), aggregate_partition, "term int, total long"
        )
        totals_table = (
            partial_totals_df.groupBy("term")
            .agg(F.sum("total").alias("total"))
            .toArrow()
        )
        totals = np.zeros(vocabulary_size + 2, np.int64)
        totals[totals_table["term"].to_numpy()] = totals_table["total"].to_numpy()
        return cls(int(totals[-2]), int(totals[-1]), totals[:-2])

    def weigh(self, postings: Postings) -> np.ndarray:
        """Compute each posting's contribution to its document's BM25 score."""
        idf = np.log1p(
            (self.documents - self.holders + 0.5) / (self.holders + 0.5)
        ).astype(np.float32)
        length_norm = K1 * (
            1 - B + B * postings.document_lengths * self.documents / self.tokens
        )
        tf = postings.counts.astype(np.float32)
        saturated_tf = (
            tf * (K1 + 1) / (tf + length_norm.astype(np.float32).take(postings.holders))
        )
        return np.repeat(idf, postings.sizes) * saturated_tf


class InvertedIndex:
    """The postings of one shard, with their BM25 weights."""

    def __init__(self, postings: Postings, statistics: CorpusStatistics):
        self._count = len(postings.document_lengths)
        self._posted = postings.holders
        self._posted_weights = statistics.weigh(postings)
        self._lengths = postings.sizes.astype(np.int64)
        self._starts = lengths_to_offsets(self._lengths)

    def scores(self, queries: RaggedArray) -> Iterator[np.ndarray]:
        """Score every document against each query's distinct terms, yielding blocks with one row per query."""
        pair_counts = (
            np.bincount(queries.values, minlength=len(self._lengths)) * self._lengths
        )
        common_terms = np.flatnonzero(
            pair_counts > _COMMON_TERM_FRACTION * queries.count * self._count
        )
        common_terms = common_terms[
            np.argsort(-pair_counts[common_terms], kind="stable")[
                : _MATRIX_CELLS // self._count
            ]
        ]
        term_to_row = np.full(len(pair_counts), -1)
        term_to_row[common_terms] = np.arange(len(common_terms))
        weight_matrix = np.zeros((len(common_terms), self._count), np.float32)
        for row, term in zip(weight_matrix, common_terms.tolist()):
            postings = slice(self._starts[term], self._starts[term + 1])
            row[self._posted[postings]] = self._posted_weights[postings]

        block_size = max(_BLOCK_CELLS // max(self._count, len(common_terms)), 1)
        for start in range(0, queries.count, block_size):
            query_block = [
                queries.at(i)
                for i in range(start, min(start + block_size, queries.count))
            ]
            query_matrix = np.zeros((len(query_block), len(common_terms)), np.float32)
            scores = np.empty((len(query_block), self._count), np.float32)
            for row, terms in enumerate(query_block):
                term_rows = term_to_row.take(terms)
                query_matrix[row, term_rows[term_rows >= 0]], rare_terms = (
                    1,
                    terms[term_rows < 0],
                )
                postings = concat_ranges(
                    self._starts.take(rare_terms), self._lengths.take(rare_terms)
                )
                scores[row] = np.bincount(
                    self._posted.take(postings),
                    self._posted_weights.take(postings),
                    self._count,
                )
            yield scores + query_matrix @ weight_matrix


@dataclass(frozen=True)
class Corpus:
    """A persisted index: ``shards`` with one row of postings each, and ``bundles`` of document and token ids."""

    shards: DataFrame
    bundles: DataFrame
    id_type: np.dtype
    statistics: CorpusStatistics

    @classmethod
    def index(
        cls,
        encoded_df: DataFrame,
        id_type: np.dtype,
        vocabulary_size: int,
        tokens: int,
        shard_tokens: int,
    ) -> Corpus:
        """Evenly shard documents (``doc_id``, ``ids``) totalling about ``tokens`` tokens and persist their postings."""
        # Salt with the partition id to spread duplicate rows. Unlike a random salt, it is stable across task retries.
        num_buckets = max(math.ceil(tokens / shard_tokens), 1)
        hashed_df = encoded_df.withColumn(
            "luck", xxhash64("doc_id", "ids", spark_partition_id())
        )
        bucketed_df = hashed_df.withColumn(
            "lot", pmod("luck", lit(num_buckets))
        ).repartition(num_buckets, "lot")
        index_df = map_groups(
            bucketed_df,
            ["lot"],
            partial(_build_shards, id_type, vocabulary_size, shard_tokens),
            _INDEX_SCHEMA,
        )

        # By default, Parquet would buffer 100 of these large values in one page before checking the page size.
        path = new_scratch_path(encoded_df.sparkSession)
        spark = encoded_df.sparkSession
        index_df.write.option("parquet.page.size.row.check.min", 1).parquet(
            path, compression="zstd"
        )
        stored_df = spark.read.schema(_INDEX_SCHEMA).parquet(path)
        shards_df = stored_df.where(isnotnull("shard")).select(
            "shard", "postings", "lengths"
        )
        bundles_df = stored_df.where(isnotnull("bundle")).select(
            "bundle", "doc_ids", "ids", "lengths"
        )
        return cls(
            shards_df,
            bundles_df,
            id_type,
            CorpusStatistics.gather(shards_df, vocabulary_size),
        )

    @contextmanager
    def searching(
        self,
        seeds: np.ndarray,
        remaining_df: DataFrame,
        num_candidates: int,
        depth: int,
    ) -> Iterator[DataFrame]:
        """Yield the exact top-ranked ``neighbours`` of each ``seed``: at least one and at most ``depth``.

        ``remaining_df`` lists each document's remaining length (``left``) per ``shard``. Only the ``num_candidates``
        documents where it is nonzero are ranked. Every seed queries every shard. A merged ranking is truncated at the
        earliest shard cutoff, so it has no gaps. The query broadcast is destroyed when the context exits.
        """
        candidates_df = remaining_df.select("shard", "left")
        candidates_df = (
            broadcast(candidates_df)
            if self.statistics.documents <= _BROADCAST_DOCUMENTS
            else candidates_df
        )
        query_broadcast = remaining_df.sparkSession.sparkContext.broadcast(
            (self.statistics, *self._queries(seeds))
        )
        shards_df = self.shards.select("shard", "postings").join(candidates_df, "shard")
        results_df = map_partitions(
            shards_df,
            partial(_search_shards, query_broadcast, depth / num_candidates),
            _RESULTS_SCHEMA,
        )
        try:
            yield map_groups(
                results_df,
                ["group"],
                partial(_merge, depth),
                "seed long, neighbours binary",
            )
        finally:
            query_broadcast.destroy()

    def _queries(self, seeds: np.ndarray) -> tuple[np.ndarray, RaggedArray]:
        """Return the sorted seed document numbers and the distinct terms of each."""
        id_type = self.id_type

        def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for bundle in (
                batch.slice(row, 1) for batch in batches for row in range(len(batch))
            ):
                doc_numbers = seeds[
                    seeds - seeds % _BUNDLE_SIZE == bundle["bundle"][0].as_py()
                ]
                documents = unpack_bundle(bundle, id_type).take(
                    doc_numbers % _BUNDLE_SIZE
                )
                yield {
                    "number": doc_numbers,
                    "terms": TermCounts.of(documents).terms.as_binary(),
                }

        bundles_df = self.bundles.where(
            f"bundle IN ({', '.join(map(str, np.unique(seeds - seeds % _BUNDLE_SIZE).tolist()))})"
        )
        queries = map_partitions(
            bundles_df.drop("doc_ids"), extract_terms, "number long, terms binary"
        )
        queries = queries.toArrow().sort_by("number")
        return queries["number"].to_numpy(), RaggedArray.of(queries["terms"], id_type)


def get_shard_id(doc_number_col: str) -> Column:
    return shiftright(doc_number_col, PLACE_BITS).alias("shard")


def get_bundle_id(doc_number_col: str) -> Column:
    return (col(doc_number_col) - col(doc_number_col) % _BUNDLE_SIZE).alias("bundle")


def unpack_bundle(bundle: pa.Table | pa.RecordBatch, id_type: np.dtype) -> RaggedArray:
    """Unpack a single bundle row into the token ids of each document."""
    return RaggedArray(
        RaggedArray.of(bundle["ids"], id_type).values,
        lengths_to_offsets(bundle["lengths"][0].values.to_numpy()),
    )


def _build_shards(
    id_type: np.dtype, vocabulary_size: int, shard_tokens: int, lot: pa.Table
) -> dict:
    """Build the shard and bundle rows for one hash bucket (``lot``). An oversized bucket yields several shards."""
    rows = []
    for split_idx, split in enumerate(
        _coalesce_batches(
            lot.sort_by("luck").to_batches(), 2 * shard_tokens * id_type.itemsize
        )
    ):
        shard = (lot["lot"][0].as_py() << _SHARD_BITS) + split_idx
        documents = RaggedArray.of(split["ids"], id_type)
        lengths = documents.lengths.tolist()
        rows.append(
            {
                "shard": shard,
                "postings": Postings.of(documents, vocabulary_size).as_cell(),
                "lengths": lengths,
            }
        )
        for start in range(0, len(split), _BUNDLE_SIZE):
            bundle_docs = split.slice(start, _BUNDLE_SIZE)
            rows.append(
                {
                    "bundle": (shard << PLACE_BITS) + start,
                    "doc_ids": bundle_docs["doc_id"].to_pylist(),
                    "ids": RaggedArray.of(bundle_docs["ids"]).values.tobytes(),
                    "lengths": lengths[start : start + _BUNDLE_SIZE],
                }
            )
    return {name: [row.get(name) for row in rows] for name in {*rows[0], *rows[1]}}


def _search_shards(
    shared: Broadcast, share: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Run the broadcast queries against each shard, emitting one row of hits per shard and merge group."""
    statistics, seeds, queries = shared.value
    group_offsets = np.append(np.arange(0, len(seeds), _QUERIES_PER_MERGE), len(seeds))
    for batch in batches:
        for shard, blob, remaining in zip(
            batch["shard"], batch["postings"], batch["left"]
        ):
            remaining = remaining.values.to_numpy()
            positions = np.flatnonzero(remaining)
            documents = np.empty(len(positions), NEIGHBOUR_DTYPE)
            documents["number"], documents["left"] = (
                shard.as_py() << PLACE_BITS
            ) + positions, remaining[positions]

            hits = np.empty(
                (
                    len(seeds),
                    min(
                        math.ceil(share * len(positions)) + _EXTRA_HITS, len(positions)
                    ),
                ),
                _HIT_DTYPE,
            )
            index = InvertedIndex(Postings.from_cell(blob).among(positions), statistics)
            offset = 0
            for scores in index.scores(queries):
                block = slice(offset, offset + len(scores))
                offset = offset + len(scores)
                hits["rank"][block], hits["neighbour"][block] = _best(
                    scores, seeds[block], documents, hits.shape[1]
                )
            cutoffs = hits["rank"].min(axis=1) * (hits.shape[1] < len(positions))
            yield {
                "group": group_offsets[:-1],
                "seeds": RaggedArray(seeds, group_offsets).as_binary(),
                "hits": RaggedArray(
                    hits.ravel(), group_offsets * hits.shape[1]
                ).as_binary(),
                "floors": RaggedArray(cutoffs, group_offsets).as_binary(),
            }


def _best(
    scores: np.ndarray, seeds: np.ndarray, documents: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` rank keys and their documents for each seed.

    A rank key packs the score's order-preserving bits above a hashed position that breaks ties. The hash
    is salted per seed, so seeds do not all select the same few documents from a large set of duplicates.
    """
    salts = (seeds * _HASH_MULTIPLIER).astype(np.uint32)[:, None]
    offset = np.uint32(documents["number"][0] % 0xFFFFFFFB)
    rank_keys = scores.view(np.int32).astype(np.int64)
    rank_keys <<= 32
    rank_keys |= (np.arange(len(documents), dtype=np.uint32) + offset) * np.uint32(
        _HASH_MULTIPLIER
    ) ^ salts
    rank_keys.partition(-k)
    rank_keys = rank_keys[:, -k:]
    return (
        rank_keys,
        documents[
            (rank_keys.astype(np.uint32) ^ salts)
            * np.uint32(pow(_HASH_MULTIPLIER, -1, 1 << 32))
            - offset
        ],
    )


def _merge(depth: int, answers: pa.Table) -> dict:
    """Merge per-shard hits down to the highest shard cutoff, above which no shard has omitted any results."""
    seeds = RaggedArray.of(answers["seeds"], np.int64).at(0)
    hits = RaggedArray.of(answers["hits"], _HIT_DTYPE)
    cutoffs = (
        RaggedArray.of(answers["floors"], np.int64)
        .values.reshape(-1, len(seeds))
        .max(axis=0)
    )
    merged = []
    for seed_hits, cutoff in zip(
        np.hstack([hits.at(row).reshape(len(seeds), -1) for row in range(hits.count)]),
        cutoffs,
    ):
        seed_hits = seed_hits[seed_hits["rank"] >= cutoff]
        merged.append(
            seed_hits["neighbour"][np.argsort(-seed_hits["rank"])[:depth]].tobytes()
        )
    return {"seed": seeds, "neighbours": merged}


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)), copy=False)


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Coalesce batches into tables of up to about ``target_bytes`` of token ids, assuming a minimum size per row."""
    buffer, buffered_bytes = [], 0
    for chunk in chunks(batches, "ids", target_bytes // 16):
        buffer.append(chunk)
        buffered_bytes += max(chunk["ids"].nbytes, 256 * len(chunk))
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
