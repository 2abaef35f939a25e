"""Pack related documents into training sequences using lexical retrieval.

Each window starts with a seed document and is filled with the seed's top BM25 neighbours among all
unplaced documents in the corpus. A document that overflows is split, and its remainder seeds another window.

Seeds are sent in blocks to every shard of the stored index, Spark merges the results, and a single task
assigns documents to the block's windows. A window whose neighbours were assigned elsewhere stays open
and is retried with the next block. Placements and remaining token counts are kept in stored
tables, so the driver never collects more than one block. The search is exact, so its cost scales
with the number of windows times the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    posexplode,
    shiftleft,
    struct,
)

from playmart.llm.arrays import RaggedArray, lengths_to_offsets
from playmart.llm.bm25 import (
    NEIGHBOUR_DTYPE,
    PLACE_BITS,
    Corpus,
    get_bundle_id,
    unpack_bundle,
    get_shard_id,
)
from playmart.llm.tasks import (
    eager_shuffle_cleanup,
    map_chunks,
    map_cogroups,
    map_partitions,
    limit_arrow_batch_bytes,
    sanitize_utf8,
)
from playmart.llm.tokenization import ENCODING_CHUNK_BYTES, ID_DTYPE, encode
from playmart.llm.vocabulary import Vocabulary
from playmart.storage.scratch import release_spills, new_scratch_path, spill

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

# ``left`` is the token count from the start of the piece to the end of its document. A row with
# ``room`` > 0 represents an open window rather than a piece, keyed by its seed's document number.
_PLACEMENT_COLUMNS = ("number", "left", "length", "sequence_id", "offset", "room")
_PLACEMENT_SCHEMA = ", ".join(f"{name} long" for name in _PLACEMENT_COLUMNS)

# Estimate used only to size shards. Oversized shards are split.
_BYTES_PER_TOKEN = 3

# Small enough for a batch of texts to be encoded as a single chunk.
_BATCH_BYTES = ENCODING_CHUNK_BYTES * 3 // 4


@dataclass(frozen=True)
class PackingSettings:
    """Settings for packing sequences of ``window`` tokens, with ``end_id`` appended to each document.

    The other fields bound memory use without limiting what a seed can retrieve: a shard holds about ``shard_tokens``,
    and each search takes up to ``block_seeds`` and returns up to ``block_neighbours`` in total.
    """

    window: int = 4096
    end_id: int = 2
    shard_tokens: int = 1 << 22
    block_seeds: int = 1 << 12
    block_neighbours: int = 1 << 22


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Pack documents into sequences and return the pieces. Every token of each ``text`` is in exactly one piece.

    A piece holds ``length`` token ``ids`` of document ``doc_id``, beginning at ``start`` within its
    ``doc_tokens`` and placed at ``offset`` in sequence ``sequence_id``. All sequences except the last are
    full. A null or empty text encodes to just the end id. Rows with a null or duplicate ``doc_id`` are
    packed normally, and ties are broken by a hash. Texts are never truncated and span
    as many sequences as needed. Other columns are dropped, and empty input produces no pieces.
    """
    spark = documents.sparkSession
    path = new_scratch_path(documents.sparkSession)
    with eager_shuffle_cleanup(spark), limit_arrow_batch_bytes(spark, _BATCH_BYTES):
        corpus = _build_index(documents, vocabulary, settings)
        if not corpus.statistics.documents:
            return spark.createDataFrame([], PIECE_SCHEMA)
        _write_placements(corpus, settings, path)
    placements = (
        spark.read.schema(_PLACEMENT_SCHEMA)
        .parquet(path, recursiveFileLookup=True)
        .where("room = 0")
    )
    cut_pieces = partial(_cut_pieces, corpus.id_type)
    return map_cogroups(
        corpus.bundles,
        placements.select(get_bundle_id("number"), "*"),
        ["bundle"],
        cut_pieces,
        PIECE_SCHEMA,
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _write_placements(corpus: Corpus, settings: PackingSettings, path: str) -> None:
    """Write all piece placements under ``path``, with one directory per block of seeds."""
    unplaced = corpus.shards.select(
        "shard", col("lengths").alias("left"), F.size("lengths").alias("documents")
    )
    remaining_docs, remaining_tokens, windows = (
        corpus.statistics.documents,
        corpus.statistics.tokens,
        [],
    )
    for block in count():
        unallocated_tokens = remaining_tokens - sum(window.room for window in windows)
        new_seeds = _take_unplaced_documents(
            unplaced, settings.block_seeds - len(windows) if unallocated_tokens else 0
        )
        seeds = np.array(sorted({*new_seeds, *(window.seed for window in windows)}))
        filler = _WindowFiller(
            windows,
            new_seeds,
            corpus.statistics.tokens,
            unallocated_tokens,
            settings.window,
        )
        with corpus.searching(
            seeds,
            unplaced,
            remaining_docs,
            max(settings.block_neighbours // len(seeds), 1),
        ) as rankings:
            placements = spill(
                map_partitions(rankings.repartition(1), filler.fill, _PLACEMENT_SCHEMA),
                f"{path}/{block}",
            )
        still_open = (
            placements.where("room > 0")
            .select("number", "sequence_id", "offset", "room")
            .collect()
        )
        windows = [
            _Window(*row) for row in sorted(still_open, key=lambda row: row.sequence_id)
        ]

        totals = Observation()
        previous_unplaced = unplaced
        remaining = _subtract_placed_pieces(unplaced, placements.where("room = 0"))
        unplaced = spill(
            remaining.observe(
                totals, *(F.sum(name).alias(name) for name in ("documents", "tokens"))
            )
        )
        remaining_docs = totals.get["documents"]
        remaining_tokens = totals.get["tokens"]
        release_spills(previous_unplaced)
        if not remaining_docs:
            release_spills(unplaced)
            return


def _take_unplaced_documents(unplaced: DataFrame, limit: int) -> dict[int, int]:
    """Return the remaining token counts of the first ``limit`` unplaced documents, keyed by document number."""
    shards = unplaced.select("shard", "documents").orderBy("shard").take(limit)
    if not shards:
        return {}
    last_shard = shards[
        np.searchsorted(np.cumsum([shard.documents for shard in shards[:-1]]), limit)
    ].shard
    exploded = unplaced.where(col("shard") <= last_shard).select(
        "shard", posexplode("left").alias("place", "left")
    )
    doc_number = (shiftleft("shard", PLACE_BITS) + col("place")).alias("number")
    return dict(
        exploded.where("left > 0")
        .select(doc_number, "left")
        .orderBy("number")
        .take(limit)
    )


def _subtract_placed_pieces(unplaced: DataFrame, pieces: DataFrame) -> DataFrame:
    """Subtract a block's pieces from ``left``, returning non-empty shards with ``documents`` and ``tokens`` counts."""

    def subtract(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            remaining = batch["left"].flatten().to_numpy().copy()
            positions = batch["places"]
            offsets = lengths_to_offsets(batch["left"].value_lengths().to_numpy())
            doc_indices = (
                offsets[positions.value_parent_indices().to_numpy()]
                + positions.flatten().to_numpy()
            )
            remaining[doc_indices] -= batch["placed"].flatten().to_numpy()
            yield {
                "shard": batch["shard"],
                "left": RaggedArray(remaining, offsets).as_lists(),
                "documents": np.add.reduceat(
                    remaining > 0, offsets[:-1], dtype=np.int64
                ),
                "tokens": np.add.reduceat(remaining, offsets[:-1], dtype=np.int64),
            }

    # Safe to coalesce and broadcast: a block can only update documents in its seeds and rankings.
    placed = pieces.coalesce(1).groupBy("number").agg(F.sum("length").alias("placed"))
    shard_updates = placed.groupBy(get_shard_id("number")).agg(
        collect_list(col("number") % (1 << PLACE_BITS)).alias("places"),
        collect_list("placed").alias("placed"),
    )
    joined = unplaced.select("shard", "left").join(
        broadcast(shard_updates), "shard", "left"
    )
    return map_partitions(
        joined, subtract, "shard long, left array<int>, documents long, tokens long"
    ).where("tokens > 0")


@dataclass
class _Window:
    seed: int
    sequence_id: int
    filled: int
    room: int


class _WindowFiller:
    """Assign documents to windows for one block. ``new_seeds`` maps each new seed to its remaining token count.

    Only as many windows as the corpus needs are opened, so all are eventually filled. Once the last is open,
    the remainder of a split document is treated as a regular neighbour.
    """

    def __init__(
        self,
        open_windows: list[_Window],
        new_seeds: dict[int, int],
        tokens: int,
        unallocated_tokens: int,
        size: int,
    ):
        self._waiting = open_windows
        self._fresh = new_seeds
        self._tokens = tokens
        self._unopened = unallocated_tokens
        self._size = size
        # The block's documents, sorted by number. Elsewhere they are referenced by index into these arrays.
        self._numbers = self._left = np.empty(0, np.int64)
        self._rankings: dict[int, np.ndarray] = {}
        self._places: list[tuple[int, ...]] = []

    def fill(self, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        """Yield the placements for these rankings and any windows left open. Already open windows are filled first."""
        self._read(batches)
        for window in self._waiting:
            self._follow(window)
        for seed in sorted(self._rankings):
            doc_index = int(self._numbers.searchsorted(seed))
            if self._left[doc_index] and self._left[self._rankings[seed]].any():
                self._follow(self._begin(doc_index))
        yield dict(zip(_PLACEMENT_COLUMNS, np.array(self._places, np.int64).T))

    def _read(self, batches: Iterator[pa.RecordBatch]) -> None:
        """Load the rankings, dictionary-encoding each batch as it arrives because they overlap heavily."""
        encoded_batches = []
        for batch in batches:
            neighbours = RaggedArray.of(batch["neighbours"], NEIGHBOUR_DTYPE)
            encoded = pa.array(neighbours.values["number"]).dictionary_encode()
            codes, distinct = encoded.indices.to_numpy(), np.empty(
                len(encoded.dictionary), NEIGHBOUR_DTYPE
            )
            distinct[codes] = neighbours.values
            encoded_batches.append(
                (
                    batch["seed"].to_pylist(),
                    distinct,
                    RaggedArray(codes, neighbours.offsets),
                )
            )

        self._numbers = np.unique(
            np.concatenate(
                [np.append(seeds, hits["number"]) for seeds, hits, _ in encoded_batches]
            )
        )
        self._left = np.zeros(len(self._numbers), np.int64)
        self._left[self._numbers.searchsorted(list(self._fresh))] = list(
            self._fresh.values()
        )
        for seeds, distinct, codes in encoded_batches:
            doc_indices = self._numbers.searchsorted(distinct["number"]).astype(
                np.int32
            )
            self._left[doc_indices] = distinct["left"]
            self._rankings |= {
                seed: doc_indices.take(codes.at(row)) for row, seed in enumerate(seeds)
            }

    def _follow(self, window: _Window | None) -> None:
        """Fill a window and any windows opened by its overflow, until one runs out of retrieved neighbours."""
        while window:
            ranking = self._rankings.get(window.seed, np.empty(0, np.int32))
            for doc_index in ranking[self._left[ranking] > 0].tolist():
                self._place(doc_index, window)
                if not window.room:
                    window = self._begin(doc_index)
                    break
            else:
                self._places.append(
                    (window.seed, 0, 0, window.sequence_id, window.filled, window.room)
                )
                return

    def _begin(self, doc_index: int) -> _Window | None:
        """Open new windows starting with a document's remaining tokens, and return the last if it is not full."""
        while self._left[doc_index] and self._unopened:
            sequence_id = (self._tokens - self._unopened) // self._size
            window = _Window(
                int(self._numbers[doc_index]),
                sequence_id,
                0,
                min(self._size, self._unopened),
            )
            self._unopened -= window.room
            self._place(doc_index, window)
            if window.room:
                return window
        return None

    def _place(self, doc_index: int, window: _Window) -> None:
        remaining = int(self._left[doc_index])
        length = min(remaining, window.room)
        self._places.append(
            (
                self._numbers[doc_index],
                remaining,
                length,
                window.sequence_id,
                window.filled,
                0,
            )
        )
        self._left[doc_index] -= length
        window.filled, window.room = window.filled + length, window.room - length


def _cut_pieces(id_type: np.dtype, bundle: pa.Table, places: pa.Table) -> dict:
    """Split a bundle's token ids into pieces, which are contiguous when sorted by document and start."""
    documents = unpack_bundle(bundle, id_type)
    places = places.sort_by([("number", "ascending"), ("left", "descending")])
    doc_indices = places["number"].to_numpy() - bundle["bundle"][0].as_py()
    return {
        **{name: places[name] for name in ("length", "sequence_id", "offset")},
        "doc_id": bundle["doc_ids"][0].values.take(doc_indices),
        "doc_tokens": documents.lengths[doc_indices],
        "start": documents.lengths[doc_indices] - places["left"].to_numpy(),
        "ids": RaggedArray(
            documents.values.astype(ID_DTYPE),
            lengths_to_offsets(places["length"].to_numpy()),
        ).as_binary(),
    }


def _build_index(
    documents: DataFrame, vocabulary: Vocabulary, settings: PackingSettings
) -> Corpus:
    id_count = max(vocabulary.size, settings.end_id + 1)
    id_type = np.dtype("<u2") if id_count <= 1 << 16 else ID_DTYPE
    total_bytes, num_rows = documents.agg(
        F.sum(octet_length("text")), F.count("*")
    ).first()
    estimated_tokens = (total_bytes or 0) // _BYTES_PER_TOKEN + num_rows
    encoded = _encode_documents(documents, vocabulary, settings.end_id, id_type)
    return Corpus.index(
        encoded, id_type, id_count, estimated_tokens, settings.shard_tokens
    )


def _encode_documents(
    documents: DataFrame, vocabulary: Vocabulary, end_id: int, id_type: np.dtype
) -> DataFrame:
    broadcast_vocabulary = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_chunk(chunk: pa.RecordBatch) -> dict:
        ids = encode(chunk["text"], broadcast_vocabulary.value)
        terminated_ids = np.insert(ids.values.astype(id_type), ids.offsets[1:], end_id)
        return {
            "doc_id": chunk["doc_id"],
            "ids": RaggedArray(
                terminated_ids, ids.offsets + np.arange(ids.count + 1)
            ).as_binary(),
        }

    texts = documents.select("doc_id", sanitize_utf8().alias("text"))
    return map_chunks(
        texts, encode_chunk, "doc_id long, ids binary", limit=ENCODING_CHUNK_BYTES
    )
