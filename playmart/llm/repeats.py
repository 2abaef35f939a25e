"""Exact substring deduplication of a corpus using a sparse suffix array.

A window is ``length`` bytes of one document, and is removed if it also occurs earlier in the corpus.
Shuffling all suffixes would move 100x the corpus size, so each window selects an anchor (minimizer):
its minimum-hash substring of a third of that length. Equal windows have equal anchors at the
same offset. Consecutive windows usually share an anchor, and those that do form a segment.

1. Count anchors in each block of documents. Windows whose anchor is unique cannot be duplicates.
2. Deduplicate the remaining segments within each block and shuffle them by anchor. To avoid
   skew, split the segments of hot anchors and shuffle their windows individually.
3. From each anchor, sort the suffixes forwards and the prefixes backwards. Two windows are
   equal if they match far enough in both directions, and all but the earliest are removed.
4. Shuffle the ranges to remove back to their source blocks.

Data is packed into one row per block and bucket, since per-row overhead dominates the shuffle cost.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    octet_length,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import DataType

from playmart.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    is_run_start,
    group_by_key,
    run_offsets,
    concat_ranges,
)
from playmart.llm.hashing import GOLDEN_RATIO_64, PrefixHashes, mix64
from playmart.llm.suffix_sort import sort_suffixes
from playmart.llm.tasks import map_cogroups, map_groups, text_bytes

# Segment record: shuffle key, corpus position, window count, and anchor offset within the segment (lead).
_SEGMENT_DTYPE = np.dtype(
    [
        ("key", "<u8"),
        ("doc_id", "<i8"),
        ("block", "<i4"),
        ("start", "<i4"),
        ("windows", "<i2"),
        ("lead", "<i2"),
    ]
)
_RANGE_DTYPE = np.dtype([("block", "<i4"), ("start", "<i4"), ("end", "<i4")])

# The low bits of an anchor key are reserved for its occurrence count.
_COUNT_BITS = np.uint64(16)
_COUNT_MASK = np.uint64(0xFFFF)

_BLOCKS_PER_BUCKET = 8
_SEGMENTS_PER_SORT = 8192


@dataclass(frozen=True)
class RepeatSettings:
    """Settings for removing repeats of at least ``length`` bytes; ``whole_characters`` widens them to keep UTF-8 valid.

    ``block_bytes`` (block size) and ``hot_anchor`` (count above which an anchor is split) only affect performance.
    """

    length: int = 100
    whole_characters: bool = False
    block_bytes: int = 1 << 20
    hot_anchor: int = 4096

    def __post_init__(self):
        if not (0 < self.length < 1 << 15 and 0 < self.hot_anchor < _COUNT_MASK):
            raise ValueError(
                "length must be between 1 and 32767, and hot_anchor between 1 and 65534"
            )

    @property
    def anchor(self) -> int:
        return math.ceil(self.length / 3)


def find_repeats(
    documents: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Return ``n_bytes``, ``removed``, ``kept`` and a ``document`` struct of the non-``text`` columns for each row.

    ``removed`` lists the maximal byte ranges (``start``, ``end``) of ``text`` covered by windows
    that also occur earlier: in a smaller ``doc_id``, or at a lower offset in the same document. ``kept``
    holds the remaining bytes. Null text is treated as empty. Null ids sort last and ties on id are
    broken by a hash, so the first of a set of duplicate rows keeps its text.
    """
    spark = documents.sparkSession
    total_bytes = documents.agg(F.sum(octet_length(text_bytes()) + 64)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / settings.block_bytes)
    num_buckets = max(
        math.ceil(num_blocks / _BLOCKS_PER_BUCKET),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )

    # Block ids are monotonic in the hash, so row order does not depend on the number of blocks.
    row_hash = shiftrightunsigned(xxhash64("doc_id", text_bytes()), 32)
    passthrough_columns = [
        col("`" + name.replace("`", "``") + "`")
        for name in documents.columns
        if name != "text"
    ]
    blocks = documents.select(
        shiftright(row_hash * num_blocks, 32).cast("int").alias("block"),
        col("doc_id").cast("long").alias("doc_id"),
        row_hash.alias("luck"),
        text_bytes().alias("text"),
        struct(*passthrough_columns).alias("document"),
    )

    anchor_counts = map_groups(
        blocks,
        ["block"],
        partial(_count_anchors, settings, num_buckets),
        "bucket int, block int, keys binary",
    )
    repeated_anchors = map_groups(
        anchor_counts, ["bucket"], _find_repeated_anchors, "block int, keys binary"
    )
    segment_schema = "bucket int, segments binary, text binary, ranges binary"
    segments = map_cogroups(
        blocks,
        repeated_anchors,
        ["block"],
        partial(_emit_candidate_segments, settings, num_buckets),
        segment_schema,
    )
    ranges = map_groups(
        segments,
        ["bucket"],
        partial(_find_ranges_to_remove, settings),
        "block int, ranges binary",
    )
    output_schema = DataType.fromDDL(
        "n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    )
    output_schema.add("document", blocks.schema["document"].dataType)
    return map_cogroups(
        blocks,
        ranges,
        ["block"],
        partial(_remove_block_ranges, settings),
        output_schema,
    )


def remove_repeats(documents: DataFrame, min_length: int = 100) -> DataFrame:
    """Remove duplicate substrings from ``text``, preserving all rows and columns. Null text becomes empty."""
    deduplicated = find_repeats(
        documents, RepeatSettings(min_length, whole_characters=True)
    )
    text = col("kept").cast("string")
    return deduplicated.select(
        *(
            (text if name == "text" else col("document")[name]).alias(name)
            for name in documents.columns
        )
    )


def _prepare_block(block: pa.Table) -> tuple[pa.Table, RaggedArray]:
    """Return a block's rows in corpus order and their concatenated texts. The order is deterministic across passes."""
    block = block.sort_by(
        [("doc_id", "ascending"), ("luck", "ascending"), ("text", "ascending")]
    )
    return block, RaggedArray.of(block["text"])


def _extract_segments(
    block: pa.Table, texts: RaggedArray, settings: RepeatSettings
) -> np.ndarray:
    """Return all segments of a block, ordered by position."""
    candidates_per_window = settings.length - settings.anchor + 1
    num_windows = len(texts.values) - settings.length + 1
    if num_windows <= 0:
        return np.empty(0, _SEGMENT_DTYPE)
    hashes = PrefixHashes(texts.values).sliding(settings.anchor)
    # Pack the position into the low 32 bits so the sliding minimum picks the leftmost hash on ties.
    minimizers = (hashes * GOLDEN_RATIO_64 & np.uint64(0xFFFFFFFF00000000)) | np.arange(
        len(hashes), dtype=np.uint64
    )
    width = 1
    while width < candidates_per_window:
        step = min(width, candidates_per_window - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width += step

    start_limits = np.maximum(
        texts.offsets[1:] - settings.length + 1, texts.offsets[:-1]
    )
    is_boundary = np.append(is_run_start(minimizers), True)
    is_boundary[np.minimum(texts.offsets, num_windows)] = is_boundary[
        np.minimum(start_limits, num_windows)
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    text_indices = np.searchsorted(texts.offsets, boundaries[:-1], "right") - 1
    is_within_document = boundaries[:-1] < start_limits[text_indices]
    starts = boundaries[:-1][is_within_document]
    anchor_positions = (minimizers[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)

    segments = np.empty(len(starts), _SEGMENT_DTYPE)
    segments["key"] = mix64(hashes[anchor_positions]) & ~_COUNT_MASK
    segments["doc_id"] = (
        block["doc_id"]
        .fill_null(2**63 - 1)
        .to_numpy()[text_indices[is_within_document]]
    )
    segments["block"] = block["block"][0].as_py()
    segments["start"], segments["windows"], segments["lead"] = (
        starts,
        np.diff(boundaries)[is_within_document],
        anchor_positions - starts,
    )
    return segments


def _assign_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> _COUNT_BITS) % np.uint64(buckets)).astype(np.int32)


def _count_anchors(settings: RepeatSettings, buckets: int, block: pa.Table) -> dict:
    keys, counts = np.unique(
        _extract_segments(*_prepare_block(block), settings)["key"], return_counts=True
    )
    bucket_ids, keys_by_bucket = group_by_key(
        _assign_buckets(keys, buckets),
        keys | np.minimum(counts.astype(np.uint64), _COUNT_MASK),
    )
    return {
        "bucket": bucket_ids,
        "block": np.full(len(bucket_ids), block["block"][0].as_py()),
        "keys": keys_by_bucket.as_binary(),
    }


def _find_repeated_anchors(bucket: pa.Table) -> dict:
    """Return each block's anchors that occur more than once in the corpus, with their global counts."""
    packed_keys = RaggedArray.of(bucket["keys"], np.uint64)
    keys = packed_keys.values & ~_COUNT_MASK
    key_ids = np.unique(keys, return_inverse=True)[1]
    totals = np.minimum(
        np.bincount(key_ids, (packed_keys.values & _COUNT_MASK).astype(float)),
        _COUNT_MASK,
    )[key_ids]
    source_blocks = np.repeat(bucket["block"].to_numpy(), packed_keys.lengths)
    block_ids, keys_by_block = group_by_key(
        source_blocks[totals > 1], (keys | totals.astype(np.uint64))[totals > 1]
    )
    return {"block": block_ids, "keys": keys_by_block.as_binary()}


def _emit_candidate_segments(
    settings: RepeatSettings, buckets: int, block: pa.Table, repeated: pa.Table
) -> dict:
    """Emit the block's distinct segments with repeated anchors by bucket, plus the ranges of block-local duplicates."""
    if not repeated.num_rows:
        return {}
    block, texts = _prepare_block(block)
    segments = _extract_segments(block, texts, settings)
    repeated_keys = np.sort(RaggedArray.of(repeated["keys"], np.uint64).values)
    candidate_keys = repeated_keys.take(
        np.searchsorted(repeated_keys, segments["key"]), mode="clip"
    )
    is_repeated = candidate_keys & ~_COUNT_MASK == segments["key"]
    segments = segments[is_repeated]
    is_hot = candidate_keys[is_repeated] & _COUNT_MASK > settings.hot_anchor

    is_first = _is_first_in_block(texts.values, segments, settings)
    windows = _split_into_windows(texts.values, segments[is_first & is_hot], settings)
    is_first_window = _is_first_in_block(texts.values, windows, settings)
    local_duplicate_ranges = _merged(
        _segments_to_ranges(
            np.append(segments[~is_first], windows[~is_first_window]), settings
        )
    )

    candidates = np.append(segments[is_first & ~is_hot], windows[is_first_window])
    bucket_ids, segments_by_bucket = group_by_key(
        _assign_buckets(candidates["key"], buckets), candidates
    )
    return {
        "bucket": bucket_ids,
        "segments": segments_by_bucket.as_binary(),
        "text": _extract_segment_bytes(
            texts.values, segments_by_bucket.values, settings
        )
        .joined(segments_by_bucket.offsets)
        .as_binary(),
        "ranges": [local_duplicate_ranges.tobytes(), *[b""] * (len(bucket_ids) - 1)],
    }


def _split_into_windows(
    data: np.ndarray, segments: np.ndarray, settings: RepeatSettings
) -> np.ndarray:
    """Split segments into single-window segments, each keyed by the hash of the full window."""
    windows = np.repeat(segments, segments["windows"])
    starts = concat_ranges(segments["start"], segments["windows"])
    windows["start"], windows["windows"], windows["lead"] = starts, 1, 0
    if len(windows):
        windows["key"] = mix64(
            PrefixHashes(data).between(starts, starts + settings.length)
        )
    return windows


def _segment_sizes(segments: np.ndarray, settings: RepeatSettings) -> np.ndarray:
    return segments["windows"].astype(np.int64) + settings.length - 1


def _extract_segment_bytes(
    data: np.ndarray, segments: np.ndarray, settings: RepeatSettings
) -> RaggedArray:
    """Copy the segments' bytes in batches, since a per-byte index takes eight times as much memory as the data."""
    starts = segments["start"]
    sizes = _segment_sizes(segments, settings)
    batch_size = _SEGMENTS_PER_SORT
    batches = [
        data[concat_ranges(starts[i : i + batch_size], sizes[i : i + batch_size])]
        for i in range(0, len(segments), batch_size)
    ]
    return RaggedArray(np.concatenate([data[:0], *batches]), lengths_to_offsets(sizes))


def _is_first_in_block(
    data: np.ndarray, segments: np.ndarray, settings: RepeatSettings
) -> np.ndarray:
    return _is_first_occurrence(_extract_segment_bytes(data, segments, settings))


def _is_first_occurrence(texts: RaggedArray) -> np.ndarray:
    """Return a mask marking the first occurrence of each distinct text."""
    codes = texts.as_binary().dictionary_encode().indices.to_numpy()
    return is_run_start(np.maximum.accumulate(codes))


def _find_ranges_to_remove(settings: RepeatSettings, bucket: pa.Table) -> dict:
    segments = RaggedArray.of(bucket["segments"], _SEGMENT_DTYPE).values
    texts = RaggedArray(
        RaggedArray.of(bucket["text"]).values,
        lengths_to_offsets(_segment_sizes(segments, settings)),
    )
    order = np.lexsort(
        [segments[field] for field in ("start", "block", "doc_id", "key")]
    )
    group_offsets = run_offsets(segments["key"][order])
    batch_offsets = np.unique(
        group_offsets[
            np.searchsorted(
                group_offsets, [*range(0, len(order), _SEGMENTS_PER_SORT), len(order)]
            )
        ]
    )

    ranges = [RaggedArray.of(bucket["ranges"], _RANGE_DTYPE).values]
    for start, end in zip(batch_offsets, batch_offsets[1:]):
        batch_segments = segments[order[start:end]]
        batch_texts = texts.take(order[start:end])
        is_first = _is_first_occurrence(batch_texts)
        ranges.append(_segments_to_ranges(batch_segments[~is_first], settings))
        ranges.append(
            _find_duplicate_windows(
                batch_segments[is_first],
                batch_texts.take(np.flatnonzero(is_first)),
                settings,
            )
        )
    ranges = np.concatenate(ranges)
    block_ids, ranges_by_block = group_by_key(ranges["block"], ranges)
    return {"block": block_ids, "ranges": ranges_by_block.as_binary()}


def _find_duplicate_windows(
    segments: np.ndarray, texts: RaggedArray, settings: RepeatSettings
) -> np.ndarray:
    """Return the ranges of windows that also occur in an earlier segment. Input must be sorted by key, then position."""
    group_sizes = np.diff(run_offsets(segments["key"]))
    shared_key_indices = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
    segments = segments[shared_key_indices]
    texts = texts.take(shared_key_indices)
    anchor_offsets = segments["lead"].astype(np.int64)
    keys = segments["key"]
    num_segments = len(segments)
    anchor_positions = texts.offsets[:-1] + anchor_offsets
    forward_index = sort_suffixes(
        texts.values, anchor_positions, texts.lengths - anchor_offsets, keys
    )
    backward_index = sort_suffixes(
        texts.values[::-1], len(texts.values) - anchor_positions, anchor_offsets, keys
    )

    first_duplicate = np.full(num_segments, -1)
    last_duplicate = np.full(num_segments, -1)
    for offset in range(anchor_offsets.max(initial=-1), -1, -1):
        candidates = np.flatnonzero(
            (offset <= anchor_offsets) & (offset > anchor_offsets - segments["windows"])
        )
        window_ids = (
            _assign_prefix_ids(*forward_index, settings.length - offset)[candidates]
            * (num_segments + 1)
            + _assign_prefix_ids(*backward_index, offset)[candidates]
        )
        order = np.argsort(window_ids, kind="stable")
        duplicates = candidates[order[~is_run_start(window_ids[order])]]
        last_duplicate[duplicates] = anchor_offsets[duplicates] - offset
        first_duplicate[duplicates] = np.where(
            first_duplicate[duplicates] < 0,
            last_duplicate[duplicates],
            first_duplicate[duplicates],
        )

    # All windows in a segment overlap, so its duplicate windows form one contiguous range.
    ranges = _segments_to_ranges(segments, settings)
    ranges["start"], ranges["end"] = (
        segments["start"] + first_duplicate,
        segments["start"] + last_duplicate + settings.length,
    )
    return ranges[first_duplicate >= 0]


def _assign_prefix_ids(
    suffix_array: np.ndarray, lcp: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Assign the same id to suffixes whose first ``prefix_length`` bytes are equal."""
    prefix_ids = np.empty(len(suffix_array), np.int64)
    prefix_ids[suffix_array] = np.cumsum(lcp < prefix_length)
    return prefix_ids


def _segments_to_ranges(segments: np.ndarray, settings: RepeatSettings) -> np.ndarray:
    ranges = np.empty(len(segments), _RANGE_DTYPE)
    ranges["block"], ranges["start"] = segments["block"], segments["start"]
    ranges["end"] = segments["start"] + _segment_sizes(segments, settings)
    return ranges


def _merged(ranges: np.ndarray) -> np.ndarray:
    """Merge the overlapping or adjacent ranges of a single block."""
    if not len(ranges):
        return ranges
    ranges = ranges[np.argsort(ranges["start"])]
    running_max_end = np.maximum.accumulate(ranges["end"])
    is_range_start = np.append(True, ranges["start"][1:] > running_max_end[:-1])
    merged = ranges[is_range_start]
    merged["end"] = running_max_end[np.append(is_range_start[1:], True)]
    return merged


def _remove_block_ranges(
    settings: RepeatSettings, block: pa.Table, found: pa.Table
) -> dict:
    block, texts = _prepare_block(block)
    ranges = _merged(RaggedArray.of(found["ranges"], _RANGE_DTYPE).values)
    is_removed = np.zeros(len(texts.values), bool)
    is_removed[concat_ranges(ranges["start"], ranges["end"] - ranges["start"])] = True
    if settings.whole_characters and len(ranges):
        is_char_start = np.append(texts.values & 0xC0 != 0x80, True)
        is_char_start[texts.offsets] = True
        char_offsets = np.flatnonzero(is_char_start)
        is_removed = np.repeat(
            np.logical_or.reduceat(is_removed, char_offsets[:-1]), np.diff(char_offsets)
        )

    is_boundary = np.append(is_run_start(is_removed), True)
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_removed_run = is_removed[boundaries[:-1]]
    starts = boundaries[:-1][is_removed_run]
    ends = boundaries[1:][is_removed_run]
    starts_by_document = RaggedArray(starts, np.searchsorted(starts, texts.offsets))
    document_offsets = texts.offsets[starts_by_document.owners]
    spans = pa.StructArray.from_arrays(
        [starts - document_offsets, ends - document_offsets], ["start", "end"]
    )
    return {
        "n_bytes": texts.lengths,
        "removed": pa.ListArray.from_arrays(
            starts_by_document.offsets.astype(np.int32), spans
        ),
        "kept": RaggedArray(
            texts.values[~is_removed],
            texts.offsets
            - lengths_to_offsets(ends - starts)[starts_by_document.offsets],
        ).as_binary(),
        "document": block["document"],
    }
