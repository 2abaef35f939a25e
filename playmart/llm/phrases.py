"""Word tokenization and exact unigram and bigram counts.

ASCII letters are lowercased, texts are split into clauses on punctuation and line breaks, and clauses
into words on spaces and tabs. N-grams never cross a clause boundary.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    explode,
    get,
    lit,
    nullif,
    octet_length,
    posexplode_outer,
    size,
    split,
    translate,
)

from playmart.llm.arrays import RaggedArray, lengths_to_offsets, group_by_key
from playmart.llm.hashing import GOLDEN_RATIO_64, PrefixHashes, find_runs, mix64
from playmart.llm.tasks import chunks, map_groups, map_partitions

# Word separators and clause delimiters.
_BLANKS, _PIECE_ENDS = " \t", ".,;:!?\n\v\f\r"

_BLANK, _LETTER, _END = 0, 1, 2
_BYTE_KINDS = np.full(256, _LETTER, np.uint8)
_BYTE_KINDS[list(_BLANKS.encode())], _BYTE_KINDS[list(_PIECE_ENDS.encode())] = (
    _BLANK,
    _END,
)

# Bytes of input text per map-side chunk and per shuffle bucket.
_POOL_BYTES = _BUCKET_BYTES = 1 << 23

_COUNT_DTYPE = np.dtype("<u4")


def extract_ngrams(documents: DataFrame, *word_columns: str) -> DataFrame:
    """Return one row per n-gram in ``text``, with its ``lang`` and one word in each of the n ``word_columns``."""
    uppercase = string.ascii_uppercase
    lowercase = string.ascii_lowercase
    normalized = translate(
        "text",
        uppercase + _BLANKS + _PIECE_ENDS,
        lowercase + " " * len(_BLANKS) + "." * len(_PIECE_ENDS),
    )
    clauses = documents.select("lang", explode(split(normalized, r"\.")).alias("piece"))
    tokenized = clauses.select(
        "lang", array_remove(split("piece", " "), "").alias("words")
    )
    # A non-outer explode would make Spark infer a filter on the words array, evaluating the split twice.
    exploded = tokenized.select("*", posexplode_outer("words")).where(
        col("pos") + len(word_columns) <= size("words")
    )
    return exploded.select(
        "lang",
        *(
            get("words", col("pos") + offset).alias(name)
            for offset, name in enumerate(word_columns)
        ),
    )


def count_unigrams_and_bigrams(
    documents: DataFrame, min_count: int, bucket_bytes: int = _BUCKET_BYTES
) -> DataFrame:
    """Return counts ``a`` per ``lang``: frequent bigrams and unigrams (null ``second``), and total words (null ``first``).

    Most bigrams are rare, so shuffling one row each would cost far more than counting them. Instead, each task
    pre-aggregates a chunk of texts and emits one packed row per hash bucket. A frequent phrase takes only one
    entry per chunk, and the number of buckets scales with the corpus.
    """
    total_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 1
    count_partition = partial(_count_pools, math.ceil(total_bytes / bucket_bytes))
    partial_counts = map_partitions(
        documents,
        count_partition,
        "lang string, bucket long, phrases binary, counts binary",
    )
    merge_counts = partial(_sum_bucket, min_count)
    total_counts = map_groups(
        partial_counts,
        ["lang", "bucket"],
        merge_counts,
        "lang string, phrase string, a long",
    )
    words = split(nullif("phrase", lit("")), " ")
    return total_counts.select(
        "lang", get(words, 0).alias("first"), get(words, 1).alias("second"), "a"
    )


def _count_pools(buckets: int, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for chunk in chunks(batches, "text", _POOL_BYTES):
        langs = chunk["lang"].dictionary_encode()
        _, rows_by_lang = group_by_key(langs.indices.to_numpy(), np.arange(len(chunk)))
        for lang_idx, lang in enumerate(langs.dictionary.to_pylist()):
            phrases, hashes, counts = _count(
                RaggedArray.of(
                    pc.ascii_lower(chunk["text"].take(rows_by_lang.at(lang_idx)))
                )
            )
            phrase_buckets = (hashes % np.uint64(buckets)).astype(
                np.min_scalar_type(buckets)
            )
            bucket_ids, indices_by_bucket = group_by_key(
                phrase_buckets, np.arange(len(phrase_buckets))
            )
            phrases_by_bucket = pa.ListArray.from_arrays(
                indices_by_bucket.offsets.astype(np.int32),
                phrases.take(indices_by_bucket.values),
            )
            yield {
                "lang": [lang] * len(bucket_ids),
                "bucket": bucket_ids,
                "phrases": pc.binary_join(phrases_by_bucket, b"\n"),
                "counts": RaggedArray(
                    counts[indices_by_bucket.values].astype(_COUNT_DTYPE),
                    indices_by_bucket.offsets,
                ).as_binary(),
            }


def _count(texts: RaggedArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return distinct unigrams and bigrams with their hashes and counts. The empty phrase holds the total word count."""
    byte_kinds = _BYTE_KINDS.take(texts.values)
    runs = find_runs(texts, byte_kinds)
    word_run_indices = np.flatnonzero(byte_kinds[runs.starts] == _LETTER)
    word_bytes = RaggedArray(
        texts.values[byte_kinds == _LETTER],
        lengths_to_offsets((runs.ends - runs.starts)[word_run_indices]),
    )
    encoded = word_bytes.as_binary().cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary
    word_ids = encoded.indices.to_numpy().astype(np.int64)

    is_adjacent = (np.diff(word_run_indices) == 1) & (
        np.diff(runs.owners[word_run_indices]) == 0
    )
    bigram_keys, bigram_counts = np.unique(
        (word_ids[:-1] << 32 | word_ids[1:])[is_adjacent], return_counts=True
    )
    first_ids = bigram_keys >> 32
    second_ids = bigram_keys & 0xFFFFFFFF
    vocabulary_bytes = RaggedArray.of(vocabulary)
    hashes = mix64(
        PrefixHashes(vocabulary_bytes.values).between(
            vocabulary_bytes.offsets[:-1], vocabulary_bytes.offsets[1:]
        )
    )
    bigrams = pc.binary_join_element_wise(
        vocabulary.take(first_ids), vocabulary.take(second_ids), b" "
    )
    return (
        pa.concat_arrays([pa.array([b""]), vocabulary, bigrams]),
        np.concatenate(
            [
                np.zeros(1, np.uint64),
                hashes,
                mix64(hashes[first_ids] * GOLDEN_RATIO_64 + hashes[second_ids]),
            ]
        ),
        np.concatenate([[len(word_ids)], np.bincount(word_ids), bigram_counts]),
    )


def _sum_bucket(min_count: int, shares: pa.Table) -> dict:
    encoded = (
        pc.split_pattern(shares["phrases"].combine_chunks(), b"\n")
        .flatten()
        .dictionary_encode()
    )
    totals = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(
        totals,
        encoded.indices.to_numpy(),
        RaggedArray.of(shares["counts"], _COUNT_DTYPE).values.astype(np.int64),
    )
    frequent_ids = np.flatnonzero(totals >= min_count)
    lang = pa.repeat(shares["lang"][0], len(frequent_ids))
    return {
        "lang": lang,
        "phrase": encoded.dictionary.take(frequent_ids),
        "a": totals[frequent_ids],
    }
