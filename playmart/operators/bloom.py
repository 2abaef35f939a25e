"""Bloom filter pruning to drop non-matching rows before a shuffle.

The filter is a table of 64-bit words. Each key hashes to one word and a few bits within it, so
a probe is a single lookup in a broadcast join (Putze, Sanders and Singler, "Cache-, hash- and
space-efficient Bloom filters", 2007). The table has at most ``num_words`` rows regardless of
the number of keys; overfilling the filter only raises the false positive rate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

# Keeps the false positive rate below 1% for up to about five million keys.
FILTER_WORDS = 1 << 20

# Maximum number of keys to push down to a scan as an IN list.
MAX_PUSHDOWN_KEYS = 2_000

_BITS_PER_KEY, _BITS_PER_CHOICE = 5, 6


def pruned_scan(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame | None:
    """Return a superset of the rows that match ``keys`` on the ``on`` columns, or None if ``keys`` is empty.

    Small key sets are pushed down to Parquet, which skips row groups using the first column's Bloom filter
    or dictionary. Large key sets would hit every row group anyway, so rows are pruned as they are read.
    """
    values = [row[0] for row in keys.select(on[0]).take(MAX_PUSHDOWN_KEYS + 1)]
    if len(values) > MAX_PUSHDOWN_KEYS:
        return bloom_prune(df, keys, on)
    return df.where(col(on[0]).isin(list(dict.fromkeys(values)))) if values else None


def bloom_prune(
    df: DataFrame, keys: DataFrame, on: Sequence[str], num_words: int = FILTER_WORDS
) -> DataFrame:
    """Return the rows that match ``keys`` on the ``on`` columns, plus false positives, without shuffling ``df``.

    Rows with the same key are all kept or all dropped, so per-key counts remain exact.
    """
    return _probe_bloom_filter(df, keys, on, num_words, "left_semi")


def bloom_split(
    df: DataFrame, keys: DataFrame, on: Sequence[str], num_words: int = FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches, as returned by ``bloom_prune``, and definite non-matches."""
    return _probe_bloom_filter(
        df, keys, on, num_words, "left_semi"
    ), _probe_bloom_filter(df, keys, on, num_words, "left_anti")


def find_duplicate_hashes(df: DataFrame, hash_expr: Column) -> DataFrame:
    """Return each ``_hash`` that occurs more than once. Only hashes are shuffled, so this is cheap for wide rows."""
    return (
        df.groupBy(hash_expr.alias("_hash")).count().where("count > 1").select("_hash")
    )


def _probe_bloom_filter(
    df: DataFrame, keys: DataFrame, on: Sequence[str], num_words: int, how: str
) -> DataFrame:
    cast_keys = keys.select(*(col(name).cast(df.schema[name].dataType) for name in on))
    digest = f"xxhash64({', '.join(f'`{name}`' for name in on)})"
    word_index = (
        f"pmod(shiftright(_digest, {_BITS_PER_KEY * _BITS_PER_CHOICE}), {num_words})"
    )
    bit_positions = (
        f"int(shiftright(_digest, {_BITS_PER_CHOICE * n}) & 63)"
        for n in range(_BITS_PER_KEY)
    )
    mask = " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)

    hashed_keys = cast_keys.select(expr(digest).alias("_digest"))
    bloom_filter = hashed_keys.groupBy(expr(word_index).alias("_word")).agg(
        bit_or(expr(mask)).alias("_bits")
    )
    may_match = expr(f"{word_index} = _word AND (({mask}) & ~_bits) = 0")
    return (
        df.withColumn("_digest", expr(digest))
        .join(broadcast(bloom_filter), may_match, how)
        .drop("_digest")
    )
