"""Joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from playmart.operators.sizing import will_be_broadcast
from playmart.storage.scratch import checkpoint

MAX_BROADCAST_ROWS = 100_000

# A key is hot if it would fill a quarter of a shuffle partition and is sampled often enough for a reliable estimate.
_SHARES_PER_PARTITION = 4
_SAMPLE_FRACTION, _MIN_SIGHTINGS = 0.01, 10


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split skewed partitions. Null keys never match.

    Spark broadcasts ``lookup_df`` if it is small, and otherwise splits skewed partitions
    of ``df``. Splitting requires that both inputs come directly from a shuffle and that
    no downstream operator relies on the join's partitioning, so an aggregation on the
    same keys, on either side, disables it. Null-safe equality hashes the keys
    differently from any aggregation, so the join always gets its own shuffles.

    Only inner joins can also split ``lookup_df``, so its keys should be unique for other join types.
    """
    for key in keys:
        lookup_df = lookup_df.where(isnotnull(key))
    return _join_null_safe(df, lookup_df, keys, how, condition)


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    by: Column | str = "ts",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Run ``lookup_join`` with hot keys salted. Intended for unaggregated rows.

    AQE detects skew by compressed size, and a hot key's rows compress so well that millions of
    them can look like a normal partition. Unless ``lookup_df`` will be broadcast, hot keys are
    therefore detected by sampling, their rows are salted using the ``by`` column, and matching
    ``lookup_df`` rows are replicated for each salt. Sampling affects only partitioning, not the
    result. Pass ``sample_from`` to sample the same keys from a DataFrame that is cheaper to read.
    """
    if will_be_broadcast(lookup_df):
        return lookup_join(df, lookup_df, keys, how)
    hot_keys = broadcast(_hot_keys(df if sample_from is None else sample_from, keys))
    num_salts = coalesce("_salts", lit(1))
    # The partition id spreads exact duplicates across salts. Unlike a random salt, it is stable across task retries.
    salt = pmod(xxhash64(spark_partition_id(), by), num_salts)
    salted = _join_null_safe(df, hot_keys, keys, "left").withColumn("_salt", salt)
    replicated = _join_null_safe(lookup_df, hot_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return lookup_join(
        salted.drop("_salts"), replicated.drop("_salts"), [*keys, "_salt"], how
    ).drop("_salt")


def translate(
    df: DataFrame,
    column: str,
    mapping: DataFrame,
    by: str | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Replace values in ``column`` using a two-column (old, new) ``mapping``. Unmapped values are unchanged.

    If ``by`` is given, hot keys are salted as in ``salted_lookup_join``.
    """
    lookup_df = mapping.toDF(column, "_translated")
    joined = (
        salted_lookup_join(df, lookup_df, [column], "left", by, sample_from)
        if by
        else lookup_join(df, lookup_df, [column])
    )
    return joined.withColumn(column, coalesce("_translated", column)).drop(
        "_translated"
    )


def broadcast_if_small(df: DataFrame, num_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its known row count is small enough.

    Intended for checkpointed DataFrames, whose size Spark cannot estimate until it has shuffled both sides.
    """
    return broadcast(df) if num_rows <= MAX_BROADCAST_ROWS else df


def _join_null_safe(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None = None,
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    on = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    if condition is not None:
        on.append(condition)
    return df.join(lookup_df.withColumnsRenamed(key_aliases), on, how).drop(
        *key_aliases.values()
    )


def _hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys needing multiple ``_salts``: at most four per shuffle partition, since row fractions sum to one."""
    num_buckets = _SHARES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_counts = (
        df.select(*keys).sample(_SAMPLE_FRACTION, seed=0).groupBy(*keys).count()
    )
    num_salts = ceil(
        col("count") * num_buckets / key_counts.agg(F.sum("count")).scalar()
    )
    frequent_keys = key_counts.where(col("count") >= _MIN_SIGHTINGS)
    return checkpoint(
        frequent_keys.select(*keys, num_salts.alias("_salts")).where("_salts > 1")
    )
