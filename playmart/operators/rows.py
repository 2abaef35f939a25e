"""Row filtering, deduplication and top-k selection, applied before the shuffle where possible."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, min_by, rank, row_number, struct

from playmart.functions.ordering import nulls_last
from playmart.operators.joins import salted_lookup_join


def filled(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this filter is pushed down to the scan."""
    return rows.where(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def collect_periods(rows: DataFrame, period: Column | str) -> list:
    """Collect the sorted distinct days, weeks or table partitions. The calendar or table layout bounds the size."""
    return sorted(row[0] for row in rows.select(period).distinct().collect())


def get_latest_rows(rows: DataFrame, key: str, time: str) -> DataFrame:
    """Return the latest rows per key, including ties and duplicates. Rows with a null key or time are dropped.

    Joins to the maximum time per key, because a window would send all of a key's ties to one task.
    """
    rows = filled(rows, key, time)
    return salted_lookup_join(
        rows,
        rows.groupBy(key).agg(F.max(time).alias(time)),
        [key, time],
        "left_semi",
        by=time,
    )


def latest_variants(rows: DataFrame, key: str, time: str) -> DataFrame:
    """Return the distinct rows of ``get_latest_rows`` in one scan, shuffling only each variant's latest time."""
    variant_cols = [column for column in rows.columns if column != time]
    last_seen = (
        filled(rows, key, time).groupBy(*variant_cols).agg(F.max(time).alias(time))
    )
    recency_rank = rank().over(Window.partitionBy(key).orderBy(desc(time)))
    return (
        last_seen.withColumn("_recency", recency_rank)
        .where("_recency = 1")
        .select(*rows.columns)
    )


def smallest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by`` with nulls last."""
    value_cols = [column for column in rows.columns if column not in keys]
    deduplicated = rows.groupBy(*keys).agg(
        min_by(struct(*value_cols), nulls_last(*order_by)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(*rows.columns)


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, with their row number as ``rank``.

    Spark optimizes the filter into a per-group limit within each partition, before the shuffle.
    """
    ranked = rows.withColumn(
        "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(col("rank") <= k)


def top(rows: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows, with their row number as ``rank``. The window runs on only those ``k`` rows."""
    return (
        rows.orderBy(*order_by)
        .limit(k)
        .withColumn("rank", row_number().over(Window.orderBy(*order_by)))
    )
