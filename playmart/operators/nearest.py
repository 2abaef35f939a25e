"""Nearest-value join within a tolerance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    isnotnull,
    last,
    least,
    lit,
    sequence,
    struct,
    when,
)


def nearest_join(
    probes: DataFrame,
    targets: DataFrame,
    key: str,
    value_col: str,
    payload_col: str,
    tolerance: int,
) -> DataFrame:
    """Match each distinct (key, value) in ``probes`` to the target with the same key and the nearest value.

    Returns the key, value and payload columns plus ``difference`` for probes with a target within
    ``tolerance``. Ties are broken by the smaller payload. Nulls never match.

    Probes and targets are sorted together and each probe is compared only with the adjacent
    target on either side, so a hot key costs a sort rather than a cross join.
    The sort runs per value bucket, with targets replicated to every bucket within the tolerance.
    """

    def bucket_id(point: Column) -> Column:
        return floor(point / max(4 * tolerance, 1)).cast("bigint")

    value = col(value_col)
    is_valid = isnotnull(key) & value.isNotNull()
    target_buckets = sequence(
        bucket_id(value - tolerance), bucket_id(value + tolerance)
    )
    bucketed_targets = (
        targets.where(is_valid)
        .select(key, value_col, payload_col, explode(target_buckets).alias("_cell"))
        .withColumn("_asked", lit(False))
    )
    bucketed_probes = probes.where(is_valid).select(
        key, value_col, bucket_id(value).alias("_cell"), lit(True).alias("_asked")
    )
    combined = (
        bucketed_targets.unionByName(bucketed_probes, allowMissingColumns=True)
        .groupBy(key, "_cell", value_col)
        .agg(F.min(payload_col).alias(payload_col), F.max("_asked").alias("_asked"))
    )

    target = when(isnotnull(payload_col), struct(value_col, payload_col))
    bucket_window = Window.partitionBy(key, "_cell").rowsBetween(
        Window.unboundedPreceding, 0
    )
    with_neighbours = combined.withColumns(
        {
            "_below": last(target, ignorenulls=True).over(bucket_window.orderBy(value)),
            "_above": last(target, ignorenulls=True).over(
                bucket_window.orderBy(value.desc())
            ),
        }
    ).where("_asked")

    def build_candidate(neighbour: Column) -> Column:
        difference = F.abs(neighbour[value_col] - value)
        return when(
            neighbour.isNotNull(),
            struct(
                difference.alias("difference"),
                neighbour[payload_col].alias(payload_col),
            ),
        )

    nearest = least(build_candidate(col("_below")), build_candidate(col("_above")))
    matches = with_neighbours.select(key, value_col, nearest.alias("_best")).select(
        key, value_col, "_best.*"
    )
    return matches.where(col("difference") <= tolerance)
