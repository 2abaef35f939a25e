"""Forecast hourly play counts for the next week.

The first aggregation leaves one row per calendar hour, so the window partitions are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    least,
    lit,
    percentile_approx,
    pmod,
    try_divide,
    when,
)

from playmart.functions.time import DAY, HOUR, WEEK, floor_to, to_timestamp
from playmart.plans.admission import plays
from playmart.storage.scratch import checkpoint

HOURS_PER_WEEK = WEEK // HOUR


def build_hourly_forecast(
    events: DataFrame,
    origin: int,
    weekly_decay: float = 0.85,
    pooling: float = 0.25,
    outlier_cap: tuple[float, float] | None = (4, 10),
) -> DataFrame:
    """Return ``forecast``, ``actual`` and ``last_week`` plays for the 168 hours from ``origin``, a UTC midnight.

    Each forecast is the exponentially weighted average for that hour of the week. To reduce
    noise, ``pooling`` shrinks it toward the weekday's volume times the hourly profile across
    all days. If ``outlier_cap`` is set to (factor, offset), historical counts are capped at
    factor times the median for their hour of day, plus offset.
    """
    if origin % DAY:
        raise ValueError("The origin must be the first second of a UTC day")
    counts = checkpoint(_hourly_counts(events, origin))

    def sum_week_plays(week: int) -> Column:
        return F.sum(when(col("week") == week, col("plays")))

    actuals = counts.groupBy("slot").agg(
        sum_week_plays(0).alias("actual"), sum_week_plays(-1).alias("last_week")
    )
    averages = _slot_averages(counts.where(col("week") < 0), weekly_decay, outlier_cap)
    slots = events.sparkSession.range(HOURS_PER_WEEK).toDF("slot")
    slots = slots.join(averages, "slot", "left").join(actuals, "slot", "left").fillna(0)

    weekday_total = F.sum("average").over(Window.partitionBy(floor_to("slot", 24)))
    hour_of_day_total = F.sum("average").over(Window.partitionBy(col("slot") % 24))
    week_total = F.sum("average").over(Window.partitionBy())
    pooled_estimate = coalesce(
        try_divide(weekday_total * hour_of_day_total, week_total), lit(0.0)
    )
    return slots.select(
        to_timestamp(origin + col("slot") * HOUR).alias("hour_start"),
        "actual",
        "last_week",
        F.round((1 - pooling) * col("average") + pooling * pooled_estimate, 4).alias(
            "forecast"
        ),
    )


def _hourly_counts(events: DataFrame, origin: int) -> DataFrame:
    """Count plays by ``week`` (relative to the origin, negative before it) and ``slot`` (hour of that week)."""
    offset_seconds = col("ts") - origin
    slot = floor(pmod(offset_seconds, lit(WEEK)) / HOUR)
    return (
        plays(events, "ts")
        .where(col("ts") < origin + WEEK)
        .groupBy(floor(offset_seconds / WEEK).alias("week"), slot.alias("slot"))
        .agg(count("*").alias("plays"))
    )


def _slot_averages(
    history: DataFrame, weekly_decay: float, outlier_cap: tuple[float, float] | None
) -> DataFrame:
    """Compute the weighted ``average`` per slot. Days with no plays are treated as missing data."""
    if outlier_cap:
        median_plays = percentile_approx("plays", 0.5).over(
            Window.partitionBy(col("slot") % 24)
        )
        history = history.withColumn(
            "plays", least("plays", outlier_cap[0] * median_plays + outlier_cap[1])
        )
    history = history.withColumns(
        {
            "weekday": floor_to("slot", 24),
            "weight": F.pow(lit(weekly_decay), -1 - col("week")),
        }
    )
    day_weights = history.select("weekday", "week", "weight").distinct()
    return (
        history.groupBy("slot", "weekday")
        .agg(F.sum(col("weight") * col("plays")).alias("weighted"))
        .join(
            day_weights.groupBy("weekday").agg(F.sum("weight").alias("observed")),
            "weekday",
        )
        .select("slot", try_divide("weighted", "observed").alias("average"))
    )
