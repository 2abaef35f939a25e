"""Subscription level history as a Type 2 slowly changing dimension (SCD)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    when,
)

from playmart.functions.time import DAY, floor_to, to_timestamp
from playmart.operators.rows import filled
from playmart.schemas import Table

LEVEL_HISTORY = Table.of(
    "user_level_history",
    {
        "user_id": "bigint",
        "version": "int",
        "level": "string",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "is_current": "boolean",
    },
    sort_by=("user_id", "version"),
)


def build_level_history(events: DataFrame) -> DataFrame:
    """Return one row per run of consecutive events with the same level for each user.

    Timestamp ties resolve to the maximum level. Runs are computed per user and day, then
    linked through daily summary rows. This limits skew: a window partition holds either
    one day of a user's data or one row per day.
    """
    runs = _daily_level_runs(events)
    periods = runs.join(_link_runs_across_days(runs), ["user_id", "day"]).where(
        col("run") > col("continued")
    )
    end_ts = coalesce("next_ts", "later_change")
    return periods.select(
        "user_id",
        (col("offset") + col("run")).cast("int").alias("version"),
        "level",
        to_timestamp("ts").alias("valid_from"),
        to_timestamp(end_ts).alias("valid_to"),
        end_ts.isNull().alias("is_current"),
    )


def _daily_level_runs(events: DataFrame) -> DataFrame:
    """Return each run's start time, sequence number and next run's start time, per user and day."""
    levels = (
        filled(events, "user_id", "ts", "level")
        .groupBy("user_id", "ts")
        .agg(F.max("level").alias("level"))
    )
    user_day_window = Window.partitionBy("user_id", "day").orderBy("ts")
    return (
        levels.withColumn("day", floor_to("ts", DAY))
        .withColumn(
            "opens", ~lag("level").over(user_day_window).eqNullSafe(col("level"))
        )
        .where("opens")
        .withColumns(
            {
                "run": row_number().over(user_day_window),
                "next_ts": lead("ts").over(user_day_window),
            }
        )
    )


def _link_runs_across_days(runs: DataFrame) -> DataFrame:
    """Compute the columns needed to merge runs across day boundaries, per user and day.

    continued: 1 if the day's first run continues the previous active day's level, else 0.
    offset: value added to a run's number to get its version.
    later_change: timestamp of the first level change on a later day.
    """
    daily_summary = runs.groupBy("user_id", "day").agg(
        count("*").alias("runs"),
        min_by("level", "ts").alias("first_level"),
        max_by("level", "ts").alias("last_level"),
        F.min("ts").alias("first_ts"),
        F.min("next_ts").alias("second_ts"),
    )
    user_window = Window.partitionBy("user_id")
    same_level = (
        lag("last_level")
        .over(user_window.orderBy("day"))
        .eqNullSafe(col("first_level"))
    )
    daily_summary = daily_summary.withColumn("continued", same_level.cast("int"))

    cumulative_window = user_window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, 0
    )
    later_days_window = user_window.orderBy(desc("day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    cumulative_periods = F.sum(col("runs") - col("continued")).over(cumulative_window)
    first_change = when(col("continued") == 1, col("second_ts")).otherwise(
        col("first_ts")
    )
    return daily_summary.select(
        "user_id",
        "day",
        "continued",
        (cumulative_periods - col("runs")).alias("offset"),
        F.min(first_change).over(later_days_window).alias("later_change"),
    )
