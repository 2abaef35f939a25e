"""Traffic reports: plays by time and device, and peak concurrency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    grouping,
    inline,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from playmart.functions.numbers import whole
from playmart.functions.text import parse_device
from playmart.functions.time import (
    DAY,
    HOUR,
    calendar_parts,
    floor_to,
    epoch_to_month,
    to_timestamp,
)
from playmart.operators.rows import filled
from playmart.plans.admission import is_play, plays


def busy_times(songplays: DataFrame) -> DataFrame:
    """Count plays by hour of day, by weekday and by both.

    Date parts are derived from ``start_time``. The time dimension has one row per timestamp,
    so joining it would shuffle the entire fact table for the same result.
    """
    date_parts = calendar_parts("start_time")
    play_counts = songplays.groupBy(
        date_parts["weekday"].alias("weekday"), date_parts["hour"].alias("hour")
    ).count()
    segment = (
        when(grouping("weekday") == 1, "hour")
        .when(grouping("hour") == 1, "weekday")
        .otherwise("both")
    )
    return (
        play_counts.groupingSets(
            [["hour"], ["weekday"], ["weekday", "hour"]], "weekday", "hour"
        )
        .agg(segment.alias("segment"), F.sum("count").alias("plays"))
        .select("segment", "weekday", "hour", "plays")
    )


def devices(events: DataFrame) -> DataFrame:
    """Compute events, plays, listeners and error rate per month and device class."""
    usage = (
        filled(events, "ts")
        .groupBy(
            epoch_to_month("ts").alias("month"),
            "user_agent",
            when(is_play(), col("user_id")).alias("listener"),
        )
        .agg(
            count("*").alias("events"),
            count_if(is_play()).alias("plays"),
            count_if(col("page") == "Error").alias("errors"),
        )
    )
    return usage.groupBy("month", parse_device("user_agent").alias("device")).agg(
        F.sum("events").alias("events"),
        F.sum("plays").alias("plays"),
        count_distinct("listener").alias("listeners"),
        (F.sum("errors") / F.sum("events")).alias("error_rate"),
    )


def hourly_peaks(events: DataFrame) -> DataFrame:
    """Compute peak concurrent plays, the time of the peak and total seconds played per hour.

    Plays are split at hour boundaries into +1 and -1 deltas. A sweep line then processes each hour
    independently, over at most 3,601 aggregated deltas. Plays longer than a day are dropped as invalid.
    """
    duration = whole("length")
    intervals = (
        plays(events, "ts")
        .where(duration.between(1, DAY))
        .select("ts", (col("ts") + duration).alias("end"))
    )
    hour_buckets = sequence(
        floor_to("ts", HOUR), col("end") - 1, lit(HOUR).cast("bigint")
    )
    hour = col("hour")
    boundaries = array(
        struct(greatest("ts", hour).alias("second"), lit(1).alias("step")),
        struct(least("end", hour + HOUR).alias("second"), lit(-1).alias("step")),
    )
    deltas = (
        intervals.withColumn("hour", explode(hour_buckets))
        .select("hour", inline(boundaries))
        .groupBy("hour", "second")
        .agg(F.sum("step").alias("step"))
    )
    concurrency = deltas.withColumn(
        "running", F.sum("step").over(Window.partitionBy("hour").orderBy("second"))
    )
    return (
        concurrency.groupBy("hour")
        .agg(
            F.max("running").alias("peak"),
            min_by("second", struct(-col("running"), "second")).alias("peak_second"),
            F.sum(col("step") * (hour + HOUR - col("second"))).alias("play_seconds"),
        )
        .select(
            to_timestamp("hour").alias("hour_start"),
            "peak",
            to_timestamp("peak_second").alias("peak_at"),
            "play_seconds",
        )
    )
