"""Audience reports: listener segments, latest events and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    grouping_id,
    struct,
    when,
)

from playmart.functions.numbers import total_seconds
from playmart.functions.time import epoch_to_date, max_epoch, to_timestamp
from playmart.operators.joins import lookup_join
from playmart.operators.rows import filled, get_latest_rows
from playmart.plans.admission import plays


def user_genders(users: DataFrame) -> DataFrame:
    """Return the minimum ``gender`` per ``user_id``, giving one row per user to avoid join fan-out."""
    return users.groupBy(col("id").alias("user_id")).agg(
        F.min("gender").alias("gender")
    )


def segments(songplays: DataFrame, users: DataFrame) -> DataFrame:
    """Count listeners and plays by location, by level, by gender and by all three.

    Listeners missing from the user dimension are kept with a null gender.
    """
    segment_columns = ["location", "level", "gender"]
    play_counts = songplays.groupBy("user_id", "location", "level").agg(
        count("*").alias("plays")
    )
    segment = when(grouping_id() == 0, "all")
    for column in segment_columns:
        segment = segment.when(grouping(column) == 0, column)
    return (
        lookup_join(play_counts, user_genders(users), ["user_id"])
        .groupingSets(
            [*([column] for column in segment_columns), segment_columns],
            *segment_columns,
        )
        .agg(
            segment.alias("segment"),
            count_distinct("user_id").alias("listeners"),
            F.sum("plays").alias("plays"),
        )
        .select("segment", *segment_columns, "listeners", "plays")
    )


def last_events(events: DataFrame) -> DataFrame:
    """Return the events at each user's latest timestamp, including ties."""
    return get_latest_rows(events, "user_id", "ts").select(
        "user_id",
        to_timestamp("ts").alias("event_time"),
        "page",
        "level",
        "session_id",
        "item_in_session",
    )


def profiles(events: DataFrame) -> DataFrame:
    """Summarize each listener's play counts, listening time, distinct artists and top artist."""
    play_events = plays(events, "user_id", "ts")
    registration = when(
        col("registration").between(0, max_epoch("ms")), col("registration")
    )
    daily_sessions = play_events.groupBy(
        "user_id", "session_id", epoch_to_date("ts").alias("day")
    ).agg(
        count("*").alias("plays"),
        count_if(col("level") == "paid").alias("paid_plays"),
        F.sum("length").alias("seconds"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min(registration).alias("registration"),
    )
    activity_stats = daily_sessions.groupBy("user_id").agg(
        F.sum("plays").alias("plays"),
        F.sum("paid_plays").alias("paid_plays"),
        count_distinct("day").alias("active_days"),
        count_distinct("session_id").alias("sessions"),
        total_seconds("seconds").alias("seconds"),
        to_timestamp(F.min("first_ts")).alias("first_play"),
        to_timestamp(F.max("last_ts")).alias("last_play"),
        to_timestamp(F.min("registration"), "ms").alias("registered_at"),
    )
    artist_stats = (
        filled(play_events, "artist")
        .groupBy("user_id", "artist")
        .agg(count("*").alias("plays"))
        .groupBy("user_id")
        .agg(
            count("*").alias("artists"),
            F.min(struct(-col("plays"), "artist"))["artist"].alias("top_artist"),
        )
    )
    metric_columns = [
        "plays",
        "paid_plays",
        "active_days",
        "sessions",
        "artists",
        "seconds",
    ]
    return (
        activity_stats.join(artist_stats, "user_id", "left")
        .fillna(0, "artists")
        .select(
            "user_id",
            *metric_columns,
            "top_artist",
            "first_play",
            "last_play",
            "registered_at",
        )
    )
