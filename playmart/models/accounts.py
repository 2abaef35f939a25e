"""Rule-based detection of shared and automated accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    lit,
    nullif,
    regexp_replace,
    when,
    xxhash64,
)

from playmart.functions.text import normalize_text
from playmart.functions.time import DAY, HOUR, floor_to
from playmart.plans.admission import plays
from playmart.schemas import TRACK_KEY

SLOT_SECONDS = 10 * 60

# Signal -> (threshold, reason code). Values at or above the threshold are implausible for one person.
FLAG_THRESHOLDS = {
    "parallel_share": (0.15, "shared_login"),
    "places_per_day": (2.5, "many_places"),
    "hours_per_day": (12.0, "round_the_clock"),
    "top_track_share": (0.5, "scripted_replay"),
    "plays_per_slot": (12.0, "rapid_fire"),
}

# Weaker signals: one person can reach these thresholds, but they are typical of misuse found in manual reviews.
SUSPICION_THRESHOLDS = {
    "regular_devices": (3, "many_devices"),
    "artist_variety": (0.76, "scripted_playlist"),
}

# Pseudocounts that smooth signals toward typical listening to avoid false positives on short histories.
_PRIOR_DAYS = 2
_PRIOR_SLOTS = 20
_PRIOR_PLAYS = 30
_PRIOR_ARTISTS = 5
_PRIOR_TRACKS = 15


def compute_account_signals(events: DataFrame) -> DataFrame:
    """Compute activity counts, seven misuse signals and two verdicts per user.

    ``score`` is the highest signal-to-threshold ratio over ``FLAG_THRESHOLDS``. At 1 or above, the
    account is ``flagged`` and ``reasons`` lists why. ``suspicion``, ``suspected`` and ``hints`` also
    include ``SUSPICION_THRESHOLDS``, which gives much higher recall at the cost of some false positives.

    parallel_share: fraction of active ten-minute slots with plays from multiple sessions.
    places_per_day, hours_per_day: locations and active clock hours per day with a play.
    top_track_share: fraction of plays on the account's most played track.
    plays_per_slot: plays per active slot; about three is typical for one person.
    regular_devices: devices seen in multiple sessions, ignoring the app version.
    artist_variety: artists per track within sessions. People tend to repeat artists; scripts do not.

    Redelivered plays are deduplicated. Signals use multi-stage aggregation to limit skew, so a
    very large account is pre-aggregated before it reaches a single task.
    """
    track_hash = when(isnotnull("song"), xxhash64(*TRACK_KEY)).alias("track")
    distinct_plays = (
        plays(events, "user_id", "ts")
        .select("user_id", "session_id", "ts", track_hash)
        .distinct()
    )
    slot_stats = distinct_plays.groupBy(
        "user_id", floor_to("ts", SLOT_SECONDS).alias("slot")
    ).agg(
        count("*").alias("plays"),
        (F.min("session_id") != F.max("session_id")).alias("parallel"),
    )
    activity_stats = slot_stats.groupBy("user_id").agg(
        F.sum("plays").alias("plays"),
        count_distinct(floor_to("slot", DAY)).alias("days"),
        count_distinct(floor_to("slot", HOUR)).alias("hours"),
        (count_if("parallel") / (count("*") + _PRIOR_SLOTS)).alias("parallel_share"),
        (F.sum("plays") / (count("*") + 1)).alias("plays_per_slot"),
    )
    location = nullif(normalize_text("location"), lit(""))
    daily_locations = (
        plays(events, "user_id", "ts")
        .select("user_id", floor_to("ts", DAY).alias("day"), "location")
        .distinct()
    )
    location_counts = daily_locations.groupBy("user_id").agg(
        count_distinct("day", location).alias("places")
    )
    track_counts = distinct_plays.groupBy("user_id", "track").agg(
        count("track").alias("times")
    )
    track_stats = track_counts.groupBy("user_id").agg(
        F.max("times").alias("top_plays"), count("track").alias("tracks")
    )

    smoothed_days = col("days") + _PRIOR_DAYS
    signals = (
        activity_stats.join(location_counts, "user_id")
        .join(track_stats, "user_id")
        .join(_count_devices(events), "user_id")
        .join(_artist_variety(events), "user_id")
        .withColumns(
            {
                "places_per_day": (col("places") + _PRIOR_DAYS) / smoothed_days,
                "hours_per_day": (col("hours") + _PRIOR_DAYS) / smoothed_days,
                "top_track_share": col("top_plays") / (col("plays") + _PRIOR_PLAYS),
            }
        )
    )
    verdicts = _verdict_columns(FLAG_THRESHOLDS, "score", "flagged", "reasons")
    verdicts += _verdict_columns(
        FLAG_THRESHOLDS | SUSPICION_THRESHOLDS, "suspicion", "suspected", "hints"
    )
    return signals.select(
        "user_id",
        "plays",
        "tracks",
        "devices",
        *FLAG_THRESHOLDS,
        *SUSPICION_THRESHOLDS,
        *verdicts,
    )


def _verdict_columns(
    thresholds: dict[str, tuple[float, str]], *aliases: str
) -> list[Column]:
    """Return the highest signal-to-threshold ratio, whether it reaches 1, and the reason codes, named by ``aliases``."""
    score = greatest(
        *(col(name) / threshold for name, (threshold, _) in thresholds.items())
    )
    reasons = concat_ws(
        ",",
        *(
            when(col(name) >= threshold, reason)
            for name, (threshold, reason) in thresholds.items()
        ),
    )
    return [
        column.alias(name)
        for column, name in zip((score, score >= 1, reasons), aliases, strict=True)
    ]


def _count_devices(events: DataFrame) -> DataFrame:
    # Keep only letters to strip version numbers and quotes from the user agent.
    device = nullif(regexp_replace("user_agent", r"\P{L}+", ""), lit(""))
    sessions = (
        plays(events, "user_id", "ts")
        .select("user_id", "session_id", "user_agent")
        .distinct()
    )
    user_devices = sessions.groupBy("user_id", device.alias("device")).agg(
        (F.min("session_id") != F.max("session_id")).alias("regular")
    )
    return user_devices.groupBy("user_id").agg(
        count("device").alias("devices"),
        count_if(col("regular") & isnotnull("device")).alias("regular_devices"),
    )


def _artist_variety(events: DataFrame) -> DataFrame:
    session_tracks = (
        plays(events, "user_id", "ts")
        .select("user_id", "session_id", "artist", "song")
        .distinct()
    )
    session_artists = session_tracks.groupBy("user_id", "session_id", "artist").agg(
        count("song").alias("tracks")
    )
    has_metadata = isnotnull("artist") & (col("tracks") > 0)
    track_count = F.sum(when(has_metadata, col("tracks")).otherwise(0))
    variety = (count_if(has_metadata) + _PRIOR_ARTISTS) / (track_count + _PRIOR_TRACKS)
    return session_artists.groupBy("user_id").agg(variety.alias("artist_variety"))
