"""Suggested log repairs: user attribution for anonymous events and fuzzy song matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    isnull,
    levenshtein,
    sequence,
    struct,
    when,
)

from playmart.functions.numbers import whole
from playmart.functions.text import normalize_text
from playmart.functions.time import to_timestamp
from playmart.operators.edit_distance import index_keys, probe_keys
from playmart.operators.joins import lookup_join, salted_lookup_join
from playmart.operators.rows import filled
from playmart.plans.admission import plays
from playmart.schemas import SESSION_KEY, TRACK_KEY
from playmart.storage.scratch import checkpoint

_TRACK_DURATION_KEY = [*TRACK_KEY, "seconds"]


def attribute_anonymous(events: DataFrame) -> DataFrame:
    """Return anonymous events, attributing each to its session's user if there is exactly one."""
    session_users = (
        filled(events, *SESSION_KEY)
        .groupBy("session_id")
        .agg(F.min("user_id").alias("least"), F.max("user_id").alias("greatest"))
    )
    anonymous = events.where(isnull("user_id")).select(
        "session_id", "item_in_session", "page", "ts"
    )
    has_single_user = col("least") == col("greatest")
    return salted_lookup_join(anonymous, session_users, ["session_id"]).select(
        "session_id",
        "item_in_session",
        "page",
        to_timestamp("ts").alias("event_time"),
        when(has_single_user, col("least")).alias("user_id"),
        when(has_single_user, "attributed")
        .when(~has_single_user, "ambiguous")
        .otherwise("unknown")
        .alias("outcome"),
    )


def suggest_song_matches(
    events: DataFrame, catalog: DataFrame, max_edits: int = 2, max_seconds: int = 3
) -> DataFrame:
    """Find the closest song by the same artist, if any, for each played track without an exact match.

    Titles are trimmed and lowercased, and candidates are ranked by edit distance, then duration
    difference, then song id. Blocking on artist, duration bucket and an exact title segment
    avoids comparing every track with every song for artists with large catalogs.
    """

    def to_bucket(seconds: Column) -> Column:
        return floor(seconds / (2 * max_seconds + 1))

    unmatched = checkpoint(_unmatched_tracks(events, catalog))
    probes = (
        unmatched.drop("plays")
        .withColumns(
            {"heard": normalize_text("song"), "cell": to_bucket(col("seconds"))}
        )
        .withColumn("segment", explode(probe_keys("heard", max_edits)))
    )
    duration = col("duration")
    song_index = (
        _normalize_songs(catalog)
        .withColumn(
            "cell",
            explode(
                sequence(
                    to_bucket(duration - max_seconds), to_bucket(duration + max_seconds)
                )
            ),
        )
        .withColumn("segment", explode(index_keys("title", max_edits)))
    )

    duration_diff = F.abs(duration - col("seconds"))
    best_matches = (
        lookup_join(
            probes,
            song_index,
            ["artist", "cell", "segment"],
            "inner",
            duration_diff <= max_seconds,
        )
        .withColumn("edits", levenshtein("heard", "title", max_edits))
        .where(col("edits") >= 0)
        .groupBy(*_TRACK_DURATION_KEY)
        .agg(
            F.min(struct("edits", duration_diff.alias("gap"), "song_id")).alias("best")
        )
    )
    return unmatched.join(best_matches, _TRACK_DURATION_KEY, "left").select(
        *_TRACK_DURATION_KEY, "plays", "best.song_id", "best.edits"
    )


def _unmatched_tracks(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return play counts for tracks with no catalog match on title and duration in whole seconds."""
    track_counts = (
        plays(events, *TRACK_KEY, "length")
        .groupBy(*TRACK_KEY, whole("length").alias("seconds"))
        .agg(count("*").alias("plays"))
    )
    catalog_keys = catalog.select(
        col("title").alias("song"), whole("duration").alias("seconds")
    ).distinct()
    return lookup_join(track_counts, catalog_keys, ["song", "seconds"], "left_anti")


def _normalize_songs(catalog: DataFrame) -> DataFrame:
    """Return the lowest song id per artist name, normalized title and duration in whole seconds."""
    records = filled(catalog, "song_id", "artist_name", "title", "duration")
    return records.groupBy(
        col("artist_name").alias("artist"),
        normalize_text("title").alias("title"),
        whole("duration").alias("duration"),
    ).agg(F.min("song_id").alias("song_id"))
