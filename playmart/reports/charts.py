"""Top-k rankings of songs, artists and tracks.

The song and artist charts take ``song_plays``: rows with a ``song_id``, its ``artist_id``
and a ``plays`` count. ``count_song_plays`` builds them from a stored fact table, and
``plans.facts.count_matched_plays`` builds them directly from staged rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, date_add, desc, row_number

from playmart.functions.text import normalize_text
from playmart.functions.time import epoch_to_week
from playmart.operators.numbering import with_rank
from playmart.operators.rows import filled, top, top_per_group
from playmart.plans.admission import plays
from playmart.schemas import TRACK_KEY


def count_song_plays(songplays: DataFrame) -> DataFrame:
    return (
        filled(songplays, "song_id")
        .groupBy("song_id", "artist_id")
        .agg(count("*").alias("plays"))
    )


def most_played_songs(
    song_plays: DataFrame, songs: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` most played songs, each labeled with its lexicographically smallest title."""
    return _top_k_by_plays(song_plays, "song_id", songs, "title", k)


def most_played_artists(
    song_plays: DataFrame, artists: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` most played artists, each labeled with their lexicographically smallest name."""
    return _top_k_by_plays(song_plays, "artist_id", artists, "name", k)


def top_tracks_by_location(events: DataFrame, k: int = 3) -> DataFrame:
    """Return each location's ``k`` most played tracks and their share of its plays.

    Locations are normalized to ignore case and surrounding whitespace.
    """
    play_counts = (
        plays(events, "location", *TRACK_KEY)
        .groupBy(normalize_text("location").alias("location"), *TRACK_KEY)
        .agg(count("*").alias("plays"))
        .where(col("location") != "")
    )
    totals = play_counts.groupBy("location").agg(F.sum("plays").alias("total"))
    top_tracks = top_per_group(
        play_counts, ["location"], [desc("plays"), *TRACK_KEY], k
    )
    return top_tracks.join(totals, "location").select(
        "location",
        "rank",
        *TRACK_KEY,
        "plays",
        (col("plays") / col("total")).alias("share"),
    )


def weekly_chart(events: DataFrame, k: int = 20) -> DataFrame:
    """Return each week's top ``k`` artists by listeners, with their previous week's rank and weeks on the chart."""
    weekly_counts = (
        plays(events, "artist", "ts")
        .groupBy(epoch_to_week("ts").alias("week"), "artist")
        .agg(count_distinct("user_id").alias("listeners"), count("*").alias("plays"))
    )
    ranked = with_rank(
        weekly_counts, [desc("listeners"), desc("plays"), "artist"], within=["week"]
    )
    ranked = ranked.withColumn("rank", col("rank").cast("int"))
    previous_ranks = ranked.select(
        date_add("week", 7).alias("week"), "artist", col("rank").alias("previous_rank")
    )
    weeks_on_chart = row_number().over(Window.partitionBy("artist").orderBy("week"))
    return (
        ranked.where(col("rank") <= k)
        .join(previous_ranks, ["week", "artist"], "left")
        .select(
            "week",
            "rank",
            "artist",
            "listeners",
            "plays",
            "previous_rank",
            weeks_on_chart.alias("weeks_on_chart"),
        )
    )


def _top_k_by_plays(
    song_plays: DataFrame, key: str, dimension: DataFrame, label: str, k: int
) -> DataFrame:
    """Return the top ``k`` IDs by plays, labeled after ranking so duplicate dimension rows cannot inflate counts.

    The top rows are collected to the driver, so the ranking runs once and the ID filter is
    pushed down to the dimension scan.
    """
    top_k = top(
        song_plays.groupBy(key).agg(F.sum("plays").alias("plays")),
        [desc("plays"), key],
        k,
    ).toArrow()
    filtered_dimension = dimension.where(col("id").isin(top_k[key].to_pylist()))
    labels = filtered_dimension.groupBy(col("id").alias(key)).agg(
        F.min(label).alias(label)
    )
    unioned = (
        song_plays.sparkSession.createDataFrame(top_k)
        .unionByName(labels, allowMissingColumns=True)
        .coalesce(1)
    )
    merged = unioned.groupBy(key).agg(
        *(F.min(column).alias(column) for column in ("rank", label, "plays"))
    )
    return merged.select("rank", key, label, "plays").orderBy("rank")
