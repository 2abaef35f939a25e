"""Catalog reports: play distribution by song, release decade and artist location."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    floor,
    lit,
    struct,
    try_divide,
    when,
)

from playmart.functions.time import floor_to
from playmart.operators.joins import salted_lookup_join
from playmart.operators.numbering import with_rank
from playmart.operators.rows import filled


def long_tail(song_plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Rank all songs, including unplayed ones, by play count and add the cumulative share of plays."""
    zero_counts = songs.select(
        col("id").alias("song_id"), lit(0).cast("bigint").alias("plays")
    )
    play_counts = (
        song_plays.select("song_id", "plays")
        .unionByName(zero_counts)
        .groupBy("song_id")
        .agg(F.sum("plays").alias("plays"))
    )
    ranked = with_rank(
        play_counts, [desc("plays"), "song_id"], running={"cumulative_plays": "plays"}
    )
    total_plays = ranked.agg(F.sum("plays")).scalar()
    return ranked.withColumn(
        "cumulative_share", try_divide("cumulative_plays", total_plays)
    )


def count_plays_by_decade(song_plays: DataFrame) -> DataFrame:
    """Count plays per ``level`` and decade of the matched song's ``year``; year 0 means unknown."""
    decade = when(col("year") > 0, floor_to("year", 10))
    play_counts = song_plays.groupBy("level", decade.alias("decade")).agg(
        F.sum("plays").alias("plays"), count_distinct("song_id").alias("songs")
    )
    return play_counts.withColumn(
        "share", col("plays") / F.sum("plays").over(Window.partitionBy("level"))
    )


def artist_origins(
    songplays: DataFrame, catalog: DataFrame, degrees: int = 10
) -> DataFrame:
    """Count matched plays by artist location on a latitude/longitude grid.

    Artists without valid coordinates are grouped under a null cell.
    """
    latitude = col("artist_latitude")
    longitude = col("artist_longitude")
    has_valid_coords = (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ~((latitude == 0) & (longitude == 0))
    )
    artist_cells = (
        catalog.where(has_valid_coords)
        .groupBy("artist_id")
        .agg(F.min(struct(latitude, longitude)).alias("position"))
        .select(
            "artist_id",
            floor_to(floor("position.artist_latitude").cast("int"), degrees).alias(
                "cell_latitude"
            ),
            floor_to(floor("position.artist_longitude").cast("int"), degrees).alias(
                "cell_longitude"
            ),
        )
    )
    play_counts = (
        filled(songplays, "artist_id")
        .groupBy("artist_id", "user_id")
        .agg(count("*").alias("plays"))
    )
    return (
        salted_lookup_join(play_counts, artist_cells, ["artist_id"], by="user_id")
        .groupBy("cell_latitude", "cell_longitude")
        .agg(
            F.sum("plays").alias("plays"),
            count_distinct("artist_id").alias("artists"),
            count_distinct("user_id").alias("listeners"),
        )
    )


def artist_summary(songplays: DataFrame) -> DataFrame:
    """Return the fact row count, listener count, and first and last play time per artist ID.

    Unmatched plays are grouped under a null ID.
    """
    return songplays.groupBy("artist_id").agg(
        count("*").alias("plays"),
        count_distinct("user_id").alias("listeners"),
        F.min("start_time").alias("first_play"),
        F.max("start_time").alias("last_play"),
    )
