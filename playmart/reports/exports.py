"""Export of the star schema as a single denormalized table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playmart.config import DEFAULT_RULES, Rules
from playmart.functions.time import calendar_parts
from playmart.operators.joins import lookup_join, salted_lookup_join
from playmart.plans.facts import join_plays_on_match_key, build_song_lookup
from playmart.reports.audience import user_genders
from playmart.schemas import Table

WIDE_PLAYS = Table.of(
    "wide_plays",
    {
        "start_time": "timestamp_ntz",
        "hour": "smallint",
        "weekday": "smallint",
        "user_id": "bigint",
        "level": "string",
        "song_id": "string",
        "title": "string",
        "artist_id": "string",
        "artist_name": "string",
        "gender": "string",
    },
)


def wide_plays(
    events: DataFrame,
    songs: DataFrame,
    artists: DataFrame,
    users: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return exactly one row per fact, enriched with song, artist, listener and time attributes.

    Artist names are joined to the songs first, so the plays go through two joins instead of four.
    """
    artist_names = artists.groupBy(col("id").alias("artist_id")).agg(
        F.min("name").alias("artist_name")
    )
    enriched_songs = lookup_join(
        build_song_lookup(songs, rules).withColumn("title", col("song")),
        artist_names,
        ["artist_id"],
    )
    facts = join_plays_on_match_key(events, enriched_songs, rules).drop("gender")
    facts = salted_lookup_join(
        facts, user_genders(users), ["user_id"], sample_from=events
    )
    return facts.withColumns(calendar_parts("start_time")).select(*WIDE_PLAYS.columns)
