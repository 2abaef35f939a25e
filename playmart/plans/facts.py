"""Build the songplays fact table. The log has no song ids, so plays join to songs on title and duration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, explode, lit, sequence, struct

from playmart.config import DEFAULT_RULES, Rules
from playmart.functions.numbers import to_scale
from playmart.functions.time import to_checked_timestamp
from playmart.operators.joins import lookup_join, salted_lookup_join
from playmart.operators.nearest import nearest_join
from playmart.operators.rows import filled, smallest_per_key
from playmart.plans.admission import admitted, plays, rejected
from playmart.schemas import PLAYS_FEED, SONGPLAYS
from playmart.storage.scratch import spill

MATCH_KEY = ("song", "length")
FACT_COLUMNS = tuple(SONGPLAYS.columns[1:])
PLAY_COLUMNS = tuple(
    column for column in FACT_COLUMNS if column not in ("song_id", "artist_id")
)

# Maps columns of a matched play to their hidden column names in the stored fact table.
HIDDEN_COLUMN_NAMES = {
    field.name.removeprefix("_"): field.name for field in SONGPLAYS.hidden
}


def plays_with_match_key(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return all plays, with ``length`` converted to the decimal scale of the join key."""
    return plays(events).withColumn(
        "length", to_scale(col("length"), rules.decimal_scale, rules.rounding)
    )


def get_valid_plays(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the plays that satisfy the fact table's constraints, with ``start_time`` added."""
    valid_df = admitted(plays_with_match_key(events, rules), SONGPLAYS, PLAYS_FEED)
    return valid_df.withColumn(
        "start_time", to_checked_timestamp("ts", rules.epoch_unit)
    )


def get_rejected_plays(events: DataFrame) -> DataFrame:
    """Return the staged plays that fail validation, each with the ``rule`` it violates."""
    return rejected(plays(events), SONGPLAYS, PLAYS_FEED)


def build_song_lookup(songs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rename the song dimension's columns to match the log, and deduplicate according to ``Rules.match``."""
    lookup_df = songs.select(
        col("title").alias("song"),
        col("duration").alias("length"),
        col("id").alias("song_id"),
        "artist_id",
        "year",
    )
    return (
        smallest_per_key(lookup_df, MATCH_KEY, ["song_id", "artist_id", "year"])
        if rules.match == "first"
        else lookup_df
    )


def match_plays_to_songs(
    events: DataFrame, songs: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Left-join valid plays to songs, returning one row per match and one per unmatched play.

    The result has the play's staged columns and the song's ``song_id``, ``artist_id`` and ``year``.
    """
    return join_plays_on_match_key(events, build_song_lookup(songs, rules), rules)


def join_plays_on_match_key(
    events: DataFrame, lookup_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Left-join valid plays to any lookup table that has the ``MATCH_KEY`` columns."""
    return salted_lookup_join(
        get_valid_plays(events, rules),
        lookup_df,
        MATCH_KEY,
        sample_from=plays_with_match_key(events, rules),
    )


def build_play_facts(
    events: DataFrame, songs: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the fact table rows without assigning ids."""
    return match_plays_to_songs(events, songs, rules).select(*FACT_COLUMNS)


def build_keyed_facts(
    events: DataFrame, songs: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the same rows as ``build_play_facts``, plus the fact table's hidden columns."""
    return to_keyed_facts(match_plays_to_songs(events, songs, rules))


def to_keyed_facts(matched_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Project the play-to-song join result onto the fact table's stored columns, excluding the id."""
    return matched_df.select(
        *FACT_COLUMNS, *HIDDEN_COLUMN_NAMES, *extra_columns
    ).withColumnsRenamed(HIDDEN_COLUMN_NAMES)


def build_facts_without_song_columns(
    events: DataFrame, songs: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build fact rows without song columns, for reports that only need counts.

    A play produces one fact unless it matches multiple songs, so only those few ambiguous keys are joined.
    They are materialised first so Spark knows their size and can avoid shuffling the plays if they are small enough.
    """
    ambiguous_keys = (
        build_song_lookup(songs, rules)
        .groupBy(*MATCH_KEY)
        .agg(count("*").alias("songs"))
        .where("songs > 1")
    )
    copy_index = explode(sequence(lit(1), coalesce("songs", lit(1))))
    return (
        join_plays_on_match_key(events, spill(ambiguous_keys), rules)
        .select(*PLAY_COLUMNS, copy_index)
        .select(*PLAY_COLUMNS)
    )


def count_matched_plays(
    events: DataFrame, songs: DataFrame, *group_by: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count matched facts as ``plays``, per song record and the play columns in ``group_by``.

    Aggregating before the join means a popular song enters it as one row rather than billions.
    """
    counts = (
        filled(get_valid_plays(events, rules), *MATCH_KEY)
        .groupBy(*MATCH_KEY, *group_by)
        .agg(count("*").alias("plays"))
    )
    return lookup_join(counts, build_song_lookup(songs, rules), MATCH_KEY, "inner")


def build_best_match_facts(
    events: DataFrame, catalog: DataFrame, tolerance: int = 2, epoch_unit: str = "s"
) -> DataFrame:
    """Build exactly one fact per valid play, matched to the song with the same title and closest duration.

    Durations are compared at full precision and may differ by up to ``tolerance`` seconds; the
    gap is returned in the ``difference`` column.
    """
    valid_df = admitted(plays(events), SONGPLAYS, PLAYS_FEED).withColumn(
        "start_time", to_checked_timestamp("ts", epoch_unit)
    )
    songs = filled(catalog, "song_id", "artist_id").select(
        col("title").alias("song"),
        col("duration").alias("length"),
        struct("song_id", "artist_id").alias("ids"),
    )
    best_matches = nearest_join(
        valid_df, songs, "song", "length", "ids", tolerance
    ).select(*MATCH_KEY, "ids.*", col("difference").cast("decimal(18,5)"))
    return salted_lookup_join(
        valid_df, best_matches, MATCH_KEY, sample_from=plays(events)
    ).select(*FACT_COLUMNS, "difference")
