"""Build the time, song, artist and user dimensions from staged rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct

from playmart.config import DEFAULT_RULES, Rules
from playmart.functions.numbers import to_scale
from playmart.functions.ordering import nulls_last
from playmart.functions.time import calendar_parts, to_checked_timestamp
from playmart.operators.rows import filled, latest_variants, smallest_per_key
from playmart.plans.admission import admitted, is_play, plays
from playmart.schemas import (
    ARTISTS,
    CATALOG_FEED,
    MEASURE_TYPE,
    PROFILE_COLUMNS,
    SONGS,
    USERS,
    Table,
)


def build_time_dimension(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return distinct play timestamps with their calendar attributes. Includes anonymous plays."""
    timestamps = plays(events, "ts").select("ts").distinct()
    start_time = to_checked_timestamp("ts", rules.epoch_unit)
    return timestamps.select(start_time.alias("start_time")).withColumns(
        calendar_parts("start_time")
    )


def build_song_dimension(catalog: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return distinct valid song records. By default, an id with conflicting records has multiple rows."""
    return _deduplicate_dimension(
        select_valid_catalog_rows(catalog, SONGS, rules), rules
    )


def build_artist_dimension(
    catalog: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return distinct artist records that have a name. By default, an id with multiple spellings has multiple rows."""
    return _deduplicate_dimension(
        select_valid_catalog_rows(catalog, ARTISTS, rules), rules
    )


def build_user_dimension(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the distinct profiles from each user's latest event, if that event is a play.

    A user whose latest event is a logout has no row, and timestamp ties can produce multiple rows.
    ``Rules.latest_over`` and ``Rules.one_row_per_key`` override this behaviour.
    """
    profile_events = extract_profile_events(
        events if rules.latest_over == "events" else plays(events)
    )
    profiles = (
        latest_variants(profile_events, "id", "ts")
        .where("is_play")
        .select(*USERS.columns)
    )
    return (
        _deduplicate_dimension(profiles, rules) if rules.one_row_per_key else profiles
    )


def extract_profile_events(events: DataFrame) -> DataFrame:
    """Select the user ``id``, profile, ``ts`` and ``is_play`` flag from events with a user id and timestamp."""
    play_flag = coalesce(is_play(), lit(False))
    return filled(events, "user_id", "ts").select(
        col("user_id").alias("id"), *PROFILE_COLUMNS, "ts", play_flag.alias("is_play")
    )


def get_latest_play_profiles(events: DataFrame) -> DataFrame:
    """Return exactly one row per user with plays: the ``id``, profile and ``ts`` from their latest play."""
    return deduplicate_profiles(
        plays(events, "user_id", "ts").select(
            col("user_id").alias("id"), *PROFILE_COLUMNS, "ts"
        ),
        "ts",
    )


def deduplicate_profiles(profiles: DataFrame, time: str) -> DataFrame:
    """Keep the latest row per ``id`` by the epoch column ``time``, breaking ties by ascending profile columns."""
    return smallest_per_key(profiles, ["id"], [-col(time), *PROFILE_COLUMNS])


def unique_artists(
    catalog: DataFrame, rules: Rules = Rules(decimal_scale=5)
) -> DataFrame:
    """Return the first record in sort order for each artist id, with its distinct record count as ``variants``."""
    attribute_columns = ARTISTS.columns[1:]
    deduplicated_df = (
        select_valid_catalog_rows(catalog, ARTISTS, rules)
        .distinct()
        .groupBy("id")
        .agg(
            min_by(struct(*attribute_columns), nulls_last(*attribute_columns)).alias(
                "variant"
            ),
            count("*").alias("variants"),
        )
    )
    return deduplicated_df.select("id", "variant.*", "variants")


def select_valid_catalog_rows(
    catalog: DataFrame, table: Table, rules: Rules, *extra_columns: str
) -> DataFrame:
    """Return the catalog rows that are valid for a dimension, mapped to its column names and types."""
    columns = []
    for field in table.fields:
        value = col(field.source[1])
        if field.type == MEASURE_TYPE:
            value = to_scale(value, rules.decimal_scale, rules.rounding)
        columns.append(value.alias(field.name))
    return admitted(catalog, table, CATALOG_FEED).select(*columns, *extra_columns)


def _deduplicate_dimension(df: DataFrame, rules: Rules) -> DataFrame:
    return (
        smallest_per_key(df, ["id"], df.columns[1:])
        if rules.one_row_per_key
        else df.distinct()
    )
