"""Data quality audits of the staged log: column profiles, delivery metrics and play reconciliation."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    trim,
    when,
    xxhash64,
)

from playmart.config import DEFAULT_RULES, Rules
from playmart.functions.numbers import to_scale, whole
from playmart.functions.time import epoch_to_date, to_timestamp
from playmart.operators.bloom import bloom_split, find_duplicate_hashes
from playmart.operators.joins import lookup_join, salted_lookup_join
from playmart.operators.rows import filled, latest_variants
from playmart.plans.admission import admitted, meets_rules, plays
from playmart.plans.dimensions import build_song_dimension
from playmart.plans.facts import (
    MATCH_KEY,
    get_valid_plays,
    plays_with_match_key,
    build_song_lookup,
)
from playmart.schemas import PLAYS_FEED, SONGPLAYS, STG_EVENTS
from playmart.storage.scratch import spill

_WIDE_DECIMAL = "decimal(27,9)"


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count and top value frequency.

    String columns also get a blank count and maximum length. A single scan aggregates by
    (column, value), so only counts are shuffled rather than raw rows.
    """
    string_columns = [name for name, sql_type in df.dtypes if sql_type == "string"]
    unpivoted = df.selectExpr(
        *(f"CAST(`{name}` AS string)" for name in df.columns)
    ).unpivot([], df.columns, "column_name", "value")
    value_counts = unpivoted.groupBy("column_name", "value").agg(count("*").alias("n"))
    # A zero count per column keeps it in the report when the table is empty.
    zero_counts = df.sparkSession.range(1).select(
        explode(lit(df.columns)).alias("column_name"), lit(0).alias("n")
    )

    value, n = col("value"), col("n")
    is_string = col("column_name").isin(string_columns)
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(n).alias("row_count"),
            F.sum(when(value.isNull(), n).otherwise(0)).alias("nulls"),
            count(value).alias("distinct_values"),
            F.max(when(value.isNotNull(), n).otherwise(0)).alias("top_count"),
            when(is_string, F.sum(when(trim(value) == "", n).otherwise(0))).alias(
                "blanks"
            ),
            when(is_string, F.max(F.length(value))).alias("longest"),
        )
    )


def distinct_events(log: DataFrame) -> DataFrame:
    """Deduplicate events, returning each with its earliest ``file_day`` and its number of ``copies``.

    An event with a unique hash has no duplicates and passes through. Only duplicate candidates are compared in full.
    """
    columns = STG_EVENTS.columns
    row_hash = xxhash64(*columns)
    candidates, unique = bloom_split(
        log.withColumn("_hash", row_hash),
        spill(find_duplicate_hashes(log, row_hash)),
        ["_hash"],
    )
    deduplicated = candidates.groupBy(*columns).agg(
        F.min("file_day").alias("file_day"), count("*").alias("copies")
    )
    return deduplicated.union(unique.select(*columns, "file_day", lit(1)))


def summarize_deliveries(log: DataFrame) -> DataFrame:
    """Count late-arriving, null-timestamp and duplicate rows per delivery day."""
    delay = datediff("file_day", epoch_to_date("ts"))
    delivery_stats = log.groupBy("file_day").agg(
        count("*").alias("row_count"),
        count_if(isnull("ts")).alias("undated"),
        count_if(delay > 0).alias("late"),
        F.max(delay).alias("max_delay"),
    )
    new_event_counts = (
        distinct_events(log).groupBy("file_day").agg(count("*").alias("new_events"))
    )
    return (
        delivery_stats.join(new_event_counts, "file_day", "left")
        .fillna(0, "new_events")
        .withColumn("repeats", col("row_count") - col("new_events"))
    )


def reconcile_plays(
    events: DataFrame, songs: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile daily plays with fact rows, counting rejected, unmatched, single-match and multi-match plays.

    Plays are joined to song counts per match key to avoid join fan-out.
    """
    song_counts = (
        build_song_lookup(songs, rules)
        .groupBy(*MATCH_KEY)
        .agg(count("*").alias("songs"))
    )
    keyed_plays = plays_with_match_key(events, rules).select(
        "ts", meets_rules(SONGPLAYS, PLAYS_FEED).alias("admitted"), *MATCH_KEY
    )
    is_valid = col("admitted")
    match_count = coalesce("songs", lit(0))
    return (
        salted_lookup_join(keyed_plays, song_counts, MATCH_KEY)
        .groupBy(epoch_to_date("ts").alias("day"))
        .agg(
            count("*").alias("plays"),
            count_if(~is_valid).alias("rejected"),
            count_if(is_valid & (match_count == 0)).alias("unmatched"),
            count_if(is_valid & (match_count == 1)).alias("matched_once"),
            count_if(is_valid & (match_count > 1)).alias("matched_many"),
            F.sum(when(is_valid, greatest(match_count, lit(1))).otherwise(0)).alias(
                "fact_rows"
            ),
        )
    )


def match_outcomes(
    events: DataFrame, catalog: DataFrame, rule_sets: Mapping[str, Rules]
) -> DataFrame:
    """Count valid plays by match outcome, and the resulting fact rows, for each named ``rule``.

    The log is scanned once and aggregated by title and exact length; each rule set is applied to those counts.
    """
    play_counts = (
        admitted(plays(events), SONGPLAYS, PLAYS_FEED)
        .groupBy(*MATCH_KEY)
        .agg(count("*").alias("plays"))
    )
    rule_keys, rule_lookups = [], []
    for name, rules in rule_sets.items():
        length = to_scale(col("length"), rules.decimal_scale, rules.rounding).cast(
            _WIDE_DECIMAL
        )
        rule_keys.append(struct(lit(name).alias("rule"), length.alias("length")))
        song_lookup = build_song_lookup(build_song_dimension(catalog, rules), rules)
        rule_lookups.append(
            song_lookup.select(
                lit(name).alias("rule"), "song", col("length").cast(_WIDE_DECIMAL)
            )
        )
    join_keys = ["rule", *MATCH_KEY]
    song_counts = (
        reduce(DataFrame.unionByName, rule_lookups)
        .groupBy(*join_keys)
        .agg(count("*").alias("songs"))
    )
    joined = lookup_join(
        play_counts.select("song", "plays", inline(array(*rule_keys))),
        song_counts,
        join_keys,
    )

    # A zero count per rule keeps it in the report when the log is empty.
    zero_counts = events.sparkSession.range(1).select(
        explode(lit(list(rule_sets))).alias("rule"), lit(0).alias("plays")
    )
    weights = {
        "unmatched": isnull("songs"),
        "matched_once": col("songs").eqNullSafe(1),
        "matched_many": coalesce(col("songs") > 1, lit(False)),
        "fact_rows": coalesce("songs", lit(1)),
    }
    totals = [
        F.sum(col("plays") * weight.cast("bigint")).alias(name)
        for name, weight in weights.items()
    ]
    return (
        joined.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("rule")
        .agg(*totals)
    )


def find_unmatched_tracks(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Return each played title and whole-second length that matches no song, with the likely reason."""
    song_keys = build_song_lookup(songs).select(*MATCH_KEY).distinct()
    unmatched = (
        salted_lookup_join(
            plays_with_match_key(events), song_keys, MATCH_KEY, "left_anti"
        )
        .groupBy("song", whole("length").alias("seconds"))
        .agg(count("*").alias("plays"), count_distinct("user_id").alias("listeners"))
    )
    known_titles = song_keys.select("song", lit(True).alias("known_title")).distinct()
    reason = (
        when(isnull("song") | isnull("seconds"), "missing_field")
        .when(col("known_title"), "other_duration")
        .otherwise("unknown_title")
    )
    return lookup_join(unmatched, known_titles, ["song"]).select(
        *unmatched.columns, reason.alias("reason")
    )


def find_ambiguous_matches(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Return each played title and length that matches multiple song records, with its count of extra fact rows."""
    ambiguous_keys = (
        build_song_lookup(songs)
        .groupBy(*MATCH_KEY)
        .agg(
            count("*").alias("records"),
            count_distinct("song_id").alias("songs"),
            count_distinct("artist_id").alias("artists"),
        )
        .where("records > 1")
    )
    play_counts = (
        get_valid_plays(events).groupBy(*MATCH_KEY).agg(count("*").alias("plays"))
    )
    return play_counts.join(ambiguous_keys, list(MATCH_KEY)).select(
        "song",
        whole("length").alias("seconds"),
        "records",
        "songs",
        "artists",
        "plays",
        (col("plays") * (col("records") - 1)).alias("surplus_facts"),
    )


def find_missing_listeners(events: DataFrame, users: DataFrame) -> DataFrame:
    """Return listeners with fact rows but no row in ``users``, and the last page that caused their exclusion."""
    listeners = (
        get_valid_plays(events).groupBy("user_id").agg(count("*").alias("plays"))
    )
    missing = listeners.join(
        users.select(col("id").alias("user_id")), "user_id", "left_anti"
    )
    latest_by_user = latest_variants(
        events.select("user_id", "page", "ts"), "user_id", "ts"
    ).groupBy("user_id")
    last_seen = to_timestamp(F.max("ts"))
    return missing.join(
        latest_by_user.agg(
            last_seen.alias("last_seen"), F.min("page").alias("last_page")
        ),
        "user_id",
    )


def lost_events(events: DataFrame) -> DataFrame:
    """Estimate lost events from gaps in session sequence numbers, grouped by session start day.

    Sequence numbers start at 0. A number below the session's maximum counts as lost unless it was
    received, with or without a timestamp, or an unnumbered event can fill the gap. Sessions are
    keyed by session ID and user; events with a null user count for every user of that session ID.
    Sessions with no timestamps get a null day. Events lost at the end of a session are undetectable.

    ``unplaced_events`` counts the day's events with a null session ID, which may explain up to
    that many of the lost events. Redelivered events are deduplicated for all metrics.
    """
    position = when(col("item_in_session") >= 0, col("item_in_session"))
    deduplicated = events.select(
        "session_id", "user_id", position.alias("position"), "ts", "page", "song"
    ).distinct()
    session_events = filled(deduplicated, "session_id")
    session_users = (
        filled(session_events, "user_id").select("session_id", "user_id").distinct()
    )
    attributed_events = lookup_join(
        session_events.where(isnull("user_id")).drop("user_id"),
        session_users,
        ["session_id"],
    )
    sessions = (
        filled(session_events, "user_id")
        .unionByName(attributed_events)
        .groupBy("session_id", "user_id")
        .agg(
            epoch_to_date(F.min("ts")).alias("day"),
            (count_distinct("position") + count_if(isnull("position"))).alias(
                "arrived"
            ),
            (F.max("position").cast("bigint") + 1).alias("numbered"),
        )
        .select("day", "arrived", greatest("numbered", "arrived").alias("sent"))
    )
    sessionless_events = deduplicated.where(isnull("session_id")).select(
        epoch_to_date("ts").alias("day")
    )
    lost_count = coalesce(col("sent") - col("arrived"), lit(0))
    return (
        sessions.unionByName(sessionless_events, allowMissingColumns=True)
        .groupBy("day")
        .agg(
            count("sent").alias("sessions"),
            count_if(lost_count > 0).alias("sessions_with_gaps"),
            F.sum(lost_count).alias("lost_events"),
            (F.sum(lost_count) / F.sum("sent")).alias("loss_rate"),
            count_if(isnull("sent")).alias("unplaced_events"),
        )
    )
