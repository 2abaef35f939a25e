"""Backfill unmatched plays with late-arriving catalog songs.

A regular load writes one fact row for every late song that matches a play. This variant of the fact
table preserves its row count instead: unmatched plays retain their title and length in a separate
partition, and a rematch assigns at most one song to each and rewrites only those rows.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, when

from playmart.config import DEFAULT_RULES, Rules
from playmart.operators.joins import salted_lookup_join
from playmart.plans.admission import LoadError
from playmart.plans.facts import (
    FACT_COLUMNS,
    MATCH_KEY,
    build_song_lookup,
    match_plays_to_songs,
    get_rejected_plays,
)
from playmart.plans.quarantine import write_with_quarantine
from playmart.plans.star import write_numbered
from playmart.schemas import MATCHED, MEASURE_TYPE, SONGPLAYS, UNMATCHED, Field, Table
from playmart.storage.scratch import spilled
from playmart.storage.warehouse import Warehouse

RECOVERED = "recovered"

REMATCHABLE_PLAYS = Table(
    "rematchable_songplays",
    (*SONGPLAYS.fields, Field("song"), Field("length", MEASURE_TYPE)),
    key=SONGPLAYS.key,
    sort_by=SONGPLAYS.sort_by,
    part_by=f"CASE WHEN song_id IS NULL THEN '{UNMATCHED}' WHEN song IS NULL THEN '{MATCHED}' ELSE '{RECOVERED}' END",
)


def write_rematchable_plays(
    warehouse: Warehouse,
    events: DataFrame,
    songs: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Write the fact table, populating ``song`` and ``length`` only for unmatched plays."""
    table = REMATCHABLE_PLAYS.with_scale(rules.decimal_scale)
    unmatched_key_columns = [
        when(isnull("song_id"), col(name)).alias(name) for name in MATCH_KEY
    ]
    facts = match_plays_to_songs(events, songs, rules).select(
        *FACT_COLUMNS, *unmatched_key_columns
    )
    write_facts = partial(write_numbered, warehouse.replace, table, facts, first_id=0)
    write_with_quarantine(
        table, get_rejected_plays(events), rules, warehouse.replace, write_facts
    )


def rematch_plays(
    warehouse: Warehouse, new_songs: DataFrame, rules: Rules = DEFAULT_RULES
) -> None:
    """Match unmatched fact rows against ``new_songs``, breaking ties by lowest song id.

    Fact ids are preserved and already matched rows are not read. Raises ``LoadError``
    without committing if the row count would change.
    """
    table = REMATCHABLE_PLAYS.with_scale(rules.decimal_scale)
    unmatched = warehouse.read(table, parts=[UNMATCHED])
    song_lookup = build_song_lookup(new_songs, replace(rules, match="first"))
    with spilled(
        salted_lookup_join(
            unmatched.drop("song_id", "artist_id"), song_lookup, MATCH_KEY, by="id"
        )
    ) as updated:
        count_before = unmatched.count()
        count_after = updated.count()
        if count_before != count_after:
            raise LoadError(
                f"Rematching would turn {count_before} facts into {count_after}"
            )
        warehouse.replace_parts(table, updated, [UNMATCHED])


def summarize_recovered_songs(warehouse: Warehouse) -> DataFrame:
    """Summarize rematched plays per song: play count, distinct listeners and earliest play."""
    return (
        warehouse.read(REMATCHABLE_PLAYS, parts=[RECOVERED])
        .groupBy("song_id", "artist_id")
        .agg(
            count("*").alias("recovered_plays"),
            count_distinct("user_id").alias("listeners"),
            F.min("start_time").alias("first_play"),
        )
    )
