"""Reprocess rejected events from the quarantine table without a full reload."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from playmart.config import DEFAULT_RULES, Rules
from playmart.operators.joins import salted_lookup_join
from playmart.plans.admission import is_play, meets_rules
from playmart.plans.etl import refresh_star
from playmart.plans.facts import MATCH_KEY, build_song_lookup
from playmart.plans.staging import quarantine_of
from playmart.schemas import PLAYS_FEED, SONGPLAYS, SONGS, STG_EVENTS
from playmart.sources.records import MALFORMED, repair_log_lines
from playmart.storage.layout import LOAD_COLUMN
from playmart.storage.scratch import spill
from playmart.storage.warehouse import Batch, Warehouse


def replay_quarantine(
    warehouse: Warehouse, paths: Sequence[str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Repair and stage quarantined log lines, then refresh the star schema. Only malformed lines stay quarantined.

    Returns one row per previously quarantined line with its ``file_path``, ``line_no``,
    ``recovered`` flag, fact row count (``facts``), ``repaired_columns`` and staged values.

    The staging table tracks the last replayed quarantine load, which makes replays idempotent: an
    interrupted run resumes without staging duplicates, and rerunning a completed one is a no-op.
    """
    quarantine = quarantine_of(STG_EVENTS)
    state = warehouse.state(quarantine)
    batch = Batch(f"replay {state.table_id}", state.last_load)
    last_replayed_load = warehouse.state(STG_EVENTS).batches.get(batch.source, 0)

    quarantined = warehouse.read(quarantine, hidden=True).withColumn(
        "is_new", col(LOAD_COLUMN) > last_replayed_load
    )
    lines = quarantined.select(
        "file_path", "line_no", "is_new", col("record").alias("line")
    )
    repaired = spill(repair_log_lines(lines, paths, rules))
    recovered_count, new_count = (
        repaired.where("recovered").agg(count("*"), count_if("is_new")).first()
    )
    if new_count:
        warehouse.append(
            warehouse.declaration(STG_EVENTS),
            repaired.where("recovered AND is_new"),
            batch,
        )
    if recovered_count:
        warehouse.rewrite(quarantine, lambda df: df.where(col("reason") == MALFORMED))
    refresh_star(warehouse, rules, allow_empty=True)

    report = _with_fact_counts(repaired, warehouse.read(SONGS), rules)
    return report.select(
        "file_path",
        "line_no",
        "recovered",
        "facts",
        "repaired_columns",
        *STG_EVENTS.columns,
    )


def _with_fact_counts(events: DataFrame, songs: DataFrame, rules: Rules) -> DataFrame:
    """Add a ``facts`` count: one per matching song for valid plays (1 if unmatched), and 0 for other events."""
    match_counts = (
        build_song_lookup(songs, rules)
        .groupBy(*MATCH_KEY)
        .agg(count("*").alias("facts"))
    )
    fact_count = when(
        is_play() & meets_rules(SONGPLAYS, PLAYS_FEED), coalesce("facts", lit(1))
    ).otherwise(0)
    return salted_lookup_join(events, match_counts, MATCH_KEY, by="line_no").withColumn(
        "facts", fact_count
    )
