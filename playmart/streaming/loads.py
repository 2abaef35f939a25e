"""Streaming versions of the warehouse loads.

Events can arrive weeks late and must still be processed, so there are no watermarks. Per-event
state is kept in warehouse tables, and per-user state in Spark's state store.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull
from pyspark.sql.streaming import StreamingQuery

from playmart.config import DEFAULT_RULES, Rules
from playmart.functions.time import to_epoch, to_timestamp
from playmart.operators.bloom import bloom_prune
from playmart.operators.rows import collect_periods, latest_variants
from playmart.plans.admission import plays
from playmart.plans.dimensions import extract_profile_events
from playmart.plans.staging import quarantine_of, receipts_of, stage_events
from playmart.plans.star import append_songplays, fact_table
from playmart.schemas import SONGS, STG_EVENTS, USERS, Table, week_number
from playmart.storage.scratch import spilled
from playmart.storage.warehouse import Batch, Warehouse
from playmart.streaming.runner import start_stream

DISTINCT_PLAYS = Table.of(
    "distinct_plays",
    {
        "user_id": "bigint",
        "session_id": "bigint",
        "item_in_session": "int",
        "start_time": "timestamp_ntz",
        "song": "string",
    },
    sort_by=("start_time", "user_id", "session_id", "item_in_session", "song"),
    part_by=week_number("start_time"),
)

# A user's rows with the latest ``ts`` supersede their older rows. If none of these is a play, the user is deleted.
USER_CHANGES = Table.of(
    "user_changes",
    {**USERS.types, "ts": "bigint", "is_play": "boolean"},
    sort_by=("id",),
    account="id",
)

_latest_user_versions = partial(latest_variants, key="id", time="ts")


def ingest_log(
    warehouse: Warehouse,
    lines: DataFrame,
    paths: Sequence[str],
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Stage a stream of raw log lines, using the same quarantine and receipt tables as a batch load."""
    warehouse.create(quarantine_of(STG_EVENTS))
    warehouse.create(receipts_of(STG_EVENTS))

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        stage_events(warehouse, batch_df, paths, rules, batch)

    return start_stream(
        warehouse, STG_EVENTS.with_scale(rules.decimal_scale), lines, write_batch, every
    )


def feed_songplays(
    warehouse: Warehouse,
    events: DataFrame,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Join incoming plays to the song dimension and append them to the fact table, continuing its ID sequence."""

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        append_songplays(warehouse, batch_df, warehouse.read(SONGS), batch, rules)

    return start_stream(warehouse, fact_table(rules), plays(events), write_batch, every)


def pass_plays_once(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate plays across micro-batches and append the new ones, however late a duplicate arrives.

    Duplicates share a timestamp, so only the batch's weekly partitions are searched, and only for plays
    no newer than the latest one stored there. A Bloom filter prunes the stored rows to likely matches.
    """

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with spilled(batch_df.distinct()) as incoming_df:
            existing_df = warehouse.read(
                DISTINCT_PLAYS,
                parts=collect_periods(incoming_df, expr(DISTINCT_PLAYS.part_by)),
            )
            warehouse.append(
                DISTINCT_PLAYS, _filter_new_plays(incoming_df, existing_df), batch
            )

    stream_df = (
        plays(events, "ts")
        .withColumn("start_time", to_timestamp("ts"))
        .select(*DISTINCT_PLAYS.columns)
    )
    return start_stream(warehouse, DISTINCT_PLAYS, stream_df, write_batch, every)


def track_users(
    warehouse: Warehouse,
    events: DataFrame,
    every: str | None = None,
    fold_after: int = 100,
) -> StreamingQuery:
    """Incrementally maintain the user dimension returned by ``read_live_users``, handling out-of-order events.

    Spark's state store holds only each user's latest event timestamp. A batch appends only its events
    with that timestamp, so it never writes other users or reads stored ones. After
    ``fold_after`` batches, the table is compacted to drop superseded rows.
    """
    profile_events_df = extract_profile_events(events)
    latest_ts_df = profile_events_df.groupBy("id").agg(F.max("ts").alias("ts"))

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        """Append user changes, using the state rows to filter out late events and then dropping those rows.

        The state is updated even if the batch is a replay.
        """
        with spilled(
            _latest_user_versions(batch_df).where(isnotnull("is_play"))
        ) as changes_df:
            warehouse.append(USER_CHANGES, changes_df, batch)
        if len(warehouse.state(USER_CHANGES).pieces) > fold_after:
            warehouse.rewrite(USER_CHANGES, _latest_user_versions)

    stream_df = profile_events_df.unionByName(latest_ts_df, allowMissingColumns=True)
    return start_stream(
        warehouse, USER_CHANGES, stream_df, write_batch, every, mode="update"
    )


def read_live_users(warehouse: Warehouse) -> DataFrame:
    """Read the current user dimension from the changes written by ``track_users``."""
    return (
        _latest_user_versions(warehouse.read(USER_CHANGES))
        .where("is_play")
        .select(*USERS.columns)
    )


def _filter_new_plays(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the incoming rows that are not in ``existing_df``. ``incoming_df`` must already be deduplicated."""
    start_ts = to_epoch("start_time")
    if (max_existing_ts := existing_df.agg(F.max(start_ts)).first()[0]) is None:
        return incoming_df
    late_df = incoming_df.where(start_ts <= max_existing_ts)
    return incoming_df.where(start_ts > max_existing_ts).union(
        late_df.subtract(bloom_prune(existing_df, late_df, DISTINCT_PLAYS.columns))
    )
