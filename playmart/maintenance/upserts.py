"""Upserts into dimension tables with one row per id (SCD Type 1).

A merge reads only the existing dimension and the incoming records. Each row stores its
source record's timestamp, so late or duplicate records cannot overwrite newer ones.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from playmart.config import DEFAULT_RULES, Rules
from playmart.functions.time import to_epoch, to_timestamp
from playmart.operators.rows import smallest_per_key
from playmart.plans.admission import rejected
from playmart.plans.dimensions import (
    select_valid_catalog_rows,
    get_latest_play_profiles,
    deduplicate_profiles,
)
from playmart.plans.quarantine import write_with_quarantine
from playmart.schemas import CATALOG_FEED, PROFILE_COLUMNS, SONGS, USERS, Table
from playmart.storage.warehouse import Batch, Warehouse

CURRENT_USERS = Table.of(
    "current_users",
    {**USERS.types, "as_of": "timestamp_ntz", "action": "string"},
    sort_by=("id",),
    account="id",
)
CURRENT_SONGS = Table.of(
    "current_songs",
    {**SONGS.types, "sent_at": "timestamp_ntz", "action": "string"},
    sort_by=("id",),
)

_SONG_ATTRIBUTES = tuple(SONGS.columns[1:])


def merge_users(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Upsert each user's profile from their latest play and return the dimension.

    ``action`` records this merge's effect on the row: 'inserted', 'updated' or 'unchanged'.
    """
    warehouse.create(CURRENT_USERS)
    existing = warehouse.read(CURRENT_USERS)
    candidates = existing.select(
        "id", *PROFILE_COLUMNS, to_epoch("as_of").alias("ts")
    ).unionByName(get_latest_play_profiles(events))
    previous_profiles = existing.select("id", struct(*PROFILE_COLUMNS).alias("before"))
    action = (
        when(isnull("before"), "inserted")
        .when(col("before") == struct(*PROFILE_COLUMNS), "unchanged")
        .otherwise("updated")
    )
    merged = deduplicate_profiles(candidates, "ts").join(
        previous_profiles, "id", "left"
    )
    return warehouse.store(
        CURRENT_USERS,
        merged.withColumns({"as_of": to_timestamp("ts"), "action": action}),
    )


def merge_songs(
    warehouse: Warehouse,
    records: DataFrame,
    batch: Batch | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert each song's latest valid record by ``sent_at`` and return the dimension.

    Records without ``sent_at`` are treated as the oldest, and ties are broken by attribute values
    in ascending order. ``action`` records this merge's effect on the row: 'inserted', 'updated',
    'unchanged', or 'untouched' if the input has no valid record for the song.
    """
    table = CURRENT_SONGS.with_scale(rules.decimal_scale)
    warehouse.create(table)
    if "sent_at" not in records.columns:
        records = records.withColumn("sent_at", lit(None).cast("timestamp_ntz"))

    existing = warehouse.read(table).drop("action")
    incoming = select_valid_catalog_rows(records, SONGS, rules, "sent_at")
    age = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00' - sent_at")
    attributes = struct(*_SONG_ATTRIBUTES)
    latest = smallest_per_key(
        existing.unionByName(incoming), ["id"], [age, *_SONG_ATTRIBUTES]
    )
    previous_attributes = existing.select("id", attributes.alias("before"))
    incoming_ids = incoming.select("id", lit(True).alias("touched")).distinct()
    action = (
        when(isnull("before"), "inserted")
        .when(isnull("touched"), "untouched")
        .when(col("before") == attributes, "unchanged")
        .otherwise("updated")
    )
    merged = (
        latest.join(previous_attributes, "id", "left")
        .join(incoming_ids, "id", "left")
        .withColumn("action", action)
    )

    def append_new_rejects(quarantine: Table, rejects: DataFrame) -> None:
        """Append rejected records, skipping those quarantined by an earlier merge."""
        warehouse.create(quarantine)
        warehouse.append(
            quarantine, rejects.exceptAll(warehouse.read(quarantine)), batch
        )

    write_dimension = partial(warehouse.replace, table, merged, batch)
    write_with_quarantine(
        table,
        rejected(records, SONGS, CATALOG_FEED),
        rules,
        append_new_rejects,
        write_dimension,
    )
    return warehouse.read(table)
