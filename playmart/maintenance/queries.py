"""Table maintenance jobs exposed as named queries over a dataset directory.

Each query builds its table in a scratch warehouse, applies the incremental data and returns the result.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playmart.config import Rules
from playmart.functions.time import day_start_epoch, to_timestamp
from playmart.maintenance import (
    appends,
    daily_totals,
    history,
    rematch,
    repair,
    upserts,
)
from playmart.operators.rows import collect_periods
from playmart.plans.dimensions import build_song_dimension
from playmart.plans.star import StarWriter, append_songplays
from playmart.quality.audits import distinct_events
from playmart.schemas import SONGPLAYS, SONGS, STG_EVENTS, STG_SONGS, TIME, USERS, Table
from playmart.session import run_concurrently
from playmart.sources.datasets import read_catalog, read_dataset, read_log
from playmart.storage.scratch import create_scratch_database, new_scratch_path, spill
from playmart.storage.warehouse import Batch, Warehouse

INCREMENTAL_START_DATE = date(2021, 1, 1)

# Analyst report run on the star schema after each load, using unqualified table names. Each measure is
# pre-aggregated to its own keys before joining, since the combined key has nearly the fact table's cardinality.
_LEVEL_REPORT_SQL = """
    WITH by_user AS (SELECT level, user_id, count(*) AS plays FROM songplays GROUP BY ALL),
    by_song AS (SELECT DISTINCT level, song_id, artist_id FROM songplays),
    measures AS (
        SELECT level, sum(plays) AS plays, count(user_id) AS listeners, count(u.id) AS known_listeners,
               0 AS songs, 0 AS artists, 0 AS days
        FROM by_user LEFT JOIN (SELECT DISTINCT id FROM users) u ON u.id = user_id GROUP BY level
        UNION ALL
        SELECT level, 0, 0, 0, count(DISTINCT song_id), 0, 0
        FROM by_song SEMI JOIN songs s ON s.id = song_id GROUP BY level
        UNION ALL
        SELECT level, 0, 0, 0, 0, count(*), 0
        FROM (SELECT DISTINCT level, artist_id FROM by_song) SEMI JOIN artists a ON a.id = artist_id GROUP BY level
        UNION ALL
        SELECT level, 0, 0, 0, 0, 0, count(DISTINCT make_date(year, month, day))
        FROM (SELECT DISTINCT level, start_time FROM songplays) JOIN time USING (start_time) GROUP BY level
    )
    SELECT level, sum(plays) AS plays, sum(listeners) AS listeners, sum(known_listeners) AS known_listeners,
           sum(songs) AS songs, sum(artists) AS artists, sum(days) AS days
    FROM measures GROUP BY level
"""


def append_plays_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append plays by month, resubmit the last month to exercise idempotency, and report each batch's id range."""
    warehouse = Warehouse.scratch(spark)
    log = read_log(spark, data_dir)
    StarWriter(warehouse).songs(read_catalog(spark, data_dir))
    months = appends.list_delivery_months(log)
    appends.append_months(warehouse, log, warehouse.read(SONGS), months + months[-1:])
    return appends.summarize_months(warehouse, months)


def upsert_users(
    spark: SparkSession, data_dir: str, split_date: date = INCREMENTAL_START_DATE
) -> DataFrame:
    """Load one profile per user from deliveries before ``split_date``, then upsert the remaining deliveries."""
    warehouse = Warehouse.scratch(spark)
    log = read_log(spark, data_dir)
    upserts.merge_users(warehouse, log.where(col("file_day") < split_date))
    return upserts.merge_users(warehouse, log.where(col("file_day") >= split_date))


def upsert_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per song from the catalog, then upsert the catalog updates."""
    warehouse = Warehouse.scratch(spark)
    upserts.merge_songs(warehouse, read_catalog(spark, data_dir))
    return upserts.merge_songs(
        warehouse, read_dataset(spark, data_dir, "catalog_updates")
    ).drop("sent_at")


def rematch_after_catalog_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table, backfill matches for late-arriving songs, and report recovered plays per song."""
    warehouse = Warehouse.scratch(spark)
    rematch.write_rematchable_plays(
        warehouse,
        read_log(spark, data_dir),
        build_song_dimension(read_catalog(spark, data_dir)),
    )
    rematch.rematch_plays(
        warehouse,
        build_song_dimension(read_dataset(spark, data_dir, "catalog_updates")),
    )
    return rematch.summarize_recovered_songs(warehouse)


def refresh_daily_totals(
    spark: SparkSession, data_dir: str, split_date: date = INCREMENTAL_START_DATE
) -> DataFrame:
    """Build daily totals from deliveries before ``split_date``, apply the rest, and report the changes."""
    warehouse = Warehouse.scratch(spark)
    log = read_log(spark, data_dir)
    daily_totals.apply_daily_totals_batch(
        warehouse,
        log.where(col("file_day") < split_date),
        Batch(f"before {split_date}"),
    )
    initial_totals = warehouse.read(daily_totals.DAILY_TOTALS)
    daily_totals.apply_daily_totals_batch(
        warehouse, log.where(col("file_day") >= split_date), Batch(f"from {split_date}")
    )
    return daily_totals.compare_totals(
        initial_totals, warehouse.read(daily_totals.DAILY_TOTALS)
    )


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each user's subscription level."""
    return Warehouse.scratch(spark).store(
        history.LEVEL_HISTORY, history.build_level_history(read_log(spark, data_dir))
    )


def dedup_listen_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered events in the staged log."""
    events = distinct_events(read_log(spark, data_dir))
    return Warehouse.scratch(spark).store(
        Table.of("distinct_events", dict(events.dtypes)), events
    )


def attribute_anonymous_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each anonymous event's user id from its session, where unambiguous."""
    return repair.attribute_anonymous(read_log(spark, data_dir))


def fuzzy_match_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy match unmatched tracks to the catalog, tolerating case, typos and small duration differences."""
    return repair.suggest_song_matches(
        read_log(spark, data_dir), read_catalog(spark, data_dir)
    )
