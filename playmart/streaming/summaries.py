"""Streaming aggregates that incorporate late-arriving events instead of dropping them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, explode, expr, lit
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.numbers import total_seconds
from playmart.functions.time import DAY, HOUR, WEEK, floor_to, to_epoch, to_timestamp
from playmart.maintenance.refresh import read_pending_rows
from playmart.operators.joins import lookup_join
from playmart.operators.rows import collect_periods, filled, top_per_group
from playmart.operators.sequences import merge_intervals
from playmart.plans.admission import plays
from playmart.schemas import TRACK_KEY, Table, week_number
from playmart.storage.warehouse import Batch, Warehouse
from playmart.streaming.runner import start_stream

HOURLY_PLAYS = Table.of(
    "hourly_plays",
    {
        "hour_start": "timestamp_ntz",
        "level": "string",
        "plays": "bigint",
        "seconds": "decimal(28,5)",
    },
    sort_by=("hour_start", "level"),
    part_by=week_number("hour_start"),
)
LISTENING_SESSIONS = Table.of(
    "listening_spells",
    {
        "user_id": "bigint",
        "first_play": "timestamp_ntz",
        "last_play": "timestamp_ntz",
        "plays": "bigint",
    },
    sort_by=("user_id", "first_play"),
    part_by=f"concat_ws('_', {week_number('first_play')}, {week_number('last_play')})",
    part_names=("first_week", "last_week"),
)
SLOT_PLAYS = Table.of(
    "slot_plays",
    {"slot": "bigint", "artist": "string", "song": "string", "plays": "bigint"},
    sort_by=("slot", *TRACK_KEY),
    part_by=f"slot div {WEEK}",
)
TRENDING = Table.of(
    "trending_tracks",
    {
        "window_start": "timestamp_ntz",
        "rank": "int",
        "artist": "string",
        "song": "string",
        "plays": "bigint",
    },
    sort_by=("window_start", "rank"),
)
UPGRADE_SIGNALS = Table.of(
    "upgrade_signals",
    {"user_id": "bigint", "ts": "bigint", "page": "string"},
    sort_by=("ts", "user_id"),
    part_by=f"ts div {WEEK}",
)
ADVERTS_BEFORE_UPGRADE = Table.of(
    "adverts_before_upgrade",
    {
        "user_id": "bigint",
        "upgrade_time": "timestamp_ntz",
        "advert_time": "timestamp_ntz",
    },
    sort_by=("upgrade_time", "user_id", "advert_time"),
    part_by=week_number("upgrade_time"),
)

SESSION_GAP_SECONDS = 30 * 60
TREND_SLOT_SECONDS = 6 * HOUR

# Size tasks explicitly: AQE would use the size of the slot counts before they are exploded into windows.
_SLOT_COUNTS_PER_TASK = 100_000


def total_hours(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Aggregate plays and seconds by hour and level, merging each batch into the affected weekly partitions."""

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        weeks = collect_periods(batch_df, expr(HOURLY_PLAYS.part_by))
        totals_df = (
            warehouse.read(HOURLY_PLAYS, parts=weeks)
            .unionByName(batch_df)
            .groupBy("hour_start", "level")
            .agg(
                F.sum("plays").alias("plays"), total_seconds("seconds").alias("seconds")
            )
        )
        warehouse.replace_parts(HOURLY_PLAYS, totals_df, weeks, batch)

    stream_df = plays(events, "ts").select(
        to_timestamp(floor_to("ts", HOUR)).alias("hour_start"),
        "level",
        lit(1).alias("plays"),
        col("length").alias("seconds"),
    )
    return start_stream(warehouse, HOURLY_PLAYS, stream_df, write_batch, every)


def follow_spells(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Sessionize each user's plays, starting a new session after a gap of more than 30 minutes.

    A play can only extend or merge the same user's sessions within that gap. Sessions are
    partitioned by start and end week, so a batch reads and overwrites only the partitions
    that overlap its own weeks, however late its plays are.
    """

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        affected_weeks_expr = f"explode(array((start - {SESSION_GAP_SECONDS}) div {WEEK}, (end + {SESSION_GAP_SECONDS}) div {WEEK}))"
        if not (weeks := collect_periods(batch_df, expr(affected_weeks_expr))):
            return
        week_ranges = {
            partition: [int(week) for week in LISTENING_SESSIONS.part_values(partition)]
            for partition in warehouse.parts(LISTENING_SESSIONS)
        }
        partitions = [
            partition
            for partition, (first, last) in week_ranges.items()
            if any(first <= week <= last for week in weeks)
        ]
        existing_df = warehouse.read(LISTENING_SESSIONS, partitions).select(
            "user_id",
            to_epoch("first_play").alias("start"),
            to_epoch("last_play").alias("end"),
            "plays",
        )
        sessions_df = merge_intervals(
            existing_df.unionByName(batch_df),
            "user_id",
            "start",
            "end",
            "plays",
            SESSION_GAP_SECONDS,
        )
        timestamp_columns = {
            "first_play": to_timestamp("start"),
            "last_play": to_timestamp("end"),
        }
        warehouse.replace_parts(
            LISTENING_SESSIONS,
            sessions_df.withColumns(timestamp_columns),
            partitions,
            batch,
        )

    stream_df = plays(events, "user_id", "ts").select(
        "user_id",
        col("ts").alias("start"),
        col("ts").alias("end"),
        lit(1).cast("bigint").alias("plays"),
    )
    return start_stream(warehouse, LISTENING_SESSIONS, stream_df, write_batch, every)


def chart_trends(
    warehouse: Warehouse, events: DataFrame, k: int = 5, every: str | None = None
) -> StreamingQuery:
    """Maintain the top ``k`` tracks for each 24-hour sliding window starting at 00, 06, 12 or 18 UTC.

    Plays are pre-aggregated into six-hour slots, and each batch re-ranks the windows that contain its slots.
    Counts are repartitioned by track before being exploded into their four windows, so they are shuffled only once.
    """
    offsets = list(range(0, DAY, TREND_SLOT_SECONDS))

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        warehouse.append(
            SLOT_PLAYS,
            batch_df.groupBy("slot", *TRACK_KEY).agg(count("*").alias("plays")),
            batch,
        )
        pending_df, refresh_batch = read_pending_rows(warehouse, SLOT_PLAYS, TRENDING)
        window_starts = {
            slot - offset
            for slot in collect_periods(pending_df, "slot")
            for offset in offsets
        }
        slots = {start + offset for start in window_starts for offset in offsets}
        slot_counts_df = warehouse.read(
            SLOT_PLAYS, parts={slot // WEEK for slot in slots}
        ).where(_isin_epoch_seconds("slot", slots))
        window_counts_df = (
            slot_counts_df.repartition(
                slot_counts_df.count() // _SLOT_COUNTS_PER_TASK + 1, *TRACK_KEY
            )
            .withColumn("offset", explode(lit(offsets)))
            .withColumn("start", col("slot") - col("offset"))
            .where(_isin_epoch_seconds("start", window_starts))
            .groupBy("start", *TRACK_KEY)
            .agg(F.sum("plays").alias("plays"))
        )
        top_tracks_df = top_per_group(
            window_counts_df, ["start"], [desc("plays"), *TRACK_KEY], k
        )
        unchanged_df = (
            warehouse.read(TRENDING)
            .withColumn("start", to_epoch("window_start"))
            .where(~_isin_epoch_seconds("start", window_starts))
        )
        warehouse.replace(
            TRENDING,
            unchanged_df.unionByName(
                top_tracks_df.withColumn("window_start", to_timestamp("start"))
            ),
            refresh_batch,
        )

    stream_df = plays(events, "ts", *TRACK_KEY).select(
        floor_to("ts", TREND_SLOT_SECONDS).alias("slot"), *TRACK_KEY
    )
    return start_stream(
        warehouse, TRENDING, stream_df, write_batch, every, memory=SLOT_PLAYS
    )


def link_adverts(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Join each upgrade to the adverts the same user heard in the preceding hour.

    Either side of the join may arrive first, so both are stored, and each batch recomputes the affected weeks.
    """

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        warehouse.append(UPGRADE_SIGNALS, batch_df.distinct(), batch)
        pending_df, refresh_batch = read_pending_rows(
            warehouse, UPGRADE_SIGNALS, ADVERTS_BEFORE_UPGRADE
        )
        weeks = collect_periods(
            pending_df, expr(f"explode(array(ts div {WEEK}, (ts + {HOUR}) div {WEEK}))")
        )
        upgrade_signals_df = warehouse.read(UPGRADE_SIGNALS, parts=weeks)
        advert_signals_df = warehouse.read(
            UPGRADE_SIGNALS,
            parts={week - lookback for week in weeks for lookback in (0, 1)},
        )
        warehouse.replace_parts(
            ADVERTS_BEFORE_UPGRADE,
            _links(upgrade_signals_df, advert_signals_df),
            weeks,
            refresh_batch,
        )

    signals_df = filled(events, "user_id", "ts").where(
        col("page").isin("SubmitUpgrade", "Advert")
    )
    stream_df = signals_df.select(*UPGRADE_SIGNALS.columns)
    return start_stream(
        warehouse,
        ADVERTS_BEFORE_UPGRADE,
        stream_df,
        write_batch,
        every,
        memory=UPGRADE_SIGNALS,
    )


def _links(upgrade_signals_df: DataFrame, advert_signals_df: DataFrame) -> DataFrame:
    """Join on user and hour bucket, so each upgrade is compared with at most two hours of that user's adverts."""
    hour = floor_to("ts", HOUR)
    upgrades_df = (
        upgrade_signals_df.where(col("page") == "SubmitUpgrade")
        .select("user_id", "ts")
        .distinct()
        .withColumn("hour", hour)
    )
    adverts_df = (
        advert_signals_df.where(col("page") == "Advert")
        .distinct()
        .select(
            "user_id",
            col("ts").alias("advert_ts"),
            explode(array(hour, hour + HOUR)).alias("hour"),
        )
    )
    in_lookback_window = (col("ts") - col("advert_ts")).between(0, HOUR)
    return lookup_join(
        upgrades_df, adverts_df, ["user_id", "hour"], condition=in_lookback_window
    ).select(
        "user_id",
        to_timestamp("ts").alias("upgrade_time"),
        to_timestamp("advert_ts").alias("advert_time"),
    )


def _isin_epoch_seconds(column: str, seconds: set[int]) -> Column:
    """Build an ``isin`` predicate for many epoch seconds with a single JVM call."""
    return (
        expr(f"{column} IN ({', '.join(map(str, sorted(seconds)))})")
        if seconds
        else lit(False)
    )
