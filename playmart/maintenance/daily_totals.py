"""Incremental daily listening totals that stay exact with late-arriving plays."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from playmart.functions.numbers import total_seconds
from playmart.functions.time import epoch_to_date
from playmart.maintenance.refresh import read_pending_rows
from playmart.operators.rows import collect_periods
from playmart.plans.admission import plays
from playmart.schemas import Table
from playmart.storage.warehouse import Batch, Warehouse

# Distinct listener counts are not additive, so each batch is stored at (day, user) grain.
DAILY_LISTENING = Table.of(
    "daily_listening",
    {"day": "date", "user_id": "bigint", "plays": "bigint", "seconds": "decimal(28,5)"},
    sort_by=("day", "user_id"),
    part_by="trunc(day, 'month')",
)
DAILY_TOTALS = Table.of(
    "daily_totals",
    {
        "day": "date",
        "plays": "bigint",
        "listeners": "bigint",
        "seconds": "decimal(28,5)",
    },
    sort_by=("day",),
    part_by="day",
)


def apply_daily_totals_batch(
    warehouse: Warehouse, events: DataFrame, batch: Batch
) -> list[date]:
    """Apply a batch of plays idempotently, overwrite the affected daily partitions and return their dates."""
    daily_listening = (
        plays(events, "ts")
        .groupBy(epoch_to_date("ts").alias("day"), "user_id")
        .agg(count("*").alias("plays"), total_seconds("length").alias("seconds"))
    )
    warehouse.append(DAILY_LISTENING, daily_listening, batch)

    pending_rows, refresh_batch = read_pending_rows(
        warehouse, DAILY_LISTENING, DAILY_TOTALS
    )
    affected_days = collect_periods(pending_rows, "day")
    if affected_days:
        totals = (
            warehouse.read(
                DAILY_LISTENING, parts={day.replace(day=1) for day in affected_days}
            )
            .where(col("day").isin(affected_days))
            .groupBy("day")
            .agg(
                F.sum("plays").alias("plays"),
                count_distinct("user_id").alias("listeners"),
                F.sum("seconds").alias("seconds"),
            )
        )
        warehouse.replace_parts(DAILY_TOTALS, totals, affected_days, refresh_batch)
    return affected_days


def compare_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``after`` with each day's ``plays_before`` and a ``state`` of 'added', 'replaced' or 'kept'."""
    plays_before = col("plays_before")
    state = (
        when(plays_before.isNull(), "added")
        .when(plays_before == col("plays"), "kept")
        .otherwise("replaced")
    )
    joined = after.join(
        before.select("day", col("plays").alias("plays_before")), "day", "left"
    )
    return joined.withColumn("state", state).fillna(0, "plays_before")
