"""Incremental appends to the fact table, batched by delivery month."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, last_day, lit, trunc

from playmart.config import DEFAULT_RULES, Rules
from playmart.operators.rows import collect_periods
from playmart.plans.star import append_songplays, fact_table
from playmart.schemas import SONGPLAYS
from playmart.storage.layout import LOAD_COLUMN
from playmart.storage.warehouse import Batch, Warehouse


def list_delivery_months(log: DataFrame) -> list[date]:
    """Return the first day of each month with delivered events, in ascending order."""
    return collect_periods(log, trunc("file_day", "month"))


def append_months(
    warehouse: Warehouse,
    log: DataFrame,
    songs: DataFrame,
    months: Iterable[date],
    rules: Rules = DEFAULT_RULES,
) -> list[date]:
    """Append one batch of plays per delivery month and return the newly loaded months."""
    warehouse.create(fact_table(rules))
    appended_months = []
    for month in months:
        month_events = log.where(col("file_day").between(month, last_day(lit(month))))
        if append_songplays(
            warehouse, month_events, songs, _make_month_batch(month), rules
        ):
            appended_months.append(month)
    return appended_months


def summarize_months(warehouse: Warehouse, months: Iterable[date]) -> DataFrame:
    """Return the fact row count, id range and earliest play for each non-empty monthly batch."""
    loads = warehouse.state(SONGPLAYS).loads
    month_by_load = {
        loads[_make_month_batch(month).source]: month
        for month in months
        if _make_month_batch(month).source in loads
    }
    month_lookup = create_map(
        *(lit(item) for entry in month_by_load.items() for item in entry)
    ).cast("map<bigint,date>")
    return (
        warehouse.read(SONGPLAYS, hidden=True)
        .where(col(LOAD_COLUMN).isin(list(month_by_load)))
        .groupBy(month_lookup[col(LOAD_COLUMN)].alias("batch_month"))
        .agg(
            count("*").alias("fact_rows"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.min("start_time").alias("earliest_play"),
        )
    )


def _make_month_batch(month: date) -> Batch:
    return Batch(f"month {month.isoformat()}")
