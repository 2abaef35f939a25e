"""Filter staged events to plays and validate staged rows against star schema constraints."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, isnull, length, when

from playmart.operators.rows import filled
from playmart.schemas import MEASURE_TYPE, PLAY_PAGE, STAGING_TABLE_BY_FEED, Table

_WIDE_DECIMAL = "decimal(27,9)"


class LoadError(RuntimeError):
    """Raised when data violates a rule that the load is configured to enforce."""


def is_play() -> Column:
    return col("page") == PLAY_PAGE


def plays(events: DataFrame, *required_columns: str) -> DataFrame:
    """Return the play events that have a value in every required column."""
    plays_df = events.where(is_play())
    return filled(plays_df, *required_columns) if required_columns else plays_df


def admitted(staged_df: DataFrame, table: Table, feed: str) -> DataFrame:
    """Return a feed's staged rows that satisfy the table's not-null and length constraints."""
    return staged_df.where(meets_rules(table, feed))


def rejected(staged_df: DataFrame, table: Table, feed: str) -> DataFrame:
    """Return the staged rows that fail validation, each with the first ``rule`` it violates.

    Columns are cast to the staging types at full precision, so all sources share one quarantine schema.
    """
    violations = [
        when(~condition, rule)
        for rule, condition in _rule_conditions(table, feed).items()
    ]
    types = {
        name: _WIDE_DECIMAL if dtype == MEASURE_TYPE else dtype
        for name, dtype in STAGING_TABLE_BY_FEED[feed].types.items()
    }
    columns = [
        expr(f"CAST(`{name}` AS {dtype}) AS `{name}`") for name, dtype in types.items()
    ]
    return staged_df.where(~meets_rules(table, feed)).select(
        *columns, coalesce(*violations).alias("rule")
    )


def meets_rules(table: Table, feed: str) -> Column:
    """Return a predicate for staged rows that satisfy all of the table's rules. It is never null."""
    return reduce(and_, _rule_conditions(table, feed).values())


def _rule_conditions(table: Table, feed: str) -> dict[str, Column]:
    """Map each rule to the condition valid rows meet, skipping length limits that staging already enforces."""
    conditions = {}
    for field in table.fields:
        if field.source is None or field.source[0] != feed:
            continue
        staging_field = STAGING_TABLE_BY_FEED[feed].field(field.source[1])
        if field.required:
            conditions[f"{field.name} is null"] = isnotnull(staging_field.name)
        if field.width and field.width < staging_field.width:
            within_limit = isnull(staging_field.name) | (
                length(staging_field.name) <= field.width
            )
            conditions[f"{field.name} is longer than {field.width}"] = within_limit
    return conditions
