"""Write staged rows that fail validation to a quarantine table alongside the target table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from playmart.config import Rules
from playmart.plans.admission import LoadError
from playmart.schemas import Table
from playmart.session import run_concurrently


def quarantine_name(table: Table) -> str:
    return f"{table.name}_rejected"


def write_with_quarantine(
    table: Table,
    rejected_df: DataFrame,
    rules: Rules,
    write_rejected: Callable[[Table, DataFrame], object],
    write_valid: Callable[[], object],
) -> None:
    """Run ``write_valid`` while ``write_rejected`` quarantines the rejected rows, each with its ``rule``.

    With ``Rules.strict``, any rejected row fails the job before either write starts.
    """
    fail_on_rejects(table, rejected_df, rules)
    quarantine_table = Table.of(quarantine_name(table), dict(rejected_df.dtypes))
    run_concurrently(
        rejected_df.sparkSession,
        write_valid,
        lambda: write_rejected(quarantine_table, rejected_df.hint("rebalance")),
    )


def fail_on_rejects(table: Table, rejected_df: DataFrame, rules: Rules) -> None:
    """Raise ``LoadError`` if ``Rules.strict`` is set and any row was rejected."""
    if rules.strict:
        for row in rejected_df.select("rule").take(1):
            raise LoadError(f"Nothing was written to {table.name}: a row's {row.rule}")
