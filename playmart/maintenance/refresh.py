"""Change detection for incremental refreshes of derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playmart.schemas import Table
from playmart.storage.warehouse import Batch, Warehouse


def read_pending_rows(
    warehouse: Warehouse, base: Table, derived: Table
) -> tuple[DataFrame, Batch]:
    """Return the rows written to ``base`` since ``derived`` was last refreshed, and the batch for the refresh.

    The batch records the base table's last load as a high-water mark, so the next refresh
    catches up after an interrupted one.
    """
    warehouse.create(derived)
    processed_load = warehouse.state(derived).batches.get(base.name, 0)
    last_load = warehouse.state(base).last_load
    return warehouse.split_at(base, processed_load, last_load)[1], Batch(
        base.name, last_load
    )
