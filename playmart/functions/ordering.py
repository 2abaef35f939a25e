"""Sort keys for selecting rows with min/max aggregations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import isnull, struct


def nulls_last(*columns: Column | str) -> Column:
    """Build a struct sort key that compares the columns in order, with nulls last."""
    return struct(*(field for column in columns for field in (isnull(column), column)))
