"""Broadcast and partitioning decisions based on Spark's DataFrame size estimates."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    return _estimated_bytes(df) <= _sql_conf(df).autoBroadcastJoinThreshold()


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition before expensive per-row work if the input files are too small to use every core.

    Larger inputs already have enough splits and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        _estimated_bytes(df) < parallelism * _sql_conf(df).filesMaxPartitionBytes() / 4
    )
    return df.repartition(parallelism) if is_small else df


def estimate_scan_tasks(df: DataFrame) -> int:
    """Estimate the number of scan tasks from the total input size, regardless of file count."""
    size_bytes = _estimated_bytes(df)
    conf = _sql_conf(df)
    min_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // conf.filesOpenCostInBytes(),
    )
    return max(math.ceil(size_bytes / conf.filesMaxPartitionBytes()), min_tasks, 1)


def _estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()
