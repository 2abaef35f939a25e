"""Sequential ids, ranks and running totals for data too large to sort in a single partition.

Each partition numbers its own rows and adds the total of the preceding partitions. Between those steps the
rows must be materialized or their partitioning fixed, since replanning could move them to other partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    raise_error,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from playmart.storage.scratch import checkpoint

# monotonically_increasing_id stores the row position in this many low bits, and the partition id above them.
_POSITION_BITS = 33


def with_row_positions(df: DataFrame) -> DataFrame:
    """Tag each row with its partition id and position. Materialize the result before ``assign_dense_ids``."""
    return df.withColumn("_place", monotonically_increasing_id())


def assign_dense_ids(df: DataFrame, id_col: str = "id", start: int = 0) -> DataFrame:
    """Convert materialized row positions to consecutive ids from ``start`` without shuffling the rows."""
    df = df.withColumn("_task", shiftright("_place", _POSITION_BITS))
    partition_counts = df.groupBy("_task").agg(count("*").alias("_rows"))
    offsets = partition_counts.select(
        "_task",
        (F.sum("_rows").over(Window.orderBy("_task")) - col("_rows")).alias("_offset"),
    )
    position = col("_place").bitwiseAND((1 << _POSITION_BITS) - 1)
    numbered = df.join(broadcast(offsets), "_task").withColumn(
        id_col, col("_offset") + position + start
    )
    return numbered.drop("_task", "_place", "_offset")


def assign_ids_by_range(
    df: DataFrame, order_by: Sequence[Column | str], id_col: str = "id", start: int = 0
) -> tuple[DataFrame, int]:
    """Range-partition by ``order_by``, assign consecutive ids from ``start``, and return the result and row count.

    The rows are shuffled once and not otherwise materialized. One job counts each partition, and
    downstream jobs reuse the same shuffle output. A row's partition depends on its values and its
    source partition id, which spreads exact duplicates. A retried task on either side of the
    shuffle therefore processes the same rows, and each partition keeps its id range.
    """
    tiebreak = xxhash64(spark_partition_id(), *df.columns)
    partitioned = _freeze_plan(
        df.withColumn("_tiebreak", tiebreak).repartitionByRange(*order_by, "_tiebreak")
    )
    partition_counts = dict(partitioned.groupBy(spark_partition_id()).count().collect())
    offsets = list(
        accumulate(
            (
                partition_counts.get(i, 0)
                for i in range(max(partition_counts, default=0) + 1)
            ),
            initial=start,
        )
    )

    offset_array = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    partition_id = spark_partition_id()
    position = monotonically_increasing_id().bitwiseAND((1 << _POSITION_BITS) - 1)
    numbered = partitioned.drop("_tiebreak").withColumn(
        id_col, offset_array[partition_id] + position
    )
    overflow_error = raise_error(
        "A range has more rows than were counted, so its input is not repeatable"
    )
    validated_id = when(
        col(id_col) < offset_array[partition_id + 1], col(id_col)
    ).otherwise(overflow_error)
    return numbered.withColumn(id_col, validated_id), offsets[-1] - start


def _freeze_plan(df: DataFrame) -> DataFrame:
    """Pin the physical plan so that all jobs on the result reuse its shuffles. Lineage is preserved."""
    spark = df.sparkSession
    internal_rdd = df._jdf.queryExecution().toRdd()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            internal_rdd, df._jdf.schema(), False
        ),
        spark,
    )


def with_rank(
    df: DataFrame,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
    running: dict[str, str] | None = None,
) -> DataFrame:
    """Add a 1-based ``rank`` within each group, and running totals for the columns in ``running``.

    ``order_by`` must be unique within a group, so that range partitioning can split large
    groups. ``running`` maps each output column to the input column it sums.
    """
    sum_inputs = {
        "rank": lit(1).cast("bigint"),
        **{name: col(column) for name, column in (running or {}).items()},
    }
    partitioned = checkpoint(
        df.repartitionByRange(*within, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )

    # Only a group that starts in an earlier partition needs an offset, so there is at most one row per partition.
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = partitioned.groupBy("_range", *within).agg(
        *(F.sum(value).alias(name) for name, value in sum_inputs.items())
    )
    offsets = totals.select(
        struct("_range", *within).alias("_share"),
        *(
            F.sum(name).over(preceding_window).alias(f"_before_{name}")
            for name in sum_inputs
        ),
    ).where(isnotnull("_before_rank"))

    running_window = (
        Window.partitionBy("_range", *within)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = partitioned.withColumns(
        {name: F.sum(value).over(running_window) for name, value in sum_inputs.items()}
    )
    joined = local_sums.withColumn("_share", struct("_range", *within)).join(
        broadcast(offsets), "_share", "left"
    )
    return joined.select(
        *df.columns,
        *(
            (col(name) + coalesce(f"_before_{name}", lit(0))).alias(name)
            for name in sum_inputs
        ),
    )
