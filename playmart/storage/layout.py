"""Apply a table's column types, partitioning, bucketing and sort order to a DataFrame."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.schemas import Table

# Hidden column in every table that records which load ingested each row.
LOAD_COLUMN = "_load"


def conform_columns(df: DataFrame, table: Table, load_id: int) -> dict[str, Column]:
    """Return the table's stored columns, cast to their declared types. Rows with no load number get ``load_id``."""
    missing_hidden = {field.name for field in table.hidden}.difference(df.columns)
    columns = {
        name: F.expr(
            f"CAST({'NULL' if name in missing_hidden else f'`{name}`'} AS {sql_type})"
        )
        for name, sql_type in table.stored_types.items()
    }
    return {
        **columns,
        LOAD_COLUMN: F.expr(
            f"coalesce({LOAD_COLUMN}, {load_id}L)"
            if LOAD_COLUMN in df.columns
            else f"{load_id}L"
        ),
    }


def with_partition_column(df: DataFrame, table: Table) -> DataFrame:
    """Add the ``part`` partition column if the table is partitioned."""
    return (
        df.withColumn("part", F.expr(table.part_by).cast("string"))
        if table.part_by
        else df
    )


def file_order(table: Table, without: str | None = None) -> list[Column | str]:
    """Return the write ordering: partition, bucket, then sort columns. Assumes ``part`` has already been added."""
    bucket = (
        [F.expr(f"pmod(hash(`{table.bucket_by}`), {table.buckets})")]
        if table.bucket_by
        else []
    )
    return [
        *(["part"] if table.part_by else []),
        *bucket,
        *(name for name in table.sort_by if name != without),
    ]


def repartition_for_write(df: DataFrame, table: Table) -> DataFrame:
    """Range-partition rows for writing. Unlike hashing, this spreads a large partition or bucket across tasks."""
    df = with_partition_column(df, table)
    return df.repartitionByRange(*file_order(table)) if table.sort_by else df


def write_files(
    df: DataFrame, table: Table, path: str, load_id: int, pre_partitioned: bool = False
) -> None:
    """Write a DataFrame to a new folder in the table's layout. Skips the shuffle if it is ``pre_partitioned``."""
    typed_df = df.select(
        *(
            expr.alias(name)
            for name, expr in conform_columns(df, table, load_id).items()
        )
    )
    partitioned_df = (
        with_partition_column(typed_df, table)
        if pre_partitioned
        else repartition_for_write(typed_df, table)
    )
    writer = (
        partitioned_df.sortWithinPartitions(*file_order(table))
        if table.sort_by
        else partitioned_df
    ).write.format("parquet")
    if table.part_by:
        writer = writer.partitionBy("part")
    for column in table.searched_by:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", True)
        writer = writer.option("parquet.bloom.filter.adaptive.enabled", True)
    if not table.bucket_by:
        writer.save(path)
        return
    # Spark supports bucketed writes only for catalog tables. This one is external, so dropping it keeps the files.
    temp_table = f"default.playmart_{uuid.uuid4().hex}"
    writer.bucketBy(table.buckets, table.bucket_by).sortBy(*table.sort_by).saveAsTable(
        temp_table, path=path
    )
    df.sparkSession.sql(f"DROP TABLE {temp_table}")
