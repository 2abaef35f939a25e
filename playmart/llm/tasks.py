"""Helpers for running NumPy code in Spark tasks on bounded-size chunks of Arrow data."""

from __future__ import annotations

import ctypes
import io
import sys
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

import playmart
from playmart.session import configured
from playmart.storage.filesystem import get_filesystem_and_path
from playmart.storage.scratch import new_scratch_path

Columns = Mapping[str, object]

# Vectorized code needs tens of times its input size in working memory, and is fastest when that fits in cache.
CHUNK_BYTES = 1 << 19

# Fixed overhead added to each row's size, which caps the number of rows per chunk.
_ROW_BYTES = 256

_contexts_with_package = weakref.WeakSet()


def ship_package_to_executors(spark: SparkSession) -> None:
    """Distribute this package to the executors via shared scratch storage, once per SparkContext."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(playmart.__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    filesystem, path = get_filesystem_and_path(spark, f"{new_scratch_path(spark)}.zip")
    stream = filesystem.create(path, False)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(path.toString())
    _contexts_with_package.add(spark.sparkContext)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Configure Spark to delete shuffle files when each job ends instead of waiting for garbage collection.

    Use for a series of steps that each materialize their output, so only one step's shuffle files are on disk at a time.
    """
    return configured(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def limit_arrow_batch_bytes(
    spark: SparkSession, max_bytes: int
) -> AbstractContextManager:
    """Limit Arrow batches sent to Python to about ``max_bytes``. Both the JVM and the worker hold a batch off-heap."""
    return configured(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(max_bytes)
    )


def text_bytes(text: Column | str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def sanitize_utf8(text: Column | str = "text") -> Column:
    """Replace invalid UTF-8 sequences with U+FFFD, treating null as empty."""
    return make_valid_utf8(coalesce(text, lit("")))


def chunk_ranges(
    values: pa.Array, limit: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield (start, length) for consecutive chunks of about ``limit`` bytes. Oversized values are never split."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    start = 0
    while start < len(values):
        consumed_bytes = cumulative_bytes[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(cumulative_bytes, consumed_bytes + limit, "right")),
        )
        yield start, stop - start
        start = stop


def chunks(
    batches: Iterable[pa.RecordBatch], by: str, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks that each hold about ``limit`` bytes of column ``by``."""
    for batch in batches:
        for start, length in chunk_ranges(batch[by], limit):
            yield batch.slice(start, length)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column name to array."""
    to_table = _make_table_converter(df.sparkSession, schema)

    def process_partition(batches):
        for columns in func(batches):
            yield from to_table(columns).to_batches()
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    by: str = "text",
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply a function to every chunk of rows."""
    return map_partitions(
        df, lambda batches: map(func, chunks(batches, by, limit)), schema
    )


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply a function to every group. The caller must ensure that group sizes are bounded."""
    to_table = _make_table_converter(df.sparkSession, schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: to_table(func(group.combine_chunks())), schema
    )


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str | StructType,
) -> DataFrame:
    """Like ``map_groups``, but for two DataFrames cogrouped by ``keys``. Either side of a group may be empty."""
    to_table = _make_table_converter(left_df.sparkSession, schema)
    cogrouped = left_df.groupBy(*keys).cogroup(right_df.groupBy(*keys))
    return cogrouped.applyInArrow(
        lambda left, right: to_table(
            func(left.combine_chunks(), right.combine_chunks())
        ),
        schema,
    )


def chunked_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], object],
    return_type: str,
    limit: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to a string or binary column one chunk at a time."""
    ship_package_to_executors(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(values: pa.Array) -> pa.Array:
        results = [
            _as_array(func(values.slice(*chunk)), arrow_type)
            for chunk in chunk_ranges(values, limit)
        ]
        return pa.concat_arrays(results) if results else pa.array([], arrow_type)

    return arrow_udf(process_batch, return_type)


def _release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks, and their allocators would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _make_table_converter(
    spark: SparkSession, schema: str | StructType
) -> Callable[[Columns], pa.Table]:
    ship_package_to_executors(spark)
    arrow_schema = to_arrow_schema(
        DataType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def to_table(columns: Columns) -> pa.Table:
        if not columns:
            return arrow_schema.empty_table()
        return pa.table(
            [_as_array(columns[field.name], field.type) for field in arrow_schema],
            schema=arrow_schema,
        )

    return to_table


def _as_array(values, arrow_type: pa.DataType) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, (pa.Array, pa.ChunkedArray))
        else pa.array(values, arrow_type)
    )
