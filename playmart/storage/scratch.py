"""Materialize intermediate results on shared storage, where they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from playmart.functions.text import to_sql_literal
from playmart.session import configured
from playmart.storage.filesystem import allocate_folder, remove_owned_folder

_spill_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Only a local session may do without the setting: on a cluster, a temporary folder
    would exist on one machine alone.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="playmart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Allocate a unique path under the scratch root."""
    return allocate_folder(get_scratch_root(spark), "playmart")


def create_scratch_database(spark: SparkSession) -> str:
    """Create an empty database in the session catalog, located under the scratch root, and return its name."""
    name = f"playmart_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {to_sql_literal(new_scratch_path(spark))}"
    )
    return name


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage. Cheaper than ``spill`` for narrow rows."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Checkpoint a DataFrame partitioned and sorted by ``keys``, so that joins on them do not reshuffle it.

    Adaptive execution is disabled for this shuffle, because it would hide that layout from the checkpoint.
    """
    with configured(rows.sparkSession, "spark.sql.adaptive.enabled", "false"):
        return checkpoint(rows.repartition(*keys).sortWithinPartitions(*keys))


def spill(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet, so that readers get column pruning and size statistics."""
    spark = rows.sparkSession
    path = path or new_scratch_path(spark)
    rows.write.parquet(path)
    spilled_df = spark.read.schema(rows.schema).parquet(path)
    _spill_folders[spilled_df] = path
    return spilled_df


def release_spills(*dfs: DataFrame) -> None:
    """Delete the folders of ``spill`` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if path := _spill_folders.pop(df, None):
            remove_owned_folder(df.sparkSession, path)


@contextmanager
def spilled(rows: DataFrame) -> Iterator[DataFrame]:
    """Spill a DataFrame to a new scratch folder, and delete that folder on exit."""
    path = new_scratch_path(rows.sparkSession)
    try:
        yield spill(rows, path)
    finally:
        remove_owned_folder(rows.sparkSession, path)
