"""Parquet tables with atomic writes.

Spark's overwrite mode deletes a table's files before the new ones exist, and a retried
append duplicates rows. Each write therefore goes to a new folder, and becomes visible only
when a small commit file references that folder:

    <root>/<table>/v7-<unique>/[part=<name>/]*.parquet

Folders not referenced by the latest commit are never read. This process deletes the ones it
wrote itself, and ``unused_folders`` lists those left behind by earlier runs.

Each write to a table is a numbered load, and every row is tagged with its load number.
A table supports one writer at a time. Existing readers remain valid through the next write.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, xxhash64

from playmart.operators.sizing import estimate_scan_tasks
from playmart.schemas import Table
from playmart.session import configured
from playmart.storage.catalog import Catalog
from playmart.storage.commits import Commit, CommitLog, DataFolder
from playmart.storage.filesystem import (
    TEMP_PARTITION,
    Folder,
    escape_glob,
    allocate_folder,
    list_owned_folders,
    qualify_path,
    remove_owned_folder,
    remove_temp_partition,
)
from playmart.storage.layout import LOAD_COLUMN, conform_columns, write_files
from playmart.storage.scratch import new_scratch_path
from playmart.storage.serving import CatalogPublisher

log = logging.getLogger(__name__)

_WRITE_FOLDER_PATTERN = re.compile(r"v\d+-[0-9a-f]{32}")


class Batch(NamedTuple):
    """Idempotency key for a write. Batch numbers must increase within each source."""

    source: str
    number: int = 0


class Warehouse:
    """Manages the tables under a root folder. Methods that only look up a table also accept its name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = qualify_path(spark, root)
        self._files = Folder(spark, self.root)
        self._commits = CommitLog(self._files)
        self._serving = CatalogPublisher(spark, self.root, self._files, self._commits)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch folder."""
        return cls(spark, new_scratch_path(spark))

    def state(self, table: Table | str) -> Commit:
        return self._commits.latest(_table_name(table))

    def exists(self, table: Table | str) -> bool:
        return self.state(table).table_id is not None

    def table_names(self) -> list[str]:
        return [name for name in self._commits.table_names() if self.exists(name)]

    def holds(self, table: Table | str, batch: Batch | None) -> bool:
        """Return whether this batch, or a later one from the same source, has been committed to the table."""
        return (
            batch is not None
            and self.state(table).batches.get(batch.source, -1) >= batch.number
        )

    def parts(self, table: Table | str) -> list[str]:
        return sorted({data_folder.part for data_folder in self.state(table).pieces})

    def declaration(self, table: Table | str) -> Table:
        """Return the table's schema and layout as of its latest commit."""
        return self.state(table).declaration(_table_name(table))

    def is_stored_as(self, table: Table) -> bool:
        """Return whether the stored schema, partitioning and bucketing match ``table``, as appends require."""
        return _table_signature(self.declaration(table)) == _table_signature(table)

    def read(
        self, table: Table | str, parts: Iterable | None = None, hidden: bool = False
    ) -> DataFrame:
        """Read a table or selected partitions. Set ``hidden`` to include hidden columns and the load number."""
        commit = self.state(table)
        if commit.table_id is None:
            raise LookupError(f"No table {_table_name(table)} in {self.root}")
        return self._scan(
            commit.declaration(_table_name(table)), commit.within(parts), hidden
        )

    def split_at(
        self, table: Table | str, split_load: int, last_load: int | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows through ``split_load``, and the later rows through ``last_load``.

        Parquet statistics let each scan skip data from other loads.
        """
        df = self.read(table, hidden=True)
        columns = self.declaration(table).columns
        load_number = col(LOAD_COLUMN)
        is_later_load = (
            load_number > split_load
            if last_load is None
            else load_number.between(split_load + 1, last_load)
        )
        return df.where(load_number <= split_load).select(*columns), df.where(
            is_later_load
        ).select(*columns)

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists(table):
            self.append(table, None)

    def drop(self, table: Table | str) -> None:
        """Drop the table if it exists, including its rows and batch history."""
        name = _table_name(table)
        base_commit = self.state(table)
        if base_commit.table_id is not None:
            self._commit(name, base_commit, Commit(last_load=base_commit.last_load))
            self.free_replaced(name)
            log.info("Dropped %s", name)

    def append(
        self, table: Table, rows: DataFrame | None, batch: Batch | None = None, **notes
    ) -> bool:
        """Append rows, resolving columns by name. Return False if the batch was already committed.

        If ``rows`` is None, the batch and notes are committed without running a Spark job. Here and in the
        other writes, ``dealt=True`` means the rows are already range-partitioned by ``layout.file_order``.
        """
        return self._write(table, rows, [], batch, **notes)

    def append_by_position(
        self, table: Table, rows: DataFrame, batch: Batch | None = None, **notes
    ) -> bool:
        """Append rows, resolving columns by position rather than by name."""
        return self.append(table, rows.toDF(*table.columns), batch, **notes)

    def replace(
        self, table: Table, rows: DataFrame, batch: Batch | None = None, **notes
    ) -> bool:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        return self._write(table, rows, None, batch, **notes)

    def replace_by_position(
        self, table: Table, rows: DataFrame, batch: Batch | None = None, **notes
    ) -> bool:
        return self.replace(table, rows.toDF(*table.columns), batch, **notes)

    def replace_parts(
        self,
        table: Table,
        rows: DataFrame | None,
        parts: Iterable,
        batch: Batch | None = None,
        **notes,
    ) -> bool:
        """Atomically drop the given partitions and append rows, leaving all other files untouched."""
        return self._write(table, rows, parts, batch, **notes)

    def store(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table and read it back."""
        self.replace(table, rows)
        return self.read(table)

    @contextmanager
    def sifting(
        self,
        table: Table,
        rows: DataFrame,
        is_accepted: Column,
        batch: Batch | None = None,
    ) -> Iterator[DataFrame]:
        """Stage and yield all rows. On success, commit those matching ``is_accepted`` without rewriting them.

        The table must be unsorted and unpartitioned. Extra columns remain in its files but are never read again.
        """
        if table.sort_by or table.part_by:
            raise ValueError(f"Table {table.name} has a layout of its own")
        base_commit = self.state(table)
        path = self._new_folder(table, base_commit)
        partition = when(is_accepted, "accepted").otherwise(TEMP_PARTITION)
        staged_df = rows.withColumns(
            {
                **conform_columns(rows, table, base_commit.last_load + 1),
                "part": partition,
            }
        )
        try:
            # Concurrent writers for the two output partitions let each task avoid sorting by partition.
            with configured(
                rows.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", "3"
            ):
                staged_df.write.parquet(path, partitionBy="part")
            yield self.spark.read.schema(staged_df.schema).parquet(
                escape_glob(path)
            ).drop("part", LOAD_COLUMN)
        except BaseException:
            remove_owned_folder(self.spark, path)
            raise
        remove_temp_partition(self.spark, path)
        if not self._load(table, lambda _: self._parts_in(table, path), [], batch, {}):
            remove_owned_folder(self.spark, path)

    def rewrite(
        self,
        table: Table | str,
        keep: Callable[[DataFrame], DataFrame] | None,
        parts: Iterable | None = None,
    ) -> None:
        """Rewrite the table or selected partitions into one folder, filtered by ``keep``, and clean up the old files.

        This is maintenance, not a load: load numbers, batch history and notes are preserved,
        so later loads are unaffected. Existing readers are invalidated.
        Unsorted tables are coalesced without a shuffle, so each load's rows stay in contiguous runs.
        If ``keep`` is None, all rows are retained and the rewrite is committed only if the checksums match.
        """
        base_commit = self.state(table)
        table = self.declaration(table)
        if not (old_folders := base_commit.within(parts)):
            return
        existing_df = self._scan(table, old_folders, hidden=True)
        retained_df = keep(existing_df) if keep else existing_df
        if not table.sort_by:
            retained_df = retained_df.coalesce(estimate_scan_tasks(existing_df))
        new_folders = self._write_files(table, retained_df, base_commit)
        if keep is None and _checksum(
            self._scan(table, new_folders, hidden=True)
        ) != _checksum(existing_df):
            raise RuntimeError(
                f"Compaction would have changed the rows of {table.name}"
            )
        self._commit(
            table.name,
            base_commit,
            replace(base_commit, pieces=base_commit.without(old_folders) + new_folders),
        )
        self.free_replaced(table)

    def compact(self, table: Table | str, parts: Iterable | None = None) -> None:
        """Compact the small files left by repeated loads, without changing rows or affecting later loads."""
        self.rewrite(table, None, parts)

    def free_replaced(self, table: Table | str) -> None:
        """Delete the table's unreferenced folders from this run without waiting for the next write."""
        self._tidy(_table_name(table), keep=self.state(table).pieces)

    def file_count(self, table: Table | str) -> tuple[int, int]:
        """Return the counts of active and unreferenced data files in the table's folder."""
        active_count = len(self.read(table).inputFiles())
        all_files = self._files.names(
            f"{_table_name(table)}/v*/{{*.parquet,part=*/*.parquet}}"
        )
        return active_count, len(all_files) - active_count

    def unused_folders(self) -> list[str]:
        """List orphaned folders from dropped tables, overwrites and incomplete writes, for manual cleanup.

        In-progress writes also look incomplete, so call this only while no job is running.
        """
        orphaned_paths = []
        for name in self._files.names("[^_]*"):
            referenced = {
                data_folder.folder
                for data_folder in self.state(name).pieces
                + self._serving.shown(name).pieces
            }
            folders = [
                folder
                for folder in self._files.names(f"{name}/v*")
                if _WRITE_FOLDER_PATTERN.fullmatch(folder)
            ]
            orphaned_paths += [
                f"{self.root}/{name}/{folder}"
                for folder in folders
                if folder not in referenced
            ]
        return orphaned_paths

    def publish(self, database: str) -> Catalog:
        """Register every table in a database of the session's catalog, and keep that database in sync.

        The database name is persisted, so later jobs also keep it in sync if it exists in their catalog.
        """
        return self._serving.publish(database)

    def create_views(self) -> None:
        """Register a snapshot of each table as a session-scoped temporary view. Nothing is written."""
        for name in self.table_names():
            if (commit := self._serving.shown(name)).table_id:
                self._scan(
                    commit.declaration(name), commit.pieces
                ).createOrReplaceTempView(name)

    def loading(self, tables: Iterable[Table]) -> AbstractContextManager:
        """Defer publishing changes to these tables to SQL until this or a later ``loading`` block succeeds."""
        return self._serving.holding_back(table.name for table in tables)

    def _write(
        self,
        table: Table,
        rows: DataFrame | None,
        parts: Iterable | None,
        batch: Batch | None,
        dealt=False,
        **notes,
    ) -> bool:
        def write_data(base_commit: Commit) -> list[DataFolder]:
            return (
                []
                if rows is None
                else self._write_files(table, rows, base_commit, dealt)
            )

        return self._load(table, write_data, parts, batch, notes)

    def _load(
        self,
        table: Table,
        write_data: Callable[[Commit], list[DataFolder]],
        parts: Iterable | None,
        batch: Batch | None,
        notes: dict,
    ) -> bool:
        """Commit the folders returned by ``write_data``, replacing ``parts`` (or the whole table if None)."""
        if self.holds(table, batch):
            log.info("Skipped %s: it already holds %s", table.name, batch)
            return False
        base_commit = self.state(table)
        retained_folders = base_commit.without(base_commit.within(parts))
        load_number = base_commit.last_load + 1
        if retained_folders and _table_signature(
            stored_table := base_commit.declaration(table.name)
        ) != _table_signature(table):
            raise ValueError(
                f"Table {table.name} is stored as {_table_signature(stored_table)}, not as {_table_signature(table)}"
            )
        log.info("Writing %s", table.name)
        try:
            new_commit = Commit(
                table_id=base_commit.table_id or uuid.uuid4().hex,
                first_load=(
                    base_commit.first_load
                    if base_commit.table_id and parts is not None
                    else load_number
                ),
                last_load=load_number,
                types=table.stored_types,
                layout=table.layout,
                pieces=retained_folders + write_data(base_commit),
                batches={
                    **base_commit.batches,
                    **({batch.source: batch.number} if batch else {}),
                },
                loads={
                    **base_commit.loads,
                    **({batch.source: load_number} if batch else {}),
                },
                notes=notes,
            )
        except Exception:
            log.error("Writing %s failed; the table is unchanged", table.name)
            raise
        self._commit(table.name, base_commit, new_commit)
        self._tidy(table.name, keep=base_commit.pieces + new_commit.pieces)
        log.info("Stored %s", table.name)
        return True

    def _new_folder(self, table: Table, base_commit: Commit) -> str:
        return allocate_folder(
            f"{self.root}/{table.name}", f"v{base_commit.version + 1}"
        )

    def _write_files(
        self, table: Table, rows: DataFrame, base_commit: Commit, dealt: bool = False
    ) -> list[DataFolder]:
        path = self._new_folder(table, base_commit)
        write_files(rows, table, path, base_commit.last_load + 1, dealt)
        return (
            self._parts_in(table, path)
            if table.part_by
            else [DataFolder(path.rpartition("/")[2], None)]
        )

    def _parts_in(self, table: Table, path: str) -> list[DataFolder]:
        folder = path.rpartition("/")[2]
        partitions = self._files.names(f"{table.name}/{folder}/part=*")
        return [
            DataFolder(folder, partition.removeprefix("part="))
            for partition in partitions
        ]

    def _commit(self, name: str, base_commit: Commit, new_commit: Commit) -> None:
        self._commits.write(name, replace(new_commit, version=base_commit.version + 1))
        self._serving.committed(name, new_commit)

    def _tidy(self, name: str, keep: list[DataFolder]) -> None:
        """Delete the table's folders that this process wrote and no longer needs, including incomplete writes."""
        table_path = f"{self.root}/{name}"
        if stale_paths := list_owned_folders(table_path) - {
            f"{table_path}/{data_folder.folder}" for data_folder in keep
        }:
            for path in stale_paths - {
                f"{table_path}/{data_folder.folder}"
                for data_folder in self._serving.shown(name).pieces
            }:
                remove_owned_folder(self.spark, path)

    def _scan(
        self, table: Table, data_folders: list[DataFolder], hidden: bool = False
    ) -> DataFrame:
        types = {**table.stored_types, LOAD_COLUMN: "bigint"} if hidden else table.types
        if not data_folders:
            null_columns = ", ".join(
                f"CAST(NULL AS {sql_type}) AS `{name}`"
                for name, sql_type in types.items()
            )
            return self.spark.sql(f"SELECT {null_columns} WHERE false")
        schema = ", ".join(f"`{name}` {sql_type}" for name, sql_type in types.items())
        paths = [
            escape_glob(f"{self.root}/{table.name}/{data_folder.path}")
            for data_folder in data_folders
        ]
        return self.spark.read.schema(schema).parquet(*paths)


def _table_name(table: Table | str) -> str:
    return table if isinstance(table, str) else table.name


def _table_signature(table: Table) -> tuple:
    """Return the schema, partitioning and bucketing that all of a table's data folders must share."""
    return table.stored_types, table.part_by, table.bucket_by, table.buckets


def _checksum(rows: DataFrame) -> tuple:
    return tuple(
        rows.agg(
            count("*"), F.sum(xxhash64(*rows.columns).cast("decimal(38,0)"))
        ).first()
    )
