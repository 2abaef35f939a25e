"""Publish warehouse commits to the SQL catalog. A multi-table load is published only once it completes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from playmart.storage.catalog import Catalog
from playmart.storage.commits import Commit, CommitLog
from playmart.storage.filesystem import Folder

# Commits under this name pin the table versions that stay visible to SQL until a load completes.
_HELD_BACK = "_held_back"


class CatalogPublisher:
    """Keeps every database that a warehouse was published to in sync with its commits."""

    def __init__(
        self, spark: SparkSession, root: str, root_folder: Folder, commit_log: CommitLog
    ):
        self._spark = spark
        self._root = root
        self._files = root_folder
        self._commits = commit_log

    def shown(self, name: str) -> Commit:
        """Return the commit visible to SQL: the table's pinned version if it has one, otherwise the latest."""
        pinned_versions = self._held_back()
        return (
            self._commits.read(name, pinned_versions[name])
            if name in pinned_versions
            else self._commits.latest(name)
        )

    def publish(self, database: str) -> Catalog:
        self._spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        catalog = Catalog(self._spark, database, self._root)
        self._show(self._commits.table_names(), catalog)
        if not self._files.has(f"_databases/{database}"):
            self._files.create(f"_databases/{database}", "")
        return catalog

    def committed(self, name: str, commit: Commit) -> None:
        """Publish a new commit, unless an unfinished load has pinned the table. Drops are always published."""
        pinned_versions = self._held_back()
        if commit.table_id is None and pinned_versions.pop(name, None) is not None:
            self._hold_back(pinned_versions)
        if name not in pinned_versions:
            self._update([name])

    @contextmanager
    def holding_back(self, table_names: Iterable[str]) -> Iterator[None]:
        pinned_versions = {
            **{name: self._commits.latest(name).version for name in table_names},
            **self._held_back(),
        }
        self._hold_back(pinned_versions)
        yield
        self._hold_back({})
        self._update(pinned_versions)

    def _held_back(self) -> dict[str, int]:
        return self._commits.latest(_HELD_BACK).notes

    def _hold_back(self, versions: dict[str, int]) -> None:
        self._commits.write(
            _HELD_BACK,
            Commit(self._commits.latest(_HELD_BACK).version + 1, notes=versions),
        )

    def _update(self, table_names: Iterable[str]) -> None:
        for database in filter(
            self._spark.catalog.databaseExists, self._files.names("_databases/*")
        ):
            self._show(table_names, Catalog(self._spark, database, self._root))

    def _show(self, table_names: Iterable[str], catalog: Catalog) -> None:
        table_partitions = []
        for name in table_names:
            if (commit := self.shown(name)).table_id is None:
                catalog.unregister(name)
                continue
            table, table_path = commit.declaration(name), f"{self._root}/{name}"
            data_folders = {
                (*table.part_values(entry.part), entry.folder): entry
                for entry in commit.pieces
            }
            table_partitions.append(
                (
                    table,
                    {
                        values: f"{table_path}/{entry.path}"
                        for values, entry in data_folders.items()
                    },
                )
            )
        catalog.register(table_partitions)
