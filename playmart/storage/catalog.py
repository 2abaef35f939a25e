"""Register warehouse tables as external tables in a SQL catalog, with partitions, buckets and statistics.

Each data folder is registered as a separate partition. Spark fetches partitions from the catalog on
every query, so readers see new folders without a refresh, and the table definition never grows.
Partition columns follow the data columns: ``part_names``, if the table is partitioned, then ``_folder``.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from itertools import chain
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from playmart.functions.text import to_sql_literal
from playmart.schemas import Table
from playmart.session import configured, run_concurrently

# Maps partition column values to the partition's location.
Partitions = Mapping[tuple[str, ...], str]

_OWNER = "playmart.warehouse"
_DEFINITION = "playmart.definition"
_SORT_KEY = "playmart.sort_key"

# Relative standard error of the approximate distinct counts.
_DISTINCT_ERROR = 0.04

_DATA_DICTIONARY_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "column_name": pa.string(),
        "position": pa.int32(),
        "data_type": pa.string(),
        "sort_key": pa.bool_(),
        "distribution_key": pa.bool_(),
        "row_count": pa.int64(),
        "nulls": pa.int64(),
        "distinct_values": pa.int64(),
    }
)


class Catalog:
    """Manages the tables in ``database`` that belong to the warehouse at ``root``. Never modifies other tables."""

    def __init__(self, spark: SparkSession, database: str, root: str):
        self._spark = spark
        self._database = database
        self._root = root

    def read(self, name: str) -> DataFrame:
        return self._spark.table(self._qualified(name))

    def register(self, table_partitions: Sequence[tuple[Table, Partitions]]) -> None:
        """Register each table with exactly the given partitions. Idempotent, and reads no rows.

        All tables are prepared before the first is updated, so that they change at nearly the same time.
        Spark drops a changed table's statistics, so its size is then recomputed from the file listing.
        """
        statements_per_table = [
            self._prepare(table, partitions) for table, partitions in table_partitions
        ]
        for statement in chain.from_iterable(statements_per_table):
            self._spark.sql(statement)
        for (table, partitions), statements in zip(
            table_partitions, statements_per_table
        ):
            if statements and partitions:
                self._spark.sql(
                    f"ANALYZE TABLE {self._qualified(table.name)} COMPUTE STATISTICS NOSCAN"
                )

    def unregister(self, name: str) -> None:
        """Drop a table from the catalog if it exists, keeping its data files."""
        if self._properties(name):
            self._spark.sql(f"DROP TABLE {self._qualified(name)}")

    def analyze(self, tables: Iterable[Table]) -> None:
        """Compute missing row and column statistics in one scan per table. Any change to a table invalidates them."""

        def analyze_table(table: Table) -> None:
            if None in self._counts(table.name, table.columns[-1]):
                name = self._qualified(table.name)
                columns = _quote_columns(table.columns)
                self._spark.sql(
                    f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR COLUMNS {columns}"
                )

        with configured(
            self._spark, "spark.sql.statistics.ndv.maxError", str(_DISTINCT_ERROR)
        ):
            run_concurrently(
                self._spark, *(partial(analyze_table, table) for table in tables)
            )

    def dictionary(self, table_names: Iterable[str]) -> DataFrame:
        """Build a data dictionary with each column's position, type, sort and bucket key flags, and any statistics."""
        entries = []
        for name in table_names:
            metadata = self._described(name)
            for position, (column, data_type) in enumerate(self.read(name).dtypes, 1):
                if column in metadata["partition_columns"]:
                    continue
                counts = self._counts(name, column)
                row_count = (
                    None if None in counts else metadata["statistics"]["num_rows"]
                )
                is_sort_key = column == metadata["table_properties"].get(_SORT_KEY)
                is_bucket_key = column in metadata.get("bucket_columns", ())
                values = (
                    name,
                    column,
                    position,
                    data_type,
                    is_sort_key,
                    is_bucket_key,
                    row_count,
                    *counts,
                )
                entries.append(dict(zip(_DATA_DICTIONARY_SCHEMA.names, values)))
        return self._spark.createDataFrame(
            pa.Table.from_pylist(entries, _DATA_DICTIONARY_SCHEMA)
        )

    def _prepare(self, table: Table, partitions: Partitions) -> list[str]:
        """Prepare to switch a table to the given partitions, and return the SQL statements that do so.

        New folders are added in a single step. Any other change is built under a staging name and
        swapped in, so that readers never see a mix of old and new folders.
        """
        name = self._qualified(table.name)
        ddl = _table_ddl(table)
        properties = self._properties(table.name)
        if properties.get(_DEFINITION) == _digest(ddl):
            existing = self._partitions(table.name)
            added = {
                values: path
                for values, path in partitions.items()
                if values not in existing
            }
            batch_size = int(self._spark.conf.get("spark.sql.addPartitionInBatch.size"))
            if existing <= partitions.keys() and len(added) <= batch_size:
                return [_add_partitions_sql(name, table, added)] if added else []

        sort_key = next(
            (column for column in table.sort_by if column != table.bucket_by), ""
        )
        new_properties = {
            _OWNER: _digest(self._root),
            _DEFINITION: _digest(ddl),
            _SORT_KEY: sort_key,
        }
        properties_sql = ", ".join(
            f"{to_sql_literal(key)} = {to_sql_literal(value)}"
            for key, value in new_properties.items()
        )
        staging_name = self._qualified(f"{table.name}__next")
        location = to_sql_literal(f"{self._root}/_sql/{table.name}")
        self.unregister(f"{table.name}__next")
        self._spark.sql(
            f"CREATE TABLE {staging_name} {ddl} LOCATION {location} TBLPROPERTIES ({properties_sql})"
        )
        if partitions:
            self._spark.sql(_add_partitions_sql(staging_name, table, partitions))
        return [
            *([f"DROP TABLE {name}"] if properties else []),
            f"ALTER TABLE {staging_name} RENAME TO {name}",
        ]

    def _partitions(self, name: str) -> set[tuple[str, ...]]:
        rows = self._spark.sql(f"SHOW PARTITIONS {self._qualified(name)}").collect()
        return {
            tuple(
                unquote(segment.partition("=")[2])
                for segment in row.partition.split("/")
            )
            for row in rows
        }

    def _properties(self, name: str) -> dict[str, str]:
        """Return a table's properties, or {} if it does not exist. Raises if this warehouse did not register it."""
        if not self._spark.catalog.tableExists(self._qualified(name)):
            return {}
        properties = self._described(name).get("table_properties", {})
        if properties.get(_OWNER) != _digest(self._root):
            raise ValueError(
                f"{self._qualified(name)} exists, and does not belong to the warehouse {self._root}"
            )
        return properties

    def _counts(self, name: str, column: str) -> list[int | None]:
        """Return a column's null and distinct counts from the catalog, with None for missing statistics."""
        column_stats = dict(
            self._spark.sql(
                f"DESCRIBE EXTENDED {self._qualified(name)} `{column}`"
            ).collect()
        )
        return [
            None if column_stats[key] == "NULL" else int(column_stats[key])
            for key in ("num_nulls", "distinct_count")
        ]

    def _described(self, name: str) -> dict:
        return json.loads(
            self._spark.sql(
                f"DESCRIBE EXTENDED {self._qualified(name)} AS JSON"
            ).collect()[0][0]
        )

    def _qualified(self, name: str) -> str:
        return f"`{self._database}`.`{name}`"


def _partition_columns(table: Table) -> tuple[str, ...]:
    return (*(table.part_names if table.part_by else ()), "_folder")


def _table_ddl(table: Table) -> str:
    columns = ", ".join(
        [table.ddl, *(f"`{name}` string" for name in _partition_columns(table))]
    )
    ddl = f"({columns}) USING parquet PARTITIONED BY ({_quote_columns(_partition_columns(table))})"
    if not table.bucket_by:
        return ddl
    sorted_by = f"SORTED BY ({_quote_columns(table.sort_by)})"
    return f"{ddl} CLUSTERED BY (`{table.bucket_by}`) {sorted_by} INTO {table.buckets} BUCKETS"


def _add_partitions_sql(name: str, table: Table, partitions: Partitions) -> str:
    clauses = []
    for values, path in partitions.items():
        spec = ", ".join(
            f"`{column}` = {to_sql_literal(value)}"
            for column, value in zip(_partition_columns(table), values)
        )
        clauses.append(f"PARTITION ({spec}) LOCATION {to_sql_literal(path)}")
    return f"ALTER TABLE {name} ADD {' '.join(clauses)}"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _quote_columns(columns: Iterable[str]) -> str:
    return ", ".join(f"`{column}`" for column in columns)
