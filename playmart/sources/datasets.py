"""Readers for the Parquet datasets used by the named queries, all stored in one folder.

listen_log       staged events, each with the ``file_day`` of its source file
song_catalog     staged catalog records
catalog_updates  later catalog records, each with a ``sent_at`` timestamp
log_lines        raw log files, one row per ``file_path`` and ``line_no``
song_files       raw song files, one ``body`` per ``file_path``
log_paths        the ``json_path`` for each ``column_no`` of the event staging table
audit_log        staged events for accounts selected for audit, with the listen_log schema
account_reviews  the staff ``verdict`` on audited accounts, one per ``user_id``
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.schemas import STG_EVENTS, STG_SONGS
from playmart.sources.files import landing_reader

_LOG_SCHEMA = f"{STG_EVENTS.with_scale(5).ddl}, file_day date"
_SCHEMAS = {
    "listen_log": _LOG_SCHEMA,
    "song_catalog": STG_SONGS.with_scale(5).ddl,
    "catalog_updates": f"{STG_SONGS.with_scale(5).ddl}, sent_at timestamp_ntz",
    "log_lines": "file_path string, line_no bigint, line string",
    "song_files": "file_path string, body string",
    "log_paths": "column_no bigint, json_path string",
    "audit_log": _LOG_SCHEMA,
    "account_reviews": "user_id bigint, reviewed_on date, verdict string",
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "listen_log")


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "song_catalog")


def stream_log(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files with the listen_log schema from a directory tree, reading each file once."""
    return landing_reader(spark, _SCHEMAS["listen_log"], files_per_batch).parquet(
        landing_dir
    )


def read_json_paths(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the JSON path of each event column, in column order."""
    num_columns = len(STG_EVENTS.fields)
    rows = (
        read_dataset(spark, data_dir, "log_paths")
        .orderBy("column_no")
        .take(num_columns + 1)
    )
    if [row.column_no for row in rows] != list(range(1, num_columns + 1)):
        raise ValueError(
            f"log_paths must hold one path for each column from 1 to {num_columns}"
        )
    return [row.json_path for row in rows]
