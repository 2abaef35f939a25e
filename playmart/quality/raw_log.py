"""Data quality checks on raw log lines, for operators of the log collectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    concat,
    count,
    count_distinct,
    explode_outer,
    is_valid_utf8,
    isnotnull,
    left,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    size,
    substr,
    when,
)
from pyspark.sql.types import MapType, StringType

from playmart.config import DEFAULT_RULES, Rules
from playmart.plans.staging import quarantine_of
from playmart.schemas import STG_EVENTS, Table
from playmart.sources.records import (
    JSON_STRING,
    check_log_lines,
    faulty_lines,
    with_document,
)
from playmart.storage.scratch import spilled
from playmart.storage.warehouse import Warehouse

BAD_LINES = Table.of(
    "bad_log_lines", quarantine_of(STG_EVENTS).types, sort_by=("file_path", "line_no")
)


def store_bad_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    json_paths: Sequence[str],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Store and return each line that a load would reject, with its position, rejection reason and text."""
    columns = (
        "file_path",
        "line_no",
        "user_id",
        "named_user",
        "outcome",
        "column_name",
        "record",
    )
    with spilled(
        check_log_lines(lines, json_paths, rules).select(*columns)
    ) as checked_lines:
        return warehouse.store(
            BAD_LINES, faulty_lines(checked_lines, "file_path", "line_no")
        ).drop("user_id")


def detect_schema_drift(lines: DataFrame, json_paths: Sequence[str]) -> DataFrame:
    """List each top-level key and JSON type in the log, where it first appears and whether it is mapped.

    For duplicate keys in a line, the last value is used, as in a load. Values are parsed as strings,
    with every JSON string prefixed by ``s`` so that a value's first character identifies its type.
    """
    prefixed_line = regexp_replace("line", f'"({JSON_STRING[1:]})', '"s$1')
    prefixed_df = lines.select(
        "file_path", when(is_valid_utf8("line"), prefixed_line).alias("line")
    )
    documents = with_document(prefixed_df, "line", MapType(StringType(), StringType()))
    # A plain explode would make Spark infer a filter on the document and re-parse each line to evaluate it.
    members = documents.select(
        "file_path",
        explode_outer(_deduplicate_json_keys(col("document"))).alias("member"),
    )
    first_char = left("member.value", lit(1))
    json_type = (
        when(first_char.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .otherwise("number")
    )
    counts_per_file = (
        members.where(isnotnull("member"))
        .groupBy(
            substr("member.key", lit(2)).alias("json_key"),
            json_type.alias("json_type"),
            "file_path",
        )
        .agg(count("*").alias("lines"))
    )
    return (
        counts_per_file.groupBy("json_key", "json_type")
        .agg(
            F.sum("lines").alias("lines"),
            count_distinct("file_path").alias("files"),
            F.min("file_path").alias("first_file"),
        )
        .withColumn(
            "mapped", concat(lit("$['"), "json_key", lit("']")).isin(list(json_paths))
        )
    )


def _deduplicate_json_keys(document: Column) -> Column:
    """Return the entries of a parsed JSON object, keeping the last occurrence of each key."""
    keys = map_keys(document)
    entries = map_entries(document)
    deduplicated = F.filter(
        entries,
        lambda entry, index: ~array_contains(
            F.slice(keys, index + 2, size(keys)), entry["key"]
        ),
    )
    return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
        deduplicated
    )
