"""Data quality checks and audits exposed as named queries over a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.config import Rules
from playmart.operators.numbering import assign_dense_ids, with_row_positions
from playmart.operators.sizing import repartition_if_small
from playmart.plans.dimensions import build_song_dimension, build_user_dimension
from playmart.plans.star import derive_star, build_emptiness_probes
from playmart.quality import audits, raw_log
from playmart.sources.datasets import (
    read_catalog,
    read_dataset,
    read_log,
    read_json_paths,
)
from playmart.storage.scratch import spill
from playmart.storage.warehouse import Warehouse

MATCH_RULES = {
    "whole_seconds": Rules(),
    "first_song_only": Rules(match="first"),
    "nearest_second": Rules(rounding="half_up"),
    "full_precision": Rules(decimal_scale=5),
}


def reconcile_plays_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily staged plays with fact rows: rejected, unmatched, single-match or multi-match."""
    return audits.reconcile_plays(
        read_log(spark, data_dir), build_song_dimension(read_catalog(spark, data_dir))
    )


def unmatched_plays_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return played tracks that have no catalog match, with the likely reason."""
    return audits.find_unmatched_tracks(
        read_log(spark, data_dir), build_song_dimension(read_catalog(spark, data_dir))
    )


def ambiguous_song_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles and lengths that match multiple songs and cause fan-out in the fact table."""
    return audits.find_ambiguous_matches(
        read_log(spark, data_dir), build_song_dimension(read_catalog(spark, data_dir))
    )


def listeners_missing_from_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listeners excluded from the user dimension because their latest event is not a play."""
    log = read_log(spark, data_dir)
    return audits.find_missing_listeners(log, build_user_dimension(log))


def compare_match_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare unmatched and multi-match play counts across song matching rules to help choose one."""
    return audits.match_outcomes(
        read_log(spark, data_dir), read_catalog(spark, data_dir), MATCH_RULES
    )


def lost_events_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lost events per day from gaps in each session's sequence numbers."""
    return audits.lost_events(read_log(spark, data_dir))


def profile_listen_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values, skew and string lengths for every column of the staged log."""
    return audits.profile_columns(read_log(spark, data_dir))


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving and duplicate log rows per delivery day."""
    return audits.summarize_deliveries(read_log(spark, data_dir))


def quarantine_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the raw log lines that a load would reject, with the rejection reason."""
    lines = _read_raw_lines(spark, data_dir)
    json_paths = read_json_paths(spark, data_dir)
    return raw_log.store_bad_lines(Warehouse.scratch(spark), lines, json_paths).drop(
        "record"
    )


def log_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys and value types in the raw log, and whether a JSON path maps each key."""
    return raw_log.detect_schema_drift(
        _read_raw_lines(spark, data_dir), read_json_paths(spark, data_dir)
    )


def _read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw log lines, repartitioning small inputs.

    Raw lines compress tenfold in Parquet, so a single split can take minutes to parse.
    """
    return repartition_if_small(read_dataset(spark, data_dir, "log_lines"))
