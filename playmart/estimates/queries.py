"""Named queries for approximate aggregation and sampling over a folder of datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.estimates import sampling, sketches
from playmart.sources.datasets import read_log
from playmart.storage.warehouse import Warehouse


def approx_listeners_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listeners per artist with HyperLogLog."""
    return sketches.estimate_artist_audiences(read_log(spark, data_dir))


def approx_listeners_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily listener sketches and roll them up to longer periods without rescanning the log."""
    warehouse = Warehouse.scratch(spark)
    sketches.append_daily_audience(warehouse, read_log(spark, data_dir))
    return sketches.roll_up_audience(warehouse.read(sketches.DAILY_AUDIENCE))


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 session duration per week."""
    return sketches.estimate_session_quantiles(read_log(spark, data_dir))


def approx_heavy_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracks with at least 0.5% of all plays using a frequent-items sketch."""
    return sketches.find_heavy_hitter_tracks(read_log(spark, data_dir))


def sample_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a deterministic 10% stratified sample of free and paid listeners, with all their events."""
    events = read_log(spark, data_dir)
    return sampling.write_sample(
        Warehouse.scratch(spark), events, sampling.sample_listeners_by_stratum(events)
    )
