"""Model entry points, exposed as named queries over a dataset directory.

The default dates hold out the end of the log, so each result can be evaluated against later events.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from playmart.functions.time import day_start_epoch
from playmart.models import (
    accounts,
    forecast,
    habits,
    misuse,
    propensity,
    recommendations,
    release_year,
)
from playmart.sources.datasets import read_catalog, read_dataset, read_log


def recommend_tracks(
    spark: SparkSession, data_dir: str, as_of: date = date(2021, 1, 11)
) -> DataFrame:
    """Recommend ten unplayed tracks per listener, based on plays before ``as_of``."""
    return recommendations.recommend(
        read_log(spark, data_dir).where(col("ts") < day_start_epoch(as_of))
    )


def predict_lapse(
    spark: SparkSession, data_dir: str, as_of: date = date(2021, 1, 4)
) -> DataFrame:
    """Predict each listener's probability of having no plays in the next four weeks."""
    return propensity.score_lapse_risk(
        read_log(spark, data_dir), day_start_epoch(as_of)
    )


def predict_upgrade(
    spark: SparkSession, data_dir: str, as_of: date = date(2021, 1, 4)
) -> DataFrame:
    """Predict each free-tier listener's probability of subscribing in the next four weeks."""
    return propensity.score_upgrade_propensity(
        read_log(spark, data_dir), day_start_epoch(as_of)
    )


def forecast_hourly_plays(
    spark: SparkSession, data_dir: str, as_of: date = date(2021, 1, 25)
) -> DataFrame:
    """Forecast one week of hourly plays, alongside the actuals and the previous week's counts."""
    return forecast.build_hourly_forecast(
        read_log(spark, data_dir), day_start_epoch(as_of)
    )


def cluster_listening_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listeners into four clusters by their listening hours."""
    return habits.cluster_listeners(read_log(spark, data_dir))


def estimate_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate release years for undated songs and for a test set of dated songs whose id ends in 0 or 1."""
    held_out = col("song_id").endswith("0") | col("song_id").endswith("1")
    return release_year.estimate_years(read_catalog(spark, data_dir), held_out)


def unusual_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every account: flagged if usage is implausible for one person, suspected if it looks shared or scripted."""
    return accounts.compute_account_signals(read_log(spark, data_dir))


def review_account_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often audited accounts are flagged or suspected, per staff verdict (true and false positives)."""
    signals = accounts.compute_account_signals(
        read_dataset(spark, data_dir, "audit_log")
    )
    return misuse.compare_flags_to_reviews(
        signals, read_dataset(spark, data_dir, "account_reviews")
    )


def classify_account_misuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each account's probability of being shared or scripted, training on 75% of the audited accounts."""
    events = read_log(spark, data_dir).unionByName(
        read_dataset(spark, data_dir, "audit_log")
    )
    held_out = pmod(xxhash64("user_id"), lit(4)) == 0
    reviews = read_dataset(spark, data_dir, "account_reviews")
    return misuse.classify_accounts(
        accounts.compute_account_signals(events), reviews, held_out
    )
