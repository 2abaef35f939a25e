"""Reports exposed as named queries over a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.plans.dimensions import (
    build_artist_dimension,
    build_song_dimension,
    build_user_dimension,
)
from playmart.plans.facts import (
    count_matched_plays,
    build_play_facts,
    build_facts_without_song_columns,
)
from playmart.reports import audience, catalog, charts, exports, retention, traffic
from playmart.sources.datasets import read_catalog, read_log
from playmart.storage.warehouse import Warehouse


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played songs."""
    songs = build_song_dimension(read_catalog(spark, data_dir))
    return charts.most_played_songs(
        count_matched_plays(read_log(spark, data_dir), songs), songs
    )


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played artists."""
    catalog_df = read_catalog(spark, data_dir)
    song_plays = count_matched_plays(
        read_log(spark, data_dir), build_song_dimension(catalog_df)
    )
    return charts.most_played_artists(song_plays, build_artist_dimension(catalog_df))


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listeners and plays by location, by level, by gender and by all three."""
    return audience.segments(
        _load_facts_without_song_columns(spark, data_dir),
        build_user_dimension(read_log(spark, data_dir)),
    )


def popular_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays by hour of day, by weekday and by both."""
    return traffic.busy_times(_load_facts_without_song_columns(spark, data_dir))


def top_tracks_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most played tracks per location, including tracks missing from the catalog."""
    return charts.top_tracks_by_location(read_log(spark, data_dir))


def weekly_artist_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top 20 artists by listeners, with their previous week's rank and weeks on the chart."""
    return charts.weekly_chart(read_log(spark, data_dir))


def plays_by_release_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays by subscription level and release decade."""
    songs = build_song_dimension(read_catalog(spark, data_dir))
    return catalog.count_plays_by_decade(
        count_matched_plays(read_log(spark, data_dir), songs, "level")
    )


def catalog_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the full catalog by play count to show how plays concentrate in the top songs."""
    songs = build_song_dimension(read_catalog(spark, data_dir))
    return catalog.long_tail(
        count_matched_plays(read_log(spark, data_dir), songs), songs
    )


def plays_by_artist_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays by artist location on a ten-degree latitude/longitude grid."""
    return catalog.artist_origins(
        _load_facts(spark, data_dir), read_catalog(spark, data_dir)
    )


def latest_event_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest event, including ties."""
    return audience.last_events(read_log(spark, data_dir))


def listener_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per listener with activity and artist diversity metrics."""
    return audience.profiles(read_log(spark, data_dir))


def rolling_active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, 7-day and 28-day active listeners for every calendar day."""
    return retention.rolling_active(read_log(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly listener retention for cohorts defined by week of first play."""
    return retention.cohorts(read_log(spark, data_dir))


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's longest streak of consecutive days with a play, and their longest gap."""
    return retention.streaks(read_log(spark, data_dir))


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count free listeners who view the upgrade page and then subscribe, with the median time to convert."""
    return retention.funnel(read_log(spark, data_dir))


def plays_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly plays, listeners and error rate by device class."""
    return traffic.devices(read_log(spark, data_dir))


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent plays per hour for capacity planning."""
    return traffic.hourly_peaks(read_log(spark, data_dir))


def export_wide_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the fact table and its dimensions as one denormalized table for analysts."""
    log = read_log(spark, data_dir)
    catalog_df = read_catalog(spark, data_dir)
    wide_df = exports.wide_plays(
        log,
        build_song_dimension(catalog_df),
        build_artist_dimension(catalog_df),
        build_user_dimension(log),
    )
    return Warehouse.scratch(spark).store(exports.WIDE_PLAYS, wide_df)


def _load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_play_facts(
        read_log(spark, data_dir), build_song_dimension(read_catalog(spark, data_dir))
    )


def _load_facts_without_song_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_facts_without_song_columns(
        read_log(spark, data_dir), build_song_dimension(read_catalog(spark, data_dir))
    )
