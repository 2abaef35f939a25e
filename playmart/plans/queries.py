"""Named queries that build the star schema tables from a directory of datasets.

Queries that persist a table write it to a scratch warehouse and read it back.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playmart.config import Rules
from playmart.plans import dimensions, facts, star
from playmart.reports.catalog import artist_summary
from playmart.schemas import (
    ARTISTS,
    MATCHED,
    SONGPLAYS,
    SONGS,
    STAR_TABLES,
    TIME,
    UNMATCHED,
    USERS,
    Field,
)
from playmart.sources.datasets import read_catalog, read_log
from playmart.storage.scratch import create_scratch_database
from playmart.storage.warehouse import Warehouse

UNIQUE_USERS = replace(USERS, name="unique_users", sort_by=("id",), part_by=None)
UNIQUE_ARTISTS = replace(
    ARTISTS,
    name="unique_artists",
    fields=(*ARTISTS.with_scale(5).fields, Field("variants", "bigint")),
)


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct play timestamps with their calendar attributes."""
    warehouse = Warehouse.scratch(spark)
    star.StarWriter(warehouse).time(read_log(spark, data_dir))
    return warehouse.read(TIME)


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct artist records in the catalog."""
    warehouse = Warehouse.scratch(spark)
    star.StarWriter(warehouse).artists(read_catalog(spark, data_dir))
    return warehouse.read(ARTISTS)


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct song records in the catalog."""
    warehouse = Warehouse.scratch(spark)
    star.StarWriter(warehouse).songs(read_catalog(spark, data_dir))
    return warehouse.read(SONGS)


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile from each user's latest event, if that event is a play."""
    warehouse = Warehouse.scratch(spark)
    star.StarWriter(warehouse).users(read_log(spark, data_dir))
    return warehouse.read(USERS)


def dim_users_one_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one profile per user with plays, so joins neither drop nor duplicate plays."""
    return Warehouse.scratch(spark).store(
        UNIQUE_USERS, dimensions.get_latest_play_profiles(read_log(spark, data_dir))
    )


def dim_artists_one_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one record per artist id, with coordinates at full precision."""
    return Warehouse.scratch(spark).store(
        UNIQUE_ARTISTS, dimensions.unique_artists(read_catalog(spark, data_dir))
    )


def fact_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play with its time, user, session and matching song and artist."""
    warehouse = Warehouse.scratch(spark)
    songs = dimensions.build_song_dimension(read_catalog(spark, data_dir))
    star.StarWriter(warehouse).songplays(read_log(spark, data_dir), songs)
    return warehouse.read(SONGPLAYS)


def fact_songplays_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one fact per play, matched to the song with the same title and closest duration."""
    return facts.build_best_match_facts(
        read_log(spark, data_dir), read_catalog(spark, data_dir)
    )


def store_plays_by_artist(
    spark: SparkSession, data_dir: str, buckets: int = 16
) -> DataFrame:
    """Write the fact table bucketed by artist and return a per-artist summary.

    Matched facts are aggregated within their buckets, without a shuffle. Unmatched facts all
    share one bucket, so they are read as plain files to spread the scan across tasks.
    """
    warehouse = Warehouse.scratch(spark)
    songs = dimensions.build_song_dimension(read_catalog(spark, data_dir))
    star.StarWriter(warehouse, Rules(artist_buckets=buckets)).songplays(
        read_log(spark, data_dir), songs
    )
    matched_df = (
        warehouse.publish(create_scratch_database(spark))
        .read(SONGPLAYS.name)
        .where(col("matching") == MATCHED)
    )
    unmatched_df = warehouse.read(
        SONGPLAYS, star.list_fact_partitions(warehouse, UNMATCHED)
    )
    return artist_summary(matched_df).unionByName(artist_summary(unmatched_df))


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and validate all five tables, and return their row and distinct key counts."""
    warehouse = Warehouse.scratch(spark)
    star.build_star(warehouse, read_log(spark, data_dir), read_catalog(spark, data_dir))
    return star.table_counts(warehouse, STAR_TABLES)
