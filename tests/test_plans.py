"""Test the physical plan properties needed to handle large and skewed data."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from playmart.definitions import discover_queries
from playmart.operators.joins import lookup_join
from playmart.operators.sizing import repartition_if_small
from playmart.plans.dimensions import build_song_dimension
from playmart.plans.facts import build_play_facts
from playmart.sources.datasets import read_catalog, read_log
from playmart.storage.scratch import checkpoint_by

LAZY_QUERIES = [
    "attribute_anonymous_events",
    "fact_songplays_best_match",
    "latest_event_per_user",
    "listener_profiles",
    "listener_segments",
    "log_key_drift",
    "peak_concurrent_plays",
    "plays_by_artist_origin",
    "popular_times",
    "reconcile_plays_by_day",
    "top_tracks_per_location",
    "unmatched_plays_report",
    "unusual_accounts",
]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df):
    df.collect()
    return get_executed_plan(df).partition("== Initial Plan ==")[0]


@pytest.fixture
def sample(data_root, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    return str(data_root / "sf0.001")


@pytest.fixture
def tiny_partitions(configure):
    """Lower the AQE partition size thresholds so that small test data triggers skew handling."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.shuffle.partitions": "32",
        }
    )


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_avoids_python_udfs_and_cross_joins_and_force_broadcasts_only_hot_keys(
    spark, sample, many_tasks, name
):
    plan = get_executed_plan(discover_queries()[name](spark, sample))
    assert not re.search(r"EvalPython|InPandas|Cartesian|NestedLoop", plan)
    assert all(
        "_salts" in broadcast
        for broadcast in re.findall(r"BroadcastExchange.*\n(.*)", plan)
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_fact_scan_pushes_down_filters_and_prunes_columns(
    spark, sample, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    plan = get_executed_plan(
        build_play_facts(
            read_log(spark, sample), build_song_dimension(read_catalog(spark, sample))
        )
    )
    scan = next(line for line in plan.splitlines() if "listen_log" in line)
    assert all(
        predicate in scan
        for predicate in (
            "EqualTo(page,NextSong)",
            "IsNotNull(ts)",
            "IsNotNull(user_id)",
        )
    )
    assert "first_name" not in scan.partition("ReadSchema")[2]


def test_top_k_limit_is_applied_before_shuffle(spark, sample):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(discover_queries()["top_tracks_per_location"](spark, sample)),
    )


def test_lookup_join_splits_skewed_partition_between_aggregations(
    spark, tiny_partitions
):
    skewed_df = spark.range(0, 150_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS k", "xxhash64(id) AS v"
    )
    lookup_df = spark.range(10_000).selectExpr("id % 5000 AS k").groupBy("k").count()

    def aggregate_by_key(joined_df):
        return joined_df.groupBy("k").agg(F.max("v"), F.max("count"))

    assert "skew=true" not in get_final_plan(
        aggregate_by_key(skewed_df.join(lookup_df, "k", "left"))
    )
    assert "skew=true" in get_final_plan(
        aggregate_by_key(lookup_join(skewed_df, lookup_df, ["k"]))
    )


@pytest.mark.parametrize("hot_title", ["Hit", None])
def test_fact_join_distributes_hot_key_regardless_of_input_size(
    spark, data_root, many_tasks, hot_title
):
    data_dir = str(data_root / "sf0.01")
    is_hot_key = col("ts") % 3 == 0
    log_df = read_log(spark, data_dir).withColumns(
        {
            "song": when(is_hot_key, lit(hot_title)).otherwise(col("song")),
            "length": when(is_hot_key, 200).otherwise(col("length")),
        }
    )
    facts_df = build_play_facts(
        log_df, build_song_dimension(read_catalog(spark, data_dir))
    )
    partition_sizes = [
        row["count"] for row in facts_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_only_small_inputs_are_repartitioned(spark):
    assert "Exchange" in get_executed_plan(
        repartition_if_small(spark.range(0, 1000, numPartitions=1))
    )
    assert "Exchange" not in get_executed_plan(
        repartition_if_small(spark.range(10**13))
    )


@pytest.mark.parametrize("name, log_scans, shuffles", [("compare_match_rules", 1, 10)])
def test_quality_checks_stay_within_scan_and_shuffle_limits(
    spark, sample, many_tasks, name, log_scans, shuffles
):
    plan = get_executed_plan(discover_queries()[name](spark, sample))
    assert (
        plan.count("listen_log") == log_scans
        and plan.count("Exchange hashpartitioning") <= shuffles
    )


def test_count_report_scans_log_once_and_avoids_sort_merge_join(
    spark, sample, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    plan = get_executed_plan(discover_queries()["popular_times"](spark, sample))
    assert plan.count("listen_log") == 1 and "SortMergeJoin" not in plan


def test_partitioned_checkpoint_is_not_reshuffled_for_join(spark, many_tasks):
    checkpointed_df = checkpoint_by(
        spark.range(1000).withColumn("other", col("id") % 7), "id"
    )
    assert (
        get_final_plan(checkpointed_df.join(spark.range(50), "id")).count(
            "Exchange hashpartitioning"
        )
        == 1
    )
