"""Compare approximate query results with exact results."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import length

from playmart import Batch
from playmart.estimates import queries, sampling, sketches
from tests.support import (
    collect_multiset,
    create_duckdb_connection,
    make_event,
    make_log_df,
)

PLAYS_FROM_CLAUSE = "listen_log WHERE page = 'NextSong'"
DAY = "(DATE '1970-01-01' + (ts // 86400)::INT)"


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return str(data_root / "sf0.01") if request.param == "sample" else awkward_dir


def generate_plays(spark, num_rows, **column_exprs):
    """Generate plays in Spark, overriding or adding columns with SQL expressions over ``id``."""
    default_exprs = {
        "page": "'NextSong'",
        "level": "'free'",
        "artist": "'Oda'",
        "ts": "0L",
        "user_id": "id",
        "session_id": "id",
    }
    return spark.range(0, num_rows, numPartitions=6).selectExpr(
        *(f"{sql} AS {name}" for name, sql in {**default_exprs, **column_exprs}.items())
    )


def test_approx_listeners_per_artist_is_within_tolerance(spark, data_dir):
    sql = f"""SELECT artist, count(*), count(DISTINCT user_id)
        FROM {PLAYS_FROM_CLAUSE} AND artist IS NOT NULL AND user_id IS NOT NULL GROUP BY 1"""
    exact = {
        artist: counts
        for artist, *counts in create_duckdb_connection(data_dir).sql(sql).fetchall()
    }
    estimated = queries.approx_listeners_per_artist(spark, data_dir).collect()
    assert {row.artist: row.plays for row in estimated} == {
        artist: plays for artist, (plays, _) in exact.items()
    }
    assert all(
        abs(row.listeners - exact[row.artist][1]) <= max(1, 0.05 * exact[row.artist][1])
        for row in estimated
    )


def test_large_audience_estimate_is_within_three_percent(spark):
    (row,) = sketches.estimate_artist_audiences(
        generate_plays(spark, 600_000, user_id="id % 200000")
    ).collect()
    assert (row.plays, row.listeners) == (600_000, pytest.approx(200_000, rel=0.03))


def test_approx_listeners_rollup_is_within_tolerance(spark, data_dir):
    period_starts = {
        "day": DAY,
        "week": f"date_trunc('week', {DAY})",
        "month": f"date_trunc('month', {DAY})",
        "all": "NULL",
    }
    sql = " UNION ALL ".join(
        f"SELECT '{period}', {start}::DATE, level, count(*), count(DISTINCT user_id) "
        f"FROM {PLAYS_FROM_CLAUSE} AND user_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL"
        for period, start in period_starts.items()
    )
    exact = {
        row[:3]: row[3:]
        for row in create_duckdb_connection(data_dir).sql(sql).fetchall()
    }
    estimated = {
        row[:3]: row[3:]
        for row in queries.approx_listeners_rollup(spark, data_dir).collect()
    }
    assert estimated == {
        key: (plays, pytest.approx(listeners, rel=0.06, abs=2))
        for key, (plays, listeners) in exact.items()
    }


def test_sketches_from_two_batches_merge_and_have_bounded_size(spark, warehouse):
    for batch_number, user_id_expr in enumerate(["id", "id + 50000"]):
        sketches.append_daily_audience(
            warehouse,
            generate_plays(spark, 100_000, user_id=user_id_expr),
            Batch("feed", batch_number),
        )
    sketches_df = warehouse.read(sketches.DAILY_AUDIENCE)
    register_bytes, header_bytes = 2**14, 40
    assert collect_multiset(sketches_df, length("listeners")) == {
        (register_bytes + header_bytes,): 2
    }
    assert [row[3:] for row in sketches.roll_up_audience(sketches_df).collect()] == [
        (200_000, pytest.approx(150_000, rel=0.03))
    ] * 4


def test_approx_session_quantiles_are_within_rank_error(spark, data_dir):
    sql = f"""SELECT date_trunc('week', start)::DATE, list(span ORDER BY span) FROM (
        SELECT min({DAY}) AS start, max(ts) - min(ts) AS span FROM listen_log
        WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL
        GROUP BY user_id, session_id) GROUP BY 1"""
    exact = dict(create_duckdb_connection(data_dir).sql(sql).fetchall())
    estimated = queries.approx_session_quantiles(spark, data_dir).collect()
    assert {row.week: row.sessions for row in estimated} == {
        week: len(durations) for week, durations in exact.items()
    }
    for row in estimated:
        for value, quantile in zip((row.p50, row.p90, row.p99), (0.5, 0.9, 0.99)):
            ranks = [
                rank
                for rank, duration in enumerate(exact[row.week], 1)
                if duration == value
            ]
            assert (
                min(abs(rank - quantile * row.sessions) for rank in ranks)
                <= 0.005 * row.sessions + 1
            )


def assert_heavy_hitters(result_rows, exact_counts):
    total = sum(exact_counts.values())
    estimated_counts = {(row.artist, row.song): row.plays for row in result_rows}
    assert {row.total_plays for row in result_rows} == {total}
    assert {
        track for track, plays in exact_counts.items() if plays >= 0.005 * total
    } <= set(estimated_counts)
    assert all(
        exact_counts[track] >= 0.004 * total
        and abs(plays - exact_counts[track]) <= 0.001 * total
        for track, plays in estimated_counts.items()
    )


def test_approx_heavy_tracks_are_within_error_bounds(spark, data_dir):
    sql = f"SELECT artist, song FROM {PLAYS_FROM_CLAUSE} AND artist IS NOT NULL AND song IS NOT NULL"
    assert_heavy_hitters(
        queries.approx_heavy_tracks(spark, data_dir).collect(),
        Counter(create_duckdb_connection(data_dir).sql(sql).fetchall()),
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    log_df = generate_plays(
        spark,
        400_000,
        song="CASE WHEN id % 2 = 0 THEN string(id) ELSE concat('\"hit\" ', int(sqrt(id % 19997))) END",
    )
    assert_heavy_hitters(
        sketches.find_heavy_hitter_tracks(log_df).collect(),
        collect_multiset(log_df, "artist", "song"),
    )


def test_stratified_sample_has_exact_quotas_and_event_counts(spark, data_dir):
    sql = """SELECT user_id, if(bool_or(page = 'NextSong' AND level = 'paid'), 'paid', 'free'), count(*)
        FROM listen_log WHERE user_id IS NOT NULL GROUP BY 1 HAVING bool_or(page = 'NextSong')"""
    listeners = create_duckdb_connection(data_dir).sql(sql).fetchall()
    stratum_sizes = Counter(stratum for _, stratum, _ in listeners)
    sampled_rows = queries.sample_listeners(spark, data_dir).collect()
    assert {row[:3] for row in sampled_rows} <= set(listeners)
    assert Counter((row.stratum, row.weight) for row in sampled_rows) == {
        (stratum, size / math.ceil(size / 10)): math.ceil(size / 10)
        for stratum, size in stratum_sizes.items()
    }


def test_sampling_is_not_biased_by_row_order_activity_or_id_range(spark, many_tasks):
    events = [make_event(user_id=user_id) for user_id in range(2000)]
    sampled_ids = collect_multiset(
        sampling.sample_listeners_by_stratum(make_log_df(spark, events)), "user_id"
    )
    assert (
        collect_multiset(
            sampling.sample_listeners_by_stratum(
                make_log_df(spark, events[::-1] + events[:50] * 9).repartition(3)
            ),
            "user_id",
        )
        == sampled_ids
    )
    assert 75 < sum(user_id < 1000 for (user_id,) in sampled_ids) < 125
    assert (
        collect_multiset(
            sampling.sample_listeners_by_stratum(make_log_df(spark, events), seed=1),
            "user_id",
        )
        != sampled_ids
    )
