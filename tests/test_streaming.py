"""Tests that streaming jobs match batch results despite late data and restarts."""

import json
import os
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from playmart import Warehouse
from playmart.plans.star import StarWriter
from playmart.schemas import SONGPLAYS
from playmart.sources.datasets import stream_log
from playmart.streaming import loads, summaries
from playmart.streaming.runner import start_stream
from tests.support import (
    make_arrow_table,
    at,
    collect_multiset,
    make_catalog_df,
    to_epoch,
    make_event,
    files_by_partition,
    measured,
    song,
)

# Weekly partitions start on Thursday, so rows around this timestamp span two partitions.
BOUNDARY_EPOCH = to_epoch("2021-01-07")


@pytest.fixture
def replay(spark, warehouse, tmp_path):
    """Run a job once per input batch, simulating a crash before the first checkpoint commit."""

    def run(job, *batches):
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()
        for batch_index, rows in enumerate(batches):
            pq.write_table(
                make_arrow_table("listen_log", rows),
                landing_dir / f"{batch_index}.parquet",
            )
            job(
                Warehouse(spark, warehouse.root), stream_log(spark, str(landing_dir))
            ).awaitTermination()
            if batch_index == 0:
                delete_checkpoint_commits(warehouse)

    return run


def delete_checkpoint_commits(warehouse):
    for commit_file in Path(urlparse(warehouse.root).path).glob("_streams/*/commits/*"):
        commit_file.unlink()


def test_songplays_are_appended_with_contiguous_ids(spark, warehouse, replay):
    StarWriter(warehouse).songs(make_catalog_df(spark, [song()]))
    matched = make_event(song="Tin Roof", length=200.9)
    replay(
        loads.feed_songplays,
        [matched, make_event(user_id=None)],
        [matched, make_event(song="Other", length=200)],
    )
    assert collect_multiset(warehouse.read(SONGPLAYS), "song_id") == {
        ("S1",): 2,
        (None,): 1,
    }
    assert collect_multiset(warehouse.read(SONGPLAYS), "id") == Counter(
        [(0,), (1,), (2,)]
    )
    assert collect_multiset(warehouse.read("songplays_rejected"), "rule") == Counter(
        [("user_id is null",)]
    )


def test_deduplication_is_null_safe_and_drops_late_duplicates(warehouse, replay):
    event = make_event(ts=BOUNDARY_EPOCH, user_id=None, song=None)
    replay(
        loads.pass_plays_once,
        [event, event],
        [make_event(ts=BOUNDARY_EPOCH * 2)],
        [{**event, "level": "paid"}, make_event(ts=5)],
    )
    assert collect_multiset(
        warehouse.read(loads.DISTINCT_PLAYS), "start_time"
    ) == Counter((at(ts),) for ts in (BOUNDARY_EPOCH, BOUNDARY_EPOCH * 2, 5))


def test_user_upserts_and_deletes_ignore_stale_events(warehouse, replay):
    replay(
        loads.track_users,
        [make_event(user_id=user_id, ts=10) for user_id in (1, 2, 3, 4)],
        [
            make_event(user_id=1, ts=20, level="paid"),
            make_event(user_id=2, ts=20, page=None),
            make_event(user_id=3, ts=10, level="paid"),
        ],
        [make_event(user_id=2, ts=15), make_event(user_id=4, ts=5, level="paid")],
    )
    assert collect_multiset(loads.read_live_users(warehouse), "id", "level") == Counter(
        [(1, "paid"), (3, "free"), (3, "paid"), (4, "free")]
    )


def test_late_play_updates_hourly_aggregate(warehouse, replay):
    replay(
        summaries.total_hours,
        [
            make_event(ts=BOUNDARY_EPOCH - 1, length=1.25),
            make_event(ts=BOUNDARY_EPOCH - 2, level=None),
        ],
        [make_event(ts=BOUNDARY_EPOCH + 90 * 86400)],
        [
            make_event(ts=BOUNDARY_EPOCH - 3600, length=2),
            make_event(ts=BOUNDARY_EPOCH - 9, level=None),
        ],
    )
    assert collect_multiset(warehouse.read(summaries.HOURLY_PLAYS)) == Counter(
        [
            (at(BOUNDARY_EPOCH - 3600), "free", 2, 3.25),
            (at(BOUNDARY_EPOCH - 3600), None, 2, 0),
            (at(BOUNDARY_EPOCH + 90 * 86400), "free", 1, 0),
        ]
    )


def test_late_play_merges_adjacent_sessions(warehouse, replay):
    batch_timestamps = [
        [BOUNDARY_EPOCH - 1800, BOUNDARY_EPOCH + 1800, BOUNDARY_EPOCH + 3601],
        [],
        [BOUNDARY_EPOCH, BOUNDARY_EPOCH],
    ]
    replay(
        summaries.follow_spells,
        *([make_event(ts=ts) for ts in batch] for batch in batch_timestamps),
    )
    assert collect_multiset(warehouse.read(summaries.LISTENING_SESSIONS)) == Counter(
        [
            (1, at(BOUNDARY_EPOCH - 1800), at(BOUNDARY_EPOCH + 1800), 4),
            (1, at(BOUNDARY_EPOCH + 3601), at(BOUNDARY_EPOCH + 3601), 1),
        ]
    )


def test_late_plays_rerank_only_affected_windows(warehouse, replay):
    on_time = make_event(ts=BOUNDARY_EPOCH, artist="Oda", song="b")
    late = make_event(ts=BOUNDARY_EPOCH - 1, artist="Oda", song="a")
    replay(
        lambda *args: summaries.chart_trends(*args, k=1),
        [on_time, on_time, late],
        [late, late],
    )
    assert collect_multiset(
        warehouse.read(summaries.TRENDING), "window_start", "song", "plays"
    ) == Counter(
        [
            (at(BOUNDARY_EPOCH), "b", 2),
            *((at(BOUNDARY_EPOCH - hours * 3600), "a", 3) for hours in (6, 12, 18, 24)),
        ]
    )


def test_dropped_trending_table_is_rebuilt_without_double_counting(
    spark, warehouse, replay, tmp_path
):
    replay(
        summaries.chart_trends, [make_event(ts=BOUNDARY_EPOCH, artist="Oda", song="a")]
    )
    warehouse.drop(summaries.TRENDING)
    summaries.chart_trends(
        warehouse, stream_log(spark, str(tmp_path / "landing"))
    ).awaitTermination()
    assert collect_multiset(warehouse.read(summaries.TRENDING), "plays") == {(1,): 4}


def test_late_advert_replaces_unmatched_upgrade_row(warehouse, replay):
    upgrades = [
        make_event(page="SubmitUpgrade", ts=BOUNDARY_EPOCH + 10, user_id=user_id)
        for user_id in (1, 1, 2)
    ]
    adverts = [
        make_event(page="Advert", ts=BOUNDARY_EPOCH + 10 - seconds_before)
        for seconds_before in (3600, 3600, 3601, 11)
    ]
    replay(summaries.link_adverts, upgrades, adverts)
    assert collect_multiset(
        warehouse.read(summaries.ADVERTS_BEFORE_UPGRADE), "user_id", "advert_time"
    ) == Counter(
        [(1, at(BOUNDARY_EPOCH - 3590)), (1, at(BOUNDARY_EPOCH - 1)), (2, None)]
    )


def test_adaptive_execution_is_enabled_in_micro_batches(warehouse, replay):
    plans = []

    def capture_plan(batch_df, batch):
        plans.append(
            batch_df.groupBy("song")
            .count()
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    replay(
        lambda job_warehouse, events_df: start_stream(
            job_warehouse, SONGPLAYS, events_df, capture_plan
        ),
        [make_event()],
    )
    assert plans[0].startswith("AdaptiveSparkPlan")


@pytest.fixture
def feed(spark, warehouse, tmp_path):
    """Write one input batch, run a job on all available data, and return its metrics."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run(job, rows, **options):
        pq.write_table(
            make_arrow_table("listen_log", rows),
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
        )
        with measured(spark) as metrics:
            job(
                warehouse, stream_log(spark, str(landing_dir)), **options
            ).awaitTermination()
        return metrics

    return run


def test_sparse_user_updates_write_only_changed_rows(warehouse, feed, many_tasks):
    feed(
        loads.track_users,
        [make_event(user_id=user_id, ts=100) for user_id in range(2000)],
    )
    files_before = set(warehouse.read(loads.USER_CHANGES).inputFiles())
    stale_events = [
        make_event(user_id=user_id, ts=50, level="paid")
        for user_id in range(1, 2000, 100)
    ]
    metrics = feed(
        loads.track_users,
        stale_events
        + [
            make_event(user_id=user_id, ts=200, level="paid")
            for user_id in range(0, 2000, 100)
        ],
    )

    assert files_before < set(warehouse.read(loads.USER_CHANGES).inputFiles())
    assert (
        warehouse.read(loads.USER_CHANGES).count() == 2020
        and metrics["written"] <= 2 * 20
        and metrics["read"] < 300
    )
    users = collect_multiset(loads.read_live_users(warehouse))
    assert collect_multiset(loads.read_live_users(warehouse), "level") == {
        ("paid",): 20,
        ("free",): 1980,
    }

    feed(loads.track_users, stale_events, fold_after=2)
    assert (
        warehouse.read(loads.USER_CHANGES).count() == 2000
        and collect_multiset(loads.read_live_users(warehouse)) == users
    )


def test_batch_with_late_play_reads_and_overwrites_only_affected_partitions(
    warehouse, feed, many_tasks
):
    timestamps = [BOUNDARY_EPOCH + 9000 + week * 604_800 for week in range(12)]
    first_week = BOUNDARY_EPOCH // 604_800
    feed(
        summaries.follow_spells,
        [
            make_event(user_id=user_id, ts=ts)
            for user_id in range(200)
            for ts in timestamps
        ],
    )
    files_before = files_by_partition(warehouse, summaries.LISTENING_SESSIONS)
    metrics = feed(
        summaries.follow_spells,
        [
            make_event(user_id=7, ts=timestamps[0] + 1),
            make_event(user_id=9, ts=timestamps[-1] + 1),
        ],
    )

    overwritten = [
        partition
        for partition, files in files_by_partition(
            warehouse, summaries.LISTENING_SESSIONS
        ).items()
        if files != files_before[partition]
    ]
    assert (
        overwritten
        == [f"{first_week}_{first_week}", f"{first_week + 11}_{first_week + 11}"]
        and metrics["read"] < 3 * 200
    )
    assert collect_multiset(warehouse.read(summaries.LISTENING_SESSIONS), "plays") == {
        (1,): 2398,
        (2,): 2,
    }


def test_late_play_is_counted_in_multi_week_session(warehouse, feed):
    timestamps = range(BOUNDARY_EPOCH - 1800, BOUNDARY_EPOCH + 3 * 604_800, 1800)
    feed(summaries.follow_spells, [make_event(ts=ts) for ts in timestamps])
    feed(summaries.follow_spells, [make_event(ts=BOUNDARY_EPOCH + 100_000)])
    assert collect_multiset(warehouse.read(summaries.LISTENING_SESSIONS)) == {
        (1, at(timestamps[0]), at(timestamps[-1]), len(timestamps) + 1): 1
    }


def test_only_late_plays_are_deduplicated_against_stored_rows(
    warehouse, feed, many_tasks
):
    old_events, new_events = (
        [make_event(ts=BOUNDARY_EPOCH + start + offset) for offset in range(1000)]
        for start in (0, 1000)
    )
    feed(loads.pass_plays_once, old_events)
    late_events = [
        old_events[0],
        old_events[-1],
        {**old_events[-1], "song": "Other"},
        {**old_events[5], "user_id": None},
    ]
    metrics = feed(loads.pass_plays_once, [*new_events, *late_events, new_events[0]])

    stored_rows = collect_multiset(warehouse.read(loads.DISTINCT_PLAYS))
    assert (
        len(stored_rows) == stored_rows.total() == 2002 and metrics["shuffled"] < 2200
    )


def test_play_counts_are_shuffled_once_for_all_sliding_windows(
    warehouse, feed, many_tasks
):
    events = [
        make_event(ts=BOUNDARY_EPOCH, artist="Oda", song=f"{i:04}") for i in range(1000)
    ]
    metrics = feed(
        summaries.chart_trends, [*events, {**events[7], "ts": BOUNDARY_EPOCH - 1}], k=1
    )

    window_starts = [at(BOUNDARY_EPOCH - hours * 3600) for hours in (0, 6, 12, 18, 24)]
    top_songs = [("0000", 1), ("0007", 2), ("0007", 2), ("0007", 2), ("0007", 1)]
    expected = Counter(
        (start, *top_song) for start, top_song in zip(window_starts, top_songs)
    )
    assert (
        collect_multiset(
            warehouse.read(summaries.TRENDING), "window_start", "song", "plays"
        )
        == expected
    )
    assert metrics["shuffled"] < 3200
