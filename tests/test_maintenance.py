"""Test that maintenance jobs are idempotent and preserve existing data."""

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit, raise_error

from playmart import Batch
from playmart.maintenance import appends, daily_totals, rematch, upserts
from playmart.plans.dimensions import build_song_dimension
from playmart.plans.star import append_songplays
from playmart.schemas import SONGPLAYS
from tests.support import (
    make_arrow_table,
    collect_multiset,
    make_catalog_df,
    to_epoch,
    make_event,
    make_log_df,
    song,
)

JANUARY = date(2021, 1, 1)
FEBRUARY = date(2021, 2, 1)


def create_updates_df(spark, rows):
    return spark.createDataFrame(make_arrow_table("catalog_updates", rows)).withColumn(
        "sent_at", col("sent_at").cast("timestamp_ntz")
    )


def test_append_months_preserves_existing_ids_and_skips_loaded_months(spark, warehouse):
    log_df = make_log_df(
        spark,
        [
            make_event(ts=n, file_day=day)
            for n, day in enumerate([JANUARY, date(2021, 1, 31), FEBRUARY])
        ]
        + [make_event(ts=None)],
    )
    songs_df = build_song_dimension(make_catalog_df(spark, [song()]))
    assert appends.append_months(warehouse, log_df, songs_df, [JANUARY]) == [JANUARY]
    january_rows = collect_multiset(warehouse.read(SONGPLAYS))
    assert appends.append_months(
        warehouse, log_df, songs_df, appends.list_delivery_months(log_df)
    ) == [FEBRUARY]
    assert collect_multiset(warehouse.read(SONGPLAYS).where("id < 2")) == january_rows
    assert collect_multiset(
        warehouse.read(SONGPLAYS).where("id >= 2"), "id"
    ) == Counter([(2,)])
    assert warehouse.read("songplays_rejected").count() == 1


def test_ids_continue_after_directly_appended_rows(spark, warehouse):
    songs_df = build_song_dimension(make_catalog_df(spark, [song()]))
    append_songplays(
        warehouse, make_log_df(spark, [make_event()]), songs_df, Batch("first")
    )
    warehouse.append(SONGPLAYS, warehouse.read(SONGPLAYS).withColumn("id", lit(41)))
    append_songplays(
        warehouse, make_log_df(spark, [make_event()]), songs_df, Batch("second")
    )
    assert collect_multiset(warehouse.read(SONGPLAYS), "id") == Counter(
        [(0,), (41,), (42,)]
    )


def test_merge_users_ignores_stale_and_duplicate_plays(spark, warehouse):
    upserts.merge_users(
        warehouse,
        make_log_df(
            spark, [make_event(ts=50, level="paid"), make_event(user_id=2, ts=50)]
        ),
    )
    updates_df = make_log_df(
        spark,
        [
            make_event(ts=10, level="free"),
            make_event(user_id=2, ts=60, level="paid"),
            make_event(user_id=3, level=None),
        ],
    )
    merged_rows = collect_multiset(
        upserts.merge_users(warehouse, updates_df), "id", "level", "action"
    )
    assert merged_rows == Counter(
        [(1, "paid", "unchanged"), (2, "paid", "updated"), (3, None, "inserted")]
    )
    assert collect_multiset(
        upserts.merge_users(warehouse, updates_df), "id", "level", "action"
    ) == Counter((user_id, level, "unchanged") for user_id, level, _ in merged_rows)


def test_merge_songs_ignores_stale_and_duplicate_records(spark, warehouse):
    upserts.merge_songs(warehouse, make_catalog_df(spark, [song(), song(song_id="S2")]))
    newer_df = create_updates_df(
        spark,
        [
            song(year=2005, sent_at=datetime(2021, 2, 9)),
            song(title=None, sent_at=datetime(2021, 2, 10)),
        ],
    )
    older_df = create_updates_df(spark, [song(year=1990, sent_at=datetime(2021, 2, 2))])
    for updates_df, action in [
        (newer_df, "updated"),
        (newer_df, "unchanged"),
        (older_df, "unchanged"),
    ]:
        merged_df = upserts.merge_songs(warehouse, updates_df)
        assert collect_multiset(merged_df, "id", "year", "action") == Counter(
            [("S1", 2005, action), ("S2", 2001, "untouched")]
        )
    assert collect_multiset(warehouse.read("current_songs_rejected"), "rule") == {
        ("title is null",): 1
    }


def test_failed_merge_leaves_dimension_readable(spark, warehouse):
    upserts.merge_users(warehouse, make_log_df(spark, [make_event()]))
    with pytest.raises(Exception, match="lost"):
        upserts.merge_users(
            warehouse,
            make_log_df(spark, [make_event(user_id=2)]).withColumn(
                "level", raise_error("lost").cast("string")
            ),
        )
    assert collect_multiset(warehouse.read(upserts.CURRENT_USERS), "id") == Counter(
        [(1,)]
    )


def test_rematch_preserves_ids_and_matched_partition_files(spark, warehouse):
    log_df = make_log_df(
        spark,
        [
            make_event(ts=n, song=title, length=200.5)
            for n, title in enumerate(["Tin Roof", "New", "Newer", None])
        ],
    )
    rematch.write_rematchable_plays(
        warehouse, log_df, build_song_dimension(make_catalog_df(spark, [song()]))
    )
    table = rematch.REMATCHABLE_PLAYS
    original_ids = collect_multiset(warehouse.read(table), "id", "start_time")
    original_files = warehouse.read(table, parts=[rematch.MATCHED]).inputFiles()

    for new_songs in (
        [
            song(song_id="S3", title="New"),
            song(song_id="S2", title="New"),
            song(song_id="S0"),
        ],
        [song(song_id="S4", title="Newer")],
    ):
        rematch.rematch_plays(
            warehouse, build_song_dimension(make_catalog_df(spark, new_songs))
        )
    assert [
        row.song_id for row in warehouse.read(table).orderBy("start_time").collect()
    ] == ["S1", "S2", "S4", None]
    assert collect_multiset(warehouse.read(table), "id", "start_time") == original_ids
    assert warehouse.read(table, parts=[rematch.MATCHED]).inputFiles() == original_files


def test_daily_totals_batch_is_idempotent_and_rewrites_only_affected_partitions(
    spark, warehouse
):
    day_starts = [to_epoch(f"2021-01-0{n}") for n in (1, 2, 3)]
    daily_totals.apply_daily_totals_batch(
        warehouse,
        make_log_df(
            spark,
            [make_event(ts=day_starts[0]), make_event(ts=day_starts[1], length=1.5)],
        ),
        Batch("first"),
    )
    original_files = warehouse.read(
        daily_totals.DAILY_TOTALS, parts=[JANUARY]
    ).inputFiles()
    late_events_df = make_log_df(
        spark,
        [
            make_event(ts=day_starts[1] + 5, length=2),
            make_event(ts=day_starts[2], user_id=None),
        ],
    )

    assert daily_totals.apply_daily_totals_batch(
        warehouse, late_events_df, Batch("second")
    ) == [date(2021, 1, 2), date(2021, 1, 3)]
    assert (
        daily_totals.apply_daily_totals_batch(
            warehouse, late_events_df, Batch("second")
        )
        == []
    )
    assert collect_multiset(
        warehouse.read(daily_totals.DAILY_TOTALS), "plays", "listeners", "seconds"
    ) == Counter([(1, 1, 0), (2, 1, 3.5), (1, 0, 0)])
    assert (
        warehouse.read(daily_totals.DAILY_TOTALS, parts=[JANUARY]).inputFiles()
        == original_files
    )


def test_next_batch_recovers_interrupted_refresh(spark, warehouse, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse, "replace_parts", lambda *_: 1 / 0)
        daily_totals.apply_daily_totals_batch(
            warehouse,
            make_log_df(spark, [make_event(ts=to_epoch("2021-01-01"))]),
            Batch("first"),
        )
    assert daily_totals.apply_daily_totals_batch(
        warehouse,
        make_log_df(spark, [make_event(ts=to_epoch("2021-02-01"))]),
        Batch("second"),
    ) == [JANUARY, FEBRUARY]
