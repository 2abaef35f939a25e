"""Tests that compare query output with results calculated by hand, independently of the queries' SQL."""

from datetime import date, timedelta

import pytest

from playmart.definitions import discover_queries
from tests.support import (
    at,
    collect_multiset,
    to_epoch,
    make_event,
    song,
    write_datasets,
)

MONDAY = to_epoch("2021-01-04")
DAY = 86_400
WEEK = 604_800
TIN_ROOF_TRACK = {"song": "Tin Roof", "artist": "Oda"}


def day(offset):
    return date(2021, 1, 4) + timedelta(days=offset)


@pytest.fixture
def result(spark, tmp_path):
    def run_query(query_name, events=(), **datasets):
        row_counts = collect_multiset(
            discover_queries()[query_name](
                spark,
                write_datasets(tmp_path, {"listen_log": list(events), **datasets}),
            )
        )
        assert set(row_counts.values()) <= {1}
        return set(row_counts)

    return run_query


def test_lost_events_by_day(result):
    def make_session(session_id, *positions, **overrides):
        return [
            make_event(
                **{"ts": MONDAY + i, **overrides},
                session_id=session_id,
                item_in_session=position,
            )
            for i, position in enumerate(positions)
        ]

    events = make_session(1, 0, 1, 4) * 2
    events += make_session(2, 0, 2) + make_session(2, 1, ts=None)
    events += make_session(3, 0, None, 3)
    events += (
        make_session(4, 0, user_id=None)
        + make_session(4, 1, 2)
        + make_session(4, 2, user_id=2)
    )
    events += make_session(None, 1) + make_session(5, 1, ts=None)
    assert result("lost_events_by_day", events) == {
        (day(0), 5, 3, 4, 4 / 18, 1),
        (None, 1, 1, 1, 0.5, 0),
    }


def test_log_key_drift(result):
    lines = [
        '{"a":1,"a":2}',
        '{"a":"1","x":{"a":1,"a":2}}',
        '{"a":[],"a":null,"ts":true,"":"\\"{"}',
        '{"a":1',
        '{"a":-1e9}',
    ]
    rows = [
        {"file_path": f"{n % 3}.json", "line_no": n, "line": line}
        for n, line in enumerate(lines)
    ]
    assert result("log_key_drift", log_lines=rows) == {
        ("a", "number", 2, 2, "0.json", False),
        ("a", "string", 1, 1, "1.json", False),
        ("a", "null", 1, 1, "2.json", False),
        ("x", "object", 1, 1, "1.json", False),
        ("ts", "boolean", 1, 1, "2.json", True),
        ("", "string", 1, 1, "2.json", False),
    }


def test_ambiguous_matches_and_match_rules(result):
    catalog = [
        song(duration=200.1),
        song(duration=200.1),
        song(song_id="S2", artist_id="A2", duration=200.7),
    ]
    events = [
        make_event(length=length, **TIN_ROOF_TRACK)
        for length in (200.1, 200.1, 200.6, 199.5, None)
    ] + [make_event(user_id=None, length=200.1, **TIN_ROOF_TRACK)]
    assert result("ambiguous_song_matches", events, song_catalog=catalog) == {
        ("Tin Roof", 200, 2, 2, 2, 3, 3)
    }
    assert result("compare_match_rules", events, song_catalog=catalog) == {
        ("whole_seconds", 2, 0, 3, 8),
        ("first_song_only", 2, 3, 0, 5),
        ("nearest_second", 1, 4, 0, 5),
        ("full_precision", 3, 2, 0, 5),
    }


def test_listeners_missing_from_users(result):
    events = [
        make_event(ts=1),
        make_event(ts=1),
        make_event(ts=9, page="Logout"),
        make_event(ts=9, page="Help"),
        make_event(ts=None),
    ]
    events += [
        make_event(user_id=2, ts=9),
        make_event(user_id=2, ts=9, page="Logout"),
        make_event(user_id=3, page="Home"),
    ]
    assert result("listeners_missing_from_users", events) == {(1, 2, at(9), "Help")}


def test_rolling_active_listeners(result):
    events = [
        make_event(ts=MONDAY + DAY - 1),
        make_event(ts=MONDAY),
        make_event(user_id=2, ts=MONDAY + 7 * DAY),
        make_event(user_id=None, ts=0),
    ]
    inactive_day_rows = {(day(n), 0, 1, 1, 0) for n in range(1, 7)}
    assert result("rolling_active_listeners", events) == {
        (day(0), 1, 1, 1, 1),
        *inactive_day_rows,
        (day(7), 1, 1, 2, 1),
    }


def test_cohort_retention(result):
    plays = [(1, 0), (1, 2 * WEEK), (2, WEEK - 1), (3, WEEK), (None, 9 * WEEK)]
    assert result(
        "cohort_retention",
        [make_event(user_id=user_id, ts=MONDAY + offset) for user_id, offset in plays],
    ) == {
        (day(0), 0, 2, 2, 1.0),
        (day(0), 1, 2, 0, 0.0),
        (day(0), 2, 2, 1, 0.5),
        (day(7), 0, 1, 1, 1.0),
        (day(7), 1, 1, 0, 0.0),
    }


def test_upgrade_funnel(result):
    step_offsets_by_user = {
        1: (0, 0, 0),
        2: (5, 10, 16),
        3: (5, 4, 20),
        4: (5, 9, 8),
        5: (WEEK, None, None),
    }
    events = [
        make_event(
            user_id=user_id, page=page, ts=None if offset is None else MONDAY + offset
        )
        for user_id, offsets in step_offsets_by_user.items()
        for page, offset in zip(["NextSong", "Upgrade", "SubmitUpgrade"], offsets)
    ]
    assert result("upgrade_funnel", [*events, make_event(user_id=6, level="paid")]) == {
        (day(0), 4, 3, 2, 5.5),
        (day(7), 1, 0, 0, None),
    }


def test_listening_streaks(result):
    events = [
        make_event(ts=MONDAY + offset)
        for offset in (DAY - 1, DAY, 3 * DAY, 7 * DAY, 8 * DAY, 8 * DAY)
    ]
    events += [
        make_event(user_id=2, ts=MONDAY),
        make_event(user_id=2, ts=MONDAY + DAY, page="Home"),
    ]
    assert result("listening_streaks", events) == {
        (1, 3, 2, day(0), 3),
        (2, 1, 1, day(0), 0),
    }


def test_user_level_history(result):
    levels = [
        (1, "free"),
        (2, "free"),
        (3, "free"),
        (3, "paid"),
        (4, None),
        (5, "paid"),
        (6, "free"),
        (None, "paid"),
    ]
    assert result(
        "user_level_history", [make_event(ts=ts, level=level) for ts, level in levels]
    ) == {
        (1, 1, "free", at(1), at(3), False),
        (1, 2, "paid", at(3), at(6), False),
        (1, 3, "free", at(6), None, True),
    }


def test_peak_concurrent_plays(result):
    plays = [(3580, 10.9), (3590, 20), (3595, 5), (3595, 0.5), (3605, None)]
    assert result(
        "peak_concurrent_plays",
        [make_event(ts=ts, length=length) for ts, length in plays],
    ) == {
        (at(0), 2, at(3595), 25),
        (at(3600), 1, at(3600), 10),
    }


def test_weekly_artist_chart(result):
    plays = [
        (0, "b", 1),
        (0, "a", 1),
        (0, "c", None),
        (0, "c", None),
        (1, "b", 1),
        (1, "b", 1),
        (1, "a", 2),
        (3, "a", 1),
    ]
    events = [
        make_event(ts=MONDAY + week * WEEK, artist=artist, user_id=user_id)
        for week, artist, user_id in plays
    ]
    assert result("weekly_artist_chart", events) == {
        (day(0), 1, "a", 1, 1, None, 1),
        (day(0), 2, "b", 1, 1, None, 1),
        (day(0), 3, "c", 0, 2, None, 1),
        (day(7), 1, "b", 1, 2, 2, 2),
        (day(7), 2, "a", 1, 1, 1, 2),
        (day(21), 1, "a", 1, 1, None, 3),
    }


def test_artist_pagerank(result):
    """The only edge is a -> b. At convergence, a and c each have rank s, b has 1.85 * s, and the ranks sum to 1."""
    events = [
        make_event(ts=1, artist="b"),
        make_event(ts=1, artist="a"),
        make_event(ts=2, artist="b"),
        make_event(session_id=2, artist="c"),
    ]
    assert dict(result("artist_pagerank", events)) == pytest.approx(
        {"a": 1 / 3.85, "b": 1.85 / 3.85, "c": 1 / 3.85}
    )


def test_fuzzy_match_tracks(result):
    catalog = [
        song(song_id="S2"),
        song(song_id="S3", duration=203),
        song(song_id="S1", title="Tin Roofs", duration=201),
    ]
    tracks = [
        ("Tin Roof", 200.9),
        (" tin roof", 202),
        (" tin roof", 202.5),
        ("Tn Rof", 197),
        ("Tn Rf", 200),
        ("Tin Roof", 207),
    ]
    assert result(
        "fuzzy_match_tracks",
        [
            make_event(artist="Oda", song=title, length=length)
            for title, length in tracks
        ],
        song_catalog=catalog,
    ) == {
        ("Oda", " tin roof", 202, 2, "S3", 0),
        ("Oda", "Tn Rof", 197, 1, "S2", 2),
        ("Oda", "Tn Rf", 200, 1, None, None),
        ("Oda", "Tin Roof", 207, 1, None, None),
    }
