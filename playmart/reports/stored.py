"""Registry of named reports that run against stored warehouse tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playmart.config import DEFAULT_RULES, Rules
from playmart.functions.time import TICKS_PER_SECOND
from playmart.reports import audience, catalog, charts, retention, sessions, traffic
from playmart.schemas import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STG_EVENTS,
    STG_SONGS,
    USERS,
    Table,
)
from playmart.storage.warehouse import Warehouse

# Reports built on per-song play counts, each with the dimension table it requires.
_SONG_PLAY_REPORTS = {
    "top_songs": (charts.most_played_songs, SONGS),
    "top_artists": (charts.most_played_artists, ARTISTS),
    "catalog_long_tail": (catalog.long_tail, SONGS),
}

# All other reports, each with its input tables.
_TABLE_REPORTS: dict[str, tuple[Callable[..., DataFrame], *tuple[Table, ...]]] = {
    "listener_segments": (audience.segments, SONGPLAYS, USERS),
    "popular_times": (traffic.busy_times, SONGPLAYS),
    "plays_by_artist": (catalog.artist_summary, SONGPLAYS),
    "plays_by_artist_origin": (catalog.artist_origins, SONGPLAYS, STG_SONGS),
    "top_tracks_per_location": (charts.top_tracks_by_location, STG_EVENTS),
    "weekly_artist_chart": (charts.weekly_chart, STG_EVENTS),
    "latest_event_per_user": (audience.last_events, STG_EVENTS),
    "listener_profiles": (audience.profiles, STG_EVENTS),
    "rolling_active_listeners": (retention.rolling_active, STG_EVENTS),
    "cohort_retention": (retention.cohorts, STG_EVENTS),
    "listening_streaks": (retention.streaks, STG_EVENTS),
    "upgrade_funnel": (retention.funnel, STG_EVENTS),
    "plays_by_device": (traffic.devices, STG_EVENTS),
    "peak_concurrent_plays": (traffic.hourly_peaks, STG_EVENTS),
    "session_summary": (sessions.summaries, STG_EVENTS),
    "track_skip_rates": (sessions.skip_rates, STG_EVENTS),
    "next_track_transitions": (sessions.next_tracks, STG_EVENTS),
    "track_ratings": (sessions.ratings, STG_EVENTS),
}

REPORT_NAMES = (*_SONG_PLAY_REPORTS, *_TABLE_REPORTS)


def run_report(
    warehouse: Warehouse, name: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    if name in _SONG_PLAY_REPORTS:
        report, dimension = _SONG_PLAY_REPORTS[name]
        return report(
            charts.count_song_plays(warehouse.read(SONGPLAYS)),
            warehouse.read(dimension),
        )
    report, *tables = _TABLE_REPORTS[name]
    return report(
        *(
            (
                read_staged_log(warehouse, rules)
                if table is STG_EVENTS
                else warehouse.read(table)
            )
            for table in tables
        )
    )


def read_staged_log(warehouse: Warehouse, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Read the staged events with ``ts`` converted to epoch seconds, the unit all log analyses expect."""
    events = warehouse.read(STG_EVENTS)
    ticks_per_second = TICKS_PER_SECOND[rules.epoch_unit]
    return (
        events
        if ticks_per_second == 1
        else events.withColumn("ts", expr(f"ts div {ticks_per_second}"))
    )
