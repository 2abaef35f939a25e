"""Test loading raw files into the star schema, using a small dataset with hand-computed results."""

import json
from collections import Counter
from dataclasses import replace

import pytest

from playmart import Rules, Settings
from playmart.definitions import get_sql_definition
from playmart.plans import queries, star
from playmart.plans.admission import LoadError
from playmart.schemas import SONGPLAYS, TABLES
from playmart.sources.datasets import read_catalog, read_log
from tests.support import (
    JSON_PATHS,
    assert_matches_sql,
    collect_multiset,
    make_catalog_df,
    make_event,
    make_log_df,
    song,
    write_files,
)
from tests.test_warehouse import read_input_files

LISBON = {
    "artist_location": "Lisbon",
    "artist_latitude": 38.72,
    "artist_longitude": -9.64,
}

# S1 is duplicated, S2 has the same title and duration in whole seconds, A1 has two names, and S4 is never played.
SONGS = [
    song(
        song_id="S1",
        title="Blue Hour",
        duration=200.1,
        artist_id="A1",
        artist_name="Mira Vale",
        **LISBON,
    ),
    song(
        song_id="S1",
        title="Blue Hour",
        duration=200.1,
        artist_id="A1",
        artist_name="Mira Vale",
        **LISBON,
    ),
    song(
        song_id="S2",
        title="Blue Hour",
        duration=200.4,
        year=0,
        artist_id="A2",
        artist_name="Kite Club",
    ),
    song(
        song_id="S3",
        title="Paper Road",
        duration=180.5,
        artist_id="A1",
        artist_name="Mira Vale feat. Oda",
    ),
    song(
        song_id="S4",
        title="Été",
        duration=95,
        artist_id="A3",
        artist_name="Noé",
        artist_location="",
        extra=True,
    ),
]

# User 1 upgrades and has a duplicate play, user 2's last event is a logout,
# user 3 has two plays with the same timestamp, and user 4's play has no title.
EVENT_KEYS = ("userId", "page", "ts", "level", "sessionId", "song", "length")
EVENTS = [
    ("1", "NextSong", 1541105830796, "free", 10, "Blue Hour", 200.1),
    ("1", "NextSong", 1541289600000, "paid", 11, "Paper Road", 180.5),
    ("1", "NextSong", 1541289600000, "paid", 11, "Paper Road", 180.5),
    ("2", "NextSong", 1541289600000, "free", 20, "Unknown Tune", 150),
    ("2", "Logout", 1541289660000, "free", 20),
    (3, "NextSong", 1546214400000, "free", 30, "blue hour", 200.1),
    (3, "NextSong", 1546214400000, "paid", 30, "Paper Road", 180.9),
    ("", "Home", 1541105000000, "free", 99),
    ("4", "NextSong", 1609459200000, "free", 40),
]
EPOCH_MS_RULES = Rules(epoch_unit="ms")


def write_input_batch(
    base_dir, events=EVENTS, songs=SONGS, rules=EPOCH_MS_RULES, name="first"
):
    lines = [
        event if isinstance(event, str) else json.dumps(dict(zip(EVENT_KEYS, event)))
        for event in events
    ]
    files = {
        f"{name}/songs/{n % 2}/A/{n}.json": json.dumps(row, indent=n % 2 or None)
        for n, row in enumerate(songs)
    }
    files |= {
        f"{name}/log/2018/11/a.json": "\n".join(lines),
        "paths.json": json.dumps({"jsonpaths": JSON_PATHS}),
    }
    write_files(base_dir, files)
    return Settings(
        f"{base_dir}/warehouse",
        f"{base_dir}/{name}/log",
        f"{base_dir}/paths.json",
        f"{base_dir}/{name}/songs",
        rules=rules,
    )


def get_table_versions(warehouse):
    return {table.name: warehouse.state(table).version for table in TABLES}


def test_rules_reject_unknown_epoch_unit():
    with pytest.raises(ValueError, match="epoch_unit"):
        Rules(epoch_unit="minutes")


def test_invalid_rows_are_quarantined_with_violated_rule(spark, warehouse):
    events = [
        make_event(),
        make_event(user_id=None),
        make_event(ts=None, session_id=None),
        make_event(location="x" * 256),
        make_event(page="Home", ts=None),
    ]
    star.build_star(
        warehouse,
        make_log_df(spark, events),
        make_catalog_df(spark, [song(), song(year=None), song(artist_name=None)]),
    )
    assert collect_multiset(warehouse.read("songplays_rejected"), "rule") == Counter(
        [
            ("user_id is null",),
            ("start_time is null",),
            ("location is longer than 255",),
        ]
    )
    assert collect_multiset(
        warehouse.read("songs_rejected"), "rule", "song_id"
    ) == Counter([("year is null", "S1")])
    assert collect_multiset(warehouse.read("artists_rejected"), "rule") == Counter(
        [("name is null",)]
    )
    assert warehouse.read(SONGPLAYS).count() == 1


def test_strict_build_fails_on_null_user_id(spark, warehouse):
    with pytest.raises(LoadError, match="songplays.*user_id is null"):
        star.build_star(
            warehouse,
            make_log_df(spark, [make_event(), make_event(user_id=None)]),
            make_catalog_df(spark, [song()]),
            Rules(strict=True),
        )
    assert not warehouse.exists(SONGPLAYS)


def test_build_fails_when_epoch_milliseconds_are_read_as_seconds(spark, warehouse):
    with pytest.raises(Exception, match="beyond the year 9999 with epoch_unit = 's'"):
        star.build_star(
            warehouse,
            make_log_df(spark, [make_event(ts=1541105830796)]),
            make_catalog_df(spark, [song()]),
        )
    assert not warehouse.exists("time") and not warehouse.exists(SONGPLAYS)


def test_build_fails_without_plays(spark, warehouse):
    with pytest.raises(LoadError, match=r"songplays \(non_empty\)"):
        star.build_star(
            warehouse,
            make_log_df(spark, [make_event(page="Home")]),
            make_catalog_df(spark, [song()]),
        )


def test_stored_fact_table_matches_sql_definition_with_many_partitions(
    spark, awkward_dir, many_tasks
):
    facts_df = queries.fact_songplays(spark, awkward_dir)
    shared_ctes = get_sql_definition(queries.dim_songs).rpartition("SELECT * FROM (")[0]
    assert_matches_sql(
        facts_df.drop("id"),
        f"{shared_ctes} SELECT {', '.join(SONGPLAYS.columns[1:])} FROM facts",
        awkward_dir,
    )
    assert sorted(row.id for row in facts_df.select("id").collect()) == list(
        range(facts_df.count())
    )


@pytest.mark.parametrize("buckets", [0, 4])
def test_partitions_are_written_in_declared_sort_order(
    spark, warehouse, awkward_dir, many_tasks, buckets
):
    rules = Rules(artist_buckets=buckets)
    star.build_star(
        warehouse, read_log(spark, awkward_dir), read_catalog(spark, awkward_dir), rules
    )
    for table in map(warehouse.declaration, ("time", "songplays")):
        for partition in warehouse.parts(table):
            rows_by_file = read_input_files(warehouse.read(table, [partition]))
            assert {
                f"{row['start_time']:%Y-%m}"
                for file_rows in rows_by_file
                for row in file_rows
            } == {partition[:7]}
            for rows in rows_by_file if table.bucket_by else [sum(rows_by_file, [])]:
                sort_keys = [[row[name] for name in table.sort_by] for row in rows]
                assert sort_keys == sorted(sort_keys)
