"""Helpers for building small test inputs and comparing results. All user and music data is synthetic."""

import json
import random
import tempfile
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from playmart.schemas import STG_EVENTS, STG_SONGS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "decimal(18,0)": pa.decimal128(18, 5),
}
_EVENT_FIELDS = [
    (name, _ARROW_TYPES[sql_type]) for name, sql_type in STG_EVENTS.types.items()
]
_SONG_FIELDS = [
    (name, _ARROW_TYPES[sql_type]) for name, sql_type in STG_SONGS.types.items()
]

SCHEMAS = {
    "listen_log": pa.schema([*_EVENT_FIELDS, ("file_day", pa.date32())]),
    "song_catalog": pa.schema(_SONG_FIELDS),
    "catalog_updates": pa.schema([*_SONG_FIELDS, ("sent_at", pa.timestamp("us"))]),
    "log_lines": pa.schema(
        [("file_path", pa.string()), ("line_no", pa.int64()), ("line", pa.string())]
    ),
    "song_files": pa.schema([("file_path", pa.string()), ("body", pa.string())]),
    "log_paths": pa.schema([("column_no", pa.int64()), ("json_path", pa.string())]),
    "audit_log": pa.schema([*_EVENT_FIELDS, ("file_day", pa.date32())]),
    "account_reviews": pa.schema(
        [
            ("user_id", pa.int64()),
            ("reviewed_on", pa.date32()),
            ("verdict", pa.string()),
        ]
    ),
}


def to_camel_case(name):
    first, *rest = name.split("_")
    return first + "".join(word.title() for word in rest)


JSON_PATHS = [f"$['{to_camel_case(name)}']" for name in STG_EVENTS.columns]


def to_epoch(iso_timestamp):
    return int(datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC).timestamp())


def at(ts):
    return datetime(1970, 1, 1) + timedelta(seconds=ts)


def make_event(**overrides):
    """Return a song play event for a logged-in user, with optional field overrides."""
    defaults = {
        "page": "NextSong",
        "user_id": 1,
        "session_id": 1,
        "ts": 1000,
        "level": "free",
        "file_day": date(2021, 1, 1),
    }
    return {**defaults, **overrides}


def song(**overrides):
    """Return a valid song catalog record, with optional field overrides."""
    defaults = {
        "song_id": "S1",
        "title": "Tin Roof",
        "artist_id": "A1",
        "artist_name": "Oda",
        "year": 2001,
        "duration": 200,
    }
    return {**defaults, **overrides}


def make_arrow_table(dataset_name, rows):
    schema = SCHEMAS[dataset_name]
    decimal_columns = [
        field.name for field in schema if pa.types.is_decimal(field.type)
    ]
    converted_rows = [
        {
            **row,
            **{
                key: Decimal(str(row[key]))
                for key in decimal_columns
                if row.get(key) is not None
            },
        }
        for row in rows
    ]
    return pa.Table.from_pylist(converted_rows, schema)


def make_log_df(spark, rows):
    return spark.createDataFrame(make_arrow_table("listen_log", rows))


def make_catalog_df(spark, rows):
    return spark.createDataFrame(make_arrow_table("song_catalog", rows))


def make_df(spark, rows, schema):
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    struct_type = spark.createDataFrame([], schema).schema
    if not rows:
        return spark.createDataFrame([], struct_type)
    return spark.createDataFrame(
        pa.table(
            {field.name: list(column) for field, column in zip(struct_type, zip(*rows))}
        ),
        struct_type,
    )


def collect_multiset(df, *columns):
    """Collect a DataFrame's rows as a multiset of tuples, optionally selecting only the given columns."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


@contextmanager
def measured(spark):
    """Collect Spark task metrics for the enclosed block from a dedicated event log.

    Yields a Counter that is populated on exit with the ``read``, ``written`` and ``shuffled`` row counts,
    ``shuffled_bytes``, and ``memory``, the highest peak execution memory (sorts, joins, aggregations) of any task.
    """
    spark_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = Counter()
    conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        spark_context.listenerBus().waitUntilEmpty()
        listener.start()
        spark_context.addSparkListener(listener)
        try:
            yield metrics
        finally:
            spark_context.listenerBus().waitUntilEmpty()
            spark_context.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, Path(log_dir, "events").read_bytes().splitlines()):
            if task_metrics := event.get("Task Metrics"):
                metrics["read"] += task_metrics["Input Metrics"]["Records Read"]
                metrics["written"] += task_metrics["Output Metrics"]["Records Written"]
                metrics["shuffled"] += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                metrics["shuffled_bytes"] += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                metrics["memory"] = max(
                    metrics["memory"], task_metrics["Peak Execution Memory"]
                )


def files_by_partition(warehouse, table):
    return {
        partition: set(warehouse.read(table, [partition]).inputFiles())
        for partition in warehouse.parts(table)
    }


def write_datasets(data_dir, datasets):
    json_path_rows = [
        {"column_no": column_no, "json_path": path}
        for column_no, path in enumerate(JSON_PATHS, 1)
    ]
    for name in SCHEMAS:
        rows = datasets.get(name, json_path_rows[::-1] if name == "log_paths" else [])
        pq.write_table(make_arrow_table(name, rows), Path(data_dir) / f"{name}.parquet")
    return str(data_dir)


def write_files(base_dir, files):
    for name, content in files.items():
        path = Path(base_dir) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            content if isinstance(content, bytes) else content.encode("utf-8")
        )
    return str(base_dir)


def create_duckdb_connection(data_dir):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def assert_matches_sql(result_df, sql, data_dir):
    """Assert that a DataFrame has the same columns and rows as the DuckDB result of ``sql``.

    Row order is ignored, and doubles are compared to ten significant digits.
    """
    expected = create_duckdb_connection(data_dir).sql(sql).to_arrow_table()
    actual = result_df.toArrow()
    assert actual.column_names == expected.column_names

    def to_multiset(table):
        columns = [column.to_pylist() for column in table.columns]
        return Counter(
            tuple(float(f"{v:.10g}") if isinstance(v, float) else v for v in row)
            for row in zip(*columns)
        )

    assert to_multiset(actual) == to_multiset(expected)


def generate_edge_case_datasets(seed, num_events=2500):
    """Generate low-cardinality datasets with many ties, nulls, duplicates and boundary values.

    The data is skewed: one session accounts for a third of the log, and one title for a third of the catalog.
    """
    rng = random.Random(seed)

    def sample_value(*values, null_rate=0.04):
        return None if rng.random() < null_rate else rng.choice(values)

    titles = [
        "Tin Roof",
        "tin roof",
        " Tin Roof ",
        "Tin Rof",
        "Été",
        "Été",
        "ÉTÉ",
        "雨の日",
        "🎵 Loop",
        "～",
        "a",
        "",
    ]
    artists = ["Oda", "oda ", "Kite Club", "Noé", "NOÉ", "Vale", "🎵", "～", ""]
    durations = [0.4, 1, 60, 60.99999, 61, 62.5, 180.5, 182.5, 183, 200.1, 4000, -3.5]
    locations = [
        "Arlo, XA",
        " ARLO, XA ",
        "Ému, XB",
        "ÉMU, XB",
        "",
        "  ",
        "é" * 255,
        "é" * 256,
    ]
    base_timestamps = [
        "2020-11-29T23:30",
        "2020-12-27T23:59",
        "2020-12-31T23:00",
        "2021-01-01T23:59",
        "2021-01-03T23:30",
        "2021-02-20T05:59",
    ]

    def generate_song():
        return {
            "num_songs": 1,
            "artist_id": sample_value(*(f"A{n}" for n in range(14)), "a1"),
            "artist_latitude": sample_value(
                0, -9.64, -10, 38.72, 90, 90.5, null_rate=0.3
            ),
            "artist_longitude": sample_value(0, -0.2, 179.9, -180, 181, null_rate=0.3),
            "artist_location": sample_value("Arlo, XA", "", "Ému, XB", null_rate=0.3),
            "artist_name": sample_value(
                *artists, *(f"Act {n}" for n in range(60)), null_rate=0.1
            ),
            "song_id": sample_value(*(f"S{n}" for n in range(40)), "s1"),
            "title": (
                titles[0]
                if rng.random() < 1 / 3
                else sample_value(*titles[:9], "Tin Roofs", "ab")
            ),
            "duration": sample_value(*durations[:10], 63, 178.5),
            "year": sample_value(0, -5, 1969, 1970, 2019),
        }

    def generate_event():
        is_hot_key = rng.random() < 1 / 3
        ts = to_epoch(rng.choice(base_timestamps)) + rng.choice(
            [
                0,
                0,
                1,
                29,
                30,
                31,
                1800,
                1801,
                3599,
                3600,
                3601,
                9000,
                rng.randrange(200_000),
            ]
        )
        return {
            "artist": sample_value(*artists),
            "auth": sample_value("Logged In"),
            "first_name": sample_value("Ana", "ana", "Élan", null_rate=0.2),
            "gender": sample_value("F", "M", "X", null_rate=0.2),
            "item_in_session": sample_value(0, 1, 2, null_rate=0.2),
            "last_name": sample_value("Bo", "", null_rate=0.2),
            "length": sample_value(*durations),
            "level": sample_value("free", "free", "paid", "Paid"),
            "location": sample_value(*locations),
            "method": "PUT",
            "page": sample_value(
                *["NextSong"] * 14,
                "nextsong",
                "Like",
                "Dislike",
                "Advert",
                "Upgrade",
                "SubmitUpgrade",
                "Error",
            ),
            "registration": sample_value(
                -1, 0, 1540000000123, 253402300799999, 253402300800000
            ),
            "session_id": (
                7
                if is_hot_key
                else sample_value(1, 2, 3, 2**35, rng.randrange(100, 400))
            ),
            "song": sample_value(*titles),
            "status": 200,
            "ts": sample_value(ts),
            "user_agent": sample_value(
                "X/5.0 (Phone; OS 1)",
                '"Y ( TABLET )"',
                "Z (",
                "Z (;)",
                "plain",
                "A (Télé",
            ),
            "user_id": (
                1 if is_hot_key else sample_value(*range(-1, 14), 2**40, null_rate=0.08)
            ),
            "file_day": at(ts).date()
            + timedelta(days=rng.choice([0, 0, 0, -1, 1, 20])),
        }

    events = [generate_event() for _ in range(num_events)]
    events += [
        {**row, "file_day": row["file_day"] + timedelta(days=rng.choice([0, 3]))}
        for row in rng.choices(events, k=num_events // 8)
    ]
    catalog = [generate_song() for _ in range(90)]
    catalog += [
        {**generate_song(), "artist_name": rng.choice(artists)} for _ in range(30)
    ] + rng.choices(catalog, k=10)
    updates = [
        {**generate_song(), "sent_at": datetime(2021, 2, rng.choice([1, 2]))}
        for _ in range(40)
    ]
    updates += [
        {**row, "sent_at": datetime(2021, 2, 3)} for row in rng.choices(catalog, k=15)
    ]
    updates += [
        {
            **generate_song(),
            "song_id": f"N{n}",
            "title": rng.choice(titles),
            "sent_at": datetime(2021, 2, 1),
        }
        for n in range(12)
    ]

    # Synthetic records, deliberately corrupted for the tests.
    corruptions = [{}] * 12 + [
        {"userId": ""},
        {"ts": "soon"},
        {"ts": 1612156418000},
        {"status": 2**31},
        {"gender": "FF"},
        {"extra": {"a": [1]}},
    ]
    log_lines = [
        json.dumps(
            {
                **{to_camel_case(key): row[key] for key in STG_EVENTS.columns},
                **rng.choice(corruptions),
            }
        )
        for row in events[:300]
    ]
    log_lines += [
        "",
        " \t",
        "null",
        "[]",
        '{"artist": "cut of',
        '{"a": 1} {"a": 2}',
        '{"userid": "7", "flag": true}',
    ]
    rng.shuffle(log_lines)
    corruptions = [{}] * 8 + [
        {"year": "unknown"},
        {"duration": ""},
        {"duration": "181.9"},
        {"title": "x" * 1025},
    ]
    song_file_bodies = [
        json.dumps({**row, **rng.choice(corruptions)}, indent=rng.choice([None, 2]))
        for row in catalog[:60]
    ] + ["", " ", "{", "7"]
    path_prefixes = ["logs/a/", "logs/a b/é+%41/", "_hidden/", ""]
    return {
        "listen_log": events,
        "song_catalog": catalog,
        "catalog_updates": updates,
        "log_lines": [
            {
                "file_path": f"{path_prefixes[n % 4]}{n % 8}.json",
                "line_no": n // 8 + 1,
                "line": line,
            }
            for n, line in enumerate(log_lines)
        ],
        "song_files": [
            {"file_path": f"{path_prefixes[n % 4]}{n}.json", "body": body}
            for n, body in enumerate(song_file_bodies)
        ],
    }
