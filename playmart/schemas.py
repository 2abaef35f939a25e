"""Warehouse table definitions: columns, constraints, lineage and physical layout."""

from __future__ import annotations

from dataclasses import dataclass, replace

PLAY_PAGE = "NextSong"

# Type of durations and coordinates. Use Table.with_scale to set the decimal scale.
MEASURE_TYPE = "decimal(18,0)"

# The two staging feeds that populate the star schema.
PLAYS_FEED = "plays"
CATALOG_FEED = "catalog"

# The fact table's two partitions within each month.
MATCHED, UNMATCHED = "matched", "unmatched"

# Spark does not push timestamp_ntz filters down to Parquet, so time filters rely on partition pruning.
_START_MONTH = "concat(year(start_time), '-', lpad(month(start_time), 2, '0'))"

_LAYOUT_ATTRIBUTES = (
    "sort_by",
    "part_by",
    "part_names",
    "bucket_by",
    "buckets",
    "searched_by",
    "account",
)


@dataclass(frozen=True)
class Field:
    """A column definition. ``width`` is in characters; ``source`` is the staging feed and column it derives from."""

    name: str
    type: str = "string"
    width: int | None = None
    required: bool = False
    source: tuple[str, str] | None = None
    references: str | None = None


@dataclass(frozen=True)
class Table:
    """A table's schema and physical layout.

    sort_by: the sort order on disk. Includes enough trailing columns to split a skewed
        value across several files.
    part_by: a SQL expression that computes each row's partition name. Partitions can be
        read and overwritten independently.
    part_names: the partition columns exposed to SQL. A partition name is their values joined by '_'.
    bucket_by: the column used to hash rows into ``buckets``, so that SQL can
        group and join on it without a shuffle.
    searched_by: columns with a Bloom filter in each row group.
    hidden: internal columns used only by the jobs. Their names begin with '_'.
    account: the column that identifies a row's account, if not ``user_id``.
    """

    name: str
    fields: tuple[Field, ...]
    key: str | None = None
    sort_by: tuple[str, ...] = ()
    part_by: str | None = None
    part_names: tuple[str, ...] = ("part",)
    bucket_by: str | None = None
    buckets: int = 0
    searched_by: tuple[str, ...] = ()
    hidden: tuple[Field, ...] = ()
    account: str | None = None

    @classmethod
    def of(cls, name: str, column_types: dict[str, str], **layout) -> Table:
        """Build a table definition without constraints from column names and types."""
        fields = [Field(*column) for column in column_types.items()]
        hidden = tuple(field for field in fields if field.name.startswith("_"))
        return cls(
            name,
            tuple(field for field in fields if field not in hidden),
            hidden=hidden,
            **layout,
        )

    @property
    def layout(self) -> dict:
        """The layout options, as keyword arguments for ``of``."""
        return {name: getattr(self, name) for name in _LAYOUT_ATTRIBUTES}

    @property
    def account_column(self) -> str | None:
        return self.account or ("user_id" if "user_id" in self.columns else None)

    @property
    def stored_types(self) -> dict[str, str]:
        return {field.name: field.type for field in self.fields + self.hidden}

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def types(self) -> dict[str, str]:
        return {field.name: field.type for field in self.fields}

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def part_values(self, partition: str | None) -> list[str]:
        """Split a partition name into the values of the ``part_names`` columns."""
        return partition.split("_", len(self.part_names) - 1) if self.part_by else []

    def with_types(self, types: dict[str, str]) -> Table:
        """Return a copy with the given column types overridden."""
        fields, hidden = (
            tuple(
                replace(field, type=types.get(field.name, field.type))
                for field in group
            )
            for group in (self.fields, self.hidden)
        )
        return replace(self, fields=fields, hidden=hidden)

    def with_scale(self, scale: int) -> Table:
        """Return a copy with the given decimal ``scale`` for durations and coordinates."""
        measure_columns = [
            name
            for name, sql_type in self.stored_types.items()
            if sql_type == MEASURE_TYPE
        ]
        return self.with_types(dict.fromkeys(measure_columns, f"decimal(18,{scale})"))


def week_number(timestamp_column: str) -> str:
    """Return a ``part_by`` expression that converts a timestamp column to whole weeks since the epoch."""
    return f"unix_date(CAST({timestamp_column} AS date)) div 7"


STG_EVENTS = Table(
    "stg_events",
    (
        Field("artist", width=255),
        Field("auth", width=255),
        Field("first_name", width=255),
        Field("gender", width=1),
        Field("item_in_session", "int"),
        Field("last_name", width=255),
        Field("length", MEASURE_TYPE),
        Field("level", width=20),
        Field("location", width=512),
        Field("method", width=10),
        Field("page", width=255),
        Field("registration", "bigint"),
        Field("session_id", "bigint"),
        Field("song", width=255),
        Field("status", "int"),
        Field("ts", "bigint"),
        Field("user_agent"),
        Field("user_id", "bigint"),
    ),
)

STG_SONGS = Table(
    "stg_songs",
    (
        Field("num_songs", "int"),
        Field("artist_id", width=255),
        Field("artist_latitude", MEASURE_TYPE),
        Field("artist_longitude", MEASURE_TYPE),
        Field("artist_location", width=512),
        Field("artist_name", width=1024),
        Field("song_id", width=255),
        Field("title", width=1024),
        Field("duration", MEASURE_TYPE),
        Field("year", "int"),
    ),
)

TIME = Table(
    "time",
    (
        Field("start_time", "timestamp_ntz", required=True, source=(PLAYS_FEED, "ts")),
        Field("hour", "smallint", required=True, source=(PLAYS_FEED, "ts")),
        Field("day", "smallint", required=True, source=(PLAYS_FEED, "ts")),
        Field("week", "smallint", required=True, source=(PLAYS_FEED, "ts")),
        Field("month", "smallint", required=True, source=(PLAYS_FEED, "ts")),
        Field("year", "int", required=True, source=(PLAYS_FEED, "ts")),
        Field("weekday", "smallint", required=True, source=(PLAYS_FEED, "ts")),
    ),
    key="start_time",
    sort_by=("start_time",),
    part_by=_START_MONTH,
    part_names=("start_month",),
)

ARTISTS = Table(
    "artists",
    (
        Field("id", width=255, required=True, source=(CATALOG_FEED, "artist_id")),
        Field("name", width=1024, required=True, source=(CATALOG_FEED, "artist_name")),
        Field("location", width=512, source=(CATALOG_FEED, "artist_location")),
        Field("latitude", MEASURE_TYPE, source=(CATALOG_FEED, "artist_latitude")),
        Field("longitude", MEASURE_TYPE, source=(CATALOG_FEED, "artist_longitude")),
    ),
    key="id",
    sort_by=("id", "name", "location"),
)

SONGS = Table(
    "songs",
    (
        Field("id", width=255, required=True, source=(CATALOG_FEED, "song_id")),
        Field("title", width=1024, required=True, source=(CATALOG_FEED, "title")),
        Field(
            "artist_id",
            required=True,
            source=(CATALOG_FEED, "artist_id"),
            references="artists",
        ),
        Field("year", "int", required=True, source=(CATALOG_FEED, "year")),
        Field(
            "duration", MEASURE_TYPE, required=True, source=(CATALOG_FEED, "duration")
        ),
    ),
    key="id",
    sort_by=("id", "title"),
)

USERS = Table(
    "users",
    (
        Field("id", "bigint", required=True),
        Field("first_name", width=255, source=(PLAYS_FEED, "first_name")),
        Field("last_name", width=255, source=(PLAYS_FEED, "last_name")),
        Field("gender", width=1, source=(PLAYS_FEED, "gender")),
        Field("level", width=20, source=(PLAYS_FEED, "level")),
    ),
    key="id",
    sort_by=("last_name", "id"),
    # Range-partition by last-name initial to preserve sort order: up to C, D to G, and so on.
    part_by="least(greatest(ascii(last_name) - 64, 0), 27) div 4",
    part_names=("name_range",),
    searched_by=("id",),
    account="id",
)

SONGPLAYS = Table(
    "songplays",
    (
        Field("id", "bigint", required=True),
        Field("start_time", "timestamp_ntz", required=True, source=(PLAYS_FEED, "ts")),
        Field(
            "user_id",
            "bigint",
            required=True,
            source=(PLAYS_FEED, "user_id"),
            references="users",
        ),
        Field("level", width=255, source=(PLAYS_FEED, "level")),
        Field(
            "song_id", width=255, source=(CATALOG_FEED, "song_id"), references="songs"
        ),
        Field(
            "artist_id",
            width=255,
            source=(CATALOG_FEED, "artist_id"),
            references="artists",
        ),
        Field("session_id", "bigint", required=True, source=(PLAYS_FEED, "session_id")),
        Field("location", width=255, source=(PLAYS_FEED, "location")),
        Field("user_agent", source=(PLAYS_FEED, "user_agent")),
    ),
    key="id",
    sort_by=("start_time", "id"),
    part_by=f"{_START_MONTH} || if(song_id IS NULL, '_{UNMATCHED}', '_{MATCHED}')",
    part_names=("start_month", "matching"),
    searched_by=("_song",),
    # The play's title and length, and its song's year, are needed to match it to late-arriving songs.
    hidden=(Field("_song"), Field("_length", MEASURE_TYPE), Field("_year", "int")),
)

STAGING_TABLES = (STG_EVENTS, STG_SONGS)
STAR_TABLES = (TIME, ARTISTS, SONGS, USERS, SONGPLAYS)
TABLES = STAGING_TABLES + STAR_TABLES

STAGING_TABLE_BY_FEED = {PLAYS_FEED: STG_EVENTS, CATALOG_FEED: STG_SONGS}

PROFILE_COLUMNS = ("first_name", "last_name", "gender", "level")
SESSION_KEY = ("user_id", "session_id")
TRACK_KEY = ("artist", "song")
