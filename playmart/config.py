"""Load configuration: source locations, warehouse location and transformation rules."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass

_CHOICES = {
    "epoch_unit": ("s", "ms"),
    "decimal_scale": tuple(range(10)),
    "rounding": ("down", "half_up"),
    "latest_over": ("events", "plays"),
    "match": ("all", "first"),
    "mode": ("overwrite", "append"),
}


@dataclass(frozen=True)
class Rules:
    """Options that control how data is transformed, validated and stored.

    epoch_unit: whether the log's ``ts`` is in seconds or milliseconds.
    decimal_scale: decimal places kept for durations and coordinates. With 0, plays
        match songs on whole seconds.
    rounding: rounding mode for excess digits; ``down`` truncates toward zero.
    latest_over: with ``events``, a user is in the dimension only if their latest event is
        a play. With ``plays``, their latest play is used regardless of later events.
    one_row_per_key: deduplicate dimensions by id, keeping the row that sorts first.
    match: ``all`` emits a fact row for every song that matches a play, ``first`` only for
        the song with the smallest id.
    mode: whether a build overwrites the star schema or appends rows built from all of staging.
        Appending duplicates rows from earlier builds unless staging was truncated in between.
    strict: fail on the first invalid record or row instead of quarantining it.
    strict_keys: fail the build on duplicate keys or referential integrity violations.
    artist_buckets: number of buckets for the fact table, so that SQL can group and
        join on ``artist_id`` without a shuffle. With 0 the table is only sorted by time.
    """

    epoch_unit: str = "s"
    decimal_scale: int = 0
    rounding: str = "down"
    latest_over: str = "events"
    one_row_per_key: bool = False
    match: str = "all"
    mode: str = "overwrite"
    strict: bool = False
    strict_keys: bool = False
    artist_buckets: int = 0

    def __post_init__(self) -> None:
        for name, choices in _CHOICES.items():
            if getattr(self, name) not in choices:
                raise ValueError(
                    f"{name} must be one of {choices}, not {getattr(self, name)!r}"
                )
        if self.artist_buckets < 0:
            raise ValueError("artist_buckets must not be negative")


DEFAULT_RULES = Rules()


@dataclass(frozen=True)
class Settings:
    """Input and output locations for a load. Each may be any path or URI accessible to Spark.

    warehouse: the root directory of the tables.
    log_folder: a directory tree of files with one JSON event per line.
    path_list: a JSON file whose ``jsonpaths`` array has one path per event column.
    song_folder: a directory tree of files with one JSON song each. If unset, songs are
        staged from the files previously packed into the warehouse.
    database: a catalog database in which every table is registered and kept in sync.
    """

    warehouse: str
    log_folder: str | None = None
    path_list: str | None = None
    song_folder: str | None = None
    database: str | None = None
    rules: Rules = DEFAULT_RULES

    def require(self, name: str) -> str:
        """Return a required setting, raising ``ValueError`` if it is unset."""
        if getattr(self, name) is None:
            raise ValueError(f"This job needs the setting {name}")
        return getattr(self, name)

    @classmethod
    def from_toml(cls, text: str) -> Settings:
        """Parse TOML with top-level location keys and an optional ``[rules]`` table."""
        values = tomllib.loads(text)
        return cls(rules=Rules(**values.pop("rules", {})), **values)
