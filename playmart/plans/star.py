"""Write the star schema tables and their rejected rows, and orchestrate the full build."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    monotonically_increasing_id,
    when,
)

from playmart.config import DEFAULT_RULES, Rules
from playmart.operators.numbering import assign_ids_by_range
from playmart.operators.rows import filled
from playmart.plans.admission import LoadError, admitted, is_play, plays, rejected
from playmart.plans.dimensions import (
    build_artist_dimension,
    build_song_dimension,
    build_time_dimension,
    build_user_dimension,
)
from playmart.plans.facts import (
    get_valid_plays,
    build_keyed_facts,
    build_play_facts,
    get_rejected_plays,
)
from playmart.plans.quarantine import write_with_quarantine
from playmart.plans.revision import record_retired_ids, revision
from playmart.quality.constraints import foreign_key_report, unique_key_report
from playmart.schemas import (
    ARTISTS,
    CATALOG_FEED,
    SONGPLAYS,
    SONGS,
    STAGING_TABLES,
    STAR_TABLES,
    STG_EVENTS,
    STG_SONGS,
    TIME,
    USERS,
    Table,
)
from playmart.session import run_concurrently
from playmart.storage.layout import (
    repartition_for_write,
    file_order,
    with_partition_column,
)
from playmart.storage.warehouse import Batch, Warehouse

_STAGING_KEYS = {STG_EVENTS.name: "user_id", STG_SONGS.name: "song_id"}


@dataclass
class StarWriter:
    """Writes each star schema table atomically and records its name in ``written``.

    If ``build_id`` is set, every table is tagged with it, and tables that already have it are skipped.
    If ``keep_ids`` is set, changes are merged into an existing fact table instead of overwriting it.
    """

    warehouse: Warehouse
    rules: Rules = DEFAULT_RULES
    build_id: str | dict | None = None
    keep_ids: bool = False
    written: list[str] = field(default_factory=list)

    def time(self, events: DataFrame) -> None:
        self._insert(TIME, build_time_dimension(events, self.rules))

    def users(self, events: DataFrame) -> None:
        self._insert(USERS, build_user_dimension(events, self.rules))

    def artists(self, catalog: DataFrame) -> None:
        self._from_catalog(
            ARTISTS, build_artist_dimension(catalog, self.rules), catalog
        )

    def songs(self, catalog: DataFrame) -> None:
        self._from_catalog(SONGS, build_song_dimension(catalog, self.rules), catalog)

    def songplays(self, events: DataFrame, songs: DataFrame) -> None:
        """Write the fact table. New ids start at 0, or at the next available id when appending or merging."""
        table = fact_table(self.rules)

        def write_facts() -> None:
            if self._is_built(table):
                return
            facts = build_keyed_facts(events, songs, self.rules)
            songs_load = self.warehouse.state(SONGS).last_load
            if (
                self.keep_ids
                and self.rules.mode == "overwrite"
                and _has_been_built(self.warehouse, table)
            ):
                revise_songplays(
                    self.warehouse,
                    table,
                    facts,
                    build_id=self.build_id,
                    songs_load=songs_load,
                )
                self.written.append(table.name)
            else:
                first_id = (
                    next_id(self.warehouse, table) if self.rules.mode == "append" else 0
                )
                write_numbered(
                    partial(self._write, songs_load=songs_load), table, facts, first_id
                )

        write_with_quarantine(
            table, get_rejected_plays(events), self.rules, self._write, write_facts
        )

    def _from_catalog(self, table: Table, rows: DataFrame, catalog: DataFrame) -> None:
        write_dimension = partial(
            self._insert, table.with_scale(self.rules.decimal_scale), rows
        )
        write_with_quarantine(
            table,
            rejected(catalog, table, CATALOG_FEED),
            self.rules,
            self._write,
            write_dimension,
        )

    def _is_built(self, table: Table) -> bool:
        return (
            self.build_id is not None
            and self.warehouse.state(table).notes.get("build_id") == self.build_id
        )

    def _insert(self, table: Table, rows: DataFrame) -> None:
        """Write a dimension by column position. ``rows`` must have the table's columns in the same order."""
        self._store(
            table,
            rows,
            self.warehouse.append_by_position,
            self.warehouse.replace_by_position,
        )

    def _write(self, table: Table, rows: DataFrame, **notes) -> None:
        self._store(table, rows, self.warehouse.append, self.warehouse.replace, **notes)

    def _store(
        self,
        table: Table,
        rows: DataFrame,
        append: Callable,
        overwrite: Callable,
        **notes,
    ) -> None:
        if not self._is_built(table):
            (append if self.rules.mode == "append" else overwrite)(
                table, rows, build_id=self.build_id, **notes
            )
            self.written.append(table.name)


def fact_table(rules: Rules = DEFAULT_RULES) -> Table:
    """Return the fact table definition for the given rules.

    With ``Rules.artist_buckets``, each file holds one bucket, sorted by artist and time. A bucket may
    span multiple files, so unmatched plays or a popular artist's plays are not written by a single task.
    """
    table = SONGPLAYS.with_scale(rules.decimal_scale)
    if not rules.artist_buckets:
        return table
    return replace(
        table,
        bucket_by="artist_id",
        buckets=rules.artist_buckets,
        sort_by=("artist_id", *table.sort_by),
    )


def list_fact_partitions(warehouse: Warehouse, match_status: str) -> list[str]:
    """List the fact table partitions with the given match status (matched or unmatched)."""
    return [
        partition
        for partition in warehouse.parts(SONGPLAYS)
        if SONGPLAYS.part_values(partition)[-1] == match_status
    ]


def get_staging_build_id(warehouse: Warehouse, rules: Rules) -> dict:
    """Derive a build id from the rules and each staging table's last load. Table maintenance does not change it."""
    return {
        "rules": repr(rules),
        **{table.name: warehouse.state(table).last_load for table in STAGING_TABLES},
    }


def build_star(
    warehouse: Warehouse,
    events: DataFrame,
    catalog: DataFrame,
    rules: Rules = DEFAULT_RULES,
    build_id: str | dict | None = None,
    parallel: bool = True,
    allow_empty: bool = False,
    keep_ids: bool = False,
) -> list[str]:
    """Load the five star schema tables from staged rows and return the names of those written.

    Validation runs first, so data that fails it never replaces valid tables.
    Each table stays readable until its new content is complete, and SQL queries see the previous
    version until all tables are done. To resume an interrupted build, call this again with the same
    ``build_id``. Only the fact table depends on another table, the stored songs; the rest
    run concurrently unless ``parallel`` is false. Fact ids start at 0, unless ``keep_ids``
    is set to preserve the existing ones.
    """
    if not allow_empty:
        require_plays(events, rules)
    if rules.strict_keys:
        star = derive_star(events, catalog, rules)
        require_keys(
            {
                **star,
                SONGPLAYS.name: star[SONGPLAYS.name].withColumn(
                    "id", monotonically_increasing_id()
                ),
            }
        )
    writer = StarWriter(warehouse, rules, build_id, keep_ids)

    def write_songplays() -> None:
        writer.songplays(events, warehouse.read(SONGS))

    def write_songs_then_songplays() -> None:
        writer.songs(catalog)
        write_songplays()

    write_time = partial(writer.time, events)
    write_artists = partial(writer.artists, catalog)
    write_users = partial(writer.users, events)
    with warehouse.loading(STAR_TABLES):
        if parallel:
            run_concurrently(
                warehouse.spark,
                write_songs_then_songplays,
                write_time,
                write_artists,
                write_users,
            )
        else:
            for step in (
                write_time,
                write_artists,
                partial(writer.songs, catalog),
                write_users,
                write_songplays,
            ):
                step()
        if rules.mode == "append":
            check_star(warehouse, rules)
    return [table.name for table in STAR_TABLES if table.name in writer.written]


def append_songplays(
    warehouse: Warehouse,
    events: DataFrame,
    songs: DataFrame,
    batch: Batch,
    rules: Rules = DEFAULT_RULES,
) -> bool:
    """Append a batch of facts with the next available ids. Return False if the batch was already loaded."""
    table = fact_table(rules)
    is_new = not warehouse.holds(SONGPLAYS, batch)
    append = partial(warehouse.append, batch=batch)

    def write_facts() -> None:
        if is_new:
            write_numbered(
                append,
                table,
                build_keyed_facts(events, songs, rules),
                next_id(warehouse, table),
            )

    write_with_quarantine(table, get_rejected_plays(events), rules, append, write_facts)
    return is_new


def revise_songplays(
    warehouse: Warehouse, table: Table, facts: DataFrame, **notes
) -> None:
    """Sync the stored fact table to the keyed ``facts``, applying only the differences in a single write."""
    with revision(warehouse, table, facts) as changes:
        write = partial(
            warehouse.replace_parts,
            parts=changes.parts,
            batch=record_retired_ids(warehouse, changes.retired),
            **notes,
        )
        write_numbered(
            write, table, changes.added, next_id(warehouse, table), changes.rewritten
        )


def write_numbered(
    write: Callable[..., object],
    table: Table,
    rows: DataFrame,
    first_id: int,
    with_ids: DataFrame | None = None,
) -> None:
    """Assign consecutive ids to ``rows`` and pass them to ``write``, along with the already numbered ``with_ids`` rows.

    Id assignment and file layout share one shuffle, so rows are written once. The next id is saved in the table metadata.
    """
    numbered_df, row_count = assign_ids_by_range(
        with_partition_column(rows, table),
        file_order(table, without="id"),
        start=first_id,
    )
    if with_ids is not None:
        numbered_df = numbered_df.unionByName(
            repartition_for_write(with_ids, table), allowMissingColumns=True
        )
    write(table, numbered_df, dealt=True, next_id=first_id + row_count)


def next_id(warehouse: Warehouse, table: Table) -> int:
    """Return the next available id, scanning the table only if the last write did not record it in the metadata."""
    state = warehouse.state(table)
    if "next_id" in state.notes or not state.pieces:
        return state.notes.get("next_id", 0)
    return warehouse.read(table).agg(coalesce(F.max("id") + 1, lit(0))).first()[0]


def _has_been_built(warehouse: Warehouse, table: Table) -> bool:
    """Return whether the table has been built since it was created, even if the build left it empty."""
    state = warehouse.state(table)
    return bool(state.pieces) or "next_id" in state.notes


def derive_star(
    events: DataFrame, catalog: DataFrame, rules: Rules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Return the star schema DataFrames by table name, without writing them or assigning fact ids."""
    songs = build_song_dimension(catalog, rules)
    return {
        TIME.name: build_time_dimension(events, rules),
        ARTISTS.name: build_artist_dimension(catalog, rules),
        SONGS.name: songs,
        USERS.name: build_user_dimension(events, rules),
        SONGPLAYS.name: build_play_facts(events, songs, rules),
    }


def build_emptiness_probes(
    events: DataFrame, catalog: DataFrame
) -> dict[str, DataFrame]:
    """Map each table name to a DataFrame that is empty exactly when the table would be. Only ``users`` needs a shuffle."""
    return {
        TIME.name: plays(events, "ts"),
        ARTISTS.name: admitted(catalog, ARTISTS, CATALOG_FEED),
        SONGS.name: admitted(catalog, SONGS, CATALOG_FEED),
        USERS.name: filled(events, "user_id", "ts")
        .groupBy("user_id")
        .agg(_last_event_is_play().alias("kept"))
        .where("kept"),
        SONGPLAYS.name: get_valid_plays(events),
    }


def _last_event_is_play() -> Column:
    return F.max(when(is_play(), col("ts"))) == F.max("ts")


def read_star(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {table.name: warehouse.read(table) for table in STAR_TABLES}


def check_star(warehouse: Warehouse, rules: Rules = DEFAULT_RULES) -> None:
    """With ``Rules.strict_keys``, raise ``LoadError`` if the stored tables violate a unique or foreign key constraint."""
    if rules.strict_keys:
        require_keys(read_star(warehouse))


def require_plays(events: DataFrame, rules: Rules = DEFAULT_RULES) -> None:
    """Raise ``LoadError`` if the fact table would be empty. Every valid play produces a fact, so finding one is enough."""
    if get_valid_plays(events, rules).isEmpty():
        raise LoadError("The star fails these checks: songplays (non_empty)")


def require_keys(star: dict[str, DataFrame]) -> None:
    reports = [unique_key_report(star), foreign_key_report(star)]
    failed_checks = [
        row for report in reports for row in report.where("violations > 0").collect()
    ]
    if failed_checks:
        names = [
            ".".join(filter(None, [row.table_name, row.column_name]))
            + f" ({row.check_name})"
            for row in failed_checks
        ]
        raise LoadError(f"The star fails these checks: {', '.join(names)}")


def table_counts(warehouse: Warehouse, tables: tuple[Table, ...]) -> DataFrame:
    """Return the row count and distinct key count of each stored table."""
    counts = [
        warehouse.read(table).agg(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(table.key or _STAGING_KEYS[table.name]).alias("key_count"),
        )
        for table in tables
    ]
    return reduce(DataFrame.unionByName, counts)
