"""Merge rebuilt facts into the stored fact table while preserving ids.

A rebuild recomputes every fact, but nearly all of them are already stored. The stored and target
rows are therefore diffed by count, and only the delta is applied:

- an unchanged fact keeps its id and load number;
- a removed fact passes its id to a new fact for the same play, if there is one;
- the remaining ids are retired and never reused, and the remaining new facts are appended.

Only partitions with updated or deleted facts are rewritten. Most plays have at most one fact on each
side and are resolved with a single join. Facts for the other plays are counted before the shuffle
and numbered by range, so the merge tolerates arbitrary skew towards one play.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from playmart.operators.bloom import bloom_prune, bloom_split, find_duplicate_hashes
from playmart.operators.joins import salted_lookup_join
from playmart.operators.numbering import with_rank
from playmart.operators.rows import collect_periods
from playmart.plans.facts import FACT_COLUMNS, PLAY_COLUMNS
from playmart.schemas import SONGPLAYS, Table
from playmart.storage.layout import LOAD_COLUMN
from playmart.storage.scratch import spilled
from playmart.storage.warehouse import Batch, Warehouse

RETIRED_FACTS = Table.of(
    "retired_songplays",
    {"revision": "bigint", "id": "bigint"},
    sort_by=("id",),
    part_by="revision",
)

_SOURCE = "revisions"

# Comparison keys: _SAME_FACT ignores the hidden length and year; _SAME_PLAY also ignores the matched song.
_SAME_FACT = (*FACT_COLUMNS, "_song")
_SAME_PLAY = (*PLAY_COLUMNS, "_song")

# The only columns that can differ between two facts for the same play.
_MATCH_COLUMNS = ("song_id", "artist_id", "_length", "_year")

_COPIES_PER_CHUNK = 1 << 16


class Revision(NamedTuple):
    """A change set: ``added`` facts without ids, the ``parts`` to replace, their ``rewritten`` facts and ``retired`` ids."""

    added: DataFrame
    parts: Sequence[str]
    rewritten: DataFrame | None
    retired: DataFrame | None = None


@contextmanager
def revision(
    warehouse: Warehouse, table: Table, facts: DataFrame
) -> Iterator[Revision]:
    """Yield the changes that turn the stored table into the keyed ``facts``, valid only inside the ``with`` block.

    If ``table`` differs from the stored table in types or bucketing, all partitions are rewritten with their ids preserved.
    """
    with ExitStack() as stack:

        def materialise(df: DataFrame) -> DataFrame:
            return stack.enter_context(spilled(df))

        play_hash = xxhash64(
            *(col(name).cast(table.stored_types[name]) for name in _SAME_PLAY)
        )
        sides = warehouse.read(table, hidden=True), materialise(facts)
        duplicate_hashes = materialise(
            find_duplicate_hashes(sides[0], play_hash).union(
                find_duplicate_hashes(sides[1], play_hash)
            )
        )
        (multi_old, single_old), (multi_new, single_new) = (
            bloom_split(
                side.withColumn("_hash", play_hash), duplicate_hashes, ["_hash"]
            )
            for side in sides
        )
        multi_old, single_pairs = materialise(multi_old.drop("_hash")), materialise(
            _join_stored_and_target(single_old, single_new)
        )
        deltas = materialise(_count_deltas(multi_old, multi_new))
        additions = _explode_copies(deltas.where("copies > 0"))
        surplus = deltas.where("copies < 0")
        single_inserts = single_pairs.where(isnull("id")).select(*_SAME_PLAY, "new.*")
        single_existing = single_pairs.where(isnotnull("id"))

        partition_expr = expr(table.part_by)
        single_changes = single_existing.where(
            ~_match_struct().eqNullSafe(col("new"))
        ).select(partition_expr.alias("part"))
        changed_partitions = collect_periods(
            single_changes.union(surplus.select("content.*").select(partition_expr)),
            "part",
        )
        partitions = (
            changed_partitions
            if warehouse.is_stored_as(table)
            else warehouse.parts(table)
        )
        if not changed_partitions:
            stored_df = warehouse.read(table, partitions, hidden=True)
            yield Revision(
                _union_facts(additions, single_inserts),
                partitions,
                stored_df if partitions else None,
            )
            return

        removals = materialise(_facts_to_retire(multi_old, surplus))
        same_fact_pairs = materialise(
            _pair_old_and_new(removals, additions, _SAME_FACT)
        )
        same_play_pairs = materialise(
            _pair_old_and_new(
                _unpaired_facts(same_fact_pairs, "old"),
                _unpaired_facts(same_fact_pairs, "new"),
                _SAME_PLAY,
            )
        )
        is_rewritten = (
            partition_expr.isin(partitions)
            if warehouse.is_stored_as(table)
            else lit(True)
        )
        rewritten_df = _union_facts(
            multi_old.where(is_rewritten).join(
                removals.select("id"), "id", "left_anti"
            ),
            _inherit_paired_ids(same_fact_pairs),
            _inherit_paired_ids(same_play_pairs).drop(LOAD_COLUMN),
            _carry_over_ids(single_existing.where(is_rewritten)),
        )
        retired_ids = (
            _unpaired_facts(same_play_pairs, "old")
            .select("id")
            .union(single_existing.where(isnull("new")).select("id"))
        )
        yield Revision(
            _union_facts(_unpaired_facts(same_play_pairs, "new"), single_inserts),
            partitions,
            rewritten_df,
            retired_ids,
        )


def last_revision(warehouse: Warehouse) -> int:
    """Return the number of revisions applied to the stored fact table."""
    return warehouse.state(SONGPLAYS).batches.get(_SOURCE, 0)


def record_retired_ids(warehouse: Warehouse, ids: DataFrame | None) -> Batch:
    """Record the ids the next revision retires, effective once the returned batch is committed to the fact table.

    Ids recorded by an interrupted revision are therefore never read, and the next attempt overwrites them.
    """
    revision_number = last_revision(warehouse) + 1
    retired_df = (
        None if ids is None else ids.withColumn("revision", lit(revision_number))
    )
    warehouse.replace_parts(RETIRED_FACTS, retired_df, [revision_number])
    return Batch(_SOURCE, revision_number)


def read_retired_ids(
    warehouse: Warehouse, after_revision: int, end_revision: int
) -> DataFrame:
    """Return the ``id`` of every fact retired after ``after_revision``, up to and including ``end_revision``."""
    warehouse.create(RETIRED_FACTS)
    return warehouse.read(
        RETIRED_FACTS, range(after_revision + 1, end_revision + 1)
    ).select("id")


def _wide_length() -> Column:
    """Cast ``_length`` to a wide decimal so values with different scales are comparable."""
    return col("_length").cast("decimal(27,9)").alias("_length")


def _content_struct() -> Column:
    """Pack a fact's data columns, excluding its id, into a ``content`` struct."""
    return struct(*_SAME_FACT, _wide_length(), "_year").alias("content")


def _match_struct() -> Column:
    return struct(
        *(_wide_length() if name == "_length" else name for name in _MATCH_COLUMNS)
    )


def _join_stored_and_target(stored_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Full-join plays with at most one fact per side. ``id`` is null if not stored; ``new`` holds the target match."""
    play_key = struct(*_SAME_PLAY).alias("play")
    old_df = stored_df.select("_hash", play_key, "id", LOAD_COLUMN, *_MATCH_COLUMNS)
    new_df = target_df.select("_hash", play_key, _match_struct().alias("new"))
    return old_df.join(new_df, ["_hash", "play"], "full").select(
        "play.*", "id", LOAD_COLUMN, *_MATCH_COLUMNS, "new"
    )


def _carry_over_ids(single_pairs: DataFrame) -> DataFrame:
    """Return each play's target fact with the stored id, keeping the load number unless the song changed."""
    same_song = expr("song_id <=> new.song_id AND artist_id <=> new.artist_id")
    load_number = when(same_song, col(LOAD_COLUMN)).alias(LOAD_COLUMN)
    return single_pairs.where(isnotnull("new")).select(
        *_SAME_PLAY, "new.*", "id", load_number
    )


def _union_facts(*facts: DataFrame) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), facts)


def _count_deltas(stored_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the target minus stored row count per ``content`` as ``copies``: positive if missing, negative if surplus."""
    signed_df = target_df.select(_content_struct(), lit(1).alias("sign")).union(
        stored_df.select(_content_struct(), lit(-1))
    )
    return (
        signed_df.groupBy("content")
        .agg(F.sum("sign").alias("copies"))
        .where("copies != 0")
    )


def _explode_copies(missing_df: DataFrame) -> DataFrame:
    """Explode counts into one row per ``copy``, numbered from 1. Large counts are chunked across tasks."""
    num_partitions = int(
        missing_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    chunks = missing_df.withColumn(
        "first", expr(f"explode(sequence(1L, copies, {_COPIES_PER_CHUNK}L))")
    )
    copy_numbers = sequence(
        "first", least("copies", col("first") + _COPIES_PER_CHUNK - 1)
    )
    return chunks.repartition(num_partitions, "content", "first").select(
        "content.*", explode(copy_numbers).alias("copy")
    )


def _facts_to_retire(stored_df: DataFrame, surplus: DataFrame) -> DataFrame:
    """Select the surplus stored facts to remove. Among exact duplicates, the highest ids are removed first."""
    candidates = bloom_prune(
        stored_df, surplus.select("content.*"), ["start_time", "user_id"]
    ).select(_content_struct(), "id", LOAD_COLUMN)
    ranked_df = with_rank(
        salted_lookup_join(candidates, surplus, ["content"], "inner", by="id"),
        [desc("id")],
        within=["content"],
    )
    return ranked_df.where("rank <= -copies").select("content.*", "id", LOAD_COLUMN)


def _pair_old_and_new(
    old_df: DataFrame, new_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Pair the n-th ``old`` fact with the n-th ``new`` fact that has the same ``join_keys``. Either side can be null."""

    def rank_within_key(facts: DataFrame, side: str) -> DataFrame:
        keyed_df = facts.select(
            struct(*join_keys).alias("shared"), struct(*facts.columns).alias(side)
        )
        return with_rank(keyed_df, [side], within=["shared"])

    return (
        rank_within_key(old_df, "old")
        .join(rank_within_key(new_df, "new"), ["shared", "rank"], "full")
        .select("old", "new")
    )


def _unpaired_facts(pairs: DataFrame, side: str) -> DataFrame:
    return pairs.where(isnull("new" if side == "old" else "old")).select(f"{side}.*")


def _inherit_paired_ids(pairs: DataFrame) -> DataFrame:
    """Return the new fact from each complete pair, with the old fact's id and load number."""
    return pairs.dropna().select("new.*", "old.id", f"old.{LOAD_COLUMN}").drop("copy")
