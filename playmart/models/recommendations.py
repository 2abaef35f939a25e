"""Top-k recommendations of unplayed tracks for each listener."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    desc,
    explode,
    isnull,
    least,
    lit,
    sequence,
)

from playmart.operators.joins import lookup_join, salted_lookup_join
from playmart.operators.numbering import with_rank
from playmart.operators.rows import top_per_group
from playmart.plans.admission import plays
from playmart.schemas import TRACK_KEY
from playmart.storage.scratch import spill

_RANKS_PER_CHUNK = 1000

# AQE sizes tasks by input bytes, so it cannot account for each row exploding into many candidates.
_OFFERS_PER_TASK = 500_000


def recommend(events: DataFrame, k: int = 10, loyalty: float = 0.4) -> DataFrame:
    """Return the top ``k`` unplayed tracks per listener, or all of them if fewer exist.

    The ``score`` models a listener's next new track. With probability ``loyalty`` they return
    to an artist, weighted by their plays, and pick one of that artist's tracks, weighted by
    audience (distinct listeners). Otherwise they pick from the whole catalog, weighted by audience.

    Within an artist, and across all unplayed artists, ranking by score equals ranking by audience.
    A listener who has played n tracks of a ranked list therefore has their top ``k`` in its first n + k.
    Scoring only those candidates is exact, and scales with play history rather than users times tracks.
    """
    heard = spill(
        plays(events, "user_id", *TRACK_KEY)
        .groupBy("user_id", *TRACK_KEY)
        .agg(count("*").alias("plays"))
    )
    audiences = heard.groupBy(*TRACK_KEY).agg(count("*").alias("audience"))
    by_audience = [desc("audience"), *TRACK_KEY]

    affinities = spill(_artist_affinities(heard, k))
    users = spill(
        heard.groupBy("user_id").agg(
            (count("*") + k).alias("depth"), lit(0.0).alias("pull")
        )
    )
    num_partitions = _estimate_num_partitions(
        affinities.select("depth").union(users.select("depth"))
    )
    artist_candidates = _join_ranked_lists(
        affinities,
        with_rank(audiences, by_audience, within=["artist"]),
        ["artist", "rank"],
        num_partitions,
    )
    catalog_candidates = _join_ranked_lists(
        users, with_rank(audiences, by_audience), ["rank"], num_partitions
    )

    score = (loyalty * col("pull") + (1 - loyalty) / max(heard.count(), 1)) * col(
        "audience"
    )
    candidates = artist_candidates.unionByName(catalog_candidates).select(
        "user_id", *TRACK_KEY, score.alias("score")
    )
    top_k = top_per_group(
        _best_unplayed_candidates(candidates, heard, num_partitions),
        ["user_id"],
        [desc("score"), *TRACK_KEY],
        k,
    )
    return top_k.select("user_id", "rank", *TRACK_KEY, "score")


def _artist_affinities(heard: DataFrame, k: int) -> DataFrame:
    """Compute the candidate count (``depth``) and affinity weight (``pull``) per listener and played artist.

    ``pull`` times a track's audience is the probability of picking that track when returning to a known artist.
    """
    user_artist_counts = heard.groupBy("user_id", "artist").agg(
        count("*").alias("tracks"), F.sum("plays").alias("plays")
    )
    user_totals = heard.groupBy("user_id").agg(F.sum("plays").alias("all_plays"))
    artist_totals = heard.groupBy("artist").agg(
        count("*").alias("audiences"), count_distinct("song").alias("songs")
    )
    return lookup_join(
        lookup_join(user_artist_counts, user_totals, ["user_id"], "inner"),
        artist_totals,
        ["artist"],
        "inner",
    ).select(
        "user_id",
        "artist",
        least(col("tracks") + k, "songs").alias("depth"),
        (col("plays") / col("all_plays") / col("audiences")).alias("pull"),
    )


def _estimate_num_partitions(user_depths: DataFrame) -> int:
    """Return enough partitions to use every core and bound the number of candidates per task."""
    num_candidates = user_depths.agg(F.sum("depth")).first()[0] or 0
    return max(
        math.ceil(num_candidates / _OFFERS_PER_TASK),
        user_depths.sparkSession.sparkContext.defaultParallelism,
    )


def _join_ranked_lists(
    user_depths: DataFrame, lists: DataFrame, keys: list[str], num_partitions: int
) -> DataFrame:
    """Join each listener to the top ``depth`` entries of a ranked list. Salted because the top ranks are hot keys."""
    return salted_lookup_join(
        _explode_ranks(user_depths, num_partitions),
        spill(lists),
        keys,
        "inner",
        by="user_id",
    )


def _explode_ranks(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Explode each row into one row per ``rank`` from 1 to ``depth``, splitting long ranges across tasks in chunks."""
    chunk_starts = sequence(lit(1), "depth", lit(_RANKS_PER_CHUNK))
    chunks = rows.withColumn("first", explode(chunk_starts)).repartition(
        num_partitions, "user_id", "first"
    )
    chunk_end = least(col("first") + _RANKS_PER_CHUNK - 1, "depth")
    return chunks.withColumn("rank", explode(sequence("first", chunk_end))).drop(
        "first", "depth"
    )


def _best_unplayed_candidates(
    candidates: DataFrame, heard: DataFrame, num_partitions: int
) -> DataFrame:
    """Keep the highest score per listener and track, and drop played tracks, in a single shuffle.

    Each group has at most three rows, so map-side aggregation would use a lot of memory for little benefit.
    """
    return (
        candidates.unionByName(heard.drop("plays"), allowMissingColumns=True)
        .repartition(num_partitions, "user_id", *TRACK_KEY)
        .groupBy("user_id", *TRACK_KEY)
        .agg(F.max("score").alias("score"), bool_or(isnull("score")).alias("heard"))
        .where(~col("heard"))
    )
