"""Approximate counts and quantiles from mergeable, bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    to_json,
    trunc,
)

from playmart.functions.time import epoch_to_date, week_start, epoch_to_week
from playmart.operators.rows import filled
from playmart.plans.admission import plays
from playmart.schemas import SESSION_KEY, TRACK_KEY, Table
from playmart.storage.warehouse import Batch, Warehouse

DAILY_AUDIENCE = Table.of(
    "daily_audience",
    {"day": "date", "level": "string", "plays": "bigint", "listeners": "binary"},
    sort_by=("day", "level"),
)

# HyperLogLog sketches of 2**14 one-byte registers: 16 KB at most, with a standard error of 0.8%.
_REGISTER_BITS = 14

# Number of groups in which frequent-items sketches are pre-aggregated before the final merge.
_MERGE_GROUPS = 256


def estimate_artist_audiences(events: DataFrame) -> DataFrame:
    """Count plays and estimate distinct listeners per artist. Estimates are near-exact at low cardinality."""
    listeners = hll_sketch_estimate(hll_sketch_agg("user_id", _REGISTER_BITS))
    by_artist = plays(events, "artist", "user_id").groupBy("artist")
    return by_artist.agg(count("*").alias("plays"), listeners.alias("listeners"))


def append_daily_audience(
    warehouse: Warehouse, events: DataFrame, batch: Batch | None = None
) -> None:
    """Append a batch's play count and HyperLogLog listener sketch per day and level.

    Sketches are mergeable, so late-arriving plays simply add another row for their day.
    """
    daily_sketches = (
        plays(events, "user_id", "ts")
        .groupBy(epoch_to_date("ts").alias("day"), "level")
        .agg(
            count("*").alias("plays"),
            hll_sketch_agg("user_id", _REGISTER_BITS).alias("listeners"),
        )
    )
    warehouse.append(DAILY_AUDIENCE, daily_sketches, batch)


def roll_up_audience(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into play counts and estimated listeners per day, week, month and all time."""
    period_starts = {
        "day": col("day"),
        "week": week_start("day"),
        "month": trunc("day", "month"),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(name).alias("period"), start.alias("period_start"))
        for name, start in period_starts.items()
    ]
    return (
        daily_sketches.select("*", inline(array(*periods)))
        .groupBy("period", "period_start", "level")
        .agg(
            F.sum("plays").alias("plays"),
            hll_sketch_estimate(hll_union_agg("listeners")).alias("listeners"),
        )
    )


def estimate_session_quantiles(events: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Count sessions and estimate duration quantiles in seconds, grouped by session start week.

    Each quantile is an observed duration, with a relative rank error of at most ``1 / accuracy``.
    """
    sessions = (
        filled(events, *SESSION_KEY, "ts")
        .groupBy(*SESSION_KEY)
        .agg(F.min("ts").alias("start"), F.max("ts").alias("end"))
    )
    quantiles = percentile_approx(col("end") - col("start"), [0.5, 0.9, 0.99], accuracy)
    return sessions.groupBy(epoch_to_week("start").alias("week")).agg(
        count("*").alias("sessions"),
        *(quantiles[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))),
    )


def find_heavy_hitter_tracks(
    events: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Find every track with at least ``min_share`` of all plays, in one pass with fixed memory per task.

    The error in a track's ``plays`` is at most ``max_error`` times the total, so tracks with
    a share as low as ``min_share - 2 * max_error`` may appear as false positives.
    """
    # A sketch that tracks n items has an error below 3.5 / n of its total input count.
    max_items_tracked = round(3.5 / max_error)
    top_k = round(1 / (min_share - 2 * max_error)) + 1
    sketches = (
        plays(events, *TRACK_KEY)
        .select(
            to_json(array(*TRACK_KEY)).alias("track"),
            (spark_partition_id() % _MERGE_GROUPS).alias("group"),
        )
        .groupBy("group")
        .agg(
            expr(f"approx_top_k_accumulate(track, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("plays"),
        )
    )
    # Group by a constant so that an empty log yields no rows; combining zero sketches would fail.
    merged = sketches.groupBy(lit("all")).agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
        ).alias("top"),
        F.sum("plays").alias("total_plays"),
    )
    track = from_json("item", "array<string>")
    return (
        merged.select(inline("top"), "total_plays")
        .where(col("count") >= (min_share - max_error) * col("total_plays"))
        .select(
            track[0].alias("artist"),
            track[1].alias("song"),
            col("count").alias("plays"),
            "total_plays",
        )
    )
