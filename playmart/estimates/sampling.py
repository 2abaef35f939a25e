"""Deterministic stratified sampling of listeners, retaining all their events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    lit,
    when,
    xxhash64,
)

from playmart.operators.joins import salted_lookup_join
from playmart.operators.numbering import with_rank
from playmart.plans.admission import plays
from playmart.schemas import Table
from playmart.storage.warehouse import Warehouse

SAMPLED_LISTENERS = Table.of(
    "sampled_listeners",
    {"user_id": "bigint", "stratum": "string", "weight": "double"},
    sort_by=("user_id",),
)
SAMPLED_EVENTS = "sampled_events"


def sample_listeners_by_stratum(
    events: DataFrame, sampling_interval: int = 10, seed: int = 20210101
) -> DataFrame:
    """Sample exactly ``ceil(size / sampling_interval)`` listeners from each stratum (ever paid, never paid).

    Listeners are ranked by a seeded hash of their id, so selection is independent of play count
    and row order. ``weight`` is the number of listeners that each sampled listener represents.
    """
    stratum = when(count_if(col("level") == "paid") > 0, "paid").otherwise("free")
    listeners = (
        plays(events, "user_id").groupBy("user_id").agg(stratum.alias("stratum"))
    )
    ranked = with_rank(
        listeners, [xxhash64("user_id", lit(seed)), "user_id"], within=["stratum"]
    )
    quotas = ranked.groupBy("stratum").agg(
        count("*").alias("size"), ceil(count("*") / sampling_interval).alias("quota")
    )
    sample = ranked.join(broadcast(quotas), "stratum").where("rank <= quota")
    return sample.select(
        "user_id", "stratum", (col("size") / col("quota")).alias("weight")
    )


def write_sample(
    warehouse: Warehouse, events: DataFrame, sample: DataFrame
) -> DataFrame:
    """Write the sampled listeners and all their events. Return the listeners with an ``events`` count."""
    listeners = warehouse.store(SAMPLED_LISTENERS, sample)
    sampled_events = salted_lookup_join(
        events, listeners.select("user_id"), ["user_id"], "left_semi"
    )
    stored_events = warehouse.store(
        Table.of(SAMPLED_EVENTS, dict(events.dtypes)), sampled_events
    )
    event_counts = stored_events.groupBy("user_id").agg(count("*").alias("events"))
    return listeners.join(event_counts, "user_id").select(
        "user_id", "stratum", "events", "weight"
    )
