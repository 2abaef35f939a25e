"""Artist co-occurrence within sessions, and listener similarity by played tracks."""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, desc, explode, get, reverse, size

from playmart.operators.itemsets import find_top_pair_candidates, find_frequent_itemsets
from playmart.operators.joins import salted_lookup_join
from playmart.operators.rows import top_per_group
from playmart.operators.set_similarity import find_similar_sets
from playmart.plans.admission import plays
from playmart.schemas import SESSION_KEY, TRACK_KEY


def find_related_artists(
    events: DataFrame, k: int = 5, min_support: int = 3
) -> DataFrame:
    """Return each artist's top ``k`` related artists by Jaccard similarity of their session sets."""
    singletons, pairs = find_top_pair_candidates(
        plays(events, *SESSION_KEY, "artist"), SESSION_KEY, "artist", min_support, k
    )
    items = col("items")
    symmetric_pairs = pairs.withColumn("items", explode(array(items, reverse(items))))
    edges = symmetric_pairs.select(items[0], items[1], "support").toDF(
        "artist", "other_artist", "shared"
    )
    for join_key, salt_column in [
        ("artist", "other_artist"),
        ("other_artist", "artist"),
    ]:
        session_counts = singletons.select(items[0], "support").toDF(
            join_key, f"{join_key}_sessions"
        )
        edges = salted_lookup_join(
            edges, session_counts, [join_key], "inner", by=salt_column
        )
    union_size = col("artist_sessions") + col("other_artist_sessions") - col("shared")
    scored = edges.withColumn("similarity", col("shared") / union_size)
    top_related = top_per_group(
        scored, ["artist"], [desc("similarity"), desc("shared"), "other_artist"], k
    )
    return top_related.select("artist", "rank", "other_artist", "shared", "similarity")


def find_frequent_artist_sets(
    events: DataFrame, min_support: int = 20, max_size: int = 4
) -> DataFrame:
    """Find all itemsets of 2 to ``max_size`` artists that occur in at least ``min_support`` sessions."""
    itemsets_by_size = find_frequent_itemsets(
        plays(events, *SESSION_KEY, "artist"),
        SESSION_KEY,
        "artist",
        min_support,
        max_size,
    )
    return reduce(DataFrame.unionByName, itemsets_by_size[1:]).select(
        *(get("items", i).alias(f"artist_{i + 1}") for i in range(max_size)),
        size("items").alias("size"),
        col("support").alias("sessions"),
    )


def find_similar_listeners(
    events: DataFrame, threshold: Fraction = Fraction(1, 2), min_tracks: int = 10
) -> DataFrame:
    """Find pairs of listeners whose sets of played tracks have a Jaccard similarity of at least ``threshold``."""
    pairs = find_similar_sets(
        plays(events, "user_id", *TRACK_KEY),
        "user_id",
        TRACK_KEY,
        threshold,
        min_tracks,
    )
    return pairs.withColumnsRenamed({"a": "user_a", "b": "user_b"})
