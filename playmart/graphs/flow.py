"""Artist-to-artist transitions within sessions, and PageRank over the transition graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    nullif,
    pmod,
    sequence,
    when,
    xxhash64,
)

from playmart.operators.joins import broadcast_if_small, salted_lookup_join
from playmart.reports.sessions import play_steps
from playmart.storage.scratch import checkpoint, checkpoint_by, spill

_LINKS_PER_SALT = 100_000


def count_artist_transitions(events: DataFrame) -> DataFrame:
    """Count direct transitions from a ``source`` artist to a different ``target`` artist, as ``weight``.

    Plays not directly followed by a different artist are counted under a null target, so every artist appears.
    """
    target = nullif(col("next.artist"), col("artist"))
    return (
        play_steps(events, "artist")
        .groupBy(col("artist").alias("source"), target.alias("target"))
        .agg(count("*").alias("weight"))
    )


def pagerank(
    transitions: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each artist's weighted PageRank ``score`` over a fixed number of iterations.

    Scores sum to 1, so the rank mass from teleportation and dangling nodes reduces to a single
    scalar shared by all artists. Only one scalar is collected to the driver per iteration.
    Edges are partitioned once, with high-degree nodes salted to limit skew, and only the
    scores are shuffled for each join.
    """
    transitions = spill(transitions)
    out_weight = F.sum(when(isnotnull("target"), col("weight"))).alias("outflow")
    num_salts = ceil(count("*") / _LINKS_PER_SALT).alias("salts")
    nodes = spill(
        transitions.groupBy("source")
        .agg(out_weight, num_salts)
        .withColumn("node", monotonically_increasing_id())
    )
    targets = nodes.select(
        col("source").alias("target"), col("node").alias("successor")
    )
    out_edges = salted_lookup_join(
        transitions.where(isnotnull("target")), nodes, ["source"], "inner", by="target"
    )
    edges = salted_lookup_join(
        out_edges, targets, ["target"], "inner", by="source", sample_from=transitions
    ).select(
        "node",
        pmod(xxhash64("successor"), "salts").alias("salt"),
        "successor",
        (col("weight") / col("outflow")).alias("share"),
    )
    # Zero-weight self-loops retain artists with no incoming edges and propagate each node's salt count.
    self_loops = nodes.select(
        "node",
        lit(0).alias("salt"),
        col("node").alias("successor"),
        lit(0.0).alias("share"),
        "salts",
    )
    edges = checkpoint_by(
        edges.unionByName(self_loops, allowMissingColumns=True), "node", "salt"
    )

    num_nodes = nodes.count()
    scores = nodes.select("node", "salts", lit(1 / max(num_nodes, 1)).alias("score"))
    for _ in range(iterations if num_nodes else 0):
        salted_scores = scores.select(
            "node", "score", explode(sequence(lit(0), col("salts") - 1)).alias("salt")
        )
        contributions = checkpoint(
            edges.join(broadcast_if_small(salted_scores, num_nodes), ["node", "salt"])
            .groupBy(col("successor").alias("node"))
            .agg(
                F.sum(col("score") * col("share")).alias("received"),
                F.max("salts").alias("salts"),
            )
        )
        base_score = (
            1 - damping * contributions.agg(F.sum("received")).first()[0]
        ) / num_nodes
        scores = contributions.select(
            "node", "salts", (base_score + damping * col("received")).alias("score")
        )
    return nodes.join(scores, "node").select(col("source").alias("artist"), "score")
