"""Community detection: groups of artists with more transitions between them than expected by chance.

Implements the Louvain method (Blondel et al., 2008) with synchronous updates. Nodes join the
neighbouring community with the highest modularity gain, communities become the nodes of a
coarsened graph, and the process repeats. Weights are integers and node ids are hashes of artist
names, so the result is deterministic regardless of partitioning. Every edge join is salted to
handle skew from high-degree nodes and large communities.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from playmart.operators.joins import lookup_join, salted_lookup_join, translate
from playmart.storage.scratch import release_spills, spill, spilled


def detect_communities(moves: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Return the ``strength`` (weighted degree) and ``community`` of each artist with a transition.

    Each community is labelled with its smallest artist name. Both node reassignment and graph
    coarsening stop once the modularity gain is at most ``tolerance``, which must be positive.
    Modularity cannot exceed 1, so termination is guaranteed.
    """
    directed_edges = spill(moves.where(isnotnull("target")))
    symmetric_edges = directed_edges.unionByName(
        directed_edges.select("target", "source", "weight").toDF(
            "source", "target", "weight"
        )
    )
    membership = (
        _compute_node_strengths(symmetric_edges)
        .withColumnRenamed("node", "artist")
        .withColumn("community", xxhash64("artist"))
    )
    edges = spill(
        _sum_weights(
            symmetric_edges.withColumns(
                {endpoint: xxhash64(endpoint) for endpoint in ("source", "target")}
            )
        )
    )
    total = edges.agg(F.sum("weight")).first()[0]

    step_counter = itertools.count()
    gain = math.inf if total else 0
    while gain > tolerance:
        labels, community_edges, gain = _run_louvain_level(
            edges, total, tolerance, step_counter
        )
        if gain > 0:
            release_spills(edges)
            previous_membership = membership
            edges = community_edges
            membership = spill(
                _relabel(previous_membership, "community", labels, by="artist")
            )
            release_spills(previous_membership, labels)

    community_names = membership.groupBy("community").agg(F.min("artist").alias("name"))
    return salted_lookup_join(
        membership, community_names, ["community"], "inner", by="artist"
    ).select("artist", "strength", col("name").alias("community"))


def _run_louvain_level(
    edges: DataFrame, total: int, tolerance: float, step_counter: Iterator[int]
) -> tuple[DataFrame, DataFrame, float]:
    """Run one level to convergence and return the community labels, coarsened graph and modularity gain.

    Each iteration evaluates every node once. Synchronous updates can lower modularity, in which
    case the iteration is discarded.
    """
    labels = spill(_compute_node_strengths(edges).withColumn("community", col("node")))
    community_edges = None
    strengths = labels.select(col("node").alias("source"), "strength")
    neighbour_edges = spill(
        salted_lookup_join(
            edges.where("source != target"), strengths, ["source"], "inner", by="target"
        )
    )
    initial_modularity = best_modularity = _compute_modularity(edges, total)
    gain = math.inf
    while gain > tolerance:
        intermediate_labels = _reassign_nodes(
            neighbour_edges, labels, total, next(step_counter)
        )
        new_labels = _reassign_nodes(
            neighbour_edges, intermediate_labels, total, next(step_counter)
        )
        source_relabelled = _relabel(edges, "source", new_labels, by="target")
        new_edges = spill(
            _sum_weights(
                _relabel(
                    source_relabelled,
                    "target",
                    new_labels,
                    by="source",
                    sample_from=edges,
                )
            )
        )
        gain = _compute_modularity(new_edges, total) - best_modularity
        if gain > 0:
            (labels, community_edges), (new_labels, new_edges), best_modularity = (
                (new_labels, new_edges),
                (labels, community_edges),
                best_modularity + gain,
            )
        release_spills(
            *(
                df
                for df in (intermediate_labels, new_labels, new_edges)
                if df is not None
            )
        )
    release_spills(neighbour_edges)
    return labels, community_edges, best_modularity - initial_modularity


def _reassign_nodes(
    edges: DataFrame, labels: DataFrame, total: int, step: int
) -> DataFrame:
    """Assign half of the nodes to their best community. Updating all at once would make neighbours oscillate.

    Edges already include the source's strength, and community sizes are added to the labels with a shuffle join.
    The edges therefore join a single node table, and only that table passes through the driver when it is
    small enough to broadcast.
    """
    is_active = pmod(xxhash64("source", lit(step // 2)), lit(2)) == step % 2
    community_sizes = labels.groupBy("community").agg(F.sum("strength").alias("size"))
    with spilled(
        lookup_join(labels, community_sizes.hint("merge"), ["community"], "inner")
    ) as labels_with_size:
        target_communities = labels_with_size.select(
            col("node").alias("target"), "community", "size"
        )
        active_edges = salted_lookup_join(
            edges.where(is_active), target_communities, ["target"], "inner", by="source"
        )
        candidate_moves = (
            active_edges.drop("target")
            .withColumnRenamed("source", "node")
            .withColumn("moves", lit(True))
        )
        current_assignments = labels_with_size.withColumns(
            {"weight": lit(0), "moves": lit(False)}
        )
        candidates = (
            candidate_moves.unionByName(current_assignments)
            .groupBy("node", "strength", "community", "size")
            .agg(F.sum("weight").alias("weight"), bool_and("moves").alias("moves"))
        )
        size_without_node = when(col("moves"), col("size")).otherwise(
            col("size") - col("strength")
        )
        loss = size_without_node * (col("strength") / total) - col("weight")
        best_community = F.min(struct(loss, "moves", "community"))["community"]
        return spill(
            candidates.groupBy("node", "strength").agg(
                best_community.alias("community")
            )
        )


def _compute_modularity(community_edges: DataFrame, total: int) -> float:
    """Compute modularity from a coarsened graph with one node per community, using exact sums."""
    internal_weight = when(col("source") == col("target"), col("weight")).otherwise(0)
    size = F.sum("weight").cast("decimal(18,0)")
    communities = community_edges.groupBy("source").agg(
        F.sum(internal_weight).alias("inside"), (size * size).alias("squared")
    )
    total_internal_weight, sum_of_squares = communities.agg(
        F.sum("inside"), F.sum("squared")
    ).first()
    return total_internal_weight / total - int(sum_of_squares) / total**2


def _compute_node_strengths(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("strength")
    )


def _sum_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def _relabel(
    rows: DataFrame,
    column: str,
    labels: DataFrame,
    by: str,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    return translate(rows, column, labels.select("node", "community"), by, sample_from)
