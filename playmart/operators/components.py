"""Connected components by iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from playmart.operators.joins import translate
from playmart.storage.scratch import release_spills, spill


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` linked to another by the edges (``a``, ``b``) with its connected ``component``.

    Each iteration rehashes the nodes and merges each into its lowest-hash neighbour, counting
    itself. This shrinks any graph by a constant fraction, so even a long chain converges in a
    logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database connected
    component analysis", ICDE 2020). A node's adjacency list is never collected in a single task.
    """
    mappings = []
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        endpoints = [
            struct(
                xxhash64(side, lit(len(mappings))).alias("luck"), col(side).alias("id")
            )
            for side in "ab"
        ]
        mapping = spill(
            edges.select(
                explode(array("a", "b")).alias("node"),
                least(*endpoints).alias("choice"),
            )
            .groupBy("node")
            .agg(F.min("choice")["id"].alias("component"))
        )
        mappings.append(mapping)
        previous_edges = edges
        edges = _deduplicate_edges(
            translate(translate(edges, "a", mapping), "b", mapping)
        )
        release_spills(previous_edges)

    labels = edges.select(col("a").alias("node"), col("b").alias("component"))
    for mapping in reversed(mappings):
        labels = translate(mapping, "component", labels)
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return spill(
        edges.where("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )
