"""Connected components of a graph of linked documents."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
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

from playmart.llm.tasks import map_partitions
from playmart.operators.joins import lookup_join, translate
from playmart.storage.scratch import release_spills, spill

EDGE_SCHEMA = "a long, b long"


def find_connected_components(
    edges: DataFrame, links_per_task: int = 1 << 20
) -> DataFrame:
    """Given edges (``a``, ``b``), label each linked ``node`` with the smallest node in its component (``class_id``).

    Each task first converts its edges to star graphs. Every node is then contracted into its smallest
    neighbour, and the process repeats on the remaining edges. Duplicate clusters are nearly stars and
    converge in one or two iterations. Alternate iterations order the nodes by hash, which also halves
    long chains. No step collects a node's full adjacency list.
    """
    edges, mappings = _materialize_edges(edges), []
    while edge_count := edges.count():
        # Coalesce small files, since more edges per task means fewer iterations.
        star_edges = map_partitions(
            edges.coalesce(math.ceil(edge_count / links_per_task)),
            _build_partition_stars,
            EDGE_SCHEMA,
        )
        priorities = {
            endpoint: (
                xxhash64(endpoint, lit(len(mappings))) if len(mappings) % 2 else lit(0)
            )
            for endpoint in "ab"
        }
        sort_keys = [
            struct(priorities[endpoint].alias("luck"), col(endpoint).alias("id"))
            for endpoint in "ab"
        ]
        candidates = star_edges.select(
            explode(array("a", "b")).alias("node"), least(*sort_keys).alias("choice")
        )
        mappings.append(
            spill(
                candidates.groupBy("node").agg(F.min("choice")["id"].alias("class_id"))
            )
        )
        previous_edges = edges
        edges = _materialize_edges(
            translate(translate(star_edges, "a", mappings[-1]), "b", mappings[-1])
        )
        release_spills(previous_edges)

    if len(mappings) < 2:
        return mappings[0] if mappings else edges.toDF("node", "class_id")
    labels = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        labels = translate(mapping, "class_id", labels)
    labels = spill(labels)
    min_nodes = labels.groupBy("class_id").agg(F.min("node").alias("least"))
    components = spill(
        lookup_join(labels, min_nodes, ["class_id"], "inner").select(
            "node", col("least").alias("class_id")
        )
    )
    release_spills(edges, labels, *mappings)
    return components


def build_star_edges(a: np.ndarray, b: np.ndarray) -> dict:
    """Return edges from the smallest node of each connected component to every other node in it."""
    nodes, node_indices = np.unique(np.append(a, b), return_inverse=True)
    a, b, roots = node_indices[: len(a)], node_indices[len(a) :], np.arange(len(nodes))
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        is_unmerged = roots[a] != roots[b]
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
    is_leaf = nodes[roots] != nodes
    return {"a": nodes[roots][is_leaf], "b": nodes[is_leaf]}


def _build_partition_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Convert a partition's edges to star graphs.

    Memory use is bounded by the task's share of the stored edges or one input split, whichever is larger.
    """
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        yield build_star_edges(edges["a"].to_numpy(), edges["b"].to_numpy())


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return spill(
        edges.where("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )
