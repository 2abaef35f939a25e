"""Entity resolution for artist ids that refer to the same artist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from playmart.functions.text import normalize_text
from playmart.operators.components import connected_components
from playmart.operators.joins import lookup_join
from playmart.operators.rows import filled


def cluster_artist_ids(catalog: DataFrame) -> DataFrame:
    """Cluster artist ids connected by shared names, returning each id with its cluster's minimum id and size.

    Names are trimmed and lowercased before comparison. Each id is linked to the minimum id for each
    of its names, so a name shared by n ids produces n edges rather than n squared.
    """
    records = filled(catalog, "artist_id")
    names = (
        records.select("artist_id", normalize_text("artist_name").alias("name"))
        .where("name != ''")
        .distinct()
    )
    min_id_by_name = names.groupBy("name").agg(F.min("artist_id").alias("hub"))
    edges = lookup_join(names, min_id_by_name, ["name"], "inner").select(
        col("artist_id").alias("a"), col("hub").alias("b")
    )

    labels = connected_components(edges).withColumnRenamed("node", "artist_id")
    clusters = labels.groupBy("component").agg(
        F.min("artist_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    membership = lookup_join(labels, clusters, ["component"], "inner")
    return (
        records.select("artist_id")
        .distinct()
        .join(membership, "artist_id", "left")
        .select(
            "artist_id",
            coalesce("cluster_id", "artist_id").alias("cluster_id"),
            "cluster_size",
        )
        .fillna(1, "cluster_size")
    )
