"""Named queries for artist and listener graph analytics over a folder of datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.graphs import communities, cooccurrence, flow, identity
from playmart.sources.datasets import read_catalog, read_log


def artist_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's top five related artists by Jaccard similarity of their session sets."""
    return cooccurrence.find_related_artists(read_log(spark, data_dir))


def frequent_artist_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of two to four artists that frequently co-occur in sessions, for use as playlist seeds."""
    return cooccurrence.find_frequent_artist_sets(read_log(spark, data_dir))


def approx_similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of listeners with similar sets of played tracks."""
    return cooccurrence.find_similar_listeners(read_log(spark, data_dir))


def artist_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve duplicate artist ids by clustering on shared names."""
    return identity.cluster_artist_ids(read_catalog(spark, data_dir))


def artist_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score artists by weighted PageRank over the artist transition graph."""
    return flow.pagerank(flow.count_artist_transitions(read_log(spark, data_dir)))


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the artist transition graph with the Louvain method."""
    return communities.detect_communities(
        flow.count_artist_transitions(read_log(spark, data_dir))
    )
