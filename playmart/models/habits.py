"""Cluster listeners by their hour-of-day listening patterns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_position, col, expr, lit, transform

from playmart.functions.time import epoch_to_hour
from playmart.models.training import repartition_deterministically
from playmart.plans.admission import plays
from playmart.session import run_concurrently
from playmart.storage.scratch import checkpoint


def cluster_listeners(
    events: DataFrame,
    num_clusters: int = 4,
    min_plays: int = 20,
    seeds: Sequence[int] = (1, 2, 3),
) -> DataFrame:
    """Return the ``peak_hour`` and k-means ``cluster`` of each listener with at least ``min_plays`` plays.

    Features are the share of plays in each UTC hour. K-means can converge to a poor local
    optimum, so one model is fitted per seed and the one with the lowest training cost is used.
    """
    hourly_counts = expr(
        f"array({', '.join(f'count_if(hour = {hour})' for hour in range(24))})"
    )
    listeners = checkpoint(
        plays(events, "user_id", "ts")
        .withColumn("hour", epoch_to_hour("ts"))
        .groupBy("user_id")
        .agg(F.count("*").alias("plays"), hourly_counts.alias("by_hour"))
        .where(col("plays") >= min_plays)
    ).withColumns(
        {
            "peak_hour": (array_position("by_hour", array_max("by_hour")) - 1).cast(
                "int"
            ),
            "features": array_to_vector(
                transform("by_hour", lambda count: count / col("plays"))
            ),
        }
    )
    listener_count = listeners.count()
    if listener_count:
        training_data = repartition_deterministically(
            listeners, "user_id", listener_count
        )
        estimators = [
            KMeans(k=num_clusters, seed=seed, maxIter=100, predictionCol="cluster")
            for seed in seeds
        ]
        models = run_concurrently(
            events.sparkSession,
            *(partial(estimator.fit, training_data) for estimator in estimators),
        )
        clustered = min(
            models, key=lambda model: round(model.summary.trainingCost, 6)
        ).transform(listeners)
    else:
        clustered = listeners.withColumn("cluster", lit(0))
    return clustered.select("user_id", "plays", "peak_hour", "cluster")
