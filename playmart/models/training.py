"""Reproducible model training, independent of input partitioning and row order."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, exp, lit

_ROWS_PER_TASK = 20_000


def repartition_deterministically(df: DataFrame, key: str, num_rows: int) -> DataFrame:
    """Repartition and sort by a unique key, so the layout depends only on the data and ``num_rows``.

    MLlib's seeded sampling and summation order depend on partitioning, so this makes fitting reproducible.
    """
    return df.repartition(
        max(1, math.ceil(num_rows / _ROWS_PER_TASK)), key
    ).sortWithinPartitions(key)


def fit_probability(train_df: DataFrame, penalty: float) -> Column:
    """Fit a logistic regression and return the probability of ``outcome`` as an expression over the ``inputs`` array.

    Expects one row per ``user_id`` and an L2 ``penalty``. Uses the smoothed base rate if either class is missing.
    """
    num_rows, num_positives = train_df.agg(count("*"), count_if("outcome")).first()
    if num_positives in (0, num_rows):
        return lit((num_positives + 1) / (num_rows + 2))
    labelled = repartition_deterministically(train_df, "user_id", num_rows).select(
        array_to_vector("inputs").alias("features"),
        col("outcome").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=penalty, maxIter=50).fit(labelled)
    terms = (
        col("inputs")[i] * weight
        for i, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
