"""Classify shared and scripted accounts using labels from manual reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    struct,
    try_divide,
    when,
)

from playmart.models.training import fit_probability
from playmart.storage.scratch import checkpoint

LEGITIMATE_LABEL = "single"
MISUSE_LABELS = ("shared", "scripted")

_REPLAY_RATE = "(1 - (tracks + 10) / (plays + 10))"
_FEATURES = (
    "log1p(plays)",
    _REPLAY_RATE,
    "artist_variety",
    f"artist_variety * {_REPLAY_RATE}",
    "least(devices, 5)",
    "least(regular_devices, 5)",
    "least(places_per_day, 3)",
    "parallel_share",
)


def classify_accounts(
    signals: DataFrame, reviews: DataFrame, held_out: Column
) -> DataFrame:
    """Return misuse probabilities and a ``predicted`` label for each row of ``accounts.compute_account_signals``.

    ``reviews`` must have at most one ``verdict`` per ``user_id``. Training excludes ``held_out``
    accounts and those with unclear or missing verdicts. The most probable misuse label is
    predicted if its probability exceeds 0.5. Probabilities reflect the base rate among reviewed
    accounts, so they rank other accounts well but overestimate their risk.
    """
    inputs = array(*(expr(f"double({sql})") for sql in _FEATURES)).alias("inputs")
    examples = checkpoint(
        signals.select("user_id", "plays", inputs)
        .join(reviews.select("user_id", "verdict"), "user_id", "left")
        .withColumn("held_out", held_out)
    )
    training_data = examples.where(
        ~col("held_out") & col("verdict").isin(LEGITIMATE_LABEL, *MISUSE_LABELS)
    )
    probabilities = {
        label: F.round(
            fit_probability(
                training_data.withColumn("outcome", col("verdict") == label),
                penalty=0.003,
            ),
            6,
        )
        for label in MISUSE_LABELS
    }
    scored = examples.withColumns(
        {f"{label}_chance": probability for label, probability in probabilities.items()}
    )
    top_class = greatest(
        *(
            struct(col(f"{label}_chance").alias("chance"), lit(label).alias("name"))
            for label in MISUSE_LABELS
        )
    )
    return scored.drop("inputs").withColumn(
        "predicted",
        when(top_class["chance"] > 0.5, top_class["name"]).otherwise(LEGITIMATE_LABEL),
    )


def compare_flags_to_reviews(signals: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per review verdict, count all accounts and those with plays, plus flagged and suspected counts and shares."""
    flag_columns = ("flagged", "suspected")
    reviewed = reviews.join(signals.select("user_id", *flag_columns), "user_id", "left")
    counts = reviewed.groupBy("verdict").agg(
        count("*").alias("accounts"),
        count("flagged").alias("with_plays"),
        *(count_if(flag).alias(flag) for flag in flag_columns),
    )
    return counts.withColumns(
        {f"{flag}_share": try_divide(flag, "with_plays") for flag in flag_columns}
    )
