"""Churn risk and upgrade propensity models.

Both models train on features as of one horizon before the cutoff, with labels from the
period between then and the cutoff. Scoring uses features as of the cutoff, so no data
at or after it can leak into a score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, expr, floor, lit, when

from playmart.functions.time import DAY
from playmart.models.training import fit_probability
from playmart.operators.rows import filled
from playmart.plans.admission import is_play
from playmart.storage.scratch import checkpoint

HORIZON = 28 * DAY

_COUNTED_PAGES = {
    "likes": "Like",
    "dislikes": "Dislike",
    "adverts": "Advert",
    "upgrade_views": "Upgrade",
    "upgrades": "SubmitUpgrade",
}

# Rates are smoothed with pseudocounts of days or plays to reduce noise for new users.
_ACTIVITY_RATE = "days / (age + 7)"
_LAPSE_FEATURES = (
    "log1p(idle)",
    "log1p(days_7)",
    "log1p(days_14)",
    "log1p(days_28)",
    "log1p(plays_28)",
    _ACTIVITY_RATE,
    f"log1p(idle * {_ACTIVITY_RATE})",
    "int(is_free)",
    "likes / (plays + 20)",
    "dislikes / (plays + 20)",
)
_UPGRADE_FEATURES = (
    "log1p(idle)",
    "log1p(days_28)",
    "log1p(plays_28)",
    _ACTIVITY_RATE,
    "log1p(upgrade_views_28)",
    "upgrade_views / (free_plays + 20)",
    "adverts / (free_plays + 20)",
    "likes / (plays + 20)",
)


def score_lapse_risk(events: DataFrame, cutoff: int) -> DataFrame:
    """Score each existing listener's ``risk`` of no plays in the four weeks from ``cutoff`` (epoch seconds).

    ``lapsed`` is the observed outcome, limited to the period the log covers.
    """
    scored = _backtest(
        events, cutoff, lit(True), col("later_plays") == 0, _LAPSE_FEATURES
    )
    return scored.select(
        "user_id",
        col("plays").alias("plays_before"),
        col("outcome").alias("lapsed"),
        col("probability").alias("risk"),
    )


def score_upgrade_propensity(events: DataFrame, cutoff: int) -> DataFrame:
    """Score the four-week upgrade probability (``chance``) of users whose last play before ``cutoff`` was free-tier."""
    scored = _backtest(
        events, cutoff, col("is_free"), col("later_upgrades") > 0, _UPGRADE_FEATURES
    )
    return scored.select(
        "user_id", col("outcome").alias("upgraded"), col("probability").alias("chance")
    )


def build_user_snapshots(events: DataFrame, cutoffs: Sequence[int]) -> DataFrame:
    """Build point-in-time features and four-week outcomes for each ``cutoff`` and user with an earlier play.

    Cutoffs must be UTC midnights, so a single aggregation by user and day serves all of them.
    """
    if any(cutoff % DAY for cutoff in cutoffs):
        raise ValueError("A cutoff must be the first second of a UTC day")
    ts, level = col("ts"), col("level")
    daily_activity = (
        filled(events, "user_id", "ts")
        .where(ts < max(cutoffs) + HORIZON)
        .groupBy("user_id", floor(ts / DAY).alias("day"))
        .agg(
            count_if(is_play()).alias("plays"),
            count_if(is_play() & (level == "free")).alias("free_plays"),
            F.max(when(is_play() & (level == "free"), ts)).alias("last_free"),
            F.max(when(is_play() & (level != "free"), ts)).alias("last_other"),
            *(
                count_if(col("page") == page).alias(name)
                for name, page in _COUNTED_PAGES.items()
            ),
        )
        .withColumn("cutoff", explode(lit(list(cutoffs))))
        .withColumn("ago", col("cutoff") / DAY - col("day"))
    )
    in_history = "ago > 0"
    in_horizon = f"ago <= 0 AND ago > -{HORIZON // DAY}"
    measures = {
        **{
            name: f"sum(if({in_history}, {name}, 0))"
            for name in ("plays", "free_plays", *_COUNTED_PAGES)
        },
        **{
            f"days_{lookback}": f"count_if({in_history} AND ago <= {lookback})"
            for lookback in (7, 14, 28)
        },
        **{
            f"{name}_28": f"sum(if({in_history} AND ago <= 28, {name}, 0))"
            for name in ("plays", "upgrade_views")
        },
        "days": f"count_if({in_history})",
        "age": "max(ago)",
        "idle": f"min(if({in_history} AND plays > 0, ago, NULL))",
        "is_free": f"coalesce(max(if({in_history}, last_free, NULL)), -1) > coalesce(max(if({in_history}, last_other, NULL)), -1)",
        "later_plays": f"sum(if({in_horizon}, plays, 0))",
        "later_upgrades": f"sum(if({in_horizon}, upgrades, 0))",
    }
    aggregates = [expr(sql).alias(name) for name, sql in measures.items()]
    return (
        daily_activity.groupBy("cutoff", "user_id").agg(*aggregates).where("plays > 0")
    )


def _backtest(
    events: DataFrame,
    cutoff: int,
    eligible: Column,
    outcome: Column,
    features: Sequence[str],
) -> DataFrame:
    inputs = array(*(expr(f"double({sql})") for sql in features))
    examples = checkpoint(
        build_user_snapshots(events, [cutoff - HORIZON, cutoff])
        .where(eligible)
        .select(
            "cutoff",
            "user_id",
            "plays",
            outcome.alias("outcome"),
            inputs.alias("inputs"),
        )
    )
    probability = fit_probability(examples.where(col("cutoff") < cutoff), penalty=0.1)
    return examples.where(col("cutoff") == cutoff).withColumn(
        "probability", F.round(probability, 6)
    )
