"""Listener retention and free-to-paid conversion reports.

Windows partitioned by user process at most one row per calendar day, regardless of the user's event volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    lag,
    lead,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    when,
)

from playmart.functions.time import epoch_to_date, epoch_to_week
from playmart.operators.joins import lookup_join, salted_lookup_join
from playmart.operators.numbering import with_rank
from playmart.operators.rows import filled
from playmart.plans.admission import plays
from playmart.storage.scratch import checkpoint


def active_days(events: DataFrame) -> DataFrame:
    """Return the distinct (``user_id``, ``day``) pairs with at least one play."""
    return (
        plays(events, "user_id", "ts")
        .select("user_id", epoch_to_date("ts").alias("day"))
        .distinct()
    )


def rolling_active(events: DataFrame, spans: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """Count new listeners and exact rolling active listeners (1, 7 and 28 days by default) per calendar day.

    A day with a play keeps its user active until the span expires or they play again. Each such
    interval becomes a +1 and a -1 delta, and a running sum gives the counts without exploding
    each row across its 28 days. The window functions process one row per calendar day.
    """
    span_columns = {span: f"active_{span}d" for span in spans}
    date_window = Window.orderBy("changed")
    last_active_day = F.max(when(col("visits") > 0, col("changed"))).over(
        Window.partitionBy()
    )
    running_counts = _daily_changes(active_days(events), span_columns).select(
        "changed",
        "new_listeners",
        *(F.sum(name).over(date_window).alias(name) for name in span_columns.values()),
        least(date_sub(lead("changed").over(date_window), 1), last_active_day).alias(
            "until"
        ),
    )
    daily_counts = running_counts.where("changed <= until").withColumn(
        "day", explode(sequence("changed", "until"))
    )
    new_listeners = when(col("day") == col("changed"), col("new_listeners")).otherwise(
        0
    )
    return daily_counts.select(
        "day", *span_columns.values(), new_listeners.alias("new_listeners")
    )


def cohorts(events: DataFrame) -> DataFrame:
    """Compute weekly listener retention for cohorts defined by week of first play."""

    def weeks_since_cohort_start(week_column: str) -> Column:
        return (datediff(week_column, "cohort_week") / 7).cast("int")

    user_weeks = (
        plays(events, "user_id", "ts")
        .select("user_id", epoch_to_week("ts").alias("week"))
        .distinct()
    )
    active_counts = checkpoint(
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_week", "week")
        .agg(count("*").alias("active"))
    ).withColumn("week_no", weeks_since_cohort_start("week"))
    last_week = active_counts.agg(F.max("week")).scalar()
    cohort_spine = (
        active_counts.where("week_no = 0")
        .select(
            "cohort_week",
            col("active").alias("cohort_size"),
            last_week.alias("last_week"),
        )
        .withColumn(
            "week_no", explode(sequence(lit(0), weeks_since_cohort_start("last_week")))
        )
    )
    return (
        cohort_spine.join(active_counts, ["cohort_week", "week_no"], "left")
        .fillna(0, "active")
        .select("cohort_week", "week_no", "cohort_size", "active")
        .withColumn("retention", col("active") / col("cohort_size"))
    )


def streaks(events: DataFrame) -> DataFrame:
    """Count each listener's streaks of consecutive days with a play, and find their longest streak and gap."""
    user_window = Window.partitionBy("user_id").orderBy("day")
    user_days = active_days(events).withColumns(
        {
            "streak": date_sub("day", row_number().over(user_window)),
            "days_off": coalesce(
                datediff("day", lag("day").over(user_window)) - 1, lit(0)
            ),
        }
    )
    user_streaks = user_days.groupBy("user_id", "streak").agg(
        F.min("day").alias("start"),
        count("*").cast("int").alias("days"),
        F.max("days_off").alias("days_off"),
    )
    return user_streaks.groupBy("user_id").agg(
        count("*").cast("int").alias("streaks"),
        F.max("days").alias("longest_days"),
        min_by("start", struct(-col("days"), "start")).alias("longest_start"),
        F.max("days_off").alias("longest_break"),
    )


def funnel(events: DataFrame) -> DataFrame:
    """Compute the upgrade funnel by week of first free play: page viewers, upgrades and median time to convert."""
    user_events = filled(events, "user_id", "ts")
    steps = (
        plays(user_events)
        .where(col("level") == "free")
        .groupBy("user_id")
        .agg(F.min("ts").alias("listened"))
    )
    steps = _add_funnel_step(
        steps,
        user_events.where(col("page") == "Upgrade"),
        after="listened",
        name="looked",
    )
    steps = _add_funnel_step(
        steps,
        user_events.where(col("page") == "SubmitUpgrade"),
        after="looked",
        name="paid",
    )

    users = steps.withColumns(
        {"week": epoch_to_week("listened"), "seconds": col("paid") - col("listened")}
    )
    weekly_counts = users.groupBy("week").agg(
        count("*").alias("free_listeners"),
        count("looked").alias("viewed"),
        count("paid").alias("upgraded"),
    )
    # Compute the exact median by rank, since the built-in median collects a week's values in a single task.
    conversion_times = filled(users, "seconds").select("week", "seconds", "user_id")
    is_median_rank = F.abs(2 * col("rank") - col("upgraded") - 1) <= 1
    median_rows = lookup_join(
        with_rank(conversion_times, ["seconds", "user_id"], within=["week"]),
        weekly_counts,
        ["week"],
        "inner",
        is_median_rank,
    )
    return weekly_counts.join(
        median_rows.groupBy("week").agg(avg("seconds").alias("median_seconds")),
        "week",
        "left",
    )


def _daily_changes(user_days: DataFrame, span_columns: dict[int, str]) -> DataFrame:
    """Compute visits, new listeners and each span's active listener delta per change date (``changed``)."""
    user_window = Window.partitionBy("user_id").orderBy("day")
    user_days = user_days.select(
        "day",
        lead("day").over(user_window).alias("next_day"),
        lag("day").over(user_window).isNull().alias("is_new"),
    )

    # Each visit emits a start boundary (span 0) and, per span, an end boundary on the day it stops counting.
    def make_boundary(day: Column, span: int) -> Column:
        return struct(day.alias("changed"), lit(span).alias("span"))

    end_boundaries = [
        make_boundary(least(date_add("day", span), "next_day"), span)
        for span in span_columns
    ]
    is_visit = col("span") == 0
    return (
        user_days.select(
            inline(array(make_boundary(col("day"), 0), *end_boundaries)), "is_new"
        )
        .groupBy("changed")
        .agg(
            count_if(is_visit).alias("visits"),
            count_if(is_visit & col("is_new")).alias("new_listeners"),
            *(
                (count_if(is_visit) - count_if(col("span") == span)).alias(name)
                for span, name in span_columns.items()
            ),
        )
    )


def _add_funnel_step(
    steps: DataFrame, step_events: DataFrame, after: str, name: str
) -> DataFrame:
    """Add column ``name`` with the time of each user's first step event at or after their previous step."""
    eligible_events = salted_lookup_join(
        step_events.select("user_id", "ts"), steps, ["user_id"], "inner"
    ).where(col("ts") >= col(after))
    return checkpoint(
        steps.join(
            eligible_events.groupBy("user_id").agg(F.min("ts").alias(name)),
            "user_id",
            "left",
        )
    )
