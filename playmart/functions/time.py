"""UTC calendar arithmetic on epoch values, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    date_sub,
    dayofmonth,
    dayofweek,
    expr,
    floor,
    hour,
    lit,
    month,
    pmod,
    raise_error,
    timestamp_diff,
    trunc,
    weekday,
    weekofyear,
    when,
    year,
)

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY

TICKS_PER_SECOND = {"s": 1, "ms": 1000}

# 9999-12-31 23:59:59, the last second that SQL timestamps and Python can represent.
MAX_EPOCH_SECOND = 253_402_300_799

_TICK_INTERVALS = {"s": "INTERVAL 1 SECOND", "ms": "INTERVAL '0.001' SECOND"}


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def max_epoch(unit: str) -> int:
    """Return the maximum supported epoch value (the end of year 9999) in the given unit."""
    return (MAX_EPOCH_SECOND + 1) * TICKS_PER_SECOND[unit] - 1


def day_start_epoch(day: date) -> int:
    """Return midnight UTC of the given date in epoch seconds."""
    return (day - date(1970, 1, 1)).days * DAY


def to_timestamp(epoch: Column | str, unit: str = "s") -> Column:
    """Convert an epoch value to a TIMESTAMP_NTZ in UTC."""
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + _to_column(epoch) * expr(
        _TICK_INTERVALS[unit]
    )


def to_checked_timestamp(epoch: str, unit: str) -> Column:
    """Like ``to_timestamp``, but fail on values beyond year 9999, which usually indicate a wrong unit."""
    error_message = f"{epoch} lies beyond the year 9999 with epoch_unit = '{unit}'"
    return when(col(epoch) > max_epoch(unit), raise_error(error_message)).otherwise(
        to_timestamp(epoch, unit)
    )


def to_epoch(timestamp: Column | str) -> Column:
    """Convert a TIMESTAMP_NTZ in UTC to epoch seconds."""
    return timestamp_diff(
        "SECOND", expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), _to_column(timestamp)
    )


def floor_to(value: Column | str, step: int) -> Column:
    """Round an integer down to a multiple of ``step``."""
    return _to_column(value) - pmod(_to_column(value), lit(step))


def epoch_to_date(ts: Column | str) -> Column:
    return date_from_unix_date(floor(_to_column(ts) / DAY).cast("int"))


def week_start(day: Column | str) -> Column:
    return date_sub(day, weekday(day))


def epoch_to_week(ts: Column | str) -> Column:
    """Convert epoch seconds to the week's start date (Monday)."""
    return week_start(epoch_to_date(ts))


def epoch_to_month(ts: Column | str) -> Column:
    return trunc(epoch_to_date(ts), "month")


def epoch_to_hour(ts: Column | str) -> Column:
    return floor(pmod(_to_column(ts), lit(DAY)) / HOUR).cast("int")


def calendar_parts(timestamp: Column | str) -> dict[str, Column]:
    """Extract the hour, day of month, ISO week, month, calendar year and weekday (Sunday = 0)."""
    return {
        "hour": hour(timestamp).cast("smallint"),
        "day": dayofmonth(timestamp).cast("smallint"),
        "week": weekofyear(timestamp).cast("smallint"),
        "month": month(timestamp).cast("smallint"),
        "year": year(timestamp),
        "weekday": (dayofweek(timestamp) - 1).cast("smallint"),
    }
