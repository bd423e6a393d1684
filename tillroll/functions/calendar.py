"""Calendar and elapsed-time expressions on zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.columns import col

EPOCH = "1970-01-01 00:00:00"


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(col(ts)), "month")


def week_start(ts: str | Column) -> Column:
    """The Monday on or before the timestamp, as a date."""
    return F.trunc(F.to_date(col(ts)), "week")


def day_of(ts: str | Column) -> Column:
    return F.to_date(col(ts))


def weekday(ts: str | Column) -> Column:
    """Day of week with Monday 0 .. Sunday 6."""
    return F.weekday(col(ts))


def is_weekend(ts: str | Column) -> Column:
    """1 on Saturday and Sunday, else 0 (also 0 when the time is null)."""
    return F.coalesce(weekday(ts).isin(5, 6), F.lit(False)).cast("int")


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Complete 24-hour periods from start to end (not calendar-day changes)."""
    return F.timestamp_diff("DAY", col(start), col(end))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed seconds as a double, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)).cast("double") / F.lit(1e6)


def hours_between(start: str | Column, end: str | Column) -> Column:
    return seconds_between(start, end) / F.lit(3600.0)


def days_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed days as a fraction."""
    return seconds_between(start, end) / F.lit(86400.0)


def epoch_seconds(ts: str | Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of the zone-less time."""
    return seconds_between(F.lit(EPOCH).cast("timestamp_ntz"), ts)


def calendar_features(ts: str | Column) -> dict[str, Column]:
    """Month, Weekday (Monday 0), Hour, IsWeekend and Quarter of a time."""
    return {
        "Month": F.month(col(ts)),
        "Weekday": weekday(ts),
        "Hour": F.hour(col(ts)),
        "IsWeekend": is_weekend(ts),
        "Quarter": F.quarter(col(ts)),
    }
