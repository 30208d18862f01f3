"""Helpers for dates and naive UTC timestamps, all independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)


def to_naive_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be in UTC already."""
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def timestamp_ntz_sql(timestamp: datetime) -> str:
    """Format a datetime as a SQL `timestamp_ntz` literal."""
    return f"TIMESTAMP_NTZ '{to_naive_utc(timestamp)}'"


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal. `F.lit` would interpret it in the system time zone."""
    return F.expr(timestamp_ntz_sql(timestamp))


def date_parts(col: Column | str) -> dict[str, Column]:
    """Extract the year and month from a date, timestamp or ISO string, for use in `withColumns`."""
    date_col = F.to_date(col)
    return {"year": F.year(date_col), "month": F.month(date_col)}


def month_start(col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(col), "month")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return F.to_date(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return ((end - start).cast("decimal(20,6)") * 1_000_000).cast("bigint")


def next_daily_run(timestamp: Column, hour: int = 0) -> Column:
    """Return the first run time at or after `timestamp` for a job scheduled daily at `hour`."""
    run_offset = timedelta(hours=hour)
    last_run_date = F.to_date(timestamp - F.lit(run_offset + MICROSECOND))
    return F.date_add(last_run_date, 1).cast("timestamp_ntz") + F.lit(run_offset)
