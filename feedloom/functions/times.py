"""Arithmetic on naive UTC timestamps, independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
HOUR = timedelta(hours=1)


def timestamp_literal(dt: datetime) -> Column:
    """Return a `timestamp_ntz` literal."""
    return F.lit(dt.isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(day: date) -> Column:
    """Return a date literal. Unlike `lit`, this supports years before 1000, which faulty clocks can report."""
    return F.lit(day.isoformat()).cast("date")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (end - start).cast("bigint")


def epoch_millis(ts: Column) -> Column:
    """Convert a timestamp column to epoch milliseconds, truncated to the second."""
    return seconds_between(timestamp_literal(EPOCH), ts) * 1000


def truncate_to_hour(ts: Column) -> Column:
    """Truncate a timestamp column to the hour."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.day(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def to_epoch_millis(dt: datetime) -> int:
    """Convert a datetime to epoch milliseconds."""
    return (dt - EPOCH) // timedelta(milliseconds=1)


def floor_to_hour(dt: datetime) -> datetime:
    """Round a datetime down to the start of the hour."""
    return dt.replace(minute=0, second=0, microsecond=0)


def last_full_hour(run_time: datetime) -> tuple[datetime, datetime]:
    """Return the start and end of the last complete hour as of `run_time`."""
    end = floor_to_hour(run_time)
    return end - HOUR, end
