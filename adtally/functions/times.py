"""Date and time arithmetic on timezone-naive (``timestamp_ntz``) columns.

Several built-in functions convert these timestamps through the session time zone, which shifts them
around daylight saving transitions. These helpers are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Six-hour dayparts, starting at midnight.
DAYPARTS = ("Night", "Morning", "Afternoon", "Evening")


def timestamp_lit(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def in_time_range(*, since: datetime | None = None, before: datetime) -> Column:
    """Check whether the event ``timestamp`` is in the half-open interval ``[since, before)``."""
    ts = F.col("timestamp")
    return (
        (ts >= timestamp_lit(since)) & (ts < timestamp_lit(before))
        if since
        else ts < timestamp_lit(before)
    )


def event_date() -> Column:
    """Return the date of the event ``timestamp``, aliased as ``event_date``."""
    return F.col("timestamp").cast("date").alias("event_date")


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.date_sub(date_col, F.weekday(date_col))


def weekday_name(ts: Column) -> Column:
    """Return the English weekday name of a timestamp."""
    return F.get(F.lit(list(WEEKDAYS)), F.weekday(ts.cast("date")))


def daypart_name(ts: Column) -> Column:
    """Return the name of the daypart that contains a timestamp."""
    return F.get(F.lit(list(DAYPARTS)), (F.hour(ts) / 6).cast("int"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, truncating fractional seconds."""
    return (end - start).cast("long")


def epoch_micros(ts: Column) -> Column:
    """Return the number of microseconds since 1970-01-01 00:00:00."""
    return ((ts - timestamp_lit(EPOCH)).cast("decimal(18,6)") * 1_000_000).cast("long")


def time_bucket(ts: Column, width: timedelta) -> Column:
    """Return the index of the time bucket containing ``ts``; ``width`` must be whole minutes."""
    epoch_minutes = (
        F.unix_date(ts.cast("date")).cast("long") * 1440
        + F.hour(ts) * 60
        + F.minute(ts)
    )
    return F.floor(epoch_minutes / (width // MINUTE))
