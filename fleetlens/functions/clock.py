"""Arithmetic on wall-clock timestamps (``timestamp_ntz``), independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400

# Midnight on a Sunday before any real timestamp, so offsets are positive and align with minutes,
# hours, days and weeks starting on Sunday.
_EPOCH = datetime(1, 1, 7)


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal without a time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'")


def interval_literal(duration: timedelta) -> Column:
    """Return an interval literal with microsecond precision."""
    seconds, fraction = divmod(abs(duration), timedelta(seconds=1))
    sign = "-" if duration < timedelta(0) else ""
    return F.expr(f"INTERVAL '{sign}{seconds}.{fraction.microseconds:06d}' SECOND")


def to_clock_seconds(timestamp: Column | str) -> Column:
    """Return seconds since ``_EPOCH``, truncated so that 00.900 and 01.100 are one second apart."""
    return (as_column(timestamp) - timestamp_ntz_literal(_EPOCH)).cast("long")


def from_clock_seconds(seconds: Column | str) -> Column:
    """Convert seconds from :func:`to_clock_seconds` back to a timestamp."""
    return timestamp_ntz_literal(_EPOCH) + as_column(seconds).cast("interval second")


def time_bucket(timestamp: Column | str, width_seconds: int) -> Column:
    """Return the index of the clock-aligned bucket of the given width that contains the timestamp."""
    return F.floor(to_clock_seconds(timestamp) / width_seconds)


def to_day(timestamp: Column | str) -> Column:
    return as_column(timestamp).cast("date")


def day_start(day: Column | str) -> Column:
    """Return the timestamp of midnight at the start of a date."""
    return as_column(day).cast("timestamp_ntz")
