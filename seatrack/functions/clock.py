"""Time helpers. Hour buckets are computed on epoch seconds, so they are UTC hours
whatever the session zone; display labels need the session pinned to UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def seconds_between(earlier, later) -> Column:
    """Whole seconds from ``earlier`` to ``later``."""
    return F.unix_seconds(_c(later)) - F.unix_seconds(_c(earlier))


def hour_bucket(ts) -> Column:
    """The UTC hour a timestamp falls in."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_c(ts)) / 3600) * 3600)


def time_bucket(ts, seconds: int) -> Column:
    """Index of the fixed-width UTC time bucket a timestamp falls in."""
    return F.floor(F.unix_seconds(_c(ts)) / F.lit(seconds)).cast("long")


def time_label(ts, pattern: str = "yyyy-MM-dd HH:mm") -> Column:
    """Timestamp as display text in the session zone (UTC in these jobs)."""
    return F.date_format(_c(ts), pattern)


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone; used as a
    partition column so date-bounded reads skip whole folders."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / 86400).cast("int"))
