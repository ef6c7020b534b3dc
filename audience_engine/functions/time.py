"""Time arithmetic as column expressions, defined in UTC.

Dates and hours are computed from epoch seconds rather than through the
session time zone, so a session left in another zone still puts an event on
its UTC day. Everything stays a built-in expression inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
SECONDS_PER_HOUR = 3_600


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(ts: dt.datetime) -> Column:
    """A timestamp literal for an aware datetime."""
    return F.lit(ts)


def timestamp_sub(ts: dt.datetime, days: int = 0, hours: int = 0) -> Column:
    """``ts`` minus whole 24-hour days and hours, as a literal folded at planning time."""
    return F.lit(ts - dt.timedelta(days=days, hours=hours))


def utc_date(c) -> Column:
    """The UTC calendar date of a timestamp column (NULL stays NULL)."""
    secs = F.unix_seconds(_col(c))
    return F.date_from_unix_date(F.floor(secs / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_hour(c) -> Column:
    """A timestamp truncated to its UTC hour."""
    secs = F.unix_seconds(_col(c))
    return F.timestamp_seconds(F.floor(secs / F.lit(SECONDS_PER_HOUR)) * F.lit(SECONDS_PER_HOUR))


def days_since(run_date: dt.date, c) -> Column:
    """Calendar days from the UTC date of timestamp ``c`` to ``run_date``."""
    return F.datediff(F.lit(run_date), utc_date(c)).cast("long")


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds, with microsecond precision."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))).cast("double") / F.lit(1_000_000.0)


def partition_id(run_date) -> Column:
    """A run date as ``YYYYMMDD`` text, the stage partition's name in the warehouse."""
    c = F.lit(run_date) if isinstance(run_date, dt.date) else _col(run_date)
    return F.date_format(c, "yyyyMMdd")
