"""The audience rules as boolean column expressions.

The rules are plain comparisons, so that inside ``where`` they reach the
Parquet scan as pushed filters; there a NULL result drops the row, which is
how a NULL input fails a rule. Reports that count failures wrap a rule in
``never_null`` so that NULL becomes FALSE instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from audience_engine.functions.time import timestamp_sub
from audience_engine.rules import SegmentRules


def never_null(c: Column) -> Column:
    """A rule that is FALSE where it would be NULL."""
    return F.coalesce(c, F.lit(False))


def dormant(run_ts: dt.datetime, days: int = 30) -> Column:
    """Last login strictly before ``T - days``; renters who never logged in fail."""
    return F.col("last_login") < timestamp_sub(run_ts, days=days)


def has_status(status: str = "churned") -> Column:
    """Subscription status equal to ``status``, case and blanks included."""
    return F.col("subscription_status") == F.lit(status)


def min_searches(minimum: int = 3) -> Column:
    """At least ``minimum`` searches; a renter without window events has NULL and fails."""
    return F.col("search_count") >= F.lit(minimum)


def has_phone() -> Column:
    """Phone neither NULL nor empty. A blank passes: there is no trimming or format check."""
    return F.col("phone").isNotNull() & (F.col("phone") != F.lit(""))


def consents(column: str = "sms_consent") -> Column:
    """Consent flag TRUE; NULL counts as no."""
    return F.col(column) == F.lit(True)


def dnd_clear(run_ts: dt.datetime) -> Column:
    """No do-not-disturb date, or one strictly before ``T``."""
    return F.col("dnd_until").isNull() | (F.col("dnd_until") < F.lit(run_ts))


def in_lookback(column: str, run_ts: dt.datetime, days: int, bounded: bool = False) -> Column:
    """``column >= T - days``, and ``<= T`` when bounded. NULL timestamps are outside."""
    cond = F.col(column) >= timestamp_sub(run_ts, days=days)
    if bounded:
        cond = cond & (F.col(column) <= F.lit(run_ts))
    return cond


def event_window(activity_columns: list[str], run_ts: dt.datetime, days: int, bounded: bool = False) -> Column:
    """The activity lookback window, plus a date-partition bound when the table has ``event_date``.

    Activity stored partitioned by UTC ``event_date`` then opens only the
    partitions of the window instead of every day of history.
    """
    cond = in_lookback("event_timestamp", run_ts, days, bounded)
    if "event_date" in activity_columns:
        start = (run_ts - dt.timedelta(days=days)).astimezone(dt.timezone.utc).date()
        cond = cond & (F.col("event_date") >= F.lit(start))
        if bounded:
            cond = cond & (F.col("event_date") <= F.lit(run_ts.astimezone(dt.timezone.utc).date()))
    return cond


def contactable(run_ts: dt.datetime, rules: SegmentRules = SegmentRules()) -> Column:
    """The reachability rules alone: phone, consent and do-not-disturb."""
    return has_phone() & consents(rules.consent_column) & dnd_clear(run_ts)
