"""Run parameters and campaign rules.

A run is anchored on one logical instant ``T`` (UTC) and its date ``D``; no
rule reads the wall clock, so rerunning a day gives the same answer. The
thresholds are frozen dataclasses whose defaults are the campaign's
production values.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

UTC = dt.timezone.utc

DEFAULT_RUN_TS = dt.datetime(2026, 3, 2, 5, 0, tzinfo=UTC)
DEFAULT_CAMPAIGN_ID = "cmp_lapsed_renters_sms"


def as_utc(ts: dt.datetime | str) -> dt.datetime:
    """A run instant as an aware UTC datetime; naive values are read as UTC."""
    if isinstance(ts, str):
        ts = dt.datetime.fromisoformat(ts)
    if ts.tzinfo is None:
        return ts.replace(tzinfo=UTC)
    return ts.astimezone(UTC)


def as_date(d: dt.date | dt.datetime | str) -> dt.date:
    if isinstance(d, dt.datetime):
        return as_utc(d).date()
    if isinstance(d, str):
        return dt.date.fromisoformat(d[:10])
    return d


@dataclass(frozen=True)
class RunContext:
    """The logical run instant T and its UTC date D."""

    run_ts: dt.datetime

    @classmethod
    def at(cls, run_ts: dt.datetime | str = DEFAULT_RUN_TS) -> "RunContext":
        return cls(as_utc(run_ts))

    @property
    def run_date(self) -> dt.date:
        return self.run_ts.date()

    def minus(self, days: int = 0, hours: int = 0) -> dt.datetime:
        """``T`` minus a fixed number of 24-hour days and hours."""
        return self.run_ts - dt.timedelta(days=days, hours=hours)

    @property
    def run_id(self) -> str:
        """Identifier of the scheduled run of this instant."""
        return f"scheduled__{self.run_ts.isoformat()}"


@dataclass(frozen=True)
class SegmentRules:
    """Who may receive the lapsed-renter campaign."""

    lookback_days: int = 90  # searches count from T minus this many days, with no upper bound
    dormant_days: int = 30  # last login strictly before T minus this many days
    status: str = "churned"  # exact, case-sensitive subscription status
    min_searches: int = 3  # searches in the lookback window
    search_event: str = "search"  # exact event type that counts as a search
    consent_column: str = "sms_consent"  # consent flag that must be TRUE
    bounded: bool = False  # also require event_timestamp <= T, for exact backfills


@dataclass(frozen=True)
class ValidationRules:
    """When a day's audience size counts as anomalous against its history."""

    history_days: int = 30
    max_ratio: float = 2.0
    max_abs_z: float = 3.0
    low_ratio: float = 0.5  # only the alerts report raise this one


@dataclass(frozen=True)
class ScoreRules:
    """How model scores attach to the audience."""

    lookback_days: int = 7
    high: float = 0.7
    medium: float = 0.4
    fresh_hours: int = 6
