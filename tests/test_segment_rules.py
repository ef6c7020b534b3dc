"""Boundary cases of the audience rules on small hand-made tables.

All names, phone numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from audience_engine.operators import segment as S
from audience_engine.sources.schemas import RENTER_ACTIVITY, RENTER_PROFILES, SUPPRESSION_LIST

UTC = dt.timezone.utc
T = dt.datetime(2026, 3, 2, 5, 0, tzinfo=UTC)
DAY = dt.timedelta(days=1)


def profile(rid, **over):
    row = dict(
        renter_id=rid,
        email=f"{rid}@example.com",
        phone="+15550000000",
        last_login=T - 40 * DAY,
        subscription_status="churned",
        sms_consent=True,
        email_consent=True,
        dnd_until=None,
        created_at=T - 400 * DAY,
    )
    row.update(over)
    return tuple(row[f.name] for f in RENTER_PROFILES.fields)


def searches(rid, n=3, at=None, event_type="search"):
    at = at or (T - 10 * DAY)
    return [(rid, event_type, at, "prop_1", "web", None)] * n


def audience_ids(spark, profiles, activity, suppression=()):
    p = spark.createDataFrame(profiles, RENTER_PROFILES)
    a = spark.createDataFrame(activity, RENTER_ACTIVITY)
    s = spark.createDataFrame(list(suppression), SUPPRESSION_LIST)
    return sorted(r.renter_id for r in S.audience_segment(p, a, s, T).collect())


def test_lookback_edges(spark):
    activity = (
        searches("exact", 2)
        + [("exact", "search", T - 90 * DAY, "p", "web", None)]
        + searches("early", 2)
        + [("early", "search", T - 90 * DAY - dt.timedelta(microseconds=1), "p", "web", None)]
        + searches("future", 2)
        + [("future", "search", T + DAY, "p", "web", None)]
    )
    ids = audience_ids(spark, [profile("exact"), profile("early"), profile("future")], activity)
    assert ids == ["exact", "future"]


def test_search_type_is_exact_and_null_timestamps_never_count(spark):
    activity = (
        searches("cased", 2)
        + searches("cased", 1, event_type="Search")
        + searches("nullts", 2)
        + [("nullts", "search", None, "p", "web", None)]
        + searches("ok", 3)
    )
    assert audience_ids(spark, [profile("cased"), profile("nullts"), profile("ok")], activity) == ["ok"]


def test_dormancy_edges_and_days_since_login(spark):
    profiles = [
        profile("exact", last_login=T - 30 * DAY),
        profile("null", last_login=None),
        profile("hour", last_login=T - 30 * DAY - dt.timedelta(hours=1)),
    ]
    activity = searches("exact") + searches("null") + searches("hour")
    p = spark.createDataFrame(profiles, RENTER_PROFILES)
    a = spark.createDataFrame(activity, RENTER_ACTIVITY)
    s = spark.createDataFrame([], SUPPRESSION_LIST)
    rows = S.audience_segment(p, a, s, T).collect()
    assert [(r.renter_id, r.days_since_login) for r in rows] == [("hour", 30)]


@pytest.mark.parametrize(
    "over,kept",
    [
        (dict(subscription_status="Churned"), False),
        (dict(subscription_status=" churned"), False),
        (dict(phone=None), False),
        (dict(phone=""), False),
        (dict(phone=" "), True),
        (dict(sms_consent=None), False),
        (dict(sms_consent=False), False),
        (dict(dnd_until=None), True),
        (dict(dnd_until=T - DAY), True),
        (dict(dnd_until=T), False),
    ],
)
def test_row_rules(spark, over, kept):
    assert audience_ids(spark, [profile("r", **over)], searches("r")) == (["r"] if kept else [])


def test_suppression_any_row_excludes_and_null_ids_exclude_nobody(spark):
    suppression = [(None, "bounced", T), ("late", "unsubscribed", T + 2 * DAY)]
    ids = audience_ids(spark, [profile("late"), profile("kept")], searches("late") + searches("kept"), suppression)
    assert ids == ["kept"]


def test_repeated_profile_rows_repeat_in_the_audience(spark):
    assert audience_ids(spark, [profile("twice"), profile("twice")], searches("twice")) == ["twice", "twice"]


def test_search_counts_keep_renters_without_searches(spark):
    activity = spark.createDataFrame(
        [("viewer", "page_view", T - DAY, "p", "web", None), (None, "search", T - DAY, "p", "web", None)], RENTER_ACTIVITY
    )
    rows = {r.renter_id: r.search_count for r in S.search_counts(activity, T).collect()}
    assert rows == {"viewer": 0, None: 1}


def test_funnel_is_monotone_and_ends_at_the_audience(spark):
    profiles = [profile("a"), profile("b", phone=None), profile("c", sms_consent=None), profile("d", last_login=None)]
    activity = searches("a") + searches("b") + searches("c") + searches("d", 1)
    p = spark.createDataFrame(profiles, RENTER_PROFILES)
    a = spark.createDataFrame(activity, RENTER_ACTIVITY)
    s = spark.createDataFrame([], SUPPRESSION_LIST)
    flags = S.rule_flags(p, a, s, T)
    steps = [r.remaining for r in S.audience_funnel(flags).orderBy("step_no").collect()]
    assert steps == sorted(steps, reverse=True)
    assert steps[0] == 4 and steps[-1] == 1
    blockers = {r.rule: (r.failing_rows, r.sole_blocker_rows) for r in S.sole_blocker_rules(flags).collect()}
    assert blockers["has_phone"] == (1, 1)
    assert blockers["sms_consent"] == (1, 1)
    assert blockers["dormant"] == (1, 0)
