"""The audience equals a plain-Python reading of the rules on random small tables.

Rows are generated for the test (ids, phones and timestamps are made up), with
NULLs, case and blank variants, repeated rows and timestamps on the exact
rule boundaries.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from audience_engine.operators import segment as S
from audience_engine.sources.schemas import RENTER_ACTIVITY, RENTER_PROFILES, SUPPRESSION_LIST

UTC = dt.timezone.utc
T = dt.datetime(2026, 3, 2, 5, 0, tzinfo=UTC)
D = dt.timedelta(days=1)
US = dt.timedelta(microseconds=1)

IDS = st.sampled_from(["r1", "r2", "r3", "r4", None])
LOGINS = st.sampled_from([None, T - 30 * D, T - 30 * D - US, T - 400 * D, T + D])
STATUS = st.sampled_from(["churned", "Churned", " churned", "active", None])
PHONES = st.sampled_from([None, "", " ", "+15550000000"])
FLAGS = st.sampled_from([True, False, None])
DND = st.sampled_from([None, T, T - US, T + 5 * D])
EVENT_TIMES = st.sampled_from([None, T - 90 * D, T - 90 * D - US, T - D, T + D])
EVENT_TYPES = st.sampled_from(["search", "Search", "search ", "page_view", None])

profiles_st = st.lists(st.tuples(IDS, LOGINS, STATUS, PHONES, FLAGS, DND), max_size=8)
activity_st = st.lists(st.tuples(IDS, EVENT_TYPES, EVENT_TIMES), max_size=30)
suppression_st = st.lists(IDS, max_size=3)


def brute_force(profiles, activity, suppressed):
    counts = {}
    for rid, et, ts in activity:
        if ts is not None and ts >= T - 90 * D:
            counts.setdefault(rid, 0)
            counts[rid] += et == "search"
    listed = {r for r in suppressed if r is not None}
    out = []
    for rid, login, status, phone, consent, dnd in profiles:
        if rid is None or counts.get(rid, 0) < 3:
            continue
        if login is None or not login < T - 30 * D:
            continue
        if status != "churned" or phone is None or phone == "" or consent is not True:
            continue
        if rid in listed or not (dnd is None or dnd < T):
            continue
        out.append((rid, counts[rid], (T.date() - login.date()).days))
    return sorted(out)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(profiles_st, activity_st, suppression_st)
def test_audience_matches_the_rules(spark, profiles, activity, suppressed):
    p = spark.createDataFrame(
        [(r, None, ph, lg, stt, c, None, dnd, None) for r, lg, stt, ph, c, dnd in profiles], RENTER_PROFILES
    )
    a = spark.createDataFrame([(r, et, ts, None, None, None) for r, et, ts in activity], RENTER_ACTIVITY)
    s = spark.createDataFrame([(r, "bounced", None) for r in suppressed], SUPPRESSION_LIST)
    got = sorted((r.renter_id, r.search_count, r.days_since_login) for r in S.audience_segment(p, a, s, T).collect())
    assert got == brute_force(profiles, activity, suppressed)
    funnel = [r.remaining for r in S.audience_funnel(S.rule_flags(p, a, s, T)).orderBy("step_no").collect()]
    assert funnel[0] == len(profiles) and funnel[-1] == len(got)
    assert funnel == sorted(funnel, reverse=True)
