"""Announced entries against the audiences of later days."""

from __future__ import annotations

import datetime as dt

from audience_engine.operators import segment as S
from audience_engine.plans.common import Tables
from audience_engine.rules import DEFAULT_RUN_TS
from audience_engine.streaming import entries
from audience_engine.streaming.incremental import table_stream
from table_results import tables_dir


def test_announced_entries_are_the_difference_of_two_audiences(spark, tmp_path):
    t = Tables(spark, tables_dir("sf0.1"))
    stream = table_stream(spark, tables_dir("sf0.1"), "renter_activity", file_glob="renter_activity.parquet")
    out, announced = f"{tmp_path}/searches", f"{tmp_path}/announced"
    entries.start_latest_searches(stream, out, f"{tmp_path}/checkpoint").awaitTermination()
    announce = lambda day: entries.announce_entries(spark, out, announced, t.profiles, t.suppression, DEFAULT_RUN_TS, DEFAULT_RUN_TS + dt.timedelta(days=day))
    found = [announce(3).count()]
    entries.audience_entries(spark, out, t.profiles, t.suppression, DEFAULT_RUN_TS + dt.timedelta(days=3), DEFAULT_RUN_TS + dt.timedelta(days=9)).write.parquet(f"{announced}/entries/since=20260305T050000.000000")  # left by an announcement that was stopped
    found += [announce(day).count() for day in (12, 12, 30)]
    rows = entries.announced_entries(spark, announced).collect()
    until = DEFAULT_RUN_TS + dt.timedelta(days=30)
    audience = lambda at: {r.renter_id for r in S.audience_segment(t.profiles, t.activity, t.suppression, at).select("renter_id").collect()}
    lasting = {r.renter_id for r in rows if r.eligible_until.astimezone(dt.timezone.utc) >= until}
    assert lasting == audience(until) - audience(DEFAULT_RUN_TS) and lasting
    assert len({r.renter_id for r in rows}) == len(rows) == sum(found) and found[2] == 0
