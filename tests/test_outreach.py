"""Conversions, shared phone numbers and run gauges on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt

from audience_engine.operators import outreach

LEDGER = "campaign_id string, run_date date, run_id string, lane int, batch_no long, outcome string, attempts int, rate_limit_hits int, finished_at timestamp, recipients array<struct<renter_id:string>>"


def at(day: int, hour: int = 6) -> dt.datetime:
    return dt.datetime(2026, 3, 1, hour, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)


def batch(day: int, renters: list[str | None], outcome: str = "SENT", hits: int = 0):
    return ("c", at(day).date(), f"r{day}", 0, 0, outcome, 1, hits, at(day), [(r,) for r in renters])


def test_conversions_count_for_the_latest_send_of_the_last_fourteen_days(spark):
    ledger = spark.createDataFrame([batch(0, ["a", "b", "d", None]), batch(0, ["a", "b", "d", None]), batch(3, ["a", "c"]), batch(4, ["b"], "FAILED")], LEDGER)
    events = [
        ("a", "application_start", at(3)),  # at the instant of the second send: the first one's
        ("a", "lease_signed", at(5)),
        ("a", "lease_signed", at(5)),
        ("b", "application_start", at(14)),  # exactly 14 days later
        ("c", "Lease_signed", at(4)),
        ("c", "application_start", at(2)),  # before the send
        ("d", "lease_signed", at(14, 7)),  # an hour too late
        (None, "lease_signed", at(5)),
    ]
    activity = spark.createDataFrame(events, "renter_id string, event_type string, event_timestamp timestamp")
    rows = outreach.campaign_conversions(ledger, activity).orderBy("run_date").collect()
    assert [tuple(r)[2:] for r in rows] == [(3, 2, 0, 2, 2 / 3), (2, 0, 1, 1, 0.5)]


def test_numbers_shared_with_suppressed_renters_are_found_by_their_digits(spark):
    profiles = [("s1", "+1 (555) 01", False), ("s2", "155501", True), ("a", "1-555-01", True), ("a", "1-555-01", None), ("b", "155501", False), ("c", "", True), ("d", None, True), (None, "155501", True), ("e", "99", True)]
    found = outreach.suppressed_phone_numbers(
        spark.createDataFrame(profiles, "renter_id string, phone string, sms_consent boolean"),
        spark.createDataFrame([("s1",), ("s2",), ("s2",), (None,)], "renter_id string"),
    )
    assert [tuple(r) for r in found.collect()] == [("a", "155501", 2)]


def test_every_run_and_every_staged_date_without_one_has_gauges(spark):
    stage = spark.createDataFrame([(at(d).date(), "x") for d in (0, 0, 1)], "run_date date, renter_id string")
    ledger = spark.createDataFrame([batch(0, ["a"], hits=2)], LEDGER)
    log = spark.createDataFrame([("c", at(0).date(), "r0"), ("c", at(9).date(), "r9")], "campaign_id string, run_date date, run_id string")
    found = {(r["pipeline"], r["run_id"], r["run_date"].day, r["metric"]): r["value"] for r in outreach.audience_gauges(stage, ledger, log, "default").collect()}
    assert found == {
        ("c", "r0", 1, "audience.size"): 2.0,
        ("c", "r0", 1, "esp.rate_limit_hits"): 2.0,
        ("default", None, 2, "audience.size"): 1.0,
        ("default", None, 2, "audience.ratio_to_avg"): 0.5,
    }
