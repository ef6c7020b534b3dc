"""Linked accounts, as-of joins, journeys, visits and the budgeted audience on small tables that the tests build."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from audience_engine.operators import asof, journeys, persons, selection
from audience_engine.operators.links import connected_components, mixed_key
from audience_engine.operators.segment import suppressed_ids
from audience_engine.streaming import visits

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
ACTIVITY = "renter_id string, event_type string, event_timestamp timestamp, property_id string"


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def test_components_follow_chains_and_stars(spark):
    draw = random.Random(2)
    chain = [(f"c{i}", f"c{i + 1}") for i in range(300)]
    star = [("hub", f"s{i}") for i in range(200)]
    pairs = [(f"p{draw.randrange(300)}", f"p{draw.randrange(300)}") for _ in range(150)]
    rows = chain + star + pairs + pairs[:20] + [(b, a) for a, b in chain[:50]] + [("alone", "alone")]
    links = spark.createDataFrame(rows, "x string, y string").select(mixed_key("x").alias("a"), mixed_key("y").alias("b"))
    got: dict[str, set] = {}
    for r in connected_components(links, "test_links").collect():
        got.setdefault(r.component, set()).add(r.node)
    sets: dict[str, set] = {}
    for a, b in rows:
        if a != b:
            joined = sets.get(a, {a}) | sets.get(b, {b})
            sets.update(dict.fromkeys(joined, joined))
    assert sorted(map(len, got.values())) == sorted(len(s) for s in {id(s): s for s in sets.values()}.values())
    assert connected_components(links.limit(0), "test_links").count() == 0


def test_a_person_is_excluded_with_all_accounts(spark):
    rows = [
        ("r1", "A@x.example ", "+1 (555) 000-0001"), ("r2", "a@X.example", None), ("r2", None, "15550000002"), ("r3", None, "1-555-000-0002"),
        ("r4", "", " "), ("r5", " ", ""), ("r6", None, None), (None, "a@x.example", None), ("r3", None, "15550000002"),
    ]  # made-up contacts
    profiles = spark.createDataFrame(rows, "renter_id string, email string, phone string")
    listed = spark.createDataFrame([("r1", "bounced", T0), ("r1", None, None), (None, "x", None), ("r9", "x", None)], "renter_id string, suppression_reason string, suppressed_at timestamp")
    found = persons.person_suppression(profiles, listed)
    alone = lambda r: (r, r, 1, False, False)
    assert {tuple(r) for r in found.collect()} == {("r1", "r1", 3, True, True), ("r2", "r1", 3, False, True), ("r3", "r1", 3, False, True), alone("r4"), alone("r5"), alone("r6")}
    assert {r.renter_id for r in suppressed_ids(persons.exclusion_list(listed, found)).collect()} == {"r1", "r2", "r3", "r9"}


def test_a_shared_number_makes_no_pairs(spark):
    profiles = spark.range(6000).select(F.format_string("r%05d", "id").alias("renter_id"), F.lit(None).cast("string").alias("email"), F.when(F.col("id") % 3 == 0, "555").otherwise(F.col("id").cast("string")).alias("phone"))
    sizes = {r["count"] for r in persons.persons(profiles).groupBy("person_id").count().collect()}
    assert sizes == {2000, 1} or sizes == {2001, 1}  # one renter's own number is 555


def test_only_shared_contacts_are_followed(spark, monkeypatch):
    followed = []
    monkeypatch.setattr(persons, "connected_components", lambda links, job: (followed.append(links.count()), connected_components(links, job))[1])
    profiles = spark.range(1000).selectExpr("concat('r', id) as renter_id", "concat(id, '@x.example') as email", "if(id < 10, '555', cast(1000 + id as string)) as phone")  # made-up contacts
    assert persons.persons(profiles).select("person_id").distinct().count() == 991 and followed == [9]


def test_latest_before_equals_a_lookup(spark):
    draw = random.Random(7)
    facts = [(f"k{draw.randrange(4)}", at(draw.randrange(0, 900)), draw.choice([None, 0.1, 0.2]), draw.choice([None, "a", "b"])) for _ in range(400)]
    facts += [("k0", at(60), 0.9, "z"), (None, at(3), 0.5, "a"), ("k1", None, 0.5, "a")]
    events = sorted({(f"k{draw.randrange(5)}", at(draw.randrange(0, 1200)), i % 7) for i in range(300)} | {("k0", at(60), 9), ("k0", at(160), 9), ("k0", at(160.001), 10)})
    within = dt.timedelta(minutes=100)
    low = lambda x: (x is not None, x)
    want = set()
    for key, moment, number in events:
        known = [f for f in facts if f[0] == key and f[1] is not None and moment - within <= f[1] <= moment]
        best = max(known, key=lambda f: (f[1], low(f[2]), low(f[3])), default=(None,) * 4)
        want.add((key, moment, number, *best[1:]))
    left = spark.createDataFrame(events, "k string, t timestamp, number int")
    right = spark.createDataFrame(facts, "k string, seen timestamp, p double, v string")
    got = asof.latest_before(left, right, "k", "t", "seen", ["p", "v"], within).collect()
    utc = lambda x: x.astimezone(dt.timezone.utc) if isinstance(x, dt.datetime) else x
    assert len(got) == len(events) and {tuple(map(utc, r)) for r in got} == want


def test_journeys_equal_a_scan_in_time_order(spark):
    draw = random.Random(11)
    kinds = [*journeys.JOURNEY, "page_view", None, "Search"]
    rows = [(f"r{draw.randrange(6)}", draw.choice(kinds), at(60 * draw.randrange(0, 24 * 60)), "p") for _ in range(900)]
    rows += rows[:50] + [(None, "search", at(0), "p"), ("r1", "search", None, "p")]
    want = set()
    for renter in {r[0] for r in rows if r[0]}:
        searched = applied = None
        own = sorted({(r[2], r[1]) for r in rows if r[0] == renter and r[2] and r[1]})
        for moment in sorted({t for t, _ in own}):
            now = {k for t, k in own if t == moment}
            if "lease_signed" in now and applied and applied[1] and moment - applied[1] <= dt.timedelta(days=14):
                want.add((renter, moment, *applied))
            if "application_start" in now:
                applied = (moment, searched)
            if "search" in now:
                searched = moment
    got = journeys.step_journeys(spark.createDataFrame(rows, ACTIVITY).repartition(3)).collect()
    assert len(want) > 30 and {(r[0], *(t.astimezone(dt.timezone.utc) for t in r[1:])) for r in got} == want and len(got) == len(want)


def test_late_events_extend_and_join_visits(spark):
    first = [("r1", "search", at(0), "p1"), ("r1", "page_view", at(60), "p2"), ("r2", "search", at(29), None), ("r2", "search", at(59), "p1"), ("r2", "search", at(89.001), "p1")]
    late = [("r1", "search", at(30), "p1"), ("r1", "search", at(30), "p3"), (None, "search", at(1), "p"), ("r2", "search", None, "p")]
    slots = [visits.slots_of(spark.createDataFrame(x, ACTIVITY)) for x in (first, late)]
    read = lambda df: sorted((r.renter_id, (r.visit_end - r.visit_start).total_seconds() / 60, r.events, r.searches, r.properties) for r in visits.visits_of(df).collect())
    two = [("r2", 0, 1, 1, 1), ("r2", 30, 2, 2, 1)]
    assert read(slots[0]) == [("r1", 0, 1, 0, 1), ("r1", 0, 1, 1, 1), *two]
    assert read(slots[0].union(slots[1])) == read(slots[1].union(slots[0])) == [("r1", 60, 4, 3, 3), *two]


def test_visits_move_their_slots_once(spark):
    slots = visits.slots_of(spark.createDataFrame([("r1", "search", at(i), f"p{i % 3}") for i in range(90)], ACTIVITY)).localCheckpoint()
    found = visits.visits_of(slots)
    assert slots.count() == 3 and [tuple(r)[3:] for r in found.collect()] == [(90, 90, 3)]
    assert found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange") == 1


@pytest.mark.parametrize("budget,cap", [(0, 5), (40, 15), (400, 1000), (37, 1000), (55, 20)])
def test_the_budget_takes_the_likeliest(spark, budget, cap):
    draw = random.Random(budget)
    rows = []
    for i in range(300):
        p = draw.choice([None, 0.7, 0.4, 0.1234, 0.1235, round(draw.random(), 4)])
        rows += [(f"r{i:03d}", p, "HIGH" if p and p >= 0.7 else "MEDIUM" if p and p >= 0.4 else "LOW")] * draw.randint(1, 2)
    taken, want = {}, set()
    for p, renter, bucket in sorted({(-1 if p is None else -p - 1, r, b) for r, p, b in [(r, p, b) for r, p, b in rows]}, key=lambda x: (x[0] if x[0] != -1 else 0, x[1])):
        if taken.get(bucket, 0) < cap and len(want) < budget:
            taken[bucket] = taken.get(bucket, 0) + 1
            want.add(renter)
    scored = spark.createDataFrame(rows, "renter_id string, predicted_conversion_probability double, score_bucket string")
    got = [r.renter_id for r in selection.budgeted_audience(scored.repartition(4), budget, cap).collect()]
    assert len(got) == len(want) and set(got) == want
