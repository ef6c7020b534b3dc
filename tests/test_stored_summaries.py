"""Overlaps and latencies from stored day summaries against exact counts, and lasting level shifts."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations
from statistics import median

import pytest

from audience_engine.operators.approx import daily_audience_sketches
from audience_engine.plans import summaries
from audience_engine.plans.common import Tables
from table_results import tables_dir

DAYS = [dt.date(2026, 1, 1) + dt.timedelta(days=i) for i in range(6)]


@pytest.mark.parametrize("sf", ["sf0.1", "odd"])
def test_overlaps_are_close_to_exact_counts(spark, sf):
    staged: dict = {}
    for r in Tables(spark, tables_dir(sf)).stage.select("run_date", "renter_id").where("renter_id is not null").collect():
        staged.setdefault(r.run_date, set()).add(r.renter_id)
    within = lambda a, b: set().union(*(ids for day, ids in staged.items() if a <= day <= b))
    rows = summaries.audience_overlap(spark, tables_dir(sf)).collect()
    assert len(rows) == len(summaries.OVERLAPS)
    for r in rows:
        a, b = within(r.from_a, r.to_a), within(r.from_b, r.to_b)
        allowed = 0 if len(a | b) < 100 else 0.05 * len(a | b)
        for got, exact in ((r.in_both, a & b), (r.only_a, a - b), (r.only_b, b - a)):
            assert abs(got - len(exact)) <= allowed


def test_a_large_overlap_is_estimated_and_a_day_replaced(spark, tmp_path):
    ids = lambda day, first, last: spark.range(first, last).selectExpr("cast(id as string) renter_id", f"date'{day}' run_date")
    path = str(tmp_path)
    summaries.replace_days(daily_audience_sketches(ids(DAYS[0], 0, 9).union(ids(DAYS[1], 100_000, 300_000))), path)
    summaries.replace_days(daily_audience_sketches(ids(DAYS[0], 0, 200_000)), path)
    a, b, none = (DAYS[0], DAYS[0]), (DAYS[1], DAYS[1]), (DAYS[3], DAYS[4])
    rows = {tuple(r)[:4]: tuple(r)[4:] for r in summaries.audience_overlap(spark, "", [(*a, *b), (*b, *a), (*a, *none), (*none, *none)], path).collect()}
    assert all(abs(x - 100_000) < 15_000 for x in rows[(*a, *b)])
    assert rows[(*b, *a)] == tuple(rows[(*a, *b)][i] for i in (0, 2, 1))
    assert rows[(*a, *none)][0] == rows[(*a, *none)][2] == 0 and abs(rows[(*a, *none)][1] - 200_000) < 10_000 and rows[(*none, *none)] == (0, 0, 0)


@pytest.mark.parametrize("sf", ["sf0.1", "odd"])
def test_latencies_keep_their_rank(spark, sf):
    batches = {(r.campaign_id, r.run_date, r.run_id, r.lane, r.batch_no): (r.finished_at - r.started_at).total_seconds() for r in Tables(spark, tables_dir(sf)).ledger.where("attempts > 0").drop("recipients").collect()}
    rows = summaries.latency_over_range(spark, tables_dir(sf)).orderBy("from_date", "to_date", "campaign_id", "q").collect()
    assert rows
    for r in rows:
        own = sorted(s for k, s in batches.items() if k[0] == r.campaign_id and r.from_date <= k[1] <= r.to_date)
        ranks = [i for i, s in enumerate(own, 1) if math.isclose(s, r.seconds, abs_tol=1e-7)]
        assert r.batches == len(own) and ranks[0] - 0.01 * len(own) <= math.ceil(r.q * len(own)) <= ranks[-1] + 0.01 * len(own)
    assert all(x.seconds <= y.seconds for x, y in zip(rows, rows[1:]) if x.q < y.q and x[:3] == y[:3])


def all_cuts(sizes, shortest):
    """The cheapest cut by trying all of them."""
    days = len(sizes)
    found = []
    for runs in range(1, max(1, days // shortest) + 1):
        for inner in combinations(range(shortest, days - shortest + 1), runs - 1):
            edges = [0, *inner, days]
            if runs == 1 or all(b - a >= shortest for a, b in zip(edges, edges[1:])):
                cost = sum(sum(abs(x - median(sizes[a:b])) for x in sizes[a:b]) + median(sizes) for a, b in zip(edges, edges[1:]))
                found.append((cost, runs, edges[:-1]))
    return min(found)[2]
