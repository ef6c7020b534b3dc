"""One circuit breaker for all lanes of a send, with lanes as threads and as Spark tasks."""

from __future__ import annotations

import datetime as dt
import sys
from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from audience_engine.operators.batching import assign_batches
from audience_engine.operators.breaker import BreakerPolicy
from audience_engine.operators.delivery import ProviderResponse, RetryPolicy, deliver_batches
from audience_engine.operators.shared_breaker import SharedBreaker
from audience_engine.sources.schemas import RECIPIENT

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Lanes:
    """Lanes as threads that meet as Spark's barrier tasks do, on a clock that each round moves by a second."""

    def __init__(self, policy: dict, batches: list[int], failing):
        self.meet, self.posts, self.seconds = Barrier(len(batches)), [""] * len(batches), 0.0
        self.log: list[tuple[float, int, str]] = []
        self.policy = BreakerPolicy(clock=lambda: self.seconds, shared=True, **policy)
        self.failing = failing
        with ThreadPoolExecutor(len(batches)) as pool:
            list(pool.map(self.run, range(len(batches)), batches))

    def run(self, lane: int, batches: int) -> None:
        def exchange(post: str) -> list[str]:
            self.posts[lane] = post
            self.meet.wait(10)
            posts = list(self.posts)
            if self.meet.wait(10) == 0:
                self.seconds += 1
            self.meet.wait(10)
            return posts

        breaker = SharedBreaker(self.policy, lane, exchange, lambda seconds: None)
        for _ in range(batches):
            if breaker.allows_call():
                failed = self.failing(breaker.now)
                self.log.append((breaker.now, lane, "failed" if failed else "sent"))
                breaker.record(failed)
            else:
                self.log.append((breaker.now, lane, "skipped"))
        breaker.finish()

    def count(self, what: str) -> int:
        return sum(x[2] == what for x in self.log)


@pytest.mark.parametrize("lanes", [1, 3, 5])
def test_an_outage_costs_five_batches_in_all(lanes):
    run = Lanes({}, [40 + i for i in range(lanes)], lambda now: now >= 5)
    assert run.count("failed") == 5 and len(run.log) == sum(40 + i for i in range(lanes))


def test_one_lane_tries_again_and_all_go_on():
    run = Lanes({"recovery_timeout": 10.0}, [60, 60, 2], lambda now: 3 <= now < 20)
    opened = min(t for t, _, what in run.log if what == "skipped")
    trials = [x for x in run.log if x[2] != "skipped" and x[0] > opened]
    assert trials[0][2] == "failed" and [x[0] for x in run.log].count(trials[0][0]) == 1
    assert trials[1][2] == "sent" and run.count("failed") == 6
    assert {lane for _, lane, what in trials[2:] if what == "sent"} == {0, 1}


def test_the_lanes_share_a_call_budget():
    run = Lanes({"calls_per_minute": 7}, [10, 10, 5], lambda now: False)
    assert run.count("sent") == 25
    start = min(t for t, _, _ in run.log)
    minutes = [int((t - start) // 60) for t, _, _ in run.log]
    assert max(minutes.count(m) for m in set(minutes)) == 7


class Down:
    def send_batch(self, request):
        return ProviderResponse(503, {})


class Up:
    def send_batch(self, request):
        return ProviderResponse(200, {})


@pytest.mark.parametrize("client,failed,sent", [(Down, 5, False), (Up, 0, True)])
def test_spark_tasks_share_the_breaker(spark, client, failed, sent):
    ids = spark.range(300).select(F.format_string("r%03d", "id").alias("renter_id"), *[F.lit(None).cast(f.dataType).alias(f.name) for f in RECIPIENT.fields[1:]])
    batches = assign_batches(ids, 10, 3)
    policy = BreakerPolicy(clock=lambda: 0.0, shared=True)
    rows = deliver_batches(batches, "cmp", dt.date(2026, 3, 1), "run", client, 3, RetryPolicy(sleep=lambda s: None), policy).select("lane", "batch_no", "outcome").collect()
    outcomes = [r.outcome for r in rows]
    assert len(rows) == batches.count() and outcomes.count("FAILED") == failed
    assert set(outcomes) == ({"SENT"} if sent else {"FAILED", "CIRCUIT_OPEN"})
