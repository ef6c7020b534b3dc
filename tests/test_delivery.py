"""Batching, provider calls, retries, the circuit breaker and ledger-backed sends.

The provider here is a scripted stand-in made up for the tests: it answers
each call of a batch from a fixed list of statuses.
"""

from __future__ import annotations

import datetime as dt
import sys

import pandas as pd
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from audience_engine.operators import batching as B
from audience_engine.operators import campaign as C
from audience_engine.operators.breaker import Breaker, BreakerPolicy
from audience_engine.operators.delivery import (
    ProviderResponse,
    RetryPolicy,
    _deliver_partitions,
    deliver_batches,
)
from audience_engine.sources.ledger import read_ledger
from audience_engine.sources.schemas import RECIPIENT
from audience_engine.sources.stage import stage_overwrite_day, stage_read_day

cloudpickle.register_pickle_by_value(sys.modules[__name__])

D = dt.date(2026, 3, 1)
RAISE = "raise"


def skip_sleep(seconds):
    return None


def frozen_clock():
    return 0.0


NO_SLEEP = RetryPolicy(jitter=0.0, sleep=skip_sleep)


class ScriptClient:
    """Answers call ``a`` of batch ``b`` with ``scripts[b][a - 1]``; unscripted calls answer 200 with one skipped."""

    scripts: dict[int, list] = {}

    def send_batch(self, request):
        script = self.scripts.get(request.batch_no, [])
        answer = script[request.attempt - 1] if request.attempt <= len(script) else 200
        if answer == RAISE:
            raise ConnectionError("no answer")
        body = {"total_skipped": 1, "total_failed": 0} if answer == 200 else {"error": f"status {answer}"}
        return ProviderResponse(answer, body)


def make_client(scripts):
    return type("Scripted", (ScriptClient,), {"scripts": scripts})


def audience(spark, n, prefix="r"):
    rows = [(f"{prefix}{i:05d}", f"{prefix}{i}@example.com", "+15550000000", dt.datetime(2025, 1, 1), 3, 40) for i in range(n)]
    return spark.createDataFrame(rows, RECIPIENT)


@pytest.mark.parametrize("n,sizes", [(0, []), (100, [100]), (250, [100, 100, 50])])
def test_batches_of_one_lane(spark, n, sizes):
    batches = B.assign_batches(audience(spark, n)).orderBy("batch_no").collect()
    assert [b.n_recipients for b in batches] == sizes
    assert [b.batch_no for b in batches] == list(range(len(sizes)))
    for b in batches:
        ids = [r.renter_id for r in b.recipients]
        assert ids == sorted(ids) and b.first_renter_id == ids[0] and b.last_renter_id == ids[-1]


def test_lanes_split_renters_exactly_once(spark):
    batches = B.assign_batches(audience(spark, 1000).unionByName(audience(spark, 10)), size=100, lanes=4)
    rows = batches.collect()
    ids = [r.renter_id for b in rows for r in b.recipients]
    assert len(ids) == len(set(ids)) == 1000
    per_lane = {}
    for b in rows:
        per_lane.setdefault(b.lane, []).append(b.n_recipients)
    for lane, sizes in per_lane.items():
        assert len(sizes) == -(-sum(sizes) // 100)
        lane_batches = sorted((b for b in rows if b.lane == lane), key=lambda b: b.batch_no)
        assert [b.batch_no for b in lane_batches] == list(range(len(lane_batches)))
        assert all(b.n_recipients == 100 for b in lane_batches[:-1])
        for earlier, later in zip(lane_batches, lane_batches[1:]):
            assert earlier.last_renter_id < later.first_renter_id


def test_numbering_is_continuous_across_many_partitions(spark):
    batches = B.assign_batches(audience(spark, 2345), size=100, lanes=1, partitions=16).orderBy("batch_no").collect()
    ids = [r.renter_id for b in batches for r in b.recipients]
    assert ids == sorted(ids) and len(ids) == 2345
    assert [b.n_recipients for b in batches] == [100] * 23 + [45]


def _deliver(spark, n, scripts, breaker=None):
    batches = B.assign_batches(audience(spark, n))
    rows = deliver_batches(batches, "cmp", D, "run-1", make_client(scripts), 1, NO_SLEEP, breaker)
    return sorted(rows.collect(), key=lambda r: r.batch_no)


def test_retry_outcomes_attempts_and_waits(spark):
    scripts = {
        0: [429, 429, 200],
        1: [429] * 5,
        2: [RAISE] * 5,
        3: [500],
        4: [202],
        5: [RAISE, 429, RAISE, RAISE, RAISE],
    }
    got = [(r.outcome, r.status_code, r.attempts, r.rate_limit_hits, r.backoff_seconds) for r in _deliver(spark, 600, scripts)]
    assert got == [
        ("SENT", 200, 3, 2, 3.0),
        ("RATE_LIMITED", 429, 5, 5, 15.0),
        ("ERROR", None, 5, 0, 30.0),
        ("FAILED", 500, 1, 0, 0.0),
        ("FAILED", 202, 1, 0, 0.0),
        ("RATE_LIMITED", 429, 5, 1, 2.0 + 2.0 + 8.0 + 16.0),
    ]


def test_breaker_opens_after_five_failed_batches(spark):
    scripts = {b: [500] for b in range(7)}
    rows = _deliver(spark, 700, scripts, BreakerPolicy(clock=frozen_clock))
    assert [r.outcome for r in rows] == ["FAILED"] * 5 + ["CIRCUIT_OPEN"] * 2
    assert [r.attempts for r in rows][-2:] == [0, 0]


def test_breaker_recovery_is_strictly_after_the_timeout():
    now = [0.0]
    breaker = Breaker(BreakerPolicy(failure_threshold=2, recovery_timeout=60.0, clock=lambda: now[0]))
    breaker.record(True)
    assert breaker.allows_call()
    breaker.record(True)
    now[0] = 60.0
    assert not breaker.allows_call()
    now[0] = 61.0
    assert breaker.allows_call()
    breaker.record(True)
    assert not breaker.allows_call()
    now[0] = 122.0
    breaker.record(False)
    assert breaker.allows_call() and breaker.failures == 0


def test_totals_come_from_the_ledger_and_a_rerun_sends_nothing(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    aud = audience(spark, 250)
    first = C.send_audience(spark, aud, "cmp", D, "run-1", make_client({}), ledger, retry=NO_SLEEP).collect()[0]
    assert (first.total_sent, first.total_failed, first.total_skipped) == (250, 0, 3)
    second = C.send_audience(spark, aud, "cmp", D, "run-2", make_client({}), ledger, retry=NO_SLEEP).collect()[0]
    assert (second.total_sent, second.total_failed) == (0, 0)
    stored = read_ledger(spark, ledger)
    assert stored.count() == 3
    assert stored.select(F.explode("recipients.renter_id")).distinct().count() == 250


def test_resume_sends_only_what_failed(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    aud = audience(spark, 300)
    C.send_audience(spark, aud, "cmp", D, "run-1", make_client({1: [500]}), ledger, retry=NO_SLEEP).collect()
    remaining = C.remaining_recipients(aud, read_ledger(spark, ledger), "cmp", D)
    assert remaining.count() == 100
    again = C.send_audience(spark, aud, "cmp", D, "run-2", make_client({}), ledger, retry=NO_SLEEP).collect()[0]
    assert again.total_sent == 100
    assert C.remaining_recipients(aud, read_ledger(spark, ledger), "cmp", D).count() == 0


def test_a_retried_run_numbers_new_batches_after_its_recorded_ones(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    C.send_audience(spark, audience(spark, 150), "cmp", D, "run-1", make_client({}), ledger, retry=NO_SLEEP).collect()
    C.send_audience(spark, audience(spark, 120, "s"), "cmp", D, "run-1", make_client({}), ledger, retry=NO_SLEEP).collect()
    keys = [r.batch_no for r in read_ledger(spark, ledger).collect()]
    assert sorted(keys) == [0, 1, 2, 3]


def test_overwriting_a_day_with_nothing_clears_it(spark, tmp_path):
    stage = str(tmp_path / "stage")
    day_before = D - dt.timedelta(days=1)
    stage_overwrite_day(audience(spark, 5), stage, day_before)
    stage_overwrite_day(audience(spark, 7), stage, D)
    stage_overwrite_day(audience(spark, 0), stage, D)
    assert stage_read_day(spark, stage, D).count() == 0
    assert stage_read_day(spark, stage, day_before).count() == 5
    assert stage_read_day(spark, str(tmp_path / "missing"), D).count() == 0


def test_lane_is_md5_prefix_modulo_lanes(spark):
    import hashlib

    ids = ["rnt_0000000000000000", "rnt_ffe9b249d9fd5723", "ünï", ""]
    df = spark.createDataFrame([(i,) for i in ids], "renter_id string")
    got = [r.lane for r in df.select(B.lane_of(F.col("renter_id"), 7).alias("lane")).collect()]
    want = [int(hashlib.md5(i.encode("utf-8")).hexdigest()[:8], 16) % 7 for i in ids]
    assert got == want


def test_an_empty_audience_sends_nothing(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    totals = C.send_audience(spark, audience(spark, 0), "cmp", D, "run-1", make_client({}), ledger, retry=NO_SLEEP).collect()
    assert [(t.total_sent, t.total_failed, t.total_skipped, t.open_batches) for t in totals] == [(0, 0, 0, 0)]
    assert read_ledger(spark, ledger).count() == 0


def test_a_renter_sent_in_a_later_attempt_is_not_failed(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    people = audience(spark, 250)

    class Down:
        def send_batch(self, request):
            return ProviderResponse(503, {})

    first = C.send_audience(spark, people, "cmp", D, "run-1", Down, ledger, retry=NO_SLEEP).collect()[0]
    assert (first.total_sent, first.total_failed) == (0, 250)
    second = C.send_audience(spark, people, "cmp", D, "run-1", make_client({}), ledger, retry=NO_SLEEP).collect()[0]
    assert (second.total_sent, second.total_failed, second.open_batches) == (250, 0, 0)
    batches = read_ledger(spark, ledger).count()
    third = C.send_audience(spark, people, "cmp", D, "run-1", make_client({}), ledger, retry=NO_SLEEP).collect()[0]
    assert (third.total_sent, third.total_failed) == (250, 0)
    assert read_ledger(spark, ledger).count() == batches



class SteppingClock:
    """A clock made up for the tests: every reading advances it by ``step`` seconds."""

    def __init__(self, step):
        self.t, self.step = 0.0, step

    def now(self):
        self.t += self.step
        return self.t


class FailingThenHealthy:
    """Answers 500 to the first ``bad`` calls it receives, then 200."""

    def __init__(self, bad=5):
        self.bad, self.calls = bad, 0

    def send_batch(self, request):
        self.calls += 1
        return ProviderResponse(500 if self.calls <= self.bad else 200, {})


def test_breaker_tries_again_after_the_timeout_and_closes(spark):
    clock = SteppingClock(25.0)
    batches = B.assign_batches(audience(spark, 1500))
    rows = deliver_batches(
        batches, "cmp", D, "run-1", FailingThenHealthy, 1, NO_SLEEP, BreakerPolicy(recovery_timeout=60.0, clock=clock.now)
    )
    outcomes = [r.outcome for r in sorted(rows.collect(), key=lambda r: r.batch_no)]
    assert outcomes[:5] == ["FAILED"] * 5
    first_open = outcomes.index("CIRCUIT_OPEN")
    trial = next(i for i in range(first_open, len(outcomes)) if outcomes[i] != "CIRCUIT_OPEN")
    assert first_open == 5 and trial > first_open
    assert outcomes[trial:] == ["SENT"] * (len(outcomes) - trial)


class LostWorker(BaseException):
    """Stands for a worker that dies in the middle of a lane."""


def test_a_lane_that_runs_again_calls_no_answered_batch_again(tmp_path):
    calls = []

    class Client:
        def send_batch(self, request):
            if request.batch_no == 2 and calls.count(2) == 0:
                calls.append(2)
                raise LostWorker
            calls.append(request.batch_no)
            return ProviderResponse(200 if request.batch_no else 503, {"total_skipped": request.batch_no})

    lane = pd.DataFrame({"lane": [0] * 4, "batch_no": range(4), "recipients": [[]] * 4, "recipient_keys": [[]] * 4})
    deliver = _deliver_partitions("cmp", D, "run-1", Client, NO_SLEEP, BreakerPolicy(), [], f"file://{tmp_path}/receipts")
    with pytest.raises(LostWorker):
        list(deliver(iter([lane])))
    rows = pd.concat(deliver(iter([lane])))
    assert calls == [0, 1, 2, 2, 3]
    assert rows["outcome"].tolist() == ["FAILED", "SENT", "SENT", "SENT"]
    assert rows["provider_skipped"].tolist()[1:] == [1, 2, 3]
    assert rows["started_at"].is_monotonic_increasing


def test_receipts_of_a_long_lane_fill_few_files(tmp_path):
    from audience_engine.operators.receipts import PER_FILE, Receipts

    now = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    result = lambda i: {"outcome": "SENT", "attempts": i, "started_at": now, "finished_at": now}
    written = [*range(PER_FILE + 3), *range(5000, 5010)]
    for batches in (written[: PER_FILE + 3], written[PER_FILE + 3 :]):  # the second task goes on after a loss
        receipts = Receipts(str(tmp_path))
        for batch in batches:
            receipts.add(4, batch, result(batch))
    assert Receipts(str(tmp_path)).of_lane(4) == {i: result(i) for i in written}
    assert len(list((tmp_path / "4").iterdir())) == 3 and Receipts(str(tmp_path)).of_lane(5) == {}


def test_a_receipt_costs_the_same_late_in_a_lane(tmp_path, monkeypatch):
    from audience_engine.operators.receipts import PER_FILE, Receipts

    written = []
    write = Receipts._write
    monkeypatch.setattr(Receipts, "_write", lambda self, name, receipts: (written.append(len(receipts)), write(self, name, receipts)))
    now = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    receipts = Receipts(str(tmp_path))
    for batch in range(2 * PER_FILE):
        receipts.add(0, batch, {"outcome": "SENT", "started_at": now, "finished_at": now})
        assert len(written) == batch + 1
    assert sum(written) < 30 * len(written)
    assert sorted(Receipts(str(tmp_path)).of_lane(0)) == list(range(2 * PER_FILE))
