"""One circuit breaker and one call budget for all lanes of a send.

The lanes run as tasks that Spark starts together and that can exchange
messages (a barrier stage). Before each batch all lanes meet for a round: they
report how their last calls went and whether they have a batch to send. Every
lane keeps its own copy of the breaker and feeds it the same reports, so all
copies agree without a server.

Spark takes about a second for each exchange, so a lane sends at most one batch
a second. Use large batches with it.
"""

from __future__ import annotations

import dataclasses
import json
from collections.abc import Callable

from audience_engine.operators.breaker import Breaker, BreakerPolicy

WINDOW_SECONDS = 60.0


class SharedBreaker:
    """A lane's copy of the common breaker.

    Closed, it lets all lanes call. After the first failures it lets only as
    many call as could still fail before it opens, and the others wait for the
    next round. Open, it lets every lane skip its batch; when the recovery time
    is over, one lane makes the trial call while the others wait. An outage so
    costs ``failure_threshold`` failed batches in all, or one per lane if there
    are more lanes.

    ``calls_per_minute`` bounds the calls of all lanes together. Retries are
    counted once they are reported, so a round can exceed the budget by its
    retries; the next minute's calls are then fewer.
    """

    def __init__(self, policy: BreakerPolicy, lane: int, exchange: Callable[[str], list[str]], sleep: Callable[[float], None]):
        self.policy, self.lane, self.exchange, self.sleep = policy, lane, exchange, sleep
        self.now, self.window, self.used = 0.0, None, 0
        self.breaker = Breaker(dataclasses.replace(policy, clock=lambda: self.now))
        self.failed: list[bool] = []
        self.calls = 0

    def record(self, failed: bool, calls: int = 1) -> None:
        """Keep a batch's outcome for the next round."""
        self.failed.append(failed)
        self.calls += calls

    def _round(self, has_batch: bool) -> list[int]:
        """Exchange reports and return the lanes with a batch."""
        report = json.dumps([self.lane, has_batch, self.failed, self.calls, self.policy.clock()])
        self.failed, self.calls = [], 0
        reports = sorted(json.loads(r) for r in self.exchange(report))
        self.now = reports[0][4]  # the first lane's clock counts for all
        for _, _, failed, calls, _ in reports:
            self.used += calls
            for one in failed:
                self.breaker.record(one)
        return [lane for lane, asks, *_ in reports if asks]

    def _within_budget(self, lanes: list[int]) -> list[int]:
        budget = self.policy.calls_per_minute
        if budget is None:
            return lanes
        if self.window is None:
            self.window = self.now
        passed = int((self.now - self.window) // WINDOW_SECONDS)
        self.window += passed * WINDOW_SECONDS
        self.used = max(0, self.used - passed * budget)
        if self.used >= budget:
            self.sleep(self.window + WINDOW_SECONDS - self.now)
        return lanes[: max(0, budget - self.used)]

    def allows_call(self) -> bool:
        """Whether this lane's next batch is sent (or skipped); returns when that is decided."""
        while True:
            lanes = self._round(True)
            if not self.breaker.allows_call():
                return False
            if self.breaker.opened_at is not None:
                lanes = lanes[:1]
            elif self.breaker.failures:
                lanes = lanes[: self.policy.failure_threshold - self.breaker.failures]
            if self.lane in self._within_budget(lanes):
                return True

    def finish(self) -> None:
        """Take part in the rounds of the other lanes until none has a batch left."""
        while lanes := self._round(False):
            if self.breaker.allows_call():
                self._within_budget(lanes)
