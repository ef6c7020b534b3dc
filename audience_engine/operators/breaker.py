"""The circuit breaker of a send."""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass


@dataclass(frozen=True)
class BreakerPolicy:
    """Circuit breaker settings.

    Each lane has a breaker of its own unless ``shared``: then one guards all
    lanes, which have to run at the same time, and ``calls_per_minute`` can
    bound their provider calls together.
    """

    failure_threshold: int = 5
    recovery_timeout: float = 60.0
    clock: Callable[[], float] = time.monotonic
    shared: bool = False
    calls_per_minute: int | None = None


@dataclass
class Breaker:
    policy: BreakerPolicy
    failures: int = 0
    opened_at: float | None = None

    def allows_call(self) -> bool:
        if self.opened_at is None:
            return True
        return self.policy.clock() - self.opened_at > self.policy.recovery_timeout

    def record(self, failed: bool, calls: int = 1) -> None:
        trial = self.opened_at is not None
        if not failed:
            self.failures, self.opened_at = 0, None
            return
        self.failures += 1
        if trial or self.failures >= self.policy.failure_threshold:
            self.opened_at = self.policy.clock()
