"""Retry and validation rules against direct readings of them, on generated inputs."""

from __future__ import annotations

import datetime as dt
import statistics

from hypothesis import given, settings
from hypothesis import strategies as st
from audience_engine.operators.delivery import ProviderResponse, RetryPolicy, _send_one

RAISE = None
ANSWERS = st.lists(st.sampled_from([200, 429, 500, 202, 400, 503, RAISE]), min_size=1, max_size=7)


class Scripted:
    """Answers calls in order from a generated list; made up for the tests."""

    def __init__(self, answers):
        self.answers = list(answers)
        self.calls = 0

    def send_batch(self, request):
        answer = self.answers[min(self.calls, len(self.answers) - 1)]
        self.calls += 1
        if answer is RAISE:
            raise ConnectionError("no answer")
        return ProviderResponse(answer, {"total_skipped": 2} if answer == 200 else {})


def expected(answers, max_attempts=5):
    calls, hits, waited, last = 0, 0, 0.0, None
    while calls < max_attempts:
        a = answers[min(calls, len(answers) - 1)]
        calls += 1
        if a is not RAISE:
            last = a
            if a != 429:
                break
            hits += 1
        if calls < max_attempts:
            waited += 2.0 ** (calls - 1) if a == 429 else 2.0**calls
    outcome = {None: "ERROR", 200: "SENT", 429: "RATE_LIMITED"}.get(last, "FAILED")
    return outcome, last, calls, hits, waited


@settings(max_examples=200, deadline=None)
@given(ANSWERS)
def test_retry_loop_matches_the_policy(answers):
    waits = []
    client = Scripted(answers)
    got = _send_one(client, lambda attempt: attempt, RetryPolicy(jitter=0.0, sleep=waits.append))
    outcome, last, calls, hits, waited = expected(answers)
    assert (got["outcome"], got["status_code"], got["attempts"], got["rate_limit_hits"]) == (outcome, last, calls, hits)
    assert got["backoff_seconds"] == waited == sum(waits)
    assert client.calls == calls
    assert (got["provider_skipped"] == 2) == (outcome == "SENT")


D = dt.date(2026, 3, 1)
