"""Delivering batches to the messaging provider from Spark executors.

``deliver_batches`` places each lane in its own task (``repartitionById``),
orders the lane's batches, and calls the provider from a ``mapInPandas``
function, one Arrow batch of rows at a time. Per-row Python is limited to the
provider call itself; batching, exclusion of renters already sent, and every
total are Spark expressions.

Retries. A batch is called again after a 429 answer or a raised call, at
most ``max_attempts`` times, and stops at any other answer. After the k-th
call the job waits ``2^(k-1)`` seconds plus jitter when it answered 429, and
``2^k`` seconds when it raised; there is no wait after the last call.

Outcome of a batch, from its last answer: 200 is ``SENT``, 429 is
``RATE_LIMITED``, any other status (202 included) is ``FAILED``, and no
answer at all is ``ERROR``. ``CIRCUIT_OPEN`` marks a batch skipped by the
breaker without a call.

Circuit breaker (optional). It opens after ``failure_threshold``
consecutive failed batches, a failure being no answer or a status of 500 or
more; a 4xx answer resets the count. While open, batches are skipped. Once
more than ``recovery_timeout`` seconds have passed, the next batch is a trial:
success closes the breaker, failure opens it again. Each lane has its own
breaker, unless the policy asks for a shared one (see ``shared_breaker``).

Re-execution. The result is lazy and each action re-runs the provider
calls, so it must feed exactly one action: the ledger append. Totals are
read back from the ledger. Every answered batch leaves a receipt in the shared
folder, and a task that runs again takes the answer from there. Only a call
whose task is lost before its receipt is written can be repeated; every
recipient carries a stable key of campaign, run date and renter for providers
that deduplicate. Speculative execution must stay off for sends.
"""

from __future__ import annotations

import datetime as dt
import random
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any, Protocol

import pandas as pd
from pyspark import BarrierTaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_engine.operators.breaker import Breaker, BreakerPolicy
from audience_engine.operators.receipts import Receipts
from audience_engine.operators.shared_breaker import SharedBreaker
from audience_engine.session import new_run_folder, ship_package
from audience_engine.sources.schemas import DELIVERY_LEDGER

BATCH_COLUMNS = {"lane", "batch_no", "recipients", "n_recipients", "first_renter_id", "last_renter_id", "recipient_keys"}


@dataclass
class ProviderResponse:
    """An answer of the provider: its status and body.

    On a 200 answer the body may carry the provider's own counts under
    ``total_sent``, ``total_failed`` and ``total_skipped``; other answers may
    carry an ``error`` text.
    """

    status_code: int
    body: dict = field(default_factory=dict)


@dataclass
class BatchRequest:
    """One provider call: the batch, which attempt this is, and per-recipient keys."""

    campaign_id: str
    run_date: dt.date
    run_id: str
    lane: int
    batch_no: int
    attempt: int
    recipients: list[dict]
    recipient_keys: list[str]
    context: dict[str, Any]


class ProviderClient(Protocol):
    """What a messaging provider client implements. Raise for a call that got no answer."""

    def send_batch(self, request: BatchRequest) -> ProviderResponse: ...


@dataclass(frozen=True)
class RetryPolicy:
    """Bounded retries with exponential backoff."""

    max_attempts: int = 5
    jitter: float = 1.0  # a 429 wait adds U(0, jitter) seconds
    sleep: Callable[[float], None] = time.sleep

    def wait_after(self, call_no: int, rate_limited: bool) -> float:
        if rate_limited:
            return 2.0 ** (call_no - 1) + (random.uniform(0.0, self.jitter) if self.jitter > 0 else 0.0)
        return 2.0**call_no


def classify(status_code: int | None) -> str:
    """Outcome of a batch from the status of its last answer (None: no answer)."""
    if status_code is None:
        return "ERROR"
    if status_code == 200:
        return "SENT"
    if status_code == 429:
        return "RATE_LIMITED"
    return "FAILED"


def _now() -> dt.datetime:
    """The current instant, time-zone aware, so Arrow stores it as UTC whatever the session zone."""
    return dt.datetime.now(dt.timezone.utc)


def _as_records(cell) -> list[dict]:
    if cell is None:
        return []
    return [dict(x) for x in list(cell)]


def _send_one(client, request_for: Callable[[int], BatchRequest], retry: RetryPolicy) -> dict:
    answer: ProviderResponse | None = None
    error: str | None = None
    calls = hits = 0
    waited = 0.0
    while calls < retry.max_attempts:
        calls += 1
        try:
            response = client.send_batch(request_for(calls))
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
            rate_limited = False
        else:
            answer, error = response, None
            if response.status_code != 429:
                break
            hits += 1
            rate_limited = True
        if calls < retry.max_attempts:
            wait = retry.wait_after(calls, rate_limited)
            retry.sleep(wait)
            waited += wait
    status = answer.status_code if answer is not None else None
    body = answer.body if answer is not None else {}
    ok = status == 200
    return {
        "outcome": classify(status),
        "status_code": status,
        "attempts": calls,
        "rate_limit_hits": hits,
        "backoff_seconds": waited,
        "provider_sent": body.get("total_sent") if ok else None,
        "provider_failed": body.get("total_failed") if ok else None,
        "provider_skipped": body.get("total_skipped") if ok else None,
        "error": None if ok else (error if answer is None else (body.get("error") or error)),
    }


def _deliver_partitions(
    campaign_id: str,
    run_date: dt.date,
    run_id: str,
    client_factory: Callable[[], ProviderClient],
    retry: RetryPolicy,
    breaker: BreakerPolicy | None,
    context_columns: list[str],
    receipt_folder: str | None = None,
):
    def deliver(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        breakers: dict[int, Breaker] = {}
        shared = None
        if breaker is not None and breaker.shared:
            task = BarrierTaskContext.get()
            shared = SharedBreaker(breaker, task.partitionId(), task.allGather, retry.sleep)
        receipts = Receipts(receipt_folder) if receipt_folder else None
        answered: dict[int, dict[int, dict]] = {}
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                lane, batch_no = int(row["lane"]), int(row["batch_no"])
                recipients = _as_records(row["recipients"])
                keys = [str(k) for k in list(row["recipient_keys"])] if row.get("recipient_keys") is not None else []
                context = {c: row[c] for c in context_columns}

                def request_for(attempt: int) -> BatchRequest:
                    return BatchRequest(campaign_id, run_date, run_id, lane, batch_no, attempt, recipients, keys, context)

                lane_breaker = shared
                if breaker is not None and shared is None:
                    lane_breaker = breakers.setdefault(lane, Breaker(breaker))
                if receipts is not None and lane not in answered:
                    answered[lane] = receipts.of_lane(lane)
                earlier = answered.get(lane, {}).get(batch_no)
                started = _now()
                if earlier is not None:
                    result = earlier
                elif lane_breaker is not None and not lane_breaker.allows_call():
                    result = {
                        "outcome": "CIRCUIT_OPEN",
                        "status_code": None,
                        "attempts": 0,
                        "rate_limit_hits": 0,
                        "backoff_seconds": 0.0,
                        "provider_sent": None,
                        "provider_failed": None,
                        "provider_skipped": None,
                        "error": "circuit breaker open",
                    }
                else:
                    result = _send_one(client, request_for, retry)
                    if receipts is not None:
                        receipts.add(lane, batch_no, result | {"started_at": started, "finished_at": _now()})
                if lane_breaker is not None and result["attempts"] > 0:
                    status = result["status_code"]
                    lane_breaker.record(status is None or status >= 500, result["attempts"])
                out.append(
                    {
                        "campaign_id": campaign_id,
                        "run_date": run_date,
                        "run_id": run_id,
                        "lane": lane,
                        "batch_no": batch_no,
                        "recipients": recipients,
                        "started_at": started,
                        "finished_at": _now(),
                        **result,
                    }
                )
            frame = pd.DataFrame(out, columns=DELIVERY_LEDGER.fieldNames())
            for c in ("lane", "status_code", "attempts", "rate_limit_hits"):
                frame[c] = frame[c].astype("Int32")
            for c in ("batch_no", "provider_sent", "provider_failed", "provider_skipped"):
                frame[c] = frame[c].astype("Int64")
            frame["backoff_seconds"] = frame["backoff_seconds"].astype("float64")
            yield frame
        if shared is not None:
            shared.finish()

    return deliver


ARROW_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def small_arrow_batches(spark, rows: int = 64):
    """Within the block, hand rows to Python workers ``rows`` at a time.

    A ledger row carries a whole provider batch, so the default Arrow batch of
    10,000 rows would put a million recipients in one pandas frame; provider
    calls are slow enough that small Arrow batches cost nothing.
    """
    saved = spark.conf.get(ARROW_BATCH_ROWS, None)
    spark.conf.set(ARROW_BATCH_ROWS, str(rows))
    try:
        yield
    finally:
        if saved is None:
            spark.conf.unset(ARROW_BATCH_ROWS)
        else:
            spark.conf.set(ARROW_BATCH_ROWS, saved)


def recipient_keys(campaign_id: str, run_date: dt.date) -> F.Column:
    """A stable per-recipient key: SHA-256 of campaign, run date and renter id."""
    prefix = f"{campaign_id}|{run_date.isoformat()}|"
    return F.transform("recipients", lambda r: F.sha2(F.concat(F.lit(prefix), r["renter_id"]), 256))


def deliver_batches(
    batches: DataFrame,
    campaign_id: str,
    run_date: dt.date,
    run_id: str,
    client_factory: Callable[[], ProviderClient],
    lanes: int = 1,
    retry: RetryPolicy = RetryPolicy(),
    breaker: BreakerPolicy | None = None,
    receipt_folder: str | None = None,
) -> DataFrame:
    """Ledger rows of calling the provider for every batch (lazy; feed it to one write).

    ``batches`` has ``lane``, ``batch_no`` and ``recipients``; any other
    columns beyond those made by ``assign_batches`` reach the client as the
    request's ``context``. ``client_factory`` is called once per task on the
    executor and must be picklable. Run the write inside ``small_arrow_batches``
    so each lane streams through Python a few batches at a time. Answers are
    kept in ``receipt_folder``, by default a new one in the shared work root.
    With a shared breaker all lanes run at once, so the cluster needs a free
    core for each and no dynamic allocation.
    """
    spark = batches.sparkSession
    if spark.sparkContext.getConf().get("spark.speculation", "false").lower() == "true":
        raise RuntimeError("speculative execution would call the provider twice; turn spark.speculation off for sends")
    ship_package(spark)
    context_columns = [c for c in batches.columns if c not in BATCH_COLUMNS]
    prepared = (
        batches.withColumn("recipient_keys", recipient_keys(campaign_id, run_date))
        .repartitionById(lanes, F.col("lane"))
        .sortWithinPartitions("lane", "batch_no")
    )
    fn = _deliver_partitions(campaign_id, run_date, run_id, client_factory, retry, breaker, context_columns, receipt_folder or new_run_folder(spark, "receipts"))
    return prepared.mapInPandas(fn, DELIVERY_LEDGER, barrier=breaker is not None and breaker.shared)
