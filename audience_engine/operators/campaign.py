"""Sending a day's audience and recovering failed sends.

``send_audience`` is the whole send of one run: it removes renters the
ledger already shows as sent for this campaign and date (so a rerun or a
resume never double-sends), cuts batches (their numbering is written to the
run folder first, so a retried task calls the provider with exactly the same
batch), calls the provider, appends the ledger, and finally computes the
totals by reading the ledger back.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.functions import predicates as P
from audience_engine.operators import segment as S
from audience_engine.operators.batching import RECIPIENT_FIELDS, assign_batches, unique_recipients
from audience_engine.operators.delivery import (
    BreakerPolicy,
    ProviderClient,
    RetryPolicy,
    deliver_batches,
    small_arrow_batches,
)
from audience_engine.rules import as_date
from audience_engine.sources.ledger import ledger_append, read_ledger

SENT = "SENT"


def already_sent(ledger: DataFrame, campaign_id: str, run_date: dt.date) -> DataFrame:
    """Distinct renter ids inside sent batches of this campaign and date, over all runs."""
    d = as_date(run_date)
    sent = ledger.where(
        (F.col("campaign_id") == F.lit(campaign_id)) & (F.col("run_date") == F.lit(d)) & (F.col("outcome") == F.lit(SENT))
    )
    return sent.select(F.explode("recipients.renter_id").alias("renter_id")).where(F.col("renter_id").isNotNull()).distinct()


def remaining_recipients(audience: DataFrame, ledger: DataFrame, campaign_id: str, run_date: dt.date) -> DataFrame:
    """One recipient per renter of the audience that the ledger does not show as sent."""
    return unique_recipients(audience).join(already_sent(ledger, campaign_id, run_date), "renter_id", "left_anti")


def next_batch_no(ledger: DataFrame, campaign_id: str, run_date: dt.date, run_id: str) -> int:
    """First batch number free for another attempt of a run, so ledger keys stay unique.

    A retried run keeps its run id; numbering its new batches after the ones
    already recorded keeps (campaign, date, run, lane, batch) a key of real
    batches, so collapsing equal keys only ever removes re-appended copies.
    """
    rows = ledger.where(
        (F.col("campaign_id") == F.lit(campaign_id)) & (F.col("run_date") == F.lit(as_date(run_date))) & (F.col("run_id") == F.lit(run_id))
    )
    top = rows.agg(F.max("batch_no")).first()[0]
    return 0 if top is None else int(top) + 1


def run_totals(ledger: DataFrame, campaign_id: str, run_date: dt.date, run_id: str, first_batch: int = 0) -> DataFrame:
    """Sent, failed and skipped renters of one run from the stored ledger; one row even for a run with no batches.

    A run may take several attempts under one id. A renter whose batch failed
    in one attempt and was sent in a later one counts as sent only.
    ``open_batches`` counts from ``first_batch`` on, the first of the latest attempt.
    """
    d = as_date(run_date)
    rows = ledger.where(
        (F.col("campaign_id") == F.lit(campaign_id)) & (F.col("run_date") == F.lit(d)) & (F.col("run_id") == F.lit(run_id))
    ).dropDuplicates(["lane", "batch_no"])
    sent = F.col("outcome") == F.lit(SENT)
    once = F.col("pos").isNull() | (F.col("pos") == 0)
    each = rows.select("outcome", "batch_no", "provider_skipped", F.posexplode_outer("recipients.renter_id").alias("pos", "renter_id"))
    renters = each.groupBy("renter_id").agg(
        F.max((sent & F.col("pos").isNotNull()).cast("int")).alias("sent"),
        F.max(F.col("pos").isNotNull().cast("int")).alias("submitted"),
        F.sum(F.when(sent & once, F.coalesce(F.col("provider_skipped"), F.lit(0)))).alias("skipped"),
        F.count_if((F.col("outcome") == F.lit("CIRCUIT_OPEN")) & once & (F.col("batch_no") >= F.lit(first_batch))).alias("open"),
    )
    return renters.agg(
        F.coalesce(F.sum("sent"), F.lit(0)).cast("long").alias("total_sent"),
        F.coalesce(F.sum(F.col("submitted") - F.col("sent")), F.lit(0)).cast("long").alias("total_failed"),
        F.coalesce(F.sum("skipped"), F.lit(0)).cast("long").alias("total_skipped"),
        F.coalesce(F.sum("open"), F.lit(0)).cast("long").alias("open_batches"),
    )


def send_audience(
    spark: SparkSession,
    audience: DataFrame,
    campaign_id: str,
    run_date: dt.date,
    run_id: str,
    client_factory: Callable[[], ProviderClient],
    ledger_path: str,
    size: int = 100,
    lanes: int = 1,
    retry: RetryPolicy = RetryPolicy(),
    breaker: BreakerPolicy | None = None,
    batch_context: DataFrame | None = None,
) -> DataFrame:
    """Send an audience and return the run's totals as one row.

    ``batch_context`` optionally adds columns to batches by ``batch_no`` (and
    ``lane`` when it has one); they reach the client as the request context.
    ``lanes`` is the number of parallel call sequences; the audience size never
    changes it. The totals row has campaign_id, run_date, total_sent,
    total_failed, total_skipped, elapsed_seconds (wall time of the send) and
    open_batches (batches that an open breaker skipped in this attempt).
    """
    d = as_date(run_date)
    ledger = read_ledger(spark, ledger_path)
    remaining = remaining_recipients(audience, ledger, campaign_id, d)
    batches = assign_batches(remaining, size, lanes)
    offset = next_batch_no(ledger, campaign_id, d, run_id)
    if offset:
        batches = batches.withColumn("batch_no", F.col("batch_no") + F.lit(offset))
    fixed = batches
    if batch_context is not None:
        keys = [k for k in ("lane", "batch_no") if k in batch_context.columns]
        fixed = fixed.join(batch_context, keys, "left")
    rows = deliver_batches(fixed, campaign_id, d, run_id, client_factory, lanes, retry, breaker)
    started = time.monotonic()
    with small_arrow_batches(spark):
        ledger_append(rows, ledger_path)
    elapsed = time.monotonic() - started
    totals = run_totals(read_ledger(spark, ledger_path), campaign_id, d, run_id, offset)
    return totals.select(
        F.lit(campaign_id).alias("campaign_id"),
        F.lit(d).alias("run_date"),
        "total_sent",
        "total_failed",
        "total_skipped",
        F.lit(float(elapsed)).alias("elapsed_seconds"),
        "open_batches",
    )


def replay_failed(
    ledger: DataFrame,
    profiles: DataFrame,
    activity: DataFrame,
    suppression: DataFrame,
    campaign_id: str,
    run_ts: dt.datetime,
) -> DataFrame:
    """Earlier failed recipients never delivered since, still contactable and not in today's audience.

    A failure is dropped when the renter is in a sent batch of the campaign
    dated on or after the failure; that is decided against the renter's
    latest sent date, an aggregate, so no failure is paired with every send.
    Reachability (phone, consent, do-not-disturb, suppression) is checked
    again at ``T``, since it may have changed since the failure.
    """
    d = run_ts.date()
    campaign = ledger.where(F.col("campaign_id") == F.lit(campaign_id))
    failures = campaign.where((F.col("outcome") != F.lit(SENT)) & (F.col("run_date") < F.lit(d))).select(
        "run_date", F.inline("recipients")
    )
    last_sent = (
        campaign.where(F.col("outcome") == F.lit(SENT))
        .select("run_date", F.explode("recipients.renter_id").alias("renter_id"))
        .groupBy("renter_id")
        .agg(F.max("run_date").alias("_last_sent"))
    )
    open_failures = failures.where(F.col("renter_id").isNotNull()).join(last_sent, "renter_id", "left").where(
        F.col("_last_sent").isNull() | (F.col("_last_sent") < F.col("run_date"))
    )
    reachable = (
        profiles.where(P.contactable(run_ts))
        .where(F.col("renter_id").isNotNull())
        .select("renter_id")
        .distinct()
        .join(S.suppressed_ids(suppression), "renter_id", "left_anti")
    )
    today = S.audience_segment(profiles, activity, suppression, run_ts).select("renter_id")
    kept = open_failures.join(reachable, "renter_id", "left_semi").join(today, "renter_id", "left_anti")
    newest = kept.groupBy("renter_id").agg(F.max(F.struct("run_date", *RECIPIENT_FIELDS[1:])).alias("_f"))
    return newest.select(
        "renter_id", F.col("_f.run_date").alias("failed_run_date"), *[F.col(f"_f.{c}").alias(c) for c in RECIPIENT_FIELDS[1:]]
    )


def audience_recent_contacts(
    audience: DataFrame, ledger: DataFrame, campaign_id: str, run_date: dt.date, days: int = 7
) -> DataFrame:
    """Audience renters already sent this campaign in the ``days`` run dates before ``D``.

    Sends in the window are counted per renter first (copies of a batch row
    count once), so the join meets one row per renter.
    """
    d = as_date(run_date)
    window = ledger.where(
        (F.col("campaign_id") == F.lit(campaign_id))
        & F.col("run_date").between(F.lit(d - dt.timedelta(days=days)), F.lit(d - dt.timedelta(days=1)))
        & (F.col("outcome") == F.lit(SENT))
    ).dropDuplicates(["campaign_id", "run_date", "run_id", "lane", "batch_no"])
    sends = (
        window.select("run_date", F.explode("recipients.renter_id").alias("renter_id"))
        .groupBy("renter_id")
        .agg(F.count(F.lit(1)).alias("recent_sends"), F.max("run_date").alias("last_sent_date"))
    )
    renters = audience.where(F.col("renter_id").isNotNull()).select("renter_id").distinct()
    return renters.join(sends, "renter_id").select(
        "renter_id", "recent_sends", "last_sent_date", F.datediff(F.lit(d), F.col("last_sent_date")).alias("days_since_sent")
    )
