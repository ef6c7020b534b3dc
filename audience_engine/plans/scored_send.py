"""The daily run on model scores: the likeliest renters are sent first."""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.operators import campaign as C
from audience_engine.operators import scoring as SC
from audience_engine.operators import validation as V
from audience_engine.operators.delivery import BreakerPolicy, ProviderClient, RetryPolicy
from audience_engine.plans import scoring
from audience_engine.plans.campaign import CampaignRunError, record_run
from audience_engine.plans.common import Tables
from audience_engine.rules import DEFAULT_CAMPAIGN_ID, DEFAULT_RUN_TS, RunContext
from audience_engine.session import new_run_folder
from audience_engine.sources.ledger import read_ledger
from audience_engine.sources.stage import read_stage

BUCKETS = ["HIGH", "MEDIUM", "LOW"]  # in sending order
TOTALS = ["total_sent", "total_failed", "total_skipped"]


def scored_campaign_run(
    spark: SparkSession,
    tables_dir: str,
    client_factory: Callable[[], ProviderClient],
    min_coverage: float,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    campaign_id: str = DEFAULT_CAMPAIGN_ID,
    stage_path: str | None = None,
    ledger_path: str | None = None,
    run_log_path: str | None = None,
    lanes: int = 1,
    retry: RetryPolicy = RetryPolicy(),
    breaker: BreakerPolicy | None = None,
    batch_context: DataFrame | None = None,
    raise_on_failure: bool = True,
    notify: Callable[[str], None] | None = None,
) -> DataFrame:
    """One day end to end on scores; one row per bucket with its recipients, both verdicts and its totals.

    The scored audience becomes the day's stage partition. The send needs a
    normal audience size and fresh scores for at least ``min_coverage`` of the
    audience. Each bucket has batches of its own, and all of them are finished
    before the next bucket starts. If a gate blocks the send, or a breaker
    opened, ``raise_on_failure`` raises ``CampaignRunError`` with the rows.
    """
    t = Tables(spark, tables_dir)
    ctx = RunContext.at(run_ts)
    folder = new_run_folder(spark, "scored_campaign_run")
    stage = stage_path or t.working_stage("scored_campaign_run", ctx.run_date)
    ledger = ledger_path or f"{folder}/delivery_ledger"

    scored = scoring.scored_audience_daily(spark, tables_dir, ctx.run_ts, stage)
    audience = V.audience_gate(V.audience_validation(read_stage(spark, stage), ctx.run_date)).collect()[0]
    scores = SC.score_gate(scored, t.scores, ctx.run_date, ctx.run_ts, min_coverage).collect()[0]
    counts = {r["score_bucket"]: r["n"] for r in scored.groupBy("score_bucket").agg(F.countDistinct("renter_id").alias("n")).collect()}  # three buckets

    totals = {bucket: dict.fromkeys(TOTALS) for bucket in BUCKETS}
    opened = 0
    passed = audience["passed"] and scores["passed"]
    if passed:
        first = C.next_batch_no(read_ledger(spark, ledger), campaign_id, ctx.run_date, ctx.run_id)
        started = time.monotonic()
        for bucket in BUCKETS:
            chosen = scored.where(F.col("score_bucket") == bucket)
            C.send_audience(spark, chosen, campaign_id, ctx.run_date, ctx.run_id, client_factory, ledger, 100, lanes, retry, breaker, batch_context)
        elapsed = time.monotonic() - started
        for bucket in BUCKETS:
            members = scored.where(F.col("score_bucket") == bucket).select("renter_id")
            # a batch holds one bucket only, so its first recipient tells which
            rows = read_ledger(spark, ledger).withColumn("leader", F.get("recipients", F.lit(0))["renter_id"])
            own = rows.join(members, F.col("leader") == members["renter_id"], "left_semi").drop("leader")
            totals[bucket] = C.run_totals(own, campaign_id, ctx.run_date, ctx.run_id, first).first().asDict()
            opened += totals[bucket]["open_batches"]
        whole = {name: sum(each[name] for each in totals.values()) for name in TOTALS}
        record_run(spark, campaign_id, ctx, whole | {"elapsed_seconds": elapsed}, run_log_path or f"{folder}/run_log", notify)

    result = spark.createDataFrame(
        [(campaign_id, ctx.run_date, b, counts.get(b, 0), audience["passed"], scores["passed"], *[totals[b][name] for name in TOTALS]) for b in BUCKETS],
        "campaign_id string, run_date date, score_bucket string, recipients bigint, audience_passed boolean, scores_passed boolean, "
        "total_sent bigint, total_failed bigint, total_skipped bigint",
    )
    if raise_on_failure and not passed:
        raise CampaignRunError(f"the scored send is blocked: {audience['message']}; score coverage {scores['coverage']}", result)
    if raise_on_failure and opened:
        raise CampaignRunError("the circuit breaker opened; rerun the day to resume", result)
    return result
