"""Campaign jobs: batching, sending, resuming, replaying and the whole daily run.

Sending needs a provider client, passed as a picklable zero-argument
factory that each executor task calls once. The daily run writes the
stage partition, validates it, gates the send, sends, and appends the run log,
in that order; a blocked gate makes no provider call.
"""

from __future__ import annotations

import datetime as dt
import functools
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.functions.scalars import summary_json
from audience_engine.operators import batching as B
from audience_engine.operators import campaign as C
from audience_engine.operators import scoring as SC
from audience_engine.operators import segment as S
from audience_engine.operators import validation as V
from audience_engine.operators.delivery import BreakerPolicy, ProviderClient, RetryPolicy
from audience_engine.plans.common import Tables
from audience_engine.rules import DEFAULT_CAMPAIGN_ID, DEFAULT_RUN_TS, UTC, RunContext, as_date
from audience_engine.session import new_run_folder
from audience_engine.sources.ledger import read_ledger, run_log_append
from audience_engine.sources.stage import read_stage, stage_overwrite_day, stage_read_day

log = logging.getLogger(__name__)

DEFAULT_SEND_DATE = dt.date(2026, 3, 1)


class CampaignRunError(RuntimeError):
    """A daily run that must be reported as failed; ``result`` is its one-row outcome."""

    def __init__(self, message: str, result: DataFrame):
        super().__init__(message)
        self.result = result


def assign_batches(
    spark: SparkSession,
    tables_dir: str,
    run_date: dt.date = DEFAULT_SEND_DATE,
    size: int = 100,
    lanes: int = 1,
    stage_path: str | None = None,
) -> DataFrame:
    """Provider batches of one staged run date."""
    t = Tables(spark, tables_dir)
    audience = stage_read_day(spark, stage_path or t.stage_location, run_date)
    return B.assign_batches(audience, size, lanes)


def campaign_send(
    spark: SparkSession,
    tables_dir: str,
    client_factory: Callable[[], ProviderClient],
    campaign_id: str = DEFAULT_CAMPAIGN_ID,
    run_date: dt.date = DEFAULT_SEND_DATE,
    run_id: str | None = None,
    ledger_path: str | None = None,
    stage_path: str | None = None,
    size: int = 100,
    lanes: int = 1,
    retry: RetryPolicy = RetryPolicy(),
    breaker: BreakerPolicy | None = None,
    batch_context: DataFrame | None = None,
) -> DataFrame:
    """Send one staged run date and return its totals row.

    Without ``ledger_path`` the ledger is a new one in a fresh run folder.
    """
    t = Tables(spark, tables_dir)
    d = as_date(run_date)
    ledger = ledger_path or f"{new_run_folder(spark, 'campaign_send')}/delivery_ledger"
    audience = stage_read_day(spark, stage_path or t.stage_location, d)
    rid = run_id or RunContext.at(dt.datetime.combine(d, dt.time(5), UTC)).run_id
    totals = C.send_audience(spark, audience, campaign_id, d, rid, client_factory, ledger, size, lanes, retry, breaker, batch_context)
    return totals.drop("open_batches")


def campaign_send_resume(
    spark: SparkSession,
    tables_dir: str,
    campaign_id: str = DEFAULT_CAMPAIGN_ID,
    run_date: dt.date = DEFAULT_SEND_DATE,
    ledger_path: str | None = None,
    stage_path: str | None = None,
    client_factory: Callable[[], ProviderClient] | None = None,
    run_id: str | None = None,
    lanes: int = 1,
    retry: RetryPolicy = RetryPolicy(),
    breaker: BreakerPolicy | None = None,
    batch_context: DataFrame | None = None,
) -> DataFrame:
    """Recipients of a staged run date not yet sent for the campaign, over all runs.

    With a ``client_factory`` the remaining recipients are also sent under a
    new run id and appended to the ledger at ``ledger_path``. The returned
    rows are written to the run folder before sending, so they stay the set
    that was missing, not what is missing after the send.
    """
    t = Tables(spark, tables_dir)
    d = as_date(run_date)
    ledger = read_ledger(spark, ledger_path) if ledger_path else t.ledger
    audience = stage_read_day(spark, stage_path or t.stage_location, d)
    remaining = C.remaining_recipients(audience, ledger, campaign_id, d)
    if client_factory is None:
        return remaining
    if ledger_path is None:
        raise ValueError("a resume that sends needs a writable ledger_path")
    folder = new_run_folder(spark, "campaign_send_resume")
    remaining.write.parquet(f"{folder}/remaining")
    fixed = spark.read.parquet(f"{folder}/remaining")
    rid = run_id or f"resume__{dt.datetime.now(UTC).isoformat()}"
    C.send_audience(spark, fixed, campaign_id, d, rid, client_factory, ledger_path, 100, lanes, retry, breaker, batch_context).collect()
    return fixed


def replay_failed(
    spark: SparkSession,
    tables_dir: str,
    campaign_id: str = DEFAULT_CAMPAIGN_ID,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    ledger_path: str | None = None,
) -> DataFrame:
    """Earlier failed recipients to add to today's send, once each."""
    t = Tables(spark, tables_dir, ledger_path=ledger_path)
    return C.replay_failed(t.ledger, t.profiles, t.activity, t.suppression, campaign_id, RunContext.at(run_ts).run_ts)


def audience_recent_contacts(
    spark: SparkSession,
    tables_dir: str,
    campaign_id: str = DEFAULT_CAMPAIGN_ID,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    days: int = 7,
    ledger_path: str | None = None,
) -> DataFrame:
    """Renters of the run's audience already sent the campaign in the previous ``days`` run dates."""
    t = Tables(spark, tables_dir, ledger_path=ledger_path)
    ctx = RunContext.at(run_ts)
    audience = S.audience_segment(t.profiles, t.activity, t.suppression, ctx.run_ts)
    return C.audience_recent_contacts(audience, t.ledger, campaign_id, ctx.run_date, days)


def campaign_run(
    spark: SparkSession,
    tables_dir: str,
    client_factory: Callable[[], ProviderClient],
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    campaign_id: str = DEFAULT_CAMPAIGN_ID,
    stage_path: str | None = None,
    ledger_path: str | None = None,
    run_log_path: str | None = None,
    lanes: int = 1,
    retry: RetryPolicy = RetryPolicy(),
    breaker: BreakerPolicy | None = None,
    batch_context: DataFrame | None = None,
    include_replay: bool = False,
    min_score_coverage: float | None = None,
    raise_on_failure: bool = True,
    notify: Callable[[str], None] | None = None,
) -> DataFrame:
    """One day end to end: segment, stage, validate, gate, send, log.

    Returns one row: campaign_id, run_date, audience_rows, passed, status and
    the send totals (NULL when the gate blocked the send). With
    ``raise_on_failure`` a blocked gate, or a breaker that opened, raises
    ``CampaignRunError`` carrying that row; the ledger is written first, so a
    rerun resumes and sends nobody already sent. With ``min_score_coverage``
    the send is a scored send: it is also blocked (status
    ``SCORE_GATE_FAILED``) unless today's scores are fresh and cover at least
    that share of the audience. Without ``stage_path``,
    ``ledger_path`` or ``run_log_path`` the job uses a fresh run folder with a
    partitioned copy of the folder's stage.

    With ``include_replay`` earlier failed renters are sent in the same send
    (they stay out of the stage), and the row also has ``replayed`` and
    ``replayed_sent``, how many there were and how many the provider took.
    """
    t = Tables(spark, tables_dir)
    ctx = RunContext.at(run_ts)
    folder = new_run_folder(spark, "campaign_run")
    stage = stage_path or t.working_stage("campaign_run", ctx.run_date)
    ledger = ledger_path or (t.working_ledger("campaign_run") if include_replay else f"{folder}/delivery_ledger")
    run_log = run_log_path or f"{folder}/run_log"

    audience = S.audience_segment(t.profiles, t.activity, t.suppression, ctx.run_ts)
    stage_overwrite_day(audience, stage, ctx.run_date)
    staged = stage_read_day(spark, stage, ctx.run_date)
    audience_rows = staged.count()
    verdict = V.audience_gate(V.audience_validation(read_stage(spark, stage), ctx.run_date)).collect()[0]

    if verdict["passed"] and min_score_coverage is not None:
        scores = SC.score_gate(staged, t.scores, ctx.run_date, ctx.run_ts, min_score_coverage).collect()[0]
        if not scores["passed"]:
            message = f"scored send blocked: {scores['fresh_rows']} fresh scores, coverage {scores['coverage']}"
            verdict = {"passed": False, "status": "SCORE_GATE_FAILED", "message": message}

    if not verdict["passed"]:
        log.error("the send is blocked: %s", verdict["message"])
        result = _run_result(spark, campaign_id, ctx.run_date, audience_rows, verdict, None)
        if include_replay:
            result = _with_replay(result, None, None)
        if raise_on_failure:
            raise CampaignRunError(verdict["message"], result)
        return result

    to_send = staged
    if include_replay:
        replay = C.replay_failed(read_ledger(spark, ledger), t.profiles, t.activity, t.suppression, campaign_id, ctx.run_ts)
        replay.drop("failed_run_date").write.parquet(f"{folder}/replayed")  # fixed before this send adds to the ledger
        replayed = spark.read.parquet(f"{folder}/replayed")
        to_send = staged.unionByName(replayed)
    totals = C.send_audience(
        spark, to_send, campaign_id, ctx.run_date, ctx.run_id, client_factory, ledger, 100, lanes, retry, breaker, batch_context
    ).collect()[0]

    record_run(spark, campaign_id, ctx, totals, run_log, notify)
    result = _run_result(spark, campaign_id, ctx.run_date, audience_rows, verdict, totals)
    if include_replay:
        sent = C.already_sent(read_ledger(spark, ledger), campaign_id, ctx.run_date)
        result = _with_replay(result, replayed.count(), replayed.join(sent, "renter_id", "left_semi").count())
    if raise_on_failure and breaker is not None and totals["open_batches"] > 0:
        raise CampaignRunError("the circuit breaker opened; rerun the day to resume", result)
    return result


def record_run(spark: SparkSession, campaign_id: str, ctx: RunContext, totals, run_log: str, notify: Callable[[str], None] | None) -> None:
    """Append the run's totals to the run log, then notify."""
    summary = spark.createDataFrame(
        [(campaign_id, ctx.run_date, ctx.run_id, totals["total_sent"], totals["total_failed"], totals["total_skipped"], totals["elapsed_seconds"])],
        "campaign_id string, run_date date, run_id string, total_sent bigint, total_failed bigint, total_skipped bigint, elapsed_seconds double",
    )
    run_log_append(summary, run_log, dt.datetime.now(UTC))
    message = summary.select(summary_json()).first()[0]
    (notify or (lambda text: log.info("campaign run finished: %s", text)))(message)


def campaign_run_days(
    spark: SparkSession,
    tables_dir: str,
    client_factory: Callable[[], ProviderClient],
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    days: int = 3,
    campaign_id: str = DEFAULT_CAMPAIGN_ID,
    stage_path: str | None = None,
    ledger_path: str | None = None,
    run_log_path: str | None = None,
    batch_context: Callable[[dt.date], DataFrame] | None = None,
    raise_on_failure: bool = True,
    **options,
) -> DataFrame:
    """The daily run, with replays, for several days in a row on the same stage, ledger and run log.

    Each day sees what the days before it wrote. A day that fails does not
    stop the next; with ``raise_on_failure`` the job then fails at its end,
    with the rows of all days attached. Further ``options`` go to ``campaign_run``.
    """
    t = Tables(spark, tables_dir)
    stores = {
        "stage_path": stage_path or t.working_stage("campaign_run_days", RunContext.at(run_ts).run_date),
        "ledger_path": ledger_path or t.working_ledger("campaign_run_days"),
        "run_log_path": run_log_path or f"{new_run_folder(spark, 'campaign_run_days')}/run_log",
    }
    results, failures = [], []
    for day in range(days):
        instant = RunContext.at(run_ts).run_ts + dt.timedelta(days=day)
        context = batch_context(instant.date()) if batch_context else None
        try:
            result = campaign_run(spark, tables_dir, client_factory, instant, campaign_id, batch_context=context, include_replay=True, **stores, **options)
        except CampaignRunError as failed:
            result = failed.result
            failures.append(f"{instant.date()}: {failed}")
        results.append(result)
    every_day = functools.reduce(DataFrame.unionByName, results)
    if failures and raise_on_failure:
        raise CampaignRunError("; ".join(failures), every_day)
    return every_day


def _with_replay(result: DataFrame, replayed: int | None, replayed_sent: int | None) -> DataFrame:
    first = ["campaign_id", "run_date", "audience_rows"]
    rest = [c for c in result.columns if c not in first]
    return result.select(*first, F.lit(replayed).cast("long").alias("replayed"), *rest, F.lit(replayed_sent).cast("long").alias("replayed_sent"))


def _run_result(spark: SparkSession, campaign_id: str, run_date: dt.date, audience_rows: int, verdict, totals) -> DataFrame:
    row = (
        campaign_id,
        run_date,
        int(audience_rows),
        bool(verdict["passed"]),
        verdict["status"],
        None if totals is None else int(totals["total_sent"]),
        None if totals is None else int(totals["total_failed"]),
        None if totals is None else int(totals["total_skipped"]),
    )
    return spark.createDataFrame(
        [row],
        "campaign_id string, run_date date, audience_rows bigint, passed boolean, status string, "
        "total_sent bigint, total_failed bigint, total_skipped bigint",
    )


# Batches of 100 over the distinct renters of 2026-03-01, one lane, in renter_id order.
ASSIGN_BATCHES_SQL = """
WITH r AS (
  SELECT renter_id, min((renter_id, email, phone, last_login, search_count, days_since_login)) AS rec
  FROM audience_stage WHERE run_date = DATE '2026-03-01' AND renter_id IS NOT NULL GROUP BY renter_id
), n AS (
  SELECT *, (row_number() OVER (ORDER BY renter_id) - 1) // 100 AS batch_no FROM r
)
SELECT CAST(0 AS INTEGER) AS lane, CAST(batch_no AS BIGINT) AS batch_no, count(*) AS n_recipients,
       min(renter_id) AS first_renter_id, max(renter_id) AS last_renter_id,
       list({'renter_id': rec[1], 'email': rec[2], 'phone': rec[3], 'last_login': rec[4],
             'search_count': rec[5], 'days_since_login': rec[6]} ORDER BY renter_id) AS recipients
FROM n GROUP BY batch_no
"""

# Renters of 2026-03-01 not yet in a sent batch of the campaign for that date.
CAMPAIGN_SEND_RESUME_SQL = """
WITH sent AS (
  SELECT DISTINCT unnest(recipients).renter_id AS renter_id FROM delivery_ledger
  WHERE campaign_id = 'cmp_lapsed_renters_sms' AND run_date = DATE '2026-03-01' AND outcome = 'SENT'
), r AS (
  SELECT renter_id, min((renter_id, email, phone, last_login, search_count, days_since_login)) AS rec
  FROM audience_stage WHERE run_date = DATE '2026-03-01' AND renter_id IS NOT NULL GROUP BY renter_id
)
SELECT renter_id, rec[2] AS email, rec[3] AS phone, rec[4] AS last_login, rec[5] AS search_count, rec[6] AS days_since_login
FROM r WHERE renter_id NOT IN (SELECT renter_id FROM sent WHERE renter_id IS NOT NULL)
"""
