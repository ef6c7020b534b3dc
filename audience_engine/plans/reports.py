"""Delivery and run reports over the ledger and the run log.

Reports read the folder's tables, or the ledger, stage and run log at the paths
where runs wrote them. All ledger reports count re-appended copies of a batch row once. The run
record job defaults to the scheduled run of 2026-03-01.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from audience_engine.operators import ledger_reports as L
from audience_engine.operators import outreach
from audience_engine.operators import run_log as R
from audience_engine.plans.common import Tables
from audience_engine.rules import DEFAULT_CAMPAIGN_ID, UTC, as_date
from audience_engine.session import new_run_folder
from audience_engine.sources.ledger import read_dead_letters, run_log_append, write_dead_letters

log = logging.getLogger(__name__)

DEFAULT_LEDGER_DATE = dt.date(2026, 3, 1)
DEFAULT_RUN_ID = "scheduled__2026-03-01T05:00:00+00:00"


def _ledger(spark: SparkSession, tables_dir: str, ledger_path: str | None) -> DataFrame:
    return Tables(spark, tables_dir, ledger_path=ledger_path).ledger


def classify_outcome(spark: SparkSession, tables_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Each ledger row's stored outcome beside the outcome its status code and attempts imply."""
    return L.classify_outcome(_ledger(spark, tables_dir, ledger_path))


def delivery_totals(spark: SparkSession, tables_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Sent, failed, skipped, batches and elapsed seconds per run, from the ledger."""
    return L.delivery_totals(_ledger(spark, tables_dir, ledger_path))


def delivery_rates(spark: SparkSession, tables_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Error rate, 429 answers and retried batches per run."""
    return L.delivery_rates(_ledger(spark, tables_dir, ledger_path))


def dead_letters(spark: SparkSession, tables_dir: str, dead_letter_path: str | None = None, ledger_path: str | None = None) -> DataFrame:
    """Recipients of every failed batch, stored per campaign and run date, as read back."""
    path = dead_letter_path or f"{new_run_folder(spark, 'dead_letters')}/dead_letters"
    write_dead_letters(L.dead_letters(_ledger(spark, tables_dir, ledger_path)), path)
    return read_dead_letters(spark, path)


def double_send_detection(spark: SparkSession, tables_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Renters sent the same campaign more than once for one run date."""
    return L.double_send_detection(_ledger(spark, tables_dir, ledger_path))


def contact_frequency(spark: SparkSession, tables_dir: str, ledger_path: str | None = None) -> DataFrame:
    """How often and how regularly each renter was actually contacted per campaign."""
    return L.contact_frequency(_ledger(spark, tables_dir, ledger_path))


def breaker_open_summary(spark: SparkSession, tables_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Batches and recipients skipped by an open circuit breaker, per run and lane."""
    return L.breaker_open_summary(_ledger(spark, tables_dir, ledger_path))


def outcome_mix_by_day(spark: SparkSession, tables_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Batches, recipients and runs per day, outcome and status code."""
    return L.outcome_mix_by_day(_ledger(spark, tables_dir, ledger_path))


def rate_limit_by_day(spark: SparkSession, tables_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Rate limiting per campaign and day."""
    return L.rate_limit_by_day(_ledger(spark, tables_dir, ledger_path))


def batch_latency_percentiles(spark: SparkSession, tables_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Median, 95th percentile and maximum batch duration per run."""
    return L.batch_latency_percentiles(_ledger(spark, tables_dir, ledger_path))


def provider_reported_totals(spark: SparkSession, tables_dir: str, ledger_path: str | None = None) -> DataFrame:
    """The provider's own counts on sent batches against the counted batch sizes."""
    return L.provider_reported_totals(_ledger(spark, tables_dir, ledger_path))


def unsent_after_reruns(spark: SparkSession, tables_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Renters submitted, delivered and never delivered per campaign and date, after all reruns."""
    return L.unsent_after_reruns(_ledger(spark, tables_dir, ledger_path))


def approx_campaign_reach(spark: SparkSession, tables_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Estimated distinct renters reached per campaign."""
    return L.approx_campaign_reach(_ledger(spark, tables_dir, ledger_path))


def sent_after_suppression(spark: SparkSession, tables_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Sends to renters already on the suppression list when their batch started."""
    t = Tables(spark, tables_dir, ledger_path=ledger_path)
    return L.sent_after_suppression(t.ledger, t.suppression)


def campaign_day_summary(spark: SparkSession, tables_dir: str, stage_path: str | None = None, ledger_path: str | None = None, log_path: str | None = None) -> DataFrame:
    """One row per campaign day: stage size and verdict, ledger totals and logged totals."""
    t = Tables(spark, tables_dir, stage_path=stage_path, ledger_path=ledger_path, log_path=log_path)
    return R.campaign_day_summary(t.stage, t.ledger, t.campaign_log)


def latest_run_log(spark: SparkSession, tables_dir: str, log_path: str | None = None) -> DataFrame:
    """The newest run-log summary of each run."""
    return R.latest_run_log(Tables(spark, tables_dir, log_path=log_path).campaign_log)


def long_run_alert(spark: SparkSession, tables_dir: str, threshold_seconds: float = 1800.0, log_path: str | None = None) -> DataFrame:
    """Runs whose logged duration exceeded the alert threshold."""
    return R.long_run_alert(Tables(spark, tables_dir, log_path=log_path).campaign_log, threshold_seconds)


def run_metrics(spark: SparkSession, tables_dir: str, ledger_path: str | None = None, log_path: str | None = None) -> DataFrame:
    """Per-run delivery metrics tagged by campaign, run and date."""
    t = Tables(spark, tables_dir, ledger_path=ledger_path, log_path=log_path)
    return R.run_metrics(t.campaign_log, t.ledger)


def audience_gauges(spark: SparkSession, tables_dir: str, campaign_id: str = DEFAULT_CAMPAIGN_ID, stage_path: str | None = None, ledger_path: str | None = None, log_path: str | None = None) -> DataFrame:
    """Audience size, its deviation from normal and rate-limit hits of every run, for monitoring."""
    t = Tables(spark, tables_dir, stage_path=stage_path, ledger_path=ledger_path, log_path=log_path)
    return outreach.audience_gauges(t.stage, t.ledger, t.campaign_log, campaign_id)


def campaign_conversions(spark: SparkSession, tables_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Renters who came back to apply or sign a lease after each day's send."""
    t = Tables(spark, tables_dir, ledger_path=ledger_path)
    return outreach.campaign_conversions(t.ledger, t.activity)


def campaign_lift(spark: SparkSession, tables_dir: str, campaign_id: str = DEFAULT_CAMPAIGN_ID, stage_path: str | None = None, ledger_path: str | None = None) -> DataFrame:
    """What the sends themselves achieved: conversions of reached renters against those of renters missed."""
    t = Tables(spark, tables_dir, stage_path, ledger_path)
    return outreach.campaign_lift(t.stage, t.ledger, t.activity, campaign_id)


def run_log_record(
    spark: SparkSession,
    tables_dir: str,
    campaign_id: str = DEFAULT_CAMPAIGN_ID,
    run_date: dt.date = DEFAULT_LEDGER_DATE,
    run_id: str = DEFAULT_RUN_ID,
    log_path: str | None = None,
    ledger_path: str | None = None,
    notify: Callable[[str], None] | None = None,
) -> DataFrame:
    """Summarize one finished run, append it to the run log and post its JSON.

    The summary is one row, so it is brought to the driver once; the append
    and the notification both use that row, and the notification goes out
    only after the append succeeded.
    """
    record = R.run_record(_ledger(spark, tables_dir, ledger_path), campaign_id, as_date(run_date), run_id)
    rows = record.collect()
    path = log_path or f"{new_run_folder(spark, 'run_log_record')}/run_log"
    result = spark.createDataFrame(rows, record.schema)
    if rows:
        run_log_append(result.drop("summary_json"), path, dt.datetime.now(UTC))
        message = rows[0]["summary_json"]
        (notify or (lambda text: log.info("campaign run finished: %s", text)))(message)
    return result


_DISTINCT_LEDGER = """
ledger AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY campaign_id, run_date, run_id, lane, batch_no) AS copy_no
    FROM delivery_ledger
  ) WHERE copy_no = 1
)
"""

# Stored and implied outcome of every ledger row.
CLASSIFY_OUTCOME_SQL = """
SELECT campaign_id, run_date, run_id, lane, batch_no, status_code, attempts, outcome,
  CASE WHEN status_code = 200 THEN 'SENT' WHEN status_code = 429 THEN 'RATE_LIMITED'
       WHEN status_code IS NULL AND attempts = 0 THEN 'CIRCUIT_OPEN' WHEN status_code IS NULL THEN 'ERROR'
       ELSE 'FAILED' END AS classified
FROM delivery_ledger
"""

# Totals per run from the ledger.
DELIVERY_TOTALS_SQL = "WITH " + _DISTINCT_LEDGER + """
SELECT campaign_id, run_date, run_id, count(*) AS batches,
  CAST(coalesce(sum(len(recipients)) FILTER (WHERE outcome = 'SENT'), 0) AS BIGINT) AS total_sent,
  CAST(coalesce(sum(len(recipients)) FILTER (WHERE outcome <> 'SENT'), 0) AS BIGINT) AS total_failed,
  CAST(coalesce(sum(coalesce(provider_skipped, 0)) FILTER (WHERE outcome = 'SENT'), 0) AS BIGINT) AS total_skipped,
  (epoch_us(max(finished_at)) - epoch_us(min(started_at))) / 1e6 AS elapsed_seconds
FROM ledger GROUP BY campaign_id, run_date, run_id
"""

# Error rate and rate limiting per run.
DELIVERY_RATES_SQL = "WITH " + _DISTINCT_LEDGER + """
SELECT campaign_id, run_date, run_id,
  CAST(coalesce(sum(len(recipients)), 0) AS BIGINT) AS attempted,
  CAST(coalesce(sum(len(recipients)) FILTER (WHERE outcome <> 'SENT'), 0) AS BIGINT) AS failed,
  CAST(coalesce(sum(len(recipients)) FILTER (WHERE outcome <> 'SENT'), 0) AS DOUBLE)
    / NULLIF(sum(len(recipients)), 0) AS error_rate,
  CAST(coalesce(sum(rate_limit_hits), 0) AS BIGINT) AS rate_limit_hits,
  count(*) FILTER (WHERE attempts > 1) AS batches_retried
FROM ledger GROUP BY campaign_id, run_date, run_id
"""

# Recipients of failed batches.
DEAD_LETTERS_SQL = "WITH " + _DISTINCT_LEDGER + """
SELECT campaign_id, run_date, run_id, lane, batch_no, outcome,
       r.renter_id, r.email, r.phone, r.last_login, r.search_count, r.days_since_login
FROM (SELECT *, unnest(recipients) AS r FROM ledger WHERE outcome <> 'SENT')
"""

_SENDS = _DISTINCT_LEDGER + """
, sends AS (
  SELECT campaign_id, run_date, run_id, unnest(recipients).renter_id AS renter_id FROM ledger WHERE outcome = 'SENT'
)
"""

# Renters sent more than once for one campaign and date.
DOUBLE_SEND_DETECTION_SQL = "WITH " + _SENDS + """
SELECT campaign_id, run_date, renter_id, count(*) AS sends, count(DISTINCT run_id) AS runs
FROM sends GROUP BY campaign_id, run_date, renter_id HAVING count(*) > 1
"""

# Contact frequency per campaign and renter.
CONTACT_FREQUENCY_SQL = "WITH " + _SENDS + """
, days AS (SELECT DISTINCT campaign_id, renter_id, run_date FROM sends),
gaps AS (
  SELECT campaign_id, renter_id,
         run_date - lag(run_date) OVER (PARTITION BY campaign_id, renter_id ORDER BY run_date) AS gap
  FROM days
), g AS (SELECT campaign_id, renter_id, CAST(max(gap) AS INTEGER) AS max_gap_days FROM gaps GROUP BY 1, 2),
s AS (
  SELECT campaign_id, renter_id, count(DISTINCT run_date) AS sent_days, count(*) AS sends,
         min(run_date) AS first_sent_date, max(run_date) AS last_sent_date
  FROM sends GROUP BY 1, 2
)
SELECT s.campaign_id, s.renter_id, s.sent_days, s.sends, s.first_sent_date, s.last_sent_date, g.max_gap_days
FROM s JOIN g ON s.campaign_id = g.campaign_id AND s.renter_id IS NOT DISTINCT FROM g.renter_id
"""

# Circuit-breaker skips per run and lane.
BREAKER_OPEN_SUMMARY_SQL = "WITH " + _DISTINCT_LEDGER + """
, opened AS (
  SELECT campaign_id, run_date, run_id, lane, count(*) AS open_batches,
         CAST(sum(len(recipients)) AS BIGINT) AS open_recipients, min(started_at) AS first_open_at
  FROM ledger WHERE outcome = 'CIRCUIT_OPEN' GROUP BY 1, 2, 3, 4
)
SELECT o.*, (SELECT count(*) FROM ledger l WHERE l.campaign_id = o.campaign_id AND l.run_date = o.run_date
               AND l.run_id = o.run_id AND l.lane = o.lane AND (l.status_code >= 500 OR l.outcome = 'ERROR')
               AND l.started_at < o.first_open_at) AS failures_before
FROM opened o
"""

# Outcome and status mix per day.
OUTCOME_MIX_BY_DAY_SQL = "WITH " + _DISTINCT_LEDGER + """
SELECT campaign_id, run_date, outcome, status_code, count(*) AS batches,
       CAST(coalesce(sum(len(recipients)), 0) AS BIGINT) AS recipients, count(DISTINCT run_id) AS runs
FROM ledger GROUP BY 1, 2, 3, 4
"""

# Rate limiting per day.
RATE_LIMIT_BY_DAY_SQL = "WITH " + _DISTINCT_LEDGER + """
SELECT campaign_id, run_date, count(*) AS batches, count(*) FILTER (WHERE rate_limit_hits > 0) AS limited_batches,
       CAST(coalesce(sum(rate_limit_hits), 0) AS BIGINT) AS rate_limit_hits,
       count(*) FILTER (WHERE outcome = 'RATE_LIMITED') AS rate_limited_batches,
       coalesce(sum(backoff_seconds), 0.0) AS backoff_seconds
FROM ledger GROUP BY 1, 2
"""

# Nearest-rank batch duration percentiles per run.
BATCH_LATENCY_PERCENTILES_SQL = "WITH " + _DISTINCT_LEDGER + """
, d AS (
  SELECT campaign_id, run_date, run_id, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS d
  FROM ledger WHERE attempts > 0
), r AS (
  SELECT *, row_number() OVER (PARTITION BY campaign_id, run_date, run_id ORDER BY d) AS pos,
         count(*) OVER (PARTITION BY campaign_id, run_date, run_id) AS n
  FROM d
)
SELECT campaign_id, run_date, run_id, max(n) AS batches,
       min(d) FILTER (WHERE pos >= ceil(0.5 * n)) AS p50_seconds,
       min(d) FILTER (WHERE pos >= ceil(0.95 * n)) AS p95_seconds,
       max(d) AS max_seconds
FROM r GROUP BY 1, 2, 3
"""

# Provider-reported counts on sent batches.
PROVIDER_REPORTED_TOTALS_SQL = "WITH " + _DISTINCT_LEDGER + """
SELECT campaign_id, run_date, run_id, CAST(sum(len(recipients)) AS BIGINT) AS counted_sent,
  CAST(sum(coalesce(provider_sent, 0)) AS BIGINT) AS provider_sent,
  CAST(sum(coalesce(provider_failed, 0)) AS BIGINT) AS provider_failed,
  CAST(sum(coalesce(provider_skipped, 0)) AS BIGINT) AS provider_skipped,
  count(*) FILTER (WHERE coalesce(provider_sent, 0) + coalesce(provider_failed, 0) + coalesce(provider_skipped, 0)
                   <> len(recipients)) AS mismatched_batches
FROM ledger WHERE outcome = 'SENT' GROUP BY 1, 2, 3
"""

# Renters never delivered after all runs of a day.
UNSENT_AFTER_RERUNS_SQL = "WITH " + _DISTINCT_LEDGER + """
, r AS (
  SELECT campaign_id, run_date, outcome, unnest(recipients).renter_id AS renter_id FROM ledger
), per AS (
  SELECT campaign_id, run_date, renter_id, bool_or(outcome = 'SENT') AS delivered, bool_or(outcome = 'CIRCUIT_OPEN') AS opened
  FROM r WHERE renter_id IS NOT NULL GROUP BY 1, 2, 3
), c AS (
  SELECT campaign_id, run_date, count(*) AS submitted, count(*) FILTER (WHERE delivered) AS delivered,
         count(*) FILTER (WHERE NOT delivered AND opened) AS never_delivered_open
  FROM per GROUP BY 1, 2
), runs AS (SELECT campaign_id, run_date, count(DISTINCT run_id) AS runs FROM ledger GROUP BY 1, 2)
SELECT runs.campaign_id, runs.run_date, runs.runs, coalesce(c.submitted, 0) AS submitted,
       coalesce(c.delivered, 0) AS delivered, coalesce(c.submitted, 0) - coalesce(c.delivered, 0) AS never_delivered,
       coalesce(c.never_delivered_open, 0) AS never_delivered_open
FROM runs LEFT JOIN c ON runs.campaign_id = c.campaign_id AND runs.run_date = c.run_date
"""

_LATEST_LOG = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY campaign_id, run_date, run_id
      ORDER BY recorded_at DESC, total_sent DESC, total_failed DESC, total_skipped DESC, elapsed_seconds DESC) AS rn
    FROM campaign_log
  ) WHERE rn = 1
)
"""

# The newest summary of each run.
LATEST_RUN_LOG_SQL = "WITH " + _LATEST_LOG + """
SELECT campaign_id, run_date, run_id, recorded_at, total_sent, total_failed, total_skipped,
       TRY_CAST(elapsed_seconds AS DOUBLE) AS elapsed_seconds
FROM latest
"""

# Runs whose newest logged duration exceeds 1,800 seconds.
LONG_RUN_ALERT_SQL = "WITH " + _LATEST_LOG + """
SELECT campaign_id, run_date, run_id, TRY_CAST(elapsed_seconds AS DOUBLE) AS elapsed_seconds, recorded_at
FROM latest WHERE TRY_CAST(elapsed_seconds AS DOUBLE) > 1800
"""

# Per-run metrics from the ledger, else from the newest log row.
RUN_METRICS_SQL = "WITH " + _LATEST_LOG + ", " + _DISTINCT_LEDGER + """
, lruns AS (
  SELECT campaign_id, run_date, run_id,
    CAST(coalesce(sum(len(recipients)) FILTER (WHERE outcome = 'SENT'), 0) AS BIGINT) AS total_sent,
    CAST(coalesce(sum(len(recipients)) FILTER (WHERE outcome <> 'SENT'), 0) AS BIGINT) AS total_failed,
    CAST(coalesce(sum(coalesce(provider_skipped, 0)) FILTER (WHERE outcome = 'SENT'), 0) AS BIGINT) AS total_skipped
  FROM ledger GROUP BY 1, 2, 3
), runs AS (
  SELECT * FROM lruns
  UNION ALL
  SELECT campaign_id, run_date, run_id, total_sent, total_failed, total_skipped FROM latest g
  WHERE NOT EXISTS (SELECT 1 FROM lruns l WHERE l.campaign_id = g.campaign_id AND l.run_date = g.run_date AND l.run_id = g.run_id)
)
SELECT campaign_id AS pipeline, run_id, run_date, 'esp.send.success' AS metric, CAST(total_sent AS DOUBLE) AS value FROM runs
UNION ALL SELECT campaign_id, run_id, run_date, 'esp.send.failed', CAST(total_failed AS DOUBLE) FROM runs
UNION ALL SELECT campaign_id, run_id, run_date, 'esp.send.skipped', CAST(total_skipped AS DOUBLE) FROM runs
UNION ALL SELECT campaign_id, run_id, run_date, 'esp.error_rate', CAST(total_failed AS DOUBLE) / (total_sent + total_failed)
  FROM runs WHERE total_sent + total_failed <> 0
"""

# Sends to renters listed before their batch started.
SENT_AFTER_SUPPRESSION_SQL = "WITH " + _DISTINCT_LEDGER + """
, first_listed AS (
  SELECT renter_id, min(suppressed_at) AS first_suppressed_at FROM suppression_list
  WHERE renter_id IS NOT NULL AND suppressed_at IS NOT NULL GROUP BY renter_id
), sends AS (
  SELECT campaign_id, run_date, run_id, lane, batch_no, started_at AS sent_at, unnest(recipients).renter_id AS renter_id
  FROM ledger WHERE outcome = 'SENT'
)
SELECT s.campaign_id, s.run_date, s.run_id, s.lane, s.batch_no, s.renter_id, s.sent_at, f.first_suppressed_at
FROM sends s JOIN first_listed f ON s.renter_id = f.renter_id
WHERE f.first_suppressed_at < s.sent_at
"""

# One row per campaign day from the ledger and the run log, with the stage's size and verdict.
CAMPAIGN_DAY_SUMMARY_SQL = "WITH " + _LATEST_LOG + ", " + _DISTINCT_LEDGER + """
, runs AS (
  SELECT campaign_id, run_date, run_id, count(*) AS batches,
    coalesce(sum(len(recipients)) FILTER (WHERE outcome = 'SENT'), 0) AS sent,
    coalesce(sum(len(recipients)) FILTER (WHERE outcome <> 'SENT'), 0) AS failed,
    coalesce(sum(coalesce(provider_skipped, 0)) FILTER (WHERE outcome = 'SENT'), 0) AS skipped
  FROM ledger GROUP BY 1, 2, 3
), delivered AS (
  SELECT campaign_id, run_date, count(*) AS ledger_runs, CAST(sum(batches) AS BIGINT) AS batches,
         CAST(sum(sent) AS BIGINT) AS ledger_sent, CAST(sum(failed) AS BIGINT) AS ledger_failed,
         CAST(sum(skipped) AS BIGINT) AS ledger_skipped
  FROM runs GROUP BY 1, 2
), logged AS (
  SELECT campaign_id, run_date, count(*) AS logged_runs, CAST(sum(total_sent) AS BIGINT) AS logged_sent,
         CAST(sum(total_failed) AS BIGINT) AS logged_failed, max(TRY_CAST(elapsed_seconds AS DOUBLE)) AS longest_run_seconds
  FROM latest GROUP BY 1, 2
), daily AS (
  SELECT run_date, count(*) AS daily_total FROM audience_stage GROUP BY run_date
), stats AS (
  SELECT d.run_date, d.daily_total,
    (SELECT avg(h.daily_total) FROM daily h WHERE h.run_date BETWEEN d.run_date - 30 AND d.run_date - 1) AS avg,
    (SELECT stddev_samp(h.daily_total) FROM daily h WHERE h.run_date BETWEEN d.run_date - 30 AND d.run_date - 1) AS sd
  FROM daily d
), verdicts AS (
  SELECT run_date, daily_total AS audience_rows,
    CASE WHEN daily_total / NULLIF(avg, 0) > 2 THEN 'ANOMALY_RATIO'
         WHEN abs((daily_total - avg) / NULLIF(sd, 0)) > 3 THEN 'ANOMALY_ZSCORE' ELSE 'OK' END AS status
  FROM stats
), days AS (
  SELECT coalesce(d.campaign_id, l.campaign_id) AS campaign_id, coalesce(d.run_date, l.run_date) AS run_date,
         d.ledger_runs, d.batches, d.ledger_sent, d.ledger_failed, d.ledger_skipped,
         l.logged_runs, l.logged_sent, l.logged_failed, l.longest_run_seconds
  FROM delivered d FULL OUTER JOIN logged l ON d.campaign_id = l.campaign_id AND d.run_date = l.run_date
)
SELECT days.campaign_id, days.run_date, v.audience_rows, v.status, days.ledger_runs, days.batches, days.ledger_sent,
       days.ledger_failed, days.ledger_skipped, days.logged_runs, days.logged_sent, days.logged_failed,
       days.longest_run_seconds, strftime(days.run_date, '%Y%m%d') AS stage_partition
FROM days LEFT JOIN verdicts v ON days.run_date = v.run_date
"""

# Staged renters without a send on another date up to 14 days away, by whether they were sent on their own.
CAMPAIGN_LIFT_SQL = """
WITH own AS (SELECT * FROM delivery_ledger WHERE campaign_id = 'cmp_lapsed_renters_sms'),
sends AS (SELECT DISTINCT run_date, r.renter_id AS renter_id FROM (SELECT run_date, unnest(recipients) AS r FROM own WHERE outcome = 'SENT')),
cases AS (
  SELECT DISTINCT s.run_date, s.renter_id FROM audience_stage s
  WHERE s.run_date BETWEEN (SELECT min(run_date) FROM own) AND (SELECT max(run_date) FROM own)
    AND NOT EXISTS (SELECT 1 FROM sends o WHERE o.renter_id = s.renter_id AND o.run_date <> s.run_date AND abs(o.run_date - s.run_date) <= 14)
), judged AS (
  SELECT EXISTS (SELECT 1 FROM sends o WHERE o.renter_id = c.renter_id AND o.run_date = c.run_date) AS was_reached,
    CAST(EXISTS (
      SELECT 1 FROM renter_activity a WHERE a.renter_id = c.renter_id AND a.event_type IN ('application_start', 'lease_signed')
        AND timezone('UTC', a.event_timestamp) >= c.run_date + INTERVAL 5 HOURS AND timezone('UTC', a.event_timestamp) < c.run_date + INTERVAL 341 HOURS
    ) AS DOUBLE) AS converted
  FROM cases c
)
SELECT 'cmp_lapsed_renters_sms' AS campaign_id, count(*) FILTER (WHERE was_reached) AS reached, count(*) FILTER (WHERE NOT was_reached) AS missed,
  avg(converted) FILTER (WHERE was_reached) AS reached_rate, avg(converted) FILTER (WHERE NOT was_reached) AS missed_rate, reached_rate - missed_rate AS lift
FROM judged WHERE EXISTS (SELECT 1 FROM own)
"""
