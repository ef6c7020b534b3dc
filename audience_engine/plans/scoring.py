"""Scoring jobs: the scored audience, its summary and gate, and model score reports.

The run instant defaults to 2026-03-02 05:00 UTC, and ``now`` (the freshness
anchor) defaults to the run instant so a rerun gives the same verdict.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from audience_engine.operators import scoring as SC
from audience_engine.operators import segment as S
from audience_engine.operators import selection
from audience_engine.plans.common import Tables
from audience_engine.rules import DEFAULT_RUN_TS, RunContext, ScoreRules, as_utc
from audience_engine.session import new_run_folder
from audience_engine.sources.tables import stored


def _scored(t: Tables, ctx: RunContext, rules: ScoreRules = ScoreRules()) -> DataFrame:
    audience = S.audience_segment(t.profiles, t.activity, t.suppression, ctx.run_ts)
    return SC.scored_audience(audience, SC.latest_score(t.scores, ctx.run_ts, rules), rules)


def latest_score(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Each renter's newest score of the last seven days."""
    t = Tables(spark, tables_dir)
    return SC.latest_score(t.scores, RunContext.at(run_ts).run_ts)


def scored_audience(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The run's audience with newest score and bucket, as a lazy query without writing."""
    return _scored(Tables(spark, tables_dir), RunContext.at(run_ts))


def scored_audience_daily(
    spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS, scored_stage_path: str | None = None
) -> DataFrame:
    """The run's audience with newest score and bucket, written as the run date's scored partition."""
    t = Tables(spark, tables_dir)
    ctx = RunContext.at(run_ts)
    path = scored_stage_path or f"{new_run_folder(spark, 'scored_audience_daily')}/scored_stage"
    partition = f"{path.rstrip('/')}/run_date={ctx.run_date.isoformat()}"
    _scored(t, ctx).write.mode("overwrite").parquet(partition)
    return spark.read.parquet(partition)


def audience_bucket_summary(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The scored audience summarized per bucket and model version."""
    t = Tables(spark, tables_dir)
    return SC.audience_bucket_summary(_scored(t, RunContext.at(run_ts)))


def budgeted_audience(
    spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS, budget: int | None = None, bucket_cap: int | None = None
) -> DataFrame:
    """The likeliest renters of the run's audience under a message budget and a cap per score bucket.

    By default the budget is 40% and the cap 15% of the audience's renters.
    """
    scored = stored(_scored(Tables(spark, tables_dir), RunContext.at(run_ts)), "budgeted_audience")
    renters = scored.select("renter_id").distinct().count()
    return selection.budgeted_audience(scored, renters * 40 // 100 if budget is None else budget, renters * 15 // 100 if bucket_cap is None else bucket_cap)


def score_gate(
    spark: SparkSession,
    tables_dir: str,
    min_coverage: float,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Fresh-score count and audience coverage, with the pass verdict of a scored send."""
    t = Tables(spark, tables_dir)
    ctx = RunContext.at(run_ts)
    audience = S.audience_segment(t.profiles, t.activity, t.suppression, ctx.run_ts)
    anchor = as_utc(now) if now else ctx.run_ts
    return SC.score_gate(audience, t.scores, ctx.run_date, anchor, min_coverage)


def score_coverage(
    spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS, now: dt.datetime | None = None
) -> DataFrame:
    """Audience rows, those whose renter has a fresh score, and their share."""
    t = Tables(spark, tables_dir)
    ctx = RunContext.at(run_ts)
    audience = S.audience_segment(t.profiles, t.activity, t.suppression, ctx.run_ts)
    anchor = as_utc(now) if now else ctx.run_ts
    gate = SC.score_gate(audience, t.scores, ctx.run_date, anchor, 0.0)
    return gate.select("total", "scored", "coverage")


def score_tie_report(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Recent (renter, scored_at) pairs whose scores disagree."""
    t = Tables(spark, tables_dir)
    return SC.score_tie_report(t.scores, RunContext.at(run_ts).run_ts)


def score_freshness_by_model(
    spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS, now: dt.datetime | None = None
) -> DataFrame:
    """Score volume and recency per model version."""
    t = Tables(spark, tables_dir)
    ctx = RunContext.at(run_ts)
    return SC.score_freshness_by_model(t.scores, ctx.run_ts, as_utc(now) if now else None)


def score_drift_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score distribution per UTC day and model version."""
    return SC.score_drift_by_day(Tables(spark, tables_dir).scores)


def score_calibration(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Latest probability against later applications or leases, per tenth of probability."""
    t = Tables(spark, tables_dir)
    return SC.score_calibration(SC.latest_score(t.scores, RunContext.at(run_ts).run_ts), t.activity)


# Newest score per renter since 2026-02-23 05:00 UTC (T - 7 days), ties by probability then version.
LATEST_SCORE_SQL = """
SELECT renter_id, predicted_conversion_probability, model_version, scored_at FROM (
  SELECT *, row_number() OVER (PARTITION BY renter_id ORDER BY scored_at DESC,
           predicted_conversion_probability DESC NULLS LAST, model_version DESC NULLS LAST) AS rn
  FROM renter_send_scores WHERE scored_at >= TIMESTAMPTZ '2026-02-23 05:00:00+00'
) WHERE rn = 1
"""

# Recent (renter, scored_at) pairs with conflicting scores.
SCORE_TIE_REPORT_SQL = """
SELECT renter_id, scored_at, count(*) AS rows,
       count(DISTINCT (predicted_conversion_probability, model_version)) AS variants,
       coalesce(list_sort(list_distinct(list(model_version) FILTER (WHERE model_version IS NOT NULL))), []::VARCHAR[]) AS versions
FROM renter_send_scores WHERE scored_at >= TIMESTAMPTZ '2026-02-23 05:00:00+00'
GROUP BY renter_id, scored_at
HAVING count(DISTINCT (predicted_conversion_probability, model_version)) >= 2
"""

# Score volume and recency per model version at the default run.
SCORE_FRESHNESS_BY_MODEL_SQL = """
SELECT model_version, count(*) AS rows, count(DISTINCT renter_id) AS renters, max(scored_at) AS latest_scored_at,
  count(*) FILTER (WHERE CAST(timezone('UTC', scored_at) AS DATE) = DATE '2026-03-02'
                     AND scored_at >= TIMESTAMPTZ '2026-03-01 23:00:00+00') AS fresh_rows,
  count(*) FILTER (WHERE scored_at >= TIMESTAMPTZ '2026-02-23 05:00:00+00') AS recent_rows,
  count(*) FILTER (WHERE scored_at > TIMESTAMPTZ '2026-03-02 05:00:00+00') AS after_run_rows
FROM renter_send_scores GROUP BY model_version
"""

# Score distribution per UTC day and model version.
SCORE_DRIFT_BY_DAY_SQL = """
SELECT CAST(timezone('UTC', scored_at) AS DATE) AS score_date, model_version, count(*) AS rows,
  count(*) FILTER (WHERE predicted_conversion_probability IS NULL) AS null_probabilities,
  avg(predicted_conversion_probability) AS mean_probability,
  CAST(count(*) FILTER (WHERE predicted_conversion_probability >= 0.7) AS DOUBLE)
    / NULLIF(count(predicted_conversion_probability), 0) AS high_share,
  CAST(count(*) FILTER (WHERE predicted_conversion_probability >= 0.4 AND predicted_conversion_probability < 0.7) AS DOUBLE)
    / NULLIF(count(predicted_conversion_probability), 0) AS medium_share
FROM renter_send_scores GROUP BY 1, 2
"""

# Latest probability against later conversion, per tenth of probability.
SCORE_CALIBRATION_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY renter_id ORDER BY scored_at DESC,
             predicted_conversion_probability DESC NULLS LAST, model_version DESC NULLS LAST) AS rn
    FROM renter_send_scores WHERE scored_at >= TIMESTAMPTZ '2026-02-23 05:00:00+00'
  ) WHERE rn = 1 AND renter_id IS NOT NULL AND predicted_conversion_probability IS NOT NULL
), marked AS (
  SELECT CAST(least(floor(l.predicted_conversion_probability * 10), 9) AS INTEGER) AS bin,
         l.predicted_conversion_probability AS p,
         EXISTS (SELECT 1 FROM renter_activity a WHERE a.renter_id = l.renter_id
                 AND a.event_type IN ('application_start', 'lease_signed') AND a.event_timestamp > l.scored_at) AS conv
  FROM latest l
)
SELECT bin, count(*) AS renters, avg(p) AS mean_probability, count(*) FILTER (WHERE conv) AS converted,
       CAST(count(*) FILTER (WHERE conv) AS DOUBLE) / count(*) AS converted_share
FROM marked GROUP BY bin
"""

# The audience's renters by probability, cut at 15% of them in each bucket and at 40% in all.
BUDGETED_AUDIENCE_SQL = """
WITH searching AS (
  SELECT renter_id FROM renter_activity WHERE event_type = 'search' AND event_timestamp >= TIMESTAMPTZ '2025-12-02 05:00:00+00'
  GROUP BY renter_id HAVING count(*) >= 3
), audience AS (
  SELECT DISTINCT renter_id FROM renter_profiles JOIN searching USING (renter_id)
  WHERE last_login < TIMESTAMPTZ '2026-01-31 05:00:00+00' AND subscription_status = 'churned' AND phone IS NOT NULL AND phone <> ''
    AND sms_consent AND (dnd_until IS NULL OR dnd_until < TIMESTAMPTZ '2026-03-02 05:00:00+00')
    AND renter_id NOT IN (SELECT renter_id FROM suppression_list WHERE renter_id IS NOT NULL)
), newest AS (
  SELECT renter_id, predicted_conversion_probability AS p FROM renter_send_scores WHERE scored_at >= TIMESTAMPTZ '2026-02-23 05:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY renter_id ORDER BY scored_at DESC, p DESC NULLS LAST, model_version DESC NULLS LAST) = 1
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY bucket ORDER BY p DESC NULLS LAST, renter_id) AS place
  FROM (SELECT renter_id, p, CASE WHEN p >= 0.7 THEN 'HIGH' WHEN p >= 0.4 THEN 'MEDIUM' ELSE 'LOW' END AS bucket FROM audience LEFT JOIN newest USING (renter_id))
)
SELECT renter_id, p AS predicted_conversion_probability, bucket AS score_bucket FROM placed WHERE place <= (SELECT count(*) * 15 // 100 FROM audience)
QUALIFY row_number() OVER (ORDER BY p DESC NULLS LAST, renter_id) <= (SELECT count(*) * 40 // 100 FROM audience)
"""
