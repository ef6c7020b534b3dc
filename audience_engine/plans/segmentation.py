"""Segmentation jobs: the daily audience and the reports that explain it.

Each job reads a folder of input tables and returns one DataFrame. The run
instant defaults to 2026-03-02 05:00 UTC; pass another ``run_ts`` for another
day. SQL constants beside the jobs state the same results in plain SQL
over the input tables (registered as views under their table names) and are
used by the tests as an independent statement of each query at its defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.operators import segment as S
from audience_engine.plans.common import Tables
from audience_engine.rules import DEFAULT_RUN_TS, RunContext, SegmentRules
from audience_engine.session import new_run_folder
from audience_engine.sources.stage import read_stage, stage_import, stage_overwrite_day, stage_read_day, stage_write_dates


def audience_segment_daily(
    spark: SparkSession,
    tables_dir: str,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    stage_path: str | None = None,
    rules: SegmentRules = SegmentRules(),
    suppression_path: str | None = None,
) -> DataFrame:
    """Select the run's audience and replace the run date's stage partition with it.

    Without ``stage_path`` the partition starts a new stage in a fresh run
    folder. ``suppression_path`` names an exclusion
    list to use instead of the suppression list. Returns the partition as written.
    """
    t = Tables(spark, tables_dir, suppression_path=suppression_path)
    ctx = RunContext.at(run_ts)
    stage = stage_path or f"{new_run_folder(spark, 'audience_segment_daily')}/audience_stage"
    audience = S.audience_segment(t.profiles, t.activity, t.suppression, ctx.run_ts, rules)
    stage_overwrite_day(audience, stage, ctx.run_date)
    return stage_read_day(spark, stage, ctx.run_date).withColumn("run_date", F.lit(ctx.run_date))


def audience_segment(
    spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS, rules: SegmentRules = SegmentRules(), suppression_path: str | None = None
) -> DataFrame:
    """The audience as a lazy query, without writing the stage, for composing with other jobs."""
    t = Tables(spark, tables_dir, suppression_path=suppression_path)
    return S.audience_segment(t.profiles, t.activity, t.suppression, RunContext.at(run_ts).run_ts, rules)


def search_counts(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Searches per renter in the 90 days before the run, 0 for renters with only other events."""
    t = Tables(spark, tables_dir)
    return S.search_counts(t.activity, RunContext.at(run_ts).run_ts)


def _flags(spark: SparkSession, tables_dir: str, run_ts: dt.datetime, rules: SegmentRules = SegmentRules()) -> DataFrame:
    t = Tables(spark, tables_dir)
    return S.rule_flags(t.profiles, t.activity, t.suppression, RunContext.at(run_ts).run_ts, rules)


def audience_funnel(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Profile rows left after each audience rule in turn."""
    return S.audience_funnel(_flags(spark, tables_dir, run_ts))


def sole_blocker_rules(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Rows each rule excludes, and rows it alone excludes."""
    return S.sole_blocker_rules(_flags(spark, tables_dir, run_ts))


def threshold_sensitivity_grid(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Audience size over minimum searches 1-5 and dormancy 14/30/60/90 days."""
    flags = _flags(spark, tables_dir, run_ts, SegmentRules(min_searches=1))
    return S.threshold_sensitivity_grid(flags, RunContext.at(run_ts).run_ts)


def suppression_reason_mix(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Renters blocked only by the suppression list, per listed reason."""
    t = Tables(spark, tables_dir)
    flags = S.rule_flags(t.profiles, t.activity, t.suppression, RunContext.at(run_ts).run_ts)
    return S.suppression_reason_mix(flags, t.suppression)


def email_without_consent(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Audience rows carrying an email without email consent."""
    t = Tables(spark, tables_dir)
    q = S.qualifying_profiles(t.profiles, t.activity, t.suppression, RunContext.at(run_ts).run_ts)
    return S.email_without_consent(q)

# Searches per renter since 2025-12-02 05:00 UTC (T - 90 days), no upper bound.
SEARCH_COUNTS_SQL = """
SELECT renter_id, CAST(count(*) FILTER (WHERE event_type = 'search') AS BIGINT) AS search_count
FROM renter_activity
WHERE event_timestamp >= TIMESTAMPTZ '2025-12-02 05:00:00+00'
GROUP BY renter_id
"""

# Every profile row with the seven audience rules as never-NULL flags, at the default run.
_RULE_FLAGS_SQL = """
WITH counts AS (
  SELECT renter_id, count(*) AS search_count FROM renter_activity
  WHERE event_timestamp >= TIMESTAMPTZ '2025-12-02 05:00:00+00' AND event_type = 'search'
  GROUP BY renter_id
), listed AS (
  SELECT DISTINCT renter_id FROM suppression_list WHERE renter_id IS NOT NULL
), flags AS (
  SELECT p.*, c.search_count,
    coalesce(p.last_login < TIMESTAMPTZ '2026-01-31 05:00:00+00', false) AS dormant,
    coalesce(p.subscription_status = 'churned', false) AS churned,
    coalesce(c.search_count >= 3, false) AS searching,
    coalesce(p.phone IS NOT NULL AND p.phone <> '', false) AS has_phone,
    coalesce(p.sms_consent, false) AS sms_consent_rule,
    l.renter_id IS NULL AS not_suppressed,
    (p.dnd_until IS NULL OR coalesce(p.dnd_until < TIMESTAMPTZ '2026-03-02 05:00:00+00', false)) AS dnd_clear
  FROM renter_profiles p
  LEFT JOIN counts c ON p.renter_id = c.renter_id
  LEFT JOIN listed l ON p.renter_id = l.renter_id
)
"""

# Rows left after each rule in turn.
AUDIENCE_FUNNEL_SQL = _RULE_FLAGS_SQL + """
SELECT * FROM (
  SELECT 0 AS step_no, 'profiles' AS step, count(*) AS remaining FROM flags
  UNION ALL SELECT 1, 'dormant', count(*) FILTER (WHERE dormant) FROM flags
  UNION ALL SELECT 2, 'churned', count(*) FILTER (WHERE dormant AND churned) FROM flags
  UNION ALL SELECT 3, 'searching', count(*) FILTER (WHERE dormant AND churned AND searching) FROM flags
  UNION ALL SELECT 4, 'has_phone', count(*) FILTER (WHERE dormant AND churned AND searching AND has_phone) FROM flags
  UNION ALL SELECT 5, 'sms_consent', count(*) FILTER (WHERE dormant AND churned AND searching AND has_phone
      AND sms_consent_rule) FROM flags
  UNION ALL SELECT 6, 'not_suppressed', count(*) FILTER (WHERE dormant AND churned AND searching AND has_phone
      AND sms_consent_rule AND not_suppressed) FROM flags
  UNION ALL SELECT 7, 'dnd_clear', count(*) FILTER (WHERE dormant AND churned AND searching AND has_phone
      AND sms_consent_rule AND not_suppressed AND dnd_clear) FROM flags
)
"""

# Rows failing each rule, and rows failing only that rule.
SOLE_BLOCKER_RULES_SQL = _RULE_FLAGS_SQL + """
, scored AS (
  SELECT *, (CAST(dormant AS INT) + CAST(churned AS INT) + CAST(searching AS INT) + CAST(has_phone AS INT)
           + CAST(sms_consent_rule AS INT) + CAST(not_suppressed AS INT) + CAST(dnd_clear AS INT)) AS passes
  FROM flags
)
SELECT 'dormant' AS rule, count(*) FILTER (WHERE NOT dormant) AS failing_rows,
       count(*) FILTER (WHERE NOT dormant AND passes = 6) AS sole_blocker_rows FROM scored
UNION ALL SELECT 'churned', count(*) FILTER (WHERE NOT churned), count(*) FILTER (WHERE NOT churned AND passes = 6) FROM scored
UNION ALL SELECT 'searching', count(*) FILTER (WHERE NOT searching), count(*) FILTER (WHERE NOT searching AND passes = 6) FROM scored
UNION ALL SELECT 'has_phone', count(*) FILTER (WHERE NOT has_phone), count(*) FILTER (WHERE NOT has_phone AND passes = 6) FROM scored
UNION ALL SELECT 'sms_consent', count(*) FILTER (WHERE NOT sms_consent_rule),
       count(*) FILTER (WHERE NOT sms_consent_rule AND passes = 6) FROM scored
UNION ALL SELECT 'not_suppressed', count(*) FILTER (WHERE NOT not_suppressed),
       count(*) FILTER (WHERE NOT not_suppressed AND passes = 6) FROM scored
UNION ALL SELECT 'dnd_clear', count(*) FILTER (WHERE NOT dnd_clear), count(*) FILTER (WHERE NOT dnd_clear AND passes = 6) FROM scored
"""


def backfill_audience_sizes(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date = dt.date(2026, 2, 1),
    last: dt.date = dt.date(2026, 3, 2),
    stage_path: str | None = None,
) -> DataFrame:
    """Recompute the audience of every run date in a range from today's tables and stage each date.

    Every date's audience is written as its own stage partition (dates with no
    audience get an empty one); the per-date sizes are then read back from the
    stage, with a row for every date of the range.
    """
    t = Tables(spark, tables_dir)
    rows = S.backfill_audience(t.profiles, t.activity, t.suppression, first, last)
    folder = new_run_folder(spark, "backfill_audience_sizes")
    stage = stage_path or f"{folder}/audience_stage"
    if stage_path is None:
        stage_import(rows, stage)
    else:
        rows.write.parquet(f"{folder}/computed")
        computed = spark.read.schema(rows.schema).parquet(f"{folder}/computed")
        filled = {r.run_date for r in computed.select("run_date").distinct().collect()}
        dates = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
        stage_write_dates(computed, stage, [d for d in dates if d not in filled])
    sizes = (
        read_stage(spark, stage)
        .where(F.col("run_date").between(F.lit(first), F.lit(last)))
        .groupBy("run_date")
        .agg(
            F.count(F.lit(1)).alias("audience_rows"),
            F.countDistinct("renter_id").alias("distinct_renters"),
            F.sum("search_count").cast("long").alias("search_total"),
        )
    )
    days = (last - first).days + 1
    calendar = spark.range(days).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("run_date"))
    return calendar.join(sizes, "run_date", "left").select(
        "run_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("audience_rows", "distinct_renters", "search_total")],
    )
