"""Streaming jobs run over a folder of tables until every file present is processed.

Each job streams one table file of the folder (``availableNow``), keeps its
checkpoint and output under a fresh run folder unless given ``output``, and
returns the current result table once the stream has caught up. Run again
with the same ``output`` and the stream resumes from its checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from audience_engine.plans.common import Tables
from audience_engine.rules import DEFAULT_RUN_TS, RunContext
from audience_engine.session import new_run_folder
from audience_engine.sources.tables import is_directory, table_path
from audience_engine.streaming import entries
from audience_engine.streaming import incremental as I
from audience_engine.streaming import visits


def _folder(spark: SparkSession, job: str, output: str | None) -> str:
    return output or new_run_folder(spark, job)


def _stream(t: Tables, name: str):
    """The table as a stream: its folder of part files, or its single file within the tables folder."""
    location = table_path(t.tables_dir, name)
    if is_directory(t.spark, location):
        return I.table_stream(t.spark, location, name)
    return I.table_stream(t.spark, t.tables_dir, name, file_glob=f"{name}.parquet")


def _streamed_counts(t: Tables, run_ts: dt.datetime, out: str) -> DataFrame:
    I.start_search_counts(_stream(t, "renter_activity"), f"{out}/counts", f"{out}/checkpoint").awaitTermination()
    return I.current_search_counts(t.spark, f"{out}/counts", run_ts)


def activity_stream_search_counts(
    spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS, output: str | None = None
) -> DataFrame:
    """Running 90-day search counts per renter at T, kept from the activity stream.

    Resumed with a later T, it reads only new activity and lets searches
    that have become too old leave the counts.
    """
    return _streamed_counts(Tables(spark, tables_dir), RunContext.at(run_ts).run_ts, _folder(spark, "activity_stream_search_counts", output))


def activity_stream_hourly_counts(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Events and distinct renters per UTC hour and event type, late rows included."""
    t = Tables(spark, tables_dir)
    out = _folder(spark, "activity_stream_hourly_counts", output)
    I.start_hourly_counts(_stream(t, "renter_activity"), f"{out}/partials", f"{out}/checkpoint").awaitTermination()
    return I.current_hourly_counts(spark, f"{out}/partials")


def activity_stream_visits(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Visits of each renter, parted by gaps of more than 30 minutes, late events included."""
    out = _folder(spark, "activity_stream_visits", output)
    visits.start_visits(_stream(Tables(spark, tables_dir), "renter_activity"), f"{out}/slots", f"{out}/checkpoint").awaitTermination()
    return visits.current_visits(spark, f"{out}/slots")


def activity_stream_dedup(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The activity stream stored without repeated deliveries."""
    t = Tables(spark, tables_dir)
    out = _folder(spark, "activity_stream_dedup", output)
    I.start_activity_dedup(_stream(t, "renter_activity"), f"{out}/activity", f"{out}/checkpoint").awaitTermination()
    return I.stored_activity(spark, f"{out}/activity")


def suppression_stream_index(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The suppressed-renter index kept current from the suppression stream."""
    t = Tables(spark, tables_dir)
    out = _folder(spark, "suppression_stream_index", output)
    I.start_suppression_index(_stream(t, "suppression_list"), f"{out}/index", f"{out}/checkpoint").awaitTermination()
    return I.current_suppression_index(spark, f"{out}/index")


def ledger_stream_totals(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Live per-run delivery totals from the ledger stream."""
    t = Tables(spark, tables_dir)
    out = _folder(spark, "ledger_stream_totals", output)
    I.start_ledger_totals(_stream(t, "delivery_ledger"), f"{out}/totals", f"{out}/checkpoint").awaitTermination()
    return I.current_ledger_totals(spark, f"{out}/totals")


def audience_stream_refresh(
    spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS, output: str | None = None
) -> DataFrame:
    """The audience at T from the activity stream's search counts, against current profiles and suppression."""
    t = Tables(spark, tables_dir)
    ctx = RunContext.at(run_ts)
    counts = _streamed_counts(t, ctx.run_ts, _folder(spark, "audience_stream_refresh", output))
    return I.audience_from_counts(t.profiles, counts, t.suppression, ctx.run_ts)


def audience_stream_entries(
    spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS, days: int = 30, output: str | None = None
) -> DataFrame:
    """Renters who enter the audience in the ``days`` after T because time passes, from the activity stream.

    Run again with the same ``output`` and a later end, it announces only what came since.
    """
    t = Tables(spark, tables_dir)
    ctx = RunContext.at(run_ts)
    out = _folder(spark, "audience_stream_entries", output)
    entries.start_latest_searches(_stream(t, "renter_activity"), f"{out}/searches", f"{out}/checkpoint").awaitTermination()
    entries.announce_entries(spark, f"{out}/searches", f"{out}/announced", t.profiles, t.suppression, ctx.run_ts, ctx.run_ts + dt.timedelta(days=days))
    return entries.announced_entries(spark, f"{out}/announced")


# Searches per renter since 2025-12-02 05:00 UTC (T - 90 days), whatever the arrival order.
ACTIVITY_STREAM_SEARCH_COUNTS_SQL = """
SELECT renter_id, CAST(count(*) FILTER (WHERE event_type = 'search') AS BIGINT) AS search_count
FROM renter_activity WHERE event_timestamp >= TIMESTAMPTZ '2025-12-02 05:00:00+00'
GROUP BY renter_id
"""

# Events and distinct renters per UTC hour and event type.
ACTIVITY_STREAM_HOURLY_COUNTS_SQL = """
SELECT CAST(date_trunc('hour', timezone('UTC', event_timestamp)) AS TIMESTAMP) AS window_start, event_type,
       count(*) AS events, count(DISTINCT renter_id) AS renters
FROM renter_activity WHERE event_timestamp IS NOT NULL GROUP BY 1, 2
"""

# One row per distinct activity row.
ACTIVITY_STREAM_DEDUP_SQL = """
SELECT DISTINCT renter_id, event_type, event_timestamp, property_id, channel, utm_source FROM renter_activity
"""

# One row per listed renter.
SUPPRESSION_STREAM_INDEX_SQL = """
SELECT renter_id, count(*) AS list_rows,
  coalesce(list_sort(list_distinct(list(suppression_reason) FILTER (WHERE suppression_reason IS NOT NULL))), []::VARCHAR[]) AS reasons,
  min(suppressed_at) AS first_suppressed_at, max(suppressed_at) AS last_suppressed_at
FROM suppression_list WHERE renter_id IS NOT NULL GROUP BY renter_id
"""

# Per-run totals with re-appended batch rows counted once.
LEDGER_STREAM_TOTALS_SQL = """
WITH ledger AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY campaign_id, run_date, run_id, lane, batch_no) AS copy_no FROM delivery_ledger
  ) WHERE copy_no = 1
)
SELECT campaign_id, run_date, run_id, count(*) AS batches,
  CAST(coalesce(sum(len(recipients)) FILTER (WHERE outcome = 'SENT'), 0) AS BIGINT) AS total_sent,
  CAST(coalesce(sum(len(recipients)) FILTER (WHERE outcome <> 'SENT'), 0) AS BIGINT) AS total_failed,
  CAST(coalesce(sum(coalesce(provider_skipped, 0)) FILTER (WHERE outcome = 'SENT'), 0) AS BIGINT) AS total_skipped
FROM ledger GROUP BY 1, 2, 3
"""

# Events in time order, a visit ending where the next event is more than 30 minutes away.
ACTIVITY_STREAM_VISITS_SQL = """
WITH gaps AS (
  SELECT *, coalesce(event_timestamp - lag(event_timestamp) OVER (PARTITION BY renter_id ORDER BY event_timestamp) > INTERVAL 30 MINUTES, true) AS opens
  FROM renter_activity WHERE renter_id IS NOT NULL AND event_timestamp IS NOT NULL
), numbered AS (
  SELECT *, sum(CAST(opens AS INT)) OVER (PARTITION BY renter_id ORDER BY event_timestamp RANGE UNBOUNDED PRECEDING) AS visit FROM gaps
)
SELECT renter_id, min(event_timestamp) AS visit_start, max(event_timestamp) AS visit_end, count(*) AS events,
  count(*) FILTER (WHERE event_type = 'search') AS searches, count(DISTINCT property_id) AS properties
FROM numbered GROUP BY renter_id, visit
"""

# Renters whose last login and do-not-disturb date let them in within 30 days, while their third-latest search is recent enough.
AUDIENCE_STREAM_ENTRIES_SQL = """
WITH third AS (
  SELECT renter_id, event_timestamp + INTERVAL 2160 HOURS AS eligible_until FROM renter_activity
  WHERE event_type = 'search' AND event_timestamp IS NOT NULL AND renter_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY renter_id ORDER BY event_timestamp DESC) = 3
), begins AS (
  SELECT renter_id, min(greatest(last_login + INTERVAL 720 HOURS, dnd_until)) AS eligible_after FROM renter_profiles
  WHERE subscription_status = 'churned' AND phone <> '' AND sms_consent AND last_login IS NOT NULL
    AND renter_id NOT IN (SELECT renter_id FROM suppression_list WHERE renter_id IS NOT NULL)
  GROUP BY renter_id
)
SELECT renter_id, eligible_after, eligible_until FROM begins JOIN third USING (renter_id)
WHERE eligible_after >= TIMESTAMPTZ '2026-03-02 05:00:00+00' AND eligible_after < TIMESTAMPTZ '2026-04-01 05:00:00+00' AND eligible_after < eligible_until
"""
