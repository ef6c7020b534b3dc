"""Feed-quality, ingest and activity jobs.

Ingest jobs flag rows rather than repair them and write their output to a
fresh run folder under the shared work root unless given a location.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from audience_engine.functions.time import utc_date
from audience_engine.operators import activity as A
from audience_engine.operators import approx as AP
from audience_engine.operators import outreach
from audience_engine.operators import quality as Q
from audience_engine.plans.common import Tables
from audience_engine.rules import DEFAULT_RUN_TS, RunContext
from audience_engine.session import new_run_folder
from audience_engine.sources.csv_io import read_csv, write_csv
from audience_engine.sources.schemas import TABLES


def profile_quality_report(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Profile rows failing each basic check."""
    return Q.profile_quality_report(Tables(spark, tables_dir).profiles, RunContext.at(run_ts).run_ts)


def duplicate_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renters with several profile rows and the columns that disagree."""
    return Q.duplicate_profiles(Tables(spark, tables_dir).profiles)


def activity_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct activity rows with their number of copies."""
    return Q.activity_dedup(Tables(spark, tables_dir).activity)


def future_event_report(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Activity dated after the run instant, per event type."""
    return Q.future_event_report(Tables(spark, tables_dir).activity, RunContext.at(run_ts).run_ts)


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows naming renters missing from the profile table, per source table."""
    t = Tables(spark, tables_dir)
    sources = {"renter_activity": t.activity, "suppression_list": t.suppression, "renter_send_scores": t.scores}
    return Q.orphan_references(spark, t.profiles, sources)


def suppression_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per suppressed renter."""
    return Q.suppression_index(Tables(spark, tables_dir).suppression)


def renter_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One behaviour profile per renter."""
    return A.renter_activity_summary(Tables(spark, tables_dir).activity)


def daily_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per UTC day, event type and channel."""
    return A.daily_event_counts(Tables(spark, tables_dir).activity)


def top_searched_properties(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS, k: int = 20) -> DataFrame:
    """The most searched properties of the 90 days before the run."""
    return A.top_searched_properties(Tables(spark, tables_dir).activity, RunContext.at(run_ts).run_ts, k)


def approx_daily_searchers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct searchers per UTC day."""
    return AP.approx_daily_searchers(Tables(spark, tables_dir).activity)


DASHBOARD_RANGES = [
    (dt.date(2026, 2, 24), dt.date(2026, 3, 2)),
    (dt.date(2026, 2, 1), dt.date(2026, 2, 28)),
    (dt.date(2025, 10, 3), dt.date(2026, 3, 3)),
]


def searchers_over_range(
    spark: SparkSession, tables_dir: str, ranges: list[tuple[dt.date, dt.date]] = DASHBOARD_RANGES, sketch_path: str | None = None
) -> DataFrame:
    """Estimated distinct searchers per range of dates.

    Without ``sketch_path``, a folder of stored day sketches, the sketches are
    first made from the activity and stored; every range is then answered from them alone.
    """
    path = sketch_path or f"{new_run_folder(spark, 'searchers_over_range')}/sketches"
    if sketch_path is None:
        AP.daily_searcher_sketches(Tables(spark, tables_dir).activity).write.parquet(path)
    return AP.searchers_over_ranges(spark.read.parquet(path), ranges)


def suppressed_phone_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renters who may be texted although a suppressed renter has the same phone number."""
    t = Tables(spark, tables_dir)
    return outreach.suppressed_phone_numbers(t.profiles, t.suppression)


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated probability deciles per model version."""
    return AP.approx_score_quantiles(Tables(spark, tables_dir).scores)


def approx_top_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Properties drawing at least 1% of all searches."""
    return AP.approx_top_properties(Tables(spark, tables_dir).activity)


def activity_ingest(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Flag unusable activity rows; write usable rows to the activity table and the rest to a quarantine.

    One write splits the rows into ``quality=clean`` (the activity table) and
    ``quality=quarantine`` folders, each partitioned by UTC ``event_date`` so
    that windowed jobs open only the days they need. Returns every row with
    its issue, read back from what was written, and stores the count per issue.
    """
    out = output_path or f"{new_run_folder(spark, 'activity_ingest')}/ingested"
    flagged = Q.flag_activity(Tables(spark, tables_dir).activity)
    stored_schema = StructType([*flagged.schema.fields, StructField("quality", StringType()), StructField("event_date", DateType())])
    quality = F.when(F.col("issue").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    (
        flagged.withColumn("quality", quality)
        .withColumn("event_date", utc_date("event_timestamp"))
        .hint("rebalance", F.col("quality"), F.col("event_date"))  # few files a day; large days are split
        .write.mode("errorifexists")
        .partitionBy("quality", "event_date")
        .parquet(out)
    )
    written = spark.read.schema(stored_schema).parquet(out)  # an empty feed leaves no file to take a schema from
    written.groupBy("issue").count().write.mode("errorifexists").parquet(f"{out}_issue_counts")
    return written.select(*Q.ACTIVITY_COLUMNS, "issue")


def profile_ingest(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Flag profile rows that break expectations; keep every row; write a count per check."""
    out = output_path or f"{new_run_folder(spark, 'profile_ingest')}/profiles"
    Q.flag_profiles(Tables(spark, tables_dir).profiles).write.mode("errorifexists").parquet(out)
    written = spark.read.parquet(out)
    written.select(F.explode("issues").alias("check")).groupBy("check").count().write.mode("errorifexists").parquet(
        f"{out}_check_counts"
    )
    return written


def _blank_as_null(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        cols.append(F.when(c == F.lit(""), F.lit(None)).otherwise(c).alias(f.name) if isinstance(f.dataType, StringType) else c)
    return df.select(*cols)


def csv_roundtrip(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Export the three raw inputs as CSV, read them back with declared schemas and compare.

    rows_differing counts read-back rows without a matching original row, as
    multisets (``exceptAll``), with empty strings and NULL treated as equal.
    """
    t = Tables(spark, tables_dir)
    out = output_path or new_run_folder(spark, "csv_roundtrip")
    parts = []
    for name in ("renter_profiles", "renter_activity", "suppression_list"):
        original = t.read(name).select(*TABLES[name].fieldNames())
        path = f"{out}/{name}"
        write_csv(original, path)
        back = read_csv(spark, path, TABLES[name])
        differing = _blank_as_null(back).exceptAll(_blank_as_null(original))
        written = original.select(F.lit(name).alias("table_name"), F.lit(1).alias("_w"), F.lit(0).alias("_r"), F.lit(0).alias("_d"))
        read = back.select(F.lit(name).alias("table_name"), F.lit(0).alias("_w"), F.lit(1).alias("_r"), F.lit(0).alias("_d"))
        diff = differing.select(F.lit(name).alias("table_name"), F.lit(0).alias("_w"), F.lit(0).alias("_r"), F.lit(1).alias("_d"))
        parts += [written, read, diff]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy("table_name").agg(
        F.sum("_w").cast("long").alias("rows_written"),
        F.sum("_r").cast("long").alias("rows_read"),
        F.sum("_d").cast("long").alias("rows_differing"),
    )


# Eight profile checks at 2026-03-02 05:00 UTC.
PROFILE_QUALITY_REPORT_SQL = """
WITH c AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE phone IS NULL) AS phone_null,
    count(*) FILTER (WHERE phone = '') AS phone_empty,
    count(*) FILTER (WHERE phone <> '' AND regexp_full_match(phone, '\\s+')) AS phone_blank,
    count(*) FILTER (WHERE phone IS NOT NULL AND NOT regexp_full_match(phone, '\\+[0-9]{8,15}')) AS phone_not_e164,
    count(*) FILTER (WHERE subscription_status IS NULL
                     OR subscription_status NOT IN ('active', 'churned', 'never_subscribed')) AS status_unknown,
    count(*) FILTER (WHERE sms_consent IS NULL) AS sms_consent_null,
    count(*) FILTER (WHERE last_login IS NULL) AS last_login_null,
    count(*) FILTER (WHERE last_login > TIMESTAMPTZ '2026-03-02 05:00:00+00') AS last_login_after_run
  FROM renter_profiles
)
SELECT "check", rows, CAST(rows AS DOUBLE) / NULLIF(n, 0) AS share FROM (
  SELECT 'phone_null' AS "check", phone_null AS rows, n FROM c
  UNION ALL SELECT 'phone_empty', phone_empty, n FROM c
  UNION ALL SELECT 'phone_blank', phone_blank, n FROM c
  UNION ALL SELECT 'phone_not_e164', phone_not_e164, n FROM c
  UNION ALL SELECT 'status_unknown', status_unknown, n FROM c
  UNION ALL SELECT 'sms_consent_null', sms_consent_null, n FROM c
  UNION ALL SELECT 'last_login_null', last_login_null, n FROM c
  UNION ALL SELECT 'last_login_after_run', last_login_after_run, n FROM c
)
"""

# Renters with several profile rows and the columns that disagree.
DUPLICATE_PROFILES_SQL = """
SELECT renter_id, count(*) AS rows,
  count(DISTINCT (email, phone, last_login, subscription_status, sms_consent, email_consent, dnd_until, created_at)) AS distinct_rows,
  list_sort(list_filter([
    CASE WHEN count(DISTINCT email) > 1 OR (count(email) > 0 AND count(email) < count(*)) THEN 'email' END,
    CASE WHEN count(DISTINCT phone) > 1 OR (count(phone) > 0 AND count(phone) < count(*)) THEN 'phone' END,
    CASE WHEN count(DISTINCT last_login) > 1 OR (count(last_login) > 0 AND count(last_login) < count(*)) THEN 'last_login' END,
    CASE WHEN count(DISTINCT subscription_status) > 1
         OR (count(subscription_status) > 0 AND count(subscription_status) < count(*)) THEN 'subscription_status' END,
    CASE WHEN count(DISTINCT sms_consent) > 1 OR (count(sms_consent) > 0 AND count(sms_consent) < count(*)) THEN 'sms_consent' END,
    CASE WHEN count(DISTINCT email_consent) > 1
         OR (count(email_consent) > 0 AND count(email_consent) < count(*)) THEN 'email_consent' END,
    CASE WHEN count(DISTINCT dnd_until) > 1 OR (count(dnd_until) > 0 AND count(dnd_until) < count(*)) THEN 'dnd_until' END,
    CASE WHEN count(DISTINCT created_at) > 1 OR (count(created_at) > 0 AND count(created_at) < count(*)) THEN 'created_at' END
  ], lambda x: x IS NOT NULL)) AS conflicting_columns
FROM renter_profiles WHERE renter_id IS NOT NULL GROUP BY renter_id HAVING count(*) >= 2
"""

# Distinct activity rows and their copies.
ACTIVITY_DEDUP_SQL = """
SELECT renter_id, event_type, event_timestamp, property_id, channel, utm_source, count(*) AS copies
FROM renter_activity GROUP BY ALL
"""

# Activity after 2026-03-02 05:00 UTC per event type.
FUTURE_EVENT_REPORT_SQL = """
SELECT event_type, count(*) AS rows, count(DISTINCT renter_id) AS renters, min(event_timestamp) AS first_at,
       max(event_timestamp) AS last_at
FROM renter_activity WHERE event_timestamp > TIMESTAMPTZ '2026-03-02 05:00:00+00' GROUP BY event_type
"""

# Rows naming renters missing from the profile table.
ORPHAN_REFERENCES_SQL = """
WITH known AS (SELECT DISTINCT renter_id FROM renter_profiles WHERE renter_id IS NOT NULL),
src AS (
  SELECT 'renter_activity' AS source_table, renter_id FROM renter_activity
  UNION ALL SELECT 'suppression_list', renter_id FROM suppression_list
  UNION ALL SELECT 'renter_send_scores', renter_id FROM renter_send_scores
)
SELECT source_table, count(*) AS rows, count(*) FILTER (WHERE renter_id IS NULL) AS null_ids,
  count(*) FILTER (WHERE renter_id IS NOT NULL AND renter_id NOT IN (SELECT renter_id FROM known)) AS orphan_rows,
  count(DISTINCT renter_id) FILTER (WHERE renter_id IS NOT NULL AND renter_id NOT IN (SELECT renter_id FROM known)) AS orphan_renters
FROM src GROUP BY source_table
"""

# One row per suppressed renter.
SUPPRESSION_INDEX_SQL = """
SELECT renter_id, count(*) AS list_rows,
  coalesce(list_sort(list_distinct(list(suppression_reason) FILTER (WHERE suppression_reason IS NOT NULL))), []::VARCHAR[]) AS reasons,
  min(suppressed_at) AS first_suppressed_at, max(suppressed_at) AS last_suppressed_at
FROM suppression_list WHERE renter_id IS NOT NULL GROUP BY renter_id
"""

# One behaviour profile per renter.
RENTER_ACTIVITY_SUMMARY_SQL = """
SELECT renter_id, count(*) AS events,
  count(*) FILTER (WHERE event_type = 'search') AS searches,
  count(*) FILTER (WHERE event_type = 'application_start') AS applications_started,
  count(*) FILTER (WHERE event_type = 'lease_signed') AS leases_signed,
  count(DISTINCT property_id) AS distinct_properties,
  min(event_timestamp) AS first_event_at, max(event_timestamp) AS last_event_at,
  coalesce(list_sort(list_distinct(list(channel) FILTER (WHERE channel IS NOT NULL))), []::VARCHAR[]) AS channels
FROM renter_activity WHERE renter_id IS NOT NULL GROUP BY renter_id
"""

# Events per UTC day, event type and channel.
DAILY_EVENT_COUNTS_SQL = """
SELECT CAST(timezone('UTC', event_timestamp) AS DATE) AS event_date, event_type, channel,
       count(*) AS events, count(DISTINCT renter_id) AS renters
FROM renter_activity WHERE event_timestamp IS NOT NULL GROUP BY 1, 2, 3
"""

# The 20 most searched properties since 2025-12-02 05:00 UTC.
TOP_SEARCHED_PROPERTIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY searches DESC, property_id) AS INTEGER) AS rank, property_id, searches, searchers
FROM (
  SELECT property_id, count(*) AS searches, count(DISTINCT renter_id) AS searchers FROM renter_activity
  WHERE event_type = 'search' AND event_timestamp >= TIMESTAMPTZ '2025-12-02 05:00:00+00' AND property_id IS NOT NULL
  GROUP BY property_id
)
QUALIFY rank <= 20
"""

# Activity rows with their first failing ingest check.
ACTIVITY_INGEST_SQL = """
SELECT renter_id, event_type, event_timestamp, property_id, channel, utm_source,
  CASE WHEN renter_id IS NULL THEN 'missing_renter_id'
       WHEN event_timestamp IS NULL THEN 'missing_timestamp'
       WHEN event_type IS NULL OR event_type NOT IN ('page_view', 'search', 'application_start', 'application_complete', 'lease_signed')
         THEN 'unknown_event_type' END AS issue
FROM renter_activity
"""

# Profile rows with every failing check.
PROFILE_INGEST_SQL = """
WITH rep AS (SELECT renter_id FROM renter_profiles WHERE renter_id IS NOT NULL GROUP BY renter_id HAVING count(*) > 1)
SELECT p.*, list_filter([
    CASE WHEN p.renter_id IS NULL THEN 'missing_renter_id' END,
    CASE WHEN p.renter_id IN (SELECT renter_id FROM rep) THEN 'repeated_renter_id' END,
    CASE WHEN p.subscription_status IS NULL OR p.subscription_status NOT IN ('active', 'churned', 'never_subscribed')
         THEN 'unknown_status' END,
    CASE WHEN p.last_login IS NULL THEN 'missing_last_login' END
  ], lambda x: x IS NOT NULL) AS issues
FROM renter_profiles p
"""

# Rows written and read back per table; nothing differs.
CSV_ROUNDTRIP_SQL = """
SELECT 'renter_profiles' AS table_name, count(*) AS rows_written, count(*) AS rows_read, CAST(0 AS BIGINT) AS rows_differing
FROM renter_profiles
UNION ALL SELECT 'renter_activity', count(*), count(*), 0 FROM renter_activity
UNION ALL SELECT 'suppression_list', count(*), count(*), 0 FROM suppression_list
"""
