"""Declared schemas of every table the engine reads or writes.

Tables are always read with these schemas and never inferred: inference
reads ``+1...`` phone numbers as integers from CSV and would let a changed
upstream file silently change column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

AUDIENCE_FIELDS = ["renter_id", "email", "phone", "last_login", "search_count", "days_since_login"]

RENTER_PROFILES = T.StructType(
    [
        T.StructField("renter_id", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("last_login", T.TimestampType()),
        T.StructField("subscription_status", T.StringType()),
        T.StructField("sms_consent", T.BooleanType()),
        T.StructField("email_consent", T.BooleanType()),
        T.StructField("dnd_until", T.TimestampType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

RENTER_ACTIVITY = T.StructType(
    [
        T.StructField("renter_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("property_id", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("utm_source", T.StringType()),
    ]
)

SUPPRESSION_LIST = T.StructType(
    [
        T.StructField("renter_id", T.StringType()),
        T.StructField("suppression_reason", T.StringType()),
        T.StructField("suppressed_at", T.TimestampType()),
    ]
)

RENTER_SEND_SCORES = T.StructType(
    [
        T.StructField("renter_id", T.StringType()),
        T.StructField("predicted_conversion_probability", T.DoubleType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

RECIPIENT = T.StructType(
    [
        T.StructField("renter_id", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("last_login", T.TimestampType()),
        T.StructField("search_count", T.LongType()),
        T.StructField("days_since_login", T.LongType()),
    ]
)

AUDIENCE_STAGE = T.StructType(list(RECIPIENT.fields) + [T.StructField("run_date", T.DateType())])

DELIVERY_LEDGER = T.StructType(
    [
        T.StructField("campaign_id", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("lane", T.IntegerType()),
        T.StructField("batch_no", T.LongType()),
        T.StructField("recipients", T.ArrayType(RECIPIENT)),
        T.StructField("outcome", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("rate_limit_hits", T.IntegerType()),
        T.StructField("backoff_seconds", T.DoubleType()),
        T.StructField("provider_sent", T.LongType()),
        T.StructField("provider_failed", T.LongType()),
        T.StructField("provider_skipped", T.LongType()),
        T.StructField("error", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)

# The run log: elapsed time is decimal text with 6 places.
CAMPAIGN_LOG = T.StructType(
    [
        T.StructField("campaign_id", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("total_sent", T.LongType()),
        T.StructField("total_failed", T.LongType()),
        T.StructField("total_skipped", T.LongType()),
        T.StructField("elapsed_seconds", T.StringType()),
    ]
)

PROVIDER_REPLIES = T.StructType(
    [
        T.StructField("campaign_id", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("batch_no", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("provider_failed", T.LongType()),
        T.StructField("provider_skipped", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)

TABLES = {
    "renter_profiles": RENTER_PROFILES,
    "renter_activity": RENTER_ACTIVITY,
    "suppression_list": SUPPRESSION_LIST,
    "renter_send_scores": RENTER_SEND_SCORES,
    "audience_stage": AUDIENCE_STAGE,
    "delivery_ledger": DELIVERY_LEDGER,
    "campaign_log": CAMPAIGN_LOG,
    "provider_replies": PROVIDER_REPLIES,
}
