"""Data-quality checks of the upstream feeds: profiles, activity, suppression and scores.

Every check is a flag column counted by one aggregate pass. Where rows must be
matched against another table (orphan ids, repeated profile ids) the rows are
first reduced to one per renter by a partial aggregate, so the renter that
carries a large share of all activity is one row in the join, not a hot key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KNOWN_STATUSES = ["active", "churned", "never_subscribed"]
KNOWN_EVENT_TYPES = ["page_view", "search", "application_start", "application_complete", "lease_signed"]
PROFILE_COLUMNS = ["email", "phone", "last_login", "subscription_status", "sms_consent", "email_consent", "dnd_until", "created_at"]
ACTIVITY_COLUMNS = ["renter_id", "event_type", "event_timestamp", "property_id", "channel", "utm_source"]
E164 = r"^\+[0-9]{8,15}$"
BLANKS = r"^\s+$"


def _stack(wide: DataFrame, names: list[str], label: str, value: str) -> DataFrame:
    cells = ", ".join(f"'{n}', `{n}`" for n in names)
    return wide.selectExpr(f"stack({len(names)}, {cells}) as ({label}, {value})")


def profile_quality_report(profiles: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Rows failing each of eight profile checks, and their share of all rows."""
    phone, status = F.col("phone"), F.col("subscription_status")
    checks = {
        "phone_null": phone.isNull(),
        "phone_empty": phone == F.lit(""),
        "phone_blank": (phone != F.lit("")) & phone.rlike(BLANKS),
        "phone_not_e164": phone.isNotNull() & ~phone.rlike(E164),
        "status_unknown": status.isNull() | ~status.isin(*KNOWN_STATUSES),
        "sms_consent_null": F.col("sms_consent").isNull(),
        "last_login_null": F.col("last_login").isNull(),
        "last_login_after_run": F.col("last_login") > F.lit(run_ts),
    }
    wide = profiles.agg(F.count(F.lit(1)).alias("_all"), *[F.count_if(c).alias(n) for n, c in checks.items()])
    long = _stack(wide.drop("_all"), list(checks), "check", "rows").select("check", F.col("rows").cast("long"))
    total = wide.select("_all").scalar()
    return long.withColumn("share", F.try_divide(F.col("rows").cast("double"), total.cast("double")))


def duplicate_profiles(profiles: DataFrame) -> DataFrame:
    """Renters with several profile rows, their distinct rows and the columns that disagree.

    A column disagrees when its least and greatest values differ, or when some
    rows hold NULL and others a value; both are partial aggregates.
    """
    rows = profiles.where(F.col("renter_id").isNotNull())
    aggs = [F.count(F.lit(1)).alias("rows"), F.countDistinct(F.struct(*PROFILE_COLUMNS)).alias("distinct_rows")]
    for c in PROFILE_COLUMNS:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"), F.count(c).alias(f"_n_{c}")]
    grouped = rows.groupBy("renter_id").agg(*aggs).where(F.col("rows") >= 2)
    flags = []
    for c in PROFILE_COLUMNS:
        differs = (F.col(f"_min_{c}") != F.col(f"_max_{c}")) | (
            (F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("rows"))
        )
        flags.append(F.when(F.coalesce(differs, F.lit(False)), F.lit(c)))
    conflicts = F.array_sort(F.array_compact(F.array(*flags)))
    return grouped.select("renter_id", "rows", "distinct_rows", conflicts.alias("conflicting_columns"))


def activity_dedup(activity: DataFrame) -> DataFrame:
    """One row per distinct activity row (NULL equal to NULL) with its number of copies."""
    return activity.groupBy(*ACTIVITY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def future_event_report(activity: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Events timestamped after the run instant, per event type as stored."""
    late = activity.where(F.col("event_timestamp") > F.lit(run_ts))
    return late.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("renter_id").alias("renters"),
        F.min("event_timestamp").alias("first_at"),
        F.max("event_timestamp").alias("last_at"),
    )


def orphan_references(spark: SparkSession, profiles: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Per source table: rows, NULL ids, rows and distinct renters not in the profile table."""
    known = profiles.where(F.col("renter_id").isNotNull()).select("renter_id").distinct().withColumn("_known", F.lit(True))
    per_renter = None
    for name, df in sources.items():
        part = df.groupBy("renter_id").agg(F.count(F.lit(1)).alias("_n")).withColumn("source_table", F.lit(name))
        per_renter = part if per_renter is None else per_renter.unionByName(part)
    marked = per_renter.join(known, "renter_id", "left")
    orphan = F.col("renter_id").isNotNull() & F.col("_known").isNull()
    counts = marked.groupBy("source_table").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("renter_id").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_ids"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_renters"),
    )
    names = spark.createDataFrame([(n,) for n in sources], "source_table string")
    filled = names.join(counts, "source_table", "left")
    return filled.select(
        "source_table", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("rows", "null_ids", "orphan_rows", "orphan_renters")]
    )


def suppression_index(suppression: DataFrame) -> DataFrame:
    """One row per listed renter: list rows, distinct reasons as stored, first and last listing time."""
    listed = suppression.where(F.col("renter_id").isNotNull())
    return listed.groupBy("renter_id").agg(
        F.count(F.lit(1)).alias("list_rows"),
        F.sort_array(F.collect_set("suppression_reason")).alias("reasons"),
        F.min("suppressed_at").alias("first_suppressed_at"),
        F.max("suppressed_at").alias("last_suppressed_at"),
    )


def activity_issue() -> F.Column:
    """The first failing ingest check of an activity row, NULL for a usable row."""
    et = F.col("event_type")
    return (
        F.when(F.col("renter_id").isNull(), F.lit("missing_renter_id"))
        .when(F.col("event_timestamp").isNull(), F.lit("missing_timestamp"))
        .when(et.isNull() | ~et.isin(*KNOWN_EVENT_TYPES), F.lit("unknown_event_type"))
    )


def flag_activity(activity: DataFrame) -> DataFrame:
    """Every activity row unchanged, with ``issue``."""
    return activity.select(*ACTIVITY_COLUMNS, activity_issue().alias("issue"))


def flag_profiles(profiles: DataFrame) -> DataFrame:
    """Every profile row unchanged, with the array of failing checks in a fixed order.

    Repeated ids are found by counting rows per id (a partial aggregate) and
    joining the ids with more than one row back, not by a window per renter.
    Rows with a NULL id skip the join, so they never meet in one task.
    """
    repeated = (
        profiles.where(F.col("renter_id").isNotNull())
        .groupBy("renter_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > 1)
        .select("renter_id", F.lit(True).alias("_repeated"))
    )
    keyed = profiles.where(F.col("renter_id").isNotNull()).join(repeated, "renter_id", "left")
    unkeyed = profiles.where(F.col("renter_id").isNull()).withColumn("_repeated", F.lit(None).cast("boolean"))
    joined = keyed.unionByName(unkeyed)
    status = F.col("subscription_status")
    issues = F.array_compact(
        F.array(
            F.when(F.col("renter_id").isNull(), F.lit("missing_renter_id")),
            F.when(F.col("_repeated"), F.lit("repeated_renter_id")),
            F.when(status.isNull() | ~status.isin(*KNOWN_STATUSES), F.lit("unknown_status")),
            F.when(F.col("last_login").isNull(), F.lit("missing_last_login")),
        )
    )
    return joined.select("renter_id", *PROFILE_COLUMNS, issues.alias("issues"))
