"""Activity reports: renter profiles of behaviour, traffic counts and search demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audience_engine.functions import predicates as P
from audience_engine.functions.time import utc_date


def renter_activity_summary(activity: DataFrame) -> DataFrame:
    """One behaviour profile per renter over all of its events.

    Three aggregates over the same rows, joined on ``renter_id``: the counts
    and time bounds (fixed-width partial aggregates), distinct properties
    (deduplicated on (renter, property) first, so a renter with very many
    events spreads over many tasks), and the distinct channels (a handful of
    rows per renter). Each comes out hash-partitioned by renter, so the joins
    add no shuffle; this beats one pass with a distinct count and a set
    aggregate, which degrades to sort-based aggregation.
    """
    et = F.col("event_type")
    rows = activity.where(F.col("renter_id").isNotNull())
    counts = rows.groupBy("renter_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(et == F.lit("search")).alias("searches"),
        F.count_if(et == F.lit("application_start")).alias("applications_started"),
        F.count_if(et == F.lit("lease_signed")).alias("leases_signed"),
        F.min("event_timestamp").alias("first_event_at"),
        F.max("event_timestamp").alias("last_event_at"),
    )
    properties = (
        rows.select("renter_id", "property_id").distinct().groupBy("renter_id").agg(F.count("property_id").alias("distinct_properties"))
    )
    channels = (
        rows.where(F.col("channel").isNotNull())
        .select("renter_id", "channel")
        .distinct()
        .groupBy("renter_id")
        .agg(F.sort_array(F.collect_list("channel")).alias("channels"))
    )
    joined = counts.join(properties, "renter_id").join(channels, "renter_id", "left")
    return joined.select(
        "renter_id",
        "events",
        "searches",
        "applications_started",
        "leases_signed",
        "distinct_properties",
        "first_event_at",
        "last_event_at",
        F.coalesce(F.col("channels"), F.array().cast("array<string>")).alias("channels"),
    )


def daily_event_counts(activity: DataFrame) -> DataFrame:
    """Events and distinct renters per UTC day, event type and channel, as stored."""
    rows = activity.where(F.col("event_timestamp").isNotNull())
    return rows.groupBy(utc_date("event_timestamp").alias("event_date"), "event_type", "channel").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("renter_id").alias("renters")
    )


def search_rows(activity: DataFrame, run_ts: dt.datetime | None = None, lookback_days: int = 90) -> DataFrame:
    """Exact ``search`` events with a property; within the lookback window when ``run_ts`` is given."""
    cond = (F.col("event_type") == F.lit("search")) & F.col("property_id").isNotNull()
    if run_ts is not None:
        cond = cond & P.in_lookback("event_timestamp", run_ts, lookback_days)
    return activity.where(cond)


def top_searched_properties(activity: DataFrame, run_ts: dt.datetime, k: int = 20, lookback_days: int = 90) -> DataFrame:
    """The ``k`` properties with the most window searches, ranked, ties by property id.

    ``orderBy(...).limit(k)`` runs as a distributed top-k (each task keeps its
    best ``k``), so no task sees every property; ranks are numbered on the
    ``k`` rows left.
    """
    counts = search_rows(activity, run_ts, lookback_days).groupBy("property_id").agg(
        F.count(F.lit(1)).alias("searches"), F.countDistinct("renter_id").alias("searchers")
    )
    top = counts.orderBy(F.desc("searches"), F.asc("property_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("searches"), F.asc("property_id")))
    return top.select(rank.cast("int").alias("rank"), "property_id", "searches", "searchers")
