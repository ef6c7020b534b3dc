"""Visits of renters, kept from the activity stream.

Events within the same half hour (or whatever gap ends a visit) are always of
one visit. Each batch therefore stores no events, only what it saw of each
renter in each slot of that length, with the properties it saw there. The
current visits join all stored slots, whatever order they came in: a late event
adds a slot of its own, and can so extend a visit or join two. The events of a
renter with a large part of all activity are dealt out by slot, and joining its
slots takes at most 48 rows a day and batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from audience_engine.sources.tables import read_or_empty
from audience_engine.streaming.incremental import BATCH, start_batches, tasks_for

GAP = dt.timedelta(minutes=30)
SLOTS = f"renter_id string, slot bigint, properties array<string>, property_id string, first_at timestamp, last_at timestamp, events bigint, searches bigint, {BATCH} bigint"


def slots_of(events: DataFrame, gap: dt.timedelta = GAP, search_event: str = "search") -> DataFrame:
    """Counts, first and last event and distinct properties per renter and time slot; rows without a renter or time are left out."""
    slot = F.floor(F.unix_micros("event_timestamp") / (gap // dt.timedelta(microseconds=1)))
    rows = events.where(F.col("renter_id").isNotNull() & F.col("event_timestamp").isNotNull())
    rows = rows.select("renter_id", slot.alias("slot"), "event_timestamp", (F.col("event_type") == F.lit(search_event)).alias("searched"), "property_id")
    return rows.repartition(tasks_for(rows.sparkSession, rows.count()), "renter_id", "slot").groupBy("renter_id", "slot").agg(
        F.collect_set("property_id").alias("properties"),
        F.min("event_timestamp").alias("first_at"),
        F.max("event_timestamp").alias("last_at"),
        F.count(F.lit(1)).alias("events"),
        F.count_if("searched").alias("searches"),
    )


def visits_of(slots: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """Visits from slots: each event follows the one before by ``gap`` or less.

    One row per visit with its renter, first and last event time, events,
    searches and distinct properties. Slots of one time may come from several
    batches. All steps deal rows out by renter, so they move only once.
    """
    order = Window.partitionBy("renter_id").orderBy("first_at")
    latest = F.max("last_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.unix_micros("first_at") - F.unix_micros(latest) > gap // dt.timedelta(microseconds=1)
    begun = F.when(F.coalesce(opens, F.lit(True)), F.col("first_at"))
    start = F.last("_begun", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    dealt = slots.select("renter_id", "first_at", "last_at", "events", "searches", "properties").repartition(tasks_for(slots.sparkSession, slots.count()), "renter_id")
    placed = dealt.withColumn("_begun", begun).withColumn("visit_start", start)
    each = placed.select("renter_id", "visit_start", "last_at", "events", "searches", F.posexplode_outer("properties").alias("_place", "property_id"))
    once = F.coalesce("_place", F.lit(0)) == 0  # a slot counts with its first property
    return each.groupBy("renter_id", "visit_start").agg(
        F.max("last_at").alias("visit_end"),
        F.sum(F.when(once, F.col("events"))).alias("events"),
        F.sum(F.when(once, F.col("searches"))).alias("searches"),
        F.countDistinct("property_id").alias("properties"),
    )


def start_visits(activity: DataFrame, output: str, checkpoint: str, gap: dt.timedelta = GAP, available_now: bool = True) -> StreamingQuery:
    """Store each batch's slots; a batch that runs again after a stop replaces its own."""

    def write(batch: DataFrame, batch_id: int) -> None:
        slots_of(batch, gap).write.mode("overwrite").parquet(f"{output}/{BATCH}={batch_id}")

    return start_batches(activity, "append", write, checkpoint, available_now)


def current_visits(spark: SparkSession, output: str, gap: dt.timedelta = GAP) -> DataFrame:
    slots = read_or_empty(spark, output, SLOTS)
    one = F.array_compact(F.array("property_id"))  # folders begun by earlier versions have a row for each property
    return visits_of(slots.withColumn("properties", F.coalesce("properties", one)), gap)
