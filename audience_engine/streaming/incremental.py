"""Incremental jobs with Structured Streaming.

Every job reads a table as a file stream, keeps its progress in a
checkpoint folder, and writes each micro-batch with ``foreachBatch`` under a
folder named by the batch id, overwriting that folder. A batch that is
replayed after a failure therefore replaces its own output and never adds to
it, so a restart neither skips nor double counts.

Two storage patterns are used:

* **Versioned upserts.** A stateful streaming aggregate in update mode emits
  the changed keys of each batch with their running values; the current
  table is the newest version of each key. Used where the aggregate is
  mergeable in Spark's state store (counts, sets, minima and maxima).
* **Partial aggregates.** A batch writes its own partial aggregate; the
  current table merges all partials. Used for exact distinct counts, which
  the state store cannot keep incrementally, and for search counts, whose
  window moves on with every run.

Neither pattern uses a watermark: late rows (up to weeks here) must still
count, and the state is bounded by the number of keys (renters, runs), not by
the number of events.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from audience_engine.functions import predicates as P
from audience_engine.functions.time import utc_date, utc_hour
from audience_engine.operators import ledger_reports as L
from audience_engine.operators import segment as S
from audience_engine.operators.quality import ACTIVITY_COLUMNS
from audience_engine.rules import SegmentRules
from audience_engine.sources.schemas import TABLES
from audience_engine.sources.tables import read_or_empty

BATCH = "batch_id"
ROWS_PER_TASK = 250_000
ROWS_PER_SHARE = 25_000  # of one date; several go to a task, which evens them out
STORED_ACTIVITY = StructType(list(TABLES["renter_activity"].fields) + [StructField("event_date", DateType())])


def table_stream(
    spark: SparkSession, folder: str, name: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A table read as a file stream with its declared schema.

    ``folder`` holds the table's Parquet files (or, with ``file_glob``, a
    folder where only matching files belong to the table).
    """
    reader = spark.readStream.schema(TABLES[name])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def tasks_for(spark: SparkSession, rows: int) -> int:
    """Tasks to deal rows out to, so that what one of them holds doesn't grow with the table."""
    return max(spark.sparkContext.defaultParallelism, rows // ROWS_PER_TASK + 1)


def _versioned_writer(output: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/{BATCH}={batch_id}")

    return write


def start_batches(rows: DataFrame, mode: str, writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    stream = rows.writeStream.outputMode(mode).foreachBatch(writer).option("checkpointLocation", checkpoint)
    stream = stream.trigger(availableNow=True) if available_now else stream.trigger(processingTime="1 minute")
    return stream.start()


def _newest(spark: SparkSession, output: str, key: list[str], values: list[str], schema: str) -> DataFrame:
    stored = read_or_empty(spark, output, schema)
    newest = stored.groupBy(*key).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return newest.select(*key, *[F.col(f"_v.{v}").alias(v) for v in values])


# Search counts per renter, and the audience that follows from them.


def start_search_counts(
    activity: DataFrame, output: str, checkpoint: str, search_event: str = "search", available_now: bool = True
) -> StreamingQuery:
    """Store each batch's searches per renter and UTC day, and its events by day with their exact times.

    A window is then whole days and one day that it begins in.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        searched = (F.col("event_type") == F.lit(search_event)).alias("searched")
        rows = batch.where(F.col("event_timestamp").isNotNull()).select("renter_id", "event_timestamp", searched, utc_date("event_timestamp").alias("event_date"))
        days = rows.groupBy("renter_id", "event_date").agg(F.count_if("searched").alias("searches"))
        days.write.mode("overwrite").parquet(f"{output}/days/{BATCH}={batch_id}")
        rows.hint("rebalance", F.col("event_date")).write.mode("overwrite").partitionBy("event_date").parquet(f"{output}/events/{BATCH}={batch_id}")

    return start_batches(activity, "append", write, checkpoint, available_now)


def current_search_counts(spark: SparkSession, output: str, run_ts: dt.datetime, lookback_days: int = 90) -> DataFrame:
    """Every renter's searches since ``T - lookback``: the stored days after that moment, and the events of its own day."""
    since = run_ts - dt.timedelta(days=lookback_days)
    first_day = F.lit(since.date())
    days = read_or_empty(spark, f"{output}/days", f"renter_id string, event_date date, searches bigint, {BATCH} bigint")
    events = read_or_empty(spark, f"{output}/events", f"renter_id string, event_timestamp timestamp, searched boolean, {BATCH} bigint, event_date date")
    edge = events.where((F.col("event_date") == first_day) & (F.col("event_timestamp") >= F.lit(since)))
    counts = days.where(F.col("event_date") > first_day).select("renter_id", "searches")
    counts = counts.unionByName(edge.select("renter_id", F.coalesce(F.col("searched").cast("long"), F.lit(0)).alias("searches")))
    return counts.groupBy("renter_id").agg(F.sum("searches").alias("search_count"))


def audience_from_counts(
    profiles: DataFrame, counts: DataFrame, suppression: DataFrame, run_ts: dt.datetime, rules: SegmentRules = SegmentRules()
) -> DataFrame:
    """The audience at T from maintained search counts and the current profile and suppression tables.

    Renters enter and leave with their counts and with time: every rule is
    applied at T, whichever T the stream last ran for.
    """
    eligible = profiles.where(
        P.dormant(run_ts, rules.dormant_days)
        & P.has_status(rules.status)
        & P.has_phone()
        & P.consents(rules.consent_column)
        & P.dnd_clear(run_ts)
    )
    searching = counts.where(F.col("renter_id").isNotNull() & P.min_searches(rules.min_searches))
    qualifying = eligible.join(searching, "renter_id", "inner").join(S.suppressed_ids(suppression), "renter_id", "left_anti")
    return S.project_audience(qualifying, run_ts.date()).drop("run_date")


# Hourly event counts with exact distinct renters.


def start_hourly_counts(activity: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Store each batch's events per (hour, event type, renter); late rows land in their own hour."""

    def write(batch: DataFrame, batch_id: int) -> None:
        partial = (
            batch.where(F.col("event_timestamp").isNotNull())
            .groupBy(utc_hour("event_timestamp").alias("window_start"), "event_type", "renter_id")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        partial.write.mode("overwrite").parquet(f"{output}/{BATCH}={batch_id}")

    return start_batches(activity, "append", write, checkpoint, available_now)


def current_hourly_counts(spark: SparkSession, output: str) -> DataFrame:
    """Events and distinct renters per hour and event type over all stored batches."""
    stored = read_or_empty(
        spark, output, f"window_start timestamp, event_type string, renter_id string, n bigint, {BATCH} bigint"
    )
    return stored.groupBy("window_start", "event_type").agg(
        F.sum("n").cast("long").alias("events"), F.countDistinct("renter_id").alias("renters")
    )


# Deduplicated activity.


def start_activity_dedup(activity: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append first copies of activity rows to the stored table, partitioned by UTC event date.

    The batch and the stored rows are dealt out together by date and a hash of
    the whole row, to more tasks the more rows there are, so what a task holds
    doesn't grow with the table. There one aggregate (all six columns, NULL
    equal to NULL) leaves a row of each kind that isn't stored yet. The stored
    side is filtered to the batch's own event dates, a list bounded by the
    calendar, so only those date partitions are opened. Replaying a batch finds
    its rows stored already.
    """
    spark = activity.sparkSession

    def rows_by_day(rows: DataFrame) -> Counter:
        return Counter({r.event_date: r["count"] for r in rows.groupBy("event_date").count().collect()})

    def write(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.withColumn("event_date", utc_date("event_timestamp"))
        days = rows_by_day(arrived)
        known = [d for d in days if d is not None]
        touched = F.col("event_date").isin(*known) if known else F.lit(False)
        if len(known) < len(days):
            touched = touched | F.col("event_date").isNull()
        stored = read_or_empty(spark, table, STORED_ACTIVITY).where(touched)
        days += rows_by_day(stored)
        shares = max(days.values(), default=0) // ROWS_PER_SHARE + 1
        both = arrived.withColumn("_stored", F.lit(False)).unionByName(stored.withColumn("_stored", F.lit(True)))
        both = both.withColumn("_share", F.pmod(F.xxhash64(*ACTIVITY_COLUMNS), F.lit(shares)))
        dealt = both.repartition(tasks_for(spark, sum(days.values())), "event_date", "_share")
        first = dealt.groupBy(*ACTIVITY_COLUMNS, "event_date", "_share").agg(F.bool_or("_stored").alias("_stored")).where(~F.col("_stored"))
        first.drop("_share", "_stored").write.mode("append").partitionBy("event_date").parquet(table)

    return start_batches(activity, "append", write, checkpoint, available_now)


def stored_activity(spark: SparkSession, table: str) -> DataFrame:
    return read_or_empty(spark, table, TABLES["renter_activity"]).select(*ACTIVITY_COLUMNS)


# Suppression index.


def start_suppression_index(suppression: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Upsert each listed renter's row as suppression rows arrive."""
    index = suppression.where(F.col("renter_id").isNotNull()).groupBy("renter_id").agg(
        F.count(F.lit(1)).alias("list_rows"),
        F.collect_set("suppression_reason").alias("reasons"),
        F.min("suppressed_at").alias("first_suppressed_at"),
        F.max("suppressed_at").alias("last_suppressed_at"),
    )
    return start_batches(index, "update", _versioned_writer(output), checkpoint, available_now)


def current_suppression_index(spark: SparkSession, output: str) -> DataFrame:
    values = ["list_rows", "reasons", "first_suppressed_at", "last_suppressed_at"]
    schema = (
        "renter_id string, list_rows bigint, reasons array<string>, first_suppressed_at timestamp, "
        f"last_suppressed_at timestamp, {BATCH} bigint"
    )
    newest = _newest(spark, output, ["renter_id"], values, schema)
    return newest.withColumn("reasons", F.sort_array("reasons"))


# Live delivery totals.


def start_ledger_totals(ledger: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running per-run totals; a re-appended batch row is dropped by streaming deduplication on the batch key.

    Every batch key seen stays in state, so a re-append is dropped and a
    genuine row counts however late either comes.
    """
    n = L.recipient_count()
    sent = F.col("outcome") == F.lit("SENT")
    unique = ledger.dropDuplicates(L.BATCH_KEY)
    totals = (
        unique.groupBy(*L.RUN_KEY)
        .agg(
            F.count(F.lit(1)).alias("batches"),
            F.coalesce(F.sum(F.when(sent, n)), F.lit(0)).cast("long").alias("total_sent"),
            F.coalesce(F.sum(F.when(~sent, n)), F.lit(0)).cast("long").alias("total_failed"),
            F.coalesce(F.sum(F.when(sent, F.coalesce(F.col("provider_skipped"), F.lit(0)))), F.lit(0))
            .cast("long")
            .alias("total_skipped"),
        )
    )
    return start_batches(totals, "update", _versioned_writer(output), checkpoint, available_now)


def current_ledger_totals(spark: SparkSession, output: str) -> DataFrame:
    schema = (
        "campaign_id string, run_date date, run_id string, batches bigint, total_sent bigint, total_failed bigint, "
        f"total_skipped bigint, {BATCH} bigint"
    )
    return _newest(spark, output, L.RUN_KEY, ["batches", "total_sent", "total_failed", "total_skipped"], schema)
