"""Renters who enter the audience because time passes, without any new event.

A renter enters once its last login lies long enough back and its
do-not-disturb date is over, if it still has enough recent searches then. All
of that can be told in advance from its latest searches, so the stream keeps
only these, and no renter needs an event or a timer to be announced: each
announcement takes the entries whose time came since the one before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from audience_engine.functions import predicates as P
from audience_engine.operators.segment import suppressed_ids
from audience_engine.rules import SegmentRules
from audience_engine.sources.tables import read_or_empty
from audience_engine.streaming.incremental import BATCH, start_batches

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
LOG = "since string, reached timestamp"
ENTRIES = "renter_id string, eligible_after timestamp, eligible_until timestamp"


def latest_searches(searches: DataFrame, count: int) -> DataFrame:
    """The latest ``count`` searches of each renter, repeats counted, with their ``place`` from 1.

    Spark keeps only that many per renter and task before it shuffles.
    """
    order = Window.partitionBy("renter_id").orderBy(F.desc("event_timestamp"))
    return searches.select("renter_id", "event_timestamp").withColumn("place", F.row_number().over(order)).where(F.col("place") <= count)


def start_latest_searches(activity: DataFrame, output: str, checkpoint: str, rules: SegmentRules = SegmentRules(), available_now: bool = True) -> StreamingQuery:
    """Store the latest searches in each batch, as many as the audience rules ask for."""

    def write(batch: DataFrame, batch_id: int) -> None:
        searches = batch.where((F.col("event_type") == F.lit(rules.search_event)) & F.col("renter_id").isNotNull() & F.col("event_timestamp").isNotNull())
        latest_searches(searches, rules.min_searches).drop("place").write.mode("overwrite").parquet(f"{output}/{BATCH}={batch_id}")

    return start_batches(activity, "append", write, checkpoint, available_now)


def audience_entries(spark: SparkSession, output: str, profiles: DataFrame, suppression: DataFrame, after: dt.datetime, until: dt.datetime, rules: SegmentRules = SegmentRules()) -> DataFrame:
    """Renters outside the audience at ``after`` who are in it at some moment after that and up to ``until``.

    ``eligible_after`` is the moment right after which they first are, and
    ``eligible_until`` the last one at which their searches still suffice.
    """
    stored = read_or_empty(spark, output, f"renter_id string, event_timestamp timestamp, {BATCH} bigint")
    deciding = latest_searches(stored, rules.min_searches).where(F.col("place") == rules.min_searches)
    lasting = deciding.select("renter_id", (F.col("event_timestamp") + F.expr(f"interval {24 * rules.lookback_days} hours")).alias("eligible_until"))
    able = profiles.where(P.has_status(rules.status) & P.has_phone() & P.consents(rules.consent_column) & F.col("last_login").isNotNull() & F.col("renter_id").isNotNull())
    begins = F.greatest(F.col("last_login") + F.expr(f"interval {24 * rules.dormant_days} hours"), "dnd_until")
    first = able.groupBy("renter_id").agg(F.min(begins).alias("eligible_after")).where((F.col("eligible_after") >= F.lit(after)) & (F.col("eligible_after") < F.lit(until)))
    entering = first.join(lasting, "renter_id").where("eligible_after < eligible_until")
    return entering.join(suppressed_ids(suppression), "renter_id", "left_anti").select("renter_id", "eligible_after", "eligible_until")


def announce_entries(spark: SparkSession, output: str, announced: str, profiles: DataFrame, suppression: DataFrame, start: dt.datetime, now: dt.datetime, rules: SegmentRules = SegmentRules()) -> DataFrame:
    """Store the entries whose time came since the last announcement (the first one begins at ``start``) and return them.

    Each announcement is a folder named by the moment it begins at, and counts
    once the log has it. One that was stopped before is replaced by the next,
    which begins at the same moment: no entry is lost or repeated.
    """
    reached = _log(spark, announced).agg(F.max(F.unix_micros("reached"))).first()[0]
    since = start if reached is None else EPOCH + dt.timedelta(microseconds=reached)
    key = since.strftime("%Y%m%dT%H%M%S.%f")
    path = f"{announced}/entries/since={key}"
    audience_entries(spark, output, profiles, suppression, since, now, rules).write.mode("overwrite").parquet(path)
    spark.createDataFrame([(key, now)], LOG).write.mode("append").parquet(f"{announced}/log")
    return spark.read.schema(ENTRIES).parquet(path)


def _log(spark: SparkSession, announced: str) -> DataFrame:
    return read_or_empty(spark, f"{announced}/log", LOG)


def announced_entries(spark: SparkSession, announced: str) -> DataFrame:
    """All entries announced so far."""
    entries = read_or_empty(spark, f"{announced}/entries", f"{ENTRIES}, since string")
    return entries.join(_log(spark, announced), "since", "left_semi").select("renter_id", "eligible_after", "eligible_until")
