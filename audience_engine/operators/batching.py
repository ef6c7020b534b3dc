"""Cutting an audience into provider batches.

A *lane* is one independent sequence of provider calls. Each renter is
hashed into a lane (the first 8 hex digits of the MD5 of its id, as an
unsigned number, modulo the lane count), and within a lane the renters are
numbered in ``renter_id`` order and cut into batches of ``size``.

Numbering is distributed, so no task ever holds a whole lane: recipients are
range-partitioned by (lane, renter_id) and sorted within each partition; a
row's position inside its partition comes from
``monotonically_increasing_id``; the rows before each (partition, lane) are
summed from a table of one count per (partition, lane), whose size is bounded
by partitions x lanes and not by the audience; the rank is that offset plus
the position. Only the batch arrays (at most ``size`` recipients) are
gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audience_engine.session import new_run_folder
from audience_engine.sources.schemas import RECIPIENT

RECIPIENT_FIELDS = RECIPIENT.fieldNames()


def lane_of(renter_id: Column, lanes: int) -> Column:
    """Lane of a renter: the first 8 hex digits of ``md5(renter_id)`` modulo ``lanes``."""
    if lanes == 1:
        return F.lit(0)
    head = F.conv(F.substring(F.md5(renter_id), 1, 8), 16, 10).cast("long")
    return (head % F.lit(lanes)).cast("int")


def unique_recipients(audience: DataFrame) -> DataFrame:
    """One recipient per distinct renter id, with the fields of one of its rows.

    The least row (by all six fields) is taken, so the choice is the same on
    every run; the aggregate combines map-side, so repeated rows of a renter
    never meet in one task.
    """
    rows = audience.where(F.col("renter_id").isNotNull())
    best = rows.groupBy("renter_id").agg(F.min(F.struct(*RECIPIENT_FIELDS)).alias("_r"))
    return best.select(*[F.col(f"_r.{c}").alias(c) for c in RECIPIENT_FIELDS])


def _rank_within_lane(recipients: DataFrame, partitions: int | None) -> DataFrame:
    """Add ``_rank`` (0-based, by ``renter_id`` within ``lane``) without a per-lane window.

    Range boundaries come from sampling and positions from partition order,
    so the positioned rows are computed once and written to a run folder
    under the shared work root; the span counts and the join then read the
    same numbering.
    """
    spark = recipients.sparkSession
    counts = [partitions] if partitions else []
    ordered = recipients.repartitionByRange(*counts, "lane", "renter_id").sortWithinPartitions("lane", "renter_id")
    mid = F.monotonically_increasing_id()
    positions = ordered.select("*", F.shiftright(mid, 33).alias("_part"), (mid.bitwiseAND(F.lit((1 << 33) - 1))).alias("_pos"))
    folder = f"{new_run_folder(spark, 'batching')}/positions"
    positions.write.parquet(folder)
    placed = spark.read.parquet(folder)
    spans = placed.groupBy("_part", "lane").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("lane").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.select("_part", "lane", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = placed.join(F.broadcast(offsets), ["_part", "lane"])
    return ranked.withColumn("_rank", F.col("_offset") + F.col("_pos") - F.col("_first")).drop("_part", "_pos", "_first", "_offset")


def assign_batches(audience: DataFrame, size: int = 100, lanes: int = 1, partitions: int | None = None) -> DataFrame:
    """Batches of at most ``size`` recipients per lane: lane, batch_no, counts, bounds and recipients.

    Every lane has ``ceil(recipients / size)`` batches, numbered from 0 in
    ``renter_id`` order; each renter is in exactly one batch. The broadcast
    offsets table has at most ``partitions x lanes`` rows; without
    ``partitions`` the range shuffle uses the session's shuffle partitions and
    adaptive execution may merge adjacent ranges, which keeps the order
    intact. Callers that use the
    batches more than once should write them first, as ``send_audience``
    does, so every use sees the same numbering.
    """
    if size < 1 or lanes < 1:
        raise ValueError("size and lanes must be positive")
    recipients = unique_recipients(audience).withColumn("lane", lane_of(F.col("renter_id"), lanes).cast("int"))
    ranked = _rank_within_lane(recipients, partitions)
    numbered = ranked.withColumn("batch_no", F.floor(F.col("_rank") / F.lit(size)).cast("long"))
    batches = numbered.groupBy("lane", "batch_no").agg(
        F.count(F.lit(1)).alias("n_recipients"),
        F.min("renter_id").alias("first_renter_id"),
        F.max("renter_id").alias("last_renter_id"),
        F.sort_array(F.collect_list(F.struct(*RECIPIENT_FIELDS))).alias("recipients"),
    )
    return batches.select(
        F.col("lane").cast("int"), "batch_no", "n_recipients", "first_renter_id", "last_renter_id", "recipients"
    )
