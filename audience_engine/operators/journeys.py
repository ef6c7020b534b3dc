"""Renters' ways from the first search to a signed lease."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

JOURNEY = ("search", "application_start", "lease_signed")
MICROS = dt.timedelta(microseconds=1)


def step_journeys(activity: DataFrame, steps: tuple[str, str, str] = JOURNEY, names: tuple[str, str, str] = ("searched_at", "applied_at", "signed_at"), within: dt.timedelta = dt.timedelta(days=14)) -> DataFrame:
    """For each last step, the latest middle step before it and the latest first step before that, if all lie ``within``.

    Before means strictly earlier. Repeated events count once, other events in
    between don't matter, and several last steps may share earlier ones.

    Only the latest first step before each moment is carried along, so nothing
    grows with the number of possible combinations. Time is cut into slots as
    long as ``within``, and events enter their own slot and the next, so a
    renter with a large part of all activity spreads over many tasks.
    """
    micros = within // MICROS
    first, middle, last = (F.col("event_type") == F.lit(s) for s in steps)
    rows = activity.where(F.col("event_type").isin(*steps) & F.col("renter_id").isNotNull() & F.col("event_timestamp").isNotNull())
    moments = rows.groupBy("renter_id", F.unix_micros("event_timestamp").alias("_at")).agg(*[F.bool_or(c).alias(n) for c, n in zip((first, middle, last), ("_first", "_middle", "_last"))])
    slot = F.floor(F.col("_at") / micros)
    placed = moments.withColumn("_slot", F.explode(F.array(slot, slot + 1)))
    earlier = Window.partitionBy("renter_id", "_slot").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    carried = placed.withColumn("_begun", F.max(F.when(F.col("_first"), F.col("_at"))).over(earlier))
    carried = carried.withColumn("_before", F.max(F.when(F.col("_middle"), F.struct("_at", "_begun"))).over(earlier))
    whole = carried.where(F.col("_last") & (F.col("_slot") == slot) & (F.col("_at") - F.col("_before._begun") <= micros))
    times = zip(names[::-1], ("_at", "_before._at", "_before._begun"))
    return whole.select("renter_id", *[F.timestamp_micros(F.col(c)).alias(n) for n, c in times])
