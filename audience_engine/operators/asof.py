"""The state of things at a moment: as-of joins of two tables of events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(events: DataFrame, facts: DataFrame, key: str, at: str, known_at: str, ties: list[str], within: dt.timedelta) -> DataFrame:
    """Each event with the newest fact of its key known from ``within`` before it up to that moment, both included.

    ``events`` are distinct rows with ``key`` and the time ``at``; ``facts``
    have ``key``, the time ``known_at`` and the columns ``ties``, in which the
    greatest row wins among equal times (NULL lowest). Events without such a
    fact keep NULLs.

    Events and facts are merged in time order instead of joined pair by pair.
    Time is cut into slots as long as ``within``, and a fact enters its own slot
    and the next, so a key with a long history spreads over many tasks.
    """
    micros = within // dt.timedelta(microseconds=1)
    fact = F.struct(F.col(known_at), *ties)
    best = facts.where(F.col(key).isNotNull() & F.col(known_at).isNotNull()).groupBy(key, known_at).agg(F.max(fact).alias("_fact"))
    slot = lambda time: F.floor(F.unix_micros(time) / micros)
    known = best.select(key, F.col(known_at).alias("_time"), F.explode(F.array(slot(known_at), slot(known_at) + 1)).alias("_slot"), "_fact")
    asked = events.select(key, F.col(at).alias("_time"), slot(at).alias("_slot"), F.struct(*events.columns).alias("_event"))
    merged = asked.unionByName(known, allowMissingColumns=True)
    order = Window.partitionBy(key, "_slot").orderBy("_time", F.col("_event").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = merged.withColumn("_fact", F.last("_fact", ignorenulls=True).over(order)).where(F.col("_event").isNotNull())
    fresh = F.unix_micros(F.col("_time")) - F.unix_micros(F.col(f"_fact.{known_at}")) <= micros
    return carried.select("_event.*", *[F.when(fresh, F.col(f"_fact.{c}")).alias(c) for c in (known_at, *ties)])
