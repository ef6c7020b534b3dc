"""Choosing the likeliest renters when not everyone can be sent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audience_engine.functions.scalars import PROB
from audience_engine.sources.tables import stored

STEPS = 1000
NEVER_SCORED = -1


def best_within_groups(rows: DataFrame, group: str, least: dict[str, int], job: str) -> DataFrame:
    """The first ``least[g]`` rows of each group by falling probability (NULL last), then by renter id.

    No group is sorted as a whole. A histogram of the probabilities, at most
    ``STEPS + 2`` counts a group, shows which steps are wholly in and in which
    one the limit falls. Only that step is ordered, by a range sort that spreads
    over many tasks.
    """
    spark = rows.sparkSession
    step = F.coalesce(F.floor(F.col(PROB) * STEPS), F.lit(NEVER_SCORED))
    stepped = stored(rows.withColumn("_step", step), job)
    limits = spark.createDataFrame(sorted(least.items()), f"{group} string, _limit long")
    above = Window.partitionBy(group).orderBy(F.desc("_step")).rowsBetween(Window.unboundedPreceding, -1)
    counts = stepped.groupBy(group, "_step").count().withColumn("_above", F.coalesce(F.sum("count").over(above), F.lit(0)))
    open_steps = counts.join(limits, group).where(F.col("_above") < F.col("_limit")).select(group, "_step", (F.col("_limit") - F.col("_above")).alias("_room"), "count")
    held = stepped.join(F.broadcast(open_steps), [group, "_step"])  # a row for each group and step
    whole = held.where(F.col("count") <= F.col("_room"))

    edge = held.where(F.col("count") > F.col("_room"))
    order = [group, F.desc_nulls_last(PROB), "renter_id"]
    place = F.monotonically_increasing_id()
    sorted_rows = edge.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(sorted_rows.withColumn("_part", F.shiftright(place, 33)).withColumn("_place", place), job)
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(group, "_part").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    parts = parts.select(group, "_part", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    first = placed.join(F.broadcast(parts), [group, "_part"]).where(F.col("_place") + F.col("_shift") < F.col("_room"))  # a row for each group and task
    return whole.select(*rows.columns).unionByName(first.select(*rows.columns))


def budgeted_audience(scored: DataFrame, budget: int, bucket_cap: int, job: str = "budgeted_audience") -> DataFrame:
    """The likeliest renters of a scored audience: at most ``budget`` in all and ``bucket_cap`` in each score bucket.

    Goes down the renters by probability (unscored last, then by id) and leaves
    out those whose bucket is full. That is the same as taking each bucket's
    first ``bucket_cap`` renters and then the first ``budget`` of these. A renter
    with several profile rows counts once.
    """
    renters = scored.where(F.col("renter_id").isNotNull()).groupBy("renter_id").agg(F.max(PROB).alias(PROB), F.first("score_bucket").alias("score_bucket"))
    buckets = [r["score_bucket"] for r in renters.select("score_bucket").distinct().collect()]  # three at most
    capped = best_within_groups(renters, "score_bucket", {b: bucket_cap for b in buckets}, job)
    chosen = best_within_groups(capped.withColumn("_all", F.lit("all")), "_all", {"all": budget}, job)
    return chosen.select("renter_id", PROB, "score_bucket")
