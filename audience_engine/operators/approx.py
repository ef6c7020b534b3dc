"""Approximate aggregates for dashboards over full history.

Each estimate is a mergeable sketch, so it is computed in one pass with
partial aggregation on every task and a small merge at the end, whatever the
size of a group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_engine.functions.time import utc_date
from audience_engine.operators.activity import search_rows

DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_daily_searchers(activity: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct searching renters per UTC day, with the exact number of searches.

    HLL with 2^14 buckets: about 0.8% relative standard error; small days are
    held as exact hash lists.
    """
    rows = activity.where(
        (F.col("event_type") == F.lit("search")) & F.col("event_timestamp").isNotNull() & F.col("renter_id").isNotNull()
    )
    return rows.groupBy(utc_date("event_timestamp").alias("search_date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("renter_id", lg_config_k)).cast("long").alias("searchers_estimate"),
        F.count(F.lit(1)).alias("searches"),
    )


def approx_score_quantiles(scores: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Deciles of predicted probability per model version, with the exact number of values.

    ``percentile_approx`` returns values from the data whose rank is within
    ``n / accuracy`` of the exact one.
    """
    p = "predicted_conversion_probability"
    rows = scores.where(F.col(p).isNotNull())
    grouped = rows.groupBy("model_version").agg(
        F.percentile_approx(p, DECILES, accuracy).alias("_values"), F.count(F.lit(1)).alias("rows")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in DECILES]).alias("q"), F.col("_values").alias("value"))
    return grouped.select("model_version", F.inline(pairs), "rows").select("model_version", "q", "value", "rows")


def approx_top_properties(activity: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Properties drawing at least ``min_share`` of all searches, with their search counts.

    Counts per property are a partial aggregate (a heavily searched property
    is one row per task), and the total is a scalar subquery over the same
    counts, so the activity table is scanned once.
    """
    counts = search_rows(activity).groupBy("property_id").agg(F.count(F.lit(1)).alias("searches_estimate"))
    total = counts.select(F.sum("searches_estimate")).scalar()
    return counts.where(F.col("searches_estimate") >= F.lit(min_share) * total)


def daily_searcher_sketches(activity: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """One HLL sketch of searching renters per UTC day, to store once and merge for any range.

    A dashboard asking for distinct searchers over a week or a year then
    unions stored day sketches instead of rescanning the activity history.
    """
    rows = activity.where(
        (F.col("event_type") == F.lit("search")) & F.col("event_timestamp").isNotNull() & F.col("renter_id").isNotNull()
    )
    return rows.groupBy(utc_date("event_timestamp").alias("search_date")).agg(
        F.hll_sketch_agg("renter_id", lg_config_k).alias("searchers_sketch"), F.count(F.lit(1)).alias("searches")
    )


def searchers_over_ranges(sketches: DataFrame, ranges: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Estimated distinct searchers and exact searches per range of dates, both ends included, from stored day sketches.

    Each range is spelled out as its dates and meets the sketches on the date.
    Days may be stored in several parts, so late events add a part to their day.
    """
    asked = sketches.sparkSession.createDataFrame(sorted(set(ranges)), "from_date date, to_date date")
    days = asked.select("from_date", "to_date", F.explode(F.sequence("from_date", "to_date")).alias("search_date"))
    return days.join(sketches, "search_date", "left").groupBy("from_date", "to_date").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("searchers_sketch")), F.lit(0)).cast("long").alias("searchers_estimate"),
        F.coalesce(F.sum("searches"), F.lit(0)).cast("long").alias("searches"),
    )


def daily_audience_sketches(stage: DataFrame, lg_entries: int = 15) -> DataFrame:
    """One theta sketch of the staged renters per run date, to compare audiences without the stage.

    Theta sketches can be united, intersected and subtracted. With 2^15 entries
    an audience of up to that many renters is held exactly; beyond it the
    relative standard error is about 0.6%.
    """
    rows = stage.where(F.col("renter_id").isNotNull())
    return rows.groupBy("run_date").agg(F.theta_sketch_agg("renter_id", lg_entries).alias("audience_sketch"))


def audience_overlap(sketches: DataFrame, pairs: list[tuple[dt.date, dt.date, dt.date, dt.date]], lg_entries: int = 15) -> DataFrame:
    """For pairs of date ranges A and B (ends included), the estimated renters in both audiences, only in A's and only in B's."""
    names = ["from_a", "to_a", "from_b", "to_b"]
    asked = sketches.sparkSession.createDataFrame(sorted(set(pairs)), ", ".join(f"{n} date" for n in names))
    sides = F.inline(F.array(*[F.struct(F.lit(x).alias("side"), F.sequence(f"from_{x}", f"to_{x}").alias("days")) for x in "ab"]))
    days = asked.select(*names, sides).select(*names, "side", F.explode("days").alias("run_date"))
    side = lambda x: F.theta_union_agg(F.when(F.col("side") == x, F.col("audience_sketch")), lg_entries).alias(x)
    united = days.join(sketches, "run_date", "left").groupBy(*names).agg(side("a"), side("b"))
    count = lambda sketch, name: F.theta_sketch_estimate(sketch).cast("long").alias(name)
    return united.select(*names, count(F.theta_intersection("a", "b"), "in_both"), count(F.theta_difference("a", "b"), "only_a"), count(F.theta_difference("b", "a"), "only_b"))


def daily_latency_sketches(batches: DataFrame, k: int = 1600) -> DataFrame:
    """One KLL sketch of batch durations (``seconds``) per campaign and run date, with the exact number of batches.

    With ``k`` of 1600 a merged sketch gives ranks to about 0.2% of all batches.
    """
    return batches.groupBy("campaign_id", "run_date").agg(F.kll_sketch_agg_double("seconds", k).alias("latency_sketch"), F.count(F.lit(1)).alias("batches"))


def latency_over_ranges(sketches: DataFrame, ranges: list[tuple[dt.date, dt.date]], quantiles: tuple[float, ...] = (0.5, 0.95, 0.99)) -> DataFrame:
    """Latency quantiles of each campaign over ranges of run dates (ends included), merged from stored day sketches."""
    asked = sketches.sparkSession.createDataFrame(sorted(set(ranges)), "from_date date, to_date date")
    days = asked.select("from_date", "to_date", F.explode(F.sequence("from_date", "to_date")).alias("run_date"))
    merged = days.join(sketches, "run_date").groupBy("from_date", "to_date", "campaign_id").agg(F.kll_merge_agg_double("latency_sketch").alias("_sketch"), F.sum("batches").alias("batches"))
    found = F.inline(F.array(*[F.struct(F.lit(q).alias("q"), "batches", F.kll_sketch_get_quantile_double("_sketch", F.lit(q)).alias("seconds")) for q in quantiles]))
    return merged.select("from_date", "to_date", "campaign_id", found)
