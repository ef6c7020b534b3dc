"""Model scores: the newest score per renter, buckets, freshness and score reports.

The newest score is chosen with an aggregate, ``max(struct(scored_at,
probability, model_version))``. Struct ordering compares the fields in turn
with NULL lowest, which is exactly the tie rule (newest time, then higher
probability, then greater version), and an aggregate combines partially on
each map task, so a renter (or the NULL id) with very many scores never puts
all of them into one task the way a ``row_number`` window would.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_engine.functions import predicates as P
from audience_engine.functions.scalars import PROB, score_bucket
from audience_engine.functions.time import timestamp_sub, utc_date
from audience_engine.rules import ScoreRules, as_date

CONVERSION_EVENTS = ("application_start", "lease_signed")


def latest_score(scores: DataFrame, run_ts: dt.datetime, rules: ScoreRules = ScoreRules()) -> DataFrame:
    """Each renter's newest score since ``T - lookback`` (no upper bound); NULL ids form one row."""
    recent = scores.where(P.in_lookback("scored_at", run_ts, rules.lookback_days))
    best = recent.groupBy("renter_id").agg(F.max(F.struct("scored_at", PROB, "model_version")).alias("_best"))
    return best.select("renter_id", F.col(f"_best.{PROB}").alias(PROB), "_best.model_version", "_best.scored_at")


def scored_audience(audience: DataFrame, latest: DataFrame, rules: ScoreRules = ScoreRules()) -> DataFrame:
    """Every audience row with its renter's newest score and bucket; scores never add or remove rows."""
    scores = latest.where(F.col("renter_id").isNotNull()).select("renter_id", PROB, "model_version")
    joined = audience.join(scores, "renter_id", "left")
    return joined.select(
        "renter_id",
        "email",
        "phone",
        "last_login",
        "search_count",
        "days_since_login",
        PROB,
        "model_version",
        score_bucket(PROB, rules).alias("score_bucket"),
    )


def audience_bucket_summary(scored: DataFrame) -> DataFrame:
    """Rows, scored rows and mean probability and searches per (bucket, model version)."""
    return scored.groupBy("score_bucket", "model_version").agg(
        F.count(F.lit(1)).alias("audience_rows"),
        F.count(PROB).alias("scored_rows"),
        F.avg(PROB).alias("avg_probability"),
        F.avg("search_count").alias("avg_search_count"),
    )


def fresh_scores(scores: DataFrame, run_date: dt.date, now: dt.datetime, rules: ScoreRules = ScoreRules()) -> DataFrame:
    """Score rows made on ``D`` and no older than ``now - fresh_hours``."""
    d = as_date(run_date)
    return scores.where((utc_date("scored_at") == F.lit(d)) & (F.col("scored_at") >= timestamp_sub(now, hours=rules.fresh_hours)))


def score_gate(
    audience: DataFrame,
    scores: DataFrame,
    run_date: dt.date,
    now: dt.datetime,
    min_coverage: float,
    rules: ScoreRules = ScoreRules(),
) -> DataFrame:
    """One row: are today's scores fresh and do they cover enough of the audience?

    Audience rows (marked with whether their renter has a fresh score) and
    fresh score rows are stacked and counted by one global aggregate.
    """
    fresh = fresh_scores(scores, run_date, now, rules)
    fresh_ids = fresh.where(F.col("renter_id").isNotNull()).select("renter_id").distinct().withColumn("_fresh", F.lit(True))
    marked = audience.select("renter_id").join(fresh_ids, "renter_id", "left").select(
        F.lit("audience").alias("_kind"), F.coalesce(F.col("_fresh"), F.lit(False)).alias("_fresh")
    )
    stacked = marked.unionByName(fresh.select(F.lit("score").alias("_kind"), F.lit(False).alias("_fresh")))
    counts = stacked.agg(
        F.count_if(F.col("_kind") == "score").alias("fresh_rows"),
        F.count_if(F.col("_kind") == "audience").alias("total"),
        F.count_if((F.col("_kind") == "audience") & F.col("_fresh")).alias("scored"),
    )
    coverage = F.try_divide(F.col("scored").cast("double"), F.col("total").cast("double"))
    with_cov = counts.withColumn("coverage", coverage)
    passed = (F.col("fresh_rows") > 0) & F.coalesce(F.col("coverage") >= F.lit(float(min_coverage)), F.lit(False))
    return with_cov.withColumn("passed", passed)


def score_tie_report(scores: DataFrame, run_ts: dt.datetime, rules: ScoreRules = ScoreRules()) -> DataFrame:
    """(renter, scored_at) pairs with more than one distinct (probability, version) value."""
    recent = scores.where(P.in_lookback("scored_at", run_ts, rules.lookback_days))
    groups = recent.groupBy("renter_id", "scored_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(F.struct(PROB, "model_version")).alias("variants"),
        F.sort_array(F.collect_set("model_version")).alias("versions"),
    )
    return groups.where(F.col("variants") >= 2)


def score_freshness_by_model(
    scores: DataFrame, run_ts: dt.datetime, now: dt.datetime | None = None, rules: ScoreRules = ScoreRules()
) -> DataFrame:
    """Per model version: rows, renters, newest score, and fresh, recent and after-run rows."""
    now = now or run_ts
    is_fresh = (utc_date("scored_at") == F.lit(run_ts.date())) & (F.col("scored_at") >= timestamp_sub(now, hours=rules.fresh_hours))
    return scores.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("renter_id").alias("renters"),
        F.max("scored_at").alias("latest_scored_at"),
        F.count_if(is_fresh).alias("fresh_rows"),
        F.count_if(P.in_lookback("scored_at", run_ts, rules.lookback_days)).alias("recent_rows"),
        F.count_if(F.col("scored_at") > F.lit(run_ts)).alias("after_run_rows"),
    )


def score_drift_by_day(scores: DataFrame, rules: ScoreRules = ScoreRules()) -> DataFrame:
    """Per UTC day and model version: rows, NULL probabilities, mean, and HIGH and MEDIUM shares."""
    p = F.col(PROB)
    grouped = scores.groupBy(utc_date("scored_at").alias("score_date"), "model_version").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(p.isNull()).alias("null_probabilities"),
        F.avg(p).alias("mean_probability"),
        F.count(p).alias("_n"),
        F.count_if(p >= F.lit(rules.high)).alias("_high"),
        F.count_if((p >= F.lit(rules.medium)) & (p < F.lit(rules.high))).alias("_medium"),
    )
    n = F.col("_n").cast("double")
    return grouped.select(
        "score_date",
        "model_version",
        "rows",
        "null_probabilities",
        "mean_probability",
        F.try_divide(F.col("_high").cast("double"), n).alias("high_share"),
        F.try_divide(F.col("_medium").cast("double"), n).alias("medium_share"),
    )


def score_calibration(latest: DataFrame, activity: DataFrame, conversions: tuple[str, ...] = CONVERSION_EVENTS) -> DataFrame:
    """Latest probability against later conversion, in tenths of probability.

    A renter converted when it has a conversion event after its score. The
    latest conversion time per renter is enough to decide that, and is a
    partial aggregate, so a renter with a large share of all events adds one
    row per map task to the shuffle.
    """
    scored = latest.where(F.col("renter_id").isNotNull() & F.col(PROB).isNotNull())
    last_conversion = (
        activity.where(F.col("event_type").isin(*conversions) & F.col("renter_id").isNotNull())
        .groupBy("renter_id")
        .agg(F.max("event_timestamp").alias("_last_conversion"))
    )
    joined = scored.join(last_conversion, "renter_id", "left")
    converted = F.coalesce(F.col("_last_conversion") > F.col("scored_at"), F.lit(False))
    binned = joined.select(
        F.least(F.floor(F.col(PROB) * 10), F.lit(9)).cast("int").alias("bin"), F.col(PROB), converted.alias("_converted")
    )
    return binned.groupBy("bin").agg(
        F.count(F.lit(1)).alias("renters"),
        F.avg(PROB).alias("mean_probability"),
        F.count_if("_converted").alias("converted"),
    ).withColumn("converted_share", F.col("converted").cast("double") / F.col("renters").cast("double"))
