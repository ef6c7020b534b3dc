"""The send-propensity model: who is likely to start an application or sign a lease soon.

Features are per-renter aggregates of activity before a cutoff plus profile
state; the label is a conversion event (application start or lease signed)
within ``horizon_days`` after the cutoff. The model is trained at
``T - horizon`` on what happened up to ``T`` and then scores every profiled
renter with features as of ``T``, giving one new score row per renter in the
score table's schema. Training is Spark MLlib logistic regression, so
features, gradients and scoring all stay on the executors.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_engine.functions.time import utc_date
from audience_engine.operators.scoring import CONVERSION_EVENTS, PROB

FEATURES = [
    "events_90d",
    "searches_90d",
    "searches_14d",
    "applications_90d",
    "leases_90d",
    "active_days_90d",
    "log_days_since_event",
    "no_event",
    "log_days_since_login",
    "no_login",
    "is_churned",
    "sms_consent",
]


@dataclass(frozen=True)
class ModelSettings:
    horizon_days: int = 14
    lookback_days: int = 90
    reg_param: float = 0.01
    max_iter: int = 50
    holdout_share: float = 0.2


def renter_features(profiles: DataFrame, activity: DataFrame, cutoff: dt.datetime, lookback_days: int = 90) -> DataFrame:
    """One feature row per profiled renter from events in ``[cutoff - lookback, cutoff)``.

    Profiles keep only the latest login; one on or after the cutoff says
    nothing about the time before it and counts as unknown.
    """
    start = cutoff - dt.timedelta(days=lookback_days)
    recent = cutoff - dt.timedelta(days=14)
    et, ts = F.col("event_type"), F.col("event_timestamp")
    window = activity.where((ts >= F.lit(start)) & (ts < F.lit(cutoff)) & F.col("renter_id").isNotNull())
    per_renter = window.groupBy("renter_id").agg(
        F.count(F.lit(1)).alias("events_90d"),
        F.count_if(et == F.lit("search")).alias("searches_90d"),
        F.count_if((et == F.lit("search")) & (ts >= F.lit(recent))).alias("searches_14d"),
        F.count_if(et == F.lit("application_start")).alias("applications_90d"),
        F.count_if(et == F.lit("lease_signed")).alias("leases_90d"),
        F.approx_count_distinct(utc_date(ts)).alias("active_days_90d"),
        F.max(ts).alias("_last_event"),
    )
    people = profiles.where(F.col("renter_id").isNotNull()).groupBy("renter_id").agg(
        F.max(F.when(F.col("last_login") < F.lit(cutoff), F.col("last_login"))).alias("_last_login"),
        F.max((F.col("subscription_status") == F.lit("churned")).cast("int")).alias("is_churned"),
        F.max(F.coalesce(F.col("sms_consent"), F.lit(False)).cast("int")).alias("sms_consent"),
    )
    joined = people.join(per_renter, "renter_id", "left")
    cut_secs = F.lit(int(cutoff.timestamp()))

    def days_since(c: str) -> F.Column:
        return F.coalesce(F.log1p((cut_secs - F.unix_seconds(F.col(c))) / F.lit(86_400.0)), F.lit(0.0))

    return joined.select(
        "renter_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in FEATURES[:6]],
        days_since("_last_event").alias("log_days_since_event"),
        F.col("_last_event").isNull().cast("double").alias("no_event"),
        days_since("_last_login").alias("log_days_since_login"),
        F.col("_last_login").isNull().cast("double").alias("no_login"),
        F.coalesce(F.col("is_churned"), F.lit(0)).cast("double").alias("is_churned"),
        F.coalesce(F.col("sms_consent"), F.lit(0)).cast("double").alias("sms_consent"),
    )


def conversion_labels(activity: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Renters with a conversion event in ``[start, end)``, labelled 1."""
    rows = activity.where(
        F.col("event_type").isin(*CONVERSION_EVENTS)
        & (F.col("event_timestamp") >= F.lit(start))
        & (F.col("event_timestamp") < F.lit(end))
        & F.col("renter_id").isNotNull()
    )
    return rows.select("renter_id").distinct().withColumn("label", F.lit(1.0))


def training_set(profiles: DataFrame, activity: DataFrame, run_ts: dt.datetime, settings: ModelSettings = ModelSettings()) -> DataFrame:
    cutoff = run_ts - dt.timedelta(days=settings.horizon_days)
    features = renter_features(profiles, activity, cutoff, settings.lookback_days)
    labels = conversion_labels(activity, cutoff, run_ts)
    labelled = features.join(labels, "renter_id", "left").fillna({"label": 0.0})
    return labelled.withColumn("_holdout", (F.abs(F.xxhash64("renter_id")) % 1000) < F.lit(int(settings.holdout_share * 1000)))


def fit(train: DataFrame, settings: ModelSettings = ModelSettings()) -> PipelineModel:
    """Fit the model on the rows outside the hold-out."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=settings.reg_param, maxIter=settings.max_iter)
    return Pipeline(stages=[assembler, lr]).fit(train.where(~F.col("_holdout")))


def holdout_auc(model: PipelineModel, train: DataFrame) -> float:
    """Area under the ROC curve on the held-out renters."""
    scored = model.transform(train.where(F.col("_holdout")))
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)


def score_renters(
    model: PipelineModel, profiles: DataFrame, activity: DataFrame, run_ts: dt.datetime, model_version: str, lookback_days: int = 90
) -> DataFrame:
    """A new score version: one row per profiled renter, probability to 4 decimals, scored at ``T``."""
    scored = model.transform(renter_features(profiles, activity, run_ts, lookback_days))
    p = F.round(vector_to_array("probability")[1], 4)
    return scored.select("renter_id", p.alias(PROB), F.lit(model_version).alias("model_version"), F.lit(run_ts).alias("scored_at"))
