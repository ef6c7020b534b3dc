"""Training and publishing the send-propensity model."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from audience_engine.operators import propensity as M
from audience_engine.plans.common import Tables
from audience_engine.rules import DEFAULT_RUN_TS, RunContext
from audience_engine.session import new_run_folder
from audience_engine.sources.schemas import RENTER_SEND_SCORES

log = logging.getLogger(__name__)


def send_propensity_model(
    spark: SparkSession,
    tables_dir: str,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    model_version: str | None = None,
    output: str | None = None,
    settings: M.ModelSettings = M.ModelSettings(),
    publish_path: str | None = None,
) -> DataFrame:
    """Train on the two weeks before the run, score every renter at the run, and write the new score version.

    The training set is written once to the run folder, so fitting (many
    passes) and evaluation read a fixed table. The fitted model and the new
    scores are written next to it; the hold-out AUC is logged and saved with
    the model. With ``publish_path`` the new version is also appended to that
    score table, where ``latest_score`` picks it up. Returns the new scores as
    written.
    """
    t = Tables(spark, tables_dir)
    ctx = RunContext.at(run_ts)
    out = output or new_run_folder(spark, "send_propensity_model")
    version = model_version or f"lr-{ctx.run_date.isoformat()}"
    M.training_set(t.profiles, t.activity, ctx.run_ts, settings).write.parquet(f"{out}/training_set")
    train = spark.read.parquet(f"{out}/training_set")
    model = M.fit(train, settings)
    auc = M.holdout_auc(model, train)
    log.info("propensity model %s: hold-out AUC %.4f", version, auc)
    model.write().save(f"{out}/model")
    spark.createDataFrame([(version, float(auc))], "model_version string, holdout_auc double").write.parquet(f"{out}/evaluation")
    M.score_renters(model, t.profiles, t.activity, ctx.run_ts, version, settings.lookback_days).write.parquet(f"{out}/scores")
    scores = spark.read.schema(RENTER_SEND_SCORES).parquet(f"{out}/scores")
    if publish_path:
        scores.write.mode("append").parquet(publish_path)
    return scores
