"""The propensity model beats chance on renters it did not train on, and scores every renter once."""

from __future__ import annotations

from pyspark.sql import functions as F

from audience_engine.operators import propensity as M
from audience_engine.plans import modeling
from audience_engine.plans.common import Tables
from audience_engine.rules import DEFAULT_RUN_TS
from table_results import tables_dir


def test_holdout_auc_and_score_rows(spark, tmp_path):
    folder = tables_dir("sf0.01")
    t = Tables(spark, folder)
    train = M.training_set(t.profiles, t.activity, DEFAULT_RUN_TS)
    assert train.where(F.col("label") == 1).count() > 0
    model = M.fit(train)
    assert M.holdout_auc(model, train) > 0.65
    scores = modeling.send_propensity_model(spark, folder, output=str(tmp_path / "model"))
    renters = t.profiles.where(F.col("renter_id").isNotNull()).select("renter_id").distinct().count()
    assert scores.count() == scores.select("renter_id").distinct().count() == renters
    bounds = scores.agg(F.min(M.PROB), F.max(M.PROB)).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0


def test_published_version_becomes_the_latest_score(spark, tmp_path):
    from audience_engine.operators import scoring as SC
    from audience_engine.sources.schemas import RENTER_SEND_SCORES

    folder = tables_dir("sf0.01")
    table = str(tmp_path / "scores")
    spark.read.schema(RENTER_SEND_SCORES).parquet(f"{folder}/renter_send_scores.parquet").write.parquet(table)
    modeling.send_propensity_model(spark, folder, output=str(tmp_path / "model"), model_version="lr-test", publish_path=table)
    latest = SC.latest_score(spark.read.schema(RENTER_SEND_SCORES).parquet(table), DEFAULT_RUN_TS)
    versions = {r.model_version for r in latest.where(F.col("renter_id").isNotNull()).collect()}
    assert "lr-test" in versions
