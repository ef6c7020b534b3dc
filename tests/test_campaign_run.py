"""The daily run end to end on the test tables, with a stand-in provider made up for the tests."""

from __future__ import annotations

import datetime as dt
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from audience_engine.operators.delivery import BreakerPolicy, ProviderResponse, RetryPolicy
from audience_engine.plans import campaign
from audience_engine.rules import DEFAULT_RUN_TS
from audience_engine.sources.ledger import read_ledger, read_run_log
from table_results import tables_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def skip_sleep(seconds):
    return None


class AcceptAll:
    def send_batch(self, request):
        return ProviderResponse(200, {"total_skipped": 0})


def test_run_sends_only_contactable_unsuppressed_renters_once(spark, tmp_path):
    folder = tables_dir("sf0.01")
    paths = dict(ledger_path=str(tmp_path / "ledger"), run_log_path=str(tmp_path / "log"), stage_path=None)
    result = campaign.campaign_run(spark, folder, AcceptAll, retry=RetryPolicy(jitter=0.0, sleep=skip_sleep), **paths).collect()[0]
    assert result.passed and result.total_failed == 0
    assert result.total_sent <= result.audience_rows
    sent = read_ledger(spark, paths["ledger_path"]).select(F.explode("recipients.renter_id").alias("renter_id"))
    assert sent.count() == sent.distinct().count() == result.total_sent
    suppressed = spark.read.parquet(f"{folder}/suppression_list.parquet").select("renter_id")
    assert sent.join(suppressed, "renter_id", "left_semi").count() == 0
    profiles = spark.read.parquet(f"{folder}/renter_profiles.parquet")
    consenting = profiles.where(F.col("sms_consent")).select("renter_id")
    assert sent.join(consenting, "renter_id", "left_anti").count() == 0
    assert read_run_log(spark, paths["run_log_path"]).count() == 1

    batches_before = read_ledger(spark, paths["ledger_path"]).count()
    again = campaign.campaign_run(spark, folder, AcceptAll, retry=RetryPolicy(jitter=0.0, sleep=skip_sleep), **paths).collect()[0]
    assert read_ledger(spark, paths["ledger_path"]).count() == batches_before
    assert again.total_sent == result.total_sent


def test_blocked_gate_makes_no_call(spark, tmp_path):
    folder = tables_dir("sf0.001")
    ledger = str(tmp_path / "ledger")
    with pytest.raises(campaign.CampaignRunError) as failed:
        campaign.campaign_run(spark, folder, AcceptAll, ledger_path=ledger, run_log_path=str(tmp_path / "log"))
    row = failed.value.result.collect()[0]
    assert not row.passed and row.status != "OK" and row.total_sent is None
    assert read_ledger(spark, ledger).count() == 0
    assert DEFAULT_RUN_TS.date() == row.run_date == dt.date(2026, 3, 2)


def test_scored_send_is_blocked_without_enough_fresh_scores(spark, tmp_path):
    folder = tables_dir("sf0.01")
    ledger = str(tmp_path / "ledger")
    with pytest.raises(campaign.CampaignRunError) as failed:
        campaign.campaign_run(
            spark, folder, AcceptAll, ledger_path=ledger, run_log_path=str(tmp_path / "log"), min_score_coverage=0.99
        )
    row = failed.value.result.collect()[0]
    assert not row.passed and row.status == "SCORE_GATE_FAILED" and row.total_sent is None
    assert read_ledger(spark, ledger).count() == 0


def test_replay_adds_each_earlier_failure_once(spark, tmp_path):
    from audience_engine.operators import campaign as C
    from audience_engine.plans.common import Tables
    from audience_engine.sources.ledger import ledger_append

    folder = tables_dir("sf0.01")
    t = Tables(spark, folder)
    ledger = str(tmp_path / "ledger")
    ledger_append(t.ledger, ledger)
    replay = C.replay_failed(read_ledger(spark, ledger), t.profiles, t.activity, t.suppression, "cmp_lapsed_renters_sms", DEFAULT_RUN_TS)
    replay_ids = {r.renter_id for r in replay.collect()}
    assert replay_ids
    result = campaign.campaign_run(
        spark, folder, AcceptAll, ledger_path=ledger, run_log_path=str(tmp_path / "log"), include_replay=True,
        retry=RetryPolicy(jitter=0.0, sleep=skip_sleep),
    ).collect()[0]
    today = read_ledger(spark, ledger).where(F.col("run_date") == DEFAULT_RUN_TS.date())
    sent = [r.renter_id for r in today.select(F.explode("recipients.renter_id").alias("renter_id")).collect()]
    assert len(sent) == len(set(sent)) == result.total_sent
    assert replay_ids <= set(sent)


def test_resume_sends_the_missing_then_nothing(spark, tmp_path):
    from audience_engine.plans.common import Tables
    from audience_engine.sources.ledger import ledger_append

    folder = tables_dir("sf0.01")
    t = Tables(spark, folder)
    day = dt.date(2026, 3, 1)
    ledger = str(tmp_path / "ledger")
    ledger_append(t.ledger.where((F.col("run_date") != day) | (F.col("outcome") != "SENT")), ledger)
    retry = RetryPolicy(jitter=0.0, sleep=skip_sleep)
    first = campaign.campaign_send_resume(spark, folder, run_date=day, ledger_path=ledger, client_factory=AcceptAll, retry=retry)
    missing = {r.renter_id for r in first.collect()}
    staged = {r.renter_id for r in spark.read.parquet(f"{folder}/audience_stage.parquet").where(F.col("run_date") == day).collect()}
    assert missing == staged
    resumed = read_ledger(spark, ledger).where((F.col("run_date") == day) & F.col("run_id").startswith("resume__"))
    sent = {r.renter_id for r in resumed.select(F.explode("recipients.renter_id").alias("renter_id")).collect()}
    assert sent == missing
    second = campaign.campaign_send_resume(spark, folder, run_date=day, ledger_path=ledger, client_factory=AcceptAll, retry=retry)
    assert second.count() == 0
    assert read_ledger(spark, ledger).where(F.col("run_id").startswith("resume__")).count() == resumed.count()


def test_a_day_recovers_from_an_outage(spark, tmp_path):
    folder = tables_dir("sf0.01")
    paths = dict(ledger_path=str(tmp_path / "ledger"), run_log_path=str(tmp_path / "log"))

    class Down:
        def send_batch(self, request):
            return ProviderResponse(503, {})

    options = dict(retry=RetryPolicy(jitter=0.0, sleep=skip_sleep), breaker=BreakerPolicy(failure_threshold=1), **paths)
    try:
        campaign.campaign_run(spark, folder, Down, **options)
    except campaign.CampaignRunError:
        pass
    healthy = campaign.campaign_run(spark, folder, AcceptAll, **options).collect()[0]
    assert healthy.total_failed == 0 and healthy.total_sent > 0


def test_backfill_clears_a_date_that_has_become_empty(spark, tmp_path):
    from audience_engine.plans import segmentation
    from audience_engine.sources.stage import read_stage, stage_import
    from audience_engine.sources.tables import read_table

    tables, day = tmp_path / "tables", dt.date(2026, 3, 1)
    for name in ("renter_profiles", "renter_activity", "suppression_list"):
        read_table(spark, tables_dir("sf0.001"), name).limit(0).write.parquet(str(tables / f"{name}.parquet"))
    stage = str(tmp_path / "stage")
    stage_import(read_table(spark, tables_dir("sf0.001"), "audience_stage").where(F.col("run_date") == F.lit(day)), stage)
    assert read_stage(spark, stage).count() > 0
    rows = segmentation.backfill_audience_sizes(spark, str(tables), day, day, stage).collect()
    assert [(r.run_date, r.audience_rows) for r in rows] == [(day, 0)]
    assert read_stage(spark, stage).count() == 0


def test_reports_read_the_run_log_that_a_run_appends(spark, tmp_path):
    from audience_engine.sources.ledger import run_log_append
    from audience_engine.sources.tables import read_table

    row = spark.createDataFrame([("cmp", dt.date(2026, 3, 1), "run-1", 5, 0, 0, 12.5)], "campaign_id string, run_date date, run_id string, total_sent long, total_failed long, total_skipped long, elapsed_seconds double")
    run_log_append(row, str(tmp_path / "campaign_log.parquet"), dt.datetime(2026, 3, 1, 6, tzinfo=dt.timezone.utc))
    assert [r.elapsed_seconds for r in read_table(spark, str(tmp_path), "campaign_log").collect()] == ["12.500000"]
