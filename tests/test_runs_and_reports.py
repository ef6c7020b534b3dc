"""Runs over several days and by score bucket, and the reports that read what runs wrote."""

from __future__ import annotations

import datetime as dt
import sys

from pyspark import cloudpickle
from pyspark.sql import functions as F

from audience_engine.operators import ledger_reports as L
from audience_engine.operators.delivery import ProviderResponse
from audience_engine.plans import campaign, reports, scored_send
from audience_engine.sources.ledger import read_ledger
from table_results import tables_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class AcceptAll:
    def send_batch(self, request):
        return ProviderResponse(200, {"total_skipped": 0})


class RejectAll:
    def send_batch(self, request):
        return ProviderResponse(400, {})


def test_days_build_on_each_other_and_reports_read_their_outputs(spark, tmp_path):
    folder = tables_dir("sf0.01")
    ledger, log = str(tmp_path / "ledger"), str(tmp_path / "log")
    stores = dict(ledger_path=ledger, run_log_path=log)
    first = campaign.campaign_run_days(spark, folder, RejectAll, days=1, **stores).collect()[0]
    assert first.total_failed > 0 and first.replayed == 0
    later = dt.datetime(2026, 3, 20, 5, tzinfo=dt.timezone.utc)
    waiting = {r.renter_id for r in campaign.replay_failed(spark, folder, run_ts=later, ledger_path=ledger).collect()}
    row = campaign.campaign_run_days(spark, folder, AcceptAll, later, days=1, raise_on_failure=False, **stores).collect()[0]
    if row.passed:
        assert row.replayed == row.replayed_sent == len(waiting)
        assert row.total_sent >= row.replayed
    totals = {r.run_date: r for r in reports.delivery_totals(spark, folder, ledger_path=ledger).collect()}
    assert totals[dt.date(2026, 3, 2)].total_failed == first.total_failed
    logged = {r.run_date for r in reports.latest_run_log(spark, folder, log_path=log).collect()}
    assert logged == set(totals)
    assert reports.run_metrics(spark, folder, ledger_path=ledger, log_path=log).count() > 0


def test_scored_run_sends_the_likeliest_first_and_only_once(spark, tmp_path):
    folder, ledger = tables_dir("sf0.01"), str(tmp_path / "ledger")
    runs = [scored_send.scored_campaign_run(spark, folder, AcceptAll, 0.25, ledger_path=ledger).collect() for _ in range(2)]
    assert [r.score_bucket for r in runs[0]] == ["HIGH", "MEDIUM", "LOW"]
    assert all(r.total_sent == r.recipients and r.total_failed == 0 for r in runs[0])
    renters = read_ledger(spark, ledger).select(F.explode("recipients.renter_id").alias("renter_id"))
    assert renters.count() == renters.distinct().count() == sum(r.recipients for r in runs[0])
    assert [r.total_sent for r in runs[1]] == [r.total_sent for r in runs[0]]
    blocked = scored_send.scored_campaign_run(spark, folder, AcceptAll, 1.1, raise_on_failure=False).collect()
    assert all(r.total_sent is None and not r.scores_passed for r in blocked)


def test_latency_percentiles_follow_the_nearest_rank(spark):
    start = dt.datetime(2026, 3, 1)
    micros = {"a": [i * 30_001 for i in range(1, 41)], "b": [5], "c": [7, 7, 900_000]}
    rows = [("cmp", start.date(), run, 0, i, 1, start, start + dt.timedelta(microseconds=m)) for run, all_m in micros.items() for i, m in enumerate(all_m)]
    schema = "campaign_id string, run_date date, run_id string, lane int, batch_no long, attempts int, started_at timestamp, finished_at timestamp"
    ledger = spark.createDataFrame(rows, schema).withColumn("recipients", F.array(F.struct(F.lit("r").alias("renter_id"))))
    got = {r.run_id: (r.batches, r.p50_seconds, r.p95_seconds, r.max_seconds) for r in L.batch_latency_percentiles(ledger).collect()}
    assert got == {
        "a": (40, 20 * 30_001 / 1e6, 38 * 30_001 / 1e6, 40 * 30_001 / 1e6),
        "b": (1, 5e-6, 5e-6, 5e-6),
        "c": (3, 7e-6, 0.9, 0.9),
    }
