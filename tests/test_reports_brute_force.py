"""Reports without SQL against direct computations."""

from __future__ import annotations

import datetime as dt
import json
import statistics

from pyspark.sql import functions as F
from audience_engine.plans import reports
from audience_engine.plans.common import Tables
from audience_engine.sources.ledger import read_run_log
from table_results import tables_dir

D = dt.date(2026, 3, 1)


def test_run_record_against_its_ledger_rows(spark, tmp_path):
    folder = tables_dir("odd")
    run = ("cmp_lapsed_renters_sms", D, "scheduled__2026-03-01T05:00:00+00:00")
    posted = []
    log = str(tmp_path / "log")
    rows = reports.run_log_record(spark, folder, *run, log_path=log, notify=posted.append).collect()
    ledger = Tables(spark, folder).ledger.where(
        (F.col("campaign_id") == run[0]) & (F.col("run_date") == run[1]) & (F.col("run_id") == run[2])
    ).collect()
    batches = {(r.lane, r.batch_no): r for r in ledger}
    sent = sum(len(r.recipients) for r in batches.values() if r.outcome == "SENT")
    failed = sum(len(r.recipients) for r in batches.values() if r.outcome != "SENT")
    skipped = sum(r.provider_skipped or 0 for r in batches.values() if r.outcome == "SENT")
    elapsed = (max(r.finished_at for r in ledger) - min(r.started_at for r in ledger)).total_seconds()
    assert len(rows) == 1
    row = rows[0]
    assert (row.total_sent, row.total_failed, row.total_skipped) == (sent, failed, skipped)
    assert abs(row.elapsed_seconds - elapsed) < 1e-6
    body = json.loads(posted[0])
    assert set(body) == {"total_sent", "total_failed", "total_skipped", "elapsed_seconds"}
    assert body["total_sent"] == sent and body["elapsed_seconds"] == f"{elapsed:.6f}"
    stored = read_run_log(spark, log).collect()
    assert len(stored) == 1 and stored[0].total_sent == sent and stored[0].recorded_at is not None


def test_run_record_of_an_unknown_run_is_empty(spark, tmp_path):
    posted = []
    rows = reports.run_log_record(spark, tables_dir("odd"), "cmp_lapsed_renters_sms", D, "no-such-run",
                                  log_path=str(tmp_path / "log"), notify=posted.append)
    assert rows.count() == 0 and posted == []
