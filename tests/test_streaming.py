"""Streaming jobs fed in several files and restarted from their checkpoint give the batch answer."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from audience_engine.operators import ledger_reports as L
from audience_engine.operators import quality as Q
from audience_engine.operators import segment as S
from audience_engine.plans.common import Tables
from audience_engine.rules import DEFAULT_RUN_TS
from audience_engine.sources.tables import read_table
from audience_engine.streaming import incremental as I
from table_results import spark_rows, tables_dir


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` files in a random arrival order, into two folders: early and late."""
    shuffled = df.withColumn("_k", F.rand(7)).repartitionByRange(parts, "_k").drop("_k")
    shuffled.write.parquet(folder)
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    return [os.path.join(folder, f) for f in files]


def _feed(paths, target):
    os.makedirs(target, exist_ok=True)
    for p in paths:
        os.link(p, os.path.join(target, os.path.basename(p)))


def _same(a, b):
    assert spark_rows(a) == spark_rows(b.select(*a.columns))


def test_search_counts_and_dedup_survive_restart_and_late_files(spark, tmp_path):
    activity = read_table(spark, tables_dir("sf0.01"), "renter_activity")
    files = _split(activity, str(tmp_path / "parts"), 6)
    source = str(tmp_path / "source")
    _feed(files[:3], source)
    out = str(tmp_path / "out")
    for start in (0, 1):
        if start:
            _feed(files[3:], source)
        stream = I.table_stream(spark, source, "renter_activity", max_files_per_trigger=1)
        I.start_search_counts(stream, f"{out}/counts", f"{out}/ck_counts").awaitTermination()
        stream = I.table_stream(spark, source, "renter_activity", max_files_per_trigger=2)
        I.start_activity_dedup(stream, f"{out}/activity", f"{out}/ck_dedup").awaitTermination()
        stream = I.table_stream(spark, source, "renter_activity", max_files_per_trigger=1)
        I.start_hourly_counts(stream, f"{out}/hourly", f"{out}/ck_hourly").awaitTermination()
    later = DEFAULT_RUN_TS + dt.timedelta(days=20)
    for run_ts in (DEFAULT_RUN_TS, later, later + dt.timedelta(hours=7, minutes=13, seconds=5, microseconds=1)):
        _same(I.current_search_counts(spark, f"{out}/counts", run_ts), S.search_counts(activity, run_ts))
    _same(I.stored_activity(spark, f"{out}/activity"), Q.activity_dedup(activity).drop("copies"))
    hourly = I.current_hourly_counts(spark, f"{out}/hourly")
    assert hourly.agg(F.sum("events")).first()[0] == activity.where(F.col("event_timestamp").isNotNull()).count()


def test_audience_refresh_resumes_with_new_activity_on_a_later_day(spark, tmp_path):
    from audience_engine.plans import streaming as ST

    t = Tables(spark, tables_dir("sf0.01"))
    files = _split(t.activity, str(tmp_path / "parts"), 4)
    tables, out = tmp_path / "tables", str(tmp_path / "out")
    _feed(files[:2], str(tables / "renter_activity.parquet"))
    for name in ("renter_profiles", "suppression_list"):
        os.symlink(os.path.join(tables_dir("sf0.01"), f"{name}.parquet"), tables / f"{name}.parquet")
    for run_ts in (DEFAULT_RUN_TS, DEFAULT_RUN_TS + dt.timedelta(days=20)):
        got = ST.audience_stream_refresh(spark, str(tables), run_ts, out)
        activity = read_table(spark, str(tables), "renter_activity")
        _same(got, S.audience_segment(t.profiles, activity, t.suppression, run_ts).drop("run_date"))
        if run_ts == DEFAULT_RUN_TS:
            _feed(files[2:], str(tables / "renter_activity.parquet"))


def test_ledger_totals_ignore_reappended_rows(spark, tmp_path):
    ledger = read_table(spark, tables_dir("sf0.01"), "delivery_ledger")
    files = _split(ledger.unionByName(ledger.limit(10)), str(tmp_path / "parts"), 3)
    source = str(tmp_path / "source")
    _feed(files, source)
    out = str(tmp_path / "out")
    stream = I.table_stream(spark, source, "delivery_ledger", max_files_per_trigger=1)
    I.start_ledger_totals(stream, f"{out}/totals", f"{out}/ck").awaitTermination()
    _same(I.current_ledger_totals(spark, f"{out}/totals"), L.delivery_totals(ledger).drop("elapsed_seconds"))


def test_suppression_index_upserts_across_restarts(spark, tmp_path):
    suppression = read_table(spark, tables_dir("odd"), "suppression_list")
    files = _split(suppression, str(tmp_path / "parts"), 4)
    source = str(tmp_path / "source")
    out = str(tmp_path / "out")
    for chunk in (files[:2], files[2:]):
        _feed(chunk, source)
        stream = I.table_stream(spark, source, "suppression_list", max_files_per_trigger=1)
        I.start_suppression_index(stream, f"{out}/index", f"{out}/ck").awaitTermination()
    _same(I.current_suppression_index(spark, f"{out}/index"), Q.suppression_index(suppression))


def test_a_late_ledger_row_still_counts(spark, tmp_path):
    ledger = read_table(spark, tables_dir("sf0.01"), "delivery_ledger").orderBy(F.desc("started_at"))
    files = _split(ledger, str(tmp_path / "parts"), 2)
    source = str(tmp_path / "source")
    _feed(files, source)
    out = str(tmp_path / "out")
    stream = I.table_stream(spark, source, "delivery_ledger", max_files_per_trigger=1)
    I.start_ledger_totals(stream, f"{out}/totals", f"{out}/ck").awaitTermination()
    _same(I.current_ledger_totals(spark, f"{out}/totals"), L.delivery_totals(ledger).drop("elapsed_seconds"))


def test_streaming_job_reads_a_table_stored_as_a_folder(spark, tmp_path):
    from audience_engine.plans import streaming as ST

    tables = tmp_path / "tables"
    suppression = read_table(spark, tables_dir("sf0.01"), "suppression_list")
    suppression.repartition(3).write.parquet(str(tables / "suppression_list.parquet"))
    got = ST.suppression_stream_index(spark, str(tables), output=str(tmp_path / "out"))
    _same(got, Q.suppression_index(suppression))


def test_repeats_are_dropped_without_tables_of_whole_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(I, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(I, "ROWS_PER_SHARE", 10)
    rows = spark.range(3000).selectExpr("concat('r', id % 1500) as renter_id", "'search' as event_type", "timestamp_seconds(1767225600 + id % 1500 * 60) as event_timestamp", "cast(null as string) as property_id", "'web' as channel", "cast(null as string) as utm_source")
    rows.coalesce(1).write.parquet(str(tmp_path / "in"))
    I.start_activity_dedup(I.table_stream(spark, str(tmp_path / "in"), "renter_activity"), str(tmp_path / "out"), str(tmp_path / "checkpoint")).awaitTermination()
    stored = spark.read.parquet(str(tmp_path / "out"))
    assert stored.count() == stored.distinct().count() == 1500
    assert max(r["count"] for r in stored.groupBy(F.input_file_name()).count().collect()) < 400
