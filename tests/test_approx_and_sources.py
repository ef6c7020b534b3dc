"""Approximate reports against exact brute force, CSV round trips of awkward values, and backfill consistency.

Names, phone numbers, addresses and texts built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from audience_engine.functions.time import utc_date
from audience_engine.operators import approx as AP
from audience_engine.operators import ledger_reports as L
from audience_engine.operators import segment as S
from audience_engine.plans import quality
from audience_engine.plans.common import Tables
from audience_engine.rules import UTC
from audience_engine.sources.csv_io import read_csv, write_csv
from audience_engine.sources.schemas import RENTER_PROFILES
from table_results import spark_rows, tables_dir


def test_daily_searchers_within_bounds(spark):
    activity = Tables(spark, tables_dir("sf0.1")).activity
    est = {r.search_date: (r.searchers_estimate, r.searches) for r in AP.approx_daily_searchers(activity).collect()}
    rows = activity.where((F.col("event_type") == "search") & F.col("event_timestamp").isNotNull() & F.col("renter_id").isNotNull())
    exact = rows.groupBy(utc_date("event_timestamp").alias("d")).agg(F.countDistinct("renter_id").alias("n"), F.count(F.lit(1)).alias("s"))
    for r in exact.collect():
        got, searches = est[r.d]
        assert searches == r.s
        if r.n < 100:
            assert got == r.n
        else:
            assert abs(got - r.n) <= 0.05 * r.n


def test_score_deciles_within_rank_bounds(spark):
    scores = Tables(spark, tables_dir("sf0.01")).scores
    p = "predicted_conversion_probability"
    for r in AP.approx_score_quantiles(scores).collect():
        group = scores.where(F.col(p).isNotNull())
        group = group.where(F.col("model_version").isNull()) if r.model_version is None else group.where(F.col("model_version") == r.model_version)
        values = sorted(x[0] for x in group.select(p).collect())
        n = len(values)
        assert r.rows == n
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_top_properties_reporting_rule(spark):
    activity = Tables(spark, tables_dir("sf0.01")).activity
    searches = activity.where((F.col("event_type") == "search") & F.col("property_id").isNotNull())
    n = searches.count()
    exact = {r.property_id: r["count"] for r in searches.groupBy("property_id").count().collect()}
    got = {r.property_id: r.searches_estimate for r in AP.approx_top_properties(activity).collect()}
    for prop, c in exact.items():
        if c >= 0.01 * n:
            assert prop in got
        if c < 0.005 * n:
            assert prop not in got
    for prop, e in got.items():
        assert abs(e - exact[prop]) <= 0.001 * n


def test_campaign_reach_counts_sends_once_per_copy(spark):
    ledger = Tables(spark, tables_dir("sf0.01")).ledger
    sends = L.sent_recipients(ledger)
    exact = {r.campaign_id: (r.reach, r.sends) for r in sends.groupBy("campaign_id").agg(
        F.countDistinct("renter_id").alias("reach"), F.count(F.lit(1)).alias("sends")).collect()}
    for r in L.approx_campaign_reach(ledger).collect():
        reach, n = exact[r.campaign_id]
        assert r.sends == n
        assert r.reach_estimate == reach if reach < 100 else abs(r.reach_estimate - reach) <= 0.02 * reach


def test_csv_round_trip_keeps_awkward_values(spark, tmp_path):
    t = dt.datetime(2026, 3, 2, 5, 0, 0, 123456, tzinfo=UTC)
    awkward = [
        ("  lead and trail  ", 'say "hi", then, bye', "+1 (555) 010-0000", t, "churned", True, None, None, t),
        ("ünïcødé-ñame", "line one\nline two", " ", None, " churned", None, False, t, None),
        ("x" * 400, "", "", t, None, False, True, None, t),
    ]
    df = spark.createDataFrame(awkward, RENTER_PROFILES)
    path = str(tmp_path / "profiles")
    write_csv(df, path)
    back = read_csv(spark, path, RENTER_PROFILES)

    def blank_as_null(frame):
        return frame.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if dict(frame.dtypes)[c] == "string"
                              else F.col(c) for c in frame.columns])

    assert spark_rows(blank_as_null(back)) == spark_rows(blank_as_null(df))


def test_no_csv_file_grows_with_the_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("audience_engine.sources.csv_io.ROWS_PER_FILE", 100)
    path = str(tmp_path / "long")
    write_csv(spark.range(950).selectExpr("cast(id as string) as renter_id").coalesce(1), path)
    files = [f.read_text().splitlines() for f in (tmp_path / "long").glob("*.csv")]
    assert sorted(len(f) for f in files) == [51] + [101] * 9 and {f[0] for f in files} == {"renter_id"}


def test_csv_round_trip_job_reports_no_differences(spark):
    rows = {r.table_name: r for r in quality.csv_roundtrip(spark, tables_dir("odd")).collect()}
    assert set(rows) == {"renter_profiles", "renter_activity", "suppression_list"}
    for r in rows.values():
        assert r.rows_read == r.rows_written and r.rows_differing == 0


def test_backfill_last_day_equals_the_daily_audience(spark):
    t = Tables(spark, tables_dir("sf0.01"))
    day = dt.date(2026, 3, 2)
    back = S.backfill_audience(t.profiles, t.activity, t.suppression, dt.date(2026, 2, 25), day).where(F.col("run_date") == day)
    daily = S.audience_segment(t.profiles, t.activity, t.suppression, dt.datetime(2026, 3, 2, 5, tzinfo=UTC))
    assert spark_rows(back) == spark_rows(daily.select(*back.columns))


def test_stored_day_sketches_merge_over_a_range(spark, tmp_path):
    activity = Tables(spark, tables_dir("sf0.1")).activity
    path = str(tmp_path / "sketches")
    AP.daily_searcher_sketches(activity).write.parquet(path)
    first, last = dt.date(2026, 1, 1), dt.date(2026, 2, 28)
    got = AP.searchers_over_ranges(spark.read.parquet(path), [(first, last)]).collect()[0]
    rows = activity.where(
        (F.col("event_type") == "search") & F.col("renter_id").isNotNull()
        & utc_date("event_timestamp").between(F.lit(first), F.lit(last))
    )
    exact = rows.agg(F.countDistinct("renter_id").alias("n"), F.count(F.lit(1)).alias("s")).collect()[0]
    assert got.searches == exact.s
    assert abs(got.searchers_estimate - exact.n) <= 0.05 * exact.n
