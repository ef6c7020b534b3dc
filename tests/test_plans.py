"""Physical plans keep filters at the scans, prune stage partitions and stay on the JVM."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from audience_engine.operators import scoring as SC
from audience_engine.operators import segment as S
from audience_engine.plans import quality, segmentation
from audience_engine.plans.common import Tables
from audience_engine.rules import DEFAULT_RUN_TS
from table_results import tables_dir


def plan(df) -> str:
    """The formatted physical plan, with full pushed-filter lists."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_audience_filters_reach_the_parquet_scans(spark):
    text = plan(segmentation.audience_segment(spark, tables_dir("sf0.01")))
    assert "GreaterThanOrEqual(event_timestamp,2025-12-02 05:00:00.0)" in text
    assert "EqualTo(event_type,search)" in text
    assert "LessThan(last_login,2026-01-31 05:00:00.0)" in text
    assert "EqualTo(subscription_status,churned)" in text
    assert "CartesianProduct" not in text and "NestedLoopJoin" not in text


def test_activity_scan_reads_only_needed_columns(spark):
    text = plan(segmentation.search_counts(spark, tables_dir("sf0.01")))
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "property_id" not in schema and "utm_source" not in schema and "channel" not in schema


def test_scores_never_add_or_remove_audience_rows(spark):
    t = Tables(spark, tables_dir("odd"))
    audience = S.audience_segment(t.profiles, t.activity, t.suppression, DEFAULT_RUN_TS)
    scored = SC.scored_audience(audience, SC.latest_score(t.scores, DEFAULT_RUN_TS))
    assert scored.count() == audience.count()
    assert scored.where(F.col("score_bucket").isNull()).count() == 0


def test_date_partitioned_activity_opens_only_window_days(spark, tmp_path):
    folder = tables_dir("sf0.01")
    out = str(tmp_path / "ingested")
    quality.activity_ingest(spark, folder, output_path=out)
    clean = spark.read.parquet(f"{out}/quality=clean")
    counts = S.search_counts(clean, DEFAULT_RUN_TS)
    filters = plan(counts).split("PartitionFilters: ")[1].split("]")[0]
    assert "event_date" in filters and "2025-12-02" in filters
    flat = Tables(spark, folder).activity.where(F.col("renter_id").isNotNull() & F.col("event_timestamp").isNotNull())
    flat = flat.where(F.col("event_type").isin("page_view", "search", "application_start", "application_complete", "lease_signed"))
    assert sorted(counts.collect()) == sorted(S.search_counts(flat, DEFAULT_RUN_TS).collect())
