"""Days on which nothing happened: no failed batch, no activity; and the texts that runs post."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from audience_engine.functions.scalars import anomaly_message, summary_json
from audience_engine.plans import persons, quality, reports, segmentation, streaming
from audience_engine.plans.common import Tables
from table_results import tables_dir


def only(tables, name: str, df) -> str:
    """A folder of tables that holds one."""
    df.write.parquet(str(tables / f"{name}.parquet"))
    return str(tables)


def test_no_dead_letters_when_every_batch_was_sent(spark, tmp_path):
    sent = Tables(spark, tables_dir("sf0.001")).ledger.where("outcome = 'SENT'")
    dead = reports.dead_letters(spark, only(tmp_path, "delivery_ledger", sent))
    assert dead.count() == 0 and dead.columns == reports.dead_letters(spark, tables_dir("sf0.001")).columns


def test_an_empty_activity_feed_is_ingested(spark, tmp_path):
    folder = only(tmp_path, "renter_activity", Tables(spark, tables_dir("sf0.001")).activity.limit(0))
    ingested = quality.activity_ingest(spark, folder)
    assert ingested.count() == 0 and ingested.columns == quality.activity_ingest(spark, tables_dir("sf0.001")).columns
    assert streaming.activity_stream_visits(spark, folder).count() == 0
    assert streaming.activity_stream_search_counts(spark, folder).count() == 0


def test_summary_text(spark):
    rows = spark.createDataFrame([(3, 0, None, 812.402113), (12, 1, 2, 5.0)], "total_sent long, total_failed long, total_skipped long, elapsed_seconds double")
    assert [r[0] for r in rows.select(summary_json()).collect()] == [
        '{\n  "total_sent": 3,\n  "total_failed": 0,\n  "total_skipped": null,\n  "elapsed_seconds": "812.402113"\n}',
        '{\n  "total_sent": 12,\n  "total_failed": 1,\n  "total_skipped": 2,\n  "elapsed_seconds": "5.000000"\n}',
    ]


def test_anomaly_text_names_its_numbers(spark):
    row = spark.range(1).select(F.lit(10).alias("total_today"), F.lit(4.0).alias("avg"), F.lit(2.5).alias("ratio"), F.lit(None).cast("double").alias("z_score"), F.lit("ANOMALY_RATIO").alias("status"))
    text = row.select(anomaly_message()).first()[0]
    assert all(x in text for x in ("ANOMALY_RATIO", "10.00", "4.00", "2.50", "n/a"))


def test_the_audience_takes_the_exclusion_list(spark, tmp_path):
    folder = tables_dir("sf0.01")
    t = Tables(spark, folder)
    before = {r.renter_id for r in segmentation.audience_segment(spark, folder).collect()}
    free, linked = sorted(before)[:2]
    listed = t.suppression.where("renter_id is not null").first().renter_id
    shared = spark.createDataFrame([(free, "000111"), (listed, "000-111"), (linked, "000222"), (free, "000222")], "renter_id string, phone string")  # made-up numbers
    path = os.path.join(tmp_path, "exclusions")
    found = persons.person_suppression(spark, folder, path, t.profiles.unionByName(shared, allowMissingColumns=True))
    suppressed = {r.renter_id for r in found.where("suppressed").collect()}
    after = {r.renter_id for r in segmentation.audience_segment(spark, folder, suppression_path=path).collect()}
    assert {free, linked} <= suppressed and after == before - suppressed


def test_no_lift_for_a_campaign_that_never_ran(spark):
    assert reports.campaign_lift(spark, tables_dir("sf0.001"), "no_such_campaign").count() == 0
    assert reports.campaign_lift(spark, tables_dir("sf0.001")).count() == 1
