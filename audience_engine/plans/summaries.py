"""Dashboards answered from stored daily summaries instead of the tables they were made from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.operators import approx as AP
from audience_engine.operators.ledger_reports import batch_seconds
from audience_engine.plans.common import Tables
from audience_engine.session import new_run_folder

D = dt.date
OVERLAPS = [
    (D(2026, 2, 28), D(2026, 2, 28), D(2026, 3, 1), D(2026, 3, 1)),
    (D(2026, 2, 15), D(2026, 2, 21), D(2026, 2, 22), D(2026, 2, 28)),
    (D(2025, 12, 2), D(2025, 12, 31), D(2026, 2, 1), D(2026, 3, 1)),
]
LATENCY_RANGES = [(D(2026, 2, 23), D(2026, 3, 1)), (D(2026, 2, 1), D(2026, 2, 28)), (D(2026, 1, 31), D(2026, 3, 1))]


def replace_days(summaries: DataFrame, path: str) -> None:
    """Store summaries by run date; those of the same dates are replaced, the others stay."""
    summaries.hint("rebalance", F.col("run_date")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(path)


def audience_overlap(spark: SparkSession, tables_dir: str, pairs: list[tuple[D, D, D, D]] = OVERLAPS, sketch_path: str | None = None) -> DataFrame:
    """How far the audiences of two periods overlap, for any pairs of date ranges.

    Without ``sketch_path``, a folder of stored day sketches, the sketches are
    first made from the stage; every pair is then answered from them alone.
    """
    path = sketch_path or f"{new_run_folder(spark, 'audience_overlap')}/sketches"
    if sketch_path is None:
        replace_days(AP.daily_audience_sketches(Tables(spark, tables_dir).stage), path)
    return AP.audience_overlap(spark.read.schema("audience_sketch binary, run_date date").parquet(path), pairs)


def latency_over_range(spark: SparkSession, tables_dir: str, ranges: list[tuple[D, D]] = LATENCY_RANGES, sketch_path: str | None = None) -> DataFrame:
    """Batch latency percentiles of each campaign over any ranges of run dates, from stored day sketches as above."""
    path = sketch_path or f"{new_run_folder(spark, 'latency_over_range')}/sketches"
    if sketch_path is None:
        replace_days(AP.daily_latency_sketches(batch_seconds(Tables(spark, tables_dir).ledger)), path)
    return AP.latency_over_ranges(spark.read.schema("campaign_id string, latency_sketch binary, batches long, run_date date").parquet(path), ranges)
