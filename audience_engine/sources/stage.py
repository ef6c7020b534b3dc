"""The audience stage: one partition per run date.

The stage is Parquet partitioned by a real ``run_date`` column. Reads filter
on ``run_date`` so Spark prunes partitions (``PartitionFilters`` in the plan)
and opens only the dates asked for; a flat Parquet file with a ``run_date``
column reads the same way through row-group statistics.

A day is replaced with a *static* overwrite of its partition folder. Dynamic
partition overwrite would leave yesterday's rows in place when today's
audience is empty, and the gate would then validate and send a stale day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.rules import as_date
from audience_engine.sources.schemas import AUDIENCE_FIELDS, AUDIENCE_STAGE, RECIPIENT
from audience_engine.sources.tables import read_or_empty


def partition_path(stage_path: str, run_date: dt.date) -> str:
    return f"{stage_path.rstrip('/')}/run_date={as_date(run_date).isoformat()}"


def read_stage(spark: SparkSession, stage_path: str) -> DataFrame:
    """The whole stage with its declared schema; a stage not yet written is empty."""
    return read_or_empty(spark, stage_path, AUDIENCE_STAGE)


def stage_read_day(spark: SparkSession, stage_path: str, run_date: dt.date) -> DataFrame:
    """The six audience columns of one run date, repeats kept, unordered."""
    d = as_date(run_date)
    return read_stage(spark, stage_path).where(F.col("run_date") == F.lit(d)).select(*AUDIENCE_FIELDS)


def stage_read_range(spark: SparkSession, stage_path: str, run_date: dt.date, days: int = 30) -> DataFrame:
    """Rows dated from ``D - days`` to ``D``, both included, with ``run_date`` first."""
    d = as_date(run_date)
    return (
        read_stage(spark, stage_path)
        .where(F.col("run_date").between(F.lit(d - dt.timedelta(days=days)), F.lit(d)))
        .select("run_date", *AUDIENCE_FIELDS)
    )


def stage_overwrite_day(audience: DataFrame, stage_path: str, run_date: dt.date) -> None:
    """Replace the partition of ``run_date`` with ``audience``; other dates stay.

    An empty audience leaves an empty partition, never the previous rows.
    """
    d = as_date(run_date)
    rows = audience.select(*[F.col(f.name).cast(f.dataType) for f in RECIPIENT.fields])
    rows.write.mode("overwrite").parquet(partition_path(stage_path, d))


def stage_write_dates(audience: DataFrame, stage_path: str, empty_dates: list[dt.date]) -> None:
    """Replace the partitions of several dates from rows carrying ``run_date``.

    Dates with rows are replaced by one dynamic-overwrite write. Dates the
    caller knows to have no rows are overwritten with an empty partition each,
    so no stale rows survive for them.
    """
    cols = [F.col(f.name).cast(f.dataType) for f in AUDIENCE_STAGE.fields]
    (
        audience.select(*cols)
        .hint("rebalance", F.col("run_date"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date")
        .parquet(stage_path)
    )
    empty = audience.sparkSession.createDataFrame([], RECIPIENT)
    for d in empty_dates:
        stage_overwrite_day(empty, stage_path, d)


def stage_import(stage_rows: DataFrame, stage_path: str) -> None:
    """Write stage rows that carry ``run_date`` as a partitioned stage at ``stage_path``."""
    cols = [F.col(f.name).cast(f.dataType) for f in AUDIENCE_STAGE.fields]
    stage_rows.select(*cols).hint("rebalance", F.col("run_date")).write.mode("errorifexists").partitionBy("run_date").parquet(stage_path)
