"""The delivery ledger, dead letters and run log as stored tables.

The ledger is Parquet partitioned by ``campaign_id`` and ``run_date`` and only
ever appended to, one row per provider batch. It is the record of what was
sent: totals, resumes and replays are all computed by reading it back, never
from the in-memory result of a send.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from audience_engine.functions.scalars import six_decimals
from audience_engine.sources.schemas import CAMPAIGN_LOG, DELIVERY_LEDGER, RECIPIENT
from audience_engine.sources.tables import read_or_empty

DEAD_LETTERS = StructType([DELIVERY_LEDGER[c] for c in ("campaign_id", "run_date", "run_id", "lane", "batch_no", "outcome")] + RECIPIENT.fields)
DEAD_LETTER_COLUMNS = DEAD_LETTERS.fieldNames()


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def ledger_append(rows: DataFrame, ledger_path: str) -> None:
    """Append ledger rows; this write is the one action that runs a send."""
    _conform(rows, DELIVERY_LEDGER).write.mode("append").partitionBy("campaign_id", "run_date").parquet(ledger_path)


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The ledger with its declared schema, columns in declared order; a new ledger reads as empty."""
    return read_or_empty(spark, ledger_path, DELIVERY_LEDGER).select(*DELIVERY_LEDGER.fieldNames())


def write_dead_letters(dead: DataFrame, path: str) -> None:
    """Store dead letters in one folder per campaign and run date."""
    dead.select(*DEAD_LETTER_COLUMNS).write.mode("append").partitionBy("campaign_id", "run_date").parquet(path)


def read_dead_letters(spark: SparkSession, path: str) -> DataFrame:
    """The stored dead letters; none after a send without failures."""
    return read_or_empty(spark, path, DEAD_LETTERS).select(*DEAD_LETTER_COLUMNS)


def run_log_append(summary: DataFrame, log_path: str, recorded_at: dt.datetime) -> None:
    """Append run summaries with the time they were recorded; a failed write fails the job."""
    rows = summary.withColumn("recorded_at", F.lit(recorded_at)).withColumn("elapsed_seconds", six_decimals("elapsed_seconds"))
    _conform(rows, CAMPAIGN_LOG).write.mode("append").parquet(log_path)


def read_run_log(spark: SparkSession, log_path: str) -> DataFrame:
    return read_or_empty(spark, log_path, CAMPAIGN_LOG)
