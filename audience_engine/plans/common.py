"""Shared plumbing of the runnable jobs: inputs and working folders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.rules import ValidationRules
from audience_engine.session import configure, new_run_folder
from audience_engine.sources.ledger import ledger_append, read_ledger, read_run_log
from audience_engine.sources.schemas import TABLES
from audience_engine.sources.stage import read_stage, stage_import
from audience_engine.sources.tables import read_table


class Tables:
    """Lazy readers of the input tables in one folder, each with its declared schema.

    Stage, ledger and run log can also be read from the paths that runs write
    them to, and the suppression list from an exclusion list made from it.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        stage_path: str | None = None,
        ledger_path: str | None = None,
        log_path: str | None = None,
        suppression_path: str | None = None,
    ):
        self.spark = configure(spark)
        self.tables_dir = tables_dir
        self.stage_path, self.ledger_path, self.log_path, self.suppression_path = stage_path, ledger_path, log_path, suppression_path

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def profiles(self) -> DataFrame:
        return self.read("renter_profiles")

    @property
    def activity(self) -> DataFrame:
        return self.read("renter_activity")

    @property
    def suppression(self) -> DataFrame:
        if self.suppression_path:
            return self.spark.read.schema(TABLES["suppression_list"]).parquet(self.suppression_path)
        return self.read("suppression_list")

    @property
    def scores(self) -> DataFrame:
        return self.read("renter_send_scores")

    @property
    def stage(self) -> DataFrame:
        return read_stage(self.spark, self.stage_path) if self.stage_path else self.read("audience_stage")

    @property
    def ledger(self) -> DataFrame:
        return read_ledger(self.spark, self.ledger_path) if self.ledger_path else self.read("delivery_ledger")

    @property
    def campaign_log(self) -> DataFrame:
        return read_run_log(self.spark, self.log_path) if self.log_path else self.read("campaign_log")

    @property
    def stage_location(self) -> str:
        return f"{self.tables_dir.rstrip('/')}/audience_stage.parquet"

    def working_stage(self, job: str, run_date: dt.date, rules: ValidationRules = ValidationRules()) -> str:
        """A new stage in a fresh run folder with the days before ``run_date`` that its validation looks at."""
        path = f"{new_run_folder(self.spark, job)}/audience_stage"
        first, last = run_date - dt.timedelta(days=rules.history_days), run_date - dt.timedelta(days=1)
        stage_import(self.stage.where(F.col("run_date").between(F.lit(first), F.lit(last))), path)
        return path

    def working_ledger(self, job: str) -> str:
        """A copy of the ledger in a fresh run folder, for jobs that need its history and add to it."""
        path = f"{new_run_folder(self.spark, job)}/delivery_ledger"
        ledger_append(self.ledger, path)
        return path
