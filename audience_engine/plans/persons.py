"""Jobs that look at the person behind several renter accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audience_engine.operators import persons as P
from audience_engine.plans.common import Tables
from audience_engine.session import new_run_folder
from audience_engine.sources.tables import stored


def person_suppression(spark: SparkSession, tables_dir: str, exclusion_path: str | None = None, profiles: DataFrame | None = None) -> DataFrame:
    """Find everyone linked to a suppressed renter through shared phones or emails.

    Also writes the suppression list with these renters added, by default to
    a fresh run folder. The daily audience takes it in place of the list itself
    (``audience_segment`` with ``suppression_path``). ``profiles`` replaces the
    folder's profile table.
    """
    t = Tables(spark, tables_dir)
    found = stored(P.person_suppression(t.profiles if profiles is None else profiles, t.suppression), "person_suppression")
    path = exclusion_path or f"{new_run_folder(spark, 'person_suppression')}/exclusion_list"
    P.exclusion_list(t.suppression, found).write.mode("overwrite").parquet(path)
    return found
