"""Gapless numbers within each key, without bringing the rows of a key into one task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audience_engine.llm.batches import stored


def ranked(df: DataFrame, key: str) -> DataFrame:
    """Add the task's number (``_part``) and the row's rank in it within each value of ``key`` (``_rank``).

    Store the result before use: tasks may deal the rows out anew when rerun.
    """

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        seen: dict[int, int] = {}
        for batch in batches:
            keys = batch.column(key).to_numpy(zero_copy_only=False)
            order = np.argsort(keys, kind="stable")
            different, begin, count = np.unique(keys[order], return_index=True, return_counts=True)
            before = np.array([seen.get(int(k), 0) for k in different], np.int64)
            seen.update(zip(different.tolist(), (before + count).tolist()))
            ranks = np.empty(len(keys), np.int64)
            ranks[order] = np.arange(len(keys)) - np.repeat(begin - before, count)
            yield batch.append_column("_part", pa.array(np.full(len(keys), part, np.int32))).append_column("_rank", pa.array(ranks))

    return df.mapInArrow(number, T.StructType([*df.schema.fields, T.StructField("_part", T.IntegerType()), T.StructField("_rank", T.LongType())]))


def earlier_rows(rows: DataFrame, key: str) -> DataFrame:
    """For each task and key of ranked rows, how many rows of the key the tasks before it have (``_before``)."""
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return rows.groupBy("_part", key).agg(F.count("*").alias("n")).select("_part", key, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))


def numbered(df: DataFrame, key: str, name: str, job: str) -> DataFrame:
    """Add a number from 0 within each value of the integer column ``key`` (never null).

    Every task numbers its own rows per key; the rows are stored once, so the
    numbers stay fixed, and each task's counts then shift those of the tasks
    after it. A key that holds most rows costs no more than any other. The
    table should be narrow, because it is written and joined.
    """
    df = df.drop(name)
    rows = stored(ranked(df, key), job)
    return rows.join(earlier_rows(rows, key), ["_part", key]).select(*df.columns, (F.col("_before") + F.col("_rank")).alias(name))
