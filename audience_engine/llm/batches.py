"""Column data as numpy arrays inside Arrow tasks, and tables kept between steps."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from audience_engine.session import configure, new_run_folder, ship_package

BLOCK_BYTES = 1 << 20
#: Text that a task works on at once. Its arrays take many times as much, and a Python worker keeps much of what it once took.
TEXT_BYTES = 1 << 18
ROWS_PER_BATCH = 1000


def prepared(spark: SparkSession) -> SparkSession:
    """Session settings of the text operators: small Arrow batches, because a text may be long."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    ship_package(spark)
    return spark


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a table to the shared run folder and read it back.

    This cuts the lineage at a copy that survives the loss of executors.
    """
    path = f"{new_run_folder(df.sparkSession, job)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column, one text after the other, and where each begins; null is empty."""
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def text_blocks(batches: Iterable[pa.RecordBatch], column: str, limit: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with at most ``limit`` text bytes, or one row if its text is longer.

    The arrays that a task builds then stay small whatever the batch size.
    """
    for batch in batches:
        _, at = utf8(batch.column(column))
        begin = 0
        while begin < len(batch):
            end = max(begin + 1, int(np.searchsorted(at, at[begin] + limit, "right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end


def binary_column(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """A binary (or string) column over one byte array; row i is ``data[offsets[i]:offsets[i + 1]]``."""
    kind = kind or pa.binary()
    return pa.Array.from_buffers(kind, len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of the ranges ``starts[i] : starts[i] + lengths[i]``, one after the other."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total, dtype=np.int64)
