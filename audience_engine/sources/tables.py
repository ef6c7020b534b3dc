"""Reading the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from audience_engine.session import new_run_folder
from audience_engine.sources.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one table with its declared schema.

    ``location`` is a folder holding ``<name>.parquet`` files or folders. The
    scan stays lazy, so the filters and projections of the caller reach the
    Parquet reader (pushed filters, pruned columns, skipped row groups).
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(location, name))


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``; a path that does not exist yet reads as empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the file system Spark uses for it (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a table to a fresh folder under the shared work root and read it back.

    The copy cuts a long plan short and survives the loss of executors.
    """
    path = f"{new_run_folder(df.sparkSession, job)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
