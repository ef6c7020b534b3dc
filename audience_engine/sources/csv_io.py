"""CSV export and ingest of the raw input tables.

The format is a header row, RFC 4180 quoting (a quote inside a value is
doubled), UTF-8, timestamps as ISO-8601 text in UTC, and NULL as an empty
field. Values are written and read without trimming, and records may span
lines, so leading and trailing blanks, commas, quotes, line breaks and long
values survive. An empty string and NULL both become an empty field, the one
distinction CSV cannot keep.

A file whose records may span lines can't be split among readers, so the export
starts a new file after ``ROWS_PER_FILE`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

ROWS_PER_FILE = 500_000
ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampFormat": ISO_TIMESTAMP,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Export a table as a CSV folder."""
    df.write.mode("errorifexists").options(**_OPTIONS).option("quoteAll", "false").option("maxRecordsPerFile", ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Ingest a CSV folder with a declared schema; malformed records fail the read."""
    return (
        spark.read.schema(schema)
        .options(**_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
