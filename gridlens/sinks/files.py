"""Snapshots and delimited-text export.

* ``snapshot`` writes a result once as Parquet and returns a DataFrame over
  the written files, so every later view, page and edit reads the same rows
  even when the source is a remote database or changes underneath.
* ``export_csv`` writes comma-separated text that reads back to the same
  rows: a header line, ``\\N`` for null (empty text stays ``""``; text that
  is backslashes followed by ``N`` gets one more backslash), double
  quotes escaped by doubling, no trimming, timestamps with microseconds and
  an explicit UTC offset, and multi-line values kept inside quotes.

Both refuse a path that already exists and leave it untouched.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARKER = "\\N"
MARKER_LIKE = r"\A\\+N\z"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
DATE_FORMAT = "yyyy-MM-dd"

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
    "dateFormat": DATE_FORMAT,
    "encoding": "UTF-8",
}


def snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` (which must not exist) and read it from there."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _each_text(df: DataFrame, pattern: str, change: Callable[[Column], Column]) -> DataFrame:
    """``df`` with ``change`` made to the values of text columns that match ``pattern``."""
    texts = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]
    return df.withColumns({n: F.when(F.col(f"`{n}`").rlike(pattern), change(F.col(f"`{n}`"))).otherwise(F.col(f"`{n}`")) for n in texts})


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as delimited text under ``path`` (which must not exist)."""
    (
        _each_text(df, MARKER_LIKE, lambda c: F.concat(F.lit("\\"), c))
        .write.mode("errorifexists")
        .options(**CSV_OPTIONS)
        .option("quoteAll", "false")
        .option("escapeQuotes", "true")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read text written by ``export_csv`` with the declared ``schema``."""
    rows = (
        spark.read.options(**CSV_OPTIONS)
        .option("emptyValue", "")
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )
    return _each_text(rows, MARKER_LIKE, lambda c: F.substr(c, F.lit(2)))
