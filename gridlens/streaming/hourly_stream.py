"""Distinct queries started per warehouse and hour, counted from a stream of export files.

Every micro-batch adds a folder with its distinct (warehouse, hour, query) keys to a table (see ``gridlens.sinks.folders``),
where folders of like size are merged, and the counts are taken over all of them. So the stream keeps no state, no record is
dropped for lateness, and repeated or superseded records of a query count once per hour. The same goes for the keys of a
micro-batch that is replayed after a stop, and for those of another stream into the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridlens.functions.time import utc_hour
from gridlens.schemas import QUERY_RUNS
from gridlens.sinks.folders import add_folder, folders_of, read_folders, read_manifest


def start_hourly_stream(
    spark: SparkSession,
    source_dir: str,
    target: str,
    checkpoint: str,
    files_per_batch: int = 8,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start collecting keys from the Parquet files in ``source_dir``."""
    records = spark.readStream.schema(QUERY_RUNS).option("maxFilesPerTrigger", str(files_per_batch)).parquet(source_dir)
    keys = records.where(F.col("start_time").isNotNull()).select("warehouse_name", utc_hour("start_time").alias("window_start"), "query_id")

    def save(batch: DataFrame, batch_id: int) -> None:
        add_folder(batch.distinct(), target, "keys", DataFrame.distinct)

    writer = keys.writeStream.foreachBatch(save).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_hourly_counts(spark: SparkSession, target: str) -> DataFrame:
    """The current count per warehouse and hour."""
    keys = read_folders(spark, target, folders_of(read_manifest(spark, target), "keys")).distinct()
    return keys.groupBy("warehouse_name", "window_start").agg(F.count("query_id").alias("queries"))


def count_hourly_stream(spark: SparkSession, source_dir: str, target: str, checkpoint: str, files_per_batch: int = 8) -> DataFrame:
    """Process every file present in ``source_dir`` and return the current counts."""
    start_hourly_stream(spark, source_dir, target, checkpoint, files_per_batch).awaitTermination()
    return read_hourly_counts(spark, target)
