"""Query-history files ingested continuously into the upserted table of latest records.

Each micro-batch is merged into the day-partitioned history table with the
same idempotent upsert as the daily batch job (``gridlens.sinks.history_table``).
The stream's checkpoint records which files each micro-batch read; after a
stop, the query restarts from the checkpoint and a micro-batch that was
interrupted is replayed, which the upsert absorbs.  Lateness never drops a
record: the latest export wins whenever it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridlens.schemas import QUERY_RUNS
from gridlens.sinks.history_table import merge_batch, read_history_table

OUTPUT_COLUMNS = (
    "query_id",
    "execution_status",
    "warehouse_name",
    "start_time",
    "end_time",
    "total_elapsed_ms",
    "exported_at",
)


def start_history_stream(
    spark: SparkSession,
    source_dir: str,
    target: str,
    checkpoint: str,
    files_per_batch: int = 8,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start the ingest stream from Parquet files in ``source_dir`` into ``target``."""
    stream = (
        spark.readStream.schema(QUERY_RUNS)
        .option("maxFilesPerTrigger", str(files_per_batch))
        .parquet(source_dir)
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch.sparkSession, batch, target)

    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def ingest_history_stream(
    spark: SparkSession, source_dir: str, target: str, checkpoint: str, files_per_batch: int = 8
) -> DataFrame:
    """Process every file present in ``source_dir`` and return the latest record per query."""
    query = start_history_stream(spark, source_dir, target, checkpoint, files_per_batch)
    query.awaitTermination()
    return read_history_table(spark, target).select(*OUTPUT_COLUMNS)
