"""Grid edits matched with the query records that they change, while both arrive as streams.

Either side may come first. Spark's stream-to-stream join keeps the few columns it needs of both, without a watermark, so an
edit waits for its record however long that takes. Matches, and the edits themselves, are collected in a table of folders.
Of an edit's rows the one with the latest export counts, so a replayed micro-batch or a repeated record changes nothing.

The join's state grows with both streams; on a cluster, keep it in RocksDB (`spark.sql.streaming.stateStore.providerClass`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridlens.schemas import GRID_EDITS, QUERY_RUNS
from gridlens.sinks.folders import add_folder, folders_of, read_folders, read_manifest

EDIT = ("edit_id", "query_id", "column_name", "edited_by", "edited_at")
RECORD = ("exported_at", "user_name", "execution_status")


def latest_matches(rows: DataFrame) -> DataFrame:
    """One row per edit, with the latest exported record found for it."""
    latest = rows.groupBy("edit_id").agg(*(F.first(c).alias(c) for c in EDIT[1:]), F.max(F.struct(*RECORD)).alias("record"))
    return latest.select(*EDIT, "record.*")


def start_matching(
    spark: SparkSession, edits_dir: str, records_dir: str, target: str, checkpoint: str, files_per_batch: int = 8, available_now: bool = True, interval: str = "1 minute"
) -> StreamingQuery:
    """Start matching the edits and query records in two folders of Parquet files."""

    def stream(folder: str, schema) -> DataFrame:
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", str(files_per_batch)).parquet(folder)

    edits = stream(edits_dir, GRID_EDITS).select(*EDIT)
    matched = edits.join(stream(records_dir, QUERY_RUNS).select("query_id", *RECORD), "query_id").select(*EDIT, *RECORD)
    rows = edits.unionByName(matched, allowMissingColumns=True)

    def save(batch: DataFrame, batch_id: int) -> None:
        add_folder(latest_matches(batch), target, "matches", latest_matches)

    writer = rows.writeStream.foreachBatch(save).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def read_matches(spark: SparkSession, target: str) -> DataFrame:
    """Every edit so far with its record, if any, and whether it was typed before that record's latest export."""
    rows = read_folders(spark, target, folders_of(read_manifest(spark, target), "matches"))
    found = latest_matches(rows).withColumn("stale", F.col("edited_at") < F.col("exported_at"))
    return found.select("edit_id", "query_id", "column_name", "edited_by", "user_name", "execution_status", "exported_at", "stale")


def match_edits(spark: SparkSession, edits_dir: str, records_dir: str, target: str, checkpoint: str, files_per_batch: int = 8) -> DataFrame:
    """Process every file present in both folders and return the matches."""
    start_matching(spark, edits_dir, records_dir, target, checkpoint, files_per_batch).awaitTermination()
    return read_matches(spark, target)
