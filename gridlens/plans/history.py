"""Query-history ingestion: validation with quarantine, daily upserts, day folders, late exports.

The export feed delivers the same query several times (in-flight, final,
re-exported copies) and up to ten days late.  These jobs turn it into one
table of final records and keep that table correct when batches arrive
late, twice, or after a failed run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.time import MICROS_PER_HOUR, utc_day, whole_seconds_between
from gridlens.plans.tables import FINAL_RECORDS_SQL, latest_records, table_path
from gridlens.schemas import QUERY_RUNS
from gridlens.session import fresh_work_path
from gridlens.sinks.history_table import merge_batches, merged_batches, read_history_table
from gridlens.sinks.usage_table import merge_usage, read_usage

STATUSES = ("SUCCESS", "FAIL", "INCIDENT", "RUNNING", "QUEUED")
LATE_AFTER_MICROS = 24 * MICROS_PER_HOUR


def read_history_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw query-history files read with the declared schema."""
    return spark.read.schema(QUERY_RUNS).parquet(path)


def rejection_reason() -> Column:
    """Why a raw record is unusable, or null when it is good."""
    return (
        F.when(F.col("query_id").isNull(), "missing_query_id")
        .when(F.col("start_time").isNull(), "missing_start_time")
        .when(F.col("execution_status").isNull(), "missing_status")
        .when(~F.col("execution_status").isin(*STATUSES), "unknown_status")
        .when(F.col("end_time") < F.col("start_time"), "ends_before_start")
    )


def ingest_query_history(spark: SparkSession, source: str, output: str, quarantine: str) -> DataFrame:
    """Validate raw files, quarantine bad records with a reason and write the final records.

    Both outputs are replaced as a whole and depend only on the input, so a
    rerun after a stop, or a second run, writes the same tables.
    """
    raw = read_history_files(spark, source).withColumn("_reason", rejection_reason())
    raw.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason").write.mode(
        "overwrite"
    ).parquet(quarantine)
    good = raw.where(F.col("_reason").isNull()).drop("_reason")
    latest_records(good).write.mode("overwrite").parquet(output)
    return spark.read.schema(QUERY_RUNS).parquet(output)


def query_history_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the data directory's query history into a fresh table and read it back."""
    base = fresh_work_path(spark, "ingest")
    return ingest_query_history(
        spark, table_path(data_dir, "query_runs"), f"{base}/final", f"{base}/quarantine"
    )


QUERY_HISTORY_INGEST_SQL = f"""
SELECT * FROM (SELECT * FROM query_runs
  WHERE query_id IS NOT NULL AND start_time IS NOT NULL
    AND execution_status IN ('SUCCESS', 'FAIL', 'INCIDENT', 'RUNNING', 'QUEUED')
    AND NOT coalesce(end_time < start_time, FALSE))
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY exported_at DESC) = 1
"""


EXPORT_DAY = "export_day"


def stage_by_export_day(spark: SparkSession, records: DataFrame, path: str) -> DataFrame:
    """Write ``records`` once, one folder per UTC export day, and read them back from there.

    A daily batch is then one folder, read by partition pruning, instead of a
    filter over the whole feed for every batch.
    """
    staged = records.withColumn(EXPORT_DAY, utc_day("exported_at")).hint("rebalance", EXPORT_DAY)
    staged.write.mode("errorifexists").partitionBy(
        EXPORT_DAY
    ).parquet(path)
    return spark.read.parquet(path)


def _day_of(records: DataFrame):
    return F.col(EXPORT_DAY) if EXPORT_DAY in records.columns else utc_day("exported_at")


def export_batches(records: DataFrame, days: int = 1) -> list[tuple[str, Column]]:
    """Batches of ``days`` UTC export days each, oldest first: a label, and the condition that selects the records.

    The label tells the days and what was delivered for them, so a day that comes again with more records is a new batch.
    One row per batch is gathered.
    """
    number = F.floor(F.unix_date(_day_of(records)) / days)
    content = F.sum(F.xxhash64("query_id", "exported_at").cast("decimal(38,0)"))
    found = records.groupBy(number.alias("n")).agg(F.min(_day_of(records)).alias("first"), F.count("*").alias("records"), content.alias("content"))
    return [
        (f"{r['first'].isoformat()}, {days} days, {r['records']} records, {r['content']}", number == r["n"])
        for r in found.where("n is not null").orderBy("n").collect()
    ]


def merge_daily_batches(spark: SparkSession, records: DataFrame, target: str, *columns: str) -> DataFrame:
    """Merge ``records`` into ``target`` one UTC export day at a time, oldest first.

    Batches already merged are skipped, so a stopped run resumes at the first unmerged day; re-merging one changes
    nothing anyway. A day that is delivered again with other records is merged again. Records
    staged by ``stage_by_export_day`` are read from the day folders of the new batches only. Returns the merged table, or ``columns`` of it.
    """
    done = merged_batches(spark, target)
    pending = [(label, condition) for label, condition in export_batches(records) if label not in done]
    merge_batches(spark, records, target, pending)
    return read_history_table(spark, target, *columns)


def query_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily export batches upserted into an empty target; one row per query."""
    base = fresh_work_path(spark, "merge")
    records = read_history_files(spark, table_path(data_dir, "query_runs"))
    staged = stage_by_export_day(spark, records, f"{base}/batches")
    columns = ("query_id", "execution_status", "end_time", "total_elapsed_ms", "exported_at")
    target = merge_daily_batches(spark, staged, f"{base}/target", *columns, "export_days")
    return target.select(*columns, F.size("export_days").cast("int").alias("batches"))


QUERY_HISTORY_MERGE_SQL = f"""
WITH final AS ({FINAL_RECORDS_SQL}),
days AS (SELECT query_id, count(DISTINCT CAST(timezone('UTC', exported_at) AS DATE)) AS batches
         FROM query_runs GROUP BY query_id)
SELECT f.query_id, execution_status, end_time, total_elapsed_ms, exported_at, CAST(batches AS INTEGER) AS batches
FROM final f JOIN days d ON f.query_id = d.query_id
"""


def refresh_usage(spark: SparkSession, records: DataFrame, target: str, days: int = 7) -> DataFrame:
    """Bring the usage summary in ``target`` up to date with ``records``, one batch of export days after the other."""
    done = merged_batches(spark, target)
    if pending := [(label, condition) for label, condition in export_batches(records, days) if label not in done]:
        merge_usage(spark, records, target, pending)
    return read_usage(spark, target)


def usage_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queries, failures, users and time per UTC day and warehouse, kept current while history arrives week by week."""
    base = fresh_work_path(spark, "usage")
    staged = stage_by_export_day(spark, read_history_files(spark, table_path(data_dir, "query_runs")), f"{base}/batches")
    return refresh_usage(spark, staged, f"{base}/summary")


USAGE_SUMMARY_REFRESH_SQL = f"""
SELECT CAST(timezone('UTC', start_time) AS DATE) AS day, warehouse_id, count(*) AS queries,
       count(*) FILTER (WHERE execution_status IN ('FAIL', 'INCIDENT')) AS failed,
       count(*) FILTER (WHERE execution_status IN ('RUNNING', 'QUEUED')) AS in_flight,
       count(DISTINCT user_name) AS users, CAST(sum(total_elapsed_ms) AS BIGINT) AS sum_elapsed_ms,
       CAST(sum(bytes_scanned) AS BIGINT) AS sum_bytes_scanned
FROM ({FINAL_RECORDS_SQL}) GROUP BY 1, 2
"""


def write_day_folders(records: DataFrame, path: str) -> None:
    """Write records partitioned by ``start_day``; only the days present are replaced."""
    (
        records.withColumn("start_day", utc_day("start_time"))
        .hint("rebalance", "start_day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("start_day")
        .parquet(path)
    )


def read_day_folders(spark: SparkSession, path: str) -> DataFrame:
    """The day-partitioned table; a filter on ``start_day`` reads only that day's folder."""
    return spark.read.parquet(path).select(*QUERY_RUNS.names, "start_day")


def query_history_day_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final records written one folder per start day, then read back."""
    records = latest_records(read_history_files(spark, table_path(data_dir, "query_runs")))
    path = fresh_work_path(spark, "day-folders")
    write_day_folders(records, path)
    return read_day_folders(spark, path)


QUERY_HISTORY_DAY_FOLDERS_SQL = f"""
SELECT *, CAST(timezone('UTC', start_time) AS DATE) AS start_day FROM ({FINAL_RECORDS_SQL})
"""


def late_export_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per export day and warehouse, how many arrived over a day late, and the worst delay."""
    raw = read_history_files(spark, table_path(data_dir, "query_runs"))
    since = F.coalesce("end_time", "start_time")
    delay_us = F.unix_micros("exported_at") - F.unix_micros(since)
    return raw.groupBy(utc_day("exported_at").alias("export_day"), "warehouse_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(delay_us > LATE_AFTER_MICROS).alias("late"),
        F.max(whole_seconds_between("exported_at", since)).alias("max_delay_s"),
    )


LATE_EXPORT_REPORT_SQL = """
SELECT CAST(timezone('UTC', exported_at) AS DATE) AS export_day, warehouse_name, count(*) AS records,
       count(*) FILTER (WHERE epoch_us(exported_at) - epoch_us(coalesce(end_time, start_time)) > 86400000000) AS late,
       max(CAST(floor((epoch_us(exported_at) - epoch_us(coalesce(end_time, start_time))) / 1000000) AS BIGINT))
         AS max_delay_s
FROM query_runs GROUP BY 1, 2
"""
