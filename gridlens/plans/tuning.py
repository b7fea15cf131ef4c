"""Reports for tuning warehouses and queries: suspension, slower query shapes, and the tables that queries read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.functions.time import MICROS_PER_DAY, MICROS_PER_SECOND, utc_day, utc_hour, whole_seconds_between
from gridlens.operators.sequence import bucketed_running_sum
from gridlens.operators.timeline import as_of_join, overlapping_pairs
from gridlens.plans.tables import FINAL_RECORDS_SQL, final_records, latest_records, metered_hours, read_table
from gridlens.session import fresh_work_path
from gridlens.sinks.files import snapshot


def busy_gaps(runs: DataFrame) -> DataFrame:
    """``runs`` (warehouse_id, start, end in microseconds) with ``gap``: how long no query ran before a start, or 0.

    Runs are ordered within each start hour only; what earlier hours contribute is their latest end, one row per hour.
    So the runs of a busy warehouse are spread over many tasks.
    """
    hourly = runs.groupBy("warehouse_id", "hour").agg(F.max("end").alias("last_end"))
    earlier = Window.partitionBy("warehouse_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hourly.select("warehouse_id", "hour", F.max("last_end").over(earlier).alias("before"))
    in_hour = Window.partitionBy("warehouse_id", "hour").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    busy_until = F.greatest("before", F.max("end").over(in_hour))
    gap = F.greatest(F.col("start") - F.coalesce(busy_until, F.col("start")), F.lit(0))
    return runs.join(before, ["warehouse_id", "hour"]).withColumn("gap", gap)


def auto_suspend_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per warehouse: seconds it ran queries, seconds it stayed up idle between them, and how often it suspended.

    A gap longer than ``auto_suspend_s`` keeps the warehouse up for that long only; without the setting it never
    suspends. The time before the first query and after the last one isn't counted.
    """
    runs = final_records(spark, data_dir).where("end_time > start_time and warehouse_id is not null")
    runs = runs.select(
        "warehouse_id", utc_hour("start_time").alias("hour"), F.unix_micros("start_time").alias("start"), F.unix_micros("end_time").alias("end")
    )
    warehouses = read_table(spark, data_dir, "warehouse_defs").select("warehouse_id", "auto_suspend_s")
    limit = F.greatest("auto_suspend_s", F.lit(0)).cast("long") * F.lit(MICROS_PER_SECOND)
    limit = F.when(F.col("auto_suspend_s").isNotNull(), limit)
    suspends = F.coalesce(F.col("gap") > limit, F.lit(False))
    per_warehouse = busy_gaps(runs).join(warehouses, "warehouse_id").groupBy("warehouse_id").agg(
        (F.max("end") - F.min("start") - F.sum("gap")).alias("busy"),
        F.sum(F.when(suspends, limit).otherwise(F.col("gap"))).alias("idle_up"),
        F.count_if(suspends).alias("suspends"),
    )
    return per_warehouse.select(
        "warehouse_id",
        (F.col("busy") / MICROS_PER_SECOND).alias("busy_s"),
        (F.col("idle_up") / MICROS_PER_SECOND).alias("idle_up_s"),
        "suspends",
    )


AUTO_SUSPEND_REVIEW_SQL = f"""
WITH runs AS (SELECT warehouse_id, epoch_us(start_time) AS s, epoch_us(end_time) AS e
              FROM ({FINAL_RECORDS_SQL}) WHERE end_time > start_time),
gaps AS (SELECT *, greatest(0, s - coalesce(max(e) OVER (PARTITION BY warehouse_id ORDER BY s, e
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), s)) AS gap FROM runs),
timed AS (SELECT g.*, 1000000 * CASE WHEN auto_suspend_s < 0 THEN 0 ELSE auto_suspend_s::BIGINT END AS up
          FROM gaps g JOIN warehouse_defs d ON g.warehouse_id = d.warehouse_id)
SELECT warehouse_id, (max(e) - min(s) - sum(gap)) / 1e6 AS busy_s,
       sum(CASE WHEN gap > up THEN up ELSE gap END) / 1e6 AS idle_up_s, count(*) FILTER (WHERE gap > up) AS suspends
FROM timed GROUP BY warehouse_id
"""


def query_shape_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median run time of each query shape per week, beside that of the latest earlier week in which it ran."""
    done = final_records(spark, data_dir).where("execution_status = 'SUCCESS'")
    day = utc_day("start_time")
    weekly = done.groupBy("query_hash", F.date_sub(day, F.weekday(day)).alias("week")).agg(
        F.count("*").alias("runs"), F.percentile("total_elapsed_ms", 0.5).alias("median_ms")
    )
    earlier = F.lag("median_ms").over(Window.partitionBy("query_hash").orderBy("week"))
    compared = weekly.withColumn("previous_ms", earlier)
    return compared.withColumn("change", F.try_divide("median_ms", "previous_ms"))


QUERY_SHAPE_TREND_SQL = f"""
WITH weekly AS (SELECT query_hash, CAST(date_trunc('week', timezone('UTC', start_time)) AS DATE) AS week, count(*) AS runs,
                       quantile_cont(total_elapsed_ms::DOUBLE, 0.5) AS median_ms
                FROM ({FINAL_RECORDS_SQL}) WHERE execution_status = 'SUCCESS' GROUP BY 1, 2),
compared AS (SELECT *, lag(median_ms) OVER (PARTITION BY query_hash ORDER BY week) AS previous_ms FROM weekly)
SELECT *, median_ms / nullif(previous_ms, 0) AS change FROM compared
"""

_NAME = r'(?:"[^"]++"|[\p{L}_][\p{L}\p{N}_$]*+)'
_WORD_START = r"(?<![\p{L}\p{N}_$])"
# Text literals, comments, and the FROM of expressions and deletions, none of which names a table that is read.
_NOT_READ = r"""("[^"]*+")|'[^']*+'|--[^\n]*+|/\*(?s:.*?)\*/|(?i:""" + _WORD_START + r"""(?:delete\s++from|extract\s*+\([^()]*+\)))"""
_PATH = rf"{_NAME}(?:\.{_NAME})*+"
_TABLE = rf"(?!(?:lateral|table|unnest)\b){_PATH}(?!\s*+\()"
# A table, and those that follow it after commas; a name before a comma is an alias.
_READ = rf"(?i){_WORD_START}(?:from|join|using)\s++({_TABLE}(?:(?:\s++(?:as\s++)?+{_NAME})?+\s*+,\s*+{_TABLE})*+)"
_NAMED_SUBQUERY = rf"(?i)(?:{_WORD_START}with(?:\s++recursive)?+\s++|,\s*+)({_NAME})\s++as\s*+\("


def tables_read(sql: Column | str) -> Column:
    """The distinct names that follow FROM, JOIN or USING in a SQL text, without its own named subqueries.

    Names are lower-cased unless they are quoted. In a list with commas, tables after a subquery aren't found.
    """
    bare = F.regexp_replace(sql, _NOT_READ, "$1 ")

    def found(text: Column, pattern: str) -> Column:
        return F.regexp_extract_all(text, F.lit(pattern), F.lit(1))

    def lowered(names: Column) -> Column:
        return F.transform(names, lambda n: F.when(n.contains('"'), n).otherwise(F.lower(n)))

    tables = F.flatten(F.transform(found(bare, _READ), lambda tables: found(tables, rf"(?:^|,)\s*+({_PATH})")))
    return F.array_except(lowered(tables), lowered(found(bare, _NAMED_SUBQUERY)))


def table_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables that queries read, those with the most query time first: runs, users and time spent."""
    runs = read_table(spark, data_dir, "query_runs")
    # names are taken from the text first, so the text itself is never shuffled
    named = latest_records(runs.select("query_id", "exported_at", "user_name", "total_elapsed_ms", tables_read("query_text").alias("tables")))
    per_user = named.select(F.explode("tables").alias("table_name"), "user_name", "total_elapsed_ms").groupBy("table_name", "user_name")
    per_user = per_user.agg(F.count("*").alias("runs"), F.sum("total_elapsed_ms").alias("elapsed"))
    usage = per_user.groupBy("table_name").agg(
        F.sum("runs").alias("runs"), F.count("user_name").alias("users"), F.sum("elapsed").alias("sum_elapsed_ms")
    )
    return usage.orderBy(F.desc_nulls_last("sum_elapsed_ms"), "table_name")


def cold_start_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per query, the last metered hour of its warehouse that was over when it started, and how long that was ago."""
    runs = final_records(spark, data_dir).where("warehouse_id is not null").select("query_id", "warehouse_id", "execution_ms", "start_time")
    meter = metered_hours(spark, data_dir).select("warehouse_id", "start_time", "end_time", "credits_used")
    found = as_of_join(runs, meter, ["warehouse_id"], "start_time", "end_time", "start_time", name="meter")
    return found.select(
        "query_id", "warehouse_id", "execution_ms", F.col("meter.start_time").alias("meter_start"), F.col("meter.credits_used").alias("credits_used"),
        whole_seconds_between("start_time", "meter.end_time").alias("gap_s"),
    )


COLD_START_REVIEW_SQL = f"""
WITH runs AS (SELECT * FROM ({FINAL_RECORDS_SQL}) WHERE warehouse_id IS NOT NULL),
met AS (SELECT r.query_id, m.* FROM runs r JOIN (SELECT DISTINCT * FROM warehouse_meter) m
        ON m.warehouse_id = r.warehouse_id AND m.end_time <= r.start_time
        QUALIFY row_number() OVER (PARTITION BY r.query_id ORDER BY m.end_time DESC, m.start_time DESC) = 1)
SELECT r.query_id, r.warehouse_id, r.execution_ms, m.start_time AS meter_start, m.credits_used,
       CAST(floor((epoch_us(r.start_time) - epoch_us(m.end_time)) / 1000000) AS BIGINT) AS gap_s
FROM runs r LEFT JOIN met m ON r.query_id = m.query_id
"""

SLOW_MS = 60_000


def slow_query_neighbours(spark: SparkSession, data_dir: str, slow_ms: int = SLOW_MS) -> DataFrame:
    """The queries that ran on the same warehouse beside each slow one, and for how long; one row without any for a slow query that ran alone."""
    runs = final_records(spark, data_dir).where("warehouse_id is not null and end_time > start_time")
    runs = runs.select("query_id", "warehouse_id", "start_time", "end_time", (F.col("total_elapsed_ms") >= slow_ms).alias("slow"))
    slow = runs.where("slow")
    pairs = overlapping_pairs(slow, runs, ["warehouse_id"], "start_time", "end_time").where("left.query_id <> right.query_id")
    pairs = pairs.select(F.col("left.query_id").alias("slow_id"), F.col("right.query_id").alias("other_id"), (F.col("overlap_us") / MICROS_PER_SECOND).alias("overlap_s"))
    pairs = snapshot(pairs, fresh_work_path(spark, "neighbours"))
    alone = slow.select(F.col("query_id").alias("slow_id")).join(pairs, "slow_id", "left_anti")
    return pairs.union(alone.select("slow_id", F.lit(None).cast("string"), F.lit(0.0)))


SLOW_QUERY_NEIGHBOURS_SQL = f"""
WITH runs AS (SELECT * FROM ({FINAL_RECORDS_SQL}) WHERE warehouse_id IS NOT NULL AND end_time > start_time)
SELECT s.query_id AS slow_id, o.query_id AS other_id,
       CASE WHEN o.query_id IS NULL THEN 0
            ELSE (epoch_us(least(s.end_time, o.end_time)) - epoch_us(greatest(s.start_time, o.start_time))) / 1000000 END AS overlap_s
FROM (SELECT * FROM runs WHERE total_elapsed_ms >= {SLOW_MS}) s LEFT JOIN runs o
  ON s.warehouse_id = o.warehouse_id AND s.query_id <> o.query_id AND s.start_time < o.end_time AND o.start_time < s.end_time
"""


def failure_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per failed query, whether the same user got the same query shape to work later, after how many tries and seconds."""
    shape = ["user_name", "query_hash"]
    runs = final_records(spark, data_dir).select("query_id", *shape, "error_code", "execution_status", "start_time", F.lit(1).alias("one"))
    # tries are numbered in order; looking back from the end, the latest earlier success is the next one
    tries = bucketed_running_sum(runs, shape, "start_time", ["query_id"], "one", MICROS_PER_DAY).withColumn("before_end", -F.col("running"))
    tries = snapshot(tries.select(*runs.columns, "running", "before_end"), fresh_work_path(spark, "tries"))
    failed = tries.where(F.col("execution_status").isin("FAIL", "INCIDENT"))
    worked = tries.where("execution_status = 'SUCCESS'").select(*shape, "query_id", "start_time", "running", "before_end")
    found = as_of_join(failed, worked, shape, "before_end", "before_end", "query_id", name="fixed", bucket_micros=100_000)
    last = tries.groupBy(*shape).agg(F.max("running").alias("last"))
    return found.join(last, shape).select(
        "query_id", "user_name", "error_code", F.col("fixed.query_id").alias("fixed_id"), (F.coalesce("fixed.running", "last") - F.col("running")).alias("tries"),
        whole_seconds_between("fixed.start_time", "start_time").alias("wait_s"),
    )


FAILURE_RECOVERY_SQL = f"""
WITH tries AS (SELECT *, row_number() OVER (PARTITION BY user_name, query_hash ORDER BY start_time, query_id) AS n,
                      count(*) OVER (PARTITION BY user_name, query_hash) AS last FROM ({FINAL_RECORDS_SQL})),
fixed AS (SELECT f.query_id AS failed_id, s.* FROM tries f JOIN tries s
          ON s.user_name = f.user_name AND s.query_hash = f.query_hash AND s.n > f.n AND s.execution_status = 'SUCCESS'
          WHERE f.execution_status IN ('FAIL', 'INCIDENT')
          QUALIFY row_number() OVER (PARTITION BY f.query_id ORDER BY s.n) = 1)
SELECT f.query_id, f.user_name, f.error_code, s.query_id AS fixed_id, coalesce(s.n, f.last) - f.n AS tries,
       CAST(floor((epoch_us(s.start_time) - epoch_us(f.start_time)) / 1000000) AS BIGINT) AS wait_s
FROM tries f LEFT JOIN fixed s ON s.failed_id = f.query_id WHERE f.execution_status IN ('FAIL', 'INCIDENT')
"""
