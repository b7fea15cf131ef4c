"""Credit metering: per-day trees, hourly load beside credits, idle hours and attribution.

Metered hours (``warehouse_meter``, each warehouse hour once) are matched to
queries by time.  The match is an interval condition, ``start_time`` of a
query inside a meter row's ``[start_time, end_time)``; it is planned as an
equi-join on (warehouse, UTC hour bucket) followed by the exact interval
filter, with each meter row expanded to the hour buckets it covers.  Spark
then uses a hash or sort-merge join instead of a nested loop, and the
result stays exact for meter rows of any length.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.functions.time import MICROS_PER_HOUR, utc_day, utc_hour
from gridlens.operators import grouping
from gridlens.plans.tables import FINAL_RECORDS_SQL, final_records, metered_hours

METER_HOURS_SQL = "SELECT DISTINCT ON (warehouse_id, start_time) * FROM warehouse_meter"


def hour_buckets(meter: DataFrame) -> DataFrame:
    """Meter rows with one ``_bucket`` row per UTC hour that ``[start_time, end_time)`` touches."""
    start = F.unix_micros("start_time")
    last = F.unix_micros("end_time") - F.lit(1)
    first_bucket = start - F.pmod(start, F.lit(MICROS_PER_HOUR))
    last_bucket = F.greatest(last - F.pmod(last, F.lit(MICROS_PER_HOUR)), first_bucket)
    buckets = F.sequence(first_bucket, last_bucket, F.lit(MICROS_PER_HOUR))
    return meter.withColumn("_bucket", F.explode(buckets))


def records_in_meter_hours(records: DataFrame, meter: DataFrame) -> DataFrame:
    """Pairs of a query record and the meter row whose interval holds its start time.

    ``records`` needs ``warehouse_id`` and ``start_time``; meter columns come
    back prefixed with ``m_``.
    """
    m = hour_buckets(meter).select(
        F.col("warehouse_id").alias("m_warehouse_id"),
        F.col("start_time").alias("m_start_time"),
        F.col("end_time").alias("m_end_time"),
        *[F.col(c).alias(f"m_{c}") for c in meter.columns if c not in ("warehouse_id", "start_time", "end_time")],
        "_bucket",
    )
    micros = F.unix_micros("start_time")
    r = records.where(F.col("warehouse_id").isNotNull() & F.col("start_time").isNotNull()).withColumn(
        "_bucket", micros - F.pmod(micros, F.lit(MICROS_PER_HOUR))
    )
    cond = (
        (r["warehouse_id"] == m["m_warehouse_id"])
        & (r["_bucket"] == m["_bucket"])
        & (r["start_time"] >= m["m_start_time"])
        & (r["start_time"] < m["m_end_time"])
    )
    return r.join(m, cond).drop("_bucket")


def warehouse_credit_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metered credits per warehouse name and per UTC day within it."""
    meter = metered_hours(spark, data_dir).withColumn("day", utc_day("start_time"))
    tree = grouping.group_tree(meter, ["warehouse_name", "day"], ["credits_used"])
    return tree.select(
        "warehouse_name",
        "day",
        "level",
        F.col("leaf_count").alias("hours"),
        "sum_credits_used",
    )


WAREHOUSE_CREDIT_TREE_SQL = f"""
WITH m AS ({METER_HOURS_SQL})
SELECT warehouse_name, CAST(timezone('UTC', start_time) AS DATE) AS day,
       CAST(2 - grouping(CAST(timezone('UTC', start_time) AS DATE)) AS INTEGER) AS level,
       count(*) AS hours, sum(credits_used) AS sum_credits_used
FROM m GROUP BY GROUPING SETS ((warehouse_name), (warehouse_name, CAST(timezone('UTC', start_time) AS DATE)))
"""


def daily_credit_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily credits per warehouse with the running total over its days."""
    meter = metered_hours(spark, data_dir)
    days = meter.groupBy("warehouse_id", utc_day("start_time").alias("day")).agg(
        F.sum("credits_used").alias("day_credits")
    )
    # One row per warehouse and day reaches this window, however many hours were metered.
    upto = Window.partitionBy("warehouse_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("running_credits", F.sum("day_credits").over(upto))


DAILY_CREDIT_RUNNING_TOTAL_SQL = f"""
WITH m AS ({METER_HOURS_SQL}),
d AS (SELECT warehouse_id, CAST(timezone('UTC', start_time) AS DATE) AS day, sum(credits_used) AS day_credits
      FROM m GROUP BY 1, 2)
SELECT warehouse_id, day, day_credits,
       sum(day_credits) OVER (PARTITION BY warehouse_id ORDER BY day ROWS UNBOUNDED PRECEDING) AS running_credits
FROM d
"""


def warehouse_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per warehouse and UTC hour: queries started, queued and executing time, and metered credits."""
    recs = final_records(spark, data_dir).where(F.col("warehouse_id").isNotNull())
    load = recs.groupBy("warehouse_id", utc_hour("start_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("queries"),
        F.sum("queued_overload_ms").alias("queued_ms"),
        F.sum("execution_ms").alias("exec_ms"),
    )
    meter = metered_hours(spark, data_dir).select(
        "warehouse_id", utc_hour("start_time").alias("hour"), "credits_used"
    )
    both = load.join(meter, ["warehouse_id", "hour"], "full")
    return both.select(
        "warehouse_id",
        "hour",
        F.coalesce("queries", F.lit(0)).cast("bigint").alias("queries"),
        F.coalesce("queued_ms", F.lit(0)).cast("bigint").alias("queued_ms"),
        F.coalesce("exec_ms", F.lit(0)).cast("bigint").alias("exec_ms"),
        "credits_used",
    )


WAREHOUSE_HOURLY_LOAD_SQL = f"""
WITH final AS ({FINAL_RECORDS_SQL}), m AS ({METER_HOURS_SQL}),
load AS (SELECT warehouse_id, timezone('UTC', date_trunc('hour', timezone('UTC', start_time))) AS hour,
         count(*) AS queries, sum(queued_overload_ms) AS queued_ms, sum(execution_ms) AS exec_ms
         FROM final WHERE warehouse_id IS NOT NULL GROUP BY 1, 2),
mh AS (SELECT warehouse_id, timezone('UTC', date_trunc('hour', timezone('UTC', start_time))) AS hour, credits_used FROM m)
SELECT coalesce(load.warehouse_id, mh.warehouse_id) AS warehouse_id, coalesce(load.hour, mh.hour) AS hour,
       coalesce(queries, 0)::BIGINT AS queries, coalesce(queued_ms, 0)::BIGINT AS queued_ms,
       coalesce(exec_ms, 0)::BIGINT AS exec_ms, credits_used
FROM load FULL JOIN mh ON load.warehouse_id = mh.warehouse_id AND load.hour = mh.hour
"""


def warehouse_idle_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per warehouse: metered hours, idle hours (no query started) and their compute credits."""
    meter = metered_hours(spark, data_dir)
    recs = final_records(spark, data_dir).select("warehouse_id", "start_time")
    busy = (
        records_in_meter_hours(recs, meter.select("warehouse_id", "start_time", "end_time"))
        .select(F.col("m_warehouse_id").alias("warehouse_id"), F.col("m_start_time").alias("start_time"))
        .distinct()
        .withColumn("_busy", F.lit(True))
    )
    hours = meter.join(busy, ["warehouse_id", "start_time"], "left")
    idle = F.col("_busy").isNull()
    return hours.groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("metered_hours"),
        F.count_if(idle).alias("idle_hours"),
        F.sum("credits_compute").alias("credits_compute"),
        F.coalesce(F.sum(F.when(idle, F.col("credits_compute"))), F.lit(0.0)).alias("idle_credits"),
    )


WAREHOUSE_IDLE_CREDITS_SQL = f"""
WITH final AS ({FINAL_RECORDS_SQL}), m AS ({METER_HOURS_SQL}),
flagged AS (SELECT m.*, NOT EXISTS (SELECT 1 FROM final f WHERE f.warehouse_id = m.warehouse_id
            AND f.start_time >= m.start_time AND f.start_time < m.end_time) AS idle FROM m)
SELECT warehouse_id, count(*) AS metered_hours, count(*) FILTER (WHERE idle) AS idle_hours,
       sum(credits_compute) AS credits_compute,
       coalesce(sum(credits_compute) FILTER (WHERE idle), 0.0) AS idle_credits
FROM flagged GROUP BY warehouse_id
"""


def attributed_credits(records: DataFrame, meter: DataFrame) -> DataFrame:
    """Records matched to their metered hour, with ``credits``: their share of its compute credits.

    The share is by execution time, or equal when the hour's queries have no
    execution time at all; per hour the shares add up to ``credits_compute``.
    """
    pairs = records_in_meter_hours(records, meter)
    hour_key = ["m_warehouse_id", "m_start_time"]
    # One row per metered hour; Spark broadcasts it only if it measures it small.
    totals = pairs.groupBy(*hour_key).agg(
        F.sum("execution_ms").alias("_hour_exec"), F.count(F.lit(1)).alias("_hour_queries")
    )
    share = F.when(
        F.col("_hour_exec") == 0, F.col("m_credits_compute") / F.col("_hour_queries")
    ).otherwise(F.col("m_credits_compute") * F.col("execution_ms") / F.col("_hour_exec"))
    return pairs.join(totals, hour_key).withColumn("credits", share.cast("double"))


def _meter_and_records(spark: SparkSession, data_dir: str, *columns: str) -> tuple[DataFrame, DataFrame]:
    meter = metered_hours(spark, data_dir).select("warehouse_id", "start_time", "end_time", "credits_compute")
    recs = final_records(spark, data_dir).select("warehouse_id", "start_time", "execution_ms", *columns)
    return recs, meter


def credit_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each metered hour's compute credits shared among the queries started in it, by execution time."""
    recs, meter = _meter_and_records(spark, data_dir, "query_id")
    return attributed_credits(recs, meter).select("query_id", "warehouse_id", "credits")


CREDIT_ATTRIBUTION_SQL = f"""
WITH final AS ({FINAL_RECORDS_SQL}), m AS ({METER_HOURS_SQL}),
pairs AS (SELECT f.query_id, f.warehouse_id, f.execution_ms, m.start_time AS hour, m.credits_compute
          FROM final f JOIN m ON f.warehouse_id = m.warehouse_id
          AND f.start_time >= m.start_time AND f.start_time < m.end_time),
totals AS (SELECT warehouse_id, hour, sum(execution_ms) AS hour_exec, count(*) AS hour_queries
           FROM pairs GROUP BY 1, 2)
SELECT query_id, p.warehouse_id,
       CASE WHEN hour_exec = 0 THEN credits_compute / hour_queries
            ELSE credits_compute * execution_ms / hour_exec END AS credits
FROM pairs p JOIN totals t ON p.warehouse_id = t.warehouse_id AND p.hour = t.hour
"""


def credit_per_query_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributed compute credits per query shape and UTC day, to rank shapes by cost."""
    recs, meter = _meter_and_records(spark, data_dir, "query_hash")
    shared = attributed_credits(recs, meter)
    return shared.groupBy("query_hash", utc_day("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"), F.sum("credits").alias("credits")
    )


CREDIT_PER_QUERY_SHAPE_SQL = f"""
WITH final AS ({FINAL_RECORDS_SQL}), m AS ({METER_HOURS_SQL}),
pairs AS (SELECT f.query_hash, f.start_time, f.warehouse_id, f.execution_ms, m.start_time AS hour, m.credits_compute
          FROM final f JOIN m ON f.warehouse_id = m.warehouse_id
          AND f.start_time >= m.start_time AND f.start_time < m.end_time),
totals AS (SELECT warehouse_id, hour, sum(execution_ms) AS hour_exec, count(*) AS hour_queries FROM pairs GROUP BY 1, 2)
SELECT query_hash, CAST(timezone('UTC', p.start_time) AS DATE) AS day, count(*) AS runs,
       sum(CASE WHEN hour_exec = 0 THEN credits_compute / hour_queries
                ELSE credits_compute * execution_ms / hour_exec END) AS credits
FROM pairs p JOIN totals t ON p.warehouse_id = t.warehouse_id AND p.hour = t.hour
GROUP BY 1, 2
"""


FORECAST_DAYS = 14
FORECAST_WEEKS = 6


def forecast_daily(daily: DataFrame, keys: list[str], value: str, first_day: Column) -> DataFrame:
    """Each of the FORECAST_DAYS days from ``first_day`` per key, with the ``value`` to expect as ``forecast``.

    It is halfway between the mean of that weekday and the mean of all days, over the last FORECAST_WEEKS weeks before ``first_day``,
    so that neither one odd day nor a weekday's few values weigh much. A day without a row counts as 0 from the key's first one on.
    """
    known = daily.where(F.col("day") < first_day)
    recent = F.col("day") >= F.date_sub(first_day, 7 * FORECAST_WEEKS)
    weekday = F.weekday("day")
    sums = known.groupBy(*keys).agg(
        F.min("day").alias("_first"),
        F.coalesce(F.sum(F.when(recent, F.col(value))), F.lit(0.0)).alias("_all"),
        *(F.coalesce(F.sum(F.when(recent & (weekday == d), F.col(value))), F.lit(0.0)).alias(f"_{d}") for d in range(7)),
    )
    days = F.least(F.datediff(first_day, "_first"), F.lit(7 * FORECAST_WEEKS))
    ahead = sums.withColumn("_ahead", F.explode(F.sequence(F.lit(0), F.lit(FORECAST_DAYS - 1)))).withColumn("day", F.date_add(first_day, F.col("_ahead")))
    same = F.get(F.array(*(f"_{d}" for d in range(7))), weekday)
    # how many of the days before the forecast had the same weekday
    weeks = F.floor((days + F.pmod("_ahead", F.lit(7))) / 7)
    overall = F.col("_all") / days
    return ahead.select(*keys, "day", ((F.when(weeks > 0, same / weeks).otherwise(overall) + overall) / 2).alias("forecast"))


def credit_forecast(spark: SparkSession, data_dir: str, first_day: datetime.date | None = None) -> DataFrame:
    """Each warehouse's credits expected on 14 days, beside those metered; by default the last 14 days that were metered."""
    meter = metered_hours(spark, data_dir).where("warehouse_id is not null")
    if first_day is None:
        last = meter.agg(F.max(utc_day("start_time"))).first()[0]
        first_day = last and last - datetime.timedelta(days=FORECAST_DAYS - 1)
    daily = meter.groupBy("warehouse_id", utc_day("start_time").alias("day")).agg(F.sum("credits_used").alias("credits"))
    ahead = forecast_daily(daily, ["warehouse_id"], "credits", F.lit(first_day).cast("date"))
    credits = F.coalesce("credits", F.lit(0.0)).alias("credits")
    return ahead.join(daily, ["warehouse_id", "day"], "left").select("warehouse_id", "day", credits, F.greatest("forecast", F.lit(0.0)).alias("forecast"))


CREDIT_FORECAST_SQL = f"""
WITH daily AS (SELECT warehouse_id, CAST(timezone('UTC', start_time) AS DATE) AS day, sum(credits_used) AS credits
               FROM ({METER_HOURS_SQL}) WHERE warehouse_id IS NOT NULL GROUP BY 1, 2),
p AS (SELECT max(day) - 13 AS d0 FROM daily),
firsts AS (SELECT warehouse_id, min(day) AS first_day FROM daily, p WHERE day < d0 GROUP BY 1),
past AS (SELECT f.warehouse_id, d0 - k::INT AS day, coalesce(d.credits, 0) AS c
         FROM firsts f CROSS JOIN p CROSS JOIN range(1, 43) r(k)
         LEFT JOIN daily d ON d.warehouse_id = f.warehouse_id AND d.day = d0 - k::INT WHERE d0 - k::INT >= first_day),
ahead AS (SELECT warehouse_id, d0 + h::INT AS day FROM firsts CROSS JOIN p CROSS JOIN range(14) r(h))
SELECT a.warehouse_id, a.day, coalesce(any_value(d.credits), 0) AS credits,
       (coalesce(avg(past.c) FILTER (WHERE dayofweek(past.day) = dayofweek(a.day)), avg(past.c)) + avg(past.c)) / 2 AS forecast
FROM ahead a JOIN past USING (warehouse_id) LEFT JOIN daily d ON d.warehouse_id = a.warehouse_id AND d.day = a.day
GROUP BY 1, 2
"""
