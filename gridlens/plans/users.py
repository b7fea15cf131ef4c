"""Users and warehouses: activity by role, unknown and idle users, account quality, name resolution.

The account and warehouse tables are small next to query history, but they
grow with it, so no side is broadcast by hint: Spark broadcasts a side when
its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` (and
adaptive execution re-checks the size at run time), and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.text import is_blank
from gridlens.functions.time import utc_day
from gridlens.operators.sketches import daily_sketches, last_days
from gridlens.plans.tables import FINAL_RECORDS_SQL, final_records, read_table
from gridlens.session import fresh_work_path
from gridlens.sinks.files import snapshot


def user_role_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs, users and time per default role of the users who ran the queries."""
    # Reduce records to one row per user before joining, so the join moves
    # users rather than queries and a busy account is pre-aggregated map-side.
    per_user = final_records(spark, data_dir).groupBy("user_name").agg(
        F.count(F.lit(1)).alias("_runs"), F.sum("total_elapsed_ms").alias("_elapsed")
    )
    users = read_table(spark, data_dir, "user_accounts").select("user_name", "default_role")
    joined = per_user.join(users, "user_name")
    return joined.groupBy("default_role").agg(
        F.countDistinct("user_name").alias("users"),
        F.sum("_runs").alias("runs"),
        F.sum("_elapsed").alias("sum_elapsed_ms"),
    )


USER_ROLE_ACTIVITY_SQL = f"""
WITH final AS ({FINAL_RECORDS_SQL})
SELECT u.default_role, count(DISTINCT f.user_name) AS users, count(*) AS runs,
       sum(f.total_elapsed_ms)::BIGINT AS sum_elapsed_ms
FROM final f JOIN user_accounts u ON f.user_name = u.user_name GROUP BY u.default_role
"""


def unknown_user_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final queries of user names that have no account, per name."""
    per_user = final_records(spark, data_dir).groupBy("user_name").agg(
        F.count(F.lit(1)).alias("runs"), F.max("start_time").alias("last_start")
    )
    users = read_table(spark, data_dir, "user_accounts").select("user_name")
    return per_user.join(users, "user_name", "left_anti")


UNKNOWN_USER_QUERIES_SQL = f"""
WITH final AS ({FINAL_RECORDS_SQL})
SELECT user_name, count(*) AS runs, max(start_time) AS last_start FROM final f
WHERE NOT EXISTS (SELECT 1 FROM user_accounts u WHERE u.user_name = f.user_name) GROUP BY user_name
"""


def idle_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enabled, undeleted accounts that never ran a query."""
    users = read_table(spark, data_dir, "user_accounts").where(
        (F.col("disabled") == F.lit(False)) & F.col("deleted_at").isNull()
    )
    ran = read_table(spark, data_dir, "query_runs").select("user_name").distinct()
    return users.join(ran, "user_name", "left_anti").select("user_id", "user_name")


IDLE_USERS_SQL = """
SELECT user_id, user_name FROM user_accounts u
WHERE disabled = FALSE AND deleted_at IS NULL
  AND NOT EXISTS (SELECT 1 FROM query_runs q WHERE q.user_name = u.user_name)
"""


def user_account_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose login, email or default warehouse disagrees with the rest of the data."""
    users = read_table(spark, data_dir, "user_accounts")
    active = (
        read_table(spark, data_dir, "warehouse_defs")
        .where(F.col("dropped_at").isNull())
        .select(F.col("warehouse_name").alias("default_warehouse"))
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    joined = users.join(active, "default_warehouse", "left")
    login = F.lower(F.trim("login_name")) != F.lower("user_name")
    no_email = is_blank("email")
    unknown = F.col("default_warehouse").isNotNull() & F.col("_known").isNull()
    flags = login.cast("int") + no_email.cast("int") + unknown.cast("int")
    return joined.select(
        "user_id",
        login.alias("login_mismatch"),
        no_email.alias("no_email"),
        unknown.alias("unknown_warehouse"),
        flags.cast("int").alias("flags"),
    )


USER_ACCOUNT_QUALITY_SQL = """
WITH active AS (SELECT DISTINCT warehouse_name FROM warehouse_defs WHERE dropped_at IS NULL),
f AS (SELECT user_id,
             lower(trim(login_name)) <> lower(user_name) AS login_mismatch,
             email IS NULL OR trim(regexp_replace(email, '[\\t\\n\\r\\f\\v]', ' ', 'g')) = '' AS no_email,
             default_warehouse IS NOT NULL
               AND default_warehouse NOT IN (SELECT warehouse_name FROM active) AS unknown_warehouse
      FROM user_accounts)
SELECT *, CAST(login_mismatch AS INTEGER) + CAST(no_email AS INTEGER) + CAST(unknown_warehouse AS INTEGER) AS flags
FROM f
"""


def current_warehouse_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each warehouse name resolved to its current definition, with how many ids used it."""
    defs = read_table(spark, data_dir, "warehouse_defs")
    live = F.col("dropped_at").isNull()
    # Greatest wins: live before dropped, then newest (created or dropped), then larger id.
    rank = F.struct(
        live.alias("live"),
        F.when(live, F.col("created_at")).otherwise(F.col("dropped_at")).alias("at"),
        F.col("warehouse_id").alias("id"),
        F.col("warehouse_size").alias("size"),
        F.col("created_at").alias("created"),
        F.col("dropped_at").alias("dropped"),
    )
    best = defs.groupBy("warehouse_name").agg(F.max(rank).alias("_best"), F.count(F.lit(1)).alias("ids"))
    return best.select(
        "warehouse_name",
        F.col("_best.id").alias("warehouse_id"),
        F.col("_best.size").alias("warehouse_size"),
        F.col("_best.created").alias("created_at"),
        F.col("_best.dropped").alias("dropped_at"),
        "ids",
    )


CURRENT_WAREHOUSE_BY_NAME_SQL = """
SELECT warehouse_name, warehouse_id, warehouse_size, created_at, dropped_at, ids FROM (
  SELECT *, count(*) OVER (PARTITION BY warehouse_name) AS ids,
         row_number() OVER (PARTITION BY warehouse_name ORDER BY dropped_at IS NULL DESC,
           CASE WHEN dropped_at IS NULL THEN created_at ELSE dropped_at END DESC, warehouse_id DESC) AS rn
  FROM warehouse_defs) WHERE rn = 1
"""


def dropped_warehouse_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final queries that ran on a warehouse before its creation or after its drop."""
    recs = final_records(spark, data_dir).select("query_id", "warehouse_id", "start_time")
    defs = read_table(spark, data_dir, "warehouse_defs").select("warehouse_id", "created_at", "dropped_at")
    joined = recs.join(defs, "warehouse_id")
    outside = (F.col("start_time") < F.col("created_at")) | (
        F.col("dropped_at").isNotNull() & (F.col("start_time") >= F.col("dropped_at"))
    )
    return joined.where(outside).select("query_id", "warehouse_id", "start_time", "created_at", "dropped_at")


DROPPED_WAREHOUSE_QUERIES_SQL = f"""
WITH final AS ({FINAL_RECORDS_SQL})
SELECT f.query_id, f.warehouse_id, f.start_time, d.created_at, d.dropped_at
FROM final f JOIN warehouse_defs d ON f.warehouse_id = d.warehouse_id
WHERE f.start_time < d.created_at OR (d.dropped_at IS NOT NULL AND f.start_time >= d.dropped_at)
"""


def warehouse_size_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per warehouse id: final queries that ran at a size other than the warehouse's defined size.

    A difference means the warehouse was resized between those runs and the
    current definition; ``sizes_seen`` lists the run-time sizes observed.
    Queries are reduced to one row per (warehouse, size) before the join.
    """
    recs = final_records(spark, data_dir).where(F.col("warehouse_id").isNotNull())
    per_size = recs.groupBy("warehouse_id", "warehouse_size").agg(F.count(F.lit(1)).alias("_runs"))
    defs = read_table(spark, data_dir, "warehouse_defs").select(
        "warehouse_id", F.col("warehouse_size").alias("defined_size")
    )
    joined = per_size.join(defs, "warehouse_id")
    other = ~F.col("warehouse_size").eqNullSafe(F.col("defined_size"))
    return joined.groupBy("warehouse_id", "defined_size").agg(
        F.sum("_runs").alias("runs"),
        F.coalesce(F.sum(F.when(other, F.col("_runs"))), F.lit(0)).cast("bigint").alias("other_size_runs"),
        F.array_sort(F.collect_set("warehouse_size")).alias("sizes_seen"),
    )


WAREHOUSE_SIZE_CHANGES_SQL = f"""
WITH final AS ({FINAL_RECORDS_SQL})
SELECT f.warehouse_id, d.warehouse_size AS defined_size, count(*) AS runs,
       count(*) FILTER (WHERE f.warehouse_size IS DISTINCT FROM d.warehouse_size) AS other_size_runs,
       list_sort(list_distinct(list(f.warehouse_size))) AS sizes_seen
FROM final f JOIN warehouse_defs d ON f.warehouse_id = d.warehouse_id
WHERE f.warehouse_id IS NOT NULL
GROUP BY f.warehouse_id, d.warehouse_size
"""


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: runs, about how many users, and typical run times over the last 30 days, from saved daily summaries."""
    records = final_records(spark, data_dir).select(utc_day("start_time").alias("day"), "user_name", "total_elapsed_ms")
    saved = snapshot(daily_sketches(records, "day", "user_name", "total_elapsed_ms"), fresh_work_path(spark, "daily-usage"))
    found = last_days(saved, 30, {"p50_ms": 0.5, "p95_ms": 0.95})
    return found.withColumnsRenamed({"n": "runs", "distinct": "users"})


# DuckDB text: the exact number of users, and how many runs took less, or no longer, than each given time.
EXACT_ROLLING_USERS_SQL = f"""
WITH runs AS (SELECT CAST(timezone('UTC', start_time) AS DATE) AS day, user_name, total_elapsed_ms FROM ({FINAL_RECORDS_SQL}))
SELECT d.day, count(*) AS runs, count(DISTINCT user_name) AS users, list(total_elapsed_ms ORDER BY total_elapsed_ms) AS times
FROM (SELECT DISTINCT day FROM runs) d JOIN runs r ON r.day BETWEEN d.day - 29 AND d.day GROUP BY 1
"""
