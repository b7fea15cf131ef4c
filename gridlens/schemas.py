"""Declared schemas of the warehouse-performance tables.

Readers pass these to ``spark.read.schema(...)`` so that files are read with
the declared types instead of whatever a file happens to carry, and so that
no footer has to be opened just to plan a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

QUERY_RUNS = T.StructType(
    [
        T.StructField("query_id", T.StringType()),
        T.StructField("query_text", T.StringType()),
        T.StructField("query_hash", T.StringType()),
        T.StructField("query_type", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("role_name", T.StringType()),
        T.StructField("warehouse_id", T.LongType()),
        T.StructField("warehouse_name", T.StringType()),
        T.StructField("warehouse_size", T.StringType()),
        T.StructField("cluster_number", T.IntegerType()),
        T.StructField("database_name", T.StringType()),
        T.StructField("schema_name", T.StringType()),
        T.StructField("execution_status", T.StringType()),
        T.StructField("error_code", T.StringType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("total_elapsed_ms", T.LongType()),
        T.StructField("compilation_ms", T.LongType()),
        T.StructField("queued_overload_ms", T.LongType()),
        T.StructField("execution_ms", T.LongType()),
        T.StructField("bytes_scanned", T.LongType()),
        T.StructField("rows_produced", T.LongType()),
        T.StructField("partitions_scanned", T.LongType()),
        T.StructField("partitions_total", T.LongType()),
        T.StructField("bytes_spilled_local", T.LongType()),
        T.StructField("bytes_spilled_remote", T.LongType()),
        T.StructField("credits_cloud", T.DoubleType()),
        T.StructField("query_tag", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
    ]
)

WAREHOUSE_DEFS = T.StructType(
    [
        T.StructField("warehouse_id", T.LongType()),
        T.StructField("warehouse_name", T.StringType()),
        T.StructField("warehouse_size", T.StringType()),
        T.StructField("min_cluster_count", T.IntegerType()),
        T.StructField("max_cluster_count", T.IntegerType()),
        T.StructField("auto_suspend_s", T.IntegerType()),
        T.StructField("auto_resume", T.BooleanType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("dropped_at", T.TimestampType()),
        T.StructField("owner_role", T.StringType()),
        T.StructField("comment", T.StringType()),
    ]
)

WAREHOUSE_METER = T.StructType(
    [
        T.StructField("warehouse_id", T.LongType()),
        T.StructField("warehouse_name", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("credits_used", T.DoubleType()),
        T.StructField("credits_compute", T.DoubleType()),
        T.StructField("credits_cloud", T.DoubleType()),
    ]
)

USER_ACCOUNTS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("login_name", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("default_role", T.StringType()),
        T.StructField("default_warehouse", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("disabled", T.BooleanType()),
        T.StructField("deleted_at", T.TimestampType()),
        T.StructField("comment", T.StringType()),
    ]
)

GRID_EDITS = T.StructType(
    [
        T.StructField("edit_id", T.LongType()),
        T.StructField("query_id", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("new_value", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("edited_by", T.StringType()),
        T.StructField("edited_at", T.TimestampType()),
    ]
)

CONN_PROFILES = T.StructType(
    [
        T.StructField("profile_id", T.LongType()),
        T.StructField("profile_name", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("database_name", T.StringType()),
        T.StructField("schema_name", T.StringType()),
        T.StructField("warehouse_name", T.StringType()),
        T.StructField("role_name", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("password", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

DECLARED = {
    "query_runs": QUERY_RUNS,
    "warehouse_defs": WAREHOUSE_DEFS,
    "warehouse_meter": WAREHOUSE_METER,
    "user_accounts": USER_ACCOUNTS,
    "grid_edits": GRID_EDITS,
    "conn_profiles": CONN_PROFILES,
}
