"""Saving and exporting results: snapshots, edited tables and delimited text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.functions.time import utc_instant
from gridlens.operators.compare import compare_versions, save_version
from gridlens.operators.editing import apply_edits
from gridlens.plans.grid import EDITED_RECORDS_SQL
from gridlens.plans.tables import (
    EDITABLE_COLUMNS,
    FINAL_RECORDS_SQL,
    edited_final_records,
    final_records,
    latest_records,
    read_table,
)
from gridlens.schemas import QUERY_RUNS, WAREHOUSE_METER
from gridlens.session import fresh_work_path
from gridlens.sinks.files import export_csv, read_csv, snapshot


def sink_result_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final records of the shared BI warehouse, materialized once and read from the snapshot."""
    result = final_records(spark, data_dir).where(F.col("warehouse_name") == "BI_SHARED_XL")
    return snapshot(result, fresh_work_path(spark, "snapshot"))


SINK_RESULT_SNAPSHOT_SQL = f"SELECT * FROM ({FINAL_RECORDS_SQL}) WHERE warehouse_name = 'BI_SHARED_XL'"


def edited_snapshot_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole table of final records with the grid's edits applied, saved to a new location.

    Edits are applied to the grid's editable columns, exactly as for
    ``cell_edit``; every other column is copied unchanged.
    """
    edited = edited_final_records(spark, data_dir, EDITABLE_COLUMNS)
    return snapshot(edited, fresh_work_path(spark, "edited"))


def edit_undo_view(spark: SparkSession, data_dir: str, last_seq: int | None = None) -> DataFrame:
    """The edited table as it was after the edit numbered ``last_seq``, by default half of the greatest number.

    Later edits count as never made, so a value that one of them replaced shows again.
    """
    edits = read_table(spark, data_dir, "grid_edits")
    if last_seq is None:
        last_seq = (edits.agg(F.max("seq")).first()[0] or 0) // 2
    return apply_edits(final_records(spark, data_dir), edits.where(F.col("seq") <= last_seq), ["query_id"], EDITABLE_COLUMNS)


def _edited_snapshot_sql() -> str:
    cols = ", ".join(
        f"e.{f.name}" if f.name == "query_id" or f.name in EDITABLE_COLUMNS else f"f.{f.name}"
        for f in QUERY_RUNS.fields
    )
    return (
        f"WITH final AS ({FINAL_RECORDS_SQL}), e AS ({EDITED_RECORDS_SQL}) "
        f"SELECT {cols} FROM final f JOIN e ON f.query_id = e.query_id"
    )


EDITED_SNAPSHOT_SAVE_SQL = _edited_snapshot_sql()
EDIT_UNDO_VIEW_SQL = EDITED_SNAPSHOT_SAVE_SQL.replace(
    "FROM grid_edits", "FROM grid_edits WHERE seq <= (SELECT max(seq) // 2 FROM grid_edits)"
)


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """``warehouse_meter`` exported as delimited text and read back with its declared schema."""
    meter = read_table(spark, data_dir, "warehouse_meter")
    path = fresh_work_path(spark, "meter-csv")
    export_csv(meter, path)
    return read_csv(spark, path, WAREHOUSE_METER)


SINK_CSV_SQL = "SELECT * FROM warehouse_meter"

FAILED_EXPORT_SCHEMA = T.StructType(
    [QUERY_RUNS[name] for name in
     ("query_id", "user_name", "warehouse_name", "error_code", "error_message", "query_text", "start_time")]
)


def failed_queries_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed final queries exported as delimited text for readers outside the dashboard."""
    failure = F.col("execution_status").isin("FAIL", "INCIDENT")
    # Long texts of other records are dropped before the shuffle that finds each query's latest record.
    texts = {c: F.when(failure, F.col(c)) for c in ("query_text", "error_message")}
    failed = latest_records(read_table(spark, data_dir, "query_runs").withColumns(texts)).where(failure)
    path = fresh_work_path(spark, "failed-csv")
    export_csv(failed.select(*FAILED_EXPORT_SCHEMA.names), path)
    return read_csv(spark, path, FAILED_EXPORT_SCHEMA)


FAILED_QUERIES_EXPORT_SQL = f"""
SELECT query_id, user_name, warehouse_name, error_code, error_message, query_text, start_time
FROM ({FINAL_RECORDS_SQL}) WHERE execution_status IN ('FAIL', 'INCIDENT')
"""


def snapshot_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """What differs between the query table as exported before December 2026 and today's edited one."""
    base = fresh_work_path(spark, "versions")
    before = read_table(spark, data_dir, "query_runs").where(F.col("exported_at") < F.lit(utc_instant("2026-12-01")))
    save_version(latest_records(before), "query_id", f"{base}/old")
    save_version(edited_final_records(spark, data_dir, EDITABLE_COLUMNS), "query_id", f"{base}/new")
    return compare_versions(spark, f"{base}/old", f"{base}/new", "query_id")


def _snapshot_compare_sql() -> str:
    names = [f.name for f in QUERY_RUNS.fields]
    differs = ", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in names)
    return f"""
WITH o AS (SELECT * FROM query_runs WHERE exported_at < TIMESTAMPTZ '2026-12-01 00:00:00+00'
           QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY exported_at DESC) = 1),
n AS ({EDITED_SNAPSHOT_SAVE_SQL}),
c AS (SELECT coalesce(o.query_id, n.query_id) AS query_id,
             CASE WHEN o.query_id IS NULL THEN 'added' WHEN n.query_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
             list_filter([{differs}], lambda x: x IS NOT NULL) AS found
      FROM o FULL JOIN n ON o.query_id = n.query_id)
SELECT query_id, change, CASE WHEN change = 'changed' THEN found ELSE [] END AS changed_columns
FROM c WHERE change <> 'changed' OR len(found) > 0
"""


SNAPSHOT_COMPARE_SQL = _snapshot_compare_sql()
