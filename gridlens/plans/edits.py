"""The grid's edit log: validation with a quarantine, per-user activity, and tie review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.time import utc_day
from gridlens.operators.editing import classify_edits
from gridlens.plans.grid import edit_winners_sql
from gridlens.plans.tables import read_table
from gridlens.schemas import QUERY_RUNS
from gridlens.session import fresh_work_path
from gridlens.sinks.files import snapshot


def classified_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct edit of the log with its outcome against the query history."""
    edits = read_table(spark, data_dir, "grid_edits")
    runs = read_table(spark, data_dir, "query_runs")
    return classify_edits(edits, runs, ["query_id"])


def validate_edit_log(classified: DataFrame, quarantine_path: str) -> DataFrame:
    """Write the rejected edits with their outcome to ``quarantine_path``; return all outcomes."""
    rejected = classified.where(~F.col("outcome").isin("applied", "superseded"))
    rejected.write.mode("errorifexists").parquet(quarantine_path)
    return classified.select("edit_id", "query_id", "column_name", "outcome")


def edit_log_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each edit as applied, superseded or rejected with a reason; rejections are quarantined."""
    # saved once, as both the quarantine and the result are read from it
    classified = snapshot(classified_edits(spark, data_dir), fresh_work_path(spark, "classified-edits"))
    return validate_edit_log(classified, fresh_work_path(spark, "edit-quarantine"))


def _types_for_sql() -> dict[str, str]:
    names = {"string": "string", "bigint": "bigint", "int": "int", "double": "double", "timestamp": "timestamp"}
    return {f.name: names[f.dataType.simpleString()] for f in QUERY_RUNS.fields if f.name != "query_id"}


# DuckDB text: every distinct edit with its outcome.
CLASSIFIED_EDITS_SQL = f"""
WITH {edit_winners_sql(_types_for_sql()).strip()},
judged AS (SELECT e.*, CASE
    WHEN e.col NOT IN ({", ".join(f"'{f.name}'" for f in QUERY_RUNS.fields)}) THEN 'unknown_column'
    WHEN e.col = 'query_id' THEN 'key_column'
    WHEN NOT EXISTS (SELECT 1 FROM query_runs q WHERE q.query_id = e.query_id) THEN 'unknown_row'
    WHEN e.edit_id NOT IN (SELECT edit_id FROM valid) THEN 'bad_value'
    WHEN e.edit_id IN (SELECT edit_id FROM winners) THEN 'applied'
    ELSE 'superseded' END AS outcome FROM edits e)
SELECT * FROM judged
"""

EDIT_LOG_VALIDATE_SQL = f"SELECT edit_id, query_id, column_name, outcome FROM ({CLASSIFIED_EDITS_SQL})"


def edit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edits, rows touched and edits that took effect, per editing user and UTC day."""
    classified = classified_edits(spark, data_dir)
    return classified.groupBy("edited_by", utc_day("edited_at").alias("day")).agg(
        F.count("*").alias("edits"),
        F.countDistinct("query_id").alias("rows"),
        F.count_if(F.col("outcome") == "applied").alias("applied"),
    )


EDIT_ACTIVITY_SQL = f"""
SELECT edited_by, CAST(timezone('UTC', edited_at) AS DATE) AS day, count(DISTINCT edit_id) AS edits,
       count(DISTINCT query_id) AS rows, count(*) FILTER (WHERE outcome = 'applied') AS applied
FROM ({CLASSIFIED_EDITS_SQL}) GROUP BY 1, 2
"""


def edit_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells whose winning edit was decided by a tie on ``seq``."""
    valid = classified_edits(spark, data_dir).where(F.col("outcome").isin("applied", "superseded"))
    cell = ["query_id", "column"]
    # Two aggregations instead of a window, so a heavily edited cell is pre-reduced map-side.
    per_seq = valid.groupBy(*cell, "seq").agg(
        F.count(F.lit(1)).alias("tied"),
        F.max(F.struct(F.col("new_value").isNotNull().alias("set"), "new_value")).alias("_top"),
    )
    top = per_seq.groupBy(*cell).agg(F.max(F.struct("seq", "tied", "_top")).alias("_best"))
    return top.where(F.col("_best.tied") >= 2).select(
        "query_id",
        F.col("column").alias("column_name"),
        F.col("_best.tied").alias("tied"),
        F.col("_best._top.new_value").alias("winner"),
    )


EDIT_CONFLICTS_SQL = f"""
WITH c AS (SELECT * FROM ({CLASSIFIED_EDITS_SQL}) WHERE outcome IN ('applied', 'superseded')),
top AS (SELECT query_id, col, max(seq) AS seq FROM c GROUP BY 1, 2)
SELECT c.query_id, c.col AS column_name, count(*) AS tied,
       max(c.new_value) FILTER (WHERE c.outcome = 'applied') AS winner
FROM c JOIN top ON c.query_id = top.query_id AND c.col = top.col AND c.seq = top.seq
GROUP BY 1, 2 HAVING count(*) >= 2
"""
