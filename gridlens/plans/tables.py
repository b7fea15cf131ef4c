"""Loading the warehouse-performance tables and their derived views.

Every job reads from a data directory holding one Parquet table per name
(``<dir>/<name>.parquet``).  The views defined here are shared by many jobs:

* final records: per ``query_id``, the ``query_runs`` record with the latest
  ``exported_at`` (copies collapse);
* edited final records: the final records with the grid's edit log applied;
* metered hours: ``warehouse_meter`` with repeated hours counted once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators.editing import apply_edits
from gridlens.operators.latest import latest_per_key
from gridlens.schemas import DECLARED

# The query_runs columns the dashboard's grid lets users edit.
EDITABLE_COLUMNS = (
    "warehouse_name",
    "user_name",
    "execution_status",
    "query_tag",
    "credits_cloud",
    "total_elapsed_ms",
    "rows_produced",
    "start_time",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data directory, with its declared schema where one exists."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(data_dir, name))


def latest_records(query_runs: DataFrame) -> DataFrame:
    """Per query, its record with the latest export time."""
    return latest_per_key(query_runs, ["query_id"], "exported_at")


def final_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_records(read_table(spark, data_dir, "query_runs"))


def edited_final_records(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = EDITABLE_COLUMNS
) -> DataFrame:
    """Final records with the grid's edits applied to ``columns`` (None: every non-key column)."""
    edits = read_table(spark, data_dir, "grid_edits")
    return apply_edits(final_records(spark, data_dir), edits, ["query_id"], columns)


def metered_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """``warehouse_meter`` with each (warehouse_id, start_time) hour once.

    Rows equal in warehouse and hour are whole copies, so ``distinct`` removes
    exactly the repeats, as a hash aggregation that filters can pass through.
    """
    return read_table(spark, data_dir, "warehouse_meter").distinct()


# DuckDB text of the final-records view, shared by the DuckDB statements that check the jobs.
FINAL_RECORDS_SQL = (
    "SELECT * FROM query_runs "
    "QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY exported_at DESC) = 1"
)
