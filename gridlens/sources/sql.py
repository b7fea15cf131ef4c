"""Running the caller's SQL on Spark.

The text is Spark SQL over registered views.  Values are bound as named
parameters (``:name``) and travel as typed literals, so a value holding
quotes or SQL text is compared literally and never parsed as SQL.  The text
itself is trusted: Spark runs DDL in it immediately.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from gridlens.sources.catalog import register_tables


def sql_query(spark: SparkSession, query: str, args: Mapping[str, object] | None = None) -> DataFrame:
    """The result of ``query`` with ``args`` bound to its named parameters."""
    return spark.sql(query, args=dict(args) if args else None)


FAILED_ON_WAREHOUSE = """
SELECT query_id, start_time, total_elapsed_ms
FROM query_runs
WHERE warehouse_name = :wh AND execution_status = :status
"""


def failed_on_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw query records that failed on the shared BI warehouse, through bound parameters."""
    register_tables(spark, data_dir, ["query_runs"])
    return sql_query(spark, FAILED_ON_WAREHOUSE, {"wh": "BI_SHARED_XL", "status": "FAIL"})


FAILED_ON_WAREHOUSE_SQL = """
SELECT query_id, start_time, total_elapsed_ms FROM query_runs
WHERE warehouse_name = 'BI_SHARED_XL' AND execution_status = 'FAIL'
"""
