"""Where tables come from: Parquet directories, SQL text, remote databases, export files."""

from gridlens.sources.catalog import register_tables, scan_table
from gridlens.sources.sql import sql_query

__all__ = [
    "register_tables",
    "scan_table",
    "sql_query",
]
