"""A directory of Parquet tables as a catalog of named views.

``register_tables`` lists the directory with the Hadoop file system of the
session (so the same call works on local disk, HDFS or an object store) and
registers each ``<name>.parquet`` entry as a temporary view ``<name>``.  A
view is only a plan over the files: registering learns each table's schema,
and the scan, its filters and its column pruning happen when a query runs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from gridlens.schemas import DECLARED

SUFFIX = ".parquet"


def list_tables(spark: SparkSession, directory: str) -> dict[str, str]:
    """Map each ``<name>.parquet`` entry (file or folder) of ``directory`` to its path."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(directory)
    fs = root.getFileSystem(conf)
    tables = {}
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.endswith(SUFFIX) and not name.startswith(("_", ".")):
            tables[name[: -len(SUFFIX)]] = status.getPath().toString()
    return tables


def register_tables(spark: SparkSession, directory: str, names: Iterable[str] | None = None) -> list[str]:
    """Register the Parquet tables of ``directory`` under their file names; returns the names.

    ``names`` limits registration to those tables (each view costs a read of
    the table's file footers to learn its schema); by default every table is
    registered.  Registering again replaces the earlier views.  Tables with a
    declared schema are read with it.
    """
    tables = list_tables(spark, directory)
    if names is not None:
        missing = sorted(set(names) - set(tables))
        if missing:
            raise FileNotFoundError(f"no table {missing[0]!r} in {directory}")
        tables = {n: tables[n] for n in names}
    registered = []
    for name, path in sorted(tables.items()):
        reader = spark.read
        if name in DECLARED:
            reader = reader.schema(DECLARED[name])
        reader.parquet(path).createOrReplaceTempView(name)
        registered.append(name)
    return registered


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A registered table by name."""
    return spark.table(name)


def source_catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the data directory and read ``user_accounts`` by name."""
    register_tables(spark, data_dir)
    return scan_table(spark, "user_accounts")


SOURCE_CATALOG_SCAN_SQL = "SELECT * FROM user_accounts"
