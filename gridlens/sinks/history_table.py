"""A table of the latest record per query, kept up to date by batches that never rewrite what is there.

Each batch is reduced to its latest record per query and becomes a folder of the table (see ``gridlens.sinks.folders``).
Readers take, per query, the record with the greatest ``exported_at`` over all folders, and the union of the
export days seen (``export_days``). So the order of the batches doesn't matter, and merging one twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.time import utc_day
from gridlens.schemas import QUERY_RUNS
from gridlens.sinks import folders

DAYS_COLUMN = "export_days"
RECORDS = "records"


def merged_batches(spark: SparkSession, target: str) -> set[str]:
    """Labels of the batches already merged into ``target``."""
    return set(folders.read_manifest(spark, target)["labels"])


def _latest(records: DataFrame, *batch: str) -> DataFrame:
    """One row per query, or per batch and query: its latest record and all its export days."""
    key = [*batch, "query_id"]
    columns = [c for c in records.columns if c not in (*key, DAYS_COLUMN)]
    merged = records.groupBy(*key).agg(
        F.max_by(F.struct(*columns), "exported_at").alias("_record"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(DAYS_COLUMN)))).alias(DAYS_COLUMN),
    )
    return merged.select(*key, "_record.*", DAYS_COLUMN)


def merge_batch(spark: SparkSession, batch: DataFrame, target: str, label: str | None = None) -> None:
    """Upsert the records of ``batch`` (query_runs columns) into ``target``."""
    merge_batches(spark, batch, target, [(label, F.lit(True))])


def merge_batches(spark: SparkSession, records: DataFrame, target: str, batches: Sequence[tuple[str | None, Column]]) -> None:
    """Upsert batches of ``records``, each given by its label and a condition, as a whole and in order.

    The folders of many batches are written in one pass over their records. Folders are merged after the last batch only, so that
    a long history isn't rewritten several times on the way.
    """
    records = records.withColumn(DAYS_COLUMN, F.array(utc_day("exported_at")))
    for first in range(0, len(batches), folders.BATCHES):
        some = batches[first : first + folders.BATCHES]
        rows = folders.numbered(records, [condition for _, condition in some]).select("batch", *QUERY_RUNS.names, DAYS_COLUMN)
        _, added = folders.write_parts(_latest(rows, "batch"), target, RECORDS, "batch", len(some))
        for n, ((label, _), folder) in enumerate(zip(some, added, strict=True), first + 1):
            merges = {RECORDS: _latest} if n == len(batches) else {}
            folders.commit(spark, target, folders.read_manifest(spark, target), [folder], merges, label)


def read_history_table(spark: SparkSession, target: str, *columns: str) -> DataFrame:
    """The newest version of the table: query_runs columns and ``export_days``, one row per query; or only ``columns`` of it."""
    parts = folders.folders_of(folders.read_manifest(spark, target), RECORDS)
    rows = folders.read_folders(spark, target, parts)
    if columns:  # others needn't be read to find the latest records
        rows = rows.select(*dict.fromkeys(["query_id", "exported_at", DAYS_COLUMN, *columns]))
    latest = rows if len(parts) == 1 else _latest(rows)
    return latest.select(*columns) if columns else latest
