"""A daily usage summary per warehouse that stays current while history arrives in batches.

A query counts once, by its latest record so far. When a newer record arrives, what the older one had added is taken back
by a change of opposite sign, also from another day or warehouse. So a batch costs what it changes, and the summary is
never computed anew. Users are counted by keeping the number of queries of each user.

The table has two kinds of folders (see ``gridlens.sinks.folders``): the facts of every query's latest record, and the
signed changes. A batch adds both at once, so it counts wholly or not at all; one that comes late, twice or in another order leads
to the same summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.functions.time import utc_day
from gridlens.sinks import folders

FACTS, CHANGES = "facts", "changes"
SUMMED = ("queries", "failed", "in_flight", "sum_elapsed_ms", "sum_bytes_scanned")
GROUP = ("day", "warehouse_id")


def _facts(records: DataFrame) -> DataFrame:
    """Per batch and query its latest export and what that record adds to the summary."""
    status = F.col("execution_status")
    facts = F.struct(
        utc_day("start_time").alias("day"), "warehouse_id", "user_name", F.lit(1).cast("bigint").alias("queries"),
        F.coalesce(status.isin("FAIL", "INCIDENT"), F.lit(False)).cast("bigint").alias("failed"),
        F.coalesce(status.isin("RUNNING", "QUEUED"), F.lit(False)).cast("bigint").alias("in_flight"),
        F.col("total_elapsed_ms").alias("sum_elapsed_ms"), F.col("bytes_scanned").alias("sum_bytes_scanned"),
    )
    return _latest(records.select("batch", "query_id", "exported_at", facts.alias("facts")), "batch", "query_id")


def _latest(rows: DataFrame, *key: str) -> DataFrame:
    return rows.groupBy(*(key or ["query_id"])).agg(F.max("exported_at").alias("exported_at"), F.max_by("facts", "exported_at").alias("facts"))


def _newer(facts: DataFrame) -> DataFrame:
    """The facts that are later than those of all earlier batches, and the latest of these, ``before``. Records without an id replace none."""
    earlier = Window.partitionBy("query_id").orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    seen_at, before = F.max("exported_at").over(earlier), F.max_by("facts", "exported_at").over(earlier)
    known = F.col("query_id").isNotNull()
    compared = facts.withColumns({"seen_at": F.when(known, seen_at), "before": F.when(known, before)})
    return compared.where("batch >= 0 and (seen_at is null or exported_at > seen_at)").drop("seen_at")


def _summed(changes: DataFrame, *batch: str) -> DataFrame:
    """Changes of each user in a group, added up, without those that cancel out."""
    return changes.groupBy(*batch, *GROUP, "user_name").agg(*(F.sum(c).alias(c) for c in SUMMED)).where(" or ".join(f"{c} <> 0" for c in SUMMED))


def _changes(newer: DataFrame) -> DataFrame:
    """Per batch what newer facts add to the summary, and what is taken back for those before."""
    signed = newer.select(
        "batch", F.explode(F.array(F.struct(F.lit(1).alias("sign"), "facts"), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("facts")))).alias("change")
    )
    signed = signed.where("change.facts is not null").select("batch", "change.sign", "change.facts.*")
    return _summed(signed.select("batch", *GROUP, "user_name", *((F.col(c) * F.col("sign")).alias(c) for c in SUMMED)), "batch")


def merge_usage(spark: SparkSession, records: DataFrame, target: str, batches: Sequence[tuple[str | None, Column]] | None = None) -> None:
    """Bring the summary in ``target`` up to date with query records, one batch after the other.

    ``batches`` has each one's label and the condition that selects its records; without it, all records are one batch. What
    many batches change is found in one pass over their records and the known facts, then each is added as a whole.
    """
    batches = batches or [(None, F.lit(True))]
    for first in range(0, len(batches), folders.BATCHES):
        some = batches[first : first + folders.BATCHES]
        facts = _facts(folders.numbered(records, [condition for _, condition in some]))
        if known := folders.folders_of(folders.read_manifest(spark, target), FACTS):
            old = _latest(folders.read_folders(spark, target, known))
            facts = facts.unionByName(old.withColumn("batch", F.lit(-1)))
        newer, added = folders.write_parts(_newer(facts), target, FACTS, "batch", len(some))
        _, changes = folders.write_parts(_changes(newer), target, CHANGES, "batch", len(some))
        for (label, _), *new in zip(some, added, changes, strict=True):
            folders.commit(spark, target, folders.read_manifest(spark, target), new, {FACTS: _latest, CHANGES: _summed}, label)


def read_usage(spark: SparkSession, target: str) -> DataFrame:
    """The summary: queries, failures, users and time per UTC day and warehouse."""
    per_user = _summed(folders.read_folders(spark, target, folders.folders_of(folders.read_manifest(spark, target), CHANGES)))
    per_user = per_user.where("queries > 0")  # the others' queries were all taken back
    sums = {c: F.sum(c).alias(c) for c in SUMMED}
    users = F.count("user_name").alias("users")
    return per_user.groupBy(*GROUP).agg(sums["queries"], sums["failed"], sums["in_flight"], users, sums["sum_elapsed_ms"], sums["sum_bytes_scanned"])
