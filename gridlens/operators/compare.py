"""Comparing two saved versions of a table.

A version is saved with its rows in ranges by a hash of the key, and with a digest per row and a checksum per range. Where the
checksums of both versions agree, no row differs. In the other ranges keys and digests tell which rows differ, and only
those are read as a whole and compared column by column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.session import fresh_work_path
from gridlens.sinks.files import TIMESTAMP_FORMAT, TIMESTAMP_NTZ_FORMAT, snapshot

RANGE = "_range"
DIGEST = "_digest"
#: Ranges that a version is cut into, at most.
RANGES = 4096
#: Changed rows of which a number each is sent to all tasks, so that no other rows are shuffled; if there are more, all are.
SHARED_CHANGES = 5_000_000
#: Every value as exactly as the column holds it.
_AS_TEXT = {"ignoreNullFields": "false", "timestampFormat": TIMESTAMP_FORMAT, "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT}


def save_version(rows: DataFrame, key: str, path: str, ranges: int = RANGES) -> None:
    """Save a version of a table to ``path``, which must not exist. ``key`` is unique; both versions need equal ``ranges``."""
    digest = F.unhex(F.left(F.sha2(F.to_json(F.struct(*rows.columns), _AS_TEXT), 256), F.lit(32)))
    dealt = rows.withColumns({RANGE: F.pmod(F.xxhash64(key), F.lit(ranges)).cast("int"), DIGEST: digest})
    # each file holds its ranges in order, so that Parquet's statistics rule out parts of files
    dealt.sortWithinPartitions(RANGE).write.mode("errorifexists").parquet(f"{path}/rows")
    saved = rows.sparkSession.read.parquet(f"{path}/rows")
    sums = [F.sum(F.conv(F.substr(F.hex(DIGEST), F.lit(at), F.lit(15)), 16, 10).cast("decimal(38,0)")).alias(f"sum_{at}") for at in (1, 16)]
    saved.groupBy(RANGE).agg(F.count("*").alias("n"), *sums).write.mode("errorifexists").parquet(f"{path}/sums")


def changed_ranges(spark: SparkSession, old: str, new: str) -> list[int]:
    """The ranges in which two saved versions differ."""
    before, after = (spark.read.parquet(f"{path}/sums") for path in (old, new))
    differ = before.exceptAll(after).union(after.exceptAll(before))
    return sorted(r[0] for r in differ.select(RANGE).distinct().collect())


def compare_versions(spark: SparkSession, old: str, new: str, key: str) -> DataFrame:
    """(key, change, changed_columns) for every row that is in one version only, or differs.

    ``change`` is 'added', 'removed' or 'changed'. Values are equal if both are null or both are the same.
    """
    ranges = changed_ranges(spark, old, new)
    before, after = (spark.read.parquet(f"{path}/rows").where(F.col(RANGE).isin(ranges)).drop(RANGE) for path in (old, new))
    columns = [c for c in before.columns if c != DIGEST]
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    joined = before.select(key, F.col(DIGEST).alias("old")).join(after.select(key, F.col(DIGEST).alias("new")), key, "full")
    found = snapshot(joined.where(~F.col("old").eqNullSafe(F.col("new"))).select(key, change.alias("change")), fresh_work_path(spark, "changes"))

    changed = found.where("change = 'changed'").select(F.xxhash64(key).alias("_number")).distinct()
    if changed.count() <= SHARED_CHANGES:
        before, after = (rows.withColumn("_number", F.xxhash64(key)).join(F.broadcast(changed), "_number", "left_semi") for rows in (before, after))
    a, b = before.select(key, F.struct(*columns).alias("old")), after.select(key, F.struct(*columns).alias("new"))
    differs = F.array_compact(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns)))
    cells = a.join(b, key).select(key, F.lit("changed").alias("change"), differs.alias("changed_columns")).where("size(changed_columns) > 0")
    return found.where("change <> 'changed'").withColumn("changed_columns", F.array().cast("array<string>")).unionByName(cells)
