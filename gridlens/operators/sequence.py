"""Gaps between consecutive records of a group, without one task per group.

A plain ``lag() OVER (PARTITION BY user ORDER BY ts)`` sends every record of
a user to one task; a service account running a third of all queries would
make that task the whole job.  Here each group's timeline is cut into time
buckets (UTC days by default):

1. gaps inside a bucket come from a window partitioned by (group, bucket);
2. per (group, bucket), the first and last record are aggregated (with
   partial aggregation, so a hot bucket is pre-reduced on the map side);
3. the gap from the last record of the previous non-empty bucket to the
   first record of the next one comes from a window over those per-bucket
   rows, which number (groups x buckets), not records.

The union of both gap sets is exactly the set of consecutive gaps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.time import MICROS_PER_DAY


def consecutive_gaps(
    df: DataFrame,
    group: Sequence[str],
    ts: str,
    tie_breaker: str,
    bucket_micros: int = MICROS_PER_DAY,
) -> DataFrame:
    """One row per record that has a predecessor in its group: ``group`` columns and ``gap_us``.

    Records of a group are ordered by ``ts`` then ``tie_breaker``; ``gap_us``
    is the difference in microseconds between a record's ``ts`` and its
    predecessor's.  Records with a null ``ts`` are left out.
    """
    group = list(group)
    micros = F.unix_micros(F.col(ts))
    rows = df.where(F.col(ts).isNotNull()).select(
        *group,
        micros.alias("_us"),
        F.col(tie_breaker).alias("_tie"),
        F.floor(micros / F.lit(bucket_micros)).alias("_bucket"),
    )
    in_bucket = Window.partitionBy(*group, "_bucket").orderBy("_us", "_tie")
    inner = (
        rows.withColumn("gap_us", F.col("_us") - F.lag("_us").over(in_bucket))
        .where(F.col("gap_us").isNotNull())
        .select(*group, "gap_us")
    )
    bounds = rows.groupBy(*group, "_bucket").agg(
        F.min(F.struct("_us", "_tie")).getField("_us").alias("_first_us"),
        F.max(F.struct("_us", "_tie")).getField("_us").alias("_last_us"),
    )
    across = Window.partitionBy(*group).orderBy("_bucket")
    crossing = (
        bounds.withColumn("gap_us", F.col("_first_us") - F.lag("_last_us").over(across))
        .where(F.col("gap_us").isNotNull())
        .select(*group, "gap_us")
    )
    return inner.unionByName(crossing)


def bucketed_running_sum(
    df: DataFrame,
    group: Sequence[str],
    ts: str,
    order: Sequence[str],
    value: str,
    bucket_micros: int,
) -> DataFrame:
    """A running sum of ``value`` per group in time order, split into time buckets.

    Adds ``_bucket`` (bucket number of ``ts``), ``bucket_start`` (the sum of
    ``value`` over all earlier buckets of the group) and ``running`` (the sum
    through this row, in ``ts`` then ``order`` order).  Rows are ordered inside
    a window over (group, bucket); the carry between buckets comes from a
    window over one row per (group, bucket), so no task holds a whole group.
    """
    group = list(group)
    micros = F.unix_micros(F.col(ts))
    rows = df.withColumn("_bucket", F.floor(micros / F.lit(bucket_micros)))
    totals = rows.groupBy(*group, "_bucket").agg(F.sum(value).alias("_bucket_total"))
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        *group, "_bucket", F.coalesce(F.sum("_bucket_total").over(earlier), F.lit(0)).alias("bucket_start")
    )
    within = (
        Window.partitionBy(*group, "_bucket")
        .orderBy(F.col(ts), *[F.col(c) for c in order])
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = rows.join(starts, [*group, "_bucket"])
    return joined.withColumn("running", F.col("bucket_start") + F.sum(value).over(within))
