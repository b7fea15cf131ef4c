"""Joins along a time line: the latest earlier row, and rows whose times overlap.

Both cut time into buckets, so a key that holds a large share of all rows spreads over as many tasks as it has
buckets. Rows with a null key or time match nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR


def as_of_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], left_time: str, right_time: str, tie_breaker: str, name: str = "latest", bucket_micros: int = MICROS_PER_DAY
) -> DataFrame:
    """``left`` with the latest row of ``right`` with the same ``on`` columns whose time isn't after its own, as struct ``name``.

    Times are timestamps, or whole numbers of any unit, in which ``bucket_micros`` then counts.
    Of rows with equal times, that with the greatest ``tie_breaker`` counts. Without such a row the struct is null. Both
    tables are sorted together, bucket by bucket; the last row of each bucket is carried to the next ones, however far away.
    """
    on = list(on)
    usable = right.where(F.col(right_time).isNotNull())
    value = F.struct(*(F.col(c) for c in right.columns))
    no_value, no_row = F.lit(None).cast(usable.select(value.alias("v")).schema["v"].dataType), F.struct(*(F.col(c) for c in left.columns))

    def micros(df: DataFrame, time: str) -> Column:
        return F.col(time).cast("bigint") if isinstance(df.schema[time].dataType, T.IntegralType) else F.unix_micros(time)

    rows = left.select(*on, micros(left, left_time).alias("_us"), F.lit(None).cast(right.schema[tie_breaker].dataType).alias("_tie"), F.lit(1).alias("_side"), no_value.alias("_value"), no_row.alias("_row"))
    row_type = rows.schema["_row"].dataType
    others = usable.select(*on, micros(right, right_time).alias("_us"), F.col(tie_breaker).alias("_tie"), F.lit(0).alias("_side"), value.alias("_value"), F.lit(None).cast(row_type).alias("_row"))
    both = rows.union(others).withColumn("_bucket", F.floor(F.col("_us") / bucket_micros))
    inside = Window.partitionBy(*on, "_bucket").orderBy("_us", "_side", "_tie").rowsBetween(Window.unboundedPreceding, 0)
    met = both.withColumn("_met", F.last("_value", ignorenulls=True).over(inside)).where("_side = 1")

    # one row per bucket, also for buckets that hold rows of `left` only
    ends = both.groupBy(*on, "_bucket").agg(F.max(F.when(F.col("_side") == 0, F.struct("_us", "_tie"))).alias("_end"), F.max_by("_value", F.when(F.col("_side") == 0, F.struct("_us", "_tie"))).alias("_last"))
    earlier = Window.partitionBy(*on).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*(F.col(c).alias(f"_{c}") for c in on), F.col("_bucket").alias("_at"), F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    same = F.col("_bucket") == F.col("_at")
    for c in on:
        same &= F.col(c) == F.col(f"_{c}")
    return met.join(carried, same, "left").select("_row.*", F.coalesce("_met", "_carried").alias(name))


def overlapping_pairs(
    left: DataFrame, right: DataFrame, on: Sequence[str], start: str, end: str, bucket_micros: int = MICROS_PER_HOUR
) -> DataFrame:
    """Pairs (``left``, ``right``, ``overlap_us``) of rows, as structs, with the same ``on`` columns whose [start, end) overlap.

    Every row is sent to each time bucket that it touches, and pairs meet there. A pair is only reported in the bucket in
    which the later one of both starts, so none comes twice.
    """

    def bucket(time: Column) -> Column:
        return F.floor(F.unix_micros(time) / bucket_micros)

    def spread(df: DataFrame, name: str) -> DataFrame:
        rows = df.where(F.col(end) > F.col(start))
        touched = F.explode(F.sequence(bucket(F.col(start)), F.floor((F.unix_micros(end) - 1) / bucket_micros)))
        return rows.select(*on, touched.alias("_bucket"), F.struct(*(F.col(c) for c in df.columns)).alias(name))

    a, b = (lambda c: F.col(f"left.{c}")), (lambda c: F.col(f"right.{c}"))
    later, sooner = F.greatest(a(start), b(start)), F.least(a(end), b(end))
    pairs = spread(left, "left").join(spread(right, "right"), [*on, "_bucket"])
    return pairs.where((later < sooner) & (F.col("_bucket") == bucket(later))).select("left", "right", (F.unix_micros(sooner) - F.unix_micros(later)).alias("overlap_us"))
