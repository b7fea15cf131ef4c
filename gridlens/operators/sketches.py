"""Small summaries of many rows that can be saved per day and merged for any range of days.

A summary holds the exact number of rows, a HyperLogLog sketch of distinct values (standard error below 1%) and a KLL sketch
of a number's distribution (a quantile's rank is off by less than 1% of the rows). Its size doesn't depend on the rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The distinct-value sketch has 2 ** DISTINCT_BITS counters.
DISTINCT_BITS = 14
QUANTILE_SIZE = 1000


def daily_sketches(df: DataFrame, day: str, distinct: str, value: str) -> DataFrame:
    """One summary per ``day``: (day, n, distinct_sketch, value_sketch). Null values count as rows only."""
    return df.groupBy(F.col(day).alias("day")).agg(
        F.count("*").alias("n"), F.hll_sketch_agg(distinct, DISTINCT_BITS).alias("distinct_sketch"), F.kll_sketch_agg_bigint(value, QUANTILE_SIZE).alias("value_sketch")
    )


def last_days(sketches: DataFrame, days: int, quantiles: Mapping[str, float]) -> DataFrame:
    """Per day of ``daily_sketches``: rows ``n``, about how many ``distinct`` values, and ``quantiles`` over it and the days before it, ``days`` in all."""
    spread = sketches.withColumn("day", F.explode(F.sequence("day", F.date_add("day", days - 1))))
    merged = spread.groupBy("day").agg(F.sum("n").alias("n"), F.hll_union_agg("distinct_sketch").alias("d"), F.kll_merge_agg_bigint("value_sketch").alias("v"))
    found = {name: F.kll_sketch_get_quantile_bigint("v", F.lit(q)).cast("double").alias(name) for name, q in quantiles.items()}
    return merged.join(sketches.select("day"), "day").select("day", "n", F.hll_sketch_estimate("d").alias("distinct"), *found.values())
