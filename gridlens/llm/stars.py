"""Comparing all rows that share a key, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.tables import mostly_wanted, saved

#: Rows that a block holds about.
BLOCK_ROWS = 400


def _with_partner(stars: DataFrame, largest: Callable[[Column], Column]) -> DataFrame:
    """The rows of `stars` (center, id, size) beside which another one of the star has a size that fits.

    `largest` grows with its size, so that it is enough to look at the next smaller and the next larger one.
    """
    by_size = Window.partitionBy("center").orderBy("size", "id")
    found = stars.withColumns({"__smaller": F.lag("size").over(by_size), "__larger": F.lead("size").over(by_size)})
    return found.where((F.col("size") <= largest(F.col("__smaller"))) | (F.col("__larger") <= largest(F.col("size")))).select(stars.columns)


def blocks_of_shared_keys(
    members: DataFrame, sizes: DataFrame, block_size: int, largest: Callable[[Column], Column] | None = None, block_rows: int | None = None
) -> DataFrame:
    """(block, id) such that any two ids that share a key of `members` (key, id) meet in a block.

    Ids of a key form a star around the smallest. Small stars share a block of about `block_rows` (BLOCK_ROWS); a star of more
    than BLOCK_ROWS ids, or whose `sizes` (id, size) add up to more than `block_size`, is cut into parts, and each pair of
    parts is a block. So hot keys are spread over many tasks. Ids that share no key have no row.

    With `largest`, ids need to meet only if the larger one's size is at most `largest` of the smaller one's. Ids of small
    stars that need to meet no other have no row then.
    """
    centers = members.groupBy("key").agg(F.min("id").alias("center"), F.max("id").alias("last")).where("center <> last")
    shared = saved(centers.select("key", "center"), "shared-keys")
    stars = saved(mostly_wanted(members, "key", shared.select(F.col("key").alias("id"))).join(shared, "key").select("center", "id").distinct().join(sizes, "id"), "stars")
    parts = F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("size") / block_size), F.lit(1))
    # only the few large stars are looked up, so that no task has to gather all rows of one
    large = saved(stars.groupBy("center").agg(parts.alias("parts")).where("parts > 1"), "large-stars")
    if largest is not None:
        small = _with_partner(stars.join(large, "center", "left_anti"), largest)
        stars = saved(small.unionByName(stars.join(large.select("center"), "center")), "stars-with-partners")
    total = stars.agg(F.count("*").alias("n"), F.coalesce(F.sum("size"), F.lit(0)).alias("size")).first()
    packs = max(1, total["n"] // (block_rows or BLOCK_ROWS), total["size"] // block_size)
    split = stars.join(large, "center", "left").withColumn("parts", F.coalesce("parts", F.lit(1).cast("long")))
    split = split.withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    split = split.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    pair = F.concat_ws("-", "center", F.least("part", "other"), F.greatest("part", "other"))
    pack = F.pmod(F.xxhash64("center"), F.lit(packs)).cast("string")
    return saved(split.select(F.when(F.col("parts") > 1, pair).otherwise(pack).alias("block"), "id").distinct(), "blocks")


def first_of_group(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of `n` nodes the smallest node that links (a, b) connect it with."""
    group = np.arange(n)
    while True:
        least = group.copy()
        np.minimum.at(least, a, group[b])
        np.minimum.at(least, b, group[a])
        least = least[least]
        if (least == group).all():
            return group
        group = least
