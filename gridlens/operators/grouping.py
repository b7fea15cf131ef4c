"""Row grouping with sums: flat groups, a tree of subtotals, and drill-down.

Semantics:

* Groups are case-sensitive and null is a group of its own, distinct from ''.
* Every group row carries ``leaf_count``, the number of rows in it.
* Value columns default to every numeric column outside the group keys; a
  named non-numeric value column is refused.  Nulls are skipped, an all-null
  group sums to null, and overflow raises under ANSI mode.
* A tree over ``by = [a, b, ...]`` holds one level per prefix of ``by``
  (level 1 groups by ``a``, level 2 by ``a, b``...) and no grand total.
  Columns below a row's level are null; only ``level`` tells such a subtotal
  from a group whose key really is null.

All levels of a tree come from one scan: ``GROUPING SETS`` expands each row
once per level and a single partial/final hash aggregation does the rest, so
a hot key (one warehouse running a tenth of all queries) is pre-aggregated on
the map side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def value_columns(df: DataFrame, by: Sequence[str], values: Sequence[str] | None) -> list[str]:
    """Resolve the value columns: the given ones (checked numeric) or all numeric ones."""
    types = {f.name: f.dataType for f in df.schema.fields}
    if values is None:
        return [n for n, t in types.items() if n not in by and isinstance(t, NUMERIC)]
    for name in values:
        if name not in types:
            raise ValueError(f"unknown value column {name!r}")
        if not isinstance(types[name], NUMERIC):
            raise TypeError(f"value column {name!r} is {types[name].simpleString()}, not numeric")
    return list(values)


def group_aggregates(df: DataFrame, by: Sequence[str], values: Sequence[str] | None) -> list[Column]:
    cols = value_columns(df, by, values)
    return [F.count(F.lit(1)).alias("leaf_count")] + [F.sum(c).alias(f"sum_{c}") for c in cols]


def group_sum(df: DataFrame, by: Sequence[str], values: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct ``by`` tuple: the keys, ``leaf_count`` and ``sum_<value>``."""
    return df.groupBy(*by).agg(*group_aggregates(df, by, values))


def group_tree(df: DataFrame, by: Sequence[str], values: Sequence[str] | None = None) -> DataFrame:
    """Subtotals at every level of ``by``; adds ``level`` (1 to ``len(by)``) after the keys."""
    by = list(by)
    if not by:
        raise ValueError("a group tree needs at least one column")
    prefixes = [by[: i + 1] for i in range(len(by))]
    aggs = group_aggregates(df, by, values)
    grouped = df.groupingSets(prefixes, *by).agg(F.grouping_id().alias("_grouping_id"), *aggs)
    level = (F.lit(len(by)) - F.bit_count("_grouping_id")).cast("int")
    names = [a for a in grouped.columns if a not in by and a != "_grouping_id"]
    return grouped.select(*by, level.alias("level"), *names)


def path_filter(by: Sequence[str], path: Sequence[object]) -> Column:
    """Null-safe equality on a prefix of the group columns."""
    cond = F.lit(True)
    for name, value in zip(by, path):
        cond = cond & F.col(name).eqNullSafe(F.lit(value))
    return cond


def group_expand(
    df: DataFrame, by: Sequence[str], path: Sequence[object], values: Sequence[str] | None = None
) -> DataFrame:
    """Open the group at ``path`` (values for a prefix of ``by``).

    Returns its child groups keyed by the next column of ``by``; an empty path
    gives the top level and a full path gives the group's own rows.
    """
    by, path = list(by), list(path)
    if len(path) > len(by):
        raise ValueError("the path is longer than the group columns")
    rows = df.where(path_filter(by, path))
    if len(path) == len(by):
        return rows
    child = by[len(path)]
    aggs = group_aggregates(df, by, values)
    return rows.groupBy(child).agg(*aggs)


def pivot_sum(df: DataFrame, by: Sequence[str], spread: str, value: str, name: str) -> DataFrame:
    """One row per group of ``by``: ``leaf_count``, the sum of ``value``, and in map ``name`` the sum per value of ``spread``.

    The values are taken from the data, and there may be any number of them. Rows where ``spread`` is null count in the group's sum only.
    """
    parts = df.groupBy(*by, spread).agg(F.count("*").alias("_n"), F.sum(value).alias("_sum"))
    entries = F.collect_list(F.when(F.col(spread).isNotNull(), F.struct(spread, "_sum")))
    return parts.groupBy(*by).agg(F.sum("_n").alias("leaf_count"), F.sum("_sum").alias(f"sum_{value}"), F.map_from_entries(entries).alias(name))
