"""Sorting and paging.

Order is the requested sort followed by the key ascending, so it is total.
Nulls come first ascending and last descending.  Pages are numbered from 1;
a page past the end is empty and a page or size below 1 is refused.

Two ways to reach a page:

* ``page_fetch`` plans as a top-k (``TakeOrderedAndProject`` with an offset):
  each task keeps only ``page * size`` rows, so early pages are cheap at any
  table size.
* ``page_assign`` numbers every row in one distributed job: range-partition
  on the order, sort within partitions, materialize once, count per
  partition, and add each partition's offset.  No step passes all rows
  through one task.  Saved once (``save_numbering``), any page, including the
  last, is a filter on ``row_no`` that Parquet statistics prune.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.session import fresh_work_path
from gridlens.sinks.files import snapshot

Sort = Sequence[tuple[str, str]]


def sort_columns(sort: Sort, key: Sequence[str] = ()) -> list[Column]:
    """Sort expressions for ``[(column, 'asc'|'desc'), ...]`` then the key ascending."""
    cols: list[Column] = []
    seen = set()
    for name, direction in sort:
        d = direction.lower()
        if d not in ("asc", "desc"):
            raise ValueError(f"sort direction must be 'asc' or 'desc', not {direction!r}")
        cols.append(F.col(name).asc_nulls_first() if d == "asc" else F.col(name).desc_nulls_last())
        seen.add(name)
    cols += [F.col(k).asc_nulls_first() for k in key if k not in seen]
    return cols


def _check_page(page: int, size: int) -> None:
    if page < 1 or size < 1:
        raise ValueError(f"page and size must be at least 1, got page={page}, size={size}")


def sort_rows(df: DataFrame, key: Sequence[str], sort: Sort, limit: int | None = None) -> DataFrame:
    """Rows in the requested order.  With ``limit``, the first rows with ``pos`` 1..limit."""
    order = sort_columns(sort, key)
    if limit is None:
        return df.orderBy(*order)
    top = df.orderBy(*order).limit(limit)
    return top.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("int"))


def page_fetch(
    df: DataFrame, key: Sequence[str], page: int, size: int = 100, sort: Sort = ()
) -> DataFrame:
    """Page ``page`` of ``size`` rows with ``row_no``, the position in the whole order."""
    _check_page(page, size)
    order = sort_columns(sort, key)
    start = (page - 1) * size
    rows = df.orderBy(*order).offset(start).limit(size)
    # At most ``size`` rows reach this window, so its single partition is bounded.
    number = F.row_number().over(Window.orderBy(*order)) + F.lit(start)
    return rows.withColumn("row_no", number.cast("bigint"))


def page_summary(df: DataFrame, size: int = 100) -> DataFrame:
    """One row: ``total_rows`` and ``total_pages`` (0 for an empty table)."""
    _check_page(1, size)
    total = F.count(F.lit(1))
    pages = F.floor((total + F.lit(size - 1)) / F.lit(size)).cast("bigint")
    return df.agg(total.alias("total_rows"), pages.alias("total_pages"))


def page_assign(
    df: DataFrame,
    key: Sequence[str],
    size: int = 100,
    sort: Sort = (),
    partitions: int | None = None,
) -> DataFrame:
    """Every row with ``row_no`` (1-based position in the order) and ``page_no``.

    The sorted, range-partitioned rows are saved once under the shared work
    folder, so range boundaries are sampled once and every later
    read sees the same partitions; positions are then a partition offset plus
    the position within the partition.  Only one row per partition, the
    partition count, is gathered for the offsets, and it is broadcast back.
    """
    _check_page(1, size)
    order = sort_columns(sort, key)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    stable = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_in_part", F.monotonically_increasing_id()
    )
    # Written to shared storage, so every later read sees the same partitions, also after an executor is lost.
    stable = snapshot(stable, fresh_work_path(df.sparkSession, "numbering"))
    counts = stable.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # The offsets table has one row per partition, a bound we set above.
    numbered = stable.join(F.broadcast(offsets), "_part")
    first_in_part = F.shiftleft(F.col("_part").cast("bigint"), 33)
    row_no = (F.col("_offset") + (F.col("_in_part") - first_in_part) + F.lit(1)).cast("bigint")
    page_no = (F.floor((row_no - F.lit(1)) / F.lit(size)) + F.lit(1)).cast("bigint")
    return numbered.withColumn("row_no", row_no).withColumn("page_no", page_no).drop(
        "_part", "_in_part", "_offset"
    )


def save_numbering(numbered: DataFrame, path: str) -> DataFrame:
    """Write a numbering sorted by ``row_no`` and read it back.

    Each output file covers one contiguous range of ``row_no``, so a page
    filter skips every file and row group outside the page.  An existing path
    is refused.
    """
    numbered.sortWithinPartitions("row_no").write.mode("errorifexists").parquet(path)
    return numbered.sparkSession.read.parquet(path)


def read_page(saved: DataFrame, page: int, size: int = 100) -> DataFrame:
    """Page ``page`` of a saved numbering, by a range filter on ``row_no``."""
    _check_page(page, size)
    lo, hi = (page - 1) * size + 1, page * size
    return saved.where((F.col("row_no") >= lo) & (F.col("row_no") <= hi))


def last_page_number(total_rows: int, size: int = 100) -> int:
    """The number of the last page of ``total_rows`` rows (0 for none)."""
    return (total_rows + size - 1) // size


def _beyond(order: Sort, position: Mapping[str, object], forward: bool) -> Column:
    """Whether a row comes after (or before) a position in the order, which need not be a row of the table."""
    found, equal = F.lit(False), F.lit(True)
    for name, direction in order:
        value, last = position[name], (direction == "desc")
        if value is None:
            beyond = F.lit(False) if last == forward else F.col(name).isNotNull()
        else:
            beyond = F.col(name) > F.lit(value) if last != forward else F.col(name) < F.lit(value)
            beyond = F.coalesce(beyond, F.lit(last == forward))
        found |= equal & beyond
        equal &= F.col(name).eqNullSafe(F.lit(value))
    return found


def page_beside(df: DataFrame, key: Sequence[str], sort: Sort, position: Mapping[str, object], size: int = 100, forward: bool = True) -> DataFrame:
    """The ``size`` rows directly after ``position``, or before it, in the order of ``sort`` and ``key``, with ``pos`` from 1.

    ``position`` has the values of the sort and key columns of the row that the user is on. Rows on its other side are
    filtered out before anything is sorted, so a page costs the same however deep it lies.
    """
    _check_page(1, size)
    order = [*((name, direction.lower()) for name, direction in sort), *((k, "asc") for k in key if k not in dict(sort))]
    rows = df.where(_beyond(order, position, forward))
    back = [(name, "asc" if direction == "desc" else "desc") for name, direction in order]
    page = rows.orderBy(*sort_columns(order if forward else back)).limit(size)
    # at most a page of rows reaches this window
    return page.withColumn("pos", F.row_number().over(Window.orderBy(*sort_columns(order))).cast("int"))
