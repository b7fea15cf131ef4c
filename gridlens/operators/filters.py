"""Grid filters as Column predicates.

Each builder returns a ``Column`` for ``DataFrame.where``; several filters
are combined with AND.  They are plain comparisons, so Catalyst pushes them
into the Parquet scan where the column allows it.

* Ranges include both ends.
* Text matching is literal and ignores letter case (both sides lower-cased;
  no trimming, no pattern characters, no Unicode normalization).
* Date filters compare UTC calendar days of an instant, or wall-clock days
  of a TIMESTAMP_NTZ column.
* Null matches only a null test, or a set that includes null.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions.time import utc_instant


def filter_number(column: str, op: str, *operands: object) -> Column:
    """``op`` is one of = != < <= > >= between is_null not_null."""
    c = F.col(column)
    if op == "between":
        lo, hi = operands
        return c.between(F.lit(lo), F.lit(hi))
    if op == "is_null":
        return c.isNull()
    if op == "not_null":
        return c.isNotNull()
    (v,) = operands
    ops = {"=": c == v, "!=": c != v, "<": c < v, "<=": c <= v, ">": c > v, ">=": c >= v}
    if op not in ops:
        raise ValueError(f"unknown number filter {op!r}")
    return ops[op]


def filter_date(column: str, op: str, *days: dt.date | str, wall_clock: bool = False) -> Column:
    """Days: ``on``, ``before``, ``after`` or ``between`` (both ends included).

    Instants (TIMESTAMP) are compared in UTC days.  With ``wall_clock=True``
    the column holds wall-clock times (TIMESTAMP_NTZ) and is compared with
    wall-clock day boundaries, whatever the session time zone.
    """
    c = F.col(column)
    one_day = dt.timedelta(days=1)
    starts = [utc_instant(d) for d in days]

    def at(moment: dt.datetime) -> Column:
        if wall_clock:
            return F.lit(moment.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
        return F.lit(moment)

    if op == "on":
        return (c >= at(starts[0])) & (c < at(starts[0] + one_day))
    if op == "before":
        return c < at(starts[0])
    if op == "after":
        return c >= at(starts[0] + one_day)
    if op == "between":
        return (c >= at(starts[0])) & (c < at(starts[1] + one_day))
    raise ValueError(f"unknown date filter {op!r}")


def filter_text(column: str, op: str, text: str) -> Column:
    """``contains``, ``starts``, ``ends`` or ``equals``, ignoring letter case."""
    c = F.lower(F.col(column))
    t = F.lower(F.lit(text))
    if op == "contains":
        return F.contains(c, t)
    if op == "starts":
        return F.startswith(c, t)
    if op == "ends":
        return F.endswith(c, t)
    if op == "equals":
        return c == t
    raise ValueError(f"unknown text filter {op!r}")


def filter_set(column: str, values: Iterable[object]) -> Column:
    """Value in the set; ``None`` in the set also keeps null values."""
    values = list(values)
    present = [v for v in values if v is not None]
    c = F.col(column)
    cond = c.isin(present) if present else F.lit(False)
    if len(present) < len(values):
        cond = cond | c.isNull()
    return cond


def all_of(filters: Iterable[Column]) -> Column:
    """AND of several filters (true for none)."""
    cond = F.lit(True)
    for f in filters:
        cond = cond & f
    return cond


def value_counts(df: DataFrame, filters: Mapping[str, Column], columns: Sequence[str]) -> DataFrame:
    """(column_name, value, records): the values of each of ``columns`` in the rows that pass the filters on all other columns.

    These are the choices of a set filter, with what each would show. ``filters`` has a condition per filtered column. A
    row that passes all of them counts for every column, one that fails a single filter only for that column.
    """
    passed = {c: F.coalesce(condition, F.lit(False)) for c, condition in filters.items()}
    failed = sum((F.when(p, 0).otherwise(1) for p in passed.values()), F.lit(0))
    choices = [F.when((failed == 0) | ((failed == 1) & ~passed[c]) if c in passed else failed == 0, F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))) for c in columns]
    counted = df.select(F.explode(F.array_compact(F.array(*choices))).alias("choice"))
    return counted.groupBy("choice.column_name", "choice.value").agg(F.count("*").alias("records"))
