"""A whole grid view applied to a table in one lazy plan.

edit -> filter -> group (or open one group) -> sort -> page.  Data crosses
the network at the edit join and the grouping shuffle; the caller collects
only the requested page.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.operators.editing import apply_edits
from gridlens.operators.filters import all_of
from gridlens.operators.grouping import group_aggregates, group_expand, path_filter
from gridlens.operators.paging import Sort, page_assign, page_fetch


def grid_view(
    df: DataFrame,
    key: Sequence[str],
    edits: DataFrame | None = None,
    edit_columns: Sequence[str] | None = None,
    filters: Iterable[Column] = (),
    by: Sequence[str] = (),
    path: Sequence[object] = (),
    values: Sequence[str] | None = None,
    sort: Sort = (),
    page: int = 1,
    size: int = 100,
) -> DataFrame:
    """One page of the view.

    Without ``by`` the page holds rows ordered by ``sort`` then ``key``.  With
    ``by``, it holds the child groups of ``path`` (the top-level groups for an
    empty path), ordered by ``sort`` then the group column; a full path pages
    through that group's rows.
    """
    rows = apply_edits(df, edits, key, edit_columns) if edits is not None else df
    rows = rows.where(all_of(filters))
    if by and len(path) < len(by):
        groups = group_expand(rows, by, path, values)
        return page_fetch(groups, [by[len(path)]], page, size, sort)
    if by:
        rows = group_expand(rows, by, path, values)
    return page_fetch(rows, key, page, size, sort)


def open_tree(
    df: DataFrame, by: Sequence[str], key: str, opened: Iterable[Sequence[object]], values: Sequence[str], size: int = 100
) -> DataFrame:
    """The visible rows of a group tree in which several groups are open, with ``row_no`` and ``page_no``.

    ``opened`` names groups by their path (values for a prefix of ``by``). The top groups are always visible, the
    children of an open group if all groups above it are open too; those of the last level are the rows themselves,
    named by ``key``. Children follow their parent, ordered by value with null first. One aggregation makes all levels.
    """
    by, paths = list(by), {tuple(p) for p in opened}
    levels = [F.lit(1)]
    for depth in range(1, len(by) + 1):
        visible = [p for p in paths if len(p) == depth and all(p[:i] in paths for i in range(1, depth))]
        levels.append(F.when(reduce(or_, (path_filter(by, p) for p in visible), F.lit(False)), F.lit(depth + 1)))
    rows = df.withColumn("level", F.explode(F.array_compact(F.array(*levels))))
    names = [*by, key]
    rows = rows.select("level", *(F.when(F.col("level") > i, F.col(c)).alias(c) for i, c in enumerate(names)), *values)
    shown = rows.groupBy("level", *names).agg(*group_aggregates(rows, ["level", *names], values))
    below = {f"_below_{i}": F.col("level") > i for i in range(1, len(names))}
    order = [c for i, name in enumerate(names) for c in ([(f"_below_{i}", "asc")] if i else []) + [(name, "asc")]]
    return page_assign(shown.withColumns(below), [key], size, order).drop(*below)
