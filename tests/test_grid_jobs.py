"""Grid jobs over query history against their DuckDB statements, on sf0.01 and the odd tables."""

from __future__ import annotations

import pytest
from oracle import assert_same

from gridlens.plans import grid

CASES = [
    ("flagship_status_priority_tree", grid.FLAGSHIP_STATUS_PRIORITY_TREE_SQL),
    ("group_sum", grid.GROUP_SUM_SQL),
    ("group_tree", grid.GROUP_TREE_SQL),
    ("group_expand", grid.GROUP_EXPAND_SQL),
    ("cell_edit", grid.CELL_EDIT_SQL),
    ("row_select", grid.ROW_SELECT_SQL),
    ("group_sum_edited", grid.GROUP_SUM_EDITED_SQL),
    ("page_fetch", grid.PAGE_FETCH_SQL),
    ("page_summary", grid.PAGE_SUMMARY_SQL),
    ("page_assign", grid.PAGE_ASSIGN_SQL),
    ("deep_page_lookup", grid.DEEP_PAGE_LOOKUP_SQL),
    ("sort_rows", grid.SORT_ROWS_SQL),
    ("grid_view", grid.GRID_VIEW_SQL),
    ("filter_number", grid.FILTER_NUMBER_SQL),
    ("filter_date", grid.FILTER_DATE_SQL),
    ("filter_text", grid.FILTER_TEXT_SQL),
    ("filter_set", grid.FILTER_SET_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_job_matches_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    df = getattr(grid, name)(spark, data_dir)
    assert_same(df, sql, data_dir)
