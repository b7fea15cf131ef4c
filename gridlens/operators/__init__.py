"""DataFrame operators of the grid: latest records, grouping, paging, filters, edits, views."""

from gridlens.operators.editing import apply_edits, classify_edits, row_select
from gridlens.operators.filters import all_of, filter_date, filter_number, filter_set, filter_text
from gridlens.operators.grouping import group_expand, group_sum, group_tree
from gridlens.operators.joins import keys_present
from gridlens.operators.latest import latest_per_key
from gridlens.operators.paging import page_assign, page_fetch, page_summary, read_page, save_numbering, sort_rows
from gridlens.operators.sequence import bucketed_running_sum, consecutive_gaps
from gridlens.operators.view import grid_view

__all__ = [
    "all_of",
    "apply_edits",
    "bucketed_running_sum",
    "classify_edits",
    "consecutive_gaps",
    "filter_date",
    "filter_number",
    "filter_set",
    "filter_text",
    "grid_view",
    "group_expand",
    "group_sum",
    "group_tree",
    "keys_present",
    "latest_per_key",
    "page_assign",
    "page_fetch",
    "page_summary",
    "read_page",
    "row_select",
    "save_numbering",
    "sort_rows",
]
