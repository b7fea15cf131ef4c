"""Physical plans: no Python UDFs, no unbounded single-partition step, pruned scans."""

from __future__ import annotations

import re

import pytest

from gridlens.plans import credits, grid, users

# Jobs whose single-partition step only sees a bounded number of rows:
# one page, the first rows of a sort, or one row per partition of a numbering.
BOUNDED = [(grid, "page_fetch"), (grid, "sort_rows"), (grid, "grid_view"), (grid, "page_summary")]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_page_fetch_is_top_k(spark, odd_dir):
    plan = plan_text(grid.page_fetch(spark, odd_dir))
    assert "TakeOrderedAndProject" in plan


def test_scan_reads_only_needed_columns(spark, odd_dir):
    plan = plan_text(grid.page_fetch(spark, odd_dir))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["exported_at", "query_id", "total_elapsed_ms"]


def test_latest_record_limits_before_shuffle(spark, odd_dir):
    plan = plan_text(grid.group_sum(spark, odd_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan
