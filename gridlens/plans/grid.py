"""The dashboard's grid over query history: groups, pages, filters, edits, selection.

Each job takes a Spark session and the data directory and returns a lazy
DataFrame.  The ``*_SQL`` constants state the same results in DuckDB SQL over
the raw tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import filters, grouping, paging
from gridlens.operators.editing import row_select as select_row
from gridlens.operators.view import grid_view as apply_view
from gridlens.operators.view import open_tree
from gridlens.plans.tables import (
    FINAL_RECORDS_SQL,
    edited_final_records,
    final_records,
    latest_records,
    read_table,
)
from gridlens.session import fresh_work_path

# The query the grid's selection examples open: the most edited row of the history.
SELECTED_QUERY_ID = "01b00000-0000-0000-0783-8e0bf4cfad71"


def flagship_status_priority_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total order value by status, and by priority within each status."""
    orders = read_table(spark, data_dir, "orders")
    return grouping.group_tree(orders, ["o_orderstatus", "o_orderpriority"], ["o_totalprice"])


FLAGSHIP_STATUS_PRIORITY_TREE_SQL = """
SELECT o_orderstatus, o_orderpriority,
       CAST(2 - grouping(o_orderpriority) AS INTEGER) AS level,
       count(*) AS leaf_count, sum(o_totalprice) AS sum_o_totalprice
FROM orders
GROUP BY GROUPING SETS ((o_orderstatus), (o_orderstatus, o_orderpriority))
"""


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final records by warehouse and status with their time, bytes and cloud credits."""
    return grouping.group_sum(
        final_records(spark, data_dir),
        ["warehouse_name", "execution_status"],
        ["total_elapsed_ms", "bytes_scanned", "credits_cloud"],
    )


GROUP_SUM_SQL = f"""
WITH final AS ({FINAL_RECORDS_SQL})
SELECT warehouse_name, execution_status, count(*) AS leaf_count,
       sum(total_elapsed_ms)::BIGINT AS sum_total_elapsed_ms,
       sum(bytes_scanned)::BIGINT AS sum_bytes_scanned,
       sum(credits_cloud) AS sum_credits_cloud
FROM final GROUP BY warehouse_name, execution_status
"""


def group_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final records nested by warehouse, then user, with subtotals."""
    return grouping.group_tree(
        final_records(spark, data_dir),
        ["warehouse_name", "user_name"],
        ["total_elapsed_ms", "credits_cloud"],
    )


GROUP_TREE_SQL = f"""
WITH final AS ({FINAL_RECORDS_SQL})
SELECT warehouse_name, user_name, CAST(2 - grouping(user_name) AS INTEGER) AS level,
       count(*) AS leaf_count, sum(total_elapsed_ms)::BIGINT AS sum_total_elapsed_ms,
       sum(credits_cloud) AS sum_credits_cloud
FROM final GROUP BY GROUPING SETS ((warehouse_name), (warehouse_name, user_name))
"""


def group_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users under the shared BI warehouse in the warehouse-then-user tree."""
    return grouping.group_expand(
        final_records(spark, data_dir),
        ["warehouse_name", "user_name"],
        ["BI_SHARED_XL"],
        ["total_elapsed_ms", "credits_cloud"],
    )


GROUP_EXPAND_SQL = f"""
WITH final AS ({FINAL_RECORDS_SQL})
SELECT user_name, count(*) AS leaf_count, sum(total_elapsed_ms)::BIGINT AS sum_total_elapsed_ms,
       sum(credits_cloud) AS sum_credits_cloud
FROM final WHERE warehouse_name = 'BI_SHARED_XL' GROUP BY user_name
"""


def cell_edit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final records with the edit log applied, as the editable cells per row."""
    return edited_final_records(spark, data_dir).select(
        "query_id",
        "warehouse_name",
        "user_name",
        "execution_status",
        "query_tag",
        "credits_cloud",
        "total_elapsed_ms",
        "rows_produced",
        "start_time",
    )


def edit_winners_sql(columns: dict[str, str]) -> str:
    """DuckDB text: the winning valid edit per cell of ``columns`` (name -> type)."""
    checks = []
    for name, kind in columns.items():
        v = "trim(new_value)"
        if kind in ("bigint", "int"):
            ok = rf"regexp_full_match({v}, '[+-]?[0-9]+') AND try_cast({v} AS {kind.upper()}) IS NOT NULL"
        elif kind == "double":
            ok = rf"regexp_full_match({v}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')"
        elif kind == "timestamp":
            ok = (
                rf"regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')"
                rf" AND try_strptime({v}, '%Y-%m-%d %H:%M:%S') IS NOT NULL"
            )
        else:
            ok = "TRUE"
        checks.append(f"WHEN '{name}' THEN ({ok})")
    names = ", ".join(f"'{n}'" for n in columns)
    return f"""
    edits AS (SELECT DISTINCT ON (edit_id) *, lower(column_name) AS col FROM grid_edits),
    valid AS (SELECT * FROM edits WHERE col IN ({names})
              AND (new_value IS NULL OR CASE col {' '.join(checks)} ELSE FALSE END)),
    winners AS (SELECT * FROM valid QUALIFY row_number() OVER (
                PARTITION BY query_id, col ORDER BY seq DESC, new_value DESC NULLS LAST, edit_id DESC) = 1)"""


def _edited_value_sql(name: str, kind: str) -> str:
    w = f"w_{name}"
    if kind == "string":
        typed = f"{w}.new_value"
    elif kind == "timestamp":
        typed = f"timezone('UTC', strptime(trim({w}.new_value), '%Y-%m-%d %H:%M:%S'))"
    else:
        typed = f"CAST(trim({w}.new_value) AS {kind.upper()})"
    return f"CASE WHEN {w}.edit_id IS NOT NULL THEN {typed} ELSE f.{name} END AS {name}"


EDITABLE_TYPES = {
    "warehouse_name": "string",
    "user_name": "string",
    "execution_status": "string",
    "query_tag": "string",
    "credits_cloud": "double",
    "total_elapsed_ms": "bigint",
    "rows_produced": "bigint",
    "start_time": "timestamp",
}

# DuckDB text of the edited final records: query_id and the editable cells.
EDITED_RECORDS_SQL = (
    f"WITH final AS ({FINAL_RECORDS_SQL}), {edit_winners_sql(EDITABLE_TYPES).strip()}\n"
    "SELECT f.query_id, "
    + ", ".join(_edited_value_sql(n, k) for n, k in EDITABLE_TYPES.items())
    + "\nFROM final f "
    + " ".join(
        f"LEFT JOIN winners w_{n} ON w_{n}.query_id = f.query_id AND w_{n}.col = '{n}'"
        for n in EDITABLE_TYPES
    )
)

CELL_EDIT_SQL = EDITED_RECORDS_SQL


def row_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """The selected row of the grid, after edits."""
    return select_row(cell_edit(spark, data_dir), ["query_id"], [SELECTED_QUERY_ID])


ROW_SELECT_SQL = f"SELECT * FROM ({EDITED_RECORDS_SQL}) WHERE query_id = '{SELECTED_QUERY_ID}'"


def group_sum_edited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse totals after edits, including edits that move rows between warehouses."""
    return grouping.group_sum(
        edited_final_records(spark, data_dir),
        ["warehouse_name"],
        ["total_elapsed_ms", "credits_cloud"],
    )


GROUP_SUM_EDITED_SQL = f"""
SELECT warehouse_name, count(*) AS leaf_count, sum(total_elapsed_ms)::BIGINT AS sum_total_elapsed_ms,
       sum(credits_cloud) AS sum_credits_cloud
FROM ({EDITED_RECORDS_SQL}) GROUP BY warehouse_name
"""


def page_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page 3 (size 100) of the final records, slowest first."""
    page = paging.page_fetch(
        final_records(spark, data_dir).select("query_id", "total_elapsed_ms"),
        ["query_id"],
        page=3,
        size=100,
        sort=[("total_elapsed_ms", "desc")],
    )
    return page.select("query_id", "total_elapsed_ms", "row_no")


PAGE_FETCH_SQL = f"""
WITH final AS ({FINAL_RECORDS_SQL}),
numbered AS (SELECT query_id, total_elapsed_ms,
             row_number() OVER (ORDER BY total_elapsed_ms DESC NULLS LAST, query_id) AS row_no FROM final)
SELECT query_id, total_elapsed_ms, row_no FROM numbered WHERE row_no BETWEEN 201 AND 300
"""


def page_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and page counts of the final records for pages of 64."""
    return paging.page_summary(final_records(spark, data_dir).select("query_id"), size=64)


PAGE_SUMMARY_SQL = f"""
WITH final AS ({FINAL_RECORDS_SQL})
SELECT count(*) AS total_rows, CAST(ceil(count(*) / 64) AS BIGINT) AS total_pages FROM final
"""


def page_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position and page (size 100) of every final record, slowest first."""
    numbered = paging.page_assign(
        final_records(spark, data_dir).select("query_id", "total_elapsed_ms"),
        ["query_id"],
        size=100,
        sort=[("total_elapsed_ms", "desc")],
    )
    return numbered.select("query_id", "row_no", "page_no")


PAGE_ASSIGN_SQL = f"""
WITH final AS ({FINAL_RECORDS_SQL}),
numbered AS (SELECT query_id,
             row_number() OVER (ORDER BY total_elapsed_ms DESC NULLS LAST, query_id) AS row_no FROM final)
SELECT query_id, row_no, (row_no - 1) // 100 + 1 AS page_no FROM numbered
"""


def deep_page_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last page (size 100) of the final records by start time, read from a saved numbering."""
    records = final_records(spark, data_dir).select("query_id", "start_time")
    numbered = paging.page_assign(records, ["query_id"], size=100, sort=[("start_time", "asc")])
    saved = paging.save_numbering(numbered, fresh_work_path(spark, "numbering"))
    total = saved.agg(F.max("row_no")).first()[0] or 0
    last = paging.last_page_number(total, 100)
    if last == 0:
        return saved.select("query_id", "start_time", "row_no").limit(0)
    return paging.read_page(saved, last, 100).select("query_id", "start_time", "row_no")


DEEP_PAGE_LOOKUP_SQL = f"""
WITH final AS ({FINAL_RECORDS_SQL}),
numbered AS (SELECT query_id, start_time,
             row_number() OVER (ORDER BY start_time ASC NULLS FIRST, query_id) AS row_no FROM final)
SELECT query_id, start_time, row_no FROM numbered
WHERE (row_no - 1) // 100 = ((SELECT count(*) FROM numbered) - 1) // 100
"""


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 50 user accounts by role, then newest first."""
    users = read_table(spark, data_dir, "user_accounts").select("user_id", "default_role", "created_at")
    return paging.sort_rows(
        users, ["user_id"], [("default_role", "asc"), ("created_at", "desc")], limit=50
    )


SORT_ROWS_SQL = """
SELECT * FROM (SELECT user_id, default_role, created_at,
       CAST(row_number() OVER (ORDER BY default_role ASC NULLS FIRST, created_at DESC NULLS LAST, user_id)
            AS INTEGER) AS pos FROM user_accounts) WHERE pos <= 50
"""


def grid_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed queries after edits, grouped by user, heaviest first: page 2 of 20."""
    page = apply_view(
        final_records(spark, data_dir),
        ["query_id"],
        edits=read_table(spark, data_dir, "grid_edits"),
        edit_columns=list(EDITABLE_TYPES),
        filters=[filters.filter_set("execution_status", ["FAIL"])],
        by=["user_name"],
        values=["total_elapsed_ms"],
        sort=[("sum_total_elapsed_ms", "desc")],
        page=2,
        size=20,
    )
    return page.select("user_name", "leaf_count", "sum_total_elapsed_ms", "row_no")


GRID_VIEW_SQL = f"""
WITH groups AS (SELECT user_name, count(*) AS leaf_count,
                sum(total_elapsed_ms)::BIGINT AS sum_total_elapsed_ms
                FROM ({EDITED_RECORDS_SQL}) WHERE execution_status = 'FAIL' GROUP BY user_name),
numbered AS (SELECT *, row_number() OVER (
             ORDER BY sum_total_elapsed_ms DESC NULLS LAST, user_name ASC NULLS FIRST) AS row_no FROM groups)
SELECT * FROM numbered WHERE row_no BETWEEN 21 AND 40
"""


# The groups that are open in the warehouse-then-user tree: two warehouses, one of them the null group, and one user.
OPEN_GROUPS = [("BI_SHARED_XL",), (None,), ("BI_SHARED_XL", "SVC_GRID_REFRESH")]


def open_tree_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible rows of the warehouse-then-user tree with OPEN_GROUPS open, in display order, 100 to a page."""
    records = final_records(spark, data_dir).select("warehouse_name", "user_name", "query_id", "total_elapsed_ms")
    return open_tree(records, ["warehouse_name", "user_name"], "query_id", OPEN_GROUPS, ["total_elapsed_ms"], size=100)


OPEN_TREE_PAGES_SQL = f"""
WITH final AS ({FINAL_RECORDS_SQL}),
shown AS (
  SELECT 1 AS level, warehouse_name, NULL AS user_name, NULL AS query_id, count(*) AS leaf_count,
         sum(total_elapsed_ms)::BIGINT AS sum_total_elapsed_ms FROM final GROUP BY warehouse_name
  UNION ALL
  SELECT 2, warehouse_name, user_name, NULL, count(*), sum(total_elapsed_ms)::BIGINT FROM final
  WHERE warehouse_name = 'BI_SHARED_XL' OR warehouse_name IS NULL GROUP BY warehouse_name, user_name
  UNION ALL
  SELECT 3, warehouse_name, user_name, query_id, 1, total_elapsed_ms FROM final
  WHERE warehouse_name = 'BI_SHARED_XL' AND user_name = 'SVC_GRID_REFRESH'),
numbered AS (SELECT *, row_number() OVER (ORDER BY warehouse_name NULLS FIRST, level > 1, user_name NULLS FIRST,
                                          level > 2, query_id) AS row_no FROM shown)
SELECT *, (row_no - 1) // 100 + 1 AS page_no FROM numbered
"""


def filter_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final records that produced between 1 and 1000 rows."""
    rows = final_records(spark, data_dir).where(filters.filter_number("rows_produced", "between", 1, 1000))
    return rows.select("query_id", "rows_produced")


FILTER_NUMBER_SQL = f"""
WITH final AS ({FINAL_RECORDS_SQL})
SELECT query_id, rows_produced FROM final WHERE rows_produced BETWEEN 1 AND 1000
"""


def filter_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final records that started on 2026-11-15 (UTC)."""
    rows = final_records(spark, data_dir).where(filters.filter_date("start_time", "on", "2026-11-15"))
    return rows.select("query_id", "start_time")


FILTER_DATE_SQL = f"""
WITH final AS ({FINAL_RECORDS_SQL})
SELECT query_id, start_time FROM final
WHERE start_time >= TIMESTAMPTZ '2026-11-15 00:00:00+00' AND start_time < TIMESTAMPTZ '2026-11-16 00:00:00+00'
"""


def filter_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final records whose SQL text contains 'merge into' in any letter case."""
    found = filters.filter_text("query_text", "contains", "merge into").alias("found")
    # The text is searched first, so only the answer is shuffled to find each query's latest record.
    runs = read_table(spark, data_dir, "query_runs").select("query_id", "query_type", "exported_at", found)
    return latest_records(runs).where("found").select("query_id", "query_type")


FILTER_TEXT_SQL = f"""
WITH final AS ({FINAL_RECORDS_SQL})
SELECT query_id, query_type FROM final WHERE contains(lower(query_text), 'merge into')
"""


def filter_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final records on the shared BI warehouse or on no warehouse."""
    rows = final_records(spark, data_dir).where(filters.filter_set("warehouse_name", ["BI_SHARED_XL", None]))
    return rows.select("query_id", "warehouse_name")


FILTER_SET_SQL = f"""
WITH final AS ({FINAL_RECORDS_SQL})
SELECT query_id, warehouse_name FROM final
WHERE warehouse_name = 'BI_SHARED_XL' OR warehouse_name IS NULL
"""


FACET_COLUMNS = ("warehouse_name", "execution_status", "query_type", "role_name", "user_name", "database_name", "error_code")


def filter_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The values to choose from in seven set filters, counted under the filters set on the other columns: failed SELECTs on the shared BI warehouse or none."""
    set_now = {
        "warehouse_name": filters.filter_set("warehouse_name", ["BI_SHARED_XL", None]),
        "execution_status": filters.filter_set("execution_status", ["FAIL", "INCIDENT"]),
        "query_type": filters.filter_set("query_type", ["SELECT"]),
    }
    return filters.value_counts(final_records(spark, data_dir), set_now, FACET_COLUMNS)


def _value_counts_sql() -> str:
    set_now = {
        "warehouse_name": "(warehouse_name = 'BI_SHARED_XL' OR warehouse_name IS NULL)",
        "execution_status": "execution_status IN ('FAIL', 'INCIDENT')",
        "query_type": "query_type = 'SELECT'",
    }
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS records FROM ({FINAL_RECORDS_SQL}) "
        f"WHERE {' AND '.join(f for own, f in set_now.items() if own != c)} GROUP BY {c}"
        for c in FACET_COLUMNS
    )


FILTER_VALUE_COUNTS_SQL = _value_counts_sql()


def page_turn(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pages of 100 before and after one row, by warehouse, then most rows produced.

    The row is the one with the greatest query_id of those that produced no known number of rows.
    """
    records = final_records(spark, data_dir).select("query_id", "warehouse_name", "rows_produced")
    sort = [("warehouse_name", "asc"), ("rows_produced", "desc")]
    found = records.where("rows_produced is null").agg(F.max_by(F.struct("*"), "query_id").alias("row")).first()["row"]
    columns = ["query_id", "warehouse_name", "rows_produced", "pos"]
    if found is None:
        return records.limit(0).select(F.lit("next").alias("page"), "*", F.lit(0).alias("pos"))
    next_page, previous = (paging.page_beside(records, ["query_id"], sort, found.asDict(), forward=forward) for forward in (True, False))
    return next_page.select(F.lit("next").alias("page"), *columns).union(previous.select(F.lit("previous").alias("page"), *columns))


PAGE_TURN_SQL = f"""
WITH numbered AS (SELECT query_id, warehouse_name, rows_produced,
                         row_number() OVER (ORDER BY warehouse_name NULLS FIRST, rows_produced DESC NULLS LAST, query_id) AS n
                  FROM ({FINAL_RECORDS_SQL})),
here AS (SELECT n AS h FROM numbered WHERE rows_produced IS NULL ORDER BY query_id DESC LIMIT 1)
SELECT CASE WHEN n > h THEN 'next' ELSE 'previous' END AS page, query_id, warehouse_name, rows_produced,
       CAST(CASE WHEN n > h THEN n - h ELSE n - greatest(h - 101, 0) END AS INTEGER) AS pos
FROM numbered, here WHERE n <> h AND abs(n - h) <= 100
"""


def pivot_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query time per user, spread over the statuses found in the data."""
    return grouping.pivot_sum(final_records(spark, data_dir), ["user_name"], "execution_status", "total_elapsed_ms", "by_status")


PIVOT_SUM_SQL = f"""
WITH parts AS (SELECT user_name, execution_status, count(*) AS n, CAST(sum(total_elapsed_ms) AS BIGINT) AS ms
               FROM ({FINAL_RECORDS_SQL}) GROUP BY 1, 2)
SELECT user_name, CAST(sum(n) AS BIGINT) AS leaf_count, CAST(sum(ms) AS BIGINT) AS sum_total_elapsed_ms,
       map_from_entries(list((execution_status, ms))) AS by_status
FROM parts GROUP BY 1
"""
