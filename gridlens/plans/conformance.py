"""SQL conformance queries: each runs through the SQL entry point on registered tables.

They show that ``sql_query`` covers projection and filters, the join kinds,
subqueries, aggregation, grouping sets, windows, ordering, set operations and
the string, date, math, array/map and JSON functions.  The Spark texts are
``*_SPARK``; the ``*_SQL`` constants state the same results in DuckDB SQL.

Two queries are written for scale rather than in their shortest form: the
band join of suppliers to customers (``SQL_JOIN_THETA_SPARK``) counts the
customers in each supplier's band from running counts instead of forming
supplier-customer pairs; and the moving window over events
(``SQL_WINDOW_FRAME_SPARK``) is split by day so that no user's events all
land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.sources.catalog import register_tables
from gridlens.sources.sql import sql_query

SQL_PROJECT_FILTER_SPARK = """
SELECT o_orderkey, CASE WHEN o_totalprice > 250000 THEN 'big' ELSE 'small' END AS band
FROM orders
WHERE o_orderstatus IN ('F', 'O') AND o_orderpriority ILIKE '%urgent' AND o_custkey BETWEEN 1 AND 500
"""
SQL_PROJECT_FILTER_SQL = SQL_PROJECT_FILTER_SPARK

SQL_JOIN_EQUI_SPARK = """
SELECT r_name, count(*) AS n
FROM orders JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
GROUP BY r_name
"""
SQL_JOIN_EQUI_SQL = SQL_JOIN_EQUI_SPARK

SQL_JOIN_OUTER_SPARK = """
SELECT c_custkey, o_orderkey
FROM (SELECT c_custkey FROM customer WHERE c_acctbal > 9000) c
FULL JOIN (SELECT o_orderkey, o_custkey FROM orders WHERE o_totalprice > 490000) o ON c_custkey = o_custkey
"""
SQL_JOIN_OUTER_SQL = SQL_JOIN_OUTER_SPARK

SQL_JOIN_SEMI_ANTI_SPARK = """
SELECT c_custkey FROM customer
WHERE EXISTS (SELECT 1 FROM orders WHERE o_custkey = c_custkey AND o_orderstatus = 'F')
  AND NOT EXISTS (SELECT 1 FROM orders WHERE o_custkey = c_custkey AND o_orderstatus = 'P')
"""
SQL_JOIN_SEMI_ANTI_SQL = SQL_JOIN_SEMI_ANTI_SPARK

# The band join only needs a count per supplier, so no pair is formed:
# customers are reduced to (balance, count) -- a balance held by many
# customers is one row -- and each supplier adds a low point (b - 50) and a
# high point (b + 50).  A running count of customers over all values in
# order, with low points sorted before and high points after customers of an
# equal balance, gives count(high) - count(low) = customers in [b - 50, b + 50].
# The running count is computed per balance bucket of width 100, with the
# customers of earlier buckets carried in from one row per bucket.
SQL_JOIN_THETA_SPARK = """
WITH c AS (
  SELECT c_acctbal AS v, count(*) AS w FROM customer WHERE c_acctbal IS NOT NULL GROUP BY c_acctbal),
pts AS (
  SELECT CAST(NULL AS BIGINT) AS s_suppkey, v, 1 AS kind, w FROM c
  UNION ALL SELECT s_suppkey, s_acctbal - 50, 0, 0 FROM supplier WHERE s_acctbal IS NOT NULL
  UNION ALL SELECT s_suppkey, s_acctbal + 50, 2, 0 FROM supplier WHERE s_acctbal IS NOT NULL),
b AS (SELECT *, CAST(floor(v / 100) AS BIGINT) AS bucket FROM pts),
carry AS (
  SELECT bucket, coalesce(sum(sum(w)) OVER (ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
         AS before
  FROM b GROUP BY bucket),
run AS (
  SELECT b.s_suppkey, b.kind,
         carry.before + sum(b.w) OVER (PARTITION BY b.bucket ORDER BY b.v, b.kind
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto
  FROM b JOIN carry ON b.bucket = carry.bucket)
SELECT s_suppkey, sum(CASE WHEN kind = 2 THEN upto ELSE -upto END) AS n
FROM run WHERE kind <> 1
GROUP BY s_suppkey
HAVING sum(CASE WHEN kind = 2 THEN upto ELSE -upto END) > 0
"""
SQL_JOIN_THETA_SQL = """
SELECT s_suppkey, count(*) AS n FROM supplier JOIN customer
ON c_acctbal BETWEEN s_acctbal - 50 AND s_acctbal + 50 GROUP BY s_suppkey
"""

SQL_SUBQUERY_CTE_SPARK = """
WITH o AS (SELECT * FROM orders WHERE o_orderstatus = 'F')
SELECT o_orderkey FROM o a
WHERE o_totalprice = (SELECT max(o_totalprice) FROM o b WHERE b.o_custkey = a.o_custkey)
"""
SQL_SUBQUERY_CTE_SQL = SQL_SUBQUERY_CTE_SPARK

SQL_AGGREGATE_SPARK = """
SELECT o_orderpriority, count(DISTINCT o_custkey) AS customers, min(o_totalprice) AS lo, max(o_totalprice) AS hi
FROM orders GROUP BY o_orderpriority HAVING count(*) > 10
"""
SQL_AGGREGATE_SQL = SQL_AGGREGATE_SPARK

SQL_GROUPING_SETS_SPARK = """
SELECT l_returnflag, l_linestatus, CAST(grouping_id() AS INT) AS rolled, count(*) AS n
FROM lineitem GROUP BY CUBE (l_returnflag, l_linestatus)
"""
SQL_GROUPING_SETS_SQL = """
SELECT l_returnflag, l_linestatus, CAST(grouping(l_returnflag, l_linestatus) AS INTEGER) AS rolled, count(*) AS n
FROM lineitem GROUP BY CUBE (l_returnflag, l_linestatus)
"""

SQL_WINDOW_RANK_SPARK = """
SELECT o_orderkey, rnk FROM (
  SELECT o_orderkey,
         CAST(rank() OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC NULLS LAST) AS BIGINT) AS rnk
  FROM orders) x
WHERE rnk <= 2
"""
SQL_WINDOW_RANK_SQL = SQL_WINDOW_RANK_SPARK

# The frame reaches at most two rows back, so each user's events are cut into
# days: rows after the second of a day get their values from a window over
# (user, day), and each day's first two rows from a per-user window over only
# the first two and last two rows of every day, which hold all of their
# predecessors.  A user with a large share of the events is then spread over
# as many tasks as it has days, and the per-user window sees four rows a day.
SQL_WINDOW_FRAME_SPARK = """
WITH e AS (SELECT *, CAST(ts AS DATE) AS day FROM events),
inner_rows AS (
  SELECT event_id, user_id, ts, event_type, value, props, day,
    row_number() OVER (PARTITION BY user_id, day ORDER BY ts, event_id, event_type, value, props) AS rn,
    count(*) OVER (PARTITION BY user_id, day) AS day_rows,
    lag(event_type) OVER (PARTITION BY user_id, day ORDER BY ts, event_id, event_type, value, props) AS prev_in,
    max(value) OVER (PARTITION BY user_id, day ORDER BY ts, event_id, event_type, value, props
                     ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS peak_in
  FROM e),
edge_rows AS (
  SELECT user_id, day, rn,
    lag(event_type) OVER (PARTITION BY user_id ORDER BY ts, event_id, event_type, value, props, day, rn) AS prev_edge,
    max(value) OVER (PARTITION BY user_id ORDER BY ts, event_id, event_type, value, props, day, rn
                     ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS peak_edge
  FROM inner_rows WHERE rn <= 2 OR rn > day_rows - 2)
SELECT i.event_id,
  CASE WHEN i.rn <= 2 THEN g.prev_edge ELSE i.prev_in END AS prev_type,
  CASE WHEN i.rn <= 2 THEN g.peak_edge ELSE i.peak_in END AS peak
FROM inner_rows i LEFT JOIN edge_rows g
  ON i.user_id <=> g.user_id AND i.day <=> g.day AND i.rn = g.rn AND i.rn <= 2
"""
SQL_WINDOW_FRAME_SQL = """
SELECT event_id,
  lag(event_type) OVER (PARTITION BY user_id ORDER BY ts NULLS FIRST, event_id NULLS FIRST,
       event_type NULLS FIRST, value NULLS FIRST, props NULLS FIRST) AS prev_type,
  max(value) OVER (PARTITION BY user_id ORDER BY ts NULLS FIRST, event_id NULLS FIRST,
       event_type NULLS FIRST, value NULLS FIRST, props NULLS FIRST
       ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS peak
FROM events
"""

SQL_ORDER_LIMIT_SPARK = """
SELECT o_orderkey, o_totalprice FROM orders ORDER BY o_totalprice DESC NULLS LAST, o_orderkey LIMIT 10
"""
SQL_ORDER_LIMIT_SQL = SQL_ORDER_LIMIT_SPARK

SQL_SET_OPS_SPARK = """
((SELECT o_custkey AS k FROM orders WHERE o_totalprice > 480000 UNION SELECT user_id FROM events)
 INTERSECT SELECT c_custkey FROM customer WHERE c_acctbal > 0)
EXCEPT SELECT c_custkey FROM customer WHERE c_mktsegment = 'BUILDING'
"""
SQL_SET_OPS_SQL = SQL_SET_OPS_SPARK

SQL_STRING_FNS_SPARK = """
SELECT p_partkey, upper(split_part(p_name, ' ', 2)) AS noun, regexp_extract(p_brand, '([0-9]+)', 1) AS brand_no
FROM part
"""
SQL_STRING_FNS_SQL = SQL_STRING_FNS_SPARK

SQL_DATE_FNS_SPARK = """
SELECT o_orderkey, CAST(date_trunc('month', o_orderdate) AS DATE) AS order_month,
       date_add(CAST(o_orderdate AS DATE), 30) AS due
FROM orders
"""
SQL_DATE_FNS_SQL = """
SELECT o_orderkey, CAST(date_trunc('month', o_orderdate) AS DATE) AS order_month,
       CAST(o_orderdate + INTERVAL 30 DAY AS DATE) AS due
FROM orders
"""

SQL_MATH_FNS_SPARK = """
SELECT c_custkey, abs(c_acctbal) AS magnitude, CAST(floor(c_acctbal / 1000) AS BIGINT) AS bucket,
       greatest(c_acctbal, 0D) AS credit
FROM customer
"""
SQL_MATH_FNS_SQL = """
SELECT c_custkey, abs(c_acctbal) AS magnitude, CAST(floor(c_acctbal / 1000) AS BIGINT) AS bucket,
       greatest(coalesce(c_acctbal, 0.0), 0.0)::DOUBLE AS credit
FROM customer
"""

SQL_ARRAY_MAP_FNS_SPARK = """
SELECT word, CAST(try_element_at(map('red', 1, 'blue', 2), word) AS INT) AS code, count(*) AS n
FROM (SELECT explode(split(p_name, ' ')) AS word FROM part WHERE p_name IS NOT NULL) x
GROUP BY word
"""
SQL_ARRAY_MAP_FNS_SQL = """
SELECT word, CAST((MAP {'red': 1, 'blue': 2})[word] AS INTEGER) AS code, count(*) AS n
FROM (SELECT unnest(string_split(p_name, ' ')) AS word FROM part WHERE p_name IS NOT NULL) x
GROUP BY word
"""

SQL_JSON_FNS_SPARK = """
SELECT event_id,
  CASE WHEN schema_of_variant(variant_get(try_parse_json(props), '$.k')) = 'BIGINT'
       THEN variant_get(try_parse_json(props), '$.k', 'bigint') END AS k
FROM events
"""
SQL_JSON_FNS_SQL = """
SELECT event_id,
  CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT' AND json_type(props, '$.k') IN ('BIGINT', 'UBIGINT')
       THEN CAST(json_extract(props, '$.k') AS BIGINT) END AS k
FROM events
"""

SPARK_TEXTS = {
    "sql_project_filter": SQL_PROJECT_FILTER_SPARK,
    "sql_join_equi": SQL_JOIN_EQUI_SPARK,
    "sql_join_outer": SQL_JOIN_OUTER_SPARK,
    "sql_join_semi_anti": SQL_JOIN_SEMI_ANTI_SPARK,
    "sql_join_theta": SQL_JOIN_THETA_SPARK,
    "sql_subquery_cte": SQL_SUBQUERY_CTE_SPARK,
    "sql_aggregate": SQL_AGGREGATE_SPARK,
    "sql_grouping_sets": SQL_GROUPING_SETS_SPARK,
    "sql_window_rank": SQL_WINDOW_RANK_SPARK,
    "sql_window_frame": SQL_WINDOW_FRAME_SPARK,
    "sql_order_limit": SQL_ORDER_LIMIT_SPARK,
    "sql_set_ops": SQL_SET_OPS_SPARK,
    "sql_string_fns": SQL_STRING_FNS_SPARK,
    "sql_date_fns": SQL_DATE_FNS_SPARK,
    "sql_math_fns": SQL_MATH_FNS_SPARK,
    "sql_array_map_fns": SQL_ARRAY_MAP_FNS_SPARK,
    "sql_json_fns": SQL_JSON_FNS_SPARK,
}


def run_registered(spark: SparkSession, data_dir: str, text: str, tables: tuple[str, ...]) -> DataFrame:
    """Register ``tables`` of the data directory and run ``text`` over them."""
    register_tables(spark, data_dir, tables)
    return sql_query(spark, text)


def sql_project_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projection with CASE and a filter with IN, ILIKE and BETWEEN."""
    return run_registered(spark, data_dir, SQL_PROJECT_FILTER_SPARK, ('orders',))


def sql_join_equi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per region through a chain of inner equi-joins."""
    return run_registered(spark, data_dir, SQL_JOIN_EQUI_SPARK, ('orders', 'customer', 'nation', 'region'))


def sql_join_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join of rich customers and large orders."""
    return run_registered(spark, data_dir, SQL_JOIN_OUTER_SPARK, ('customer', 'orders'))


def sql_join_semi_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with a finished order and no pending one (semi- and anti-join)."""
    return run_registered(spark, data_dir, SQL_JOIN_SEMI_ANTI_SPARK, ('customer', 'orders'))


def sql_join_theta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers with customers of a similar balance (band join)."""
    return run_registered(spark, data_dir, SQL_JOIN_THETA_SPARK, ('supplier', 'customer'))


def sql_subquery_cte(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's most expensive finished order, via a CTE and a correlated subquery."""
    return run_registered(spark, data_dir, SQL_SUBQUERY_CTE_SPARK, ('orders',))


def sql_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers and price range per priority, with HAVING."""
    return run_registered(spark, data_dir, SQL_AGGREGATE_SPARK, ('orders',))


def sql_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts over the cube of return flag and line status."""
    return run_registered(spark, data_dir, SQL_GROUPING_SETS_SPARK, ('lineitem',))


def sql_window_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top two orders by price per customer, with ties."""
    return run_registered(spark, data_dir, SQL_WINDOW_RANK_SPARK, ('orders',))


def sql_window_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous event type and three-row moving maximum per user."""
    return run_registered(spark, data_dir, SQL_WINDOW_FRAME_SPARK, ('events',))


def sql_order_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most expensive orders."""
    return run_registered(spark, data_dir, SQL_ORDER_LIMIT_SPARK, ('orders',))


def sql_set_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union, intersection and difference of customer keys."""
    return run_registered(spark, data_dir, SQL_SET_OPS_SPARK, ('orders', 'events', 'customer'))


def sql_string_fns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, upper-case and regular-expression extraction."""
    return run_registered(spark, data_dir, SQL_STRING_FNS_SPARK, ('part',))


def sql_date_fns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month truncation and day arithmetic."""
    return run_registered(spark, data_dir, SQL_DATE_FNS_SPARK, ('orders',))


def sql_math_fns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute value, floor division and greatest."""
    return run_registered(spark, data_dir, SQL_MATH_FNS_SPARK, ('customer',))


def sql_array_map_fns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts from split names, with a map lookup."""
    return run_registered(spark, data_dir, SQL_ARRAY_MAP_FNS_SPARK, ('part',))


def sql_json_fns(spark: SparkSession, data_dir: str) -> DataFrame:
    """An integer field read from JSON text."""
    return run_registered(spark, data_dir, SQL_JSON_FNS_SPARK, ('events',))
