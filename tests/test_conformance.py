"""SQL conformance queries through the SQL entry point, against DuckDB statements."""

from __future__ import annotations

import pytest
from oracle import assert_same

from gridlens.plans import conformance
from gridlens.sources import catalog, sql

NAMES = sorted(conformance.SPARK_TEXTS)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_conformance_query(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    df = getattr(conformance, name)(spark, data_dir)
    assert_same(df, getattr(conformance, f"{name.upper()}_SQL"), data_dir)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_bound_parameters(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(sql.failed_on_warehouse(spark, data_dir), sql.FAILED_ON_WAREHOUSE_SQL, data_dir)


def test_bound_value_is_never_sql(spark, odd_dir):
    catalog.register_tables(spark, odd_dir)
    hostile = "BI_SHARED_XL' OR '1'='1"
    rows = sql.sql_query(spark, sql.FAILED_ON_WAREHOUSE, {"wh": hostile, "status": "FAIL"})
    assert rows.count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_catalog_scan(spark, request, which):
    data_dir = request.getfixturevalue(which)
    first = catalog.source_catalog_scan(spark, data_dir)
    assert_same(first, catalog.SOURCE_CATALOG_SCAN_SQL, data_dir)
    again = catalog.source_catalog_scan(spark, data_dir)
    assert_same(again, catalog.SOURCE_CATALOG_SCAN_SQL, data_dir)
    assert "query_runs" in catalog.register_tables(spark, data_dir)


PLAIN_WINDOW_FRAME = """
SELECT event_id,
  lag(event_type) OVER (PARTITION BY user_id ORDER BY ts, event_id, event_type, value, props) AS prev_type,
  max(value) OVER (PARTITION BY user_id ORDER BY ts, event_id, event_type, value, props
                   ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS peak
FROM events
"""


def test_day_split_window_matches_plain_window(spark):
    import datetime as dt
    import random

    rng = random.Random(5)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(400):
        # Made-up events: user 1 is hot; some days hold a single event; some timestamps are null.
        user = 1 if i % 3 else rng.choice([2, 3, None])
        day = rng.choice([0, 0, 1, 2, 5, 9]) if user == 1 else rng.randint(0, 12)
        ts = None if i % 37 == 0 else base + dt.timedelta(days=day, seconds=rng.randint(0, 86399))
        rows.append((i % 150, ts, user, rng.choice(["click", "view", None]), rng.choice([None, 1.0, 2.5, 7.0])))
    rows += rows[:20]  # exact repeats
    events = spark.createDataFrame(rows, "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double")
    events.withColumn("props", events.event_id.cast("string")).createOrReplaceTempView("events")
    split = sorted(map(tuple, sql.sql_query(spark, conformance.SQL_WINDOW_FRAME_SPARK).collect()), key=repr)
    plain = sorted(map(tuple, sql.sql_query(spark, PLAIN_WINDOW_FRAME).collect()), key=repr)
    assert split == plain


def test_band_count_matches_pairwise_join(spark):
    import random

    rng = random.Random(9)
    # Made-up balances: a hot balance shared by many customers, exact band edges and nulls.
    customers = [(i, rng.choice([0.0, 0.0, 0.0, 49.5, 50.0, -50.0, 150.25, None, rng.uniform(-300, 300)]))
                 for i in range(300)]
    suppliers = [(i, rng.choice([0.0, 100.0, -0.5, 99.75, None, rng.uniform(-300, 300)])) for i in range(40)]
    spark.createDataFrame(customers, "c_custkey bigint, c_acctbal double").createOrReplaceTempView("customer")
    spark.createDataFrame(suppliers, "s_suppkey bigint, s_acctbal double").createOrReplaceTempView("supplier")
    pairwise = """SELECT s_suppkey, count(*) AS n FROM supplier JOIN customer
                  ON c_acctbal BETWEEN s_acctbal - 50 AND s_acctbal + 50 GROUP BY s_suppkey"""
    counted = sorted(map(tuple, sql.sql_query(spark, conformance.SQL_JOIN_THETA_SPARK).collect()))
    assert counted == sorted(map(tuple, sql.sql_query(spark, pairwise).collect()))
