"""Report jobs over query history, metering, users, profiles and edits, against DuckDB statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridlens.plans import credits, edits, tuning, users


def test_tables_read_by_sql_texts(spark):
    texts = {
        "select * from a.Orders o join \"Big One\" using (id) where x = 'from nowhere' -- from comment": ["a.orders", '"Big One"'],
        'select 1 from A, b.c x, "D,e" as y , f join g on 1 = 1, h where k in (1, 2) group by l, m': ["a", "b.c", '"D,e"', "f", "g"],
        "select * from a, lateral flatten(input => x) b": ["a"],
        "WITH t AS (SELECT 1 FROM src), u as (select extract(day from ts) from t) SELECT * FROM u JOIN t": ["src"],
        "MERGE INTO d USING s ON d.währung = s.währung": ["s"],
        "delete from gone where id in (select id from table(flatten(x)))": [],
        "insert into x select 'it''s from' from 顧客_tmp /* join y */": ["顧客_tmp"],
    }
    rows = spark.createDataFrame([(t,) for t in texts], "sql string").select("sql", tuning.tables_read("sql").alias("tables"))
    assert {r.sql: r.tables for r in rows.collect()} == texts


def test_table_usage_counts_each_query_once(spark, odd_dir):
    rows = tuning.table_usage(spark, odd_dir).collect()
    elapsed = [r.sum_elapsed_ms for r in rows]
    assert rows and elapsed == sorted(elapsed, reverse=True) and all(1 <= r.users <= r.runs for r in rows)


def test_rejected_edits_are_quarantined(spark, odd_dir, scratch_dir):
    import os

    classified = edits.classified_edits(spark, odd_dir)
    path = os.path.join(scratch_dir, "quarantine")
    outcomes = edits.validate_edit_log(classified, path).collect()
    quarantined = spark.read.parquet(path).collect()
    rejected = sorted(r["edit_id"] for r in outcomes if r["outcome"] not in ("applied", "superseded"))
    assert rejected and sorted(r["edit_id"] for r in quarantined) == rejected
    assert {r["outcome"] for r in quarantined} <= {"unknown_column", "key_column", "unknown_row", "bad_value"}


def test_rolling_users_and_times_are_near_the_exact_ones(spark, odd_dir):
    import math

    from oracle import duck_connect, spark_rows

    exact = {day: (runs, n, times) for day, runs, n, times in duck_connect(odd_dir).execute(users.EXACT_ROLLING_USERS_SQL).fetchall()}
    found = spark_rows(users.rolling_active_users(spark, odd_dir))
    assert {r[0] for r in found} == set(exact) and len(found) == len(exact)
    for day, runs, distinct, *quantiles in found:
        n, number, times = exact[day]
        assert runs == n and abs(distinct - number) <= 0.05 * number
        for q, value in zip((0.5, 0.95), quantiles, strict=True):
            at, off = math.ceil(q * n), math.ceil(n / 100)
            assert times[max(at - off, 1) - 1] <= value <= times[min(at + off, n) - 1]


def test_forecast_beats_last_week_and_ignores_later_rows(spark, sf001):
    import datetime as dt

    first = dt.date(2026, 12, 10)
    meter = spark.read.parquet(f"{sf001}/warehouse_meter.parquet").distinct()
    daily = meter.where("warehouse_id is not null").groupBy("warehouse_id", F.to_date("start_time").alias("day")).agg(F.sum("credits_used").alias("c"))
    metered = {(r.warehouse_id, r.day): r.c for r in daily.collect()}
    rows = credits.credit_forecast(spark, sf001, first).collect()
    assert {r.day for r in rows} == {first + dt.timedelta(days=i) for i in range(14)}
    last_week = [(metered.get((r.warehouse_id, r.day - dt.timedelta(days=7 if (r.day - first).days < 7 else 14)), 0) - r.credits) ** 2 for r in rows]
    assert sum((r.forecast - r.credits) ** 2 for r in rows) <= 0.9 * sum(last_week)
    before = credits.forecast_daily(daily.where(F.col("day") < F.lit(first)), ["warehouse_id"], "c", F.lit(first)).collect()
    assert {(r.warehouse_id, r.day): round(r.forecast, 6) for r in before} == {(r.warehouse_id, r.day): round(r.forecast, 6) for r in rows}
