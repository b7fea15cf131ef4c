"""Streaming ingest and hourly counts: same result as the batch jobs, in any file order, across restarts."""

from __future__ import annotations

import os

from oracle import assert_same
from pyspark.sql import functions as F

from gridlens.plans import history
from gridlens.plans.tables import FINAL_RECORDS_SQL
from gridlens.sinks.history_table import read_history_table
from gridlens.streaming import edit_matches, history_stream, hourly_stream

LATEST_SQL = f"""
SELECT query_id, execution_status, warehouse_name, start_time, end_time, total_elapsed_ms, exported_at
FROM ({FINAL_RECORDS_SQL})
"""

HOURLY_SQL = """
SELECT warehouse_name, timezone('UTC', date_trunc('hour', timezone('UTC', start_time))) AS window_start,
       count(DISTINCT query_id) AS queries
FROM query_runs WHERE start_time IS NOT NULL GROUP BY 1, 2
"""


def split_into_files(spark, data_dir, out, parts, seed):
    """The raw records as ``parts`` files in a shuffled order, so micro-batches mix export days."""
    raw = history.read_history_files(spark, os.path.join(data_dir, "query_runs.parquet"))
    raw.orderBy(F.rand(seed)).repartition(parts).write.parquet(out)
    return out


def test_stream_ingest_matches_latest_records(spark, odd_dir, scratch_dir):
    src = split_into_files(spark, odd_dir, os.path.join(scratch_dir, "in"), 6, 7)
    out = history_stream.ingest_history_stream(
        spark, src, os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "c"), files_per_batch=2
    )
    assert_same(out, LATEST_SQL, odd_dir)


def test_stream_ingest_restarts_without_loss(spark, odd_dir, scratch_dir):
    src = split_into_files(spark, odd_dir, os.path.join(scratch_dir, "in"), 6, 11)
    target, ckpt = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "c")
    history_stream.start_history_stream(spark, src, target, ckpt, files_per_batch=1).awaitTermination()
    # A second start on the same checkpoint finds nothing new and changes nothing.
    out = history_stream.ingest_history_stream(spark, src, target, ckpt, files_per_batch=1)
    assert_same(out, LATEST_SQL, odd_dir)


def test_hourly_stream_counts_distinct_queries(spark, odd_dir, scratch_dir):
    src = split_into_files(spark, odd_dir, os.path.join(scratch_dir, "in"), 5, 3)
    target, ckpt = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "c")
    first = hourly_stream.count_hourly_stream(spark, src, target, ckpt, files_per_batch=2)
    assert_same(first, HOURLY_SQL, odd_dir)
    again = hourly_stream.count_hourly_stream(spark, src, target, ckpt, files_per_batch=2)
    assert_same(again, HOURLY_SQL, odd_dir)


def stop_after_first_batch(query):
    """Stop a continuously triggered stream once its first micro-batch is done."""
    import time

    deadline = time.time() + 120
    while not query.recentProgress and time.time() < deadline:
        time.sleep(0.5)
    query.stop()
    assert query.recentProgress, "the first micro-batch did not finish"


def test_stream_ingest_survives_a_stop(spark, odd_dir, scratch_dir):
    src = split_into_files(spark, odd_dir, os.path.join(scratch_dir, "in"), 6, 23)
    target, ckpt = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "c")
    first = history_stream.start_history_stream(
        spark, src, target, ckpt, files_per_batch=1, available_now=False, interval="10 minutes"
    )
    stop_after_first_batch(first)
    partial = read_history_table(spark, target).count()
    out = history_stream.ingest_history_stream(spark, src, target, ckpt, files_per_batch=2)
    assert 0 < partial < out.count()
    assert_same(out, LATEST_SQL, odd_dir)


def test_hourly_stream_survives_a_stop_without_double_counting(spark, odd_dir, scratch_dir):
    src = split_into_files(spark, odd_dir, os.path.join(scratch_dir, "in"), 6, 29)
    target, ckpt = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "c")
    first = hourly_stream.start_hourly_stream(
        spark, src, target, ckpt, files_per_batch=1, available_now=False, interval="10 minutes"
    )
    stop_after_first_batch(first)
    out = hourly_stream.count_hourly_stream(spark, src, target, ckpt, files_per_batch=2)
    assert_same(out, HOURLY_SQL, odd_dir)


MATCHES_SQL = f"""
SELECT DISTINCT edit_id, e.query_id, column_name, edited_by, user_name, execution_status, exported_at, edited_at < exported_at AS stale
FROM grid_edits e LEFT JOIN ({FINAL_RECORDS_SQL}) r ON e.query_id = r.query_id
"""


def test_edits_wait_for_their_records_across_a_stop(spark, odd_dir, scratch_dir):
    records = split_into_files(spark, odd_dir, os.path.join(scratch_dir, "records"), 3, 31)
    edits = os.path.join(scratch_dir, "edits")
    spark.read.parquet(os.path.join(odd_dir, "grid_edits.parquet")).repartition(2).write.parquet(edits)
    target, ckpt = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "c")
    first = edit_matches.start_matching(spark, edits, records, target, ckpt, files_per_batch=1, available_now=False, interval="10 minutes")
    stop_after_first_batch(first)
    assert edit_matches.read_matches(spark, target).count() > 0
    assert_same(edit_matches.match_edits(spark, edits, records, target, ckpt, files_per_batch=2), MATCHES_SQL, odd_dir)


def test_two_hourly_streams_may_share_a_table(spark, odd_dir, scratch_dir):
    src = split_into_files(spark, odd_dir, os.path.join(scratch_dir, "in"), 2, 5)
    halves = [os.path.join(scratch_dir, half) for half in ("a", "b")]
    for half, rest in zip(halves, (0, 1), strict=True):
        spark.read.parquet(src).where(F.crc32("query_id") % 2 == rest).write.parquet(half)
        counts = hourly_stream.count_hourly_stream(spark, half, os.path.join(scratch_dir, "t"), f"{half}-checkpoint")
    assert_same(counts, HOURLY_SQL.replace("GROUP BY", "AND query_id IS NOT NULL GROUP BY"), odd_dir)
