"""Ingestion, daily upserts, day folders, snapshots and delimited-text export."""

from __future__ import annotations

import os

import pytest
from oracle import assert_same
from pyspark.sql import functions as F

from gridlens.plans import exports, history
from gridlens.plans.tables import read_table
from gridlens.sinks import files, folders, history_table, usage_table

CASES = [
    (history, "query_history_ingest"),
    (history, "query_history_day_folders"),
    (history, "late_export_report"),
    (exports, "sink_result_snapshot"),
    (exports, "edited_snapshot_save"),
    (exports, "sink_csv"),
    (exports, "failed_queries_export"),
    (exports, "snapshot_compare"),
    (history, "usage_summary_refresh"),
]


def export_days(records) -> list:
    return sorted(r[0] for r in records.select(history.utc_day("exported_at")).distinct().collect())


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_job_matches_sql(spark, request, which, module, name):
    data_dir = request.getfixturevalue(which)
    df = getattr(module, name)(spark, data_dir)
    assert_same(df, getattr(module, f"{name.upper()}_SQL"), data_dir)


def test_merge_matches_sql(spark, sf0001):
    assert_same(history.query_history_merge(spark, sf0001), history.QUERY_HISTORY_MERGE_SQL, sf0001)


def test_merge_resumes_and_ignores_repeats(spark, odd_dir, scratch_dir):
    records = history.read_history_files(spark, os.path.join(odd_dir, "query_runs.parquet"))
    days = export_days(records)
    target = os.path.join(scratch_dir, "target")
    # A first run that stops after a few days.
    first = records.where(F.to_date("exported_at") <= F.lit(days[3]))
    history.merge_daily_batches(spark, first, target)
    # The same batch merged again, then a resumed run over everything.
    history.merge_daily_batches(spark, first, target)
    merged = history.merge_daily_batches(spark, records, target)
    expected = history.latest_records(records)
    assert merged.count() == expected.count()
    got = merged.select("query_id", "exported_at", "execution_status")
    assert got.exceptAll(expected.select("query_id", "exported_at", "execution_status")).count() == 0


def test_snapshot_refuses_existing_path(spark, odd_dir, scratch_dir):
    df = read_table(spark, odd_dir, "conn_profiles")
    path = os.path.join(scratch_dir, "snap")
    files.snapshot(df, path)
    before = sorted(os.listdir(path))
    with pytest.raises(Exception):
        files.snapshot(df, path)
    assert sorted(os.listdir(path)) == before


def test_csv_round_trip_of_odd_text(spark, scratch_dir):
    # Made-up rows for the test: quotes, commas, newlines, blanks, the null marker's look-alikes.
    rows = [(1, 'a,"b"', " padded ", "line1\nline2"), (2, "", None, "\ttab"), (3, None, "", '""'),
            (4, "\\N", "\\\\N", "\\N\n"), (5, "N", "\\", "\\n")]
    df = spark.createDataFrame(rows, "id bigint, a string, b string, c string")
    path = os.path.join(scratch_dir, "csv")
    files.export_csv(df, path)
    back = files.read_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_day_folder_reload_replaces_only_its_days(spark, odd_dir, scratch_dir):
    records = history.latest_records(history.read_history_files(spark, os.path.join(odd_dir, "query_runs.parquet")))
    path = os.path.join(scratch_dir, "days")
    history.write_day_folders(records, path)
    day = history.read_day_folders(spark, path).select("start_day").first()[0]
    one_day = records.where(F.to_date("start_time") == F.lit(day))
    history.write_day_folders(one_day, path)
    back = history.read_day_folders(spark, path)
    assert back.count() == records.count()
    assert back.where(F.col("start_day") == F.lit(day)).count() == one_day.count()


def test_ingest_quarantines_bad_records_with_reasons(spark, odd_dir, scratch_dir):
    import datetime as dt

    from gridlens.schemas import QUERY_RUNS

    good = history.read_history_files(spark, os.path.join(odd_dir, "query_runs.parquet")).limit(5)
    base = good.first().asDict()
    t0 = dt.datetime(2026, 11, 1, 10, 0, tzinfo=dt.timezone.utc)

    def bad(**changes):
        row = dict(base, exported_at=t0 + dt.timedelta(days=30))
        row.update(changes)
        return tuple(row[f.name] for f in QUERY_RUNS.fields)

    # Made-up defective records for the test.
    rows = [
        bad(query_id=None),
        bad(query_id="q-no-start", start_time=None),
        bad(query_id="q-no-status", execution_status=None),
        bad(query_id="q-lower", execution_status="success"),
        bad(query_id="q-backwards", start_time=t0, end_time=t0 - dt.timedelta(seconds=1)),
    ]
    raw = os.path.join(scratch_dir, "raw")
    good.unionByName(spark.createDataFrame(rows, QUERY_RUNS)).write.parquet(raw)
    final = history.ingest_query_history(spark, raw, os.path.join(scratch_dir, "final"), os.path.join(scratch_dir, "q"))
    reasons = sorted(r["reason"] for r in spark.read.parquet(os.path.join(scratch_dir, "q")).collect())
    assert reasons == ["ends_before_start", "missing_query_id", "missing_start_time", "missing_status", "unknown_status"]
    first = sorted(final.collect())
    assert len(first) == good.select("query_id").distinct().count()
    again = history.ingest_query_history(spark, raw, os.path.join(scratch_dir, "final"), os.path.join(scratch_dir, "q"))
    assert sorted(again.collect()) == first


def test_csv_round_trip_of_events(spark, odd_dir, scratch_dir):
    events = spark.read.parquet(os.path.join(odd_dir, "events.parquet"))
    path = os.path.join(scratch_dir, "events-csv")
    files.export_csv(events, path)
    back = files.read_csv(spark, path, events.schema)
    assert back.exceptAll(events).count() == 0 and events.exceptAll(back).count() == 0


def test_staged_batches_keep_every_row_and_prune_by_day(spark, odd_dir, scratch_dir):
    records = history.read_history_files(spark, os.path.join(odd_dir, "query_runs.parquet"))
    staged = history.stage_by_export_day(spark, records, os.path.join(scratch_dir, "staged"))
    days = export_days(staged)
    assert days == export_days(records)
    labels = [label for label, _ in history.export_batches(records)]
    assert labels == [label for label, _ in history.export_batches(staged)] and len(labels) == len(days)
    assert staged.drop(history.EXPORT_DAY).exceptAll(records).count() == 0 and staged.count() == records.count()
    one = staged.where(F.col(history.EXPORT_DAY) == F.lit(days[0]))
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(export_day" in plan


def test_merge_loses_nothing(spark, odd_dir, scratch_dir, monkeypatch):
    """Null start times, a stop before the manifest, batches in reverse order and one merged twice."""
    from gridlens.schemas import QUERY_RUNS
    rows = history.read_history_files(spark, os.path.join(odd_dir, "query_runs.parquet"))
    one = rows.limit(1).drop("query_id", "start_time").withColumn("start_time", F.lit(None).cast("timestamp"))
    a, b = (one.withColumn("query_id", F.lit(q)).select(*QUERY_RUNS.names) for q in "ab")
    target = os.path.join(scratch_dir, "nulls")
    history_table.merge_batch(spark, a, target, "1")
    with monkeypatch.context() as stop:
        stop.setattr(folders, "_publish", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            history_table.merge_batch(spark, b, target, "2")
    assert history_table.merged_batches(spark, target) == {"1"}
    assert [r.query_id for r in history_table.read_history_table(spark, target).collect()] == ["a"]
    history_table.merge_batch(spark, b, target, "2")
    assert sorted(r.query_id for r in history_table.read_history_table(spark, target).collect()) == ["a", "b"]

    monkeypatch.setattr(folders, "FANOUT", 2)
    target = os.path.join(scratch_dir, "reverse")
    days = export_days(rows)
    cuts = [days[i : i + 25] for i in range(0, len(days), 25)][::-1]
    for cut in [*cuts, cuts[0]]:
        history_table.merge_batch(spark, rows.where(history.utc_day("exported_at").isin(cut)), target)
    got = history_table.read_history_table(spark, target).select("query_id", "exported_at", "execution_status")
    expected = history.latest_records(rows).select(*got.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))


def test_folders_of_many_batches_are_merged_once(spark, odd_dir, scratch_dir, monkeypatch):
    """Also with records without an id, which count as one query."""
    monkeypatch.setattr(folders, "FANOUT", 2)
    records = history.read_history_files(spark, os.path.join(odd_dir, "query_runs.parquet"))
    records = records.where(history.utc_day("exported_at").isin(export_days(records)[:40]))
    records = records.withColumn("query_id", F.when(F.crc32("query_id") % 5 > 0, F.col("query_id")))
    merged = history.merge_daily_batches(spark, records, scratch_dir, "query_id", "exported_at", "export_days")
    assert len(history_table.merged_batches(spark, scratch_dir)) == 40
    # two passes over the batches, and one merge
    assert sorted(name[0] for name in os.listdir(f"{scratch_dir}/records")) == ["0", "0", "1"]
    expected = records.groupBy("query_id").agg(F.max("exported_at"), F.sort_array(F.collect_set(history.utc_day("exported_at"))))
    assert sorted(map(str, map(tuple, merged.collect()))) == sorted(map(str, map(tuple, expected.collect())))


def test_a_day_delivered_in_parts_is_complete(spark, odd_dir, scratch_dir):
    records = history.read_history_files(spark, os.path.join(odd_dir, "query_runs.parquet"))
    day = export_days(records)[2]
    whole = records.where(history.utc_day("exported_at") == F.lit(day))
    target = os.path.join(scratch_dir, "parts")
    history.merge_daily_batches(spark, whole.where(F.crc32("query_id") % 2 == 0), target)
    merged = history.merge_daily_batches(spark, whole, target)
    assert sorted(r[0] for r in merged.select("query_id").collect()) == sorted(r[0] for r in whole.select("query_id").distinct().collect())


def test_usage_is_right_for_any_order_repeats_and_a_stop(spark, odd_dir, scratch_dir, monkeypatch):
    records = history.read_history_files(spark, os.path.join(odd_dir, "query_runs.parquet"))
    monkeypatch.setattr(folders, "FANOUT", 3)
    target = os.path.join(scratch_dir, "usage")
    batches = [condition for _, condition in history.export_batches(records, 20)]
    batches = [*batches[1::2], *batches[::2]]
    usage_table.merge_usage(spark, records.where(batches[0]), target)
    with monkeypatch.context() as stop:
        stop.setattr(folders, "_publish", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            usage_table.merge_usage(spark, records.where(batches[1]), target)
    for condition in [*batches, batches[0]]:
        usage_table.merge_usage(spark, records.where(condition), target)
    assert_same(usage_table.read_usage(spark, target), history.USAGE_SUMMARY_REFRESH_SQL, odd_dir)


def test_many_usage_batches_read_the_known_facts_once(spark, odd_dir, scratch_dir, monkeypatch):
    """Also with records without an id, which replace none, and a batch that brings nothing new."""
    records = history.read_history_files(spark, os.path.join(odd_dir, "query_runs.parquet"))
    some = records.withColumn("query_id", F.when(F.crc32("query_id") % 5 > 0, F.col("query_id")))
    batches = history.export_batches(some, 20)
    alone, together = os.path.join(scratch_dir, "alone"), os.path.join(scratch_dir, "together")
    for target in (alone, together):
        usage_table.merge_usage(spark, some.where(batches[1][1]), target)
    for label, condition in batches:
        usage_table.merge_usage(spark, some, alone, [(label, condition)])
    reads = []
    read = folders.read_folders
    monkeypatch.setattr(folders, "read_folders", lambda spark, target, found: reads.append(found) or read(spark, target, found))
    monkeypatch.setattr(folders, "FANOUT", 99)
    usage_table.merge_usage(spark, some, together, batches)
    assert len(reads) == 1 and len(batches) > 2
    assert history.merged_batches(spark, together) == {label for label, _ in batches}
    found = [sorted(map(tuple, usage_table.read_usage(spark, t).collect()), key=str) for t in (alone, together)]
    assert found[0] == found[1] and found[0]


def test_an_empty_usage_table_has_no_groups(spark, odd_dir, scratch_dir):
    records = history.read_history_files(spark, os.path.join(odd_dir, "query_runs.parquet")).limit(0)
    usage_table.merge_usage(spark, records, scratch_dir)
    assert usage_table.read_usage(spark, scratch_dir).count() == 0


def test_merged_columns_are_read_without_the_others(spark, odd_dir, scratch_dir):
    records = history.read_history_files(spark, f"{odd_dir}/query_runs.parquet")
    target = os.path.join(scratch_dir, "narrow")
    found = history.merge_daily_batches(spark, records, target, "query_id", "execution_status")
    assert found.columns == ["query_id", "execution_status"]
    assert "query_text" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        map(tuple, history_table.read_history_table(spark, target).select("query_id", "execution_status").collect()), key=str
    )
