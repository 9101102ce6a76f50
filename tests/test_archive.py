"""The stored archive: folding export batches equals the one-pass archive; replays add nothing."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from vigilo.operators.archive import ARCHIVE_FIELDS, ArchiveStore, apply_retention, build_archive
from vigilo.plans import api_calls
from vigilo.session import shared_dir
from vigilo.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.select(*ARCHIVE_FIELDS).collect())


def test_batches_fold_to_the_one_pass_archive(spark, small_root):
    events = read_table(spark, small_root, "activity_events")
    runs = sorted(r[0] for r in events.select(F.date_trunc("week", "export_run")).distinct().collect())
    store = ArchiveStore(spark, f"{shared_dir(spark)}/test-archive-{uuid.uuid4().hex}")
    reports = []
    for week in runs:
        batch = events.filter(F.date_trunc("week", "export_run") == F.lit(week))
        reports.append(store.merge(batch))
    assert _rows(store.read()) == _rows(build_archive(events))
    assert all(r.total == r.before + r.added for r in reports)
    assert store.compact() == build_archive(events).count()
    assert _rows(store.read()) == _rows(build_archive(events))
    again = store.merge(events.filter(F.date_trunc("week", "export_run") == F.lit(runs[0])))
    assert again.added == 0
    assert _rows(store.read()) == _rows(build_archive(events))


def test_ids_ignore_case_blank_ids_drop_and_existing_rows_win(spark):
    # Made-up events for the test.
    schema = "id string, creation_time timestamp, export_run timestamp, operation string"
    t = dt.datetime(2026, 11, 1, 10)
    first = spark.createDataFrame([("AbC", t, t, "ViewReport"), ("  ", t, t, "ViewReport"),
                                   (None, t, t, "ViewReport")], schema)
    later = spark.createDataFrame([("abc", t, t + dt.timedelta(hours=1), "ExportReport"),
                                   ("new", t, t + dt.timedelta(hours=1), "GetDatasets")], schema)
    for c in ARCHIVE_FIELDS:
        if c not in first.columns:
            first = first.withColumn(c, F.lit(None).cast("string"))
            later = later.withColumn(c, F.lit(None).cast("string"))
    store = ArchiveStore(spark, f"{shared_dir(spark)}/test-archive-{uuid.uuid4().hex}")
    assert store.merge(first).added == 1
    assert store.merge(later).added == 1
    got = {r["id"]: r["operation"] for r in store.read().collect()}
    assert got == {"AbC": "ViewReport", "new": "GetDatasets"}
    assert sorted(r["id"] for r in build_archive(first.unionByName(later)).collect()) == ["AbC", "new"]


def test_retention_keeps_unknown_times_and_switches_versions(spark):
    schema = "id string, creation_time timestamp, export_run timestamp"
    t = dt.datetime(2026, 11, 30)
    rows = spark.createDataFrame([("old", dt.datetime(2026, 9, 1), t), ("edge", dt.datetime(2026, 11, 1), t),
                                  ("nil", None, t), ("new", dt.datetime(2026, 11, 29), t)], schema)
    for c in ARCHIVE_FIELDS:
        if c not in rows.columns:
            rows = rows.withColumn(c, F.lit(None).cast("string"))
    kept = apply_retention(rows, "creation_time", "2026-12-01 00:00:00", 30)
    assert sorted(r["id"] for r in kept.collect()) == ["edge", "new", "nil"]
    assert apply_retention(rows, "creation_time", "2026-12-01 00:00:00", 0).count() == 4
    store = ArchiveStore(spark, f"{shared_dir(spark)}/test-archive-{uuid.uuid4().hex}")
    store.merge(rows)
    v0 = store.current_version()
    assert store.apply_retention("2026-12-01 00:00:00", 30) == 3
    assert store.current_version() == v0 + 1
    assert spark.read.parquet(f"{store.path}/v{v0}").count() == 4


def test_bronze_appends_once_and_silver_rebuilds_from_it(spark, small_root):

    raw = read_table(spark, small_root, "api_calls")
    path = f"{shared_dir(spark)}/test-bronze-{uuid.uuid4().hex}"
    rows = api_calls.bronze_rows(raw)
    first, second = rows.filter(F.col("month") <= 10), rows.filter(F.col("month") > 10)
    assert api_calls.append_bronze(first, path, "batch-1")
    assert not api_calls.append_bronze(first, path, "batch-1")
    assert api_calls.append_bronze(second, path, "batch-2")
    bronze = api_calls.read_bronze(spark, path, keep_days=365)
    assert bronze.count() == raw.count()
    rebuilt = api_calls.silver_from_bronze(bronze)
    direct = api_calls.silver_from_raw(raw)
    assert sorted(map(tuple, rebuilt.collect()), key=str) == sorted(map(tuple, direct.collect()), key=str)


def test_merge_does_not_shuffle_the_archive(spark, small_root):
    from vigilo.operators.archive import merge_batch

    events = read_table(spark, small_root, "activity_events")
    store = ArchiveStore(spark, f"{shared_dir(spark)}/test-archive-{uuid.uuid4().hex}", buckets=16)
    store.merge(events.filter(F.month("export_run") == 9))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = merge_batch(store._stored(), events.filter(F.month("export_run") == 10))
        text = plan._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    lines = text.splitlines()
    join = [i for i, line in enumerate(lines) if "SortMergeJoin" in line][0]
    indent = len(lines[join]) - len(lines[join].lstrip(" +-"))
    right = [i for i in range(join + 1, len(lines))
             if lines[i].startswith(" " * indent + "+-")][0]
    archive_side = "\n".join(lines[right:])
    assert "Bucketed: true" in archive_side and "archive_" in archive_side
    assert "Exchange" not in archive_side


def test_jobs_read_the_stored_archive_and_silver(spark, small_root):
    from vigilo.plans import activity, api_calls

    store = ArchiveStore(spark, f"{shared_dir(spark)}/test-archive-{uuid.uuid4().hex}")
    store.merge(read_table(spark, small_root, "activity_events"))
    for job in (activity.activity_daily_measures, activity.top_users, activity.usage_matrix_hour_weekday):
        stored = job(spark, small_root, archive_path=store.path)
        rebuilt = job(spark, small_root)
        assert sorted(map(tuple, stored.collect()), key=str) == sorted(map(tuple, rebuilt.collect()), key=str)
    silver = f"{shared_dir(spark)}/test-silver-{uuid.uuid4().hex}"
    api_calls.write_silver(spark, small_root, silver)
    for job in (api_calls.api_call_kpis, api_calls.calls_period_change, api_calls.usage_matrix_ip_department):
        stored = job(spark, small_root, silver_path=silver)
        rebuilt = job(spark, small_root)
        assert sorted(map(tuple, stored.collect()), key=str) == sorted(map(tuple, rebuilt.collect()), key=str)
    plan = api_calls.api_call_kpis(spark, small_root, silver_path=silver)._jdf.queryExecution().executedPlan()
    assert "user_agent" not in [line for line in plan.toString().splitlines() if "ReadSchema" in line][0]


def test_archive_keeps_its_layout_in_a_session_with_other_settings(spark):
    path = f"{shared_dir(spark)}/test-archive-{uuid.uuid4().hex}"
    batch = spark.range(50).selectExpr("cast(id AS string) AS id", "timestamp'2026-10-01' AS creation_time", "'r1' AS export_run")
    first = ArchiveStore(spark, path, buckets=16)
    assert first.merge(batch).added == 50
    spark.sql(f"DROP TABLE {first._table(0)}")  # as in a new session, which knows the files only
    again = ArchiveStore(spark, path, buckets=5)
    assert again.merge(batch).added == 0 and again.buckets == 16


def test_bronze_batch_that_stopped_before_its_marker_is_not_doubled(spark, small_root):
    from unittest import mock

    path = f"{shared_dir(spark)}/test-bronze-{uuid.uuid4().hex}"
    rows = api_calls.api_calls_bronze(spark, small_root).orderBy("call_id").limit(200)
    with mock.patch.object(type(spark), "createDataFrame", side_effect=RuntimeError("stopped")), pytest.raises(RuntimeError):
        api_calls.append_bronze(rows, path, "b1")
    assert api_calls.append_bronze(rows, path, "b1")
    assert spark.read.parquet(f"{path}/data").count() == 200
