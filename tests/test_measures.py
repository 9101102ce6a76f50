"""Named measures under groupings, slicers and totals; helper operators."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from vigilo.functions.dates import lookback
from vigilo.operators.measures import summarize
from vigilo.plans import activity, api_calls, measures
from vigilo.plans.api_calls import calendar_of
from vigilo.session import shared_dir
from vigilo.sources.files import load_table


def test_activity_measures_equal_the_daily_job(spark, small_root):
    archive = activity.with_time_parts(activity.archive_events(spark, small_root))
    names = ["Total Evenements", "Utilisateurs Distincts", "Rapports Consultes", "Taux Echecs Refresh",
             "% Appels Automatises"]
    got = summarize(archive, names, measures.ACTIVITY, by=["event_date"])
    daily = activity.daily_measures(activity.archive_events(spark, small_root)).select(
        "event_date", "total_events", "distinct_users", "reports_viewed", "refresh_failure_rate", "automated_share")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, daily.collect()), key=str)


def test_totals_recompute_distinct_counts(spark, small_root):
    silver = api_calls.silver_calls(spark, small_root)
    names = ["Total API Calls", "Distinct Users Calling API", "Error Rate (%)"]
    rows = summarize(silver, names, measures.API_CALLS, by=["endpoint_category"], totals=True).collect()
    grand = [r for r in rows if r["endpoint_category"] is None and r["Total API Calls"] == silver.count()]
    assert len(grand) == 1
    assert grand[0]["Distinct Users Calling API"] == silver.select("user_id").distinct().count()
    per = [r for r in rows if r not in grand]
    assert sum(r["Total API Calls"] for r in per) == silver.count()


def test_slicer_and_kpis_agree(spark, small_root):
    silver = api_calls.silver_calls(spark, small_root)
    one = summarize(silver, ["Total Errors", "P95 Duration (ms)"], measures.API_CALLS,
                    where=F.col("http_method") == "GET").first()
    k = api_calls.kpis(silver.filter(F.col("http_method") == "GET")).first()
    assert one["Total Errors"] == k["total_errors"]
    assert abs(one["P95 Duration (ms)"] - k["p95_duration_ms"]) < 1e-9


def test_lookback_modes(spark):
    times = [dt.datetime(2026, 11, 23, 23, 59), dt.datetime(2026, 11, 24), dt.datetime(2026, 11, 30, 23, 59),
             dt.datetime(2026, 12, 1), dt.datetime(2026, 12, 1, 12), dt.datetime(2026, 12, 2)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp")

    def kept(mode, days):
        return sorted(r[0] for r in df.filter(lookback("t", "2026-12-01 06:00:00", days, mode)).collect())

    assert kept("whole_days", 7) == times[1:3]
    assert kept("through_today", 7) == times[1:5]
    assert kept("through_today", 90) == kept("through_today", 30)
    assert kept("rolling", 7) == times[2:4]


def test_calendar_whole_years(spark):
    df = spark.createDataFrame([(dt.date(2026, 3, 5),), (dt.date(2027, 1, 2),)], "d date")
    cal = calendar_of(df, "d", whole_years=True)
    assert cal.count() == 365 + 365
    assert cal.agg(F.min("date"), F.max("date")).first() == (dt.date(2026, 1, 1), dt.date(2027, 12, 31))
    assert calendar_of(df, "d").count() == (dt.date(2027, 1, 2) - dt.date(2026, 3, 5)).days + 1


def test_load_table_replaces_and_counts(spark, small_root):
    out = f"{shared_dir(spark)}/test-load-{uuid.uuid4().hex}"
    spark.read.parquet(f"{small_root}/contracts.parquet").write.option("header", True).csv(out)
    name = f"contracts_{uuid.uuid4().hex[:8]}"
    n = spark.read.parquet(f"{small_root}/contracts.parquet").count()
    assert load_table(spark, out, name) == n
    assert load_table(spark, out, name) == n


def test_activity_layouts(spark, small_root):
    from vigilo.operators.archive import ARCHIVE_FIELDS
    from vigilo.sources.tables import read_table

    events = read_table(spark, small_root, "activity_events")
    assert activity.normalize_activity(events, "full").columns == activity.ACTIVITY_FIELDS
    assert activity.normalize_activity(events, "archive").columns == ARCHIVE_FIELDS
    conn = activity.normalize_activity(events.select("id", "creation_time", "user_id"), "connection")
    assert conn.columns == activity.CONNECTION_FIELDS
    row = conn.first()
    assert row["event_time"] is not None and row["user"] is not None and row["gateway_id"] is None


def test_connection_summaries_on_made_up_rows(spark):
    # Made-up connection audit rows: mixed case, a null user and repeats.
    rows = spark.createDataFrame([
        (None, "BindToGateway", "u@example.com"), (None, "bindtogateway", "U@EXAMPLE.COM"),
        (None, "CreateConnection", None), (None, "BindToGateway", "a@example.com"),
    ], "event_time timestamp, activity string, user string")
    by_act = {r["activity"]: (r["event_count"], r["users"]) for r in activity.summary_by_activity(rows).collect()}
    assert by_act == {"bindtogateway": (3, "a@example.com, u@example.com"), "createconnection": (1, "")}
    by_user = [tuple(r) for r in activity.summary_by_user(rows).collect()]
    assert by_user == [("u@example.com", 2, "bindtogateway"), ("a@example.com", 1, "bindtogateway"),
                       (None, 1, "createconnection")]


def test_snapshot_delta_uses_group_first_and_last_snapshot(spark):
    from vigilo.plans.capacity import snapshot_delta

    t1, t2, t3 = (dt.datetime(2026, 11, d) for d in (1, 2, 3))
    # Made-up history: a counter that falls back, an item seen only at the last snapshot, a null capacity.
    rows = spark.createDataFrame([
        ("c1", t1, 100, 5), ("c1", t2, 120, 6), ("c1", t3, 3, 0), ("c1", t3, 40, 1),
        (None, t1, 10, 1), (None, t2, 12, 1),
    ], "capacity_id string, snapshot_time timestamp, refresh_count long, refresh_failures long")
    got = {r["capacity_id"]: (r["refresh_count_delta"], r["failures_delta"]) for r in snapshot_delta(rows).collect()}
    assert got == {"c1": (43 - 100, 1 - 5), None: (2, 0)}
