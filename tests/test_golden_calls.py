"""Six calls, made up for the test, and their measures worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vigilo.functions.stats import approx_percentile
from vigilo.operators.ranking import arg_max_label
from vigilo.plans import api_calls

GUID = "0f8fad5b-d9cb-469f-a165-70867728950e"
HOST = "https://graph.example.com/v1.0"
CALLS = [  # id, minute of the day, app, user, endpoint, method, status, duration
    ("c1", 30, "mailer", "ana", "/users", "GET", "200", "100"),
    ("c2", 31, "mailer", "ben", f"/users/{GUID}", "GET", "404", "50"),
    ("c3", 90, "crawler", "", "/sites", "GET", "200", "400"),
    ("c4", 700, "crawler", "", "/sites", "POST", "201", "250"),
    ("c5", 701, "viewer", "ana", "/users", "DELETE", "403", "80"),
    ("c6", 1300, "viewer", "cleo", "/groups", "GET", "401", "120"),
]


@pytest.fixture(scope="module")
def silver(spark):
    day = dt.datetime(2026, 6, 1)
    rows = [(cid, day + dt.timedelta(minutes=m), day + dt.timedelta(minutes=m + 15), app, user, HOST + ep, meth,
             st, dur, "192.0.2.1", "agent", "tenant-1", None) for cid, m, app, user, ep, meth, st, dur in CALLS]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} {'timestamp' if c in ('time_generated', 'ingested_at') else 'string'}"
                                               for c in api_calls.RAW_FIELDS))
    return api_calls.silver_from_raw(raw)


def test_headline_measures(silver):
    k = api_calls.kpis(silver).first()
    assert (k["total_calls"], k["total_errors"], k["unauthorized_401"], k["forbidden_403"]) == (6, 3, 1, 1)
    assert (k["write_calls"], k["app_only_calls"], k["distinct_apps"], k["distinct_endpoints"]) == (2, 2, 3, 4)
    assert k["distinct_users"] == 4
    assert (k["total_duration_ms"], k["max_duration_ms"]) == (1000, 400)
    assert k["avg_duration_ms"] == pytest.approx(1000 / 6)
    assert k["p95_duration_ms"] == pytest.approx(362.5)  # three quarters of the way from 250 to 400
    assert k["apps_with_errors_share"] == pytest.approx(2 / 3)


def test_counts_over_no_calls_are_zero(silver):
    k = api_calls.kpis(silver.limit(0)).first()
    assert (k["total_calls"], k["distinct_apps"], k["distinct_users"], k["distinct_endpoints"]) == (0, 0, 0, 0)


def test_approximate_p95_is_a_sample_value(silver):
    assert silver.agg(approx_percentile(F.col("duration_ms"), 0.95)).first()[0] == 400


def test_top_endpoint_and_tied_apps(silver):
    endpoints = silver.groupBy("endpoint").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "endpoint").first()
    assert (endpoints["endpoint"], endpoints["n"]) == ("/sites", 2)
    per_app = silver.groupBy(F.lit(1).alias("g"), "app_id").agg(F.count("*").alias("n"))
    top = arg_max_label(per_app, ["g"], "app_id", "n", "top_app", "calls").first()
    assert (top["top_app"], top["calls"]) == ("viewer", 2)
