"""Rules of the silver micro-batch merge, on made-up calls."""

from __future__ import annotations

import datetime as dt
import uuid

from vigilo.plans.api_calls import RAW_FIELDS
from vigilo.session import shared_dir
from vigilo.streaming.api_stream import silver_batch

T = dt.datetime(2026, 11, 10, 12)
SCHEMA = ", ".join(f"{c} {'timestamp' if c in ('time_generated', 'ingested_at') else 'string'}" for c in RAW_FIELDS)


def call(spark_rows, request_id, generated, ingested, duration):
    spark_rows.append((request_id, generated, ingested, "app-1", "u-1", "https://graph.example.com/v1.0/users",
                       "GET", "200", duration, "192.0.2.9", "agent", "tenant", None))


def test_silver_batches(spark):
    base = f"{shared_dir(spark)}/silver-rules-{uuid.uuid4().hex}"
    silver, state = f"{base}/silver", f"{base}/state"
    first = []
    call(first, "r1", T, T + dt.timedelta(minutes=5), "100")
    call(first, "r1", T, T + dt.timedelta(hours=1), "999")      # a later copy in the same batch
    call(first, "r2", T + dt.timedelta(days=2), T + dt.timedelta(days=2), "50")
    silver_batch(spark.createDataFrame(first, SCHEMA), silver, state, delay_days=1.0)
    second = []
    call(second, "r1", T, T + dt.timedelta(days=2, hours=1), "7")           # already written
    call(second, "r3", T + dt.timedelta(hours=12), T + dt.timedelta(days=2), "8")   # 36 h behind: dropped
    call(second, "r4", T + dt.timedelta(days=1, hours=2), T + dt.timedelta(days=2), "9")  # 22 h behind: kept
    silver_batch(spark.createDataFrame(second, SCHEMA), silver, state, delay_days=1.0)
    got = {r["call_id"]: r["duration_ms"] for r in spark.read.parquet(silver).collect()}
    assert got == {"r1": 100, "r2": 50, "r4": 9}
    # Replaying the second batch changes nothing.
    silver_batch(spark.createDataFrame(second, SCHEMA), silver, state, delay_days=1.0)
    assert spark.read.parquet(silver).count() == 3
