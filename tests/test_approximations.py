"""Approximate measures stay within their stated error against exact brute-force values."""

from __future__ import annotations

from pyspark.sql import functions as F

from vigilo.plans import api_calls


def test_approx_percentiles_are_close_in_rank(spark, root):
    silver = api_calls.silver_calls(spark, root)
    approx = {r["app_id"]: r for r in api_calls.approx_latency(silver).collect()}
    durations = silver.filter(F.col("duration_ms").isNotNull()).groupBy("app_id").agg(
        F.array_sort(F.collect_list("duration_ms")).alias("d")).collect()
    assert durations
    for row in durations:
        values, n = row["d"], len(row["d"])
        got = approx[row["app_id"]]
        assert got["timed_calls"] == n
        for q, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            ranks = [i + 1 for i, v in enumerate(values) if v == got[col]]
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (row["app_id"], q)


def test_approx_distinct_users_within_ten_percent(spark, root):
    silver = api_calls.silver_calls(spark, root)
    approx = api_calls.approx_users_daily(silver)
    exact = silver.groupBy("call_date", "app_id").agg(F.count_distinct("user_id").alias("exact"))
    rows = approx.join(exact, ["call_date", "app_id"]).collect()
    assert rows
    for r in rows:
        if r["exact"] <= 10:
            assert r["approx_distinct_users"] == r["exact"]
        else:
            assert abs(r["approx_distinct_users"] - r["exact"]) <= 0.1 * r["exact"]


def test_gold_p95_is_a_value_of_the_group(spark, small_root):
    silver = api_calls.silver_calls(spark, small_root)
    gold = api_calls.gold_daily(silver)
    keys = ["call_date", "app_id", "endpoint", "endpoint_category", "http_method"]
    groups = silver.filter(F.col("duration_ms").isNotNull()).groupBy(*keys).agg(
        F.array_sort(F.collect_list("duration_ms")).alias("d"))
    joined = gold.join(groups, [gold[k].eqNullSafe(groups[k]) for k in keys]).collect()
    for r in joined:
        values, n = r["d"], len(r["d"])
        ranks = [i + 1 for i, v in enumerate(values) if v == r["p95_duration_ms"]]
        assert any(abs(k - 0.95 * n) <= 0.01 * n + 1 for k in ranks)
