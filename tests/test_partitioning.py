"""Results do not depend on how many shuffle partitions the plan uses."""

from __future__ import annotations

import pytest

from vigilo.plans import activity, api_calls, governance, sharing

JOBS = [activity.activity_archive_merge, activity.activity_daily_measures, activity.activity_spikes,
        api_calls.api_calls_silver, api_calls.calls_anomaly_score, api_calls.dim_endpoint,
        governance.peak_refresh_concurrency, governance.refresh_frequency_violations, sharing.persona_totals]


def _rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_with_other_partition_counts(spark, small_root, job):
    saved = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    results = []
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(_rows(job(spark, small_root)))
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert results[0] == results[1]
