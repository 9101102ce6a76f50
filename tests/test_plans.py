"""Plan shape: no Python in the hot path, time filters reach the scan, narrow reads."""

from __future__ import annotations

import inspect

import pytest

from vigilo.plans import activity, api_calls, capacity, catalog, directory, governance, sharing

MODULES = (activity, api_calls, capacity, catalog, directory, governance)


def _is_job(f) -> bool:
    params = list(inspect.signature(f).parameters.values())
    return [p.name for p in params[:2]] == ["spark", "root"] and all(
        p.default is not inspect.Parameter.empty for p in params[2:])


JOBS = [(m, n) for m in MODULES for n, f in inspect.getmembers(m, inspect.isfunction)
        if f.__module__ == m.__name__ and _is_job(f)]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("mod,name", JOBS, ids=[n for _, n in JOBS])
def test_no_python_udf(spark, small_root, mod, name):
    text = plan_of(getattr(mod, name)(spark, small_root))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_sharing_jobs_have_no_python_udf(spark, small_root):
    for job in (sharing.persona_totals, sharing.visibility_matrix, sharing.secured_claims, sharing.isolation_report):
        assert "Python" not in plan_of(job(spark, small_root))


@pytest.mark.parametrize("job,column", [
    (activity.activity_window_export, "creation_time"),
    (activity.connection_audit, "creation_time"),
    (api_calls.api_calls_export, "time_generated"),
    (governance.failed_executions, "time_start"),
])
def test_time_filter_is_pushed_to_the_scan(spark, small_root, job, column):
    text = plan_of(job(spark, small_root))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert pushed and any(column in line for line in pushed)


def test_scan_reads_only_needed_columns(spark, small_root):
    text = plan_of(catalog.subscriptions_per_report(spark, small_root))
    schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "connect_string" not in schema and "policies" not in schema
    text = plan_of(api_calls.endpoint_normalization(spark, small_root))
    schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "ReadSchema: struct<request_uri:string>" in schema
