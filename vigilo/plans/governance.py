"""Refresh governance over the report server's execution log.

Rows repeating an execution id are copies and count once.  Refresh runs have
request type Refresh, interactive runs Interactive (both ignoring case).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilo.functions.stats import count_where, exact_percentile, ratio
from vigilo.operators.ranking import top_k, top_k_per_group
from vigilo.operators.sequences import peak_overlap, with_previous_time
from vigilo.plans.operations import portal_probes
from vigilo.sources.tables import read_table

AS_OF = "2026-12-01 00:00:00"

# Frequency rules per report class: minimum minutes between runs, maximum runs a day.
MIN_GAP_MINUTES = {"operational": 15.0, "analytic": 60.0}
MAX_RUNS_PER_DAY = {"operational": 24.0, "analytic": 4.0, "historical": 1.0}

LONG_RUN_MINUTES = 30.0
MAX_SUBSCRIPTIONS = 10
BUSINESS_HOURS = (6, 21)


def executions(log: DataFrame) -> DataFrame:
    """One row per execution id."""
    return log.dropDuplicates(["execution_id"])


def _log(spark: SparkSession, root: str, kept: Column | None = None) -> DataFrame:
    """The execution log, or the part that ``kept`` selects; copies are equal, so the filter comes first."""
    log = read_table(spark, root, "report_executions")
    return executions(log if kept is None else log.filter(kept))


def _since(as_of, **span: int) -> Column:
    return F.lit(str(as_of)).cast("timestamp") - F.make_interval(**{unit: F.lit(int(n)) for unit, n in span.items()})


def _of_type(name: str):
    return F.lower("request_type") == name.lower()


def total_ms():
    return F.col("time_data_retrieval") + F.col("time_processing") + F.col("time_rendering")


def _failed():
    return F.col("status").isNull() | (F.lower("status") != "rssuccess")


def slowest(log: DataFrame, as_of=AS_OF, days: int = 30, k: int = 20) -> DataFrame:
    per = log.filter(F.col("time_start") > _since(as_of, days=days)).groupBy("item_path").agg(
        F.avg(total_ms().cast("double")).alias("avg_ms"), F.count("*").alias("runs"))
    return top_k(per, [F.desc("avg_ms"), F.asc("item_path")], k).select("rank", "item_path", "avg_ms", "runs")


def slowest_reports(spark: SparkSession, root: str, as_of=AS_OF, days: int = 30, k: int = 20) -> DataFrame:
    return slowest(_log(spark, root, F.col("time_start") > _since(as_of, days=days)), as_of, days, k)


def failed(log: DataFrame, as_of=AS_OF) -> DataFrame:
    kept = log.filter((F.col("time_start") >= _since(as_of, hours=24)) & F.col("status").isNotNull()
                      & (F.lower("status") != "rssuccess"))
    return kept.select("execution_id", "item_path", "user_name", "time_start", "time_data_retrieval",
                       "time_processing", "time_rendering", "status", "byte_count", "row_count").orderBy(
        F.desc("time_start"), F.asc("execution_id"))


def failed_executions(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return failed(_log(spark, root, F.col("time_start") >= _since(as_of, hours=24)), as_of)


def refresh_runs(log: DataFrame) -> DataFrame:
    return log.filter(_of_type("Refresh"))


def frequency_violations(log: DataFrame, catalog: DataFrame) -> DataFrame:
    classes = catalog.select(F.col("path").alias("item_path"), F.lower("refresh_class").alias("refresh_class")) \
        .filter(F.col("refresh_class").isNotNull())
    runs = refresh_runs(log).join(classes, "item_path", "inner").select(
        "item_path", "refresh_class", "execution_id", "time_start")
    gap_limit = F.coalesce(*[F.when(F.col("refresh_class") == c, F.lit(v)) for c, v in MIN_GAP_MINUTES.items()])
    day_limit = F.coalesce(*[F.when(F.col("refresh_class") == c, F.lit(v)) for c, v in MAX_RUNS_PER_DAY.items()])
    with_prev = with_previous_time(runs, "item_path", "time_start", "execution_id", "prev_start")
    gap = (F.unix_micros("time_start") - F.unix_micros("prev_start")) / F.lit(60_000_000.0)
    gaps = with_prev.withColumn("value", gap).withColumn("limit", gap_limit).filter(
        F.col("limit").isNotNull() & (F.col("value") < F.col("limit"))).select(
        F.lit("min_gap").alias("rule"), "item_path", "refresh_class", F.to_date("time_start").alias("run_date"),
        "execution_id", "value", "limit")
    per_day = runs.groupBy("item_path", "refresh_class", F.to_date("time_start").alias("run_date")).agg(
        F.count("*").cast("double").alias("value")).withColumn("limit", day_limit)
    days = per_day.filter(F.col("limit").isNotNull() & (F.col("value") > F.col("limit"))).select(
        F.lit("max_per_day").alias("rule"), "item_path", "refresh_class", "run_date",
        F.lit(None).cast("string").alias("execution_id"), "value", "limit")
    return gaps.unionByName(days)


def refresh_frequency_violations(spark: SparkSession, root: str) -> DataFrame:
    return frequency_violations(_log(spark, root, _of_type("Refresh")), read_table(spark, root, "catalog_items"))


def policy_violations(log: DataFrame, catalog: DataFrame, heavy_minutes: float = 10.0) -> DataFrame:
    runs = refresh_runs(log).filter(F.col("time_end").isNotNull())
    minutes = (F.unix_micros("time_end") - F.unix_micros("time_start")) / F.lit(60_000_000.0)
    runs = runs.select("item_path", "execution_id", minutes.alias("value"), F.hour("time_start").alias("h"))
    lo, hi = BUSINESS_HOURS
    heavy = runs.filter((F.col("value") >= heavy_minutes) & F.col("h").between(lo, hi)).select(
        F.lit("heavy_in_business_hours").alias("rule"), "item_path", "execution_id", "value",
        F.lit(float(heavy_minutes)).alias("limit"))
    long = runs.filter(F.col("value") >= LONG_RUN_MINUTES).select(
        F.lit("long_run").alias("rule"), "item_path", "execution_id", "value", F.lit(LONG_RUN_MINUTES).alias("limit"))
    reports = catalog.filter(F.lower("type_name").isin("report", "linkedreport"))
    n_subs = F.when(F.col("subscriptions").isNull(), F.lit(0)).otherwise(F.size("subscriptions"))
    subs = reports.filter(n_subs > MAX_SUBSCRIPTIONS).select(
        F.lit("too_many_subscriptions").alias("rule"), F.col("path").alias("item_path"),
        F.lit(None).cast("string").alias("execution_id"), n_subs.cast("double").alias("value"),
        F.lit(float(MAX_SUBSCRIPTIONS)).alias("limit"))
    owner = reports.filter(F.col("created_by").isNull() | (F.trim("created_by") == "")).select(
        F.lit("no_owner").alias("rule"), F.col("path").alias("item_path"),
        F.lit(None).cast("string").alias("execution_id"), F.lit(None).cast("double").alias("value"),
        F.lit(None).cast("double").alias("limit"))
    return heavy.unionByName(long).unionByName(subs).unionByName(owner)


def refresh_policy_violations(spark: SparkSession, root: str, heavy_minutes: float = 10.0) -> DataFrame:
    return policy_violations(_log(spark, root, _of_type("Refresh")), read_table(spark, root, "catalog_items"), heavy_minutes)


def concurrency(log: DataFrame, limit: int = 5) -> DataFrame:
    runs = refresh_runs(log).filter(F.col("time_end").isNotNull())
    peaks = peak_overlap(runs, "source", "time_start", "time_end")
    return peaks.select("source", F.col("peak").alias("peak_concurrency"), "peak_start",
                        (F.col("peak") > limit).alias("exceeds_limit"))


def peak_refresh_concurrency(spark: SparkSession, root: str, limit: int = 5) -> DataFrame:
    return concurrency(_log(spark, root, _of_type("Refresh")), limit)


def kpis(log: DataFrame) -> DataFrame:
    out = refresh_runs(log).groupBy(F.to_date("time_start").alias("run_date")).agg(
        F.count("*").alias("runs"), count_where(_failed()).alias("failed_runs"),
        exact_percentile(total_ms(), 0.5).alias("p50_ms"), exact_percentile(total_ms(), 0.95).alias("p95_ms"))
    return out.select("run_date", "runs", (F.col("runs") / 24.0).alias("runs_per_hour"), "failed_runs",
                      ratio(F.col("failed_runs"), F.col("runs")).alias("failure_rate"), "p50_ms", "p95_ms")


def refresh_kpis(spark: SparkSession, root: str) -> DataFrame:
    return kpis(_log(spark, root, _of_type("Refresh")))


def top_refreshed(log: DataFrame, k: int = 10) -> DataFrame:
    per = refresh_runs(log).groupBy("item_path").agg(F.count("*").alias("runs"),
                                                     count_where(_failed()).alias("failed_runs"))
    return top_k(per, [F.desc("runs"), F.asc("item_path")], k).select("rank", "item_path", "runs", "failed_runs")


def top_refreshed_reports(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return top_refreshed(_log(spark, root, _of_type("Refresh")), k)


def _interactive(log: DataFrame) -> DataFrame:
    return log.filter(_of_type("Interactive")).withColumn("user_name", F.lower("user_name"))


def abuse(log: DataFrame, limit: int = 10) -> DataFrame:
    per = _interactive(log).groupBy("user_name", F.date_trunc("hour", "time_start").alias("hour_start")).agg(
        F.count("*").alias("runs"))
    return per.filter(F.col("runs") > limit)


def interactive_refresh_abuse(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    return abuse(_log(spark, root, _of_type("Interactive")), limit)


def weekly_top(log: DataFrame, k: int = 10) -> DataFrame:
    per = _interactive(log).groupBy(F.to_date(F.date_trunc("week", "time_start")).alias("week_start"),
                                    "user_name").agg(F.count("*").alias("runs"))
    return top_k_per_group(per, ["week_start"], [F.desc("runs"), F.asc("user_name")], k).select(
        "week_start", "rank", "user_name", "runs")


def weekly_top_interactive_users(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return weekly_top(_log(spark, root, _of_type("Interactive")), k)


def unused(log: DataFrame, catalog: DataFrame, as_of=AS_OF, days: int = 30) -> DataFrame:
    """Reports without an interactive or subscribed run in the ``days`` before ``as_of``, and what they still cost."""
    start = F.col("time_start")
    recent = start >= _since(as_of, days=days)
    use = F.lower("request_type").isin("interactive", "subscription")
    per = log.filter(start < _since(as_of)).groupBy(F.col("item_path").alias("path")).agg(
        F.max(F.when(use, start)).alias("last_used"), count_where(_of_type("Refresh") & recent).alias("refreshes"))
    reports = catalog.filter(F.lower("type_name").isin("report", "linkedreport"))
    subscriptions = F.when(F.col("subscriptions").isNull(), 0).otherwise(F.size("subscriptions")).cast("bigint")
    return reports.join(per, "path", "left").filter(F.col("last_used").isNull() | (F.col("last_used") < _since(as_of, days=days))).select(
        "item_id", "path", "created_by", "last_used", F.coalesce("refreshes", F.lit(0)).cast("bigint").alias("refreshes"),
        subscriptions.alias("subscriptions"))


def unused_reports(spark: SparkSession, root: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    return unused(_log(spark, root, F.col("time_start") < _since(as_of)), read_table(spark, root, "catalog_items"), as_of, days)


def scorecard(log: DataFrame, catalog: DataFrame, probes: DataFrame, as_of=AS_OF, days: int = 30) -> DataFrame:
    """The steering indicators of the ``days`` before ``as_of`` in one row; rates and percentiles over nothing are null."""
    def in_period(c: str) -> Column:
        return (F.col(c) >= _since(as_of, days=days)) & (F.col(c) < _since(as_of))

    def failure_rate(kind: str) -> Column:
        return F.avg(F.when(_of_type(kind), F.when(_failed(), 1.0).otherwise(0.0)))

    viewed = F.when(F.col("request_type").isNull() | ~_of_type("Refresh"), total_ms())
    up = probes.filter(in_period("checked_at")).agg(F.avg(F.when(F.col("reachable"), 1.0).otherwise(0.0)))
    no_owner = policy_violations(log, catalog).filter("rule = 'no_owner'").agg(F.count("*"))
    return log.filter(in_period("time_start")).agg(
        exact_percentile(viewed, 0.5).alias("render_p50_ms"), exact_percentile(viewed, 0.95).alias("render_p95_ms"),
        failure_rate("Refresh").alias("refresh_failure_rate"), failure_rate("Subscription").alias("subscription_failure_rate")).select(
        up.scalar().alias("availability"), "*", no_owner.scalar().alias("reports_without_owner"))


def report_server_scorecard(spark: SparkSession, root: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    return scorecard(_log(spark, root), read_table(spark, root, "catalog_items"), portal_probes(read_table(spark, root, "web_checks")), as_of, days)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_EXEC_SQL = """ex AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY execution_id) AS rn
                                          FROM report_executions) WHERE rn = 1)"""
_TOTAL_SQL = "(time_data_retrieval + time_processing + time_rendering)"
_FAILED_SQL = "(status IS NULL OR lower(status) <> 'rssuccess')"

SLOWEST_SQL = f"""
WITH {_EXEC_SQL}, p AS (SELECT item_path, avg({_TOTAL_SQL}) AS avg_ms, count(*) AS runs FROM ex
                        WHERE time_start > TIMESTAMPTZ '2026-11-01 00:00:00+00' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY avg_ms DESC, item_path) AS INT) AS rank, item_path, avg_ms, runs
FROM p ORDER BY avg_ms DESC, item_path LIMIT 20
"""

FAILED_EXECUTIONS_SQL = f"""
WITH {_EXEC_SQL}
SELECT execution_id, item_path, user_name, time_start, time_data_retrieval, time_processing, time_rendering, status,
  byte_count, row_count
FROM ex WHERE time_start >= TIMESTAMPTZ '2026-11-30 00:00:00+00' AND status IS NOT NULL
  AND lower(status) <> 'rssuccess'
"""

REFRESH_KPIS_SQL = f"""
WITH {_EXEC_SQL}
SELECT CAST(time_start AS DATE) AS run_date, count(*) AS runs, count(*) / 24.0 AS runs_per_hour,
  count_if({_FAILED_SQL}) AS failed_runs, count_if({_FAILED_SQL}) / count(*) AS failure_rate,
  quantile_cont({_TOTAL_SQL}, 0.5) AS p50_ms, quantile_cont({_TOTAL_SQL}, 0.95) AS p95_ms
FROM ex WHERE lower(request_type) = 'refresh' GROUP BY 1
"""

TOP_REFRESHED_SQL = f"""
WITH {_EXEC_SQL}, p AS (SELECT item_path, count(*) AS runs, count_if({_FAILED_SQL}) AS failed_runs FROM ex
                        WHERE lower(request_type) = 'refresh' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY runs DESC, item_path) AS INT) AS rank, item_path, runs, failed_runs
FROM p ORDER BY runs DESC, item_path LIMIT 10
"""

ABUSE_SQL = f"""
WITH {_EXEC_SQL}
SELECT lower(user_name) AS user_name, date_trunc('hour', time_start) AS hour_start, count(*) AS runs
FROM ex WHERE lower(request_type) = 'interactive' GROUP BY 1, 2 HAVING count(*) > 10
"""

WEEKLY_TOP_SQL = f"""
WITH {_EXEC_SQL}, p AS (SELECT CAST(date_trunc('week', time_start) AS DATE) AS week_start, lower(user_name) AS user_name,
                               count(*) AS runs FROM ex WHERE lower(request_type) = 'interactive' GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY runs DESC, user_name) AS INT) AS rank FROM p)
SELECT week_start, rank, user_name, runs FROM r WHERE rank <= 10
"""

CONCURRENCY_SQL = f"""
WITH {_EXEC_SQL}, runs AS (SELECT source, time_start, time_end FROM ex
                           WHERE lower(request_type) = 'refresh' AND time_end IS NOT NULL AND time_end > time_start),
ev AS (SELECT source, time_start AS t, 1 AS d FROM runs UNION ALL SELECT source, time_end AS t, -1 AS d FROM runs),
lv AS (SELECT source, t, d, sum(d) OVER (PARTITION BY source ORDER BY t, d
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS level FROM ev),
pk AS (SELECT source, max(level) AS peak FROM lv WHERE d = 1 GROUP BY 1)
SELECT pk.source, CAST(pk.peak AS BIGINT) AS peak_concurrency, min(lv.t) AS peak_start, pk.peak > 5 AS exceeds_limit
FROM pk JOIN lv ON lv.source = pk.source AND lv.level = pk.peak AND lv.d = 1 GROUP BY pk.source, pk.peak
"""


FREQUENCY_SQL = f"""
WITH {_EXEC_SQL},
runs AS (SELECT ex.item_path, lower(c.refresh_class) AS refresh_class, ex.execution_id, ex.time_start
         FROM ex JOIN catalog_items c ON c.path = ex.item_path
         WHERE lower(ex.request_type) = 'refresh' AND c.refresh_class IS NOT NULL),
g AS (SELECT *, lag(time_start) OVER (PARTITION BY item_path ORDER BY time_start, execution_id) AS prev FROM runs),
gaps AS (SELECT 'min_gap' AS rule, item_path, refresh_class, CAST(time_start AS DATE) AS run_date, execution_id,
                (epoch_us(time_start) - epoch_us(prev)) / 60000000.0 AS value,
                CASE refresh_class WHEN 'operational' THEN 15.0 WHEN 'analytic' THEN 60.0 END AS "limit" FROM g),
days AS (SELECT 'max_per_day' AS rule, item_path, refresh_class, CAST(time_start AS DATE) AS run_date,
                CAST(NULL AS VARCHAR) AS execution_id, CAST(count(*) AS DOUBLE) AS value,
                CASE refresh_class WHEN 'operational' THEN 24.0 WHEN 'analytic' THEN 4.0 WHEN 'historical' THEN 1.0 END
                  AS "limit"
         FROM runs GROUP BY 1, 2, 3, 4)
SELECT * FROM gaps WHERE "limit" IS NOT NULL AND value < "limit"
UNION ALL SELECT * FROM days WHERE "limit" IS NOT NULL AND value > "limit"
"""

POLICY_SQL = f"""
WITH {_EXEC_SQL},
runs AS (SELECT item_path, execution_id, (epoch_us(time_end) - epoch_us(time_start)) / 60000000.0 AS value,
                hour(time_start) AS h FROM ex WHERE lower(request_type) = 'refresh' AND time_end IS NOT NULL),
reports AS (SELECT path, created_by, coalesce(len(subscriptions), 0) AS n FROM catalog_items
            WHERE lower(type_name) IN ('report', 'linkedreport'))
SELECT 'heavy_in_business_hours' AS rule, item_path, execution_id, value, 10.0 AS "limit" FROM runs
  WHERE value >= 10 AND h BETWEEN 6 AND 21
UNION ALL SELECT 'long_run', item_path, execution_id, value, 30.0 FROM runs WHERE value >= 30
UNION ALL SELECT 'too_many_subscriptions', path, NULL, CAST(n AS DOUBLE), 10.0 FROM reports WHERE n > 10
UNION ALL SELECT 'no_owner', path, NULL, NULL, NULL FROM reports WHERE created_by IS NULL OR trim(created_by) = ''
"""


UNUSED_REPORTS_SQL = f"""
WITH {_EXEC_SQL}, u AS (SELECT item_path,
    max(time_start) FILTER (lower(request_type) IN ('interactive', 'subscription')) AS last_used,
    count(*) FILTER (lower(request_type) = 'refresh' AND time_start >= TIMESTAMPTZ '2026-11-01 00:00:00+00') AS refreshes
  FROM ex WHERE time_start < TIMESTAMPTZ '2026-12-01 00:00:00+00' GROUP BY 1)
SELECT item_id, path, created_by, last_used, coalesce(refreshes, 0) AS refreshes, coalesce(len(subscriptions), 0) AS subscriptions
FROM catalog_items LEFT JOIN u ON path = item_path WHERE lower(type_name) IN ('report', 'linkedreport')
  AND (last_used IS NULL OR last_used < TIMESTAMPTZ '2026-11-01 00:00:00+00')
"""

SCORECARD_SQL = f"""
WITH {_EXEC_SQL}, p AS (SELECT * FROM ex WHERE time_start >= TIMESTAMPTZ '2026-11-01 00:00:00+00'
                                           AND time_start < TIMESTAMPTZ '2026-12-01 00:00:00+00'),
probes AS (SELECT lower(trim(target)), checked_at, bool_or(coalesce(http_status < 400, false) AND error IS NULL) AS up FROM web_checks
  WHERE kind = 'uptime' AND checked_at >= TIMESTAMPTZ '2026-11-01 00:00:00+00' AND checked_at < TIMESTAMPTZ '2026-12-01 00:00:00+00' GROUP BY 1, 2)
SELECT (SELECT avg(up::INT) FROM probes) AS availability,
  quantile_cont({_TOTAL_SQL}, 0.5) FILTER (lower(request_type) <> 'refresh') AS render_p50_ms,
  quantile_cont({_TOTAL_SQL}, 0.95) FILTER (lower(request_type) <> 'refresh') AS render_p95_ms,
  avg({_FAILED_SQL}::INT) FILTER (lower(request_type) = 'refresh') AS refresh_failure_rate,
  avg({_FAILED_SQL}::INT) FILTER (lower(request_type) = 'subscription') AS subscription_failure_rate,
  (SELECT count(*) FROM catalog_items WHERE lower(type_name) IN ('report', 'linkedreport') AND coalesce(trim(created_by), '') = '')
    AS reports_without_owner
FROM p
"""

# Reference SQL of each job, by job name.
REFERENCE_SQL = {
    "unused_reports": UNUSED_REPORTS_SQL,
    "report_server_scorecard": SCORECARD_SQL,
    "slowest_reports": SLOWEST_SQL,
    "failed_executions": FAILED_EXECUTIONS_SQL,
    "refresh_kpis": REFRESH_KPIS_SQL,
    "top_refreshed_reports": TOP_REFRESHED_SQL,
    "interactive_refresh_abuse": ABUSE_SQL,
    "weekly_top_interactive_users": WEEKLY_TOP_SQL,
    "peak_refresh_concurrency": CONCURRENCY_SQL,
    "refresh_frequency_violations": FREQUENCY_SQL,
    "refresh_policy_violations": POLICY_SQL,
}
