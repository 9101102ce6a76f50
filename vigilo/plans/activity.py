"""Activity monitoring: the BI service's audit events.

Landed events are merged into an insert-only archive (one row per id, ignoring
case, from its earliest export run).  Measures, spikes and matrices are computed
over that archive; exports and the connection audit read the landed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilo.functions.dates import ENGLISH_DAY_COLUMNS, french_day_name, lookback
from vigilo.functions.stats import count_where, distinct_with_null, distinct_with_null_where, ratio
from vigilo.functions.text import classify_operation
from vigilo.operators.archive import ARCHIVE_FIELDS, apply_retention, archive_rows
from vigilo.operators.ranking import top_k
from vigilo.operators.timeseries import densify, moving_average, relative_change, shifted_value
from vigilo.sources.files import write_csv
from vigilo.sources.tables import read_table

AS_OF = "2026-12-01 00:00:00"

# The 25 fields of an activity event as the activity API gives them.
ACTIVITY_FIELDS = [
    "id", "creation_time", "operation", "user_id", "user_type", "user_key", "activity", "item_name",
    "workspace_name", "workspace_id", "object_id", "dataset_name", "dataset_id", "report_name", "report_id",
    "report_type", "capacity_id", "capacity_name", "client_ip", "user_agent", "is_success", "request_id",
    "activity_id", "distribution_method", "consumption_method",
]

# Connection, gateway and data-source activities audited by the connection report.
CONNECTION_ACTIVITIES = [
    "SetScheduledRefresh", "GetDatasources", "UpdateDatasources", "BindToGateway", "SetAllConnections",
    "CreateGateway", "AddGatewayClusterDatasource", "UpdateGatewayClusterDatasource",
    "DeleteGatewayClusterDatasource", "AddGatewayClusterUser", "DeleteGatewayClusterUser",
    "SetGatewayClusterDatasourceCredentials", "TakeOverDatasource", "CreateConnection", "UpdateConnection",
    "DeleteConnection", "ShareConnection", "UnshareConnection", "CreateCloudDatasource",
    "UpdateCloudDatasource", "DeleteCloudDatasource",
]

CONNECTION_FIELDS = [
    "event_time", "user", "activity", "dataset", "dataset_id", "workspace", "workspace_id", "gateway_id",
    "datasource_type", "connection_name", "ip", "user_agent",
]


def _midnight(as_of) -> F.Column:
    return F.to_timestamp(F.lit(str(as_of)[:10]))


def _days_before(as_of, days: int) -> F.Column:
    return F.lit(str(as_of)).cast("timestamp") - F.make_interval(days=F.lit(int(days)))


def with_time_parts(df: DataFrame, ts: str = "creation_time") -> DataFrame:
    """Event date, hour, French weekday name and usage category."""
    return df.withColumns({
        "event_date": F.to_date(ts),
        "hour": F.hour(ts).cast("int"),
        "weekday_name": french_day_name(F.col(ts)),
        "category": classify_operation("operation"),
    })


def is_success(c: str = "is_success") -> F.Column:
    return F.coalesce(F.col(c), F.lit(False))


# ---------------------------------------------------------------- jobs


def archive_events(spark: SparkSession, root: str, as_of=AS_OF, retention_days: int = 0,
                   archive_path: str | None = None) -> DataFrame:
    """The archived events with all their fields: every export run merged insert-only, in run order.

    With ``archive_path`` the stored archive (see ``ArchiveStore``) is read instead of
    rebuilding it from the landed events, so scans read only the columns a job needs.
    """
    if archive_path is not None:
        from vigilo.operators.archive import ArchiveStore

        stored = ArchiveStore(spark, archive_path).read()
        return apply_retention(stored, "creation_time", as_of, retention_days)
    return archive_rows(read_table(spark, root, "activity_events"), as_of, retention_days)


def activity_archive_merge(spark: SparkSession, root: str, as_of=AS_OF, retention_days: int = 0) -> DataFrame:
    """The archive in its 15-field layout."""
    return archive_events(spark, root, as_of, retention_days).select(*ARCHIVE_FIELDS)


def activity_retention(spark: SparkSession, root: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    """Archive rows kept by a retention of ``days`` days; rows with an unknown time are kept."""
    return apply_retention(activity_archive_merge(spark, root), "creation_time", as_of, days)


def activity_window(events: DataFrame, as_of=AS_OF, days: int = 7) -> DataFrame:
    """Events of the ``days`` whole UTC days ending the day before ``as_of``, exact repeats once."""
    kept = events.filter(lookback("creation_time", as_of, days, "whole_days"))
    return kept.select(*ACTIVITY_FIELDS).distinct()


def normalize_activity(events: DataFrame, profile: str = "full") -> DataFrame:
    """Project events to a layout: ``full`` (25 fields), ``archive`` (15) or ``connection`` (12, renamed).

    Fields absent from the input become typed nulls.
    """
    cols = set(events.columns)

    def field(name, dtype="string"):
        return F.col(name) if name in cols else F.lit(None).cast(dtype).alias(name)

    if profile == "full":
        return events.select(*[field(c, "timestamp" if c == "creation_time" else "boolean" if c == "is_success"
                                     else "string") for c in ACTIVITY_FIELDS])
    if profile == "archive":
        return events.select(*[field(c, "timestamp" if c == "creation_time" else "string") for c in ARCHIVE_FIELDS])
    if profile == "connection":
        renamed = {"event_time": "creation_time", "user": "user_id", "dataset": "dataset_name",
                   "workspace": "workspace_name", "ip": "client_ip"}
        return events.select(*[field(renamed.get(c, c), "timestamp" if c == "event_time" else "string").alias(c)
                               for c in CONNECTION_FIELDS])
    raise ValueError(f"unknown layout {profile!r}")


def activity_window_export(spark: SparkSession, root: str, as_of=AS_OF, days: int = 7) -> DataFrame:
    return activity_window(read_table(spark, root, "activity_events"), as_of, days)


def export_activity_window(rows: DataFrame, path: str, k: int = 10, show: bool = True) -> dict:
    """Write the window as quoted CSV, then print and return the top ``k`` operations and users
    (count descending, ties by value)."""
    write_csv(rows, path)
    tops = {}
    for col in ("operation", "user_id"):
        counted = rows.groupBy(col).agg(F.count("*").alias("events"))
        tops[col] = [tuple(r) for r in top_k(counted, [F.desc("events"), F.asc_nulls_last(col)], k)
                     .select(col, "events").collect()]
        if show:
            print(f"Top {k} by {col}:")
            for value, events in tops[col]:
                print(f"  {events:>8}  {value}")
    return tops


def enrich_events(events: DataFrame) -> DataFrame:
    return with_time_parts(events).select(
        "id", "creation_time", "export_run", "event_date", "hour", "weekday_name", "category")


def activity_events_enriched(spark: SparkSession, root: str) -> DataFrame:
    return enrich_events(read_table(spark, root, "activity_events"))


def connection_events(events: DataFrame, as_of=AS_OF, days: int = 30) -> DataFrame:
    """Connection, gateway and data-source activities from min(days, 30) days back through ``as_of``."""
    names = [n.lower() for n in CONNECTION_ACTIVITIES]
    kept = events.filter(lookback("creation_time", as_of, days, "through_today") & F.lower("activity").isin(names))
    return normalize_activity(kept, "connection").distinct()


def connection_audit(spark: SparkSession, root: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    return connection_events(read_table(spark, root, "activity_events"), as_of, days)


def write_connection_audit(rows: DataFrame, path: str) -> None:
    """Time-ordered detail list plus the per-user and per-activity summaries, as CSV."""
    write_csv(rows.orderBy("event_time", "user", "activity"), f"{path}/detail", single_file=False)
    write_csv(summary_by_user(rows), f"{path}/by_user")
    write_csv(summary_by_activity(rows), f"{path}/by_activity")


def _joined_sorted(c: str) -> F.Column:
    return F.array_join(F.array_sort(F.collect_list(c)), ", ")


def summary_by_user(rows: DataFrame) -> DataFrame:
    """Per user (lower-cased; null is a group): rows and their distinct activities."""
    pairs = rows.groupBy(F.lower("user").alias("user"), F.lower("activity").alias("activity")).agg(
        F.count("*").alias("n"))
    return (pairs.groupBy("user")
            .agg(F.sum("n").cast("bigint").alias("activity_count"), _joined_sorted("activity").alias("activities"))
            .orderBy(F.desc("activity_count"), F.asc_nulls_last("user")))


def summary_by_activity(rows: DataFrame) -> DataFrame:
    """Per activity (lower-cased): rows and the distinct non-null users.

    Pairs are reduced first, so the final list holds each user once however many rows they have.
    """
    pairs = rows.groupBy(F.lower("activity").alias("activity"), F.lower("user").alias("user")).agg(
        F.count("*").alias("n"))
    return (pairs.groupBy("activity")
            .agg(F.sum("n").cast("bigint").alias("event_count"), _joined_sorted("user").alias("users"))
            .orderBy(F.desc("event_count"), F.asc_nulls_last("activity")))


def connection_summary_by_user(spark: SparkSession, root: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    return summary_by_user(connection_audit(spark, root, as_of, days))


def connection_summary_by_activity(spark: SparkSession, root: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    return summary_by_activity(connection_audit(spark, root, as_of, days))


def top_operations(spark: SparkSession, root: str, k: int = 10, archive_path: str | None = None) -> DataFrame:
    rows = archive_events(spark, root, archive_path=archive_path)
    counted = rows.groupBy("operation").agg(F.count("*").alias("events"))
    return top_k(counted, [F.desc("events"), F.asc_nulls_last("operation")], k).select(
        "rank", "operation", "events")


def top_users(spark: SparkSession, root: str, k: int = 10, archive_path: str | None = None) -> DataFrame:
    rows = archive_events(spark, root, archive_path=archive_path)
    counted = rows.groupBy(F.lower(F.regexp_replace("user_id", r"^\s+|\s+$", "")).alias("user")).agg(
        F.count("*").alias("events"))
    return top_k(counted, [F.desc("events"), F.asc_nulls_last("user")], k).select("rank", "user", "events")


def archive_measures(archive: DataFrame, as_of=AS_OF) -> DataFrame:
    """Totals, distinct users and operations, and rows since midnight 7, 30 and 90 days before ``as_of``."""
    since = {n: _midnight(as_of) - F.make_interval(days=F.lit(n)) for n in (7, 30, 90)}
    return archive.agg(
        F.count("*").alias("total_activities"),
        distinct_with_null(F.lower("user_id")).alias("distinct_users"),
        distinct_with_null(F.col("operation")).alias("distinct_operations"),
        *[count_where(F.col("creation_time") >= since[n]).alias(f"activities_{n}d") for n in (7, 30, 90)],
    )


def archive_activity_measures(spark: SparkSession, root: str, as_of=AS_OF,
                              archive_path: str | None = None) -> DataFrame:
    return archive_measures(archive_events(spark, root, archive_path=archive_path), as_of)


def daily_measures(archive: DataFrame) -> DataFrame:
    """The activity model's measures per event date."""
    ev = with_time_parts(archive)
    cat = F.col("category")
    refresh = cat == "Refresh"
    sp = F.lower("user_type") == "serviceprincipal"
    out = ev.groupBy("event_date").agg(
        F.count("*").alias("total_events"),
        distinct_with_null(F.lower("user_id")).alias("distinct_users"),
        distinct_with_null(F.col("workspace_id")).alias("active_workspaces"),
        distinct_with_null(F.col("dataset_id")).alias("datasets_used"),
        distinct_with_null_where(F.col("report_id"), cat == "Consultation").alias("reports_viewed"),
        count_where(cat.isin("API Read", "API Write")).alias("api_calls"),
        count_where(refresh).alias("refreshes"),
        count_where(cat == "Export").alias("exports"),
        count_where(cat == "Consultation").alias("consultations"),
        count_where(F.col("is_success")).alias("__ok"),
        count_where(~is_success()).alias("failures"),
        count_where(refresh & ~is_success()).alias("__refresh_failed"),
        count_where(sp).alias("service_principal_events"),
    )
    return out.select(
        "event_date", "total_events", "distinct_users", "active_workspaces", "datasets_used", "reports_viewed",
        "api_calls", "refreshes", "exports", "consultations",
        ratio(F.col("__ok"), F.col("total_events")).alias("success_rate"), "failures",
        ratio(F.col("__refresh_failed"), F.col("refreshes")).alias("refresh_failure_rate"),
        "service_principal_events",
        ratio(F.col("service_principal_events"), F.col("total_events")).alias("automated_share"),
    )


def activity_daily_measures(spark: SparkSession, root: str, archive_path: str | None = None) -> DataFrame:
    return daily_measures(archive_events(spark, root, archive_path=archive_path))


def daily_spikes(archive: DataFrame, factor: float = 1.5) -> DataFrame:
    """Per date and category: count, its 7-date moving average over active days, and a spike flag."""
    daily = with_time_parts(archive).groupBy("event_date", "category").agg(F.count("*").alias("events"))
    out = moving_average(daily, "event_date", "events", 7, by=["category"], out="moving_avg_7d")
    return out.withColumn("is_spike", F.col("events") > F.lit(float(factor)) * F.col("moving_avg_7d")).select(
        "event_date", "category", "events", "moving_avg_7d", "is_spike")


def activity_spikes(spark: SparkSession, root: str, factor: float = 1.5,
                    archive_path: str | None = None) -> DataFrame:
    return daily_spikes(archive_events(spark, root, archive_path=archive_path), factor)


def day_over_day(archive: DataFrame) -> DataFrame:
    daily = archive.groupBy(F.to_date("creation_time").alias("event_date")).agg(F.count("*").alias("events"))
    dense = densify(daily, "event_date", ["events"])
    out = shifted_value(dense, "event_date", "events", "1 day", "previous_day_events")
    return out.select("event_date", "events", "previous_day_events",
                      relative_change("events", "previous_day_events").alias("change_vs_previous_day"))


def activity_day_over_day(spark: SparkSession, root: str, archive_path: str | None = None) -> DataFrame:
    return day_over_day(archive_events(spark, root, archive_path=archive_path))


def usage_by_workspace(archive: DataFrame) -> DataFrame:
    ev = with_time_parts(archive)
    out = ev.groupBy("workspace_id").agg(
        F.count("*").alias("events"),
        distinct_with_null(F.lower("user_id")).alias("distinct_users"),
        distinct_with_null(F.col("dataset_id")).alias("datasets_used"),
        distinct_with_null_where(F.col("report_id"), F.col("category") == "Consultation").alias("reports_viewed"),
        count_where(F.col("category") == "Refresh").alias("refreshes"),
        count_where(F.col("is_success")).alias("__ok"),
    )
    return out.select("workspace_id", "events", "distinct_users", "datasets_used", "reports_viewed", "refreshes",
                      ratio(F.col("__ok"), F.col("events")).alias("success_rate"))


def activity_usage_by_workspace(spark: SparkSession, root: str, archive_path: str | None = None) -> DataFrame:
    return usage_by_workspace(archive_events(spark, root, archive_path=archive_path))


def refresh_failures_by_dataset(archive: DataFrame) -> DataFrame:
    refreshes = with_time_parts(archive).filter(F.col("category") == "Refresh")
    out = refreshes.groupBy("dataset_id").agg(
        F.count("*").alias("refreshes"), count_where(~is_success()).alias("failed_refreshes"))
    return out.withColumn("failure_rate", ratio(F.col("failed_refreshes"), F.col("refreshes")))


def refresh_failure_rate_by_dataset(spark: SparkSession, root: str, archive_path: str | None = None) -> DataFrame:
    return refresh_failures_by_dataset(archive_events(spark, root, archive_path=archive_path))


def hour_weekday_matrix(archive: DataFrame) -> DataFrame:
    """24 rows (UTC hour) by 7 weekday columns of event counts, zeros included."""
    ev = archive.select(F.hour("creation_time").cast("int").alias("hour"),
                        F.weekday("creation_time").alias("wd"))
    cells = ev.groupBy("hour").agg(
        *[count_where(F.col("wd") == i).alias(name) for i, name in enumerate(ENGLISH_DAY_COLUMNS)])
    hours = archive.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    return hours.join(cells, "hour", "left").select(
        "hour", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in ENGLISH_DAY_COLUMNS])


def usage_matrix_hour_weekday(spark: SparkSession, root: str, archive_path: str | None = None) -> DataFrame:
    return hour_weekday_matrix(archive_events(spark, root, archive_path=archive_path))


def workspace_capacity_matrix(archive: DataFrame) -> DataFrame:
    return archive.groupBy("workspace_id", "capacity_id").agg(
        F.count("*").alias("events"), distinct_with_null(F.lower("user_id")).alias("distinct_users"))


def usage_matrix_workspace_capacity(spark: SparkSession, root: str, archive_path: str | None = None) -> DataFrame:
    return workspace_capacity_matrix(archive_events(spark, root, archive_path=archive_path))


def failed_detail(archive: DataFrame, as_of=AS_OF, days: int = 7) -> DataFrame:
    hi = F.lit(str(as_of)).cast("timestamp")
    kept = archive.filter(~is_success() & (F.col("creation_time") >= _days_before(as_of, days))
                          & (F.col("creation_time") < hi))
    return kept.select("id", "creation_time", "operation", "user_id", "workspace_name", "item_name",
                       "client_ip").orderBy(F.desc("creation_time"), F.asc("id"))


def failed_activity_detail(spark: SparkSession, root: str, as_of=AS_OF, days: int = 7,
                           archive_path: str | None = None) -> DataFrame:
    return failed_detail(archive_events(spark, root, archive_path=archive_path), as_of, days)


def service_principal_daily(archive: DataFrame) -> DataFrame:
    sp = F.lower("user_type") == "serviceprincipal"
    app_like = F.lower("user_id").contains("@app")
    out = archive.groupBy(F.to_date("creation_time").alias("event_date")).agg(
        F.count("*").alias("events"), count_where(sp).alias("sp_events"),
        count_where(sp | app_like).alias("sp_or_app_events"))
    return out.withColumn("automated_share", ratio(F.col("sp_events"), F.col("events")))


def service_principal_activity(spark: SparkSession, root: str, archive_path: str | None = None) -> DataFrame:
    return service_principal_daily(archive_events(spark, root, archive_path=archive_path))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_ALL_EVENT_COLUMNS = ACTIVITY_FIELDS + ["export_run"]
# The archive: for each id ignoring case, the row of its earliest export run (ties by the row's values).
ARCHIVE_CTE_SQL = (
    "arch AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY lower(id) ORDER BY export_run, "
    + ", ".join(f"{c} NULLS FIRST" for c in _ALL_EVENT_COLUMNS)
    + ") AS rn FROM activity_events WHERE id IS NOT NULL AND trim(id) <> '') WHERE rn = 1)"
)
CATEGORY_SQL = (
    "CASE WHEN contains(operation, 'Refresh') THEN 'Refresh' WHEN contains(operation, 'View') THEN 'Consultation' "
    "WHEN contains(operation, 'Export') THEN 'Export' WHEN contains(operation, 'Get') THEN 'API Read' "
    "WHEN contains(operation, 'Create') OR contains(operation, 'Update') OR contains(operation, 'Delete') "
    "THEN 'API Write' ELSE 'Autre' END"
)


def _dc(expr: str) -> str:
    return f"(count(DISTINCT {expr}) + max(CASE WHEN {expr} IS NULL THEN 1 ELSE 0 END))"


ARCHIVE_MERGE_SQL = f"WITH {ARCHIVE_CTE_SQL} SELECT {', '.join(ARCHIVE_FIELDS)} FROM arch"

ACTIVITY_SPIKES_SQL = f"""
WITH {ARCHIVE_CTE_SQL},
daily AS (SELECT CAST(creation_time AS DATE) AS event_date, {CATEGORY_SQL} AS category, count(*) AS events
          FROM arch GROUP BY 1, 2),
ma AS (SELECT *, avg(events) OVER (PARTITION BY category ORDER BY event_date
                                   RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS moving_avg_7d FROM daily)
SELECT event_date, category, events, moving_avg_7d, events > 1.5 * moving_avg_7d AS is_spike FROM ma
"""

DAILY_MEASURES_SQL = f"""
WITH {ARCHIVE_CTE_SQL},
ev AS (SELECT *, CAST(creation_time AS DATE) AS event_date, {CATEGORY_SQL} AS category FROM arch)
SELECT event_date, count(*) AS total_events, {_dc('lower(user_id)')} AS distinct_users,
  {_dc('workspace_id')} AS active_workspaces, {_dc('dataset_id')} AS datasets_used,
  coalesce(count(DISTINCT CASE WHEN category = 'Consultation' THEN report_id END)
           + max(CASE WHEN category = 'Consultation' THEN (report_id IS NULL)::INT END), 0) AS reports_viewed,
  count_if(category IN ('API Read', 'API Write')) AS api_calls, count_if(category = 'Refresh') AS refreshes,
  count_if(category = 'Export') AS exports, count_if(category = 'Consultation') AS consultations,
  count_if(is_success) / count(*) AS success_rate, count_if(NOT coalesce(is_success, false)) AS failures,
  CASE WHEN count_if(category = 'Refresh') > 0 THEN
    count_if(category = 'Refresh' AND NOT coalesce(is_success, false)) / count_if(category = 'Refresh') END
    AS refresh_failure_rate,
  count_if(lower(user_type) = 'serviceprincipal') AS service_principal_events,
  count_if(lower(user_type) = 'serviceprincipal') / count(*) AS automated_share
FROM ev GROUP BY event_date
"""

DAY_OVER_DAY_SQL = f"""
WITH {ARCHIVE_CTE_SQL},
daily AS (SELECT CAST(creation_time AS DATE) AS d, count(*) AS n FROM arch GROUP BY 1),
span AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM daily),
dense AS (SELECT span.d, coalesce(daily.n, 0) AS n FROM span LEFT JOIN daily USING (d))
SELECT a.d AS event_date, a.n AS events, coalesce(b.n, 0) AS previous_day_events,
  CASE WHEN coalesce(b.n, 0) <> 0 THEN (a.n - b.n) / b.n END AS change_vs_previous_day
FROM dense a LEFT JOIN dense b ON b.d = a.d - INTERVAL 1 DAY
"""

ARCHIVE_MEASURES_SQL = f"""
WITH {ARCHIVE_CTE_SQL}
SELECT count(*) AS total_activities, {_dc('lower(user_id)')} AS distinct_users, {_dc('operation')} AS distinct_operations,
  count_if(creation_time >= TIMESTAMPTZ '2026-11-24 00:00:00+00') AS activities_7d,
  count_if(creation_time >= TIMESTAMPTZ '2026-11-01 00:00:00+00') AS activities_30d,
  count_if(creation_time >= TIMESTAMPTZ '2026-09-02 00:00:00+00') AS activities_90d
FROM arch
"""

TOP_OPERATIONS_SQL = f"""
WITH {ARCHIVE_CTE_SQL}, c AS (SELECT operation, count(*) AS events FROM arch GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY events DESC, operation ASC NULLS LAST) AS INT) AS rank, operation, events
FROM c ORDER BY events DESC, operation ASC NULLS LAST LIMIT 10
"""

TOP_USERS_SQL = f"""
WITH {ARCHIVE_CTE_SQL}, c AS (SELECT lower(trim(user_id)) AS "user", count(*) AS events FROM arch GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY events DESC, "user" ASC NULLS LAST) AS INT) AS rank, "user", events
FROM c ORDER BY events DESC, "user" ASC NULLS LAST LIMIT 10
"""

USAGE_BY_WORKSPACE_SQL = f"""
WITH {ARCHIVE_CTE_SQL}, ev AS (SELECT *, {CATEGORY_SQL} AS category FROM arch)
SELECT workspace_id, count(*) AS events, {_dc('lower(user_id)')} AS distinct_users, {_dc('dataset_id')} AS datasets_used,
  coalesce(count(DISTINCT CASE WHEN category = 'Consultation' THEN report_id END)
           + max(CASE WHEN category = 'Consultation' THEN (report_id IS NULL)::INT END), 0) AS reports_viewed,
  count_if(category = 'Refresh') AS refreshes, count_if(is_success) / count(*) AS success_rate
FROM ev GROUP BY workspace_id
"""

REFRESH_BY_DATASET_SQL = f"""
WITH {ARCHIVE_CTE_SQL}, ev AS (SELECT * FROM arch WHERE {CATEGORY_SQL} = 'Refresh')
SELECT dataset_id, count(*) AS refreshes, count_if(NOT coalesce(is_success, false)) AS failed_refreshes,
  count_if(NOT coalesce(is_success, false)) / count(*) AS failure_rate
FROM ev GROUP BY dataset_id
"""

HOUR_WEEKDAY_SQL = f"""
WITH {ARCHIVE_CTE_SQL}, hours AS (SELECT CAST(range AS INT) AS hour FROM range(24)),
ev AS (SELECT CAST(hour(creation_time) AS INT) AS hour, isodow(creation_time) AS wd FROM arch)
SELECT h.hour, {', '.join(f"count_if(wd = {i + 1}) AS {n}" for i, n in enumerate(ENGLISH_DAY_COLUMNS))}
FROM hours h LEFT JOIN ev USING (hour) GROUP BY h.hour
"""

WORKSPACE_CAPACITY_SQL = f"""
WITH {ARCHIVE_CTE_SQL}
SELECT workspace_id, capacity_id, count(*) AS events, {_dc('lower(user_id)')} AS distinct_users
FROM arch GROUP BY workspace_id, capacity_id
"""

SERVICE_PRINCIPAL_SQL = f"""
WITH {ARCHIVE_CTE_SQL}
SELECT CAST(creation_time AS DATE) AS event_date, count(*) AS events,
  count_if(lower(user_type) = 'serviceprincipal') AS sp_events,
  count_if(lower(user_type) = 'serviceprincipal' OR contains(lower(user_id), '@app')) AS sp_or_app_events,
  count_if(lower(user_type) = 'serviceprincipal') / count(*) AS automated_share
FROM arch GROUP BY 1
"""

ENRICHED_SQL = f"""
SELECT id, creation_time, export_run, CAST(creation_time AS DATE) AS event_date,
  CAST(hour(creation_time) AS INT) AS hour,
  list_extract(['lundi', 'mardi', 'mercredi', 'jeudi', 'vendredi', 'samedi', 'dimanche'], isodow(creation_time))
    AS weekday_name,
  {CATEGORY_SQL} AS category
FROM activity_events
"""

WINDOW_EXPORT_SQL = f"""
SELECT DISTINCT {', '.join(ACTIVITY_FIELDS)} FROM activity_events
WHERE creation_time >= TIMESTAMPTZ '2026-11-24 00:00:00+00' AND creation_time < TIMESTAMPTZ '2026-12-01 00:00:00+00'
"""

_CONNECTION_NAMES = ", ".join(f"'{n.lower()}'" for n in CONNECTION_ACTIVITIES)
CONNECTION_AUDIT_SQL = f"""
SELECT DISTINCT creation_time AS event_time, user_id AS "user", activity, dataset_name AS dataset, dataset_id,
  workspace_name AS workspace, workspace_id, CAST(NULL AS VARCHAR) AS gateway_id,
  CAST(NULL AS VARCHAR) AS datasource_type, CAST(NULL AS VARCHAR) AS connection_name, client_ip AS ip, user_agent
FROM activity_events
WHERE creation_time >= TIMESTAMPTZ '2026-11-01 00:00:00+00' AND creation_time < TIMESTAMPTZ '2026-12-02 00:00:00+00'
  AND lower(activity) IN ({_CONNECTION_NAMES})
"""

CONNECTION_BY_USER_SQL = f"""
WITH c AS ({CONNECTION_AUDIT_SQL})
SELECT lower("user") AS "user", count(*) AS activity_count,
  array_to_string(list_sort(list_distinct(list(lower(activity)))), ', ') AS activities
FROM c GROUP BY 1
"""


RETENTION_SQL = f"""
WITH {ARCHIVE_CTE_SQL}
SELECT {', '.join(ARCHIVE_FIELDS)} FROM arch
WHERE creation_time IS NULL OR creation_time >= TIMESTAMPTZ '2026-11-01 00:00:00+00'
"""

FAILED_DETAIL_SQL = f"""
WITH {ARCHIVE_CTE_SQL}
SELECT id, creation_time, operation, user_id, workspace_name, item_name, client_ip FROM arch
WHERE NOT coalesce(is_success, false) AND creation_time >= TIMESTAMPTZ '2026-11-24 00:00:00+00'
  AND creation_time < TIMESTAMPTZ '2026-12-01 00:00:00+00'
"""

CONNECTION_BY_ACTIVITY_SQL = f"""
WITH c AS ({CONNECTION_AUDIT_SQL})
SELECT lower(activity) AS activity, count(*) AS event_count,
  coalesce(array_to_string(list_sort(list_distinct(list(lower("user")) FILTER (WHERE "user" IS NOT NULL))), ', '), '')
    AS users
FROM c GROUP BY 1
"""


def refresh_cost(snapshots: DataFrame, archive: DataFrame) -> DataFrame:
    """Per workspace, what the refreshes of its datasets cost and how many people view its content.

    The snapshots hold running counters. From one snapshot of a dataset to the next, a counter grew by the difference or,
    if it fell because it was reset, by its new value. The growth belongs to the workspace of the later snapshot.
    """
    snaps = snapshots.dropDuplicates(["id", "snapshot_time"])
    before = Window.partitionBy("id").orderBy("snapshot_time")

    def growth(c: str) -> F.Column:
        last = F.lag(c).over(before)
        return F.when(last.isNull(), 0).when(F.col(c) < last, F.col(c)).otherwise(F.col(c) - last)

    grown = snaps.select(F.col("group.id").alias("workspace_id"), "average_duration", growth("refresh_count").alias("refreshes"),
                         growth("refresh_failures").alias("failures")).filter("workspace_id IS NOT NULL")
    cost = grown.groupBy("workspace_id").agg(
        F.sum("refreshes").cast("bigint").alias("refreshes"), F.sum("failures").cast("bigint").alias("failures"),
        F.sum(F.col("refreshes") * F.coalesce("average_duration", F.lit(0.0))).alias("refresh_seconds"))
    views = archive.filter(classify_operation("operation") == "Consultation").groupBy("workspace_id").agg(
        F.count("*").alias("views"), F.count_distinct(F.lower("user_id")).alias("viewers"))
    return cost.join(views, "workspace_id", "left").fillna(0, ["views", "viewers"])


def workspace_refresh_cost(spark: SparkSession, root: str, archive_path: str | None = None) -> DataFrame:
    return refresh_cost(read_table(spark, root, "refreshable_snapshots"), archive_events(spark, root, archive_path=archive_path))


WORKSPACE_REFRESH_COST_SQL = f"""
WITH {ARCHIVE_CTE_SQL}, s AS (SELECT DISTINCT id, snapshot_time, "group".id AS workspace_id, refresh_count AS c, refresh_failures AS f, average_duration AS d
                              FROM refreshable_snapshots),
l AS (SELECT *, lag(c) OVER w AS lc, lag(f) OVER w AS lf FROM s WINDOW w AS (PARTITION BY id ORDER BY snapshot_time)),
g AS (SELECT workspace_id, CASE WHEN lc IS NULL THEN 0 WHEN c < lc THEN c ELSE c - lc END AS c,
             CASE WHEN lf IS NULL THEN 0 WHEN f < lf THEN f ELSE f - lf END AS f, coalesce(d, 0) AS d FROM l),
v AS (SELECT workspace_id, count(*) AS views, count(DISTINCT lower(user_id)) AS viewers FROM arch WHERE {CATEGORY_SQL} = 'Consultation' GROUP BY 1)
SELECT workspace_id, CAST(sum(c) AS BIGINT) AS refreshes, CAST(sum(f) AS BIGINT) AS failures, sum(c * d) AS refresh_seconds,
  coalesce(any_value(views), 0) AS views, coalesce(any_value(viewers), 0) AS viewers
FROM g LEFT JOIN v USING (workspace_id) WHERE workspace_id IS NOT NULL GROUP BY 1
"""


def measures_by_capacity(archive: DataFrame) -> DataFrame:
    """The activity model's measures per capacity and workspace, with a subtotal row per capacity and a
    grand total (rollup); distinct counts and rates are recomputed at every level."""
    from vigilo.operators.measures import Measure, summarize
    from vigilo.plans.measures import ACTIVITY

    names = ["Total Evenements", "Utilisateurs Distincts", "Datasets Utilises", "Rapports Consultes",
             "Refresh Datasets", "Taux Succes", "% Appels Automatises"]
    aliases = ["events", "distinct_users", "datasets_used", "reports_viewed", "refreshes", "success_rate",
               "automated_share"]
    level = Measure("level", lambda c: F.grouping_id())
    out = summarize(with_time_parts(archive), [level, *names], ACTIVITY, by=["capacity_id", "workspace_id"],
                    totals=True)
    tag = F.when(F.col("level") == 3, F.lit("total")).when(F.col("level") == 1, F.lit("capacity")) \
        .otherwise(F.lit("workspace"))
    return out.select(tag.alias("level"), "capacity_id", "workspace_id",
                      *[F.col(f"`{n}`").alias(a) for n, a in zip(names, aliases)])


def activity_measures_by_capacity(spark: SparkSession, root: str, archive_path: str | None = None) -> DataFrame:
    return measures_by_capacity(archive_events(spark, root, archive_path=archive_path))

MEASURES_BY_CAPACITY_SQL = f"""
WITH {ARCHIVE_CTE_SQL}, ev AS (SELECT *, {CATEGORY_SQL} AS category FROM arch)
SELECT CASE GROUPING(capacity_id, workspace_id) WHEN 3 THEN 'total' WHEN 1 THEN 'capacity' ELSE 'workspace' END
    AS level, capacity_id, workspace_id, count(*) AS events, {_dc('lower(user_id)')} AS distinct_users,
  {_dc('dataset_id')} AS datasets_used,
  coalesce(count(DISTINCT CASE WHEN category = 'Consultation' THEN report_id END)
           + max(CASE WHEN category = 'Consultation' THEN (report_id IS NULL)::INT END), 0) AS reports_viewed,
  count_if(category = 'Refresh') AS refreshes, count_if(is_success) / count(*) AS success_rate,
  count_if(lower(user_type) = 'serviceprincipal') / count(*) AS automated_share
FROM ev GROUP BY ROLLUP (capacity_id, workspace_id)
"""


# Reference SQL of each job, by job name.
REFERENCE_SQL = {
    "workspace_refresh_cost": WORKSPACE_REFRESH_COST_SQL,
    "activity_archive_merge": ARCHIVE_MERGE_SQL,
    "activity_spikes": ACTIVITY_SPIKES_SQL,
    "activity_daily_measures": DAILY_MEASURES_SQL,
    "activity_day_over_day": DAY_OVER_DAY_SQL,
    "archive_activity_measures": ARCHIVE_MEASURES_SQL,
    "top_operations": TOP_OPERATIONS_SQL,
    "top_users": TOP_USERS_SQL,
    "activity_usage_by_workspace": USAGE_BY_WORKSPACE_SQL,
    "refresh_failure_rate_by_dataset": REFRESH_BY_DATASET_SQL,
    "usage_matrix_hour_weekday": HOUR_WEEKDAY_SQL,
    "usage_matrix_workspace_capacity": WORKSPACE_CAPACITY_SQL,
    "service_principal_activity": SERVICE_PRINCIPAL_SQL,
    "activity_events_enriched": ENRICHED_SQL,
    "activity_window_export": WINDOW_EXPORT_SQL,
    "connection_audit": CONNECTION_AUDIT_SQL,
    "connection_summary_by_user": CONNECTION_BY_USER_SQL,
    "activity_retention": RETENTION_SQL,
    "failed_activity_detail": FAILED_DETAIL_SQL,
    "connection_summary_by_activity": CONNECTION_BY_ACTIVITY_SQL,
    "activity_measures_by_capacity": MEASURES_BY_CAPACITY_SQL,
}
