"""API-call monitoring: bronze, silver and gold tables, dimensions and measures.

Raw log rows land in bronze unchanged but typed.  Silver keeps one row per call id
(the earliest arrival), with the endpoint template, its category and flags.  Gold
tables and measures aggregate silver; the star join attaches the dimensions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilo.functions.dates import french_day_name, french_month_name, iso_weekday, lookback
from vigilo.functions.stats import (
    approx_distinct, approx_percentile, count_where, distinct_with_null, exact_percentile, ratio,
)
from vigilo.functions.text import (
    DEFAULT_API_HOST, WRITE_METHODS, classify_endpoint, normalize_endpoint, parse_whole_number,
)
from vigilo.operators.dedupe import pick_per_key
from vigilo.operators.ranking import arg_max_label, top_k
from vigilo.operators.sequences import with_previous_time
from vigilo.operators.timeseries import (
    anomaly_score, date_span, densify, relative_change, shifted_value, trailing_total,
)
from vigilo.sources.pages import current_records
from vigilo.sources.tables import read_table, stored

AS_OF = "2026-12-01 00:00:00"

RAW_FIELDS = [
    "request_id", "time_generated", "ingested_at", "app_id", "user_id", "request_uri", "request_method",
    "response_status_code", "duration_ms", "ip_address", "user_agent", "resource_tenant_id", "operation_id",
]

SILVER_FIELDS = [
    "call_id", "call_time", "call_date", "app_id", "is_app_only", "user_id", "request_uri", "endpoint",
    "endpoint_category", "http_method", "status_code", "duration_ms", "is_error", "is_write", "ip_address",
    "user_agent", "resource_tenant_id", "operation_id",
]

APP_ONLY = "app-only"


def typed_calls(raw: DataFrame) -> DataFrame:
    """The log's fields renamed, with status and duration parsed from text."""
    return raw.select(
        F.col("request_id").alias("call_id"), F.col("time_generated").alias("timestamp"),
        *[c for c in ("ingested_at",) if c in raw.columns],
        "app_id", "user_id", "request_uri", F.col("request_method").alias("http_method"),
        parse_whole_number("response_status_code", "int").alias("status_code"),
        parse_whole_number("duration_ms", "bigint").alias("duration_ms"),
        "ip_address", "user_agent", "resource_tenant_id", "operation_id",
    )


WRITERS_PER_DAY = 8  # tasks that write one day's calls


def bronze_rows(raw: DataFrame) -> DataFrame:
    """Raw rows typed, repeats kept, with the UTC year, month and day partition columns."""
    t = typed_calls(raw)
    return t.withColumns({
        "year": F.year("timestamp").cast("int"), "month": F.month("timestamp").cast("int"),
        "day": F.dayofmonth("timestamp").cast("int"),
    })


def silver_from_raw(raw: DataFrame, api_host: str = DEFAULT_API_HOST) -> DataFrame:
    """One row per request id (its earliest arrival), cleaned and flagged."""
    first = pick_per_key(raw, [F.col("request_id")], [F.col("ingested_at")], RAW_FIELDS)
    return silver_columns(first, api_host)


def silver_columns(first: DataFrame, api_host: str = DEFAULT_API_HOST, *more: Column) -> DataFrame:
    """Clean columns of landed calls, followed by `more` columns made from the same rows."""
    user = F.col("user_id")
    app_only = user.isNull() | (user == "")
    method = F.upper("request_method")
    status = parse_whole_number("response_status_code", "int")
    return first.select(
        F.col("request_id").alias("call_id"),
        F.col("time_generated").alias("call_time"),
        F.to_date("time_generated").alias("call_date"),
        "app_id",
        app_only.alias("is_app_only"),
        F.when(app_only, F.lit(APP_ONLY)).otherwise(user).alias("user_id"),
        "request_uri",
        normalize_endpoint("request_uri", api_host).alias("endpoint"),
        classify_endpoint("request_uri").alias("endpoint_category"),
        method.alias("http_method"),
        status.alias("status_code"),
        parse_whole_number("duration_ms", "bigint").alias("duration_ms"),
        F.coalesce(status >= 400, F.lit(False)).alias("is_error"),
        F.coalesce(method.isin(*WRITE_METHODS), F.lit(False)).alias("is_write"),
        "ip_address", "user_agent", "resource_tenant_id", "operation_id", *more,
    )


def silver_calls(spark: SparkSession, root: str, api_host: str = DEFAULT_API_HOST,
                 silver_path: str | None = None) -> DataFrame:
    """Silver calls rebuilt from the landed log, or read from a stored silver table.

    Rebuilding picks whole rows per call id, so the raw scan reads every column; the
    stored table (``write_silver``) lets gold jobs read only the columns they use.
    """
    if silver_path is not None:
        return spark.read.parquet(silver_path).select(*SILVER_FIELDS)
    return silver_from_raw(read_table(spark, root, "api_calls"), api_host)


def write_silver(spark: SparkSession, root: str, path: str, api_host: str = DEFAULT_API_HOST) -> None:
    """Overwrite the silver table from all landed calls (deduplicated across every batch)."""
    silver = silver_from_raw(read_table(spark, root, "api_calls"), api_host)
    spread = F.pmod(F.xxhash64("call_id"), F.lit(WRITERS_PER_DAY))
    silver.repartition("call_date", spread).write.mode("overwrite").partitionBy("call_date").parquet(path)


def api_calls_silver(spark: SparkSession, root: str, silver_path: str | None = None) -> DataFrame:
    return silver_calls(spark, root, silver_path=silver_path)


def api_calls_bronze(spark: SparkSession, root: str) -> DataFrame:
    return bronze_rows(read_table(spark, root, "api_calls"))


def append_bronze(rows: DataFrame, path: str, batch_id: str) -> bool:
    """Append one arrival batch to the bronze table, partitioned by year, month and day.

    Rows are ordered by app and time inside each partition so that scans on an app
    and a time range read few row groups.  A marker written after the rows makes a
    re-run of the same batch a no-op; returns whether rows were written.  The batch is
    a partition of its own, so a run that stopped before its marker is overwritten.
    """
    spark = rows.sparkSession
    marker = f"{path.rstrip('/')}/_batches/{batch_id}"
    try:
        spark.read.text(marker).take(1)
        return False
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
    spread = F.pmod(F.xxhash64("call_id"), F.lit(WRITERS_PER_DAY))
    (rows.withColumn("batch", F.lit(batch_id)).repartition("year", "month", "day", spread)
     .sortWithinPartitions("app_id", "timestamp")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month", "day", "batch").parquet(f"{path.rstrip('/')}/data"))
    spark.createDataFrame([(batch_id,)], "value string").coalesce(1).write.mode("overwrite").text(marker)
    return True


def read_bronze(spark: SparkSession, path: str, as_of=AS_OF, keep_days: int = 365) -> DataFrame:
    """Bronze rows of the last ``keep_days`` days; the date filter prunes whole partitions."""
    df = spark.read.parquet(f"{path.rstrip('/')}/data").drop("batch")
    cutoff = F.to_date(F.lit(str(as_of)[:10])) - F.make_interval(days=F.lit(keep_days))
    part_date = F.make_date("year", "month", "day")
    return df.filter(part_date >= F.to_date(cutoff))


def calls_export(raw: DataFrame, as_of=AS_OF, days: int = 7, api_host: str = DEFAULT_API_HOST) -> DataFrame:
    kept = raw.filter(lookback("time_generated", as_of, days, "rolling"))
    t = typed_calls(kept.drop("ingested_at"))
    return t.withColumn("endpoint", normalize_endpoint("request_uri", api_host)).orderBy(F.desc("timestamp"))


def api_calls_export(spark: SparkSession, root: str, as_of=AS_OF, days: int = 7) -> DataFrame:
    return calls_export(read_table(spark, root, "api_calls"), as_of, days)


def endpoints_of(raw: DataFrame, api_host: str = DEFAULT_API_HOST) -> DataFrame:
    uris = raw.select("request_uri").distinct()
    return uris.select("request_uri", normalize_endpoint("request_uri", api_host).alias("endpoint"),
                       classify_endpoint("request_uri").alias("endpoint_category"))


def endpoint_normalization(spark: SparkSession, root: str, api_host: str = DEFAULT_API_HOST) -> DataFrame:
    return endpoints_of(read_table(spark, root, "api_calls"), api_host)


# ---------------------------------------------------------------- throttling


def throttling_episodes(silver: DataFrame, gap_minutes: float = 60) -> DataFrame:
    """Per application, runs of calls rejected with status 429 that are at most ``gap_minutes`` apart, and the calls around them.

    Starts are found per application and day, with the last call of earlier days carried over. All other calls meet the
    episodes by time slice: episodes are further apart than a slice is long, so a call meets two of them at most.
    """
    width = int(max(gap_minutes, 1) * 60_000_000)
    micros, slice_of = F.unix_micros("call_time"), lambda t: F.floor(F.unix_micros(t) / width)
    throttled = with_previous_time(silver.where("status_code = 429").select("app_id", "call_time", "call_id"), "app_id", "call_time", "call_id")
    starts = throttled.withColumn("start", F.when(
        F.col("prev_time").isNull() | (micros - F.unix_micros("prev_time") > gap_minutes * 60_000_000), F.col("call_time")))
    starts = starts.withColumn("day", F.to_date("call_time"))
    so_far = Window.partitionBy("app_id", "day").orderBy("call_time").rangeBetween(Window.unboundedPreceding, 0)
    days = starts.groupBy("app_id", "day").agg(F.max("start").alias("last_start"))
    earlier = Window.partitionBy("app_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("carried", F.max("last_start").over(earlier)).drop("last_start")
    episodes = (starts.withColumn("start", F.max("start").over(so_far)).join(days, ["app_id", "day"])
                .groupBy("app_id", F.coalesce("start", "carried").alias("episode_start"))
                .agg(F.max("call_time").alias("episode_end"), F.count("*").alias("throttled_calls")))
    episodes = stored(episodes, "throttling_episodes")
    sliced = episodes.select("*", F.explode(F.sequence(slice_of("episode_start"), slice_of("episode_end"))).alias("slice"))
    around = (silver.select("app_id", "call_time", slice_of("call_time").alias("slice")).join(sliced, ["app_id", "slice"])
              .where(F.col("call_time").between(F.col("episode_start"), F.col("episode_end")))
              .groupBy("app_id", "episode_start").agg(F.count("*").alias("all_calls")))
    return episodes.join(around, ["app_id", "episode_start"]).select(
        "app_id", "episode_start", "episode_end", "throttled_calls", "all_calls",
        (F.col("throttled_calls") / F.col("all_calls")).alias("throttled_share"))


def api_throttling_episodes(spark: SparkSession, root: str, gap_minutes: float = 60, silver_path: str | None = None) -> DataFrame:
    return throttling_episodes(silver_calls(spark, root, silver_path=silver_path), gap_minutes)


# ---------------------------------------------------------------- dimensions


def endpoint_dimension(silver: DataFrame, api_host: str = DEFAULT_API_HOST) -> DataFrame:
    calls = silver.filter(F.col("endpoint").isNotNull())
    per_cat = calls.groupBy("endpoint", "endpoint_category").agg(
        F.count("*").alias("n"), F.bool_or("is_write").alias("w"))
    beta = "^(?i)" + api_host.replace(".", "\\.") + "/beta"
    best = per_cat.groupBy("endpoint").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("endpoint_category").alias("c"))).alias("b"),
        F.bool_or("w").alias("is_write_operation"), F.sum("n").cast("bigint").alias("calls"))
    stripped = F.regexp_replace("endpoint", beta, "")
    return best.select(
        "endpoint", F.col("b.c").alias("category"),
        F.regexp_extract(stripped, "^[^/]*/([^/]*)", 1).alias("sub_category"),
        F.when(F.col("endpoint").rlike(beta), F.lit("beta")).otherwise(F.lit("v1.0")).alias("api_version"),
        "is_write_operation", "calls")


def dim_endpoint(spark: SparkSession, root: str, api_host: str = DEFAULT_API_HOST,
                 silver_path: str | None = None) -> DataFrame:
    return endpoint_dimension(silver_calls(spark, root, api_host, silver_path), api_host)


def calendar_of(df: DataFrame, date_col: str, whole_years: bool = False) -> DataFrame:
    """Dense calendar from the first to the last date (or padded to whole years), with the model's attributes."""
    d = F.col("date")
    if whole_years:
        span = df.agg(F.make_date(F.year(F.min(date_col)), F.lit(1), F.lit(1)).alias("lo"),
                      F.make_date(F.year(F.max(date_col)), F.lit(12), F.lit(31)).alias("hi")).select(
            F.explode(F.sequence("lo", "hi")).alias("date"))
    else:
        span = date_span(df, date_col, "date")
    return span.select(
        "date", F.year(d).cast("int").alias("year"), F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"), F.dayofmonth(d).cast("int").alias("day"),
        F.lit(0).alias("hour"), iso_weekday(d).alias("day_of_week"),
        french_month_name(d).alias("month_name"), french_day_name(d).alias("day_of_week_name"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.concat(F.date_format(d, "yyyy"), F.lit("-Q"), F.quarter(d).cast("string")).alias("year_quarter"),
        (iso_weekday(d) >= 6).alias("is_weekend"))


def calendar_dim(spark: SparkSession, root: str) -> DataFrame:
    calls = read_table(spark, root, "api_calls").select(F.to_date("time_generated").alias("d"))
    return calendar_of(calls, "d")


USER_FIELDS = ["id", "display_name", "user_principal_name", "mail", "job_title", "department", "account_enabled"]
SP_FIELDS = ["id", "app_id", "display_name", "service_principal_type", "account_enabled",
             "app_owner_organization_id"]


def directory_users_of(pages: DataFrame) -> DataFrame:
    return current_records(pages, "users", "value", USER_FIELDS)


def service_principals_of(pages: DataFrame) -> DataFrame:
    return current_records(pages, "servicePrincipals", "value", SP_FIELDS)


def user_dimension(pages: DataFrame) -> DataFrame:
    return directory_users_of(pages).select(
        F.col("id").alias("user_id"), "user_principal_name", "display_name", "department", "job_title",
        "account_enabled")


def dim_user(spark: SparkSession, root: str) -> DataFrame:
    return user_dimension(read_table(spark, root, "api_pages"))


def home_tenant(calls: DataFrame) -> Column:
    """The most frequent resource tenant of the calls (ties: smallest), as a scalar subquery."""
    counted = calls.groupBy("resource_tenant_id").agg(F.count("*").alias("n"))
    return counted.orderBy(F.desc("n"), F.asc_nulls_last("resource_tenant_id")).limit(1).select(
        "resource_tenant_id").scalar()


def application_dimension(pages: DataFrame, tenant: Column) -> DataFrame:
    sps = service_principals_of(pages).filter(F.col("app_id").isNotNull())
    one = pick_per_key(sps, [F.col("app_id")], [F.col("id")], SP_FIELDS)
    owner = F.col("app_owner_organization_id")
    return one.select(
        "app_id", F.col("display_name").alias("app_display_name"), "service_principal_type",
        owner.alias("app_owner_tenant_id"),
        (owner.isNull() | ~F.lower(owner).eqNullSafe(F.lower(tenant))).alias("is_external"))


def dim_application(spark: SparkSession, root: str, tenant_id: str | None = None) -> DataFrame:
    pages = read_table(spark, root, "api_pages")
    tenant = F.lit(tenant_id) if tenant_id else home_tenant(read_table(spark, root, "api_calls"))
    return application_dimension(pages, tenant)


def _unmatched_key(key: Column, salt: Column) -> Column:
    """Join key whose null becomes a unique value that matches nothing.

    Null keys of an outer join all hash to one shuffle partition; spreading them
    keeps a large share of unmatched rows (such as app-only calls) from landing in one task.
    """
    return F.coalesce(key, F.concat(F.lit("\u0000"), salt))


def star(silver: DataFrame, apps: DataFrame, users: DataFrame, endpoints: DataFrame,
         calendar: DataFrame) -> DataFrame:
    """Silver calls with their dimensions; calls without a dimension row keep nulls."""
    user_key = F.when(~F.col("is_app_only"), F.lower("user_id"))
    facts = silver.withColumn("__uk", _unmatched_key(user_key, F.col("call_id")))
    one_user = pick_per_key(users.withColumn("__uk", F.lower("user_id")), [F.col("__uk")], [F.col("user_id")],
                            ["__uk", "user_principal_name", "department"])
    out = (facts
           .join(apps.select("app_id", "app_display_name", F.col("is_external").alias("is_external_app")),
                 "app_id", "left")
           .join(one_user, "__uk", "left")
           .join(endpoints.select("endpoint", "category"), "endpoint", "left")
           .join(calendar.select(F.col("date").alias("call_date"), "year_month", "is_weekend"), "call_date",
                 "left"))
    return out.select("call_id", "call_date", "app_id", "app_display_name", "is_external_app", "user_id",
                      "user_principal_name", "department", "endpoint", "category", "year_month", "is_weekend",
                      "status_code", "duration_ms")


def star_calls(spark: SparkSession, root: str, silver_path: str | None = None) -> DataFrame:
    raw = read_table(spark, root, "api_calls")
    pages = read_table(spark, root, "api_pages")
    silver = silver_calls(spark, root, silver_path=silver_path)
    return star(silver, application_dimension(pages, home_tenant(raw)), user_dimension(pages),
                endpoint_dimension(silver), calendar_of(raw.select(F.to_date("time_generated").alias("d")), "d"))


def api_calls_star(spark: SparkSession, root: str, silver_path: str | None = None) -> DataFrame:
    return star_calls(spark, root, silver_path)


# ---------------------------------------------------------------- gold and measures


def gold_daily(silver: DataFrame, exact: bool = False) -> DataFrame:
    """Daily gold aggregate; ``exact`` gives the interpolated P95 instead of the approximate one."""
    keys = ["call_date", "app_id", "endpoint", "endpoint_category", "http_method"]
    p95 = exact_percentile(F.col("duration_ms"), 0.95) if exact else \
        approx_percentile(F.col("duration_ms"), 0.95).cast("bigint")
    return silver.groupBy(*keys).agg(
        F.count("*").alias("total_calls"), count_where(F.col("is_error")).alias("error_count"),
        F.avg("duration_ms").alias("avg_duration_ms"), p95.alias("p95_duration_ms"),
        F.count_distinct("user_id").alias("distinct_users"))


def api_calls_gold_daily(spark: SparkSession, root: str, silver_path: str | None = None) -> DataFrame:
    return gold_daily(silver_calls(spark, root, silver_path=silver_path))


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace a gold or current-state table at ``path``."""
    df.write.mode("overwrite").parquet(path)


def rankings(silver: DataFrame, k: int = 10, min_calls: int = 1) -> DataFrame:
    per = silver.filter(F.col("endpoint").isNotNull()).groupBy("endpoint").agg(
        F.count("*").alias("calls"), count_where(F.col("is_error")).alias("errors"),
        F.avg("duration_ms").alias("avg_duration_ms")).filter(F.col("calls") >= min_calls)
    per = per.withColumn("error_rate", ratio(F.col("errors"), F.col("calls")))
    by_volume = top_k(per, [F.desc("calls"), F.asc("endpoint")], k).withColumn("ranking", F.lit("volume"))
    by_errors = top_k(per, [F.desc("error_rate"), F.desc("calls"), F.asc("endpoint")], k).withColumn(
        "ranking", F.lit("error_rate"))
    cols = ["ranking", "rank", "endpoint", "calls", "errors", "error_rate", "avg_duration_ms"]
    return by_volume.select(*cols).unionByName(by_errors.select(*cols))


def endpoint_rankings(spark: SparkSession, root: str, k: int = 10, min_calls: int = 1,
                      silver_path: str | None = None) -> DataFrame:
    return rankings(silver_calls(spark, root, silver_path=silver_path), k, min_calls)


def governance(apps: DataFrame, silver: DataFrame, as_of=AS_OF, idle_days: int = 30,
               error_threshold: float = 0.05) -> DataFrame:
    hi = F.lit(str(as_of)).cast("timestamp")
    lo = hi - F.make_interval(days=F.lit(int(idle_days)))
    recent = (F.col("call_time") >= lo) & (F.col("call_time") < hi)
    per_app = silver.groupBy("app_id").agg(
        F.max("call_time").alias("last_call_time"), count_where(recent).alias("recent_calls"),
        count_where(recent & F.col("is_error")).alias("__recent_errors"))
    registered = apps.select("app_id", "app_display_name", F.lit(True).alias("registered"))
    out = registered.join(per_app, "app_id", "full")
    recent_calls = F.coalesce(F.col("recent_calls"), F.lit(0)).cast("bigint")
    rate = ratio(F.col("__recent_errors"), recent_calls)
    return out.select(
        "app_id", "app_display_name", F.coalesce(F.col("registered"), F.lit(False)).alias("registered"),
        "last_call_time", recent_calls.alias("recent_calls"), rate.alias("recent_error_rate"),
        (recent_calls == 0).alias("is_idle"),
        F.coalesce(rate > F.lit(float(error_threshold)), F.lit(False)).alias("is_high_error"))


def app_governance(spark: SparkSession, root: str, as_of=AS_OF, idle_days: int = 30,
                   error_threshold: float = 0.05, silver_path: str | None = None) -> DataFrame:
    raw = read_table(spark, root, "api_calls")
    apps = application_dimension(read_table(spark, root, "api_pages"), home_tenant(raw))
    return governance(apps, silver_calls(spark, root, silver_path=silver_path), as_of, idle_days, error_threshold)


def findings(silver: DataFrame, apps: DataFrame) -> DataFrame:
    """Authentication failures, sensitive access, and sensitive access by unregistered apps."""
    known = apps.select("app_id", F.lit(True).alias("__registered")).distinct()
    calls = silver.join(known, "app_id", "left")
    cat = F.col("endpoint_category")
    sensitive = (cat == "Security") | (F.col("is_write") & (cat == "Identity"))
    auth = F.col("status_code").isin(401, 403)
    labels = F.array(
        F.when(auth, F.lit("auth_failure")),
        F.when(sensitive, F.lit("sensitive_access")),
        F.when(sensitive & F.col("__registered").isNull(), F.lit("unregistered_sensitive_access")))
    tagged = calls.select(F.explode(F.filter(labels, lambda x: x.isNotNull())).alias("finding"), "app_id",
                          "endpoint", "status_code")
    return tagged.groupBy("finding", "app_id", "endpoint").agg(
        F.count("*").alias("calls"), count_where(F.col("status_code") == 401).alias("unauthorized_401"),
        count_where(F.col("status_code") == 403).alias("forbidden_403"))


def security_findings(spark: SparkSession, root: str, silver_path: str | None = None) -> DataFrame:
    raw = read_table(spark, root, "api_calls")
    apps = application_dimension(read_table(spark, root, "api_pages"), home_tenant(raw))
    return findings(silver_calls(spark, root, silver_path=silver_path), apps)


def app_day_metrics(silver: DataFrame) -> DataFrame:
    daily = silver.groupBy("call_date", "app_id").agg(
        F.count("*").alias("calls"), count_where(F.col("is_error")).alias("errors"),
        exact_percentile(F.col("duration_ms"), 0.95).alias("p95_latency"))
    return anomaly_score(daily, "calls", ["app_id"], avg_out="avg_daily_calls", out="anomaly")


def alerts(silver: DataFrame, p95_limit: float = 2000.0, anomaly_limit: float = 2.0,
           error_rate_limit: float = 0.05) -> DataFrame:
    """One row per (metric, app, day) strictly above its threshold."""
    m = app_day_metrics(silver).withColumn("error_rate", ratio(F.col("errors"), F.col("calls")))
    checks = F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(name).cast("double").alias("value"),
                 F.lit(float(limit)).alias("threshold"))
        for name, limit in (("p95_latency", p95_limit), ("anomaly", anomaly_limit),
                            ("error_rate", error_rate_limit))])
    rows = m.select("call_date", "app_id", F.inline(checks))
    return rows.filter(F.col("value") > F.col("threshold")).select("rule", "call_date", "app_id", "value",
                                                                   "threshold")


def threshold_alerts(spark: SparkSession, root: str, silver_path: str | None = None) -> DataFrame:
    return alerts(silver_calls(spark, root, silver_path=silver_path))


def ip_department(silver: DataFrame, users: DataFrame) -> DataFrame:
    user_key = F.when(~F.col("is_app_only"), F.lower("user_id"))
    facts = silver.withColumn("__uk", _unmatched_key(user_key, F.col("call_id")))
    dept = pick_per_key(users.withColumn("__uk", F.lower("user_id")), [F.col("__uk")], [F.col("user_id")],
                        ["__uk", "department"])
    joined = facts.join(dept, "__uk", "left")
    return joined.groupBy("ip_address", "department").agg(
        F.count("*").alias("calls"), F.count_distinct("user_id").alias("distinct_users"))


def usage_matrix_ip_department(spark: SparkSession, root: str, silver_path: str | None = None) -> DataFrame:
    rows = silver_calls(spark, root, silver_path=silver_path)
    return ip_department(rows, user_dimension(read_table(spark, root, "api_pages")))


def error_detail(silver: DataFrame, app_id: str | None = None) -> DataFrame:
    kept = silver.filter(F.col("is_error"))
    if app_id is not None:
        kept = kept.filter(F.col("app_id") == app_id)
    return kept.select("call_id", "call_time", "app_id", "user_id", "endpoint", "http_method", "status_code",
                       "duration_ms").orderBy(F.desc("call_time"), F.asc("call_id"))


def error_call_detail(spark: SparkSession, root: str, app_id: str | None = None,
                      silver_path: str | None = None) -> DataFrame:
    return error_detail(silver_calls(spark, root, silver_path=silver_path), app_id)


def approx_users_daily(silver: DataFrame) -> DataFrame:
    return silver.groupBy("call_date", "app_id").agg(
        F.count("*").alias("calls"), approx_distinct(F.col("user_id")).alias("approx_distinct_users"))


def approx_distinct_users_daily(spark: SparkSession, root: str, silver_path: str | None = None) -> DataFrame:
    return approx_users_daily(silver_calls(spark, root, silver_path=silver_path))


def approx_latency(silver: DataFrame) -> DataFrame:
    timed = silver.filter(F.col("duration_ms").isNotNull())
    q = F.percentile_approx("duration_ms", F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99)), 10000)
    out = timed.groupBy("app_id").agg(F.count("*").alias("timed_calls"), q.alias("q"))
    return out.select("app_id", "timed_calls", F.col("q")[0].cast("bigint").alias("p50_ms"),
                      F.col("q")[1].cast("bigint").alias("p95_ms"), F.col("q")[2].cast("bigint").alias("p99_ms"))


def api_latency_percentiles_approx(spark: SparkSession, root: str, silver_path: str | None = None) -> DataFrame:
    return approx_latency(silver_calls(spark, root, silver_path=silver_path))


def call_measures(silver: DataFrame, by: list[str]) -> DataFrame:
    """The API-call model's measures under a grouping (empty: one row)."""
    status = F.col("status_code")
    grouped = silver.groupBy(*by)
    out = grouped.agg(
        F.count("*").alias("total_calls"),
        count_where(F.col("is_app_only")).alias("app_only_calls"),
        count_where(~F.col("is_app_only")).alias("delegated_calls"),
        distinct_with_null(F.col("app_id")).alias("distinct_apps"),
        distinct_with_null(F.col("user_id")).alias("distinct_users"),
        distinct_with_null(F.col("endpoint")).alias("distinct_endpoints"),
        F.avg("duration_ms").alias("avg_duration_ms"),
        F.max("duration_ms").alias("max_duration_ms"),
        exact_percentile(F.col("duration_ms"), 0.95).alias("p95_duration_ms"),
        F.sum("duration_ms").alias("total_duration_ms"),
        count_where(F.col("is_error")).alias("total_errors"),
        count_where((status >= 400) & (status < 500)).alias("errors_4xx"),
        count_where(status >= 500).alias("errors_5xx"),
        count_where(status == 403).alias("forbidden_403"),
        count_where(status == 401).alias("unauthorized_401"),
        count_where(F.col("is_write")).alias("write_calls"),
        F.count_distinct(F.when(F.col("is_error"), F.col("app_id"))).alias("apps_with_errors"),
    )
    return out.withColumns({
        "error_rate": ratio(F.col("total_errors"), F.col("total_calls")),
        "write_rate": ratio(F.col("write_calls"), F.col("total_calls")),
        "apps_with_errors_share": ratio(F.col("apps_with_errors"), F.col("distinct_apps")),
    })


def kpis(silver: DataFrame) -> DataFrame:
    return call_measures(silver, []).select(
        "total_calls", "app_only_calls", "delegated_calls", "distinct_apps", "distinct_users",
        "distinct_endpoints", "avg_duration_ms", "max_duration_ms", "p95_duration_ms", "total_duration_ms",
        "total_errors", "error_rate", "errors_4xx", "errors_5xx", "forbidden_403", "unauthorized_401",
        "write_calls", "write_rate", "apps_with_errors", "apps_with_errors_share")


def api_call_kpis(spark: SparkSession, root: str, silver_path: str | None = None) -> DataFrame:
    return kpis(silver_calls(spark, root, silver_path=silver_path))


def measures_by_app(silver: DataFrame) -> DataFrame:
    out = silver.groupBy("app_id").agg(
        F.count("*").alias("calls"), count_where(F.col("is_error")).alias("errors"),
        count_where(F.col("status_code") == 401).alias("unauthorized_401"),
        count_where(F.col("status_code") == 403).alias("forbidden_403"),
        count_where(F.col("is_write")).alias("write_calls"),
        F.avg("duration_ms").alias("avg_duration_ms"), F.max("duration_ms").alias("max_duration_ms"),
        exact_percentile(F.col("duration_ms"), 0.95).alias("p95_duration_ms"),
        F.count_distinct("user_id").alias("distinct_users"),
        distinct_with_null(F.col("endpoint")).alias("distinct_endpoints"))
    return out.select("app_id", "calls", "errors", ratio(F.col("errors"), F.col("calls")).alias("error_rate"),
                      "unauthorized_401", "forbidden_403", "write_calls", "avg_duration_ms", "max_duration_ms",
                      "p95_duration_ms", "distinct_users", "distinct_endpoints")


def api_call_measures_by_app(spark: SparkSession, root: str, silver_path: str | None = None) -> DataFrame:
    return measures_by_app(silver_calls(spark, root, silver_path=silver_path))


def latency_by_endpoint(silver: DataFrame) -> DataFrame:
    return silver.groupBy("endpoint").agg(
        F.count("*").alias("calls"), F.count("duration_ms").alias("timed_calls"),
        F.avg("duration_ms").alias("avg_duration_ms"), F.max("duration_ms").alias("max_duration_ms"),
        F.sum("duration_ms").alias("total_duration_ms"),
        exact_percentile(F.col("duration_ms"), 0.95).alias("p95_duration_ms"))


def latency_profile(spark: SparkSession, root: str, silver_path: str | None = None) -> DataFrame:
    return latency_by_endpoint(silver_calls(spark, root, silver_path=silver_path))


def _daily_calls(silver: DataFrame) -> DataFrame:
    return densify(silver.groupBy("call_date").agg(F.count("*").alias("calls")), "call_date", ["calls"])


def period_change(silver: DataFrame) -> DataFrame:
    dense = _daily_calls(silver)
    out = shifted_value(dense, "call_date", "calls", "7 days", "calls_prev_week")
    out = shifted_value(out, "call_date", "calls", "1 month", "calls_prev_month")
    return out.select("call_date", "calls", "calls_prev_week",
                      relative_change("calls", "calls_prev_week").alias("wow_change"), "calls_prev_month",
                      relative_change("calls", "calls_prev_month").alias("mom_change"))


def calls_period_change(spark: SparkSession, root: str, silver_path: str | None = None) -> DataFrame:
    return period_change(silver_calls(spark, root, silver_path=silver_path))


def trailing_totals(silver: DataFrame) -> DataFrame:
    out = trailing_total(_daily_calls(silver), "call_date", "calls", 7, out="calls_last_7_days")
    return trailing_total(out, "call_date", "calls", 30, out="calls_last_30_days")


def calls_trailing_totals(spark: SparkSession, root: str, silver_path: str | None = None) -> DataFrame:
    return trailing_totals(silver_calls(spark, root, silver_path=silver_path))


def anomaly_by_app(silver: DataFrame) -> DataFrame:
    daily = silver.groupBy("app_id", "call_date").agg(F.count("*").alias("calls"))
    return anomaly_score(daily, "calls", ["app_id"], avg_out="avg_daily_calls", out="anomaly_score")


def calls_anomaly_score(spark: SparkSession, root: str, silver_path: str | None = None) -> DataFrame:
    return anomaly_by_app(silver_calls(spark, root, silver_path=silver_path))


def per_active_day(silver: DataFrame) -> DataFrame:
    out = silver.groupBy("app_id").agg(F.count("*").alias("calls"),
                                        F.count_distinct("call_date").alias("active_days"))
    return out.withColumn("avg_calls_per_active_day", ratio(F.col("calls"), F.col("active_days")))


def calls_per_active_day(spark: SparkSession, root: str, silver_path: str | None = None) -> DataFrame:
    return per_active_day(silver_calls(spark, root, silver_path=silver_path))


def top_app(calls: DataFrame, apps: DataFrame) -> DataFrame:
    """The application name with most calls; calls are counted per id before they meet the names."""
    per_id = calls.groupBy("app_id").agg(F.count("*").alias("calls"))
    counted = (per_id.join(apps.select("app_id", "app_display_name"), "app_id", "left")
               .groupBy("app_display_name").agg(F.sum("calls").alias("calls")))
    best = counted.agg(F.max(F.struct("calls", "app_display_name")).alias("b"))
    return best.select(F.col("b.app_display_name").alias("top_app"), F.col("b.calls").alias("calls"))


def top_app_by_calls(spark: SparkSession, root: str, silver_path: str | None = None) -> DataFrame:
    apps = application_dimension(read_table(spark, root, "api_pages"), home_tenant(read_table(spark, root, "api_calls")))
    return top_app(silver_calls(spark, root, silver_path=silver_path), apps)


def top_endpoint_per_category(silver: DataFrame) -> DataFrame:
    counted = silver.filter(F.col("endpoint").isNotNull()).groupBy("endpoint_category", "endpoint").agg(
        F.count("*").alias("calls"))
    return arg_max_label(counted, ["endpoint_category"], "endpoint", "calls", "top_endpoint", "calls")


def top_endpoint_by_calls(spark: SparkSession, root: str, silver_path: str | None = None) -> DataFrame:
    return top_endpoint_per_category(silver_calls(spark, root, silver_path=silver_path))


def usage_by_category_day(silver: DataFrame) -> DataFrame:
    out = silver.groupBy("call_date", "endpoint_category").agg(
        F.count("*").alias("calls"), count_where(F.col("is_error")).alias("errors"),
        count_where(F.col("is_write")).alias("write_calls"), F.avg("duration_ms").alias("avg_duration_ms"),
        F.count_distinct("user_id").alias("distinct_users"), F.count_distinct("app_id").alias("distinct_apps"))
    return out.select("call_date", "endpoint_category", "calls", "errors",
                      ratio(F.col("errors"), F.col("calls")).alias("error_rate"), "write_calls", "avg_duration_ms",
                      "distinct_users", "distinct_apps")


def api_usage_by_category_day(spark: SparkSession, root: str, silver_path: str | None = None) -> DataFrame:
    return usage_by_category_day(silver_calls(spark, root, silver_path=silver_path))


def calls_from_tabular(rows: DataFrame) -> DataFrame:
    """Typed API-call rows from tabular-result maps (column name to text)."""
    m = F.col("m")
    return rows.select(
        m["request_id"].alias("call_id"), m["time_generated"].try_cast("timestamp").alias("timestamp"),
        m["app_id"].alias("app_id"), m["user_id"].alias("user_id"), m["request_uri"].alias("request_uri"),
        m["request_method"].alias("http_method"),
        parse_whole_number(m["response_status_code"], "int").alias("status_code"),
        parse_whole_number(m["duration_ms"], "bigint").alias("duration_ms"),
        m["ip_address"].alias("ip_address"), m["user_agent"].alias("user_agent"),
        m["resource_tenant_id"].alias("resource_tenant_id"), m["operation_id"].alias("operation_id"))


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _whole_number_sql(c: str, t: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim({c}) AS {t}) END"


ENDPOINT_SQL = (
    "CASE WHEN request_uri IS NULL OR request_uri = '' THEN NULL ELSE regexp_replace(regexp_replace(regexp_replace("
    "regexp_replace(regexp_replace(request_uri, '(?i)^https://graph\\.example\\.com/v[0-9.]+', ''), "
    "'(?s)\\?.*$', ''), '" + "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
    + "', '{id}', 'g'), '\\(period=''[^'']*''\\)', '', 'g'), '/+$', '') END"
)


def _category_sql() -> str:
    from vigilo.functions.text import ENDPOINT_RULES

    parts = ["CASE WHEN request_uri IS NULL OR request_uri = '' THEN 'Unknown'"]
    for label, frags in ENDPOINT_RULES:
        cond = " OR ".join(f"contains(lower(request_uri), '{f.lower()}')" for f in frags)
        parts.append(f"WHEN {cond} THEN '{label}'")
    return " ".join(parts) + " ELSE 'Other' END"


CATEGORY_SQL = _category_sql()

SILVER_CTE_SQL = f"""silver AS (
  SELECT request_id AS call_id, time_generated AS call_time, CAST(time_generated AS DATE) AS call_date, app_id,
    (user_id IS NULL OR user_id = '') AS is_app_only,
    CASE WHEN user_id IS NULL OR user_id = '' THEN 'app-only' ELSE user_id END AS user_id, request_uri,
    {ENDPOINT_SQL} AS endpoint, {CATEGORY_SQL} AS endpoint_category, upper(request_method) AS http_method,
    {_whole_number_sql('response_status_code', 'INT')} AS status_code,
    {_whole_number_sql('duration_ms', 'BIGINT')} AS duration_ms,
    coalesce({_whole_number_sql('response_status_code', 'INT')} >= 400, false) AS is_error,
    coalesce(upper(request_method) IN ('POST', 'PUT', 'PATCH', 'DELETE'), false) AS is_write,
    ip_address, user_agent, resource_tenant_id, operation_id
  FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY ingested_at,
          {', '.join(f'{c} NULLS FIRST' for c in RAW_FIELDS)}) AS rn FROM api_calls) WHERE rn = 1)"""

SILVER_SQL = f"WITH {SILVER_CTE_SQL} SELECT * FROM silver"

ENDPOINT_NORMALIZATION_SQL = f"""
SELECT request_uri, {ENDPOINT_SQL} AS endpoint, {CATEGORY_SQL} AS endpoint_category
FROM (SELECT DISTINCT request_uri FROM api_calls)
"""

KPIS_SQL = f"""
WITH {SILVER_CTE_SQL}
SELECT count(*) AS total_calls, count_if(is_app_only) AS app_only_calls, count_if(NOT is_app_only) AS delegated_calls,
  count(DISTINCT app_id) + max((app_id IS NULL)::INT) AS distinct_apps,
  count(DISTINCT user_id) + max((user_id IS NULL)::INT) AS distinct_users,
  count(DISTINCT endpoint) + max((endpoint IS NULL)::INT) AS distinct_endpoints,
  avg(duration_ms) AS avg_duration_ms, max(duration_ms) AS max_duration_ms,
  quantile_cont(duration_ms, 0.95) AS p95_duration_ms, sum(duration_ms) AS total_duration_ms,
  count_if(is_error) AS total_errors, count_if(is_error) / count(*) AS error_rate,
  count_if(status_code >= 400 AND status_code < 500) AS errors_4xx, count_if(status_code >= 500) AS errors_5xx,
  count_if(status_code = 403) AS forbidden_403, count_if(status_code = 401) AS unauthorized_401,
  count_if(is_write) AS write_calls, count_if(is_write) / count(*) AS write_rate,
  count(DISTINCT CASE WHEN is_error THEN app_id END) AS apps_with_errors,
  count(DISTINCT CASE WHEN is_error THEN app_id END) / (count(DISTINCT app_id) + max((app_id IS NULL)::INT))
    AS apps_with_errors_share
FROM silver
"""

MEASURES_BY_APP_SQL = f"""
WITH {SILVER_CTE_SQL}
SELECT app_id, count(*) AS calls, count_if(is_error) AS errors, count_if(is_error) / count(*) AS error_rate,
  count_if(status_code = 401) AS unauthorized_401, count_if(status_code = 403) AS forbidden_403,
  count_if(is_write) AS write_calls, avg(duration_ms) AS avg_duration_ms, max(duration_ms) AS max_duration_ms,
  quantile_cont(duration_ms, 0.95) AS p95_duration_ms, count(DISTINCT user_id) AS distinct_users,
  count(DISTINCT endpoint) + max((endpoint IS NULL)::INT) AS distinct_endpoints
FROM silver GROUP BY app_id
"""

LATENCY_SQL = f"""
WITH {SILVER_CTE_SQL}
SELECT endpoint, count(*) AS calls, count(duration_ms) AS timed_calls, avg(duration_ms) AS avg_duration_ms,
  max(duration_ms) AS max_duration_ms, sum(duration_ms) AS total_duration_ms,
  quantile_cont(duration_ms, 0.95) AS p95_duration_ms
FROM silver GROUP BY endpoint
"""

PER_ACTIVE_DAY_SQL = f"""
WITH {SILVER_CTE_SQL}
SELECT app_id, count(*) AS calls, count(DISTINCT call_date) AS active_days,
  count(*) / count(DISTINCT call_date) AS avg_calls_per_active_day
FROM silver GROUP BY app_id
"""

_DENSE_CALLS_SQL = f"""{SILVER_CTE_SQL},
daily AS (SELECT call_date AS d, count(*) AS n FROM silver GROUP BY 1),
span AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM daily),
dense AS (SELECT span.d, coalesce(daily.n, 0) AS n FROM span LEFT JOIN daily USING (d))"""

TRAILING_SQL = f"""
WITH {_DENSE_CALLS_SQL}
SELECT a.d AS call_date, a.n AS calls,
  (SELECT sum(b.n) FROM dense b WHERE b.d BETWEEN a.d - INTERVAL 6 DAY AND a.d) AS calls_last_7_days,
  (SELECT sum(b.n) FROM dense b WHERE b.d BETWEEN a.d - INTERVAL 29 DAY AND a.d) AS calls_last_30_days
FROM dense a
"""

PERIOD_CHANGE_SQL = f"""
WITH {_DENSE_CALLS_SQL}
SELECT a.d AS call_date, a.n AS calls, coalesce(w.n, 0) AS calls_prev_week,
  CASE WHEN coalesce(w.n, 0) <> 0 THEN (a.n - w.n) / w.n END AS wow_change,
  coalesce(m.n, 0) AS calls_prev_month,
  CASE WHEN coalesce(m.n, 0) <> 0 THEN (a.n - m.n) / m.n END AS mom_change
FROM dense a LEFT JOIN dense w ON w.d = a.d - INTERVAL 7 DAY
LEFT JOIN dense m ON m.d = CAST(a.d - INTERVAL 1 MONTH AS DATE)
"""

ANOMALY_SQL = f"""
WITH {SILVER_CTE_SQL}, d AS (SELECT app_id, call_date, count(*) AS calls FROM silver GROUP BY 1, 2)
SELECT app_id, call_date, calls, avg(calls) OVER (PARTITION BY app_id) AS avg_daily_calls,
  CASE WHEN avg(calls) OVER (PARTITION BY app_id) <> 0
       THEN (calls - avg(calls) OVER (PARTITION BY app_id)) / avg(calls) OVER (PARTITION BY app_id) END
    AS anomaly_score
FROM d
"""

BY_CATEGORY_DAY_SQL = f"""
WITH {SILVER_CTE_SQL}
SELECT call_date, endpoint_category, count(*) AS calls, count_if(is_error) AS errors,
  count_if(is_error) / count(*) AS error_rate, count_if(is_write) AS write_calls, avg(duration_ms) AS avg_duration_ms,
  count(DISTINCT user_id) AS distinct_users, count(DISTINCT app_id) AS distinct_apps
FROM silver GROUP BY 1, 2
"""

TOP_ENDPOINT_SQL = f"""
WITH {SILVER_CTE_SQL}, c AS (SELECT endpoint_category, endpoint, count(*) AS calls FROM silver
                             WHERE endpoint IS NOT NULL GROUP BY 1, 2)
SELECT endpoint_category, endpoint AS top_endpoint, calls FROM (
  SELECT *, row_number() OVER (PARTITION BY endpoint_category ORDER BY calls DESC, endpoint DESC) AS rn FROM c)
WHERE rn = 1
"""

ERROR_DETAIL_SQL = f"""
WITH {SILVER_CTE_SQL}
SELECT call_id, call_time, app_id, user_id, endpoint, http_method, status_code, duration_ms FROM silver WHERE is_error
"""

DIM_USER_SQL = """
WITH recs AS (SELECT unnest(value, recursive := false) AS r, fetched_at, page_id FROM api_pages
              WHERE resource = 'users'),
ranked AS (SELECT r, row_number() OVER (PARTITION BY r.id ORDER BY fetched_at DESC, page_id DESC) AS rn
           FROM recs WHERE r.id IS NOT NULL)
SELECT r.id AS user_id, r.user_principal_name, r.display_name, r.department, r.job_title, r.account_enabled
FROM ranked WHERE rn = 1
"""

CALENDAR_SQL = """
WITH span AS (SELECT CAST(unnest(generate_series(min(CAST(time_generated AS DATE)), max(CAST(time_generated AS DATE)),
                                                  INTERVAL 1 DAY)) AS DATE) AS d FROM api_calls)
SELECT d AS date, CAST(year(d) AS INT) AS year, CAST(quarter(d) AS INT) AS quarter, CAST(month(d) AS INT) AS month,
  CAST(day(d) AS INT) AS day, 0 AS hour, CAST(isodow(d) AS INT) AS day_of_week,
  list_extract(['janvier', 'février', 'mars', 'avril', 'mai', 'juin', 'juillet', 'août', 'septembre', 'octobre',
                'novembre', 'décembre'], month(d)) AS month_name,
  list_extract(['lundi', 'mardi', 'mercredi', 'jeudi', 'vendredi', 'samedi', 'dimanche'], isodow(d))
    AS day_of_week_name,
  strftime(d, '%Y-%m') AS year_month, strftime(d, '%Y') || '-Q' || CAST(quarter(d) AS VARCHAR) AS year_quarter,
  isodow(d) >= 6 AS is_weekend
FROM span
"""

BRONZE_SQL = f"""
SELECT request_id AS call_id, time_generated AS timestamp, ingested_at, app_id, user_id, request_uri,
  request_method AS http_method, {_whole_number_sql('response_status_code', 'INT')} AS status_code,
  {_whole_number_sql('duration_ms', 'BIGINT')} AS duration_ms, ip_address, user_agent, resource_tenant_id,
  operation_id, CAST(year(time_generated) AS INT) AS year, CAST(month(time_generated) AS INT) AS month,
  CAST(day(time_generated) AS INT) AS day
FROM api_calls
"""


def export_calls(raw: DataFrame, path: str, as_of=AS_OF, days: int = 7) -> None:
    """The exported window as CSV (renamed, typed, newest first) and the raw rows as JSON Lines."""
    from vigilo.sources.files import write_csv, write_json

    hi = F.lit(str(as_of)).cast("timestamp")
    lo = hi - F.make_interval(hours=F.lit(int(days) * 24))
    write_csv(calls_export(raw, as_of, days), f"{path}/calls_csv")
    write_json(raw.filter((F.col("time_generated") >= lo) & (F.col("time_generated") < hi)), f"{path}/raw_json")

DIM_ENDPOINT_SQL = f"""
WITH {SILVER_CTE_SQL},
c AS (SELECT endpoint, endpoint_category, count(*) AS n, bool_or(is_write) AS w FROM silver
      WHERE endpoint IS NOT NULL GROUP BY 1, 2),
best AS (SELECT endpoint, endpoint_category AS category FROM (
  SELECT *, row_number() OVER (PARTITION BY endpoint ORDER BY n DESC, endpoint_category) AS rn FROM c) WHERE rn = 1),
agg AS (SELECT endpoint, bool_or(w) AS is_write_operation, CAST(sum(n) AS BIGINT) AS calls FROM c GROUP BY 1)
SELECT endpoint, category,
  regexp_extract(regexp_replace(endpoint, '(?i)^https://graph\\.example\\.com/beta', ''), '^[^/]*/([^/]*)', 1)
    AS sub_category,
  CASE WHEN regexp_matches(endpoint, '(?i)^https://graph\\.example\\.com/beta') THEN 'beta' ELSE 'v1.0' END
    AS api_version,
  is_write_operation, calls
FROM best JOIN agg USING (endpoint)
"""

_TENANT_SQL = """(SELECT resource_tenant_id FROM api_calls GROUP BY 1 ORDER BY count(*) DESC,
                 resource_tenant_id NULLS LAST LIMIT 1)"""

DIM_APPLICATION_SQL = f"""
WITH recs AS (SELECT unnest(value, recursive := false) AS r, fetched_at, page_id FROM api_pages
              WHERE resource = 'servicePrincipals'),
cur AS (SELECT r FROM (SELECT r, row_number() OVER (PARTITION BY r.id ORDER BY fetched_at DESC, page_id DESC) AS rn
                       FROM recs WHERE r.id IS NOT NULL) WHERE rn = 1),
one AS (SELECT r FROM (SELECT r, row_number() OVER (PARTITION BY r.app_id ORDER BY r.id) AS rn FROM cur
                       WHERE r.app_id IS NOT NULL) WHERE rn = 1)
SELECT r.app_id, r.display_name AS app_display_name, r.service_principal_type,
  r.app_owner_organization_id AS app_owner_tenant_id,
  r.app_owner_organization_id IS NULL OR lower(r.app_owner_organization_id) IS DISTINCT FROM lower({_TENANT_SQL})
    AS is_external
FROM one
"""

RANKINGS_SQL = f"""
WITH {SILVER_CTE_SQL},
e AS (SELECT endpoint, count(*) AS calls, count_if(is_error) AS errors, count_if(is_error) / count(*) AS error_rate,
             avg(duration_ms) AS avg_duration_ms FROM silver WHERE endpoint IS NOT NULL GROUP BY 1)
SELECT 'volume' AS ranking, CAST(row_number() OVER (ORDER BY calls DESC, endpoint) AS INT) AS rank, endpoint, calls,
  errors, error_rate, avg_duration_ms FROM e QUALIFY rank <= 10
UNION ALL
SELECT 'error_rate', CAST(row_number() OVER (ORDER BY error_rate DESC, calls DESC, endpoint) AS INT) AS rank, endpoint,
  calls, errors, error_rate, avg_duration_ms FROM e QUALIFY rank <= 10
"""

GOVERNANCE_SQL = f"""
WITH {SILVER_CTE_SQL}, apps AS ({DIM_APPLICATION_SQL}),
c AS (SELECT app_id, max(call_time) AS last_call_time,
             count_if(call_time >= TIMESTAMPTZ '2026-11-01 00:00:00+00' AND call_time < TIMESTAMPTZ '2026-12-01 00:00:00+00') AS rc,
             count_if(is_error AND call_time >= TIMESTAMPTZ '2026-11-01 00:00:00+00'
                      AND call_time < TIMESTAMPTZ '2026-12-01 00:00:00+00') AS re
      FROM silver GROUP BY 1)
SELECT coalesce(apps.app_id, c.app_id) AS app_id, apps.app_display_name, apps.app_id IS NOT NULL AS registered,
  c.last_call_time, coalesce(c.rc, 0) AS recent_calls,
  CASE WHEN coalesce(c.rc, 0) > 0 THEN c.re / c.rc END AS recent_error_rate, coalesce(c.rc, 0) = 0 AS is_idle,
  coalesce(CASE WHEN coalesce(c.rc, 0) > 0 THEN c.re / c.rc END > 0.05, false) AS is_high_error
FROM apps FULL JOIN c ON apps.app_id = c.app_id
"""

FINDINGS_SQL = f"""
WITH {SILVER_CTE_SQL}, apps AS ({DIM_APPLICATION_SQL}),
t AS (SELECT s.*, (endpoint_category = 'Security' OR (is_write AND endpoint_category = 'Identity')) AS sensitive,
             s.app_id IN (SELECT app_id FROM apps) AS registered FROM silver s),
f AS (SELECT 'auth_failure' AS finding, app_id, endpoint, status_code FROM t WHERE status_code IN (401, 403)
      UNION ALL SELECT 'sensitive_access', app_id, endpoint, status_code FROM t WHERE sensitive
      UNION ALL SELECT 'unregistered_sensitive_access', app_id, endpoint, status_code FROM t
                WHERE sensitive AND NOT registered)
SELECT finding, app_id, endpoint, count(*) AS calls, count_if(coalesce(status_code = 401, false)) AS unauthorized_401,
  count_if(coalesce(status_code = 403, false)) AS forbidden_403
FROM f GROUP BY 1, 2, 3
"""

ALERTS_SQL = f"""
WITH {SILVER_CTE_SQL},
d AS (SELECT call_date, app_id, count(*) AS calls, count_if(is_error) AS errors,
             quantile_cont(duration_ms, 0.95) AS p95 FROM silver GROUP BY 1, 2),
m AS (SELECT *, (calls - avg(calls) OVER (PARTITION BY app_id)) / avg(calls) OVER (PARTITION BY app_id) AS anomaly,
             errors / calls AS error_rate FROM d)
SELECT 'p95_latency' AS rule, call_date, app_id, CAST(p95 AS DOUBLE) AS value, 2000.0 AS threshold FROM m
  WHERE p95 > 2000
UNION ALL SELECT 'anomaly', call_date, app_id, anomaly, 2.0 FROM m WHERE anomaly > 2.0
UNION ALL SELECT 'error_rate', call_date, app_id, error_rate, 0.05 FROM m WHERE error_rate > 0.05
"""

IP_DEPARTMENT_SQL = f"""
WITH {SILVER_CTE_SQL}, users AS ({DIM_USER_SQL}),
u AS (SELECT lower(user_id) AS k, department FROM (
        SELECT *, row_number() OVER (PARTITION BY lower(user_id) ORDER BY user_id) AS rn FROM users) WHERE rn = 1)
SELECT ip_address, u.department, count(*) AS calls, count(DISTINCT user_id) AS distinct_users
FROM silver LEFT JOIN u ON NOT silver.is_app_only AND lower(silver.user_id) = u.k
GROUP BY 1, 2
"""

EXPORT_SQL = f"""
SELECT request_id AS call_id, time_generated AS timestamp, app_id, user_id, request_uri,
  request_method AS http_method, {_whole_number_sql('response_status_code', 'INT')} AS status_code,
  {_whole_number_sql('duration_ms', 'BIGINT')} AS duration_ms, ip_address, user_agent, resource_tenant_id,
  operation_id, {ENDPOINT_SQL} AS endpoint
FROM api_calls WHERE time_generated >= TIMESTAMPTZ '2026-11-24 00:00:00+00'
  AND time_generated < TIMESTAMPTZ '2026-12-01 00:00:00+00'
"""


def measures_by_category(silver: DataFrame) -> DataFrame:
    """The model's call measures per endpoint category and HTTP method, with a subtotal row per
    category and a grand total (rollup); every level is recomputed, so rates and distinct counts stay exact.

    ``level`` tells the rows apart: method, category or total.
    """
    from vigilo.operators.measures import Measure, summarize
    from vigilo.plans.measures import API_CALLS

    names = ["Total API Calls", "Total Errors", "Error Rate (%)", "Distinct Applications",
             "Distinct Users Calling API", "Avg Duration (ms)", "P95 Duration (ms)"]
    level = Measure("level", lambda c: F.grouping_id())
    out = summarize(silver, [level, *names], API_CALLS, by=["endpoint_category", "http_method"], totals=True)
    aliases = ["calls", "errors", "error_rate", "distinct_apps", "distinct_users", "avg_duration_ms",
               "p95_duration_ms"]
    tag = F.when(F.col("level") == 3, F.lit("total")).when(F.col("level") == 1, F.lit("category")) \
        .otherwise(F.lit("method"))
    return out.select(tag.alias("level"), "endpoint_category", "http_method",
                      *[F.col(f"`{n}`").alias(a) for n, a in zip(names, aliases)])


def api_call_measures_by_category(spark: SparkSession, root: str, silver_path: str | None = None) -> DataFrame:
    return measures_by_category(silver_calls(spark, root, silver_path=silver_path))

MEASURES_BY_CATEGORY_SQL = f"""
WITH {SILVER_CTE_SQL}
SELECT CASE GROUPING(endpoint_category, http_method) WHEN 3 THEN 'total' WHEN 1 THEN 'category' ELSE 'method' END
    AS level, endpoint_category, http_method, count(*) AS calls, count_if(is_error) AS errors,
  count_if(is_error) / count(*) AS error_rate, count(DISTINCT app_id) + max((app_id IS NULL)::INT) AS distinct_apps,
  count(DISTINCT user_id) + max((user_id IS NULL)::INT) AS distinct_users, avg(duration_ms) AS avg_duration_ms,
  quantile_cont(duration_ms, 0.95) AS p95_duration_ms
FROM silver GROUP BY ROLLUP (endpoint_category, http_method)
"""


STAR_SQL = f"""
WITH {SILVER_CTE_SQL}, apps AS ({DIM_APPLICATION_SQL}), users AS ({DIM_USER_SQL}),
u AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY lower(user_id) ORDER BY user_id) AS rn
                                  FROM users) WHERE rn = 1),
ep AS (SELECT endpoint, category FROM ({DIM_ENDPOINT_SQL})),
cal AS (SELECT date, year_month, is_weekend FROM ({CALENDAR_SQL}))
SELECT s.call_id, s.call_date, s.app_id, apps.app_display_name, apps.is_external AS is_external_app, s.user_id,
  u.user_principal_name, u.department, s.endpoint, ep.category, cal.year_month, cal.is_weekend, s.status_code,
  s.duration_ms
FROM silver s LEFT JOIN apps ON apps.app_id = s.app_id
LEFT JOIN u ON NOT s.is_app_only AND lower(u.user_id) = lower(s.user_id)
LEFT JOIN ep ON ep.endpoint = s.endpoint
LEFT JOIN cal ON cal.date = s.call_date
"""

TOP_APP_SQL = f"""
WITH star AS ({STAR_SQL}), c AS (SELECT app_display_name, count(*) AS calls FROM star GROUP BY 1)
SELECT app_display_name AS top_app, calls FROM c ORDER BY calls DESC, app_display_name DESC NULLS LAST LIMIT 1
"""


def silver_from_bronze(bronze: DataFrame, api_host: str = DEFAULT_API_HOST) -> DataFrame:
    """Silver calls from the bronze table: every batch ever landed is deduplicated together."""
    raw_like = bronze.select(
        F.col("call_id").alias("request_id"), F.col("timestamp").alias("time_generated"), "ingested_at", "app_id",
        "user_id", "request_uri", F.col("http_method").alias("request_method"),
        F.col("status_code").cast("string").alias("response_status_code"),
        F.col("duration_ms").cast("string").alias("duration_ms"), "ip_address", "user_agent", "resource_tenant_id",
        "operation_id")
    return silver_from_raw(raw_like, api_host)


def rebuild_silver(spark: SparkSession, bronze_path: str, silver_path: str, as_of=AS_OF,
                   api_host: str = DEFAULT_API_HOST) -> None:
    """Overwrite the silver table from the bronze partitions kept by retention."""
    silver = silver_from_bronze(read_bronze(spark, bronze_path, as_of), api_host)
    spread = F.pmod(F.xxhash64("call_id"), F.lit(WRITERS_PER_DAY))
    silver.repartition("call_date", spread).write.mode("overwrite").partitionBy("call_date").parquet(silver_path)


# Reference SQL of each job, by job name.
REFERENCE_SQL = {
    "api_calls_silver": SILVER_SQL,
    "api_calls_bronze": BRONZE_SQL,
    "endpoint_normalization": ENDPOINT_NORMALIZATION_SQL,
    "api_call_kpis": KPIS_SQL,
    "api_call_measures_by_app": MEASURES_BY_APP_SQL,
    "latency_profile": LATENCY_SQL,
    "calls_per_active_day": PER_ACTIVE_DAY_SQL,
    "calls_trailing_totals": TRAILING_SQL,
    "calls_period_change": PERIOD_CHANGE_SQL,
    "calls_anomaly_score": ANOMALY_SQL,
    "api_usage_by_category_day": BY_CATEGORY_DAY_SQL,
    "top_endpoint_by_calls": TOP_ENDPOINT_SQL,
    "error_call_detail": ERROR_DETAIL_SQL,
    "dim_user": DIM_USER_SQL,
    "calendar_dim": CALENDAR_SQL,
    "dim_endpoint": DIM_ENDPOINT_SQL,
    "dim_application": DIM_APPLICATION_SQL,
    "endpoint_rankings": RANKINGS_SQL,
    "app_governance": GOVERNANCE_SQL,
    "security_findings": FINDINGS_SQL,
    "threshold_alerts": ALERTS_SQL,
    "usage_matrix_ip_department": IP_DEPARTMENT_SQL,
    "api_calls_export": EXPORT_SQL,
    "api_call_measures_by_category": MEASURES_BY_CATEGORY_SQL,
    "api_calls_star": STAR_SQL,
    "top_app_by_calls": TOP_APP_SQL,
}
