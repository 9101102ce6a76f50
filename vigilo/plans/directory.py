"""Directory inventory from landed API pages: users, service principals, sign-ins, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilo.functions.stats import count_where, distinct_with_null
from vigilo.plans.api_calls import SP_FIELDS, USER_FIELDS, directory_users_of, service_principals_of
from vigilo.sources.pages import current_records
from vigilo.sources.tables import read_table

AS_OF = "2026-12-01 00:00:00"

SIGN_IN_FIELDS = ["id", "created_date_time", "user_principal_name", "user_id", "app_display_name", "app_id",
                  "ip_address", "client_app_used", "is_interactive", "status"]
AUDIT_FIELDS = ["id", "activity_date_time", "activity_display_name", "category", "operation_type", "result",
                "initiated_by", "target_resources"]


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_pages")


def directory_users(spark: SparkSession, root: str) -> DataFrame:
    return directory_users_of(_pages(spark, root)).select(*USER_FIELDS)


def users_from_any_key(pages: DataFrame) -> DataFrame:
    """Directory users from pages landed under any record key (the first non-empty array of a page)."""
    from vigilo.operators.dedupe import pick_per_key
    from vigilo.sources.pages import page_records

    recs = page_records(pages, "users").filter(F.col("id").isNotNull())
    return pick_per_key(recs, [F.col("id")], [F.col("fetched_at"), F.col("page_id")], USER_FIELDS, latest=True)


def write_current(df: DataFrame, table_path: str) -> None:
    """Overwrite a current-state inventory table."""
    df.write.mode("overwrite").parquet(table_path)


def service_principals(spark: SparkSession, root: str) -> DataFrame:
    return service_principals_of(_pages(spark, root)).select(*SP_FIELDS)


def flat_sign_ins(pages: DataFrame, as_of=AS_OF, days: int | None = 7) -> DataFrame:
    """Sign-ins of the last ``days`` x 24 hours (all with ``days=None``), status lifted out."""
    recs = current_records(pages, "signIns", "value", SIGN_IN_FIELDS)
    if days is not None:
        lo = F.lit(str(as_of)).cast("timestamp") - F.make_interval(hours=F.lit(int(days) * 24))
        recs = recs.filter(F.col("created_date_time") >= lo)
    return recs.select(*SIGN_IN_FIELDS[:-1], F.col("status.error_code").cast("bigint").alias("status_error_code"),
                       F.col("status.failure_reason").alias("status_failure_reason"))


def sign_ins_flat(spark: SparkSession, root: str, as_of=AS_OF, days: int = 7) -> DataFrame:
    return flat_sign_ins(_pages(spark, root), as_of, days)


def flat_audits(pages: DataFrame) -> DataFrame:
    """Audit records with the initiator (user, else app) and the joined target names."""
    recs = current_records(pages, "directoryAudits", "value", AUDIT_FIELDS)
    initiator = F.when(F.col("initiated_by.user").isNotNull(), F.col("initiated_by.user.user_principal_name")) \
        .otherwise(F.col("initiated_by.app.display_name"))
    targets = F.array_join(F.transform("target_resources", lambda t: t["display_name"]), "; ")
    return recs.select(*AUDIT_FIELDS[:-2], initiator.alias("initiated_by"), targets.alias("targets"))


def directory_audits_flat(spark: SparkSession, root: str) -> DataFrame:
    return flat_audits(_pages(spark, root))


def audit_summary(audits: DataFrame) -> DataFrame:
    return audits.groupBy(F.to_date("activity_date_time").alias("activity_date"), "category",
                          "activity_display_name", "result").agg(
        F.count("*").alias("events"), F.count_distinct("initiated_by").alias("initiators"))


def directory_audit_summary(spark: SparkSession, root: str) -> DataFrame:
    return audit_summary(flat_audits(_pages(spark, root)))


def measures(users: DataFrame, sign_ins: DataFrame, sps: DataFrame) -> DataFrame:
    """The directory model's measures; each table is reduced to one row before they are put side by side."""
    u = users.agg(F.count("*").alias("total_users"), count_where(F.col("account_enabled")).alias("active_users"))
    s = sign_ins.agg(F.count("*").alias("total_sign_ins"),
                     count_where(F.col("is_interactive")).alias("interactive_sign_ins"),
                     count_where(~F.coalesce(F.col("is_interactive"), F.lit(False))).alias("non_interactive_sign_ins"),
                     distinct_with_null(F.col("app_id")).alias("distinct_sign_in_apps"))
    p = sps.agg(F.count("*").alias("total_service_principals"))
    return u.select(
        "total_users", "active_users",
        s.select("total_sign_ins").scalar().alias("total_sign_ins"),
        s.select("interactive_sign_ins").scalar().alias("interactive_sign_ins"),
        s.select("non_interactive_sign_ins").scalar().alias("non_interactive_sign_ins"),
        s.select("distinct_sign_in_apps").scalar().alias("distinct_sign_in_apps"),
        p.select("total_service_principals").scalar().alias("total_service_principals"))


def directory_measures(spark: SparkSession, root: str) -> DataFrame:
    pages = _pages(spark, root)
    return measures(directory_users_of(pages), flat_sign_ins(pages, days=None), service_principals_of(pages))


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _current_sql(resource: str, field: str = "value") -> str:
    return f"""recs AS (SELECT unnest({field}, recursive := false) AS r, fetched_at, page_id FROM api_pages
              WHERE resource = '{resource}'),
cur AS (SELECT r FROM (SELECT r, row_number() OVER (PARTITION BY r.id ORDER BY fetched_at DESC, page_id DESC) AS rn
                       FROM recs WHERE r.id IS NOT NULL) WHERE rn = 1)"""


DIRECTORY_USERS_SQL = f"""WITH {_current_sql('users')}
SELECT {', '.join('r.' + c for c in USER_FIELDS)} FROM cur"""

SERVICE_PRINCIPALS_SQL = f"""WITH {_current_sql('servicePrincipals')}
SELECT {', '.join('r.' + c for c in SP_FIELDS)} FROM cur"""

SIGN_INS_SQL = f"""WITH {_current_sql('signIns')}
SELECT {', '.join('r.' + c for c in SIGN_IN_FIELDS[:-1])}, r.status.error_code AS status_error_code,
  r.status.failure_reason AS status_failure_reason
FROM cur WHERE r.created_date_time >= TIMESTAMPTZ '2026-11-24 00:00:00+00'"""

AUDITS_SQL = f"""WITH {_current_sql('directoryAudits')}
SELECT r.id, r.activity_date_time, r.activity_display_name, r.category, r.operation_type, r.result,
  CASE WHEN r.initiated_by.user IS NOT NULL THEN r.initiated_by.user.user_principal_name
       ELSE r.initiated_by.app.display_name END AS initiated_by,
  CASE WHEN r.target_resources IS NULL THEN NULL
       ELSE array_to_string(list_filter([t.display_name FOR t IN r.target_resources], lambda x: x IS NOT NULL), '; ')
  END AS targets
FROM cur"""


AUDIT_SUMMARY_SQL = f"""
WITH a AS ({AUDITS_SQL})
SELECT CAST(activity_date_time AS DATE) AS activity_date, category, activity_display_name, result, count(*) AS events,
  count(DISTINCT initiated_by) AS initiators
FROM a GROUP BY 1, 2, 3, 4
"""

MEASURES_SQL = f"""
WITH u AS ({DIRECTORY_USERS_SQL}),
s AS (WITH {_current_sql('signIns')} SELECT r.app_id, r.is_interactive FROM cur),
p AS ({SERVICE_PRINCIPALS_SQL})
SELECT (SELECT count(*) FROM u) AS total_users, (SELECT count_if(coalesce(account_enabled, false)) FROM u) AS active_users,
  (SELECT count(*) FROM s) AS total_sign_ins,
  (SELECT count_if(coalesce(is_interactive, false)) FROM s) AS interactive_sign_ins,
  (SELECT count_if(NOT coalesce(is_interactive, false)) FROM s) AS non_interactive_sign_ins,
  (SELECT count(DISTINCT app_id) + max((app_id IS NULL)::INT) FROM s) AS distinct_sign_in_apps,
  (SELECT count(*) FROM p) AS total_service_principals
"""


# Reference SQL of each job, by job name.
REFERENCE_SQL = {
    "directory_users": DIRECTORY_USERS_SQL,
    "service_principals": SERVICE_PRINCIPALS_SQL,
    "sign_ins_flat": SIGN_INS_SQL,
    "directory_audits_flat": AUDITS_SQL,
    "directory_audit_summary": AUDIT_SUMMARY_SQL,
    "directory_measures": MEASURES_SQL,
}
