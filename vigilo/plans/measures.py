"""Measure catalogs of the monitoring models, usable with ``vigilo.operators.measures.summarize``.

Names are those the monitoring models show to their users.  Time-shifted measures
(previous day, moving average, spikes, week/month change, trailing totals, anomaly
score) are operators over daily aggregates; see ``vigilo.operators.timeseries``.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from vigilo.functions.stats import count_where, distinct_with_null, distinct_with_null_where, exact_percentile, ratio
from vigilo.operators.measures import Measure, catalog_of


def _m(name, fn, doc=""):
    return Measure(name, fn, doc)


def _cat(*names):
    return F.col("category").isin(*names)


def _ok():
    return F.coalesce(F.col("is_success"), F.lit(False))


def _since(ctx, days):
    as_of = str(ctx.get("as_of", "2026-12-01"))[:10]
    return F.col("creation_time") >= F.to_timestamp(F.lit(as_of)) - F.make_interval(days=F.lit(days))


# Activity events with a ``category`` column (see plans.activity.with_time_parts).
ACTIVITY = catalog_of(
    _m("Total Evenements", lambda c: F.count("*")),
    _m("Utilisateurs Distincts", lambda c: distinct_with_null(F.lower("user_id"))),
    _m("Workspaces Actifs", lambda c: distinct_with_null(F.col("workspace_id"))),
    _m("Datasets Utilises", lambda c: distinct_with_null(F.col("dataset_id"))),
    _m("Rapports Consultes", lambda c: distinct_with_null_where(F.col("report_id"), _cat("Consultation"))),
    _m("Appels API", lambda c: count_where(_cat("API Read", "API Write"))),
    _m("Refresh Datasets", lambda c: count_where(_cat("Refresh"))),
    _m("Exports", lambda c: count_where(_cat("Export"))),
    _m("Consultations", lambda c: count_where(_cat("Consultation"))),
    _m("Taux Succes", lambda c: ratio(count_where(F.col("is_success")), F.count("*"))),
    _m("Echecs", lambda c: count_where(~_ok())),
    _m("Taux Echecs Refresh", lambda c: ratio(count_where(_cat("Refresh") & ~_ok()), count_where(_cat("Refresh")))),
    _m("Appels Service Principal", lambda c: count_where(F.lower("user_type") == "serviceprincipal")),
    _m("% Appels Automatises", lambda c: ratio(count_where(F.lower("user_type") == "serviceprincipal"),
                                               F.count("*"))),
)


def _status():
    return F.col("status_code")

# Silver API calls.
API_CALLS = catalog_of(
    _m("Total API Calls", lambda c: F.count("*")),
    _m("Total API Calls (App Only)", lambda c: count_where(F.col("is_app_only"))),
    _m("Total API Calls (Delegated)", lambda c: count_where(~F.col("is_app_only"))),
    _m("Distinct Applications", lambda c: distinct_with_null(F.col("app_id"))),
    _m("Distinct Users Calling API", lambda c: distinct_with_null(F.col("user_id"))),
    _m("Distinct Endpoints Called", lambda c: distinct_with_null(F.col("endpoint"))),
    _m("Avg Duration (ms)", lambda c: F.avg("duration_ms")),
    _m("Max Duration (ms)", lambda c: F.max("duration_ms")),
    _m("P95 Duration (ms)", lambda c: exact_percentile(F.col("duration_ms"), 0.95)),
    _m("Total Duration (ms)", lambda c: F.sum("duration_ms")),
    _m("Total Errors", lambda c: count_where(F.col("is_error"))),
    _m("Error Rate (%)", lambda c: ratio(count_where(F.col("is_error")), F.count("*"))),
    _m("Total 4xx Errors", lambda c: count_where((_status() >= 400) & (_status() < 500))),
    _m("Total 5xx Errors", lambda c: count_where(_status() >= 500)),
    _m("Total Forbidden (403)", lambda c: count_where(_status() == 403)),
    _m("Total Unauthorized (401)", lambda c: count_where(_status() == 401)),
    _m("Write Calls (POST/PUT/PATCH/DELETE)", lambda c: count_where(F.col("is_write"))),
    _m("Write Rate (%)", lambda c: ratio(count_where(F.col("is_write")), F.count("*"))),
    _m("Calls per Day (Avg)", lambda c: ratio(F.count("*"), F.count_distinct("call_date"))),
    _m("Apps with Errors", lambda c: F.count_distinct(F.when(F.col("is_error"), F.col("app_id")))),
    _m("Apps with Only Errors (%)", lambda c: ratio(F.count_distinct(F.when(F.col("is_error"), F.col("app_id"))),
                                                    distinct_with_null(F.col("app_id"))),
       "Share of applications with any error call"),
)

DIRECTORY_USERS = catalog_of(
    _m("Total Utilisateurs Graph", lambda c: F.count("*")),
    _m("Utilisateurs Actifs Graph", lambda c: count_where(F.col("account_enabled"))),
)
SIGN_INS = catalog_of(
    _m("Total Sign-Ins (7j)", lambda c: F.count("*")),
    _m("Sign-Ins Interactifs", lambda c: count_where(F.col("is_interactive"))),
    _m("Sign-Ins Non Interactifs", lambda c: count_where(~F.coalesce(F.col("is_interactive"), F.lit(False)))),
    _m("Apps Distinctes", lambda c: distinct_with_null(F.col("app_id"))),
)
SERVICE_PRINCIPALS = catalog_of(_m("Total Service Principals", lambda c: F.count("*")))

WORKSPACES = catalog_of(
    _m("Total Workspaces", lambda c: F.count("*")),
    _m("Workspaces Actifs", lambda c: count_where(F.lower("state") == "active")),
)
ITEMS = catalog_of(
    _m("Total Items", lambda c: F.count("*")),
    _m("Items par Type", lambda c: distinct_with_null(F.col("type"))),
)
CAPACITIES = catalog_of(
    _m("Total Capacites", lambda c: F.count("*")),
    _m("Capacites Actives", lambda c: count_where(F.lower("state") == "active")),
)
REFRESHABLES = catalog_of(
    _m("Total Refreshables", lambda c: F.count("*")),
    _m("Refresh / Jour Moyen", lambda c: F.avg("refreshes_per_day")),
    _m("Echecs Refresh", lambda c: F.sum("refresh_failures")),
    _m("Taux Echec Refresh %", lambda c: ratio(F.sum("refresh_failures"), F.sum("refresh_count"))),
    _m("Duree Moyenne Refresh (s)", lambda c: F.avg("average_duration")),
)
REFRESH_HISTORY = catalog_of(
    _m("Snapshots Refresh", lambda c: F.count("*")),
    _m("Dernier Snapshot", lambda c: F.max("snapshot_time")),
)
ACTIVITIES = catalog_of(
    _m("Total Activites", lambda c: F.count("*")),
    _m("Utilisateurs Distincts", lambda c: distinct_with_null(F.lower("user_id"))),
    _m("Operations Distinctes", lambda c: distinct_with_null(F.col("operation"))),
    _m("Activites 7j", lambda c: count_where(_since(c, 7))),
    _m("Activites 30j", lambda c: count_where(_since(c, 30))),
    _m("Activites 90j", lambda c: count_where(_since(c, 90))),
)
CONTRACTS = catalog_of(
    _m("Nb Contrats Actifs", lambda c: count_where(F.lower(F.trim("status")) == "active")),
    _m("Total Prime Annuelle", lambda c: F.coalesce(F.sum("premium"), F.lit(0.0))),
)
