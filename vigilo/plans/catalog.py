"""Report-server catalog audit and migration planning.

The input is an exported catalog table, one row per item, with nested policies,
data-source references and subscriptions.  Type names compare ignoring case.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilo.functions.stats import count_where
from vigilo.functions.text import percent_encode_uri, replace_literals
from vigilo.operators.dedupe import pick_per_key
from vigilo.sources.files import write_csv, write_json
from vigilo.sources.tables import read_table

AS_OF = "2026-12-01 00:00:00"

# Roles a freshly installed target report server knows.
DEFAULT_TARGET_ROLES = ("Browser", "Content Manager", "Publisher", "Report Builder", "My Reports")
DEFAULT_CONNECTION_REWRITES = ((".corp.example.com", ".cloud.example.net"),)
DEFAULT_RECIPIENT_REWRITES = (("@example.com", "@example.net"),)
RECIPIENT_PARAMETERS = ("TO", "CC", "BCC")


def _type_is(*names: str):
    return F.lower("type_name").isin(*[n.lower() for n in names])


def _size0(c: str):
    return F.when(F.col(c).isNull(), F.lit(0)).otherwise(F.size(c)).cast("int")


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalog_items")


def reports_of(catalog: DataFrame) -> DataFrame:
    return catalog.filter(_type_is("Report")).select(
        "item_id", "path", "name", "created_by", "creation_date", "modified_by", "modified_date", "size",
        _size0("data_source_refs").alias("data_source_refs"), _size0("subscriptions").alias("subscriptions"))


def catalog_inventory(spark: SparkSession, root: str) -> DataFrame:
    return reports_of(_catalog(spark, root))


def write_inventory(catalog: DataFrame, path: str) -> None:
    """Reports, folders, data sources with their definitions, and subscriptions with their report path."""
    write_csv(reports_of(catalog), f"{path}/reports")
    write_csv(catalog.filter(_type_is("Folder")).select("path", "name", "creation_date"), f"{path}/folders")
    write_csv(catalog.filter(_type_is("DataSource")).select(
        "path", "name", "extension", "connect_string", "credential_retrieval", "windows_credentials",
        "impersonate_user", "credential_user_name"), f"{path}/datasources")
    subs = catalog.filter(_type_is("Report")).select(F.col("path").alias("report_path"),
                                                     F.explode("subscriptions").alias("s"))
    write_csv(subs.select("report_path", "s.subscription_id", "s.owner", "s.description", "s.status",
                          "s.last_executed", "s.event_type", "s.is_data_driven", "s.modified_by",
                          "s.modified_date"), f"{path}/subscriptions")


def permissions_of(catalog: DataFrame) -> DataFrame:
    """One row per item, policy and role."""
    pol = catalog.select("path", "type_name", "inherit_parent", F.explode("policies").alias("p"))
    return pol.select("path", "type_name", F.col("p.group_user_name").alias("group_user_name"),
                      F.explode("p.roles").alias("role"), "inherit_parent")


def flatten_permissions(spark: SparkSession, root: str) -> DataFrame:
    return permissions_of(_catalog(spark, root))


def access_review(catalog: DataFrame) -> DataFrame:
    """Who may use each report in which role, with permissions inherited from the nearest folder that has its own.

    Paths compare ignoring case, and folders missing from the catalog are skipped. ``granted_at`` is the path that the
    permission comes from. An item's ancestors are listed and looked up, so no join compares paths by their beginnings.
    """
    path = F.lower("path")
    own = ~F.coalesce(F.col("inherit_parent"), F.lit(True))
    policies = catalog.filter(own).select(path.alias("granted_at"), "policies").distinct()
    reports = catalog.filter(_type_is("Report", "LinkedReport"))
    parts = F.split(path, "/")
    above = F.when(path != "/", F.transform(F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))), lambda k: F.struct(
        k.alias("depth"), F.when(k < F.size(parts), F.array_join(F.slice(parts, 1, k), "/")).otherwise(F.lit("")).alias("at"))))
    folders = catalog.filter(own).select(path.alias("at")).distinct()
    nearest = (reports.filter(~own).select("item_id", "path", F.explode(above).alias("a"))
               .select("item_id", "path", "a.depth", F.when(F.col("a.at") == "", F.lit("/")).otherwise(F.col("a.at")).alias("at"))
               .join(folders, "at", "left_semi").groupBy("item_id", "path").agg(F.max_by("at", "depth").alias("granted_at")))
    granted = nearest.join(policies, "granted_at").select("item_id", "path", "granted_at", "policies").unionByName(
        reports.filter(own).select("item_id", "path", path.alias("granted_at"), "policies"))
    rows = granted.select("item_id", "path", "granted_at", F.explode("policies").alias("p")).select(
        "item_id", "path", F.lower("p.group_user_name").alias("principal"), F.explode("p.roles").alias("role"), "granted_at")
    return rows.filter("principal IS NOT NULL AND role IS NOT NULL").distinct()


def catalog_access_review(spark: SparkSession, root: str) -> DataFrame:
    return access_review(_catalog(spark, root))


def nest(rows: DataFrame) -> DataFrame:
    """The nested policy form: per path, one element per principal with its sorted distinct roles."""
    per_principal = rows.groupBy("path", "type_name", "inherit_parent", "group_user_name").agg(
        F.array_sort(F.collect_set("role")).alias("roles"))
    return per_principal.groupBy("path", "type_name", "inherit_parent").agg(
        F.array_sort(F.collect_list(F.struct("group_user_name", "roles"))).alias("policies"))


def nest_permissions(spark: SparkSession, root: str) -> DataFrame:
    return nest(permissions_of(_catalog(spark, root)))


def write_nested(rows: DataFrame, path: str) -> None:
    write_json(nest(rows), path)


def summary(catalog: DataFrame) -> DataFrame:
    report = _type_is("Report")
    roles = F.aggregate(F.coalesce(F.col("policies"), F.array()), F.lit(0).cast("bigint"),
                        lambda acc, p: acc + F.coalesce(F.size(p["roles"]), F.lit(0)))
    return catalog.agg(
        count_where(_type_is("Folder")).alias("folder_count"), count_where(report).alias("report_count"),
        count_where(_type_is("DataSource")).alias("data_source_count"),
        F.coalesce(F.sum(F.when(report, _size0("subscriptions"))), F.lit(0)).cast("bigint").alias(
            "subscription_count"),
        F.coalesce(F.sum(roles), F.lit(0)).cast("bigint").alias("permission_count"),
        F.coalesce(F.sum(F.when(report, F.col("size"))), F.lit(0)).cast("bigint").alias("total_report_bytes"))


def catalog_summary(spark: SparkSession, root: str) -> DataFrame:
    return summary(_catalog(spark, root))


def write_summary(catalog: DataFrame, path: str, audit_time) -> None:
    write_json(summary(catalog).withColumn("audit_time", F.lit(str(audit_time)).cast("timestamp")), path)


def subscriptions_per_report(spark: SparkSession, root: str) -> DataFrame:
    cat = _catalog(spark, root).filter(F.col("type") == 2)
    with_id = F.filter(F.coalesce(F.col("subscriptions"), F.array()), lambda s: s["subscription_id"].isNotNull())
    return cat.select("item_id", "path", F.size(with_id).cast("bigint").alias("subs")).orderBy(
        F.desc("subs"), F.asc("path"))


def subscriptions_of(catalog: DataFrame) -> DataFrame:
    return catalog.select("path", F.explode("subscriptions").alias("s")).select("path", "s.*")


def failed_subscriptions_of(catalog: DataFrame, as_of=AS_OF) -> DataFrame:
    lo = F.lit(str(as_of)).cast("timestamp") - F.make_interval(days=F.lit(1))
    subs = subscriptions_of(catalog)
    st = F.lower("status")
    kept = subs.filter((F.col("last_executed") > lo) & F.col("status").isNotNull()
                       & ~st.startswith("mail sent to") & ~st.startswith("file written"))
    return kept.select("subscription_id", "description", "status", "last_executed", "path")


def failed_subscriptions(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return failed_subscriptions_of(_catalog(spark, root), as_of)


def permission_plan(rows: DataFrame, target_roles: Sequence[str] = DEFAULT_TARGET_ROLES) -> DataFrame:
    explicit = rows.filter(~F.coalesce(F.col("inherit_parent"), F.lit(False)))
    known = [r.strip().lower() for r in target_roles]
    distinct = explicit.select("path", "group_user_name", "role").distinct()
    return distinct.withColumn("action", F.when(F.lower(F.trim("role")).isin(*known), F.lit("apply"))
                               .otherwise(F.lit("missing_role")))


def permission_migration_plan(spark: SparkSession, root: str,
                              target_roles: Sequence[str] = DEFAULT_TARGET_ROLES) -> DataFrame:
    return permission_plan(permissions_of(_catalog(spark, root)), target_roles)


def datasource_plan(catalog: DataFrame, rewrites=DEFAULT_CONNECTION_REWRITES,
                    target_paths: DataFrame | Sequence[str] = ()) -> DataFrame:
    """Rewritten connection strings, create or update, parent folder check, stored-credential flag.

    ``target_paths`` is a list of paths or a one-column DataFrame of paths existing on the target.
    """
    spark = catalog.sparkSession
    if not isinstance(target_paths, DataFrame):
        target_paths = spark.createDataFrame([(p,) for p in target_paths], "path string")
    targets = target_paths.toDF("path").distinct()
    ds = catalog.filter(_type_is("DataSource"))
    parent = F.regexp_extract("path", "^(.*)/[^/]*$", 1)
    ds = ds.select("item_id", "path", replace_literals("connect_string", list(rewrites)).alias("new_connect_string"),
                   F.when(parent == "", F.lit("/")).otherwise(parent).alias("parent_folder"),
                   F.coalesce(F.lower("credential_retrieval") == "store", F.lit(False)).alias("needs_password"))
    on_target = targets.select(F.col("path").alias("__t"), F.lit(True).alias("__hit"))
    out = ds.join(on_target, ds["path"] == on_target["__t"], "left").drop("__t")
    out = out.withColumn("action", F.when(F.col("__hit"), F.lit("update")).otherwise(F.lit("create"))).drop("__hit")
    parents = targets.select(F.col("path").alias("__p"), F.lit(True).alias("__phit"))
    out = out.join(parents, out["parent_folder"] == parents["__p"], "left").drop("__p")
    return out.select("item_id", "path", "new_connect_string", "parent_folder", "action",
                      ((F.col("parent_folder") == "/") | F.coalesce(F.col("__phit"), F.lit(False))).alias(
                          "parent_exists"), "needs_password")


def datasource_migration_plan(spark: SparkSession, root: str, rewrites=DEFAULT_CONNECTION_REWRITES,
                              target_paths: Sequence[str] = ()) -> DataFrame:
    return datasource_plan(_catalog(spark, root), rewrites, target_paths)


def reference_check(catalog: DataFrame) -> DataFrame:
    sources = catalog.filter(_type_is("DataSource")).select(F.lower("path").alias("__k")).distinct().withColumn(
        "__ok", F.lit(True))
    refs = catalog.filter(_type_is("Report", "LinkedReport")).select(
        F.col("path").alias("report_path"), F.explode("data_source_refs").alias("data_source_path"))
    refs = refs.filter(F.col("data_source_path").isNotNull()).distinct()
    out = refs.join(sources, F.lower(refs["data_source_path"]) == sources["__k"], "left")
    return out.select("report_path", "data_source_path",
                      F.when(F.col("__ok"), F.lit("ok")).otherwise(F.lit("dangling")).alias("status"))


def report_reference_check(spark: SparkSession, root: str) -> DataFrame:
    return reference_check(_catalog(spark, root))


def recipient_remap(catalog: DataFrame, rewrites=DEFAULT_RECIPIENT_REWRITES) -> DataFrame:
    subs = subscriptions_of(catalog.filter(_type_is("Report")))
    params = subs.select("path", "subscription_id", F.posexplode("parameter_values").alias("pos", "p"))
    kept = params.filter(F.upper("p.name").isin(*RECIPIENT_PARAMETERS))
    return kept.select("path", "subscription_id", (F.col("pos") + 1).cast("int").alias("position"),
                       F.col("p.name").alias("name"), F.col("p.value").alias("value"),
                       replace_literals(F.col("p.value"), list(rewrites), ignore_case=True).alias("new_value"))


def subscription_recipient_remap(spark: SparkSession, root: str, rewrites=DEFAULT_RECIPIENT_REWRITES) -> DataFrame:
    return recipient_remap(_catalog(spark, root), rewrites)


def render_requests(catalog: DataFrame, base: str = "https://reports.example.com/ReportServer",
                    fmt: str = "PDF") -> DataFrame:
    base = base.rstrip("/")
    reports = catalog.filter(_type_is("Report"))
    url = F.concat(F.lit(base + "?"), percent_encode_uri("path"),
                   F.lit(f"&rs:Format={fmt}&rs:Command=Render"))
    name = F.concat(F.replace(F.regexp_replace("path", "^/+", ""), F.lit("/"), F.lit("_")), F.lit("." + fmt))
    return reports.select("item_id", "path", url.alias("url"), name.alias("file_name"))


def render_test_requests(spark: SparkSession, root: str, base: str = "https://reports.example.com/ReportServer",
                         fmt: str = "PDF") -> DataFrame:
    return render_requests(_catalog(spark, root), base, fmt)


def test_url(path: str, fmt: str, parameters: str, base: str = "https://reports.example.com/ReportServer") -> Column:
    """The address that renders a report in a format with parameters, given as ``name=value`` pairs separated by ``;``.

    Names and values are escaped, so an ``&`` in a value stays part of it. Pairs without a name or ``=`` are left out; an
    empty format is PDF.
    """
    def escaped(c: Column) -> Column:
        return F.replace(F.url_encode(c), F.lit("+"), F.lit("%20"))

    pairs = F.filter(F.split(F.coalesce(F.col(parameters), F.lit("")), ";"), lambda p: p.rlike("^[^=]*[^=\\s][^=]*="))
    listed = F.transform(pairs, lambda p: F.concat(F.lit("&"), escaped(F.trim(F.substring_index(p, "=", 1))), F.lit("="),
                                                   escaped(F.regexp_replace(p, "^[^=]*=", ""))))
    kind = F.when(F.trim(fmt) != "", F.trim(fmt)).otherwise(F.lit("PDF"))
    return F.concat(F.lit(base.rstrip("/") + "?"), percent_encode_uri(path), F.lit("&rs:Format="), kind, F.lit("&rs:Command=Render"),
                    F.array_join(listed, ""))


def latest_renders(checks: DataFrame) -> DataFrame:
    """The last recorded render test of each report, with the address it used."""
    tests = checks.filter("kind = 'render'").withColumn("path", F.col("target"))
    cols = ["path", "http_status", "duration_ms", "size_bytes", "error", "format", "parameters"]
    last = pick_per_key(tests, ["path"], ["checked_at", "check_id"], cols, latest=True)
    return last.withColumn("tested_url", test_url("path", "format", "parameters")).drop("format", "parameters")


def render_test_results(spark: SparkSession, root: str) -> DataFrame:
    """Whether each report rendered in its last recorded test, with the numbers of both outcomes."""
    responses = latest_renders(read_table(spark, root, "web_checks"))
    results = render_results(render_requests(_catalog(spark, root)), responses.drop("tested_url"))
    return with_counts(results.join(responses.select("path", "tested_url"), "path", "left"))


def render_results(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Mark each render OK or KO: KO when the request failed, returned an error status or empty output.

    ``responses`` has path, http_status, duration_ms, size_bytes and error, one row per attempted render;
    a request without a response is KO.
    """
    joined = requests.join(responses, "path", "left")
    ko = (F.col("http_status").isNull() | (F.col("http_status") >= 400) | F.col("error").isNotNull()
          | (F.coalesce(F.col("size_bytes"), F.lit(0)) <= 0))
    return joined.select("item_id", "path", "file_name", "http_status", "duration_ms", "size_bytes", "error",
                         F.when(ko, F.lit("KO")).otherwise(F.lit("OK")).alias("status"))


def render_counts(results: DataFrame) -> DataFrame:
    return results.agg(count_where(F.col("status") == "OK").alias("ok"),
                       count_where(F.col("status") == "KO").alias("ko"))


def with_counts(results: DataFrame) -> DataFrame:
    """The results with the numbers of OK and KO renders on every row."""
    return results.crossJoin(F.broadcast(render_counts(results).toDF("ok_count", "ko_count")))


def reconcile(source: DataFrame, target: DataFrame, key: str = "path",
              compare: Sequence[str] = ("type_name", "name", "size", "modified_date")) -> DataFrame:
    """Counts per item type on both sides, and the items missing on one side or differing.

    Rows: check 'count' (one per type, status match/mismatch) and check 'item' (status
    missing_in_target, missing_in_source or changed, with all differing columns).
    """
    s_counts = source.groupBy(F.lower("type_name").alias("type")).agg(F.count("*").alias("source_count"))
    t_counts = target.groupBy(F.lower("type_name").alias("type")).agg(F.count("*").alias("target_count"))
    counts = s_counts.join(t_counts, "type", "full").select(
        F.lit("count").alias("check"), "type", F.lit(None).cast("string").alias(key),
        F.coalesce("source_count", F.lit(0)).alias("source_count"),
        F.coalesce("target_count", F.lit(0)).alias("target_count"))
    counts = counts.withColumn("status", F.when(F.col("source_count") == F.col("target_count"), F.lit("match"))
                               .otherwise(F.lit("mismatch"))).withColumn("detail", F.lit(None).cast("string"))
    s = source.select(F.col(key).alias("__k"), F.struct(*compare).alias("s"), F.lower("type_name").alias("st"))
    t = target.select(F.col(key).alias("__k"), F.struct(*compare).alias("t"), F.lower("type_name").alias("tt"))
    both = s.join(t, "__k", "full")
    different = F.concat_ws(",", *[F.when(~F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}")), F.lit(c)) for c in compare])
    status = (F.when(F.col("t").isNull(), F.lit("missing_in_target"))
              .when(F.col("s").isNull(), F.lit("missing_in_source"))
              .when(different != "", F.lit("changed")))
    items = both.select(F.lit("item").alias("check"), F.coalesce("st", "tt").alias("type"),
                        F.col("__k").alias(key), F.lit(None).cast("bigint").alias("source_count"),
                        F.lit(None).cast("bigint").alias("target_count"), status.alias("status"),
                        F.when(F.col("s").isNotNull() & F.col("t").isNotNull(), different).alias("detail"))
    return counts.unionByName(items.filter(F.col("status").isNotNull()))


MIGRATED = ("type_name", "name", "size", "description", "data_source_refs", "permissions", "subscriptions")


def comparable(catalog: DataFrame) -> DataFrame:
    """Items with permissions and subscriptions in a form that doesn't depend on their order, ids or last runs."""
    none = F.array()
    permissions = F.array_sort(F.array_distinct(F.flatten(F.transform(F.coalesce("policies", none), lambda p: F.transform(
        F.coalesce(p["roles"], none), lambda role: F.concat_ws(": ", F.lower(p["group_user_name"]), role))))))
    subscriptions = F.array_sort(F.transform(F.coalesce("subscriptions", none), lambda s: F.to_json(F.struct(*[
        s[c].alias(c) for c in ("owner", "description", "event_type", "is_data_driven", "delivery_extension", "parameter_values")]))))
    return catalog.withColumns({"permissions": permissions, "subscriptions": subscriptions})


def catalog_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """What the migration to the new report server lost, added or changed. Items get new ids and dates there."""
    return reconcile(comparable(_catalog(spark, root)), comparable(read_table(spark, root, "target_catalog_items")), compare=MIGRATED)


def readiness(source: DataFrame, target: DataFrame, checks: DataFrame) -> DataFrame:
    """Per report path of the old server, what the new one has of it, and whether users can switch.

    ``render_ok`` is null for a report that was never tested; such a report isn't ready.
    """
    paths = source.filter(_type_is("Report", "LinkedReport")).select("path").distinct()
    sources = target.filter(_type_is("DataSource")).select(F.lower("path").alias("ref"), F.lit(1).alias("found")).distinct()
    copies = target.filter(_type_is("Report", "LinkedReport"))
    refs = copies.select("path", F.explode_outer("data_source_refs").alias("ref")).withColumn("ref", F.lower("ref"))
    copied = refs.join(sources, "ref", "left").groupBy("path").agg(
        F.lit(True).alias("copied"), F.bool_and(F.col("ref").isNull() | F.col("found").isNotNull()).alias("sources_present"))
    changed = reconcile(comparable(source), comparable(target), compare=MIGRATED).filter("status = 'changed'").groupBy("path").agg(
        *[F.bool_or(F.array_contains(F.split("detail", ","), c)).alias(f"other_{c}") for c in ("permissions", "subscriptions")])
    tested = render_results(paths.withColumn("item_id", F.lit("")).withColumn("file_name", F.lit("")), latest_renders(checks))
    tests = tested.select("path", (F.col("status") == "OK").alias("render_ok")).join(latest_renders(checks).select("path"), "path", "left_semi")
    no = F.lit(False)
    rows = paths.join(copied, "path", "left").join(changed, "path", "left").join(tests, "path", "left")
    rows = rows.select(
        "path", F.coalesce("copied", no).alias("copied"), F.coalesce("sources_present", no).alias("sources_present"),
        *[(F.coalesce("copied", no) & ~F.coalesce(f"other_{c}", no)).alias(f"{c}_kept") for c in ("permissions", "subscriptions")], "render_ok")
    return rows.withColumn("ready", F.col("copied") & F.col("sources_present") & F.col("permissions_kept") & F.col("subscriptions_kept")
                           & F.coalesce("render_ok", no))


def migration_readiness(spark: SparkSession, root: str) -> DataFrame:
    return readiness(_catalog(spark, root), read_table(spark, root, "target_catalog_items"), read_table(spark, root, "web_checks"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CATALOG_INVENTORY_SQL = """
SELECT item_id, path, name, created_by, creation_date, modified_by, modified_date, size,
  CAST(coalesce(len(data_source_refs), 0) AS INT) AS data_source_refs,
  CAST(coalesce(len(subscriptions), 0) AS INT) AS subscriptions
FROM catalog_items WHERE lower(type_name) = 'report'
"""

_FLAT_PERMISSIONS_SQL = """
SELECT path, type_name, p.group_user_name AS group_user_name, unnest(p.roles) AS role, inherit_parent
FROM (SELECT path, type_name, inherit_parent, unnest(policies) AS p FROM catalog_items)
"""

FLATTEN_PERMISSIONS_SQL = _FLAT_PERMISSIONS_SQL

CATALOG_SUMMARY_SQL = f"""
SELECT count_if(lower(type_name) = 'folder') AS folder_count, count_if(lower(type_name) = 'report') AS report_count,
  count_if(lower(type_name) = 'datasource') AS data_source_count,
  CAST(coalesce(sum(CASE WHEN lower(type_name) = 'report' THEN coalesce(len(subscriptions), 0) END), 0) AS BIGINT)
    AS subscription_count,
  (SELECT count(*) FROM ({_FLAT_PERMISSIONS_SQL})) AS permission_count,
  CAST(coalesce(sum(CASE WHEN lower(type_name) = 'report' THEN size END), 0) AS BIGINT) AS total_report_bytes
FROM catalog_items
"""

SUBSCRIPTIONS_PER_REPORT_SQL = """
SELECT item_id, path,
  CAST(coalesce(len(list_filter(subscriptions, lambda s: s.subscription_id IS NOT NULL)), 0) AS BIGINT) AS subs
FROM catalog_items WHERE type = 2
"""

FAILED_SUBSCRIPTIONS_SQL = """
SELECT s.subscription_id, s.description, s.status, s.last_executed, path
FROM (SELECT path, unnest(subscriptions) AS s FROM catalog_items)
WHERE s.last_executed > TIMESTAMPTZ '2026-11-30 00:00:00+00' AND s.status IS NOT NULL
  AND NOT starts_with(lower(s.status), 'mail sent to') AND NOT starts_with(lower(s.status), 'file written')
"""

PERMISSION_PLAN_SQL = f"""
SELECT DISTINCT path, group_user_name, role,
  CASE WHEN lower(trim(role)) IN ('browser', 'content manager', 'publisher', 'report builder', 'my reports')
       THEN 'apply' ELSE 'missing_role' END AS action
FROM ({_FLAT_PERMISSIONS_SQL}) WHERE NOT coalesce(inherit_parent, false)
"""

REFERENCE_CHECK_SQL = """
WITH ds AS (SELECT DISTINCT lower(path) AS k FROM catalog_items WHERE lower(type_name) = 'datasource'),
refs AS (SELECT DISTINCT path AS report_path, ref AS data_source_path FROM (
  SELECT path, unnest(data_source_refs) AS ref FROM catalog_items WHERE lower(type_name) IN ('report', 'linkedreport'))
  WHERE ref IS NOT NULL)
SELECT report_path, data_source_path, CASE WHEN ds.k IS NOT NULL THEN 'ok' ELSE 'dangling' END AS status
FROM refs LEFT JOIN ds ON lower(refs.data_source_path) = ds.k
"""

DATASOURCE_PLAN_SQL = """
SELECT item_id, path, replace(connect_string, '.corp.example.com', '.cloud.example.net') AS new_connect_string,
  CASE WHEN regexp_extract(path, '^(.*)/[^/]*$', 1) = '' THEN '/' ELSE regexp_extract(path, '^(.*)/[^/]*$', 1) END
    AS parent_folder,
  'create' AS action,
  (CASE WHEN regexp_extract(path, '^(.*)/[^/]*$', 1) = '' THEN '/' ELSE regexp_extract(path, '^(.*)/[^/]*$', 1) END)
    = '/' AS parent_exists,
  coalesce(lower(credential_retrieval) = 'store', false) AS needs_password
FROM catalog_items WHERE lower(type_name) = 'datasource'
"""


RECIPIENT_REMAP_SQL = """
WITH s AS (SELECT path, unnest(subscriptions) AS s FROM catalog_items WHERE lower(type_name) = 'report'),
p AS (SELECT path, s.subscription_id AS subscription_id, unnest(s.parameter_values) AS p,
             unnest(generate_series(1, len(s.parameter_values))) AS position FROM s)
SELECT path, subscription_id, CAST(position AS INT) AS position, p.name AS name, p.value AS value,
  regexp_replace(p.value, '@example\\.com', '@example.net', 'gi') AS new_value
FROM p WHERE upper(p.name) IN ('TO', 'CC', 'BCC')
"""


ACCESS_REVIEW_SQL = """
WITH r AS (SELECT item_id, path, lower(path) AS p, policies, inherit_parent FROM catalog_items
           WHERE lower(type_name) IN ('report', 'linkedreport')),
own AS (SELECT lower(path) AS folder, policies FROM catalog_items WHERE NOT inherit_parent),
inherited AS (SELECT item_id, path, folder, own.policies, rank() OVER (PARTITION BY item_id ORDER BY length(folder) DESC) AS k
  FROM r JOIN own ON r.p <> own.folder AND (own.folder = '/' OR starts_with(r.p, own.folder || '/'))
  WHERE r.inherit_parent IS DISTINCT FROM false),
g AS (SELECT item_id, path, folder, unnest(policies) AS y FROM inherited WHERE k = 1
      UNION ALL SELECT item_id, path, p, unnest(policies) FROM r WHERE NOT inherit_parent)
SELECT DISTINCT item_id, path, lower(principal) AS principal, role, folder AS granted_at
FROM (SELECT item_id, path, folder, y.group_user_name AS principal, unnest(y.roles) AS role FROM g)
WHERE principal IS NOT NULL AND role IS NOT NULL
"""

# Reference SQL of each job, by job name.
REFERENCE_SQL = {
    "catalog_inventory": CATALOG_INVENTORY_SQL,
    "flatten_permissions": _FLAT_PERMISSIONS_SQL,
    "catalog_summary": CATALOG_SUMMARY_SQL,
    "catalog_access_review": ACCESS_REVIEW_SQL,
    "subscriptions_per_report": SUBSCRIPTIONS_PER_REPORT_SQL,
    "failed_subscriptions": FAILED_SUBSCRIPTIONS_SQL,
    "permission_migration_plan": PERMISSION_PLAN_SQL,
    "report_reference_check": REFERENCE_CHECK_SQL,
    "datasource_migration_plan": DATASOURCE_PLAN_SQL,
    "subscription_recipient_remap": RECIPIENT_REMAP_SQL,
}
