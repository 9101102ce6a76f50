"""Capacity monitoring: workspace, item and capacity inventories, refreshables and their history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilo.functions.stats import count_where, distinct_with_null, ratio
from vigilo.operators.dedupe import pick_per_key
from vigilo.sources.files import read_optional
from vigilo.sources.pages import current_records
from vigilo.sources.tables import read_table

WORKSPACE_FIELDS = ["id", "name", "type", "state", "capacity_id"]
ITEM_FIELDS = ["id", "type", "name", "workspace_id", "state", "description"]
CAPACITY_FIELDS = ["id", "display_name", "sku", "state", "region", "admins"]

REFRESHABLE_FIELDS = [
    "id", "name", "kind", "start_time", "end_time", "refresh_count", "refresh_failures", "average_duration",
    "median_duration", "refreshes_per_day", "capacity_id", "capacity_name", "workspace_id", "workspace_name",
]


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_pages")


def workspaces_of(pages: DataFrame) -> DataFrame:
    return current_records(pages, "workspaces", "workspaces", WORKSPACE_FIELDS)


def items_of(pages: DataFrame) -> DataFrame:
    return current_records(pages, "items", "item_entities", ITEM_FIELDS)


def capacities_of(pages: DataFrame) -> DataFrame:
    caps = current_records(pages, "capacities", "capacities", CAPACITY_FIELDS)
    return caps.withColumn("admins", F.array_join("admins", ";"))


def workspaces_current(spark: SparkSession, root: str) -> DataFrame:
    return workspaces_of(_pages(spark, root))


def items_current(spark: SparkSession, root: str) -> DataFrame:
    return items_of(_pages(spark, root))


def capacities_current(spark: SparkSession, root: str) -> DataFrame:
    return capacities_of(_pages(spark, root))


def inventory_measures(workspaces: DataFrame, items: DataFrame, capacities: DataFrame) -> DataFrame:
    def active():
        return F.lower("state") == "active"

    w = workspaces.agg(F.count("*").alias("total_workspaces"), count_where(active()).alias("active_workspaces"))
    i = items.agg(F.count("*").alias("n"), distinct_with_null(F.col("type")).alias("t"))
    c = capacities.agg(F.count("*").alias("n"), count_where(active()).alias("a"))
    return w.select("total_workspaces", "active_workspaces", i.select("n").scalar().alias("total_items"),
                    i.select("t").scalar().alias("item_types"), c.select("n").scalar().alias("total_capacities"),
                    c.select("a").scalar().alias("active_capacities"))


def capacity_inventory_measures(spark: SparkSession, root: str) -> DataFrame:
    pages = _pages(spark, root)
    return inventory_measures(workspaces_of(pages), items_of(pages), capacities_of(pages))


def flatten_refreshables(snapshots: DataFrame) -> DataFrame:
    """Capacity and workspace lifted from their records; configuring users joined with ';'."""
    return snapshots.select(
        "snapshot_time", "id", "name", "kind", "start_time", "end_time", "refresh_count", "refresh_failures",
        "average_duration", "median_duration", "refreshes_per_day",
        F.col("capacity.id").alias("capacity_id"), F.col("capacity.display_name").alias("capacity_name"),
        F.col("group.id").alias("workspace_id"), F.col("group.name").alias("workspace_name"),
        F.array_join("configured_by", ";").alias("configured_by_id"))


def current_refreshables(snapshots: DataFrame) -> DataFrame:
    flat = flatten_refreshables(snapshots)
    return pick_per_key(flat, [F.col("id")], [F.col("snapshot_time")], REFRESHABLE_FIELDS + ["configured_by_id"],
                        latest=True)


def refreshables_flat(spark: SparkSession, root: str) -> DataFrame:
    return current_refreshables(read_table(spark, root, "refreshable_snapshots"))


def history_rows(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows in the history layout: run time first, configuring users dropped."""
    return flatten_refreshables(snapshots).select("snapshot_time", *REFRESHABLE_FIELDS)


def refreshable_history(spark: SparkSession, root: str) -> DataFrame:
    return history_rows(read_table(spark, root, "refreshable_snapshots"))


def append_snapshot(current: DataFrame, history_path: str, snapshot_time) -> int:
    """Stamp the current refreshables with one run time and append them to the history, keeping repeats.

    The history is created on the first run.  Returns the number of rows appended.
    """
    stamped = current.withColumn("snapshot_time", F.lit(str(snapshot_time)).cast("timestamp"))
    rows = stamped.select("snapshot_time", *REFRESHABLE_FIELDS)
    existing = read_optional(current.sparkSession, history_path, rows.schema)
    before = existing.count()
    rows.write.mode("append").parquet(history_path)
    return current.sparkSession.read.parquet(history_path).count() - before


def snapshot_delta(history: DataFrame, by: str = "capacity_id") -> DataFrame:
    """Counter sums at each group's last snapshot minus those at its first snapshot."""
    per_snap = history.groupBy(by, "snapshot_time").agg(
        F.sum("refresh_count").alias("rc"), F.sum("refresh_failures").alias("rf"))
    out = per_snap.groupBy(by).agg(
        F.min("snapshot_time").alias("first_snapshot"), F.max("snapshot_time").alias("last_snapshot"),
        (F.max_by("rc", "snapshot_time") - F.min_by("rc", "snapshot_time")).cast("bigint").alias(
            "refresh_count_delta"),
        (F.max_by("rf", "snapshot_time") - F.min_by("rf", "snapshot_time")).cast("bigint").alias("failures_delta"))
    return out


def refresh_snapshot_delta(spark: SparkSession, root: str, by: str = "capacity_id") -> DataFrame:
    return snapshot_delta(history_rows(read_table(spark, root, "refreshable_snapshots")), by)


def refresh_measures(current: DataFrame, history: DataFrame) -> DataFrame:
    c = current.agg(
        F.count("*").alias("total_refreshables"), F.avg("refreshes_per_day").alias("avg_refreshes_per_day"),
        F.sum("refresh_failures").alias("refresh_failures"), F.sum("refresh_count").alias("__rc"),
        F.avg("average_duration").alias("avg_duration_s"))
    h = history.agg(F.count("*").alias("n"), F.max("snapshot_time").alias("t"))
    return c.select(
        "total_refreshables", "avg_refreshes_per_day", "refresh_failures",
        ratio(F.col("refresh_failures"), F.col("__rc")).alias("failure_rate"), "avg_duration_s",
        h.select("n").scalar().alias("snapshot_rows"), h.select("t").scalar().alias("last_snapshot"))


def refreshable_measures(spark: SparkSession, root: str) -> DataFrame:
    snaps = read_table(spark, root, "refreshable_snapshots")
    return refresh_measures(current_refreshables(snaps), history_rows(snaps))


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _current_sql(resource: str, field: str) -> str:
    return f"""recs AS (SELECT unnest({field}, recursive := false) AS r, fetched_at, page_id FROM api_pages
              WHERE resource = '{resource}'),
cur AS (SELECT r FROM (SELECT r, row_number() OVER (PARTITION BY r.id ORDER BY fetched_at DESC, page_id DESC) AS rn
                       FROM recs WHERE r.id IS NOT NULL) WHERE rn = 1)"""


WORKSPACES_SQL = f"WITH {_current_sql('workspaces', 'workspaces')} SELECT r.id, r.name, r.type, r.state, r.capacity_id FROM cur"
ITEMS_SQL = (f"WITH {_current_sql('items', 'item_entities')} "
             "SELECT r.id, r.type, r.name, r.workspace_id, r.state, r.description FROM cur")
CAPACITIES_SQL = (f"WITH {_current_sql('capacities', 'capacities')} "
                  "SELECT r.id, r.display_name, r.sku, r.state, r.region, array_to_string(r.admins, ';') AS admins FROM cur")

_FLAT_SQL = """SELECT snapshot_time, id, name, kind, start_time, end_time, refresh_count, refresh_failures,
  average_duration, median_duration, refreshes_per_day, capacity.id AS capacity_id,
  capacity.display_name AS capacity_name, "group".id AS workspace_id, "group".name AS workspace_name,
  array_to_string(configured_by, ';') AS configured_by_id FROM refreshable_snapshots"""

REFRESHABLES_FLAT_SQL = f"""
SELECT * EXCLUDE (snapshot_time, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot_time DESC) AS rn FROM ({_FLAT_SQL})) WHERE rn = 1
"""

HISTORY_SQL = f"SELECT * EXCLUDE (configured_by_id) FROM ({_FLAT_SQL})"

SNAPSHOT_DELTA_SQL = f"""
WITH h AS ({HISTORY_SQL}),
s AS (SELECT capacity_id, snapshot_time, sum(refresh_count) AS rc, sum(refresh_failures) AS rf FROM h GROUP BY 1, 2),
b AS (SELECT capacity_id, min(snapshot_time) AS first_snapshot, max(snapshot_time) AS last_snapshot FROM s GROUP BY 1)
SELECT b.capacity_id, first_snapshot, last_snapshot, CAST(l.rc - f.rc AS BIGINT) AS refresh_count_delta,
  CAST(l.rf - f.rf AS BIGINT) AS failures_delta
FROM b JOIN s f ON f.capacity_id IS NOT DISTINCT FROM b.capacity_id AND f.snapshot_time = b.first_snapshot
JOIN s l ON l.capacity_id IS NOT DISTINCT FROM b.capacity_id AND l.snapshot_time = b.last_snapshot
"""

REFRESH_MEASURES_SQL = f"""
WITH c AS ({REFRESHABLES_FLAT_SQL}), h AS ({HISTORY_SQL})
SELECT count(*) AS total_refreshables, avg(refreshes_per_day) AS avg_refreshes_per_day,
  sum(refresh_failures) AS refresh_failures,
  CASE WHEN sum(refresh_count) <> 0 THEN sum(refresh_failures) / sum(refresh_count) END AS failure_rate,
  avg(average_duration) AS avg_duration_s, (SELECT count(*) FROM h) AS snapshot_rows,
  (SELECT max(snapshot_time) FROM h) AS last_snapshot
FROM c
"""


def publish_current(df: DataFrame, table_path: str, csv_path: str | None = None) -> None:
    """Overwrite a current-state table and, optionally, its CSV export."""
    df.write.mode("overwrite").parquet(table_path)
    if csv_path:
        from vigilo.sources.files import write_csv

        write_csv(spark_table(df, table_path), csv_path)


def spark_table(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.parquet(path)


def export_capacities(pages: DataFrame, table_path: str, csv_path: str, raw_json_path: str) -> None:
    """Current capacities as a table and CSV, and the raw capacity records (admins as arrays) as JSON."""
    from vigilo.sources.files import write_json

    publish_current(capacities_of(pages), table_path, csv_path)
    write_json(current_records(pages, "capacities", "capacities", CAPACITY_FIELDS), raw_json_path)

INVENTORY_MEASURES_SQL = f"""
WITH w AS ({WORKSPACES_SQL}), i AS ({ITEMS_SQL}), c AS ({CAPACITIES_SQL})
SELECT (SELECT count(*) FROM w) AS total_workspaces, (SELECT count_if(coalesce(lower(state) = 'active', false)) FROM w)
    AS active_workspaces,
  (SELECT count(*) FROM i) AS total_items, (SELECT count(DISTINCT type) + max((type IS NULL)::INT) FROM i) AS item_types,
  (SELECT count(*) FROM c) AS total_capacities,
  (SELECT count_if(coalesce(lower(state) = 'active', false)) FROM c) AS active_capacities
"""


# Reference SQL of each job, by job name.
REFERENCE_SQL = {
    "workspaces_current": WORKSPACES_SQL,
    "items_current": ITEMS_SQL,
    "capacities_current": CAPACITIES_SQL,
    "refreshables_flat": REFRESHABLES_FLAT_SQL,
    "refreshable_history": HISTORY_SQL,
    "refresh_snapshot_delta": SNAPSHOT_DELTA_SQL,
    "refreshable_measures": REFRESH_MEASURES_SQL,
    "capacity_inventory_measures": INVENTORY_MEASURES_SQL,
}
