"""Insert-only cumulative archive of activity events.

An event id (compared ignoring case) enters the archive once, from the earliest
export run holding it, and is never replaced.  ``build_archive`` computes that in
one pass for a backfill; ``ArchiveStore`` applies it one export batch at a time
to a stored table, appending only new rows.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilo.functions.text import is_blank
from vigilo.operators.dedupe import pick_per_key

# The 15-field layout of the archive.
ARCHIVE_FIELDS = [
    "id", "creation_time", "operation", "user_id", "user_type", "user_agent", "activity", "item_name",
    "workspace_id", "workspace_name", "capacity_id", "object_id", "dataset_name", "report_name", "client_ip",
]


def first_per_id(events: DataFrame, run_col: str = "export_run", fields=None) -> DataFrame:
    """One row per non-blank id (ignoring case), taken from its earliest run, with all its fields."""
    valid = events.filter(~is_blank("id"))
    return pick_per_key(valid, [F.lower(F.col("id"))], [F.col(run_col)], fields or events.columns)


def apply_retention(df: DataFrame, ts_col: str, as_of, days: int) -> DataFrame:
    """Keep rows at or after ``as_of - days`` and rows whose time is unknown; ``days <= 0`` keeps all."""
    if days is None or days <= 0:
        return df
    cutoff = F.lit(str(as_of)).cast("timestamp") - F.make_interval(days=F.lit(days))
    return df.filter(F.col(ts_col).isNull() | (F.col(ts_col) >= cutoff))


def archive_rows(events: DataFrame, as_of="2026-12-01 00:00:00", retention_days: int = 0,
                 run_col: str = "export_run") -> DataFrame:
    """Every field of the archived events (the rows measures are computed on)."""
    return apply_retention(first_per_id(events, run_col), "creation_time", as_of, retention_days)


def build_archive(events: DataFrame, as_of="2026-12-01 00:00:00", retention_days: int = 0,
                  run_col: str = "export_run") -> DataFrame:
    """The archive after merging every run in order: equal to folding ``merge_batch`` over the runs."""
    return archive_rows(events, as_of, retention_days, run_col).select(*ARCHIVE_FIELDS)


def merge_batch(existing: DataFrame | None, batch: DataFrame, run_col: str = "export_run") -> DataFrame:
    """Rows of ``batch`` whose id is not yet archived (the rows to append), with all their fields
    and the ``__key`` (lower-cased id) they are stored under.

    Keeping every field lets measures read the stored archive directly, with column
    pruning, instead of rebuilding it from the landed events.
    """
    fresh = first_per_id(batch, run_col).withColumn(KEY, F.lower(F.col("id")))
    if existing is None:
        return fresh
    known = existing.select(KEY) if KEY in existing.columns else existing.select(F.lower(F.col("id")).alias(KEY))
    return fresh.join(known, KEY, "left_anti")


KEY = "__key"


@dataclass
class MergeReport:
    before: int
    added: int
    total: int


class ArchiveStore:
    """A stored archive: versioned tables, each with a marker once it is complete.

    Each version is a Parquet table bucketed and sorted by the lower-cased id, so the
    anti-join of an incoming batch against the archive reads one column and shuffles
    only the batch: the archive side is already partitioned by the join key.  Appends
    go to the current version.  Retention writes the kept rows to a new version and
    only then its marker, so the folder being read is never overwritten.
    Merging the same batch twice adds nothing.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        # At least as many buckets as shuffle partitions, so joins keep the archive's layout.
        shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
        self.buckets = buckets or max(64, shuffle)
        self._name = "archive_" + hashlib.sha1(self.path.encode()).hexdigest()[:16]

    def current_version(self) -> int | None:
        """The newest complete version; its marker also says how many buckets it has."""
        try:
            rows = self.spark.read.text(f"{self.path}/versions/*").collect()
        except Exception as exc:  # there are no markers before the first merge
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        if not rows:
            return None
        version, self.buckets = max(tuple(map(int, r[0].split())) for r in rows)
        return version

    def _set_version(self, version: int) -> None:
        """Every version has a marker of its own, so a write that stops never harms an older one."""
        self.spark.createDataFrame([(f"{version} {self.buckets}",)], "value string").coalesce(1).write.mode(
            "overwrite").text(f"{self.path}/versions/{version}")

    def _data(self, version: int) -> str:
        return f"{self.path}/v{version}"

    def _table(self, version: int) -> str:
        return f"{self._name}_v{version}"

    def _register(self, version: int) -> str:
        """Make the version's folder known to this session's catalog as a bucketed table."""
        name = self._table(version)
        if not self.spark.catalog.tableExists(name):
            schema = self.spark.read.parquet(self._data(version)).schema
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            self.spark.sql(f"CREATE TABLE `{name}` ({cols}) USING parquet CLUSTERED BY (`{KEY}`) "
                           f"SORTED BY (`{KEY}`) INTO {self.buckets} BUCKETS LOCATION '{self._data(version)}'")
        return name

    def _write(self, rows: DataFrame, version: int, mode: str) -> None:
        name = self._table(version)
        if mode == "append":
            self._register(version)
        (rows.repartition(self.buckets, KEY).write.mode(mode).format("parquet").option("path", self._data(version))
         .bucketBy(self.buckets, KEY).sortBy(KEY).saveAsTable(name))
        # The rows may come from another session (a stream's micro-batch): drop cached file listings.
        self.spark.catalog.refreshTable(name)

    def _stored(self) -> DataFrame | None:
        version = self.current_version()
        if version is None:
            return None
        name = self._register(version)
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def read(self) -> DataFrame | None:
        stored = self._stored()
        return None if stored is None else stored.drop(KEY)

    def merge(self, batch: DataFrame, run_col: str = "export_run") -> MergeReport:
        """Insert-only merge of one export batch; reports rows before, added and total."""
        version = self.current_version()
        existing = self._stored()
        before = existing.count() if existing is not None else 0
        new_rows = merge_batch(existing, batch, run_col)
        if version is None:
            version = 0
            self._write(new_rows, version, "overwrite")
            self._set_version(version)
        else:
            self._write(new_rows, version, "append")
        total = self.spark.table(self._table(version)).count()
        return MergeReport(before=before, added=total - before, total=total)

    def apply_retention(self, as_of, days: int) -> int:
        """Write the retained rows to a new version, then switch readers to it; returns rows kept."""
        version = self.current_version()
        if version is None or days <= 0:
            return 0 if version is None else self.read().count()
        kept = apply_retention(self._stored(), "creation_time", as_of, days)
        self._write(kept, version + 1, "overwrite")
        self._set_version(version + 1)
        return self.read().count()

    def compact(self) -> int:
        """Rewrite the current version as a new one with one sorted file per bucket, then switch to it.

        Appends add files to every bucket; compacting keeps scans and merges fast.  Returns the row count.
        """
        version = self.current_version()
        if version is None:
            return 0
        self._write(self._stored(), version + 1, "overwrite")
        self._set_version(version + 1)
        return self.read().count()
