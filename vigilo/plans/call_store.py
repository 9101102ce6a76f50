"""Stored API calls and daily figures that are kept up to date while calls arrive late.

A batch changes few days. Only those are written anew, as a new version of the day, and a log names the current
version of every day. The log entry is written last, in one file: a load that stops before it leaves the store as it
was and can simply run again. One load may run at a time.

Daily figures are kept per day of the call and day of arrival, with mergeable sketches for users and durations, so the
figures as known on any day come from a few small rows.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilo.functions.stats import count_where
from vigilo.functions.text import DEFAULT_API_HOST
from vigilo.operators.dedupe import pick_per_key
from vigilo.plans.api_calls import RAW_FIELDS, SILVER_FIELDS, append_bronze, bronze_rows, silver_columns
from vigilo.session import run_dir
from vigilo.sources.files import read_optional
from vigilo.sources.tables import read_table

LOG = "number int, arrival_date date, call_date date, version string"
FIGURES = """call_date date, arrival_date date, calls bigint, errors bigint, users binary, timed bigint, durations binary,
    version string"""
CHANGED = ["user_id", "request_method", "response_status_code", "duration_ms"]  # landed fields that clean calls hold in another form
USERS_LG_K = 12  # 1.6 % standard error of the distinct users
DURATIONS_K = 800  # below 0.5 % error in rank


def as_landed(calls: DataFrame) -> DataFrame:
    """Stored clean calls as the log rows that they were made from."""
    names = {"request_id": "call_id", "time_generated": "call_time", "ingested_at": "arrived_at"}
    return calls.select(*[F.col(f"landed.{c}" if c in CHANGED else names.get(c, c)).alias(c) for c in RAW_FIELDS])


class CallStore:
    """Raw calls, clean calls and daily figures below one folder."""

    def __init__(self, spark: SparkSession, path: str, api_host: str = DEFAULT_API_HOST):
        self.spark, self.path, self.api_host = spark, path.rstrip("/"), api_host

    def _log(self) -> DataFrame:
        return read_optional(self.spark, f"{self.path}/log", LOG)

    def versions(self) -> dict[date, str]:
        """The current version of every day that has calls."""
        newest = self._log().where("call_date IS NOT NULL").groupBy("call_date").agg(
            F.max_by(F.struct("version"), "number").alias("v"))
        return {r["call_date"]: r["v"]["version"] for r in newest.collect() if r["v"]["version"]}

    def arrivals(self) -> set[date]:
        """The arrival days loaded so far."""
        return {r[0] for r in self._log().where("arrival_date IS NOT NULL").select("arrival_date").distinct().collect()}

    def _calls(self, days: dict[date, str]) -> DataFrame | None:
        paths = [f"{self.path}/calls/version={version}/call_date={day}" for day, version in sorted(days.items())]
        return self.spark.read.option("basePath", f"{self.path}/calls").parquet(*paths) if paths else None

    def calls(self) -> DataFrame | None:
        """The clean calls, one row per call id; None before the first load."""
        calls = self._calls(self.versions())
        return None if calls is None else calls.select(*SILVER_FIELDS)

    def load(self, raw: DataFrame, name: str) -> list[date]:
        """Add a batch of landed calls and return the days written anew.

        Batches may come in any order and more than once. Of the copies of a call the earliest arrival counts, so an
        older copy that is loaded later replaces the stored one, also on another day. To find such copies, the ids
        of all stored calls are read, but no other column of the days that stay as they are.
        """
        raw = raw.select(*RAW_FIELDS)
        append_bronze(bronze_rows(raw), f"{self.path}/raw", name)
        versions = self.versions()
        touched = raw.select(F.to_date("time_generated").alias("call_date"))
        if versions:
            ids = raw.select(F.col("request_id").alias("call_id"))
            touched = touched.union(self._calls(versions).join(ids, "call_id", "left_semi").select("call_date"))
        days = sorted(r[0] for r in touched.distinct().collect())
        stored = self._calls({d: versions[d] for d in days if d in versions})
        copies = raw if stored is None else raw.unionByName(as_landed(stored))
        version = uuid.uuid4().hex
        self._write_calls(copies, version)
        written = self._write_figures(version)
        self._record(raw, {d: version if d in written else None for d in days})
        return days

    def _write_calls(self, copies: DataFrame, version: str) -> None:
        first = pick_per_key(copies, ["request_id"], ["ingested_at"], RAW_FIELDS)
        calls = silver_columns(first, self.api_host, F.col("ingested_at").alias("arrived_at"), F.struct(*CHANGED).alias("landed"))
        calls.hint("rebalance", F.col("call_date")).write.partitionBy("call_date").parquet(f"{self.path}/calls/version={version}")

    def _write_figures(self, version: str) -> set[date]:
        calls = self.spark.read.parquet(f"{self.path}/calls/version={version}")
        out = f"{self.path}/figures/version={version}"
        (calls.groupBy("call_date", F.to_date("arrived_at").alias("arrival_date"))
         .agg(F.count("*").alias("calls"), count_where(F.col("is_error")).alias("errors"),
              F.hll_sketch_agg("user_id", USERS_LG_K).alias("users"), F.count("duration_ms").alias("timed"),
              F.kll_sketch_agg_bigint("duration_ms", DURATIONS_K).alias("durations"))
         .coalesce(1).write.parquet(out))
        return {r[0] for r in self.spark.read.parquet(out).select("call_date").distinct().collect()}

    def _record(self, raw: DataFrame, days: dict[date, str | None]) -> None:
        number = (self._log().agg(F.max("number")).first()[0] or 0) + 1
        arrived = [r[0] for r in raw.select(F.to_date("ingested_at")).distinct().collect()]
        rows = [(number, a, None, None) for a in arrived] + [(number, None, d, v) for d, v in days.items()]
        self.spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def catch_up(self, raw: DataFrame, single_days: int = 2) -> None:
        """Load the arrival days that are not in the store yet: the last ones day by day, all earlier ones together."""
        arrival = F.to_date("ingested_at")
        pending = sorted({r[0] for r in raw.select(arrival).distinct().collect()} - self.arrivals())
        cut = max(len(pending) - single_days, 0)
        for days in [pending[:cut], *([d] for d in pending[cut:])]:
            if days:
                self.load(raw.where(arrival.isin(days)), f"{days[0]}_{days[-1]}")

    def restatements(self) -> DataFrame:
        """What was known of each day of calls whenever calls of that day arrived.

        `new_calls` arrived on `arrival_date`; the other figures cover all calls of `call_date` that had arrived by then.
        """
        versions = self.spark.createDataFrame(list(self.versions().items()), "call_date date, version string")
        figures = read_optional(self.spark, f"{self.path}/figures", FIGURES)
        so_far = Window.partitionBy("call_date").orderBy("arrival_date").rowsBetween(Window.unboundedPreceding, 0)
        known = figures.join(versions, ["call_date", "version"]).select(
            "arrival_date", "call_date", F.col("calls").alias("new_calls"), F.sum("calls").over(so_far).alias("total_calls"),
            F.sum("errors").over(so_far).alias("error_calls"), F.hll_union_agg("users").over(so_far).alias("users"),
            F.sum("timed").over(so_far).alias("timed"), F.kll_merge_agg_bigint("durations").over(so_far).alias("durations"))
        return known.select(
            "arrival_date", "call_date", "new_calls", "total_calls", "error_calls",
            F.hll_sketch_estimate("users").alias("distinct_users"),
            F.when(F.col("timed") > 0, F.kll_sketch_get_quantile_bigint("durations", F.lit(0.95))).alias("p95_duration_ms"))


def api_calls_daily_restatement(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """How each arrival day changed the daily figures of earlier days.

    With `path`, the store there is brought up to date first; without, a new one is built in the shared folder.
    """
    store = CallStore(spark, path or run_dir(spark, "call_store"))
    store.catch_up(read_table(spark, root, "api_calls"))
    return store.restatements()
