"""Silver and gold API calls on the call stream.

Silver: each micro-batch keeps the earliest arrival of every request id, drops
rows more than ``delay`` behind the event time seen in earlier micro-batches, and
drops ids already written.  The ids it checks against are only the silver
partitions inside the watermark, so the deduplication state is bounded by it.

Gold and alerts: daily tumbling windows on call time, emitted once when the
watermark passes their end.  Rows without a call id are heartbeats: they only
advance event time, which lets a final marker close the last windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vigilo.functions.stats import approx_distinct, count_where, ratio
from vigilo.functions.text import DEFAULT_API_HOST
from vigilo.operators.dedupe import pick_per_key
from vigilo.plans.api_calls import RAW_FIELDS, SILVER_FIELDS, silver_columns
from vigilo.sources.files import read_optional


LATE_DAYS = 3  # calls may arrive this long after their event time, in every stream
LATE = f"{LATE_DAYS} days"


def _read_mark(spark: SparkSession, path: str):
    marks = read_optional(spark, path, StructType.fromJson({"type": "struct", "fields": [
        {"name": "max_event_time", "type": "timestamp", "nullable": True, "metadata": {}}]}))
    row = marks.agg(F.max("max_event_time")).first()
    return row[0] if row else None


def silver_batch(batch: DataFrame, silver_path: str, state_path: str, delay_days: float,
                 api_host: str = DEFAULT_API_HOST) -> None:
    """Merge one micro-batch of raw calls into the silver table (partitioned by call_date)."""
    spark = batch.sparkSession
    seen = _read_mark(spark, state_path)
    first = pick_per_key(batch, [F.col("request_id")], [F.col("ingested_at")], RAW_FIELDS)
    batch_max = batch.agg(F.max("time_generated")).first()[0]
    if seen is not None:
        horizon = F.lit(seen).cast("timestamp") - F.make_interval(secs=F.lit(float(delay_days) * 86400.0))
        first = first.filter(F.col("time_generated") >= horizon)
    # A batch that is replayed after a stop finds its own rows, even if no event time was recorded yet.
    stored = read_optional(spark, silver_path, _silver_schema(spark, api_host))
    if seen is not None:
        # Only partitions inside the watermark can hold an id that is still deduplicated.
        stored = stored.filter(F.col("call_date") >= F.to_date(horizon))
    first = first.join(stored.select(F.col("call_id").alias("request_id")), "request_id", "left_anti")
    rows = silver_columns(first, api_host).select(*SILVER_FIELDS)
    rows.write.mode("append").partitionBy("call_date").parquet(silver_path)
    if batch_max is not None and (seen is None or batch_max > seen):
        spark.createDataFrame([(batch_max,)], "max_event_time timestamp").write.mode("overwrite").parquet(state_path)


def _silver_schema(spark: SparkSession, api_host: str) -> StructType:
    empty = spark.createDataFrame([], ", ".join(f"{c} string" for c in RAW_FIELDS)).select(
        *[F.col(c).cast("timestamp") if c in ("time_generated", "ingested_at") else F.col(c) for c in RAW_FIELDS])
    return silver_columns(empty, api_host).select(*SILVER_FIELDS).schema


def run_silver_stream(spark: SparkSession, landing: str, schema: StructType, silver_path: str, checkpoint: str,
                      delay_days: float = LATE_DAYS, max_files_per_trigger: int = 200,
                      api_host: str = DEFAULT_API_HOST) -> DataFrame:
    """Process the landed raw-call files available now; returns the silver table."""
    state_path = f"{checkpoint.rstrip('/')}/_event_time"
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing)

    def merge(batch: DataFrame, batch_id: int) -> None:
        silver_batch(batch.select(*RAW_FIELDS), silver_path, state_path, delay_days, api_host)

    q = (stream.writeStream.foreachBatch(merge).option("checkpointLocation", f"{checkpoint.rstrip('/')}/source")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return read_optional(spark, silver_path, _silver_schema(spark, api_host)).select(*SILVER_FIELDS)


def _watermarked(silver_stream: DataFrame, delay: str) -> DataFrame:
    """The stream with its event-time watermark.

    Heartbeat rows (no call id) are not filtered here: a filter that does not use the
    event time would be pushed below the watermark and hide them from it.  They are
    left out of every count instead, and groups holding only heartbeats are dropped.
    """
    return silver_stream.withWatermark("call_time", delay)


def gold_stream(silver_stream: DataFrame, delay: str = LATE) -> DataFrame:
    calls = _watermarked(silver_stream, delay)
    agg = calls.groupBy(F.window("call_time", "1 day"), "app_id", "endpoint_category").agg(
        F.count("call_id").alias("calls"), count_where(F.col("is_error")).alias("error_count"),
        F.avg("duration_ms").alias("avg_duration_ms"),
        approx_distinct(F.col("user_id")).alias("approx_distinct_users"))
    return agg.filter(F.col("calls") > 0).select(
        F.col("window.start").alias("window_start"), "app_id", "endpoint_category", "calls", "error_count",
        "avg_duration_ms", "approx_distinct_users")


def error_rate_alert_stream(silver_stream: DataFrame, threshold: float = 0.05, delay: str = LATE) -> DataFrame:
    calls = _watermarked(silver_stream, delay)
    agg = calls.groupBy(F.window("call_time", "1 day"), "app_id").agg(
        F.count("call_id").alias("calls"), count_where(F.col("is_error")).alias("errors"))
    rate = ratio(F.col("errors"), F.col("calls"))
    return agg.filter(F.col("calls") > 0).select(
        F.lit("error_rate").alias("rule"), F.to_date("window.start").alias("call_date"), "app_id",
        rate.alias("value"), F.lit(float(threshold)).alias("threshold")).filter(F.col("value") > F.col("threshold"))


def run_window_stream(windowed: DataFrame, table_path: str, checkpoint: str) -> None:
    """Append closed windows to a Parquet table, processing what is available now."""
    q = (windowed.writeStream.outputMode("append").format("parquet").option("path", table_path)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
