"""Alerts on report portals that stay unreachable, raised while the probes come in.

For each server the stream remembers its last probe and the outage that is open, if any. An alert is written when the
first probe after the allowed time arrives; a second row follows when the outage ends.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from vigilo.plans.operations import uptime_records
from vigilo.sources.files import read_optional

# Times are microseconds since 1970, so that they pass through Python unchanged.
EVENTS = "server string, outage_start bigint, alerted_at bigint, outage_end bigint"
STATE = "last_at bigint, last_up boolean, outage_start bigint, alerted boolean"


def follow_server(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState, allowed: int) -> Iterator[pd.DataFrame]:
    """Alerts and outage ends in a server's new probes (`at`, `up`), which are no older than the ones before.

    Records of one moment are one probe, reachable if any of them is, even if they come in different batches.
    """
    probes = pd.concat(list(batches)).groupby("at")["up"].any().sort_index()
    last_at, last_up, start, alerted = state.get if state.exists else (None, True, None, False)
    events = []
    for at, up in zip(probes.index.tolist(), probes.tolist()):
        up = up or (at == last_at and last_up)
        if start is None and not up:
            start, alerted = at, False
        elif start is not None:
            if not alerted and at - start > allowed:
                events.append((key[0], start, at, None))
                alerted = True
            if up:
                if alerted:
                    events.append((key[0], start, None, at))
                start = None
        last_at, last_up = at, up
    state.update((last_at, last_up, start, alerted))
    yield pd.DataFrame(events, columns=["server", "outage_start", "alerted_at", "outage_end"]).astype(
        {"outage_start": "Int64", "alerted_at": "Int64", "outage_end": "Int64"})


def outage_events(checks: DataFrame, max_minutes: float = 2.0) -> DataFrame:
    """The stream of alerts and outage ends of a stream of web checks."""
    probes = uptime_records(checks).select("server", F.unix_micros("checked_at").alias("at"), F.col("reachable").alias("up"))
    follow = partial(follow_server, allowed=int(max_minutes * 60_000_000))
    events = probes.groupBy("server").applyInPandasWithState(follow, EVENTS, STATE, "append", GroupStateTimeout.NoTimeout)
    return events.select("server", *[F.timestamp_micros(c).alias(c) for c in ("outage_start", "alerted_at", "outage_end")])


def run_outage_alerts(spark: SparkSession, landing: str, schema: StructType, alerts_path: str, checkpoint: str,
                      max_minutes: float = 2.0, max_files_per_trigger: int = 50) -> DataFrame:
    """Process the landed checks available now, oldest files first; returns every long outage found so far.

    A server's probes of one micro-batch are sorted in memory, so `max_files_per_trigger` bounds what a task holds.
    """
    checks = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing)
    query = (outage_events(checks, max_minutes).writeStream.outputMode("append").format("parquet").option("path", alerts_path)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return long_outages(read_optional(spark, alerts_path, EVENTS.replace("bigint", "timestamp")))


def long_outages(events: DataFrame) -> DataFrame:
    """One row per outage from its alert and, if it is over, its end."""
    return events.groupBy("server", "outage_start").agg(
        F.max("alerted_at").alias("alerted_at"), F.max("outage_end").alias("outage_end"))
