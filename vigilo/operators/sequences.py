"""Order-dependent operators over event rows, split by day so that a hot key is not one task.

A window partitioned only by a key sends every row of that key to one task.  Here
rows are windowed per (key, day); what crosses a day boundary is carried over
from a small per-(key, day) summary table, whose size grows with the number of
active days, not with the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous_time(df: DataFrame, key: str, ts: str, tie: str, out: str = "prev_time",
                       unit: str = "day") -> DataFrame:
    """Add the ``ts`` of the previous row of the same key in (ts, tie) order; null for the first row.

    ``unit`` ("day" or "hour") is the slice each window works on; use hours for keys so hot
    that one day of them is too much for a task.
    """
    day = F.date_trunc(unit, ts)
    rows = df.withColumn("__day", day)
    local = Window.partitionBy(key, "__day").orderBy(ts, tie)
    rows = rows.withColumn("__local_prev", F.lag(ts).over(local))
    last = rows.groupBy(key, "__day").agg(F.max(ts).alias("__last"))
    carry = last.withColumn("__carry", F.lag("__last").over(Window.partitionBy(key).orderBy("__day"))).select(
        key, "__day", "__carry")
    joined = rows.join(carry, [key, "__day"], "left")
    return joined.withColumn(out, F.coalesce("__local_prev", "__carry")).drop("__day", "__local_prev", "__carry")


def with_next_value(df: DataFrame, keys: Sequence[str], number: str, value: str, out: str, rows: int = 100_000) -> DataFrame:
    """Add the ``value`` of the next row of the same keys in order of ``number`` (distinct per key); null for the last row.

    Each window works on a slice of ``rows`` numbers, so one long file is not one task.
    """
    sliced = df.withColumn("__slice", F.floor(F.col(number) / rows))
    sliced = sliced.withColumn("__next", F.lead(value).over(Window.partitionBy(*keys, "__slice").orderBy(number)))
    first = sliced.groupBy(*keys, "__slice").agg(F.min_by(value, number).alias("__first"))
    ahead = first.withColumn("__ahead", F.lead("__first").over(Window.partitionBy(*keys).orderBy("__slice"))).drop("__first")
    return (sliced.join(ahead, [*keys, "__slice"]).withColumn(out, F.coalesce("__next", "__ahead"))
            .drop("__slice", "__next", "__ahead"))


def peak_overlap(intervals: DataFrame, key: str, start: str, end: str, unit: str = "day") -> DataFrame:
    """Per key, the largest number of half-open intervals [start, end) sharing an instant, and the
    earliest instant at which it is reached.

    Each interval contributes +1 at its start and -1 at its end; at one instant ends
    are applied before starts, so touching intervals do not overlap.  The running sum
    is computed per (key, day) and offset by the net change of the key's earlier days
    (``unit="hour"`` slices by hour instead).
    """
    valid = intervals.filter(F.col(end) > F.col(start))
    events = valid.select(key, F.col(start).alias("t"), F.lit(1).alias("d")).unionByName(
        valid.select(key, F.col(end).alias("t"), F.lit(-1).alias("d")))
    events = events.withColumn("__day", F.date_trunc(unit, "t"))
    per_day = events.groupBy(key, "__day").agg(F.sum("d").alias("__net"))
    offsets = per_day.withColumn(
        "__offset",
        F.coalesce(F.sum("__net").over(Window.partitionBy(key).orderBy("__day").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))).select(key, "__day", "__offset")
    local = Window.partitionBy(key, "__day").orderBy("t", "d").rowsBetween(Window.unboundedPreceding, 0)
    running = events.withColumn("__local", F.sum("d").over(local)).join(offsets, [key, "__day"], "left")
    running = running.withColumn("level", F.col("__local") + F.col("__offset"))
    starts = running.filter(F.col("d") == 1)
    return starts.groupBy(key).agg(
        F.max("level").cast("bigint").alias("peak"),
        F.min_by("t", F.struct(-F.col("level"), F.col("t"))).alias("peak_start"))
