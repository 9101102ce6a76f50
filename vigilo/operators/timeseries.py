"""Date-shifted measures over daily aggregates.

These run after events are reduced to one row per group and day, so the windows
and self-joins below touch one row per day, never event-level rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def date_span(df: DataFrame, date_col: str, out: str = "date") -> DataFrame:
    """Every calendar date from the smallest to the largest ``date_col``, inclusive."""
    return df.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias(out)
    )


def densify(daily: DataFrame, date_col: str, value_cols: Sequence[str]) -> DataFrame:
    """Add the missing dates between the first and last date, with 0 for ``value_cols``."""
    span = date_span(daily, date_col, date_col)
    out = span.join(daily, date_col, "left")
    return out.select(date_col, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in value_cols])


def shifted_value(dense: DataFrame, date_col: str, value_col: str, shift: str, out: str) -> DataFrame:
    """Attach the value ``shift`` earlier ("<n> days" or "<n> months"); 0 before the first date.

    Month shifts follow ``add_months``, which clamps to the last day of a shorter month.
    """
    n, unit = shift.split()
    n = int(n)
    if unit.startswith("day"):
        prev_date = F.date_sub(F.col(date_col), n)
    elif unit.startswith("month"):
        prev_date = F.add_months(F.col(date_col), -n)
    else:
        raise ValueError(f"unsupported shift {shift!r}")
    prev = dense.select(F.col(date_col).alias("__prev_date"), F.col(value_col).alias(out))
    joined = dense.withColumn("__prev_date", prev_date).join(prev, "__prev_date", "left")
    return joined.drop("__prev_date").withColumn(out, F.coalesce(F.col(out), F.lit(0)).cast("bigint"))


def relative_change(cur: str, prev: str):
    """(cur - prev) / prev; null when prev is 0."""
    return F.when(F.col(prev) != 0, (F.col(cur) - F.col(prev)) / F.col(prev).cast("double"))


def _day_window(date_col: str, by: Sequence[str], days: int):
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return w.orderBy(F.unix_date(F.col(date_col))).rangeBetween(-(days - 1), 0)


def moving_average(daily: DataFrame, date_col: str, value_col: str, days: int = 7, by: Sequence[str] = (),
                   out: str = "moving_avg") -> DataFrame:
    """Mean of the daily values over the ``days`` dates ending at each row; days without a row are skipped."""
    return daily.withColumn(out, F.avg(F.col(value_col).cast("double")).over(_day_window(date_col, by, days)))


def trailing_total(daily: DataFrame, date_col: str, value_col: str, days: int, by: Sequence[str] = (),
                   out: str | None = None) -> DataFrame:
    """Sum of the daily values over the ``days`` calendar dates ending at each row."""
    out = out or f"{value_col}_last_{days}_days"
    return daily.withColumn(out, F.sum(value_col).over(_day_window(date_col, by, days)).cast("bigint"))


def anomaly_score(daily: DataFrame, value_col: str, by: Sequence[str], avg_out: str = "avg_daily",
                  out: str = "anomaly_score") -> DataFrame:
    """(value - group mean over active days) / group mean; null when the mean is 0."""
    w = Window.partitionBy(*by)
    return daily.withColumn(avg_out, F.avg(F.col(value_col).cast("double")).over(w)).withColumn(
        out, F.when(F.col(avg_out) != 0, (F.col(value_col) - F.col(avg_out)) / F.col(avg_out))
    )
