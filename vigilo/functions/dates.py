"""Calendar expressions with the French names of the monitoring models (fr-FR culture)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day names, Monday first, as the fr-FR culture writes them.
FRENCH_DAY_NAMES = ["lundi", "mardi", "mercredi", "jeudi", "vendredi", "samedi", "dimanche"]
# Month names, January first, as the fr-FR culture writes them.
FRENCH_MONTH_NAMES = [
    "janvier", "février", "mars", "avril", "mai", "juin",
    "juillet", "août", "septembre", "octobre", "novembre", "décembre",
]
ENGLISH_DAY_COLUMNS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]


def iso_weekday(d: Column) -> Column:
    """ISO day of week, Monday 1 to Sunday 7."""
    return (F.weekday(d) + 1).cast("int")


def french_day_name(d: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in FRENCH_DAY_NAMES]), F.weekday(d) + 1)


def french_month_name(d: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in FRENCH_MONTH_NAMES]), F.month(d))


def utc_date(ts: Column) -> Column:
    """Date part of a timestamp; the session time zone is UTC."""
    return F.to_date(ts)


def as_timestamp(value) -> Column:
    """A literal instant given as text, a datetime or a date (UTC)."""
    return F.lit(str(value)).cast("timestamp")


def as_date(value) -> Column:
    return F.lit(str(value)[:10]).cast("date")


def lookback(ts: str | Column, as_of, days: int, mode: str = "whole_days") -> Column:
    """Time-window predicate relative to ``as_of`` (which replaces the wall clock).

    ``whole_days``: the ``days`` whole UTC days ending the day before ``as_of``;
    ``through_today``: from midnight min(days, 30) days back through the end of ``as_of``'s day;
    ``rolling``: the last ``days`` x 24 hours before the instant ``as_of``.
    Bounds are literals on the raw column, so the filter reaches the Parquet scan.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    midnight = F.to_timestamp(F.lit(str(as_of)[:10]))
    if mode == "whole_days":
        return (c >= midnight - F.make_interval(days=F.lit(int(days)))) & (c < midnight)
    if mode == "through_today":
        lo = midnight - F.make_interval(days=F.lit(min(int(days), 30)))
        return (c >= lo) & (c < midnight + F.make_interval(days=F.lit(1)))
    if mode == "rolling":
        hi = F.lit(str(as_of)).cast("timestamp")
        return (c >= hi - F.make_interval(hours=F.lit(int(days) * 24))) & (c < hi)
    raise ValueError(f"unknown lookback mode {mode!r}")
