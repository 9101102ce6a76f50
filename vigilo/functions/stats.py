"""Aggregate expressions used by the measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_where(cond: Column) -> Column:
    """Rows satisfying ``cond`` (null counts as false); 0 over no rows."""
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")


def distinct_with_null(c: Column) -> Column:
    """Exact distinct count in which null is one more value; 0 over no rows."""
    return (F.count_distinct(c) + F.coalesce(F.max(c.isNull().cast("int")), F.lit(0))).cast("bigint")


def distinct_with_null_where(c: Column, cond: Column) -> Column:
    """Distinct count (null counting as a value) over the rows where ``cond`` holds; 0 if none."""
    keep = F.coalesce(cond, F.lit(False))
    return F.coalesce(
        F.count_distinct(F.when(keep, c)) + F.max(F.when(keep, c.isNull().cast("int"))), F.lit(0)
    ).cast("bigint")


def ratio(num: Column, den: Column, default=None) -> Column:
    """num / den as a double; a zero or null denominator gives ``default``."""
    out = F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double")))
    return out if default is None else F.coalesce(out, F.lit(float(default)))


def exact_percentile(c: Column, q: float) -> Column:
    """Exact inclusive percentile with linear interpolation (position 1 + q(n-1))."""
    return F.percentile(c.cast("double"), q)


def approx_percentile(c: Column, q: float, accuracy: int = 10000) -> Column:
    """One of the group's values with rank error at most n/accuracy."""
    return F.percentile_approx(c, q, accuracy)


def approx_distinct(c: Column, lg_k: int = 12) -> Column:
    """Mergeable distinct-count estimate (HLL sketch); exact for small counts.

    The sketch ignores null and empty text, so callers pass keys that are never empty.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("bigint")


def bucketize(c: Column, bounds, labels, top_label: str) -> Column:
    """Label of the first band whose exclusive upper bound exceeds the value; null stays null."""
    expr = None
    for bound, label in zip(bounds, labels):
        cond = c < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(top_label)))
