"""Named measures evaluated under any grouping and slicers.

A measure is a named aggregate expression.  ``summarize`` evaluates a list of them
in one aggregation (one shuffle) per grouping; ``totals`` adds subtotal and grand
total rows with ``rollup``, recomputing every measure (ratios and distinct counts
included) at each level instead of adding up lower levels.

Filters of a measure are ANDed with the slicer (``where``).  Counts over no rows
are 0 and ratios with a zero denominator are null.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame


@dataclass(frozen=True)
class Measure:
    name: str
    build: Callable[[dict], Column]
    description: str = ""


def measure(name: str, description: str = ""):
    """Decorator turning ``fn(ctx) -> Column`` into a ``Measure``."""
    def wrap(fn):
        return Measure(name, fn, description or (fn.__doc__ or "").strip())
    return wrap


def summarize(df: DataFrame, measures: Sequence[Measure | str], catalog: Mapping[str, Measure] | None = None,
              by: Sequence[str | Column] = (), where: Column | None = None, totals: bool = False,
              **context) -> DataFrame:
    """Evaluate ``measures`` (objects or names looked up in ``catalog``) per group of ``by``."""
    chosen = [m if isinstance(m, Measure) else catalog[m] for m in measures]
    data = df.filter(where) if where is not None else df
    aggs = [m.build(context).alias(m.name) for m in chosen]
    if not by:
        return data.agg(*aggs)
    grouped = data.rollup(*by) if totals else data.groupBy(*by)
    return grouped.agg(*aggs)


def catalog_of(*measures: Measure) -> dict[str, Measure]:
    return {m.name: m for m in measures}
