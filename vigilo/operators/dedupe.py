"""One row per key, chosen by an order, with map-side pre-aggregation.

A ``min``/``max`` over a struct is a declarative aggregate: every task reduces its
own rows per key before the shuffle, so a key that holds a large share of the rows
is collapsed early instead of being sorted in one task as a window would be.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[str | Column],
    cols: Sequence[str] | None = None,
    latest: bool = False,
) -> DataFrame:
    """Keep one row per key: the smallest (or, with ``latest``, the largest) ``order`` tuple.

    Ties on ``order`` go to the smallest (largest) remaining values, so the choice is
    deterministic.  Returns ``cols`` (default: all columns).
    """
    cols = list(cols or df.columns)
    key_cols = [_as_col(k).alias(f"__k{i}") for i, k in enumerate(keys)]
    packed = F.struct(
        *[_as_col(o).alias(f"__o{i}") for i, o in enumerate(order)],
        *[F.col(c).alias(f"__c{i}") for i, c in enumerate(cols)],
    )
    agg = F.max(packed) if latest else F.min(packed)
    return df.groupBy(*key_cols).agg(agg.alias("__pick")).select(
        *[F.col("__pick")[f"__c{i}"].alias(c) for i, c in enumerate(cols)]
    )
