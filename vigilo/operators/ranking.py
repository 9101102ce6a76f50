"""Top-k reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (which must break all ties), numbered from 1.

    ``orderBy().limit()`` plans as a per-task top-k followed by a merge of k rows per task.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group; Spark prunes each task's rows to k before the shuffle."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= k)


def arg_max_label(df: DataFrame, group: Sequence[str], label: str, count: str,
                  out_label: str, out_count: str) -> DataFrame:
    """Per group, the label with the largest count; a tie goes to the greatest label."""
    best = F.max(F.struct(F.col(count).alias("c"), F.col(label).alias("l")))
    return df.groupBy(*group).agg(best.alias("__b")).select(
        *group, F.col("__b.l").alias(out_label), F.col("__b.c").alias(out_count)
    )
