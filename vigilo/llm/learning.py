"""Which rows a model may learn from, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document is kept from learning: the CRC-32 of its id as text, modulo `folds`, is `fold`."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def sample_per_class(ids: DataFrame, label: str, most: int) -> DataFrame:
    """At most `most` rows of each label, the same ones in every run: `doc_id` and the label."""
    order = Window.partitionBy(label).orderBy(F.xxhash64(F.lit(3), "doc_id"), "doc_id")
    return (ids.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).select("doc_id", label)
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= most).drop("place"))
