"""Records of landed API pages.

A page row holds its records in one of several array fields (``value``,
``workspaces``, ``item_entities``, ``capacities``).  The same record can appear
twice, through paging overlap or a page fetched again; the copy from the most
recently fetched page wins (then the greatest page id).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilo.operators.dedupe import pick_per_key

RECORD_FIELDS = ("value", "workspaces", "item_entities", "capacities")


def page_records(pages: DataFrame, resource: str, field: str | None = None, like: str = "value") -> DataFrame:
    """Records of one resource with their page's ``fetched_at`` and ``page_id``.

    ``field`` names the array holding the records.  Without it, each page's first
    non-empty array among the record fields of the same type as ``like`` is used, so
    pages landed under any of those keys are read alike.
    """
    kept = pages.filter(F.col("resource") == resource)
    if field is None:
        target = pages.schema[like].dataType
        same = [f for f in RECORD_FIELDS if f in pages.columns and pages.schema[f].dataType == target]
        arrays = F.coalesce(*[F.when(F.size(F.col(f)) > 0, F.col(f)) for f in same])
    else:
        arrays = F.col(field)
    records = kept.select("page_id", "fetched_at", F.explode(arrays).alias("r"))
    return records.select("page_id", "fetched_at", "r.*")


def current_records(pages: DataFrame, resource: str, field: str, cols: list[str]) -> DataFrame:
    """One record per non-null id: the copy from the latest page (fetched_at, then page_id)."""
    records = page_records(pages, resource, field).filter(F.col("id").isNotNull())
    return pick_per_key(records, [F.col("id")], [F.col("fetched_at"), F.col("page_id")], cols, latest=True)


# Where the services put the records of a page. A page that is an array has no key.
RECORD_KEYS = ("value", "workspaces", "capacities", "items", "itemEntities", "activityEventEntities")


def landed_records(spark: SparkSession, path: str, keys: Sequence[str] = RECORD_KEYS) -> DataFrame:
    """Records of landed JSON page files, one folder ``resource=NAME`` per resource: ``resource``, ``page`` and ``record``.

    A page's records are in the first of ``keys`` that holds any, or the page is a bare array of them; a page may hold
    none. Records differ in shape between and within resources, so each one stays a ``VARIANT``. Null records and files
    that are not JSON are left out.
    """
    files = (spark.read.option("wholetext", True).option("recursiveFileLookup", False).text(path)
             .select("resource", F.col("_metadata.file_path").alias("page"), F.try_parse_json("value").alias("content")))
    places = ["$", *[f"$.{key}" for key in keys]]
    held = [F.try_variant_get("content", place, "array<variant>") for place in places]
    records = F.coalesce(*[F.when(F.size(records) > 0, records) for records in held])
    return (files.select("resource", "page", F.explode(records).alias("record"))
            .where(F.col("record").isNotNull() & ~F.is_variant_null("record")))


def record_copies(records: DataFrame) -> DataFrame:
    """How often each record of each resource was landed, by its ``id``; records without one count together."""
    return records.groupBy("resource", F.try_variant_get("record", "$.id", "string").alias("record_id")).agg(F.count("*").alias("copies"))
