"""CSV and JSON readers and writers for exported monitoring files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructType, TimestampType
from pyspark.errors import AnalysisException


def write_csv(df: DataFrame, path: str, sep: str = ",", single_file: bool = False) -> None:
    """Header CSV with every field quoted and quotes doubled; arrays are joined with ';'.

    Timestamps keep their microseconds; ``single_file`` gathers the rows into one file,
    for small reports only.
    """
    flat = df.select(*[
        F.array_join(F.col(f.name), ";").alias(f.name) if f.dataType.typeName() == "array" else F.col(f.name)
        for f in df.schema.fields
    ])
    if single_file:
        flat = flat.coalesce(1)
    (flat.write.mode("overwrite").option("header", True).option("sep", sep).option("quoteAll", True)
     .option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))


def write_json(df: DataFrame, path: str) -> None:
    """Nested records as JSON Lines."""
    df.write.mode("overwrite").json(path)


def _is_missing_path(exc: Exception) -> bool:
    text = str(exc)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    return spark.createDataFrame([], schema)


def _cast_text(c, dtype):
    if isinstance(dtype, StringType):
        return F.when(c != "", c)
    if isinstance(dtype, TimestampType):
        return F.try_to_timestamp(c)
    if isinstance(dtype, BooleanType):
        return F.lower(F.trim(c)).try_cast("boolean")
    return F.trim(c).try_cast(dtype)


def read_typed_csv(spark: SparkSession, path: str, schema: StructType, sep: str = ",",
                   multiline: bool = True) -> DataFrame:
    """Read header CSV files and bind columns by header name, not by position.

    Every field is read as text, then cast to ``schema``: a cell that does not parse
    becomes null, empty text reads as null, unknown columns are ignored and absent
    ones are null.  A missing path, or files with no data line, give an empty table;
    any other error is raised.  ``multiline`` allows quoted line breaks (files are
    then read whole, one task per file).
    """
    try:
        raw = (spark.read.option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
               .option("multiLine", multiline).option("encoding", "UTF-8").csv(path))
    except AnalysisException as exc:
        if _is_missing_path(exc):
            return empty_table(spark, schema)
        raise
    present = {c.lstrip("﻿").strip(): c for c in raw.columns}
    cols = []
    for field in schema.fields:
        if field.name in present:
            src = F.col(f"`{present[field.name]}`")
            cols.append(_cast_text(src, field.dataType).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def read_optional(spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet") -> DataFrame:
    """Read a table that may not exist yet; a missing path gives an empty typed table."""
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as exc:
        if _is_missing_path(exc):
            return empty_table(spark, schema)
        raise


def load_table(spark: SparkSession, path: str, name: str, fmt: str = "csv", sep: str = ",") -> int:
    """Load files (CSV with a header and inferred types, or any Spark format) into a managed table,
    replacing it, and return its row count."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("inferSchema", True).option("sep", sep)
    reader.load(path).write.mode("overwrite").saveAsTable(name)
    return spark.table(name).count()
