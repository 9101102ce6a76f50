"""Intermediate tables in the shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigilo.session import run_dir


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared one."""
    return run_dir(spark, name)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a result that several later steps read, and return it as a table.

    The files are in the shared folder, so a lost executor costs no recomputation of what came before.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
