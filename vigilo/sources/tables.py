"""Access to the landed Parquet tables, one folder per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigilo.session import run_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet``; Catalyst prunes columns and pushes filters into the scan.

    All times are UTC: dates, hours and weekdays are taken in the session time zone,
    which is set to UTC if it is anything else.
    """
    if spark.conf.get("spark.sql.session.timeZone") not in ("UTC", "Etc/UTC"):
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result that later steps read more than once to the shared folder, and read it from there."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
