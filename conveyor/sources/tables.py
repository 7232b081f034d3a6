"""Named Parquet tables in a folder: ``<base_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table; Catalyst prunes columns and pushes filters into the scan.

    The tables hold UTC instants and every job computes days and hours in UTC,
    so the session time zone is pinned to UTC here.  JSON objects may repeat a key.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def register_tables(spark: SparkSession, base_dir: str, names: list[str]) -> None:
    """Publish tables as temp views under their own names, for SQL steps."""
    for name in names:
        read_table(spark, base_dir, name).createOrReplaceTempView(name)
