"""Catalog source: the result of a SQL query over catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def catalog_query(spark: SparkSession, pre_sql: str, database: str | None = None) -> DataFrame:
    """Switch to ``database`` when given, then run ``pre_sql`` as the source table."""
    if database:
        spark.catalog.setCurrentDatabase(database)
    return spark.sql(pre_sql)
