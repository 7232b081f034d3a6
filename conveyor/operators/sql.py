"""SQL step: run a query over published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_transform(spark: SparkSession, sql: str, tables: dict[str, DataFrame] | None = None, args: dict | None = None) -> DataFrame:
    """Publish ``tables`` as temp views and run ``sql`` over them (its own input is ignored)."""
    for name, df in (tables or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args) if args else spark.sql(sql)
