"""Catalog sinks: save a table with a save mode, or run an INSERT statement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def save_table(
    df: DataFrame,
    table: str,
    save_mode: str = "error",
    partition_by: list[str] | None = None,
    sink_columns: list[str] | None = None,
    path: str | None = None,
    format: str = "parquet",
) -> None:
    """Project ``sink_columns`` (SQL expressions) and save a catalog table.

    With ``path`` the table's files live in that (shared) folder; otherwise in
    the warehouse folder of the session.
    """
    out = df.selectExpr(*sink_columns) if sink_columns else df
    writer = out.write.mode(save_mode).format(format)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def insert_sql(spark: SparkSession, sql: str, args: dict | None = None) -> None:
    """Run an ``INSERT INTO`` / ``INSERT OVERWRITE`` statement (other options are ignored)."""
    spark.sql(sql, args=args) if args else spark.sql(sql)
