"""Keyed catalog tables: staged writes and atomic replacement of the table's contents.

A merge reads the target and the staged changes, writes the merged table to a
new version folder, and then points the catalog table at that folder with one
``ALTER TABLE ... SET LOCATION``: readers see either the old or the new table,
never a half-written one, and a failed run leaves the target untouched.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from conveyor.session import scratch_path

#: Folder for the ids of applied loads within a version; Spark skips names with an underscore when it reads the table.
LOADS = "_loads"


def stage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` to a staging folder in the checkpoint root and read it back (cuts lineage)."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def create_keyed_table(spark: SparkSession, table: str, df: DataFrame, root: str, options: dict | None = None) -> None:
    """Create a catalog table ``table`` whose versions live under ``root``; ``options`` are those of the Parquet writer."""
    path = f"{root}/v-{uuid.uuid4().hex[:12]}"
    df.write.mode("error").options(**(options or {})).parquet(path)
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")


def _applied_loads(spark: SparkSession, table: str) -> list[str]:
    """Ids of the loads that the table's current version holds; they lie beside its data."""
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]
    try:
        return [r["load_id"] for r in spark.read.schema("load_id string").parquet(f"{location}/{LOADS}").collect()]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def replace_table(spark: SparkSession, table: str, merged: DataFrame, root: str, load_id: str | None = None, options: dict | None = None) -> None:
    """Write ``merged`` as a new version and switch the table to it in one catalog operation.

    The ids of applied loads, ``load_id`` included, move with the same switch.
    """
    loads = _applied_loads(spark, table) + ([load_id] if load_id else [])
    path = f"{root}/v-{uuid.uuid4().hex[:12]}"
    merged.write.mode("error").options(**(options or {})).parquet(path)
    if loads:
        spark.createDataFrame([(i,) for i in loads], "load_id string").coalesce(1).write.parquet(f"{path}/{LOADS}")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)


def replace_table_once(spark: SparkSession, table: str, merged: DataFrame, root: str, load_id: str) -> bool:
    """Like :func:`replace_table`, but a load id already applied to the table is skipped.

    A run that stops before the switch leaves neither rows nor id behind, so a
    replay counts an increment exactly once.  Returns False when skipped.
    """
    if load_id in _applied_loads(spark, table):
        return False
    replace_table(spark, table, merged, root, load_id)
    return True


def write_keyed(df: DataFrame, table: str, keys: list[str], root: str) -> None:
    """Write rows into a catalog table, replacing those with equal keys; the first write creates it.

    Rows of ``df`` that repeat a key give one row.
    """
    spark, rows = df.sparkSession, df.dropDuplicates(keys)
    if not spark.catalog.tableExists(table):
        create_keyed_table(spark, table, rows, root)
        return
    kept = spark.table(table).join(rows.select(*keys), keys, "left_anti").select(*df.columns)
    replace_table(spark, table, kept.unionByName(rows), root)
