"""A wide-column store as sorted files, each with a range of cells of its own.

Cells are rows with ``row_key`` and ``qualifier``, which name a cell, and any further columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conveyor.sinks.keyed import create_keyed_table, replace_table

CELL = ["row_key", "qualifier"]


def load_cells(cells: DataFrame, table: str, root: str, mode: str = "append", most_cells: int = 100_000) -> None:
    """Load cells, which name no cell twice, into the store behind a catalog table; the first load creates it.

    ``append`` replaces stored cells of the same name and keeps all others, ``overwrite`` keeps none.
    The whole store is written in cell order, in files of at most ``most_cells``, and then takes the place of
    the old one in one step: readers see either, and a load that fails changes nothing.
    A row with many cells is spread over several files and tasks.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be append or overwrite")
    spark = cells.sparkSession
    stored = spark.catalog.tableExists(table)
    if stored and mode == "append":
        cells = spark.table(table).join(cells.select(*CELL), CELL, "left_anti").unionByName(cells)
    ordered = cells.repartitionByRange(*CELL).sortWithinPartitions(*CELL)
    (replace_table if stored else create_keyed_table)(spark, table, ordered, root, options={"maxRecordsPerFile": most_cells})


def numbered_cells(spark: SparkSession, table: str) -> DataFrame:
    """The stored cells with ``file_no``, the number of their file in cell order, and ``position`` in it, both from 1.

    Only the first cell of each file is ranked, so the ranking grows with files, not with cells.
    """
    placed = {"__file": F.col("_metadata.file_path"), "position": F.col("_metadata.row_index") + 1}
    cells = spark.table(table).select("*", *(c.alias(name) for name, c in placed.items()))
    number = F.row_number().over(Window.orderBy(*CELL)).cast("bigint")
    files = cells.where("position = 1").select("__file", number.alias("file_no"))
    return cells.join(files, "__file").drop("__file")
