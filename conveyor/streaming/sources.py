"""Streaming sources: landed files, generated lines and generated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyor.sources.generators import _column


def read_landed(spark: SparkSession, path: str, schema: str, fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream files as they land in ``path`` (oldest first), with a declared schema.

    ``max_files_per_trigger`` caps each micro-batch; with files of at most N
    rows it caps the rows per batch, without changing what is delivered.
    """
    r = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.load(path)


def generated_lines(spark: SparkSession, lines: list[str], rows_per_second: int = 1, seed: int = 0) -> DataFrame:
    """An unbounded stream of lines picked from ``lines`` (by a hash of the row number) at a set rate."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    pick = F.pmod(F.xxhash64(F.col("value"), F.lit(seed)), F.lit(len(lines))) + 1
    return rate.select(F.col("timestamp"), F.element_at(F.array(*[F.lit(x) for x in lines]), pick.cast("int")).alias("raw_message"))


def generated_rows(spark: SparkSession, schema: list[dict], rows_per_second: int = 1, seed: int = 0) -> DataFrame:
    """An unbounded stream of typed mock rows (the same column specs as the batch generator)."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load().withColumnRenamed("value", "id")
    return rate.select("timestamp", *[_column(s, seed).alias(s["name"]) for s in schema])
