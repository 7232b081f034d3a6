"""A star schema: dimension tables with gapless keys that stay, and facts that refer to them."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyor.operators.windows import sequence_neighbours
from conveyor.sinks.keyed import stage


def read_dimension(spark: SparkSession, path: str, value_type: str) -> DataFrame:
    """The rows (key, value) of a dimension table, none if it was never loaded."""
    schema = f"key bigint, value {value_type}"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def extend_dimension(rows: DataFrame, value: str, since: str, path: str) -> None:
    """Give every new value of a column the next free key, in the order of its smallest ``since``, then of the value.

    Keys run from 1 without gaps, null has none, and known values keep theirs, so a load can be repeated.  Values
    are numbered in ranges, not in one task.
    """
    spark, kind = rows.sparkSession, dict(rows.dtypes)[value]
    known = read_dimension(spark, path, kind)
    last = known.agg(F.coalesce(F.max("key"), F.lit(0))).first()[0]
    found = rows.where(F.col(value).isNotNull()).groupBy(F.col(value).alias("value")).agg(F.min(since).alias("since"))
    new = found.join(known.select("value"), "value", "left_anti").withColumn("all", F.lit(0))
    numbered = sequence_neighbours(new, "all", [F.col("since"), F.col("value")], "value")
    # Written to a folder of its own first: the table that is read must not change meanwhile.
    stage(numbered.select((F.col("seq") + last).alias("key"), "value"), "dimension").write.mode("append").parquet(path)


def load_star(rows: DataFrame, dimensions: dict[str, str], day: str, facts: list[str], root: str) -> None:
    """Load rows of one or several days: new dimension values first, then the facts, replacing days loaded before.

    ``dimensions`` names each dimension and its column in ``rows``; facts get a column ``<name>_key``, 0 for null.
    Tables lie in ``<root>/<name>`` and ``<root>/facts``, the latter with a folder for each day.
    """
    spark = rows.sparkSession
    keyed = rows
    for name, column in dimensions.items():
        extend_dimension(rows, column, day, f"{root}/{name}")
        table = read_dimension(spark, f"{root}/{name}", dict(rows.dtypes)[column])
        keys = table.select(F.col("value").alias(f"__{name}"), F.col("key").alias(f"{name}_key"))
        keyed = keyed.join(keys, F.col(column) == F.col(f"__{name}"), "left")
    keyed = keyed.select(*facts, *(F.coalesce(f"{name}_key", F.lit(0).cast("bigint")).alias(f"{name}_key") for name in dimensions), day)
    keyed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day).parquet(f"{root}/facts")
