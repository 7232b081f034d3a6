"""Database sources: table or query reads, and parallel reads by ranges of an integer column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc(spark: SparkSession, url: str, table: str | None = None, query: str | None = None, driver: str | None = None,
              fetch_size: int = 10000, options: dict | None = None) -> DataFrame:
    """Read a table or a query through Spark's JDBC source (``jdbc.*`` options pass through)."""
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size)
    if driver:
        reader = reader.option("driver", driver)
    reader = reader.option("dbtable", table) if table else reader.option("query", query)
    return reader.options(**(options or {})).load()


def jdbc_bounds(spark: SparkSession, url: str, table: str, column: str, options: dict | None = None) -> tuple:
    """The bounds query: MIN and MAX of the partition column, computed by the database."""
    q = f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}"
    row = read_jdbc(spark, url, query=q, options=options).first()
    return row[0], row[1]


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, column: str, lower=None, upper=None,
                     parallelism: int = 4, options: dict | None = None) -> DataFrame:
    """Read ``table`` in 2 x ``parallelism`` parallel ranges of ``column``.

    Missing bounds come from a MIN/MAX query.  Rows outside ``[lower, upper]``
    are filtered (inclusively) in the database, since Spark's bounds only set
    the stride.
    """
    lo, hi = lower, upper
    if lo is None or hi is None:
        blo, bhi = jdbc_bounds(spark, url, table, column, options)
        lo = blo if lo is None else lo
        hi = bhi if hi is None else hi
    sub = f"(SELECT * FROM {table} WHERE {column} >= {int(lo)} AND {column} <= {int(hi)}) t"
    opts = {"partitionColumn": column, "lowerBound": str(lo), "upperBound": str(int(hi) + 1), "numPartitions": str(2 * parallelism), **(options or {})}
    return read_jdbc(spark, url, table=sub, options=opts)


def read_ranges(df: DataFrame, column: str, lower=None, upper=None, parallelism: int = 4) -> DataFrame:
    """The same range read over any table: rows with ``lower <= column <= upper`` in 2 x parallelism ranges.

    Missing bounds are taken from one MIN/MAX aggregate (a single small row).
    The filter is pushed into the scan; ``repartitionByRange`` then cuts the
    rows into consecutive ranges of the column, one task per range.
    """
    lo, hi = lower, upper
    if lo is None or hi is None:
        row = df.agg(F.min(column), F.max(column)).first()
        lo = row[0] if lo is None else lo
        hi = row[1] if hi is None else hi
    if lo is None:
        return df.limit(0)
    return df.where(F.col(column).between(lo, hi)).repartitionByRange(2 * parallelism, F.col(column))
