"""Replay a table as a stream: land it in consecutive time slices and drain each before the next."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def land_lanes(df: DataFrame, path: str, rows_per_file: int) -> list[str]:
    """Write ``df`` in files of at most ``rows_per_file`` rows, dealt evenly to folders that can be streamed side by side.

    There are as many folders as tasks can run at once, but none for less than a file.
    """
    files = -(-df.count() // rows_per_file)
    lanes = max(1, min(files, df.sparkSession.sparkContext.defaultParallelism))
    if lanes == 1:
        df.coalesce(1).write.option("maxRecordsPerFile", rows_per_file).parquet(f"{path}/lane=0")
    else:
        dealt = df.repartition(lanes).withColumn("lane", F.spark_partition_id())
        dealt.write.option("maxRecordsPerFile", rows_per_file).partitionBy("lane").parquet(path)
    return [f"{path}/lane={i}" for i in range(lanes)]


def land_slices(df: DataFrame, time_col: str, path: str, slices: int = 6) -> Iterator[int]:
    """Write ``df`` to ``path`` in time ranges, oldest first, and yield after each.

    The caller runs its stream after every slice, on one checkpoint.  So all files of a
    slice form one micro-batch, and the watermark never passes rows that have not
    been read, whatever their number of files and order.
    """
    instant = F.unix_micros(time_col)
    shares = [i / slices for i in range(1, slices)]
    edges = df.select(F.percentile_approx(instant, shares, 10000)).first()[0] or []
    part = sum((F.when(instant > edge, 1).otherwise(0) for edge in edges), F.lit(0))
    for i in range(len(edges) + 1):
        df.where(part == i).write.mode("append").parquet(path)
        yield i
