"""Sinks that lay rows out for external stores as files or per-partition batches."""

from __future__ import annotations

from functools import reduce
from typing import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_shard_files(lines: DataFrame, path: str, shard_col: str = "shard", line_col: str = "line") -> DataFrame:
    """Write one text file set per shard (``<path>/shard=<n>/``) and read the lines back.

    The routed table is checkpointed first so rows whose shard is random (NULL
    keys) land where the returned table says.  Every shard is written by many
    tasks; no shard is funnelled through one task.
    """
    routed = lines.checkpoint(eager=True)
    routed.select(shard_col, line_col).write.mode("error").partitionBy(shard_col).text(path)
    spark = lines.sparkSession
    return spark.read.text(path).select(F.col(shard_col).cast("int").alias(shard_col), F.col("value").alias(line_col))


class LoadError(RuntimeError):
    """A batch was not (fully) accepted by the target store."""


def load_in_batches(
    df: DataFrame,
    column: str,
    send: Callable[[list[str]], int],
    batch_size: int = 5000,
    max_retries: int = 1,
) -> None:
    """Send the values of ``column`` to a store in batches of at most ``batch_size``, from every task.

    ``send`` receives one batch and returns the number of rows the store loaded;
    a batch whose loaded count differs from its size is retried ``max_retries``
    times and then fails the job with :class:`LoadError`.  Runs in
    ``foreachPartition``, so rows never pass through the driver.
    """

    def run(rows: Iterable) -> None:
        batch: list[str] = []

        def flush(b: list[str]) -> None:
            for attempt in range(max_retries + 1):
                loaded = send(b)
                if loaded == len(b):
                    return
            raise LoadError(f"loaded {loaded} of {len(b)} rows after {max_retries + 1} attempts")

        for row in rows:
            batch.append(row[0])
            if len(batch) >= batch_size:
                flush(batch)
                batch = []
        if batch:
            flush(batch)

    df.select(column).foreachPartition(run)


def _append_rows(rows: DataFrame, path: str, batch_rows: int) -> None:
    rows.write.mode("append").option("maxRecordsPerFile", batch_rows).parquet(path)


def load_checked(rows: DataFrame, path: str, batch_rows: int = 5000, retries: int = 1, write: Callable[[DataFrame, str, int], None] = _append_rows) -> DataFrame:
    """Load rows into ``path`` in batches of at most ``batch_rows`` and return what was loaded.

    Each batch's loaded rows are counted.  Batches that came short are loaded again, up to
    ``retries`` times, each try into a folder of its own; then :class:`LoadError` fails the job.
    """
    columns, spark = rows.columns, rows.sparkSession
    left = rows.withColumn("__batch", F.expr(f"monotonically_increasing_id() DIV {batch_rows}")).checkpoint()
    loaded = []
    for attempt in range(retries + 1):
        write(left, f"{path}/try-{attempt}", batch_rows)
        got = spark.read.schema(left.schema).parquet(f"{path}/try-{attempt}")
        counts = got.groupBy("__batch").agg(F.count("*").alias("got"))
        short = left.groupBy("__batch").agg(F.count("*").alias("n")).join(counts, "__batch", "left").where("got IS NULL OR got <> n").select("__batch").checkpoint()
        loaded.append(got.join(short, "__batch", "left_anti").select(*columns))
        if short.isEmpty():
            return reduce(DataFrame.union, loaded)
        left = left.join(short, "__batch", "left_semi").checkpoint()
    raise LoadError(f"{short.count()} batches came short after {retries + 1} attempts")


KV_TYPES = ("KV", "HASH", "SET", "ZSET", "LIST")


def to_kv_rows(df: DataFrame, data_type: str, name: str | None = None, ttl: int = 0) -> DataFrame:
    """Key-value store rows by column position: ``(data_type, key, field, value, score, ttl)``.

    KV: key = column 0, value = column 1.  HASH: key = ``name``, field = column 0,
    value = column 1.  ZSET: key = ``name``, member (value) = column 0, score =
    column 1 (NULL scores dropped).  SET and LIST: key = ``name``, value = column 0.
    """
    dt = data_type.upper()
    if dt not in KV_TYPES:
        raise ValueError(f"data_type must be one of {KV_TYPES}")
    c0, c1 = (F.col(df.columns[0]), F.col(df.columns[1]) if len(df.columns) > 1 else None)
    none = F.lit(None).cast("string")
    if dt == "KV":
        key, field, value, score = c0.cast("string"), none, c1.cast("string"), F.lit(None).cast("double")
    elif dt == "HASH":
        key, field, value, score = F.lit(name), c0.cast("string"), c1.cast("string"), F.lit(None).cast("double")
    elif dt == "ZSET":
        key, field, value, score = F.lit(name), none, c0.cast("string"), c1.cast("double")
    else:
        key, field, value, score = F.lit(name), none, c0.cast("string"), F.lit(None).cast("double")
    out = df.select(F.lit(dt).alias("data_type"), key.alias("key"), field.alias("field"), value.alias("value"), score.alias("score"), F.lit(ttl).cast("bigint").alias("ttl"))
    return out.where(F.col("score").isNotNull()) if dt == "ZSET" else out
