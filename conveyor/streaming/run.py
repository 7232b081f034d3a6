"""Running streaming queries: to completion of the available input, with checkpoints, and per-batch jobs."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _finish(query, timeout_s: int) -> None:
    """Wait for an ``availableNow`` query to drain its input, then stop it (raising its error if any)."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.processAllAvailable()
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def run_to_files(stream: DataFrame, path: str, checkpoint: str, output_mode: str = "append", fmt: str = "parquet",
                 options: dict | None = None, timeout_s: int = 900) -> None:
    """Write a stream to a file sink with a checkpoint; rerunning resumes where the checkpoint stopped.

    The file sink commits each batch in its metadata log, so a restart neither
    loses nor repeats rows (exactly-once files).
    """
    w = stream.writeStream.format(fmt).outputMode(output_mode).option("checkpointLocation", checkpoint).options(**(options or {}))
    _finish(w.trigger(availableNow=True).start(path), timeout_s)


def run_side_by_side(streams: list[DataFrame], paths: list[str], timeout_s: int = 900) -> None:
    """Write every stream to files below its own path, all at the same time; each has its checkpoint beside its data."""
    queries = []
    try:
        for stream, path in zip(streams, paths):
            writer = stream.writeStream.format("parquet").option("checkpointLocation", f"{path}/ckpt")
            queries.append(writer.trigger(availableNow=True).start(f"{path}/data"))
        for query in queries:
            _finish(query, timeout_s)
    finally:
        for query in queries:
            query.stop()


def run_batches(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str = "append", timeout_s: int = 900) -> None:
    """Run ``fn(batch_df, batch_id)`` on every micro-batch (``foreachBatch``), checkpointed."""
    w = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    _finish(w.trigger(availableNow=True).start(), timeout_s)


def run_updates(stream: DataFrame, path: str, checkpoint: str, timeout_s: int = 900) -> None:
    """Write an update-mode aggregate as batches tagged with their id (re-runs of a batch overwrite it)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("__batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    run_batches(stream, write, checkpoint, "update", timeout_s)


def final_per_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The last emitted row per key of an update-mode output written by :func:`run_updates`."""
    df = spark.read.option("basePath", path).parquet(path)
    values = [c for c in df.columns if c not in keys and c not in ("__batch", "batch")]
    best = F.max_by(F.struct(*values), F.col("__batch"))
    order = [c for c in df.columns if c not in ("__batch", "batch")]
    out = df.groupBy(*keys).agg(best.alias("v"))
    return out.select(*[F.col(c) if c in keys else F.col(f"v.{c}").alias(c) for c in order])


def micro_batch_job(stream: DataFrame, transform: Callable[[DataFrame], DataFrame], sinks: list[Callable[[DataFrame, int], None]],
                    checkpoint: str, timeout_s: int = 900) -> None:
    """Run batch transforms and sinks on each micro-batch; an empty result skips all sinks.

    Aggregates are therefore per batch.  SQL inside ``transform`` should use
    ``batch.sparkSession``, which sees views registered before the stream started.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        result = transform(batch)
        if result.isEmpty():
            return
        result = result.persist()
        try:
            for sink in sinks:
                sink(result, batch_id)
        finally:
            result.unpersist()

    run_batches(stream, each, checkpoint, "append", timeout_s)
