"""Ordered per-key computations that stay parallel when one key holds a large share of the rows.

A window ``PARTITION BY key`` sends each key to one task; a key holding a third
of the rows then becomes one huge task.  Here the rows are range-partitioned on
(key, order columns), so a hot key is cut into many consecutive chunks, and
each chunk is processed by its own task.  Values that depend on rows of
earlier chunks (sequence numbers, running sums, the previous and next rows)
are corrected from a per-chunk summary of the chunk's first and last key: at
most two rows per chunk, each with at most ``lookback`` squared values from the
chunks before it, since every one of these holds a row of the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CHUNK = "__chunk"


def _chunked(df: DataFrame, key: str, order: list[Column], chunks: int) -> DataFrame:
    """Cut rows into ``chunks`` consecutive ranges of (key, order) and tag each row with its chunk.

    Range boundaries come from sampling, so a recomputation could cut
    differently; the tagged rows are therefore checkpointed (reliably, to the
    shared checkpoint folder) and every later branch reads the same chunks.
    """
    from conveyor.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    tagged = df.repartitionByRange(chunks, F.col(key), *order).withColumn(_CHUNK, F.spark_partition_id())
    return tagged.checkpoint(eager=True)


def sequence_neighbours(
    df: DataFrame,
    key: str,
    order: list[Column],
    value: str,
    chunks: int | None = None,
    sum_col: str | None = None,
    lookback: int = 1,
) -> DataFrame:
    """Per key, in ``order``: position ``seq`` (from 1), the previous ``lookback`` and next ``value``.

    Adds ``seq``, ``prev_1`` .. ``prev_<lookback>`` (NULL where absent), ``next_1``,
    and, with ``sum_col``, ``run_sum`` (running sum of non-NULL ``sum_col``, NULL
    until the first non-NULL) and ``prev_sum_<i>`` values of ``sum_col`` for the
    ``lookback`` preceding rows.  ``order`` must make rows unique within a key.
    """
    spark = df.sparkSession
    chunks = chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    data = _chunked(df, key, order, chunks)
    local = Window.partitionBy(_CHUNK, key).orderBy(*order)
    cols = {
        "__lseq": F.row_number().over(local),
        "__lcnt": F.count(F.lit(1)).over(Window.partitionBy(_CHUNK, key)),
        "__next_l": F.lead(value, 1).over(local),
    }
    for i in range(1, lookback + 1):
        cols[f"__prev_l{i}"] = F.lag(value, i).over(local)
        if sum_col:
            cols[f"__psum_l{i}"] = F.lag(sum_col, i).over(local)
    if sum_col:
        cols["__lsum"] = F.sum(sum_col).over(local.rowsBetween(Window.unboundedPreceding, 0))
    data = data.withColumns(cols)

    # Per chunk: its first and last key (rows are sorted by key within a chunk).
    bounds = data.groupBy(_CHUNK).agg(F.min(key).alias("__first_key"), F.max(key).alias("__last_key"))
    edge_rows = data.join(
        F.broadcast(bounds),
        (data[_CHUNK] == bounds[_CHUNK]) & ((data[key] == bounds["__first_key"]) | (data[key] == bounds["__last_key"])),
        "left_semi",
    )
    # Summary per (chunk, edge key): row count, sum, first value, last `lookback` values.
    tail_item = F.struct(F.col("__lseq").alias("s"), F.col(value).alias("v"), *([F.col(sum_col).alias("w")] if sum_col else []))
    # Only the last `lookback` rows of a key in a chunk are collected, so a group never grows with the data.
    tail = F.array_sort(F.collect_list(F.when(F.col("__lseq") > F.col("__lcnt") - lookback, tail_item)))
    summary = edge_rows.groupBy(_CHUNK, key).agg(
        F.count(F.lit(1)).alias("__n"),
        *([F.sum(sum_col).alias("__s")] if sum_col else []),
        F.min_by(F.col(value), F.col("__lseq")).alias("__first_v"),
        tail.alias("__tail"),
    )
    # Prefix values per key over earlier chunks; the summary has at most two rows per chunk.
    kw = Window.partitionBy(key).orderBy(_CHUNK)
    before = kw.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        _CHUNK,
        key,
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off_n"),
        *([F.sum("__s").over(before).alias("__off_s")] if sum_col else []),
        F.lead("__first_v", 1).over(kw).alias("__next_chunk_first"),
        F.flatten(F.collect_list("__tail").over(kw.rowsBetween(-lookback, -1))).alias("__prev_tail"),
    )
    out = data.join(summary, [_CHUNK, key], "left")
    prev_tail = F.coalesce(F.col("__prev_tail"), F.array())
    n_tail = F.size(prev_tail)
    res = {
        "seq": F.col("__lseq") + F.coalesce(F.col("__off_n"), F.lit(0)),
        "next_1": F.coalesce(F.col("__next_l"), F.when(F.col("__next_l").isNull(), F.col("__next_chunk_first"))),
    }
    # next_1 from the next chunk applies only to the last local row of the key in this chunk.
    is_last_local = F.lead(F.lit(1), 1).over(Window.partitionBy(_CHUNK, key).orderBy(*order)).isNull()
    res["next_1"] = F.when(is_last_local, F.col("__next_chunk_first")).otherwise(F.col("__next_l"))
    for i in range(1, lookback + 1):
        # Row i back: local when it exists, else the (i - lseq + 1)-th element from the end of the tail.
        from_tail = F.when(n_tail - (F.lit(i) - F.col("__lseq")) >= 1, F.get(prev_tail, n_tail - (F.lit(i) - F.col("__lseq")) - 1))
        res[f"prev_{i}"] = F.when(F.col("__lseq") > i, F.col(f"__prev_l{i}")).otherwise(from_tail["v"])
        if sum_col:
            res[f"prev_sum_{i}"] = F.when(F.col("__lseq") > i, F.col(f"__psum_l{i}")).otherwise(from_tail["w"])
    if sum_col:
        res["run_sum"] = F.when(
            F.col("__lsum").isNull() & F.col("__off_s").isNull(), F.lit(None)
        ).otherwise(F.coalesce(F.col("__lsum"), F.lit(0)) + F.coalesce(F.col("__off_s"), F.lit(0)))
    out = out.withColumns(res)
    return out.drop(*[c for c in out.columns if c.startswith("__")])
