"""Quality selection by importance resampling.

Two hashed n-gram models are counted: one over texts known to be good, one over
the whole table.  The log ratio of a text's probability under both is its
importance weight.  Adding Gumbel noise to the log weights and keeping the k
largest sums draws k texts in proportion to their weights, without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyor.llm.grams import BUCKETS, byte_grams, count_grams, pieces, word_hashes
from conveyor.session import checkpoint_root
from conveyor.sources.tables import read_table


def _grams(text: str | None) -> Iterator[np.ndarray]:
    """Runs of three bytes, then pairs of words; a word's repetition is the same pair whatever the word."""
    for data in pieces(text, 2):
        yield byte_grams(data, 3)
        words, _ = word_hashes(data)
        pairs = (words[1:] - words[:-1]) * np.uint64(0x9E3779B97F4A7C15)
        yield (pairs >> np.uint64(48)).astype(np.uint32) + np.uint32(BUCKETS)


def fit_importance(df: DataFrame, target: str, text: str = "text") -> np.ndarray:
    """Log ratio of each n-gram's share in the rows where ``target`` is true to its share in all rows."""
    rows = count_grams(df, target, text, _grams, 2 * BUCKETS).toPandas()
    raw, good = np.zeros(2 * BUCKETS), np.zeros(2 * BUCKETS)
    np.add.at(raw, rows["bucket"], rows["n"])
    chosen = rows[rows["key"] == "true"]
    good[chosen["bucket"]] = chosen["n"]
    if not good.any():
        return np.zeros(2 * BUCKETS, np.float32)
    ratio = [np.log((g + 1) / (g + 1).sum()) - np.log((r + 1) / (r + 1).sum()) for g, r in zip(np.split(good, 2), np.split(raw, 2))]
    return np.concatenate(ratio).astype(np.float32)


def uniform(*key: str, seed: int) -> Column:
    """A number between 0 and 1, exclusive, that depends on the key columns and ``seed`` alone."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 12) + F.lit(0.5)) * F.lit(2.0**-52)


def kth_largest(df: DataFrame, value: str, k: int, bins: int = 4096) -> float | None:
    """The exact ``k``-th largest number in a column: histograms narrow the range until few values are left.

    Null if there are fewer than ``k``.  ``df`` is read a few times and should be stored.
    """
    low, high = df.agg(F.min(value), F.max(value)).first()
    if low is None or k < 1 or df.where(F.col(value).isNotNull()).count() < k:
        return None
    while low < high:
        width = (high - low) / bins
        inside = df.where(F.col(value).between(low, high))
        bin_ = F.least(F.floor((F.col(value) - low) / width), F.lit(bins - 1))
        parts = inside.groupBy(bin_.alias("bin")).agg(F.count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high"))
        for part in sorted(parts.collect(), key=lambda x: -x["bin"]):
            if k <= part["n"]:
                break
            k -= part["n"]
        low, high = part["low"], part["high"]
    return low


def importance_keys(df: DataFrame, ratios: np.ndarray, key: list[str], text: str = "text", seed: int = 7) -> DataFrame:
    """Add ``log_weight`` and ``sample_key``, the log weight with Gumbel noise drawn from the key columns.

    A null or empty text has log weight 0.  Equal rows get equal keys.
    """
    shared = df.sparkSession.sparkContext.broadcast(ratios)

    @F.arrow_udf("double")
    def weigh(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            sums = [sum(float(shared.value[codes].sum(dtype=np.float64)) for codes in _grams(x)) for x in batch.to_pylist()]
            yield pa.array(sums, pa.float64())

    noise = -F.log(-F.log(uniform(*key, seed=seed)))
    return df.withColumn("log_weight", weigh(F.col(text))).withColumn("sample_key", F.col("log_weight") + noise)


def best_cut(good: np.ndarray, bad: np.ndarray) -> float:
    """The log weight that parts known good texts from bad ones with the fewest errors."""
    if not len(bad) or not len(good):
        return -np.inf
    values = np.concatenate([good, bad])
    order = np.argsort(values, kind="stable")
    is_bad = np.concatenate([np.zeros(len(good)), np.ones(len(bad))])[order]
    errors = np.concatenate([[len(bad)], len(bad) - np.cumsum(is_bad) + np.cumsum(1 - is_bad)])
    cut, edges = int(np.argmin(errors)), np.concatenate([[-np.inf], values[order], [np.inf]])
    return float((edges[cut] + edges[cut + 1]) / 2)


def select_quality(
    df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", labelled: int = 20_000
) -> DataFrame:
    """Add ``log_weight``, ``sample_key`` and ``kept``: a Gumbel top-k draw of texts like those labelled good.

    ``labels`` has ``key`` and ``quality`` (1 good, 0 bad).  At most ``labelled`` rows of
    either kind teach the target model and the size of the draw: k is the number of
    texts whose log weight lies on the good side of the cut between both.  The raw model,
    the weights and the draw cover every row.  Ties at the k-th key are all kept, and
    without labels every row is.
    """
    checkpoint_root(df.sparkSession)
    known = labels.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("quality").alias("quality"))
    samples = [known.where(F.col("quality") == q).orderBy(F.xxhash64(key), key).limit(labelled) for q in (1, 0)]
    sample = samples[0].union(samples[1]).withColumnRenamed(key, "__key").checkpoint()

    def with_quality(rows: DataFrame) -> DataFrame:  # at most 2 * labelled rows are broadcast
        return rows.join(F.broadcast(sample), F.col(key) == F.col("__key"), "left")

    texts = df.select(key, F.col(text).alias("__text"))
    target = with_quality(texts).withColumn("target", F.coalesce(F.col("quality") == 1, F.lit(False)))
    ratios = fit_importance(target, "target", "__text")
    keys = importance_keys(texts, ratios, [key], "__text").drop("__text").checkpoint()
    judged = with_quality(keys).where("quality IS NOT NULL").select("quality", "log_weight").toPandas()
    good, bad = (judged["log_weight"][judged["quality"] == q].to_numpy() for q in (1, 0))
    size = keys.where(F.col("log_weight") >= best_cut(good, bad)).count()
    least = kth_largest(keys, "sample_key", size)
    kept = F.lit(False) if least is None else F.col("sample_key") >= F.lit(least)
    return importance_keys(df, ratios, [key], text).withColumn("kept", kept)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Importance weight of every document and whether the quality draw keeps it."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return select_quality(docs, read_table(spark, base_dir, "labels")).drop("text")


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the documents that the quality draw takes."""
    return select_quality(docs, read_table(spark, base_dir, "labels")).where("kept").select(*docs.columns)
