"""Quality rules on counts of words, symbols and repetitions, joined by an isolation forest.

Fixed rules drop texts that are too short or mostly repetition.  For the others, labelled
good texts bound what each statistic normally is, and a forest of random splits
judges how far a text lies outside of the bounds: the fewer splits it takes to set a text apart, the
odder it is.  The score from which texts are dropped is the one that parts labelled
texts with the fewest errors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from conveyor.llm.quality import uniform
from conveyor.llm.words import word_array
from conveyor.sinks.keyed import stage
from conveyor.sources.tables import read_table

COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
LEAST_WORDS, MOST_REPEATED = 50, 0.5
#: Share of labelled good texts that may lie beyond either bound of a statistic.
BEYOND = 0.002
#: Trees, and rows that each of them splits; the forest is fitted on a sample of as many rows as all trees take.
TREES, ROWS, DEPTH = 100, 256, 8
BINS = 4096

_SOLID = np.ones(256, bool)
_SOLID[[9, 10, 11, 12, 13, 32]] = False
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[*b"#*$%&|<>"]] = True


def count_text(text: str | None) -> tuple[int, ...]:
    """``COUNTS`` of one whole text; a null text has none."""
    data = (text or "").encode("utf-8", "replace")
    lines = [line for line in data.split(b"\n") if line.strip()]
    codes = np.frombuffer(data, np.uint8)
    solid = _SOLID[codes]
    words = word_array(codes, solid).dictionary_encode()
    own, kinds = words.indices.to_numpy().astype(np.int64), len(words.dictionary)
    repeated = np.zeros(len(own), bool)
    if len(own) > 3:
        _, pairs = np.unique(own[:-1] * kinds + own[1:], return_inverse=True)
        _, runs, times = np.unique(pairs[:-1] * kinds + own[2:], return_inverse=True, return_counts=True)
        again = times[runs] > 1
        for i in range(3):
            repeated[i : i + len(again)] |= again
    chars = int(np.count_nonzero(solid & ((codes & 0xC0) != 0x80)))
    return len(own), chars, int(_SYMBOL[codes].sum()), len(lines), len(lines) - len(set(lines)), int(repeated.sum())


@F.arrow_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def text_counts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        counts = np.array([count_text(text.as_py()) for text in batch], np.int64).reshape(-1, len(COUNTS))
        yield pa.StructArray.from_arrays([pa.array(column) for column in counts.T], COUNTS)


class IsolationForest:
    """Random splits of samples; full binary trees, as arrays."""

    def __init__(self, rows: np.ndarray, seed: int = 0):
        random, inner = np.random.default_rng(seed), 2**DEPTH - 1
        self.columns, self.limits = np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf)
        self.lengths = np.zeros((TREES, inner + 1))
        for tree in range(TREES):
            sample = rows[random.choice(len(rows), min(ROWS, len(rows)), replace=False)]
            waiting = [(0, 0, sample)]
            while waiting:
                node, depth, part = waiting.pop()
                low, high = part.min(axis=0), part.max(axis=0)
                uneven = np.flatnonzero(high > low)
                if depth == DEPTH or not len(uneven):
                    below = 2 ** (DEPTH - depth)
                    first = (node + 1) * below - 1 - inner
                    self.lengths[tree, first : first + below] = depth + self._further(len(part))
                    continue
                column = random.choice(uneven)
                limit = random.uniform(low[column], high[column])
                self.columns[tree, node], self.limits[tree, node] = column, limit
                above = part[:, column] > limit
                waiting += [(2 * node + 1, depth + 1, part[~above]), (2 * node + 2, depth + 1, part[above])]
        self.usual = max(self._further(min(ROWS, len(rows))), 1.0)

    @staticmethod
    def _further(n: int) -> float:
        """Mean number of splits that would part ``n`` rows."""
        return 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else float(n == 2)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """How odd each row is, from 0 to 1."""
        total, places = np.zeros(len(rows)), np.arange(len(rows))
        for columns, limits, lengths in zip(self.columns, self.limits, self.lengths):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[places, columns[node]] > limits[node])
            total += lengths[node - len(limits)]
        return 2 ** (-total / TREES / self.usual)


def _statistics() -> dict[str, Column]:
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {
        "word_length": F.col("word_chars") / words,
        "symbols": F.col("n_symbols") / words,
        "dup_lines": F.col("n_dup_lines") / lines,
        "repeated": F.col("n_repeat_words") / words,
    }


def _odd_from(judged: DataFrame) -> float:
    """The score from which labelled texts are dropped with the fewest errors; the middle one if several are as good."""
    bins = np.zeros((2, BINS + 1))
    for row in judged.groupBy("quality", F.floor(F.col("oddness") * BINS).cast("int").alias("bin")).count().collect():
        bins[row["quality"], row["bin"]] = row["count"]
    bad, good = bins
    if not bad.any() or not good.any():
        return math.inf
    errors = np.concatenate([[0], np.cumsum(bad)]) + good.sum() - np.concatenate([[0], np.cumsum(good)])
    best = np.flatnonzero(errors == errors.min())
    return float(best[len(best) // 2]) / BINS


def judge_texts(df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Replace a text column by its counts, ``base_failed``, ``oddness`` (0 to 1) and ``kept``.

    ``labels`` has ``key`` and ``quality`` (1 good, 0 bad; the lowest counts if a key repeats).  Null and empty texts fail the
    base rules, and so do those of under 50 words or with over half of their words in
    repeated runs of three.  Without labels of both kinds, all others are kept.  Rows may repeat; columns named
    like a result are replaced.
    """
    results = [*COUNTS, "base_failed", "oddness", "kept"]
    others = [F.col(f"`{c}`") for c in df.columns if c not in (text, *results)]
    counted = df.select(*others, text_counts(F.col(text)).alias("__counts")).select(*others, "__counts.*")
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > F.col("n_words") * MOST_REPEATED)
    counted = stage(counted.withColumn("base_failed", failed), "text-counts")

    known = labels.where(f"`{key}` is not null and quality in (0, 1)").groupBy(F.col(key).alias("__key")).agg(F.min("quality").cast("int").alias("quality"))
    statistics = _statistics()
    plausible = counted.where("not base_failed").select(key, *(c.alias(name) for name, c in statistics.items()))
    labelled = plausible.join(known, F.col(key) == F.col("__key"))
    usual = labelled.where("quality = 1").agg(*(F.percentile_approx(name, [BEYOND, 1 - BEYOND], 10_000).alias(name) for name in statistics)).first()
    if usual[0] is None:
        return counted.select(*others, *COUNTS, "base_failed", F.lit(0.0).alias("oddness"), (~F.col("base_failed")).alias("kept"))

    beyond = [F.least(c - usual[name][0], F.lit(0.0)) + F.greatest(c - usual[name][1], F.lit(0.0)) for name, c in statistics.items()]
    rows, size = counted.where("not base_failed").count(), TREES * ROWS
    chance = uniform(key, *COUNTS, seed=11)
    drawn = counted.where("not base_failed").where(chance < 2 * size / rows).orderBy(chance).limit(size)
    sample = drawn.select(*(c.alias(name) for name, c in zip(statistics, beyond))).toPandas()
    forest = df.sparkSession.sparkContext.broadcast(IsolationForest(sample.to_numpy()))

    @F.arrow_udf("double")
    def oddness(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            yield pa.array(forest.value.score(np.stack([c.to_numpy(zero_copy_only=False) for c in columns], axis=1)))

    scored = counted.withColumn("oddness", oddness(*beyond))
    judged = scored.where("not base_failed").join(known, F.col(key) == F.col("__key"))
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("oddness") < _odd_from(judged))).select(*others, *results)


def document_rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of every document, and whether the rules keep it."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return judge_texts(docs, read_table(spark, base_dir, "labels"))
