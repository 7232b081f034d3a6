"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  One n-gram classifier per bit votes for
1 or 0, and the language whose codeword loses least against all votes wins, so
a few wrong bits do no harm.  When the runner-up is close, the prediction is
flagged as ambiguous.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyor.llm.grams import BUCKETS, byte_grams, count_grams, pieces
from conveyor.sources.tables import read_table

GRAM = 4
UNDETERMINED = "und"
#: Texts with fewer n-grams than this are too short to fit badly for sure; their loss counts less.
SURE = 1000
#: No text with a smaller loss a bit is foreign; votes that say nothing lose 0.69.
LEAST_LOSS = 0.1
_UPPER = np.arange(256, dtype=np.uint8)
_UPPER[65:91] += 32


@dataclass(frozen=True)
class LanguageModel:
    """``codes``: languages x bits of +1 or -1; ``weights``: buckets x bits, the log odds of bit 1."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray


def _grams(text: str | None) -> Iterator[np.ndarray]:
    for data in pieces(text, GRAM - 1):
        yield byte_grams(_UPPER[data], GRAM)


def codebook(n: int) -> np.ndarray:
    """``n`` codewords that differ in many bits: every split of the languages in two for up to 5, else the best of random even splits."""
    if n < 2:
        return np.ones((n, 0), np.float32)
    if n <= 5:
        splits = [s for s in product((1, -1), repeat=n) if s[0] == 1 and -1 in s]
        return np.array(splits, np.float32).T.reshape(n, -1)
    random = np.random.default_rng(n)
    bits = 15 + 5 * math.ceil(math.log2(n))
    halves = np.repeat(np.where(np.arange(n) < n // 2, 1, -1).astype(np.float32)[:, None], bits, axis=1)
    tries = (random.permuted(halves, axis=0) for _ in range(200))
    return min(tries, key=lambda codes: np.max(codes @ codes.T - 2 * bits * np.eye(n)))


def train_language_model(
    df: DataFrame, text: str = "text", lang: str = "lang", texts_per_language: int = 20_000
) -> LanguageModel:
    """Fit the bit classifiers on whole texts of rows whose ``lang`` is not null.

    ``texts_per_language`` bounds the sample: of a more frequent language about so
    many texts are taken, chosen by a hash of the text.  The driver receives at most
    65,536 counts per language.  Without labelled rows the model knows no language.
    """
    known = df.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).where("lang IS NOT NULL")
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if over := [x for x in languages if sizes[x] > texts_per_language]:
        parts = F.create_map(*[F.lit(y) for x in over for y in (x, int(1e6 * texts_per_language / sizes[x]))])
        known = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.coalesce(parts[F.col("lang")], F.lit(1_000_000)))
    counts = np.zeros((len(languages), BUCKETS))
    if languages:
        rows = count_grams(known, "lang", "text", _grams, BUCKETS).toPandas()
        counts[np.searchsorted(languages, rows["key"].to_numpy(str)), rows["bucket"]] = rows["n"]
    codes = codebook(len(languages))
    shares = (counts + 0.1) / (counts + 0.1).sum(1, keepdims=True)  # every language counts alike, however frequent
    ones, zeros = ((codes == bit).astype(float) for bit in (1, -1))
    weights = np.log((ones.T @ shares) / ones.sum(0)[:, None]) - np.log((zeros.T @ shares) / zeros.sum(0)[:, None])
    return LanguageModel(languages, codes, np.ascontiguousarray(weights.T, np.float32))


def _judge(model: LanguageModel, text: str | None) -> tuple[str, float, bool, float]:
    """What ``identify`` gives, and how badly the language's codeword fits the average votes of an n-gram."""
    if not model.languages or not any(map(str.isalpha, text or "")):
        return UNDETERMINED, 0.0, True, 0.0
    votes, n = np.zeros(model.codes.shape[1]), 0
    for codes in _grams(text):
        votes += model.weights[codes].sum(0)
        n += len(codes)
    loss = np.logaddexp(0, -model.codes * votes / math.sqrt(n + 1)).sum(1)
    chance = np.exp(loss.min() - loss)
    chance /= chance.sum()
    best = int(np.argmax(chance))
    misfit = np.logaddexp(0, -model.codes[best] * votes / (n + 1)).sum() / max(1, len(votes)) * min(1, math.sqrt(n / SURE))
    return model.languages[best], float(chance[best]), bool(chance[best] < 0.6), float(misfit)


def identify(model: LanguageModel, text: str | None) -> tuple[str, float, bool]:
    """(language, score from 0 to 1, whether another language is nearly as likely) of one text."""
    return _judge(model, text)[:3]


def _predict(df: DataFrame, model: LanguageModel, text: str) -> DataFrame:
    """``predict_language`` with one more column, ``__misfit``."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double, ambiguous: boolean, __misfit: double>")
    def judge(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = [_judge(shared.value, text) for text in batch.to_pylist()]
            names, scores, doubts, misfits = zip(*found) if found else ((), (), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(doubts, pa.bool_()), pa.array(misfits, pa.float64())],
                ["lang_pred", "score", "ambiguous", "__misfit"],
            )

    columns = [F.col(f"`{c}`") for c in df.columns if c not in ("lang_pred", "score", "ambiguous")]
    return df.select(*columns, judge(F.col(text)).alias("__judged")).select(*columns, "__judged.*")


def predict_language(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``ambiguous``, judged from the whole text alone.

    A text that is null or has no letter gets ``und`` with score 0.  Columns of these
    names are replaced; equal texts get equal results.
    """
    return _predict(df, model, text).drop("__misfit")


def misfit_limits(df: DataFrame, model: LanguageModel, text: str = "text", lang: str = "lang") -> dict[str, float]:
    """By language, the misfit from which a text is in none that the model knows; infinite without labelled rows to tell.

    ``df`` has rows that the model did not learn from.  A limit is three times what 99 of 100
    texts of the language, or of all languages if that is more, stay below.
    """
    known = _predict(df.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")), model, "text").where("lang_pred = lang")
    found = {r[0]: r[1] for r in known.rollup("lang_pred").agg(F.percentile_approx("__misfit", 0.99)).collect()}
    common = found.get(None, math.inf)
    return {x: max(LEAST_LOSS, 3 * common, 3 * found.get(x, 0)) for x in model.languages}


def held_out(key: str = "doc_id") -> F.Column:
    """True for the quarter of all documents that no model learns from, chosen by a checksum of their id."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document; the model learns from three quarters of them, the rest can measure it."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang", held_out().alias("held_out"))
    model = train_language_model(docs.where(~F.col("held_out")))
    return predict_language(docs.select("doc_id", "held_out", "text"), model).drop("text")


def drop_unknown_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the documents in a language that the corpus labels; texts without letters go.

    Other languages show by votes that fit no codeword, which takes two labelled languages
    and a text of some length: one of a few words stays.
    """
    model = train_language_model(docs.where(~held_out()))
    limits = misfit_limits(docs.where(held_out()), model)
    fits = [(F.col("lang_pred") == x) & (F.col("__misfit") <= limit) for x, limit in limits.items()]
    return _predict(docs, model, "text").where(reduce(or_, fits, F.lit(False))).select(*docs.columns)
