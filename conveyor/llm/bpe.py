"""Byte-pair encoding and decoding with a vocabulary file of word-end BPE.

Within a word, a segment tree stands over the ranks of all adjacent pairs.  Its
root yields the leftmost pair of lowest rank; after a merge only the pairs beside
it change, each in logarithmic time, until no pair can be merged.  So a word of
any length takes n log n steps.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyor.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPACES, CONTROLS = re.compile(f"[{SPACE}]+"), re.compile(r"[\x1c-\x1f]")
PART = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{L}\p{N}" + SPACE + "]+")
REMEMBERED = 200_000
NO_PAIR = 1 << 62


class PairTree:
    """A segment tree of minima over the ranks of adjacent pairs, one leaf for each place."""

    def __init__(self, ranks: list[int]):
        self.size = 1 << max(0, len(ranks) - 1).bit_length()
        self.shift = self.size.bit_length()
        leaves = [rank if rank == NO_PAIR else rank << self.shift | i for i, rank in enumerate(ranks)]
        self.tree = tree = [NO_PAIR] * self.size + leaves + [NO_PAIR] * (self.size - len(leaves))
        for node in range(self.size - 1, 0, -1):
            left, right = tree[2 * node], tree[2 * node + 1]
            tree[node] = left if left < right else right

    def first(self) -> int | None:
        """The leftmost place of lowest rank."""
        root = self.tree[1]
        return None if root == NO_PAIR else root & ((1 << self.shift) - 1)

    def set(self, place: int, rank: int) -> None:
        tree, node = self.tree, place + self.size
        least = rank if rank == NO_PAIR else rank << self.shift | place
        if tree[node] == least:
            return
        tree[node] = least
        while node > 1:
            beside = tree[node ^ 1]
            if beside < least:
                least = beside
            node >>= 1
            if tree[node] == least:  # nor does anything above change
                break
            tree[node] = least


class Remembered(dict):
    """Results of ``compute`` for short texts: the latest ones, up to twice ``REMEMBERED``."""

    def __init__(self, compute: Callable[[str], bytes]):
        self.compute, self.older = compute, {}

    def __missing__(self, text: str) -> bytes:
        found = self.older.get(text)
        if found is None:
            found = self.compute(text)
        if len(text) <= 40:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[text] = found
        return found


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class WordBpe:
    """Encodes and decodes texts with one vocabulary; words already met are remembered, up to a bound."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self.ranks = {(self.ids[left], self.ids[right]): rank for rank, (left, right) in enumerate(pairs)}
        self.merged = [self.ids[left + right] for left, right in pairs]
        names = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        self.names = pa.array([names.get(i, "") + " " for i in range(max(names) + 1)], pa.large_string())
        letters = _byte_letters()
        self.bytes, self.last_bytes = [self.ids.get(x) for x in letters], [self.ids.get(x + self.end) for x in letters]
        self.between = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.chunks = Remembered(self._chunk)

    def merge(self, symbols: list[int]) -> list[int]:
        """Merge adjacent pairs by rank, the leftmost first among equal ones, until none is left."""
        end = len(symbols)
        if end < 2:
            return symbols
        symbols, rank_of = [*symbols], self.ranks.get
        after, before = [*range(1, end + 1)], [*range(-1, end - 1)]
        pairs = PairTree([rank_of(pair, NO_PAIR) for pair in zip(symbols, symbols[1:])])
        while (i := pairs.first()) is not None:
            gone = after[i]
            symbols[i] = new = self.merged[self.ranks[symbols[i], symbols[gone]]]
            symbols[gone] = -1
            after[i] = right = after[gone]
            if right < end:
                before[right] = i
                pairs.set(gone, NO_PAIR)
                pairs.set(i, rank_of((new, symbols[right]), NO_PAIR))
            else:
                pairs.set(i, NO_PAIR)
                if gone < end - 1:
                    pairs.set(gone, NO_PAIR)
            if (left := before[i]) >= 0:
                pairs.set(left, rank_of((symbols[left], new), NO_PAIR))
        return [s for s in symbols if s >= 0]

    def _chunk(self, chunk: str) -> bytes:
        """Token ids of a run without white space, which may have several parts."""
        parts = PART.findall(chunk)
        if parts != [chunk]:
            return b"".join(map(self.chunks.__getitem__, parts))
        *data, last = chunk.encode("utf-8", "replace")
        symbols = [*map(self.bytes.__getitem__, data), self.last_bytes[last]]
        return np.array(self.merge([s for s in symbols if s is not None]), "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """Token ids of a whole text, as little-endian unsigned 32-bit integers."""
        text = text or ""
        if self.between and "<" in text:
            found = [np.array([self.special[x]], "<u4").tobytes() if x in self.special else self._plain(x) for x in self.between.split(text)]
            return b"".join(found)
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # no form of its own at the end of a word
        text = text.lower()
        chunks = SPACES.split(text) if CONTROLS.search(text) else text.split()  # to split() these controls are spaces
        return b"".join(map(self.chunks.__getitem__, chunks))

    def decode(self, ids: bytes) -> bytes:
        """Token names joined by spaces, the vocabulary's own form of a decoded text, as UTF-8."""
        if not ids:
            return b""
        names = self.names.take(pa.Array.from_buffers(pa.uint32(), len(ids) // 4, [None, pa.py_buffer(ids)]))
        _, ends, data = names.buffers()
        return data[: int(np.frombuffer(ends, "<i8")[len(names)]) - 1].to_pybytes()


@lru_cache(maxsize=2)
def load_bpe(vocabulary: str) -> WordBpe:
    """The encoder for the content of a vocabulary file, kept by a Python worker from task to task."""
    return WordBpe(vocabulary)


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> str:
    """Content of a vocabulary file; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def few_at_a_time(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Batches of 256 rows at most: the ids of a text take three times its room, so those of a usual batch fill hundreds of MB."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield batch.slice(start, 256)


def bpe_encode(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """Token ids of a text column, as arrays; a null text has none."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = load_bpe(shared.value)
        for batch in few_at_a_time(texts):
            found = [bpe.encode(text) for text in batch.to_pylist()]
            offsets = np.cumsum([0, *(len(x) // 4 for x in found)])
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))

    return encode(text)


def bpe_decode(spark: SparkSession, ids: Column, vocabulary: str) -> Column:
    """The text for a column of token id arrays; null ids give an empty text."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def decode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = load_bpe(shared.value)
        for batch in arrays:
            yield pa.array([bpe.decode(np.array(x or [], "<u4").tobytes()).decode() for x in batch.to_pylist()], pa.string())

    return decode(ids)


def bpe_round_trip(df: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Replace a text column by ``n_tokens`` and digests of its token ids and of their decoded text.

    A null or empty text has no tokens and the digests of empty values.  Other
    columns stay, except those named like a result, which it replaces.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)
    names = ["n_tokens", "ids_sha256", "decoded_sha256"]

    @F.arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
    def digest(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = load_bpe(shared.value)
        for batch in few_at_a_time(texts):
            sizes, ids_sha, text_sha = [], [], []
            for value in batch.to_pylist():
                ids = bpe.encode(value)
                sizes.append(len(ids) // 4)
                ids_sha.append(hashlib.sha256(ids).hexdigest())
                text_sha.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())], names)

    columns = [F.col(f"`{c}`") for c in df.columns if c not in (text, *names)]
    return df.select(*columns, digest(F.col(text)).alias("__digest")).select(*columns, "__digest.*")


def document_token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and digests of the encoded and decoded form of every document."""
    return bpe_round_trip(read_table(spark, base_dir, "documents").select("doc_id", "text"), read_vocabulary())


def encode_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with their ``token_ids`` and ``n_tokens``, ready for training."""
    encoded = docs.withColumn("token_ids", bpe_encode(spark, F.col("text"), read_vocabulary()))
    return encoded.withColumn("n_tokens", F.size("token_ids"))
