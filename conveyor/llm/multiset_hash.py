"""Document fingerprints that add up: a homomorphic hash of the multiset of paragraphs.

Every paragraph (line) is hashed to a wide vector, and a document's fingerprint is
the sum of its paragraphs' vectors, each number modulo a power of two.  The order of
paragraphs does not matter, and one can be added or taken away without the others.
A vector has two parts: 32 numbers modulo 2^16 from a digest of the exact paragraph,
which tell whether two texts are equal, and 128 numbers modulo 2^32 from its runs of
three words, whose angle tells how much two texts share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyor.llm.grams import count_bits, pieces, word_hashes, word_shift
from conveyor.sources.tables import read_table

EXACT, SHARED = 32, 128
_FACTORS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def _mix(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ (codes >> np.uint64(32))) * _FACTORS[3]
    codes = (codes ^ (codes >> np.uint64(29))) * _FACTORS[3]
    return codes ^ (codes >> np.uint64(32))


class Fingerprint:
    """A sum of paragraph vectors; ``+`` and ``-`` add and remove the paragraphs of another."""

    __slots__ = ("exact", "shared")

    def __init__(self, exact: np.ndarray, shared: np.ndarray):
        self.exact, self.shared = exact, shared

    def __add__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.exact + other.exact, self.shared + other.shared)

    def __sub__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.exact - other.exact, self.shared - other.shared)

    def __str__(self) -> str:
        return self.exact.astype("<u2").tobytes().hex() + self.shared.astype("<u4").tobytes().hex()

    def likeness(self, other: Fingerprint) -> float:
        """1 for equal fingerprints, else the cosine of the shared parts, 0 at least."""
        if (self.exact == other.exact).all() and (self.shared == other.shared).all():
            return 1.0
        a, b = (x.shared.view(np.int32).astype(np.float64) for x in (self, other))
        size = float(np.sqrt((a @ a) * (b @ b)))
        return min(1.0, max(0.0, float(a @ b) / size)) if size else 0.0


def _runs(words: np.ndarray, line: np.ndarray) -> np.ndarray:
    """A hash of the three words from each word on; a run ends with its line."""
    runs = words * _FACTORS[0]
    for step in (1, 2):
        runs[:-step] += np.where(line[step:] == line[:-step], words[step:] * _FACTORS[step], np.uint64(0))
    return _mix(runs)


def word_runs(text: str | None) -> Iterator[np.ndarray]:
    """The hashes of all runs of three words in a text, as arrays of bounded length.

    They depend only on the lines: where one array ends, the last words wait for those
    that follow, and a word that goes on is hashed as one.
    """
    words, line, lines, size = np.empty(0, np.uint64), np.empty(0, np.int64), 0, 0
    for data in pieces(text, 0):
        if len(words) > 3:
            yield _runs(words, line)[:-3]
            words, line = words[-3:], line[-3:]
        own, starts = word_hashes(data)
        breaks = np.flatnonzero(data == 10)
        own_line = lines + np.searchsorted(breaks, starts)
        lines += len(breaks)
        goes_on = size > 0 and not data[:1].tobytes().isspace()
        if goes_on:
            words[-1:] += own[:1] * word_shift(size)
        # Bytes so far of a word that may go on in the next piece.
        begun = size if goes_on and len(own) == 1 else 0
        size = 0 if data[-1:].tobytes().isspace() else begun + len(data) - int(starts[-1])
        words, line = np.concatenate([words, own[goes_on:]]), np.concatenate([line, own_line[goes_on:]])
    if len(words):
        yield _runs(words, line)


def fingerprint(text: str | None) -> Fingerprint:
    """The fingerprint of a whole text; null counts as empty, which is one empty paragraph."""
    lines = (text or "").encode("utf-8", "replace").split(b"\n")
    digests = b"".join([hashlib.blake2b(line).digest() for line in lines])
    exact = np.frombuffer(digests, "<u2").reshape(-1, EXACT).sum(0, dtype=np.uint16)
    shared = np.zeros(SHARED, np.int64)
    for runs in word_runs(text):
        shared += 2 * np.concatenate([count_bits(runs), count_bits(_mix(runs + _FACTORS[0]))]) - len(runs)
    return Fingerprint(exact, shared.astype(np.uint32))


def add_fingerprint(df: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of each whole text as hexadecimal digits; equal texts have equal ones."""

    @F.arrow_udf("string")
    def mark(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([str(fingerprint(t)) for t in batch.to_pylist()], pa.string())

    return df.withColumn(name, mark(F.col(text)))


def replace_end(text: str, other: str, count: int) -> tuple[str, Fingerprint, Fingerprint]:
    """``text`` with its last ``count`` characters replaced by as many of ``other``, and the fingerprints of both.

    Paragraphs before the change are hashed once and counted in both.
    """
    edited = text[: len(text) - count] + other[:count]
    begin = text.rfind("\n", 0, len(text) - count)
    old, new = fingerprint(text[begin + 1 :]), fingerprint(edited[begin + 1 :])
    if begin < 0:
        return edited, old, new
    head = fingerprint(text[:begin])
    return edited, head + old, head + new


def beside_next(df: DataFrame, key: str, text: str, buckets: int) -> DataFrame:
    """Rows (bucket, last, key, text) cut into ranges of the key, each followed by the row that comes next in descending order.

    The driver holds the bounds and the highest key of each range, no rows.  Texts are shuffled once.
    """
    docs = df.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    shares = [i / buckets for i in range(1, buckets)]
    bounds = np.array(sorted({*(docs.agg(F.percentile_approx("key", shares, 10 * buckets)).first()[0] or [])}), np.int64)

    @F.arrow_udf("int")
    def place(keys: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in keys:
            yield pa.array(np.searchsorted(bounds, batch.to_numpy(zero_copy_only=False)), pa.int32())

    tops = sorted(tuple(r) for r in docs.select("key").groupBy(place("key").alias("bucket")).agg(F.max("key")).collect())
    leads = {top: tops[(i + 1) % len(tops)][0] for i, (_, top) in enumerate(tops)}  # a range's first row ends the range above it

    @F.arrow_udf("array<int>")
    def places(keys: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in keys:
            values = batch.to_pylist()
            own = np.searchsorted(bounds, np.array(values, np.int64)).tolist()
            yield pa.array([[b, -1 - leads[k]] if k in leads else [b] for k, b in zip(values, own)], pa.list_(pa.int32()))

    rows = docs.select("key", "text", F.explode(places("key")).alias("place"))
    rows = rows.select(F.when(F.col("place") < 0, -1 - F.col("place")).otherwise(F.col("place")).alias("bucket"), (F.col("place") < 0).alias("last"), "key", "text")
    return rows.repartition("bucket").sortWithinPartitions("bucket", "last", F.desc("key"), "text")


def compare_edited(df: DataFrame, key: str = "doc_id", text: str = "text", buckets: int | None = None) -> DataFrame:
    """Fingerprint each text, and the text with its last third replaced by the beginning of the next one.

    The next text is that of the next smaller key, after the smallest that of the largest.
    Rows: key, ``n_chars``, ``edited_sha256``, both fingerprints, and the likeness of the
    text's to the edited text's and to the next text's.  Null texts count as empty, rows
    with a null key are left out, rows that repeat a key follow each other by text, and an only row
    is its own next.
    """
    rows = beside_next(df.where(F.col(key).isNotNull()), key, text, buckets or 8 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    schema = f"{key} bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            out = []
            for _, last, doc, value in zip(*(c.to_pylist() for c in batch.columns)):
                if waiting:
                    before, old = waiting
                    edited, own, changed = replace_end(old, value, len(old) // 3)
                    digest = hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest()
                    out.append((before, len(old), digest, str(own), str(changed), own.likeness(changed), own.likeness(fingerprint(value))))
                waiting = None if last else (doc, value)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], [key, *schema.replace(",", "").split()[2::2]])

    return rows.mapInArrow(compare, schema)


def document_edit_likeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they are."""
    return compare_edited(read_table(spark, base_dir, "documents"))
