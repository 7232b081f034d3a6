"""Hashed n-grams of one text as numpy arrays, and their counts over a whole table.

Texts are hashed as UTF-8 bytes.  A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
PIECE = 1 << 16
_ROOT = 0x100000001B3
_ROOT_INVERSE = pow(_ROOT, -1, 1 << 64)


def pieces(text: str | None, overlap: int) -> Iterator[np.ndarray]:
    """The whole text as byte arrays of bounded length; each repeats the last ``overlap`` bytes before it."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    for start in range(0, len(data), PIECE):
        yield data[max(0, start - overlap) : start + PIECE]


def byte_grams(data: np.ndarray, n: int) -> np.ndarray:
    """The bucket of every run of ``n`` bytes, up to 4."""
    size = max(0, len(data) - n + 1)
    code = data[:size].astype(np.uint32)
    for i in range(1, n):
        code <<= 8
        code |= data[i : i + size]
    code *= np.uint32(0x9E3779B1)
    code >>= 16
    return code


def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n, base, np.uint64))])


_UP, _DOWN = _powers(_ROOT, PIECE + 8), _powers(_ROOT_INVERSE, PIECE + 8)


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit polynomial hash of every word (run of bytes other than ASCII white space), and where it starts."""
    solid = np.concatenate([[False], (data != 32) & ((data < 9) | (data > 13)), [False]])
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * _UP[: len(data)])])
    return (sums[ends] - sums[starts]) * _DOWN[starts], starts


def word_shift(size: int) -> np.uint64:
    """What the hash of a word's rest is multiplied by before it is added to that of its first ``size`` bytes."""
    return np.uint64(pow(_ROOT, size, 1 << 64))


_PLACES = 256 * np.arange(8)
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def count_bits(hashes: np.ndarray) -> np.ndarray:
    """For each of 64 bits, lowest first, in how many of the hashes it is set; counted by byte value."""
    values = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _PLACES).ravel(), minlength=2048)
    return np.einsum("pv,vb->pb", values.reshape(8, 256), _BITS).ravel()


def count_grams(
    df: DataFrame, key: str, text: str, grams: Callable[[str | None], Iterator[np.ndarray]], buckets: int
) -> DataFrame:
    """Gram counts of all texts by ``key`` (a text column with few values; null is a value of its own): rows (key, bucket, n).

    Each task adds up its own texts first, so what is shuffled depends on tasks,
    keys and buckets, not on the length of the texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str | None, np.ndarray] = {}
        waiting: dict[str | None, list[np.ndarray]] = {}

        def add(name: str | None) -> None:
            if codes := waiting.pop(name, []):
                totals[name] = totals.get(name, 0) + np.bincount(np.concatenate(codes), minlength=buckets)

        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for codes in grams(value):
                    waiting.setdefault(name, []).append(codes)
                    if len(waiting[name]) >= 256:
                        add(name)
        for name in [*waiting]:
            add(name)
        for name, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(total[used])],
                ["key", "bucket", "n"],
            )

    rows = df.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(count, "key string, bucket int, n bigint").groupBy("key", "bucket").agg(F.sum("n").alias("n"))
