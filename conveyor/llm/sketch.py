"""Hashed counts over a whole table, sent to every task as one bit a bucket."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE = 1 << 16
#: Enough buckets for a sketch that need not grow with its table: 4 MB of bits.
BUCKETS = 1 << 25
#: Bytes in which a task counts; more buckets take more sweeps, each over a range of them.
TABLE = 1 << 27


def full_buckets(
    df: DataFrame, hashes: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], buckets: int, least: int
) -> np.ndarray:
    """Packed bits: whether ``least`` or more of the hashed values of the table fall into each bucket.

    ``hashes`` turns a task's batches into arrays of bucket numbers.  Every task adds up
    its own first; the sums are joined by slices of the buckets, and only bits
    go to the driver.  ``buckets`` is a power of two, 8 or more.  Counts stop at ``least``, so
    that a bucket takes few bytes.
    """
    cell = np.min_scalar_type(least)
    span = min(buckets, TABLE // cell.itemsize)
    width = min(span, SLICE)

    def count(batches: Iterator[pa.RecordBatch], first: int) -> Iterator[pa.RecordBatch]:
        table = np.zeros(span, cell)
        for found in hashes(batches):
            if span < buckets:
                found = found[(found >= first) & (found < first + span)] - first
            found, n = np.unique(found, return_counts=True)
            table[found] = np.minimum(table[found] + n, least)
        for i, part in enumerate(table.reshape(-1, width), first // width):
            if part.any():
                yield pa.RecordBatch.from_pydict({"slice": pa.array([i], pa.int32()), "n": [zlib.compress(part, 1)]})

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                part = sums.setdefault(i, np.zeros(width, np.uint32))
                part += np.frombuffer(zlib.decompress(n), cell)
                np.minimum(part, least, out=part)
        for i, part in sums.items():
            yield pa.RecordBatch.from_pydict({"slice": pa.array([i], pa.int32()), "bits": [np.packbits(part >= least).tobytes()]})

    bits = np.zeros((buckets // width, width // 8), np.uint8)
    for first in range(0, buckets, span):
        counts = df.mapInArrow(partial(count, first=first), "slice int, n binary")
        for row in counts.repartition("slice").mapInArrow(total, "slice int, bits binary").toLocalIterator():
            bits[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def is_full(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The bits of the given buckets."""
    return (bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 > 0
