"""The words of a text held as an array of bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def word_edges(solid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of true values starts, and where it ends."""
    inside = np.concatenate([[False], solid, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_array(data: np.ndarray, solid: np.ndarray) -> pa.Array:
    """The runs of solid bytes as binary values."""
    starts, ends = word_edges(solid)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[solid])])
