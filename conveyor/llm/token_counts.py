"""Token counts by section, from one encoding of the whole document.

Encoding sections on their own would change the tokens at their edges.  Here the
whole text is encoded once, every token keeps its span of characters, and an
interval join gives it to a section: the one that holds most of its characters,
the earlier one if two hold as many.  A token between sections goes to the last
section that begins before it, or to the first.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyor.sources.tables import read_table

RANKS = "byte_bpe_50k.tiktoken"
LINES = r"[^\n]+"
#: The split pattern published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def load_encoding(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder for the content of a rank file, and the length in bytes of every token."""
    tokens = {base64.b64decode(t): int(i) for t, i in map(bytes.split, ranks.splitlines())}
    sizes = np.zeros(max(tokens.values()) + 1, np.int64)
    sizes[[*tokens.values()]] = [*map(len, tokens)]
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens={}), sizes


def read_ranks(folder: str | None = None, name: str = RANKS) -> bytes:
    """Content of a rank file; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_spans(text: str, encoding: tiktoken.Encoding, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First character and end of every token; tokens that share a character both count it as theirs."""
    ends = np.cumsum(sizes[encoding.encode_to_numpy(text, disallowed_special=())])
    starts = np.concatenate([np.zeros(1, np.int64), ends])[:-1]
    if not text.isascii():
        data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        begun = np.concatenate([np.zeros(1, np.int64), np.cumsum((data & 0xC0) != 0x80)])
        starts, ends = begun[starts + 1] - 1, begun[ends]
    return starts, ends


def assign_tokens(starts: np.ndarray, ends: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The section of every token, and whether it crosses a boundary; ``left`` and ``right`` are sorted, disjoint sections."""
    first = np.searchsorted(right, starts, "right")
    last = np.searchsorted(left, ends, "left") - 1
    chosen = np.clip(np.minimum(first, last), 0, None)
    for i in np.flatnonzero(last > first):
        own = slice(first[i], last[i] + 1)
        chosen[i] = first[i] + np.argmax(np.minimum(right[own], ends[i]) - np.maximum(left[own], starts[i]))
    edge = (first > last) | (last > first) | (starts < left[chosen]) | (ends > right[chosen])
    return chosen, edge


def count_section_tokens(df: DataFrame, ranks: bytes, text: str = "text", section: str = LINES) -> DataFrame:
    """Replace a text column by ``n_tokens``, ``n_boundary`` and ``sections``.

    Sections are the matches of the pattern ``section``, lines by default, each with its
    first character, end and tokens; together they hold all tokens of the document.
    ``n_boundary`` counts the tokens that cross an edge of a section.  A null, empty or
    sectionless text has no sections; what tokens it has still count in ``n_tokens``.
    Columns named like a result are replaced.
    """
    shared, names = df.sparkSession.sparkContext.broadcast(ranks), ["n_tokens", "n_boundary", "sections"]
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("n_tokens", pa.int32())]))

    @F.arrow_udf("struct<n_tokens: bigint, n_boundary: bigint, sections: array<struct<start: int, end: int, n_tokens: int>>>")
    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding, sizes = load_encoding(shared.value)
        find = re.compile(section).finditer
        for batch in texts:
            totals, edges, lengths, tables = [], [], [0], [np.zeros((0, 3), np.int32)]
            for value in batch.to_pylist():
                value = value or ""
                starts, ends = token_spans(value, encoding, sizes)
                spans = np.array([m.span() for m in find(value)], np.int64).reshape(-1, 2)
                edge = np.zeros(0, bool)
                if len(spans):
                    chosen, edge = assign_tokens(starts, ends, spans[:, 0], spans[:, 1])
                    tables.append(np.column_stack([spans, np.bincount(chosen, minlength=len(spans))]).astype(np.int32))
                totals.append(len(starts))
                edges.append(int(edge.sum()))
                lengths.append(len(spans))
            flat = np.concatenate(tables)
            rows = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(flat[:, i])) for i in range(3)], fields=[*kind.value_type])
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum(lengths), pa.int32()), rows)
            yield pa.StructArray.from_arrays([pa.array(totals, pa.int64()), pa.array(edges, pa.int64()), lists], names)

    columns = [F.col(f"`{c}`") for c in df.columns if c not in (text, *names)]
    return df.select(*columns, count(F.col(text)).alias("__count")).select(*columns, "__count.*")


def document_line_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    return count_section_tokens(read_table(spark, base_dir, "documents").select("doc_id", "text"), read_ranks())
