"""Near-duplicate documents by SimHash fingerprints and a self-join of their binary trie.

Fingerprints that differ in at most ``d`` bits agree in one of ``d + 1`` blocks of
bits.  For each block the fingerprints are turned so that it comes first and are
spread by it; within each block value, the trie of the other bits is joined with
itself: pairs of nodes go down together, add up the bits in which they differ and
are dropped once these are more than ``d``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from conveyor.llm.components import component_labels
from conveyor.llm.grams import count_bits
from conveyor.session import checkpoint_root
from conveyor.sources.tables import read_table

SEED = 42
SPLIT_BITS = 6


def simhash(text: str | None, shingle: int = 3, at_once: int = 1 << 16) -> int:
    """64-bit fingerprint: a bit is set if it is set in over half the hashes of all word shingles.

    A-Z count as a-z, words lie between ASCII white space, a text of fewer words is one
    shingle, and a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    total, ones = max(1, len(words) - shingle + 1), np.zeros(64, np.int64)
    for start in range(0, total, at_once):
        part = words[start : start + at_once + shingle - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(min(shingle, len(words))))))
        ones += count_bits(np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8"))
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little")


def add_fingerprint(df: DataFrame, text: str = "text", name: str = "fingerprint", shingle: int = 3) -> DataFrame:
    """Add the SimHash of each whole text, as a signed 64-bit integer."""

    @F.arrow_udf("bigint")
    def mark(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array(np.array([simhash(t, shingle) for t in batch.to_pylist()], np.uint64).view(np.int64))

    return df.withColumn(name, mark(F.col(text)))


def join_trie(keys: np.ndarray, starts: np.ndarray, budget: int, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j) of keys of one group that differ in at most ``budget`` bits.

    ``keys`` are sorted within groups, which begin at ``starts``.  A node is a run of keys
    with equal leading bits.  Pairs of nodes whose keys all have one ``label`` already
    are connected and are skipped.
    """
    changes = np.concatenate([[0], np.cumsum(label[1:] != label[:-1])])
    lo, hi = starts, np.append(starts[1:], len(keys))
    a0, a1, b0, b1, spent = lo, hi, lo, hi, np.zeros(len(lo), np.int64)
    found = []
    for bit in range(63, -2, -1):
        same = a0 == b0
        joined = (changes[a0] == changes[a1 - 1]) & (changes[b0] == changes[b1 - 1]) & (label[a0] == label[b0])
        single = (a1 - a0 == 1) & (b1 - b0 == 1) & ~same
        i, j = a0[single & ~joined], b0[single & ~joined]
        near = np.bitwise_count(keys[i] ^ keys[j]) <= budget
        found.append((i[near], j[near]))
        go = ~single & ~joined
        a0, a1, b0, b1, spent, same = a0[go], a1[go], b0[go], b1[go], spent[go], same[go]
        if not len(a0) or bit < 0:
            break
        ones = np.concatenate([[0], np.cumsum((keys >> np.uint64(bit)) & np.uint64(1)).astype(np.int64)])
        a, b = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        children = [(a0, a, b0, b, spent, spent < 99), (a, a1, b, b1, spent, spent < 99), (a0, a, b, b1, spent + 1, spent < budget), (a, a1, b0, b, spent + 1, (spent < budget) & ~same)]
        kept = [(x[-1] & (x[0] < x[1]) & (x[2] < x[3]), x) for x in children]
        a0, a1, b0, b1, spent = (np.concatenate([x[n][keep] for keep, x in kept]) for n in range(5))
    return np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])


def _connect(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Labels after joining places i with j: the smallest place of each component."""
    while len(i):
        low = np.minimum(label[i], label[j])
        np.minimum.at(label, label[i], low)
        np.minimum.at(label, label[j], low)
        while (label != (up := label[label])).any():
            label = up
        apart = label[i] != label[j]
        i, j = i[apart], j[apart]
    return label


def near_groups(keys: np.ndarray, starts: np.ndarray, distance: int) -> np.ndarray:
    """For each key the first place of its component; smaller distances come first, so that dense groups are soon skipped."""
    label = np.arange(len(keys))
    for budget in range(1, distance + 1):
        label = _connect(label, *join_trie(keys, starts, budget, label))
    return label


def fingerprint_links(prints: DataFrame, distance: int = 3, node_rows: int = 200_000) -> DataFrame:
    """Links (id, other) that connect all distinct fingerprints within ``distance`` bits, fewer than their number per block.

    ``prints`` has ``id`` and ``fingerprint``, each fingerprint once.  Where more than
    ``node_rows`` share a block, the trie is cut some levels deeper, and each pair of nodes
    within the distance is a group of its own.
    """
    width = 64 // (distance + 1)
    turned = [F.shiftleft("fingerprint", n).bitwiseOR(F.shiftrightunsigned("fingerprint", 64 - n)) if n else F.col("fingerprint") for n in range(0, 64 - width + 1, width)]
    turns = F.inline(F.array(*[F.struct(F.lit(i).alias("turn"), key.alias("key")) for i, key in enumerate(turned)]))
    rows = prints.select("id", turns).withColumn("block", F.shiftrightunsigned("key", 64 - width))
    crowded = rows.groupBy("turn", "block").count().where(F.col("count") > node_rows).select("turn", "block", F.lit(True).alias("crowded"))
    node = F.shiftrightunsigned("key", 64 - width - SPLIT_BITS).bitwiseAND((1 << SPLIT_BITS) - 1)
    others = F.array(*[F.lit(m) for m in range(1 << SPLIT_BITS) if m.bit_count() <= distance])
    pairs = F.transform(others, lambda m: F.least(node, node.bitwiseXOR(m)) * (1 << SPLIT_BITS) + F.greatest(node, node.bitwiseXOR(m)))
    rows = rows.join(crowded, ["turn", "block"], "left").withColumn("node", F.explode(F.when(F.col("crowded"), pairs).otherwise(F.array(F.lit(-1).cast("bigint")))))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def flush(rows: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.concatenate([[True], (rows[1:, :3] != rows[:-1, :3]).any(1)]))
            label = near_groups(np.ascontiguousarray(rows[:, 3]).view(np.uint64), starts, distance)
            moved = np.flatnonzero(label != np.arange(len(label)))
            return pa.RecordBatch.from_arrays([pa.array(rows[moved, 4]), pa.array(rows[label[moved], 4])], ["id", "other"])

        for batch in batches:
            waiting.append(np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns]))
            if sum(map(len, waiting)) >= 50_000:  # all but the last group, which may go on
                rows = np.concatenate(waiting)
                last = int(np.argmax((rows[:, :3] == rows[-1, :3]).all(1)))
                if last:
                    yield flush(rows[:last])
                waiting = [rows[last:]]
        if sum(map(len, waiting)):
            yield flush(np.concatenate(waiting))

    ordered = rows.select("turn", "block", "node", "key", "id").repartition("turn", "block", "node").sortWithinPartitions("turn", "block", "node", F.col("key") < 0, "key")
    return ordered.mapInArrow(link, "id bigint, other bigint")


def near_duplicate_groups(df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """Rows (key, fingerprint, component_id, first_fingerprint), one for each document.

    ``component_id`` is the smallest key among all documents that are linked, directly or
    through others, and ``first_fingerprint`` the SimHash of that document.  Null and empty
    texts have fingerprint 0 and are linked like any other.  Equal fingerprints are joined
    once, so copies cost no pairs.  Texts decide, not keys: rows that share a key are
    grouped each by its own text, and a null key counts only where a group has no other.
    """
    checkpoint_root(df.sparkSession)
    marked = add_fingerprint(df.select(F.col(key).alias("__key"), F.col(text).alias("__text")), "__text", shingle=shingle)
    marked = marked.select("__key", "fingerprint").checkpoint()
    prints = marked.groupBy("fingerprint").agg(F.min("__key").alias("least")).checkpoint()
    labels = component_labels(fingerprint_links(prints.select(F.col("fingerprint").alias("id"), "fingerprint"), distance))
    groups = prints.join(labels, F.col("fingerprint") == F.col("id"), "left").select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    first = F.min(F.struct(F.isnull("least").alias("unnamed"), "least", "fingerprint")).alias("first")
    groups = groups.join(groups.groupBy("component").agg(first), "component")
    groups = groups.select("fingerprint", F.col("first.least").alias("component_id"), F.col("first.fingerprint").alias("first_fingerprint"))
    return marked.join(groups, "fingerprint").select(F.col("__key").alias(key), "fingerprint", "component_id", "first_fingerprint")


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, base_dir, "documents")).drop("first_fingerprint")
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id; a repeated row stays once."""
    first = near_duplicate_groups(docs).where("doc_id <=> component_id AND fingerprint = first_fingerprint")
    first = first.select(F.col("doc_id").alias("__id"), F.col("fingerprint").alias("__first")).distinct()
    marked = add_fingerprint(docs, name="__print")
    kept = marked.join(first, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__print") == F.col("__first")), "left_semi")
    return kept.dropDuplicates(["doc_id", "__print"]).select(*docs.columns)
