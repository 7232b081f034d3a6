"""The trie of all conversations by their first turns: who shares a beginning, and what storing it once would save.

Most turns belong to one conversation alone.  A count-min sketch of prefix digests
proves that: where it counts one, the prefix and all longer ones are a tail of their own, whose
nodes are written from the conversation itself.  Only prefixes that may be shared
are shuffled and grouped exactly.

A node belongs to its smallest member.  That conversation owns all deeper nodes on
its way too, so every conversation owns a path, possibly an empty one, and the subtree of a node
consists of the ends of the paths that pass it: sums over subtrees are sums over
members, whatever the depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conveyor.llm.sketch import BUCKETS, full_buckets, is_full
from conveyor.sinks.keyed import stage
from conveyor.sources.tables import read_table

SHARED_WINDOW = 5
ID_BLOCK = 4096
NODE = "hi bigint, lo bigint"
EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation, from its turns in order: the digests of all its prefixes, and the bytes of each turn."""
    current, digests, sizes = None, [], []
    for batch in batches:
        done: list[tuple[int, bytes, bytes]] = []
        for conv, digest, size in zip(*(column.to_pylist() for column in batch.columns)):
            if conv != current:
                if current is not None:
                    done.append((current, b"".join(digests), np.array(sizes, np.int64).tobytes()))
                current, digests, sizes = conv, [], []
            if digest is not None:
                digests.append(hashlib.blake2b((digests[-1] if digests else b"") + digest, digest_size=16).digest())
                sizes.append(size)
        yield _rows(done)
    if current is not None:
        yield _rows([(current, b"".join(digests), np.array(sizes, np.int64).tobytes())])


def _rows(done: list[tuple[int, bytes, bytes]]) -> pa.RecordBatch:
    conv, digests, sizes = zip(*done) if done else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(conv, pa.int64()), pa.array(digests, pa.binary()), pa.array(sizes, pa.binary())], ["conv", "digests", "sizes"])


def _cells(digests: bytes, cells: int) -> np.ndarray:
    """Where the sketch counts each prefix: one cell in either half."""
    return (np.frombuffer(digests, np.uint64).reshape(-1, 2) & np.uint64(cells // 2 - 1)).astype(np.int64) + np.array([0, cells // 2])


class Walk:
    """A conversation's way through the trie; ``single`` is the depth from which the sketch proves it alone."""

    def __init__(self, digests: bytes, sizes: bytes, twice: np.ndarray):
        alone = ~is_full(twice, _cells(digests, 8 * len(twice))).all(axis=1)
        self.length = len(alone)
        self.single = int(alone.argmax()) + 1 if alone.any() else self.length + 1
        self.nodes = np.concatenate([np.zeros((1, 2), np.int64), np.frombuffer(digests, np.int64).reshape(-1, 2)[: self.single - 1]])
        self.sizes = np.concatenate([[0], np.frombuffer(sizes, np.int64)[: self.single - 1]])


def conversation_trie(
    df: DataFrame, conv: str = "conv_id", place: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row for each distinct sequence of first turns (role and text), the empty one included.

    ``conv_id`` is the smallest conversation that starts so, ``depth`` the number of turns,
    ``parent_conv_id`` the same of the sequence without its last turn (null at the root).  ``n_convs`` are
    the conversations that start so, ``n_children`` the sequences one turn longer, ``n_leaves`` those
    in the subtree that none continues.  ``saved_tokens`` adds up, over the subtree, the bytes of the
    last text times the conversations that repeat it.  ``ends_sha256`` is the SHA-256 of the
    ascending ids of the conversations that end there, joined by commas.

    Turns are ordered by ``place``, then role and digest of the text.  A row without a place adds no turn, but its
    conversation counts even if it has none.  Null roles and texts count as empty ones; rows without a
    conversation are left out; no conversations give no rows.  Other columns are ignored.
    """
    spark = df.sparkSession
    said, told = F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.octet_length(said).cast("string"), F.lit(":"), said, told)))
    turns = df.where(F.col(conv).isNotNull()).select(
        F.col(conv).cast("bigint").alias("conv"),
        F.col(place).alias("place"),
        said.alias("role"),
        F.when(F.col(place).isNotNull(), digest).alias("digest"),
        F.octet_length(told).cast("bigint").alias("size"),
    )
    ordered = turns.repartition("conv").sortWithinPartitions("conv", "place", "role", "digest").select("conv", "digest", "size")
    walks = stage(ordered.mapInArrow(_chains, "conv bigint, digests binary, sizes binary"), "walks")

    total = walks.agg(F.sum(F.octet_length("digests"))).first()[0] or 0
    cells = min(BUCKETS, max(1 << 12, 1 << total.bit_length()))  # eight or more for a prefix, in either half

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            yield _cells(b"".join(batch.column("digests").to_pylist()), cells)

    twice = spark.sparkContext.broadcast(full_buckets(walks, prefixes, cells, 2))

    def maybe_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ways = [Walk(d, s, twice.value) for d, s in zip(batch.column("digests").to_pylist(), batch.column("sizes").to_pylist())]
            counts = np.array([len(w.nodes) for w in ways], np.int64)
            depth = np.concatenate([np.arange(n) for n in counts] or [counts])
            nodes = np.concatenate([w.nodes for w in ways] or [np.zeros((0, 2), np.int64)])
            columns = {
                "hi": nodes[:, 0],
                "lo": nodes[:, 1],
                "conv": np.repeat(batch.column("conv").to_numpy(), counts),
                "depth": depth,
                "size": np.concatenate([w.sizes for w in ways] or [counts]),
                "ends": (depth == np.repeat(np.array([w.length for w in ways], np.int64), counts)).astype(np.int64),
            }
            yield pa.RecordBatch.from_pydict(columns)

    shared = walks.mapInArrow(maybe_shared, f"{NODE}, conv bigint, depth bigint, size bigint, ends bigint")
    nodes = stage(
        shared.groupBy("hi", "lo").agg(
            F.min("conv").alias("conv"), F.max("depth").alias("depth"), F.max("size").alias("size"), F.count("*").alias("n_convs"), F.sum("ends").alias("n_ends")
        ),
        "nodes",
    )

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What every conversation with nodes of its own adds to the nodes above them."""
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                way, owned = Walk(row["digests"], row["sizes"], twice.value), row["owned"] or []
                top = owned[0]["depth"] if owned else way.single
                if top > way.length:
                    continue
                saved = np.zeros(way.single, np.int64)
                saved[top:] = [(node["n_convs"] - 1) * node["size"] for node in owned]
                leaf = way.single <= way.length or owned[-1]["n_convs"] == owned[-1]["n_ends"]
                above = way.nodes[top - 1].tolist() if top else [None, None]
                passed = [{"hi": hi, "lo": lo, "saved": s} for (hi, lo), s in zip(way.nodes.tolist(), saved[::-1].cumsum()[::-1].tolist())]
                found.append({"conv": row["conv"], "top": top, "single": way.single, "length": way.length, "leaf": int(leaf), "hi": above[0], "lo": above[1], "passed": passed})
            yield pa.RecordBatch.from_pylist(found, PATH)

    one = F.struct("depth", "n_convs", "n_ends", "size")
    owned = nodes.groupBy("conv").agg(F.sort_array(F.collect_list(one)).alias("owned"))  # no longer than the conversation
    own = stage(
        walks.join(owned, "conv", "left").mapInArrow(
            paths, f"conv bigint, top bigint, single bigint, length bigint, leaf bigint, {NODE}, passed array<struct<{NODE}, saved: bigint>>"
        ),
        "paths",
    )
    sums = (
        own.select("top", "length", "leaf", F.posexplode("passed").alias("depth", "node"))
        .groupBy("node.hi", "node.lo")
        .agg(
            F.sum(F.expr("cast(depth >= top - 1 and depth < length as bigint)")).alias("n_children"),
            F.sum("leaf").alias("n_leaves"),
            F.sum("node.saved").alias("saved_tokens"),
        )
    )
    known = stage(nodes.join(sums, ["hi", "lo"]).join(_digest_ends(shared), ["hi", "lo"], "left"), "known-nodes")
    tops = _with_parents(own.select("conv", "top", "single", "length", "hi", "lo"), known)

    def row(depth: Column, *values: Column) -> list[Column]:
        parent = F.when(depth == F.col("top"), F.col("parent")).otherwise(F.col("conv"))
        names = ["n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
        return [F.col("conv").alias("conv_id"), depth.cast("bigint").alias("depth"), parent.alias("parent_conv_id"), *(v.alias(n) for v, n in zip(values, names))]

    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    ends = F.col("depth") == F.col("length")
    tails = tops.where("single <= length").withColumn("depth", F.explode(F.sequence("single", "length")))
    tails = tails.select(*row(F.col("depth"), one, F.when(ends, none).otherwise(one), one, none, F.when(ends, F.sha2(F.col("conv").cast("string"), 256)).otherwise(EMPTY_SHA256)))
    values = [F.col("n_convs"), F.col("n_children"), F.col("n_leaves"), F.col("saved_tokens"), F.coalesce("ends_sha256", F.lit(EMPTY_SHA256))]
    return known.drop("hi", "lo").join(tops.select("conv", "top", "parent"), "conv").select(*row(F.col("depth"), *values)).union(tails)


PATH = pa.schema(
    [(name, pa.int64()) for name in ("conv", "top", "single", "length", "leaf", "hi", "lo")]
    + [("passed", pa.list_(pa.struct([(name, pa.int64()) for name in ("hi", "lo", "saved")])))]
)


def _digest_ends(shared: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node.

    Ids are joined in blocks of consecutive numbers first, so that the one pass in
    order that a digest needs reads few rows, and holds one block at a time.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha, done = None, None, []
        for batch in batches:
            for hi, lo, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if (hi, lo) == node:
                    sha.update(b",")
                else:
                    if node:
                        done.append((*node, sha.hexdigest()))
                    node, sha = (hi, lo), hashlib.sha256()
                sha.update(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(("hi", "lo", "ends_sha256"), x)) for x in done], ENDS)
            done = []
        if node:
            yield pa.RecordBatch.from_pylist([{"hi": node[0], "lo": node[1], "ends_sha256": sha.hexdigest()}], ENDS)

    ids = F.array_join(F.sort_array(F.collect_list("conv")).cast("array<string>"), ",").alias("ids")
    blocks = shared.where("ends = 1").groupBy("hi", "lo", F.floor(F.col("conv") / ID_BLOCK).alias("block")).agg(ids)
    return blocks.repartition("hi", "lo").sortWithinPartitions("hi", "lo", "block").select("hi", "lo", "ids").mapInArrow(digest, f"{NODE}, ends_sha256 string")


ENDS = pa.schema([("hi", pa.int64()), ("lo", pa.int64()), ("ends_sha256", pa.string())])


def _with_parents(tops: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``parent``, the owner of the node above each path.

    Nodes with over a thousandth of all children, so fewer than a thousand, are sent
    to the paths; the others are joined by a shuffle.
    """
    children = known.agg(F.sum("n_children")).first()[0] or 0
    owners = known.select("hi", "lo", F.col("conv").alias("parent"), "n_children")
    busy = owners.where(F.col("n_children") * 1000 > children).drop("n_children")
    near = tops.join(F.broadcast(busy), ["hi", "lo"], "left")
    far = near.where("parent is null and top > 0").drop("parent").join(owners.drop("n_children"), ["hi", "lo"])
    return near.where("parent is not null or top = 0").unionByName(far).drop("hi", "lo")


def borrow_beginnings(df: DataFrame) -> DataFrame:
    """Conversations that begin with turns of a neighbour, as chats do that branch off one another.

    Conversation ``c`` gets the first ``h`` turns of ``c - c % 5``, all if that has fewer, followed by its own
    turns after its first ``h``; ``h`` is crc32(c) % 9.  Rows are (conv_id, turn, role,
    text) with ``turn`` numbered anew, and one row without a turn for each conversation.
    Turns are ordered by number, null first, then by role and text.
    """
    rows = df.where("conv_id is not null").select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("first", F.col("conv_id") - F.col("conv_id") % SHARED_WINDOW)
    order = Window.partitionBy("first", "conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    rows = rows.withColumn("near", F.collect_set("conv_id").over(Window.partitionBy("first"))).withColumn("at", F.row_number().over(order).cast("bigint"))
    targets = F.expr("""concat(
        if(at = 1, array(struct(conv_id as conv_id, cast(null as bigint) as turn)), array()),
        if(at > crc32(cast(conv_id as string)) % 9, array(struct(conv_id as conv_id, at as turn)), array()),
        if(conv_id = first and at < 9, transform(filter(near, c -> at <= crc32(cast(c as string)) % 9), c -> struct(c as conv_id, at as turn)), array()))""")
    return rows.select(F.explode(targets).alias("to"), "role", "text").select("to.*", "role", "text")


def conversation_prefixes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trie of the conversations, each begun with turns of a neighbour."""
    return conversation_trie(borrow_beginnings(read_table(spark, base_dir, "conversations")))
