"""Exact search for the k largest inner products with a tree of balls over queries and data.

A few hundred pivots form the top of one tree for queries and data.  Below it, every
bounded block of data has a tree of its own, whose nodes know their centre and the
radius that covers them.  Pairs of a query node and a data node go down together; a
pair is dropped when even the radii cannot lift it to the worst k-th score of its
queries.  Results equal a full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conveyor.session import checkpoint_root
from conveyor.sources.tables import read_table

PIVOTS, SAMPLE, BLOCK, BRANCHES = 256, 4096, 8192, 8


def spread_centres(points: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` places of points, each the farthest from all before it: they cover the rest and lie apart."""
    chosen, far = [0], np.linalg.norm(points - points[0], axis=1)
    while len(chosen) < count and far.max() > 0:
        chosen.append(int(far.argmax()))
        far = np.minimum(far, np.linalg.norm(points - points[chosen[-1]], axis=1))
    return np.array(chosen)


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(1) - 2 * points @ centres.T, axis=1)


@dataclass
class Node:
    """Rows of a block within ``radius`` of ``centre``."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def build_tree(points: np.ndarray, leaf: int, rows: np.ndarray | None = None) -> Node:
    """A ball tree of the points, centred on means; leaves hold up to ``leaf`` rows, or more if these are equal."""
    rows = np.arange(len(points)) if rows is None else rows
    own = points[rows]
    centre = own.mean(0)
    node = Node(rows, centre, float(np.linalg.norm(own - centre, axis=1).max()))
    if len(rows) > leaf and node.radius > 0:
        cell = nearest(own, own[spread_centres(own, BRANCHES)])
        parts = [rows[cell == c] for c in np.unique(cell)]
        if len(parts) > 1:
            node.children = [build_tree(points, leaf, part) for part in parts]
    return node


def bound(query: Node, data: Node) -> float:
    """No inner product between rows of the two nodes is larger, rounding included."""
    q, d = np.linalg.norm(query.centre), np.linalg.norm(data.centre)
    top = query.centre @ data.centre + q * data.radius + d * query.radius + query.radius * data.radius
    return float(top + 1e-9 * (1 + (q + query.radius) * (d + data.radius)))


class Search:
    """The best ``k`` rows of one block for a set of queries, none below a query's ``floor``."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, k: int):
        self.ids, self.points, self.k, self.tree = ids, points, k, build_tree(points, 256)

    def find(self, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place of query, id, score) of all found."""
        self.query_ids, self.queries, self.floor = query_ids, queries, floor
        self.scores = np.full((len(queries), self.k), -np.inf)
        self.found = np.full((len(queries), self.k), np.iinfo(np.int64).max)
        self._visit(build_tree(queries, 64), self.tree)
        query, rank = np.nonzero((self.scores > -np.inf) & (self.scores >= floor[:, None]))
        return query, self.found[query, rank], self.scores[query, rank]

    def _visit(self, query: Node, data: Node) -> None:
        if bound(query, data) < np.maximum(self.scores[query.rows, -1], self.floor[query.rows]).min():
            return
        if query.children and (query.radius >= data.radius or not data.children):
            for child in query.children:
                self._visit(child, data)
        elif data.children:
            for child in sorted(data.children, key=lambda c: -bound(query, c)):
                self._visit(query, child)
        else:
            self._compare(query.rows, data.rows)

    def _compare(self, rows: np.ndarray, others: np.ndarray) -> None:
        ids = np.broadcast_to(self.ids[others], (len(rows), len(others)))
        scores = self.queries[rows] @ self.points[others].T
        scores[ids == self.query_ids[rows, None]] = -np.inf
        scores, ids = np.hstack([self.scores[rows], scores]), np.hstack([self.found[rows], ids])
        best = np.lexsort((ids, -scores))[:, : self.k]  # equal scores by smaller id
        self.scores[rows], self.found[rows] = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _search_blocks(data: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Rows (query_id, vec_id, score) from each (cell, part) block of ``data`` for the queries sent to it."""
    data = data.select("cell", "part", F.lit(-1).alias("turn"), "id", "v", F.lit(0.0).alias("floor"))
    queries = queries.select("cell", "part", F.pmod(F.xxhash64("id"), F.lit(1 << 30)).cast("int").alias("turn"), "id", "v", "floor")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, waiting, tree = None, [], None
        for batch in batches:
            keys = np.column_stack([batch.column(i).to_numpy() for i in (0, 1)] + [batch.column(2).to_numpy() >= 0])
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                part, (*own, is_query) = batch.slice(start, end - start), keys[start].tolist()
                ids, points = part.column(3).to_numpy(), _matrix(part.column(4))
                if own != block:
                    block, waiting, tree = own, [], None
                if not is_query:
                    waiting.append((ids, points))
                elif waiting:
                    tree = tree or Search(*map(np.concatenate, zip(*waiting)), k)
                    query, found, scores = tree.find(ids, points, part.column(5).to_numpy())
                    yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(found), pa.array(scores)], ["query_id", "vec_id", "score"])

    rows = data.unionByName(queries).repartition("cell", "part").sortWithinPartitions("cell", "part", "turn")
    return rows.mapInArrow(search, "query_id bigint, vec_id bigint, score double")


def exact_top_k(df: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding", block: int = BLOCK) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): for each row where ``is_query`` holds, the ``k`` other rows of largest inner product.

    Equal scores are ranked by smaller id.  Vectors that are null or empty or hold null
    or non-finite components take no part; a shorter vector counts as ending in zeros,
    and rows that repeat an id count once.  The pivots come from a sample of 4,096 vectors and
    only steer the work.  Blocks hold about ``block`` vectors, however many lie in one cell.
    """
    checkpoint_root(df.sparkSession)
    spark = df.sparkSession
    plain = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(vector) > 0)
    points = df.where(F.col(key).isNotNull() & plain).select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("query"))
    points = points.dropDuplicates(["id"])
    shortest, longest = points.agg(F.min(F.size("v")), F.max(F.size("v"))).first()
    if longest is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    if shortest < longest:
        points = points.withColumn("v", F.concat("v", F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("v"))))
    sample = np.array([r["v"] for r in points.orderBy(F.xxhash64("id"), "id").select("v").limit(SAMPLE).collect()])
    pivots = sample[spread_centres(sample, PIVOTS)]
    shared = spark.sparkContext.broadcast(pivots)

    @F.arrow_udf("struct<cell: int, far: double>")
    def place(vectors: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in vectors:
            own = _matrix(batch)
            cell = nearest(own, shared.value)
            yield pa.StructArray.from_arrays([pa.array(cell, pa.int32()), pa.array(np.linalg.norm(own - shared.value[cell], axis=1))], ["cell", "far"])

    points = points.select("*", place("v").alias("p")).select("id", "v", "query", "p.*").checkpoint()
    cells = points.groupBy("cell").agg(F.count("*").alias("n"), F.max("far").alias("far"), F.max(F.when(F.col("query"), F.col("far"))).alias("query_far")).toPandas()
    nodes = {c: Node(np.empty(0), pivots[c], far) for c, far in zip(cells["cell"], cells["far"])}
    parts = spark.createDataFrame([(int(c), -(-int(n) // block)) for c, n in zip(cells["cell"], cells["n"])], "cell int, parts int")
    parts = F.broadcast(parts)  # one row per pivot
    data = points.join(parts, "cell").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    queries = points.where("query").select("id", "v", F.col("cell").alias("own"))

    # The first block of its own cell gives each query a k-th score that the answer can only exceed.
    home = queries.select("id", "v", F.col("own").alias("cell"), F.lit(0).alias("part"), F.lit(float("-inf")).alias("floor"))
    first = _search_blocks(data.where("part = 0"), home, k).groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
    queries = queries.join(first, F.col("id") == F.col("query_id"), "left").select("id", "v", "own", F.coalesce("floor", F.lit(float("-inf"))).alias("floor")).checkpoint()
    worst = {r["own"]: r["floor"] for r in queries.groupBy("own").agg(F.min("floor").alias("floor")).collect()}
    reach = [(own, [c for c, node in nodes.items() if bound(Node(np.empty(0), pivots[own], far), node) >= worst[own]]) for own, far in zip(cells["cell"], cells["query_far"]) if own in worst]
    reach = F.broadcast(spark.createDataFrame([(int(o), [*map(int, c)]) for o, c in reach], "own int, cells array<int>"))
    sent = queries.join(reach, "own").select("id", "v", "floor", F.explode("cells").alias("cell")).join(parts, "cell")
    sent = sent.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    ranked = _search_blocks(data, sent, k).withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest other embeddings, in steps of 1/256, of every fiftieth one."""
    table = read_table(spark, base_dir, "embeddings")
    whole = table.withColumn("embedding", F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * 256).cast("double"))))
    return exact_top_k(whole, F.col("vec_id") % 50 == 0).withColumn("score", F.col("score").cast("bigint"))
