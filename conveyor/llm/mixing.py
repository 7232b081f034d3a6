"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Each source has a target in words.  Whole epochs of the source come first; what is
left of the target goes to documents in the order of exponential keys, scaled by
document weight, as far as the running sum of their words stays within it.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conveyor.llm.quality import uniform
from conveyor.session import checkpoint_root
from conveyor.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
RANGES = 4096


def share_out(sizes: list[int], weights: list[float], total: float, most: float = 2.0) -> list[float]:
    """Share ``total`` by weight; no share exceeds ``most`` times its size, and any excess is shared again among the others."""
    shares, open_ = [0.0] * len(sizes), {*range(len(sizes))}
    while open_:
        left = total - sum(s for i, s in enumerate(shares) if i not in open_)
        whole = sum(weights[i] for i in open_)
        for i in open_:
            shares[i] = left * weights[i] / whole
        full = {i for i in open_ if shares[i] > most * sizes[i]}
        if not full:
            break
        for i in full:
            shares[i] = most * sizes[i]
        open_ -= full
    return shares


def mix_sources(
    df: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    volume: float = 1.5,
    most: float = 2.0,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    preferred: DataFrame | None = None,
    seed: int = 11,
) -> DataFrame:
    """Rows (key, size, source_size, target, taken, copies): how many words the mix takes of every document.

    Sources in code point order, null last, have ``weights`` in turn, share ``volume``
    times all words and take each document at most ``most`` times.  ``taken`` counts
    repeated words; the document at the end of a budget gives only a part.  ``copies`` is
    ``taken`` in whole documents.  ``preferred`` has rows (key, weight), each key once; a
    document of higher weight tends to come earlier, and one without counts 1.  A null or
    blank text has size 0 and no copy.  The draw depends on ``key`` and ``seed``, so reruns
    agree.  The driver holds, and broadcasts, one row per source.
    """
    checkpoint_root(df.sparkSession)
    docs = df.select(
        F.col(key).alias("key"),
        F.col(source).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
    )
    chance = F.lit(1.0)
    if preferred is not None:
        docs = docs.join(preferred.toDF("__key", "weight"), F.col("key") == F.col("__key"), "left")
        chance = F.greatest(F.coalesce("weight", F.lit(1.0)), F.lit(1e-6))
    # The draw falls as the exponential key -ln(u) / weight rises.
    docs = docs.select("key", "source", "size", F.pow(uniform("key", seed=seed), 1 / chance).alias("draw"))
    docs = docs.withColumn("range", F.floor((1 - F.col("draw")) * RANGES)).checkpoint()
    sums = docs.groupBy("source", "range").agg(F.sum("size").alias("words"))
    sizes = {r["source"]: r["words"] for r in sums.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = share_out([sizes[s] for s in names], [w for w, _ in zip(cycle(weights), names)], volume * sum(sizes.values()), most)
    rows = []
    for name, target in zip(names, targets):
        epochs, rest = divmod(round(target), sizes[name]) if sizes[name] else (0, 0)
        rows.append((name, sizes[name], float(target), epochs, rest))
    plan = df.sparkSession.createDataFrame(rows, "name string, source_size bigint, target double, epochs bigint, rest bigint")

    # The range of keys in which a source's budget ends; whole ranges before it are taken, later ones are not.
    before = F.sum("words").over(Window.partitionBy("source").orderBy("range")) - F.col("words")
    ends = sums.withColumn("before", before).join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name")))
    ends = ends.where("before < rest AND rest <= before + words").select("name", F.col("range").alias("end"), "before")
    plan = plan.alias("p").join(ends.alias("e"), F.col("p.name").eqNullSafe(F.col("e.name")), "left").select("p.*", "end", "before")
    docs = docs.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name")))
    inside = docs.where("range = end")
    order = Window.partitionBy("source").orderBy(F.desc("draw"), "key").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("rest") - F.col("before") - F.coalesce(F.sum("size").over(order), F.lit(0))
    part = inside.withColumn("part", F.greatest(F.least("size", left), F.lit(0).cast("bigint")))
    whole = docs.where("end IS NULL OR range <> end").withColumn("part", F.when(F.col("range") < F.col("end"), F.col("size")).otherwise(0))
    taken = whole.unionByName(part)
    copies = F.when(F.col("size") > 0, F.col("epochs") + (2 * F.col("part") > F.col("size")).cast("bigint")).otherwise(0)
    return taken.select(
        F.col("key").alias(key), "size", "source_size", "target", (F.col("epochs") * F.col("size") + F.col("part")).alias("taken"), copies.alias("copies")
    )


def quality_weights(labels: DataFrame) -> DataFrame:
    """Rows (doc_id, weight): a quarter for every document labelled as poor."""
    return labels.where("quality = 0").select("doc_id", F.lit(0.25).alias("weight")).distinct()


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The words that a mix of all sources takes of every document."""
    return mix_sources(read_table(spark, base_dir, "documents"), preferred=quality_weights(read_table(spark, base_dir, "labels")))


def mix_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that the mix takes, repeated as often as it takes them; rows that share an id, or have none, are taken equally often."""
    mix = mix_sources(docs, preferred=quality_weights(read_table(spark, base_dir, "labels")))
    taken = mix.groupBy(F.col("doc_id").alias("__id")).agg(F.max("copies").alias("__copies")).where("__copies > 0")
    rows = docs.join(taken, F.col("doc_id").eqNullSafe(F.col("__id")))
    return rows.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "__copies"))).select(*docs.columns)
