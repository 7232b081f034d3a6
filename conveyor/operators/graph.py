"""Order in a graph of dependencies that is held as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conveyor.sinks.keyed import stage


def dependency_waves(edges: DataFrame) -> DataFrame:
    """Rows (node, wave) from pairs (node, waits for): 0 for nodes that wait for none, else 1 + the greatest wave among those.

    Nodes on a cycle, or behind one, have no row.  Only nodes with an edge are returned.

    A node that waits for a single unknown one is a step of a chain.  Chains are
    contracted by doubling, so one of n steps takes log n passes; then the steps are
    replaced by where their chain begins, which turns further nodes into steps.  The number of
    rounds depends on how often chains join, not on how long they are.
    """
    node, on = edges.columns[:2]
    pairs = edges.select(F.col(node).alias("node"), F.col(on).alias("on")).distinct()
    ends = pairs.select(F.col("on").alias("node")).distinct().join(pairs, "node", "left_anti")
    # An edge without "on" says that the node's wave is ``plus`` at least.
    left = stage(pairs.withColumn("plus", F.lit(1)).unionByName(ends.withColumns({"on": F.lit(None).cast(pairs.schema["on"].dataType), "plus": F.lit(0)})), "waits")
    rounds: list[DataFrame] = []
    while True:
        steps = _contract(left)
        if steps.isEmpty():
            break
        rounds.append(steps)
        known = steps.select(F.col("node").alias("k"), F.col("on").alias("k_on"), F.col("least").alias("k_least"), F.col("plus").alias("k_plus"))
        open_ = left.join(steps.select("node"), "node", "left_anti").join(known, F.col("on") == F.col("k"), "left")
        via = F.when(F.col("k").isNull(), F.array(F.struct("on", "plus"))).otherwise(
            F.array(
                F.struct(F.lit(None).cast(pairs.schema["on"].dataType).alias("on"), (F.col("k_least") + F.col("plus")).alias("plus")),
                F.struct(F.col("k_on").alias("on"), (F.col("k_plus") + F.col("plus")).alias("plus")),
            )
        )
        moved = open_.select("node", F.explode(via).alias("to")).where("to.plus is not null").groupBy("node", "to.on").agg(F.max("to.plus").alias("plus"))
        left = stage(moved, "waits")
    waves = None
    for steps in reversed(rounds):
        found = steps.where("on is null").select("node", F.col("least").alias("wave"))
        if waves is not None:
            begins = waves.select(F.col("node").alias("on"), "wave")
            behind = steps.join(begins, "on").select("node", F.greatest("least", F.col("wave") + F.col("plus")).alias("wave"))
            found = stage(waves.unionByName(found).unionByName(behind), "waves")
        waves = found
    return waves if waves is not None else left.select("node", F.col("plus").alias("wave"))


def _contract(edges: DataFrame) -> DataFrame:
    """Nodes with one unknown dependency at most: (node, on, least, plus), whose wave is max(least, wave of ``on`` + plus).

    ``on`` is where the chain begins, null if that is known; chains that run in a circle are left out.
    """
    waits = edges.groupBy("node").agg(
        F.coalesce(F.max(F.when(F.col("on").isNull(), F.col("plus"))), F.lit(0)).alias("least"),
        F.count("on").alias("n"),
        F.max("on").alias("on"),
        F.max(F.when(F.col("on").isNotNull(), F.col("plus"))).alias("plus"),
    )
    steps = stage(waits.where("n <= 1").select("node", "on", "least", "plus", F.lit(True).alias("moved")), "steps")
    for _ in range(steps.count().bit_length() + 1):
        before = steps.select(F.col("node").alias("b"), F.col("on").alias("b_on"), F.col("least").alias("b_least"), F.col("plus").alias("b_plus"))
        hit = F.col("b").isNotNull()
        steps = stage(
            steps.join(before, F.col("on") == F.col("b"), "left").select(
                "node",
                F.when(hit, F.col("b_on")).otherwise(F.col("on")).alias("on"),
                F.when(hit, F.greatest("least", F.col("b_least") + F.col("plus"))).otherwise(F.col("least")).alias("least"),
                F.when(hit, F.col("b_plus") + F.col("plus")).otherwise(F.col("plus")).alias("plus"),
                hit.alias("moved"),
            ),
            "steps",
        )
        if steps.where("moved").isEmpty():
            break
    circle = steps.select(F.col("node").alias("on")).distinct()
    return steps.where("on is null").unionByName(steps.where("on is not null").join(circle, "on", "left_anti").select(steps.columns)).drop("moved")
