import math
import random

import numpy as np
from pyspark.sql import functions as F

from conveyor.llm.cover_tree import embedding_neighbours, exact_top_k


def by_hand(rows, is_query, k):
    rows = [(i, v) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, a in rows:
        if is_query(q):
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in rows if i != q)[:k]
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    return sorted(out)


def test_equals_a_full_comparison(spark):
    rng = random.Random(4)
    rows = [(i, [float(rng.choice([0, 30 * (i % 4)]) + rng.randint(-3, 3)) for _ in range(6)]) for i in range(900)]
    rows += [(900 + i, [5.0] * 6) for i in range(300)]  # a group of equal vectors
    rows += [(2000, None), (2001, []), (2010, [1.0, None, 2.0]), (2020, [math.nan] * 6), (2030, [math.inf] * 6), (2040, [9.0, 9.0]), (-10, [0.0] * 6)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, embedding array<double>, score string")
    want = by_hand(rows, lambda i: i % 10 == 0, 5)
    for block in (8192, 50):
        got = exact_top_k(df, F.col("vec_id") % 10 == 0, block=block)
        assert sorted(map(tuple, got.collect())) == want
    assert exact_top_k(df.limit(0), F.lit(True)).count() == 0
    assert exact_top_k(df.where("vec_id = 0"), F.lit(True)).count() == 0
    assert exact_top_k(df.where("vec_id < 4"), F.lit(True)).count() == len(by_hand([r for r in rows if r[0] < 4], lambda i: True, 5))


def test_embeddings(spark, odd):
    table = spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "embedding").collect()
    rows = [(r.vec_id, None if r.embedding is None else np.floor(np.array(r.embedding, float) * 256).tolist()) for r in table]
    got = sorted(map(tuple, embedding_neighbours(spark, odd).collect()))
    assert got == by_hand([*{r[0]: r for r in rows}.values()], lambda i: i % 50 == 0, 5)
