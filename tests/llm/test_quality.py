import random

import numpy as np
import pytest

from conveyor.llm.quality import best_cut, document_quality, kth_largest, select_quality


def some_texts(n, seed=1):
    """Made-up texts: even places hold sentences of common words, odd ones junk."""
    rng = random.Random(seed)
    words = "the river runs past old houses where people talk about their work and the weather".split()
    junk = "BUY $$$ click 000 xx!! >>> win".split()
    return [" ".join(rng.choices(junk if i % 2 else words, k=rng.randint(20, 60))) for i in range(n)]


def test_kth_largest_equals_sorting(spark):
    rng = random.Random(2)
    values = [rng.choice([0.5, -3.0, rng.gauss(0, 1), rng.gauss(0, 1e6)]) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in [*values, None]], "v double").cache()
    for k in (1, 2, 130, 250, 499, 500):
        assert kth_largest(df, "v", k, bins=8) == sorted(values, reverse=True)[k - 1]
    assert kth_largest(df, "v", 501) is None and kth_largest(df, "v", 0) is None
    assert kth_largest(df.limit(0), "v", 1) is None


def test_cut_makes_the_fewest_errors():
    rng = np.random.default_rng(3)
    for _ in range(50):
        good, bad = rng.integers(0, 9, 7) + 2.0, rng.integers(0, 9, 5) + 0.0
        errors = [(good < c).sum() + (bad >= c).sum() for c in [-np.inf, *np.arange(-0.5, 12), np.inf]]
        cut = best_cut(good, bad)
        assert (good < cut).sum() + (bad >= cut).sum() == min(errors)
    assert best_cut(np.array([1.0]), np.array([])) == -np.inf


def test_draw_keeps_texts_like_the_good_ones(spark):
    texts = some_texts(400)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(100)], "doc_id bigint, quality int")
    first = {r.doc_id: r.kept for r in select_quality(docs, labels).collect()}
    assert sum(first[i] == (i % 2 == 0) for i in first) > 0.97 * len(texts)
    assert first == {r.doc_id: r.kept for r in select_quality(docs.repartition(5), labels).collect()}


def test_odd_rows(spark):
    texts = [None, "", " ", *some_texts(40), "word " * 50_000]
    rows = [(i, t, "mine") for i, t in enumerate(texts)] + [(5, texts[5], "mine"), (None, "no key", "mine")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality string")
    # Made-up labels: one is repeated, one belongs to no document and one lacks a value.
    labels = spark.createDataFrame([(3, 1), (4, 0), (4, 0), (5, 1), (6, 0), (999, 1), (7, None), (None, 1)], "doc_id bigint, quality int")
    out = select_quality(docs, labels).collect()
    assert len(out) == len(rows) and all(r.quality == "mine" and r.kept is not None for r in out)
    assert {r.log_weight for r in out if not r.text} == {0.0}
    assert len({(r.sample_key, r.kept) for r in out if r.doc_id == 5}) == 1
    assert select_quality(docs.limit(0), labels).count() == 0


def test_without_labels_every_row_is_kept(spark):
    docs = spark.createDataFrame(list(enumerate(some_texts(20))), "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert select_quality(docs, labels).where("kept").count() == 20


def test_labelled_documents(spark, sf001):
    quality = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = document_quality(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    right = [r.kept == (quality[r.doc_id] == 1) for r in rows if quality.get(r.doc_id) is not None]
    assert sum(right) == pytest.approx(len(right), rel=0.05)
