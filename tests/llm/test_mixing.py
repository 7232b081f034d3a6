import re

import pytest

from conveyor.llm.mixing import document_mix, mix_documents, mix_sources, share_out


def test_shares_stop_at_their_limit_and_pass_the_rest_on():
    assert share_out([100, 100, 100], [3, 1, 2], 450) == pytest.approx([200, 250 / 3, 500 / 3])
    assert share_out([10, 1000], [3, 1], 1515) == [20, 1495]
    assert share_out([0, 10], [1, 1], 15) == [0, 15]
    assert share_out([], [], 0) == []


def check(rows, out):
    """``rows``: (doc_id, source, text)."""
    size = {d: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, _, t in rows}
    names = sorted({s for _, s, _ in rows}, key=lambda s: (s is None, s or ""))
    total = {n: sum(size[d] for d, s, _ in rows if s == n) for n in names}
    targets = dict(zip(names, share_out([total[n] for n in names], [(3, 1, 2)[i % 3] for i in range(len(names))], 1.5 * sum(total.values()))))
    source = {d: s for d, s, _ in rows}
    found = {r.doc_id: r for r in out}
    assert len(found) == len(out) == len(rows)
    for r in out:
        assert (r.size, r.source_size) == (size[r.doc_id], total[source[r.doc_id]])
        assert r.target == pytest.approx(targets[source[r.doc_id]])
        assert 0 <= r.taken <= 2 * r.size and 0 <= r.copies <= 2
    for n in names:
        taken = [r.taken - r.size * min((x.taken // x.size for x in out if x.size and source[x.doc_id] == n), default=0) for r in out if source[r.doc_id] == n]
        assert sum(r.taken for r in out if source[r.doc_id] == n) == round(targets[n])
        assert sum(0 < t < size[r.doc_id] for t, r in zip(taken, (r for r in out if source[r.doc_id] == n))) <= 1


def test_odd_rows(spark):
    rows = [(1, "b", "x y z"), (2, "b", None), (3, None, "one two"), (4, "ä", " "), (5, "Z", "w " * 9000), (6, "Z", "q"), (7, None, "one two"), (8, "", "a b c d")]
    df = spark.createDataFrame([(*r, "old") for r in rows], "doc_id bigint, source string, text string, taken string")
    first = mix_sources(df).collect()
    check(rows, first)
    assert sorted(first) == sorted(mix_sources(df.repartition(3)).collect())
    assert mix_sources(df.limit(0)).count() == 0


def test_heavier_documents_come_first(spark):
    df = spark.range(4000).selectExpr("id AS doc_id", "if(id < 4000, 's', '') AS source", "'a b c' AS text")
    light = df.where("doc_id % 2 = 0").selectExpr("doc_id", "0.1D AS weight")
    out = mix_sources(df, volume=0.3, preferred=light).where("taken > 0").collect()
    assert sum(r.taken for r in out) == 3600
    assert sum(r.doc_id % 2 for r in out) > 0.8 * len(out)


def test_stage_repeats_whole_documents(spark, tmp_out):
    spark.createDataFrame([(1, 0), (None, 0)], "doc_id bigint, quality int").write.parquet(f"{tmp_out}/labels.parquet")
    rows = [(i, "s", f"word {i}") for i in range(50)] + [(7, "s", "other text"), (None, "t", "no id"), (None, "t", "none either")]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    mixed = mix_documents(spark, docs, tmp_out)
    times = {tuple(r)[:3]: r["count"] for r in mixed.groupBy(*docs.columns).count().collect()}
    assert mixed.columns == docs.columns and set(times) == set(rows) and set(times.values()) <= {1, 2}


def test_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "source", "text")
    check([tuple(r) for r in docs.collect()], document_mix(spark, odd).collect())
