import re

from corpus_pipeline import STAGES, run


def test_every_stage_does_its_part(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    quality = {r.doc_id: r.quality for r in spark.read.parquet(f"{odd}/labels.parquet").collect()}
    columns, before = docs.columns, docs.count()
    for number, (name, stage) in enumerate(STAGES):
        docs = stage(spark, docs, odd).checkpoint()
        ids = {r.doc_id for r in docs.select("doc_id").collect()}
        if number < 4:
            assert docs.columns == columns, name
        if number == 0:
            assert 0.75 * before < len(ids) < before
            known = [(i in ids) == (q == 1) for i, q in quality.items() if q is not None]
            assert sum(known) > 0.95 * len(known)
        if number == 1:
            assert all(re.search(r"[^\W\d_]", r.text or "") for r in docs.collect())
    assert docs.where("n_tokens > 0 AND size(token_ids) = n_tokens").count() == docs.count() > 0


def test_no_documents_give_no_corpus(spark, odd, tmp_out):
    for table in ("documents", "labels"):
        spark.read.parquet(f"{odd}/{table}.parquet").limit(0).write.parquet(f"{tmp_out}/{table}.parquet")
    assert run(spark, tmp_out).count() == 0
