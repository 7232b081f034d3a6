import random

import numpy as np
import pytest

from conveyor.llm.language_id import codebook, document_languages, drop_unknown_language, identify, predict_language, train_language_model


def test_codewords_lie_far_apart():
    for n in range(2, 12):
        codes = codebook(n)
        distances = (codes[:, None] != codes[None]).sum(2)[~np.eye(n, dtype=bool)]
        assert codes.shape[0] == n and distances.min() >= (1 if n == 2 else codes.shape[1] // 4)
        assert all(len(set(bit)) == 2 for bit in codes.T)


def test_many_languages(spark):
    # Made-up languages of two letters each.
    rows = [(f"{chr(97 + 2 * i)}{chr(98 + 2 * i)} " * 30, f"l{i}") for i in range(12)]
    model = train_language_model(spark.createDataFrame(rows, "text string, lang string"))
    assert np.isfinite(model.weights).all()
    assert [identify(model, t)[0] for t, _ in rows] == [x for _, x in rows]


def test_one_wrong_bit_does_not_change_the_language(spark):
    # Made-up languages, each with letters of its own.
    rows = [(f"{a}{b} {b}{a}{a} " * 20, name) for name, letters in zip("pqrst", ("abc", "def", "ghi", "jkl", "mno")) for a in letters for b in letters]
    model = train_language_model(spark.createDataFrame(rows, "text string, lang string"))
    for bit in range(model.codes.shape[1]):
        weights = model.weights.copy()
        weights[:, bit] *= -1
        assert [identify(type(model)(model.languages, model.codes, weights), t)[0] for t, _ in rows] == [x for _, x in rows]


def test_odd_rows(spark):
    known = spark.createDataFrame([("aaaa bbbb " * 9, "x"), ("cccc dddd " * 9, "y"), ("eeee", None), (None, "x")], "text string, lang string")
    model = train_language_model(known)
    assert model.languages == ["x", "y"]
    texts = [None, "", " 12 !?", "AAAA bbbb", "cccc " * 60_000, "cccc " * 60_000, "ж"]
    rows = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "id int, text string, score string")
    out = {r.id: r for r in predict_language(rows, model).collect()}
    assert [out[i].lang_pred for i in range(6)] == ["und"] * 3 + ["x", "y", "y"]
    assert out[0].score == 0 and out[0].ambiguous and out[6].ambiguous
    assert all(0 <= r.score <= 1 for r in out.values())
    assert predict_language(rows.limit(0), model).count() == 0


def test_without_labels_nothing_is_known(spark):
    none = train_language_model(spark.createDataFrame([("text", None)], "text string, lang string"))
    one = train_language_model(spark.createDataFrame([("text", "x")], "text string, lang string"))
    assert identify(none, "text")[0] == "und"
    assert identify(one, "anything") == ("x", 1.0, False)


def test_sample_bound_keeps_every_language(spark):
    rows = spark.range(3000).selectExpr("concat('aaaa ', id) AS text", "'x' AS lang").union(spark.createDataFrame([("cccc cccc", "y")]))
    model = train_language_model(rows, texts_per_language=100)
    assert [identify(model, t)[0] for t in ("aaaa", "cccc")] == ["x", "y"]


def test_held_out_documents(spark, sf001):
    lang = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").collect()}
    rows = document_languages(spark, sf001).collect()
    assert sorted(r.doc_id for r in rows) == sorted(lang)
    judged = [r.lang_pred == lang[r.doc_id] for r in rows if r.held_out and lang[r.doc_id] and r.lang_pred != "und"]
    assert len(judged) > 50 and sum(judged) >= 0.97 * len(judged)


@pytest.mark.parametrize("texts", [[None, "12"], ["aaaa", None]])
def test_stage_keeps_texts_with_letters(spark, texts):
    docs = spark.createDataFrame([(i, texts[i % 2], "x") for i in range(20)], "doc_id bigint, text string, lang string")
    kept = drop_unknown_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert kept.count() == (10 if "aaaa" in texts else 0)


def test_stage_drops_languages_without_labels(spark):
    """Made-up languages, each with syllables of its own; no row names the last one."""
    rng = random.Random(3)
    syllables = {"x": "ba de lo mi", "y": "tu ke so ra", "z": "fi gu na pe", None: "zho qua wyx vej"}

    def words(lang, n):
        return " ".join("".join(rng.choices(syllables[lang].split(), k=rng.randint(1, 4))) for _ in range(n))

    rows = [(i, words(lang, rng.choice((30, 300))), lang) for i, lang in enumerate(["x", "y", "z"] * 60)]
    rows += [(1000 + i, words("xyz"[i % 3], 200), None) for i in range(9)] + [(2000 + i, words(None, 200), None) for i in range(20)]
    kept = drop_unknown_language(spark, spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, _, _ in rows if i < 2000]
