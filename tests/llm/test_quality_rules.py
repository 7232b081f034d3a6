import random
import re
from collections import Counter

import numpy as np
import pytest

from conveyor.llm.quality_rules import IsolationForest, count_text, document_rule_verdicts, judge_texts
from conveyor.sources.tables import read_table


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = list(zip(words, words[1:], words[2:]))
    times = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(repeated)


@pytest.mark.parametrize("text", [None, "", " \n\x0b", "a", "a a a a", "é\xa0b c\nd\n d\nd\r\nd", "x y z x y z # <é>", "a b c\n" * 3000])
def test_counts(text):
    assert count_text(text) == plain_counts(text)


def test_forest_finds_outliers():
    rows = np.random.default_rng(1).normal(size=(3000, 3))
    scores = IsolationForest(rows).score(np.concatenate([rows[:500], [[9, 9, 9], [9, -9, 9]]]))
    assert scores[500:].min() > np.quantile(scores[:500], 0.99)


def test_documents(spark, sf001):
    got = {r.doc_id: r for r in document_rule_verdicts(spark, sf001).collect()}
    for row in read_table(spark, sf001, "documents").collect():
        counts = plain_counts(row.text)
        judged = got.pop(row.doc_id)
        assert tuple(judged)[1:7] == counts
        assert judged.base_failed == (counts[0] < 50 or 100 * counts[5] > 50 * counts[0])
        assert not (judged.kept and judged.base_failed)
    assert not got


def test_held_out_labels(spark, sf001):
    """The bounds and the forest carry over to texts whose labels they never saw."""
    labels = read_table(spark, sf001, "labels")
    judged = judge_texts(read_table(spark, sf001, "documents"), labels.where("doc_id % 2 = 0")).where("not base_failed")
    seen = judged.join(labels.where("doc_id % 2 = 1"), "doc_id").select("quality", "kept").collect()
    assert np.mean([r.kept for r in seen if r.quality == 1]) > 0.98
    assert np.mean([r.kept for r in seen if r.quality == 0]) < 0.1


def test_odd_rows(spark):
    """Texts made up for the test; without labels only the base rules drop any."""
    random.seed(2)
    long = " ".join(str(random.random()) for _ in range(60))
    rows = [(1, None, 5), (None, long, 5), (2, long, 5), (2, long, 5), (3, "a b c " * 100, 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    none = spark.createDataFrame([], "doc_id long, quality int")
    got = judge_texts(df, none)
    assert sorted((r.doc_id or 0, r.kept) for r in got.collect()) == [(0, True), (1, False), (2, True), (2, True), (3, False)]
    labels = spark.createDataFrame([(2, 1), (None, 1), (3, 0), (9, None)], "doc_id long, quality int")
    assert judge_texts(df, labels).count() == 5 and judge_texts(df.limit(0), labels).count() == 0
