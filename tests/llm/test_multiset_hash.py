import hashlib
import random

import numpy as np

from conveyor.llm.multiset_hash import compare_edited, document_edit_likeness, fingerprint, replace_end, word_runs


def text(n, word):
    return "\n".join(" ".join(f"{word}{i}x{j}" for j in range(12)) for i in range(n))


def test_paragraphs_add_up_in_any_order():
    a, b, c = "first line here", "a second one", "and the third"
    assert str(fingerprint(f"{a}\n{b}\n{c}")) == str(fingerprint(f"{c}\n{a}\n{b}"))
    assert str(fingerprint(f"{a}\n{b}") + fingerprint(c)) == str(fingerprint(f"{a}\n{b}\n{c}"))
    assert str(fingerprint(f"{a}\n{b}\n{c}") - fingerprint(b)) == str(fingerprint(f"{a}\n{c}"))
    assert str(fingerprint(a)) != str(fingerprint(a + " ")) != str(fingerprint(f"{a}\n{a}"))
    assert str(fingerprint(None)) == str(fingerprint(""))


def test_long_texts_add_up_in_any_order():
    lines = text(2000, "long").split("\n") + ["one long line " * 9000, "x" * 150_000 + " y z", " ", "", "ü" * 70_000]
    whole = "\n".join(lines)
    assert len(whole) > 500_000
    parts = [fingerprint(line) for line in lines]
    assert str(sum(parts[1:], parts[0])) == str(fingerprint(whole))
    for seed in range(5):
        mixed = random.Random(seed).sample(lines, len(lines))
        assert str(fingerprint("\n".join(mixed))) == str(fingerprint(whole))
        assert str(fingerprint(whole) - fingerprint(mixed[0])) == str(fingerprint("\n".join(mixed[1:])))
    edited, old, new = replace_end(whole, whole, len(whole) // 3)
    assert old.likeness(fingerprint(whole)) == new.likeness(fingerprint(edited)) == 1


def test_runs_of_words_are_not_cut():
    for size in (1, 65_535, 65_536, 65_537, 131_072, 200_000):
        words = ["a" * size, "b", "c" * size, "d", "e"]
        runs = np.concatenate([*word_runs(" ".join(words))]).tolist()
        assert runs == [np.concatenate([*word_runs(" ".join(words[i : i + 3]))])[0] for i in range(5)]


def test_likeness_follows_the_shared_part():
    whole, other = text(60, "a"), text(60, "b")
    assert fingerprint(whole).likeness(fingerprint(whole)) == 1
    assert fingerprint(whole).likeness(fingerprint(text(50, "a"))) > 0.7
    assert fingerprint(whole).likeness(fingerprint(other)) < 0.4


def check(rows, out):
    """Against the next text in a sorted list."""
    order = sorted(rows, key=lambda r: -r[0])
    found = {r.doc_id: r for r in out}
    assert len(found) == len(out) == len(rows)
    for i, (doc, value) in enumerate(order):
        value, after = value or "", order[(i + 1) % len(order)][1] or ""
        edited = value[: len(value) - len(value) // 3] + after[: len(value) // 3]
        row = found[doc]
        assert row.n_chars == len(value)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.fingerprint == str(fingerprint(value)) and row.edited_fingerprint == str(fingerprint(edited))
        assert row.near_next == fingerprint(value).likeness(fingerprint(after))
        assert row.near_edited == fingerprint(value).likeness(fingerprint(edited))


def test_next_text_is_found_across_ranges(spark):
    rows = [(7, None), (3, ""), (100, "ü" * 10), (4, text(30, "q")), (5, text(3, "q")), (-2, "a\n\nb c"), (8, "a\n\nb c"), (9, "x" * 100_000)]
    df = spark.createDataFrame([(a, b, "old") for a, b in rows], "doc_id bigint, text string, fingerprint string")
    for buckets in (1, 3, 50):
        check(rows, compare_edited(df, buckets=buckets).collect())
    check(rows[:1], compare_edited(df.where("doc_id = 7")).collect())
    assert compare_edited(df.limit(0)).count() == 0


def test_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    out = document_edit_likeness(spark, odd).collect()
    check([tuple(r) for r in docs], out)
    near = {name: sum(r[name] for r in out) / len(out) for name in ("near_edited", "near_next")}
    assert near["near_edited"] > 0.5 > 0.2 > near["near_next"]
