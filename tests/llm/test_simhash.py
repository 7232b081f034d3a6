import random
import re

import numpy as np
import xxhash

from conveyor.llm.components import component_labels
from conveyor.llm.simhash import document_near_duplicates, drop_near_duplicates, fingerprint_links, near_duplicate_groups, near_groups, simhash


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(keys, distance):
    label = list(range(len(keys)))
    for i in range(len(keys)):
        for j in range(i):
            if (keys[i] ^ keys[j]).bit_count() <= distance and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def some_keys(n, rng):
    keys = [rng.getrandbits(64) for _ in range(n // 3)]
    while len(keys) < n:
        key = rng.choice(keys)
        for _ in range(rng.randint(1, 5)):
            key ^= 1 << rng.randrange(64)
        keys.append(key)
    return sorted({*keys})


def test_fingerprint_equals_its_definition():
    words = ["The", "ÄB", "x", "y z", "THE", "　"]
    rng = random.Random(3)
    texts = [None, "", " \n", "One", "one two", "\ta b\x0bc\x0c"] + [" ".join(rng.choices(words, k=n)) for n in range(1, 40)]
    for text in texts:
        assert simhash(text) == plain_simhash(text)
        assert simhash(text, at_once=4) == plain_simhash(text)


def test_trie_join_finds_every_component():
    rng = random.Random(5)
    for distance in (1, 3):
        keys = some_keys(300, rng)
        found = near_groups(np.array(keys, np.uint64), np.array([0]), distance)
        assert found.tolist() == plain_components(keys, distance)


def test_links_connect_the_same_groups_however_deep_the_trie_is_cut(spark, tmp_out):
    keys = some_keys(500, random.Random(8))
    rows = spark.createDataFrame([(i, k - (k >> 63 << 64)) for i, k in enumerate(keys)], "id bigint, fingerprint bigint")
    want = plain_components(keys, 3)
    for node_rows in (200_000, 1):
        got = dict(component_labels(fingerprint_links(rows, 3, node_rows)).collect())
        assert [got.get(i, i) for i in range(len(keys))] == want


def test_groups_of_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(30_000))
    texts = [None, "", "alpha beta gamma delta", "ALPHA  beta\ngamma delta", long, long + " more", "quite another text here", None]
    rows = spark.createDataFrame([(i + 10, t, 1, "x") for i, t in enumerate(texts)] + [(12, texts[2], 1, "x")], "doc_id bigint, text string, component_id int, fingerprint string")
    got = sorted((r.doc_id, r.component_id) for r in near_duplicate_groups(rows).collect())
    assert got == [(10, 10), (11, 10), (12, 12), (12, 12), (13, 12), (14, 14), (15, 14), (16, 16), (17, 10)]
    assert near_duplicate_groups(rows.limit(0)).count() == 0


def test_one_row_of_each_group_stays_even_if_ids_repeat_or_lack(spark):
    a, b, c, d = "alpha beta gamma delta", "quite another text here", "a third text stands here", "nobody named this one text"
    rows = [(3, a), (5, a), (5, b), (None, a), (7, c), (7, c), (None, d), (None, d), (8, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {(3, a), (5, b), (7, c), (None, d), (8, None)} and kept.count() == 5
    assert drop_near_duplicates(spark, docs.limit(0), "").count() == 0


def test_documents_equal_all_pairs(spark, odd):
    rows = document_near_duplicates(spark, odd).collect()
    by_id = {r.doc_id: r for r in rows}
    assert len(by_id) == len(rows)
    ids = sorted(by_id)
    want = plain_components([int(by_id[i].fingerprint, 16) for i in ids], 3)
    assert [by_id[i].component_id for i in ids] == [ids[w] for w in want]
