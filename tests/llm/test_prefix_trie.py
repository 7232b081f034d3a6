import hashlib
import zlib
from collections import defaultdict

import pytest

from conveyor.llm import prefix_trie
from conveyor.sources.tables import read_table


def expected(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """The trie's rows, from every prefix of every conversation."""
    members = defaultdict(list)
    for conv in sorted(talks):
        for depth in range(len(talks[conv]) + 1):
            members[tuple(talks[conv][:depth])].append(conv)
    children = defaultdict(int)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, who in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(who) - 1) * len(node[-1][1].encode()) if node else 0
    return {
        (who[0], len(node), members[node[:-1]][0] if node else None, len(who), children.get(node, 0), leaves[node], saved[node],
         hashlib.sha256(",".join(str(c) for c in who if len(talks[c]) == len(node)).encode()).hexdigest())
        for node, who in members.items()
    }


def borrowed(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    own = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        own[conv].append((role or "", text or ""))
    split = {conv: zlib.crc32(str(conv).encode()) % 9 for conv in own}
    return {conv: own.get(conv - conv % 5, [])[: split[conv]] + own[conv][split[conv] :] for conv in own}


@pytest.mark.parametrize("buckets", [prefix_trie.BUCKETS, 8])
def test_borrowed_conversations_match_plain_counting(spark, monkeypatch, odd, buckets):
    """With eight buckets the sketch proves next to nothing, and all prefixes are grouped exactly."""
    monkeypatch.setattr(prefix_trie, "BUCKETS", buckets)
    got = [tuple(r) for r in prefix_trie.conversation_prefixes(spark, odd).collect()]
    rows = [tuple(r) for r in read_table(spark, odd, "conversations").select("conv_id", "turn", "role", "text").collect()]
    want = expected(borrowed([r for r in rows if r[0] is not None]))
    assert len(got) == len(want) and set(got) == want


def test_copies_long_talks_and_clashing_columns(spark, monkeypatch):
    """Turns made up for the test: many copies, ids in several blocks, a long talk, nulls, and a turnless one."""
    monkeypatch.setattr(prefix_trie, "ID_BLOCK", 7)
    talks = {c: [("user", "hello"), ("bot", "hi " + "x" * (c % 3))] for c in range(40)}
    talks |= {50: [("user", str(i)) for i in range(400)], 51: [("user", str(i)) for i in range(300)], 52: [("", ""), ("", "")], 53: [], 54: [("user", "hello")]}
    talks[2**40] = talks[51]
    rows = [(c, i, role or None, text or None, 7) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    rows += [(53, None, None, None, 7), (None, 1, "user", "hello", 7)]
    got = prefix_trie.conversation_trie(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, hi int"))
    assert {tuple(r) for r in got.collect()} == expected(talks)
    assert prefix_trie.conversation_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
