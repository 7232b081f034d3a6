import hashlib
import os
import random
import sys
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from conveyor.llm.bpe import VOCABULARY, PairTree, NO_PAIR, bpe_decode, bpe_encode, bpe_round_trip, load_bpe, read_vocabulary

LIBRARY = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
ODD = [
    None, "", " ", "a", "I'll say it's 3.14 naïve cafés", "ΑΣ ΟΔΟΣ Σ", "İstanbul ÅNGSTRÖM é", "x\x1cy\x1fz\x85q r　s​t",
    "<|endoftext|>", "a<|startoftext|>B <|endoftext|>c", "<|endoftext", "١٢٣ ½ Ⅷ 北京 🙂👍🏽", "ab" * 5000, "'S 'tis don't WE'VE", "\x00\x01", "!!!???***",
]


def expected(text):
    ids = LIBRARY.encode(text or "", add_special_tokens=False).ids
    return ids, LIBRARY.decode(ids, skip_special_tokens=False)


def check(text):
    bpe = load_bpe(read_vocabulary())
    ids, decoded = expected(text)
    got = bpe.encode(text)
    assert [int.from_bytes(got[i : i + 4], "little") for i in range(0, len(got), 4)] == ids, repr(text)
    assert bpe.decode(got).decode() == decoded


@pytest.mark.parametrize("text", ODD)
def test_ids_and_text_equal_the_tokenizer_library(text):
    check(text)


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs", "Cn"]), max_size=60))
def test_any_assigned_text_equals_the_tokenizer_library(text):
    check(text)


def test_every_assigned_character_equals_the_tokenizer_library():
    every = [chr(i) for i in range(sys.maxunicode + 1) if unicodedata.category(chr(i)) not in ("Cn", "Cs", "Co")]
    bpe, wrong = load_bpe(read_vocabulary()), []
    for c in every[:60000]:
        text = f"a{c}b"
        if LIBRARY.encode(text, add_special_tokens=False).ids != [int.from_bytes(x, "little") for x in zip(*[iter(bpe.encode(text))] * 4)]:
            wrong.append(hex(ord(c)))
    assert len(wrong) == 0, wrong[:50]


def test_tree_root_is_the_leftmost_lowest_rank():
    rng = random.Random(1)
    for size in range(1, 40):
        ranks = [rng.choice([1, 2, 3, NO_PAIR]) for _ in range(size)]
        tree = PairTree(ranks)
        for _ in range(30):
            least = min(ranks)
            assert tree.first() == (None if least == NO_PAIR else ranks.index(least))
            place = rng.randrange(size)
            ranks[place] = rng.choice([1, 2, 3, NO_PAIR])
            tree.set(place, ranks[place])


def test_columns_and_digests(spark):
    rows = spark.createDataFrame([(i, t, "mine") for i, t in enumerate([*ODD, "a"])], "doc_id int, text string, n_tokens string")
    vocabulary = read_vocabulary()
    out = {r.doc_id: r for r in bpe_round_trip(rows, vocabulary).collect()}
    ids = rows.select("doc_id", bpe_encode(spark, rows["text"], vocabulary).alias("ids"))
    both = {r.doc_id: r for r in ids.withColumn("back", bpe_decode(spark, ids["ids"], vocabulary)).collect()}
    for i, text in enumerate([*ODD, "a"]):
        want, decoded = expected(text)
        assert both[i].ids == want and both[i].back == decoded
        assert out[i].n_tokens == len(want)
        assert out[i].ids_sha256 == hashlib.sha256(b"".join(x.to_bytes(4, "little") for x in want)).hexdigest()
        assert out[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
    assert bpe_round_trip(rows.limit(0), vocabulary).count() == 0
