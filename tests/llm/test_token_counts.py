import re

import pytest

from conveyor.llm.token_counts import LINES, count_section_tokens, load_encoding, read_ranks, token_spans

TEXTS = [None, "", "\n\n", "one line", "first line\nsecond, longer line\n\nthird", "é ü\nß🙂🙂\nб", "a" * 300 + "\n" + "x y " * 300, "one line"]


def by_hand(text, pattern):
    """Every token against every section."""
    encoding, _ = load_encoding(read_ranks())
    sections = [m.span() for m in re.finditer(pattern, text or "")]
    counts, place = [0] * len(sections), 0
    ids = encoding.encode_ordinary(text or "")
    for token in ids:
        size = len(encoding.decode_single_token_bytes(token))
        data = (text or "").encode()
        start = len(data[: place + 1].decode(errors="ignore").encode()) and len(data[: place + 1].decode("utf-8", "replace")) - 1
        end = len(data[: place + size].decode("utf-8", "replace"))
        place += size
        shared = [min(end, b) - max(start, a) for a, b in sections]
        if sections and max(shared) > 0:
            counts[shared.index(max(shared))] += 1
        elif sections:
            counts[max([i for i, (a, _) in enumerate(sections) if a <= start], default=0)] += 1
    return len(ids), counts


@pytest.mark.parametrize("pattern", [LINES, r"[^.,\s]{1,5}"])
def test_counts_equal_every_token_held_against_every_section(spark, pattern):
    rows = spark.createDataFrame([(i, t, "old") for i, t in enumerate(TEXTS)], "doc_id int, text string, sections string")
    out = {r.doc_id: r for r in count_section_tokens(rows, read_ranks(), section=pattern).collect()}
    for i, text in enumerate(TEXTS):
        total, counts = by_hand(text, pattern)
        assert out[i].n_tokens == total
        assert [s.n_tokens for s in out[i].sections] == counts, text
        assert [(s.start, s.end) for s in out[i].sections] == [m.span() for m in re.finditer(pattern, text or "")]
    assert out[3][1:] == out[7][1:]
    assert count_section_tokens(rows.limit(0), read_ranks()).count() == 0


def test_spans_cover_the_text():
    encoding, sizes = load_encoding(read_ranks())
    starts, ends = token_spans("Zwölf 🙂 Boxkämpfer", encoding, sizes)
    assert starts[0] == 0 and ends[-1] == len("Zwölf 🙂 Boxkämpfer") and (starts < ends).all()
