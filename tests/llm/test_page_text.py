import pytest

import html
import itertools
import random
import re

from conveyor.llm.page_text import extract_text, page_lines, page_main_text, shared_lines

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><article>";</script></head>
<body class="has-sidebar"><header>Site</header><nav><ul><li><a href="/">Home</a><li>More</ul></nav><div class="cookie-notice">We use cookies<p>really</div>
<main><article class="post"><header><h1>A &amp; B</h1><span>by someone</span></header><p>One <b>bold</b>word<br>next\n  line &#8364; &lt;p&gt; &nosuch; x &am<p>Two
<ul><li>first<li>second</ul><table><tr><td>1</td><td>2</td></tr><tr><td>3</table><aside>aside</aside><form>mail <input> <button>Go</button></form>
<div class="ad">Buy!</div><div class="advice">keep</div>tail</article><section id="comments"><article class="comment">Nice!</article></section></main><footer>&copy; me</footer></body>"""


def test_markup_settles_lines():
    assert page_lines(PAGE) == (["A & B", "One boldword next line € <p> &nosuch; x &am", "Two", "first", "second", "1 2", "3", "keep", "tail"], False)
    assert page_lines(None) == page_lines("") == ([], True)
    assert page_lines("plain & simple") == (["plain & simple"], True)
    assert page_lines("<p>cut <b>off</b") == (["cut off"], True)
    assert len(page_lines("<div><b>" * 3000 + "deep" + "<p>x" * 3000)[0]) == 3001


def test_shared_lines_are_a_longest_common_subsequence():
    def length(a, b):
        return max(n for n in range(len(a) + 1) if {*itertools.combinations(a, n)} & {*itertools.combinations(b, n)})

    rng = random.Random(2)
    for _ in range(300):
        a, b = (rng.choices("abcd", k=rng.randrange(8)) for _ in range(2))
        found = shared_lines(a, b)
        assert found == sorted({*found}) and len(found) == length(a, b)
        rest = iter(b)
        assert all(a[i] in rest for i in found)


def test_pages_without_an_article_lose_what_the_nearest_page_has_too(spark):
    """Made-up pages of two sections of a host, each with its own frame of unmarked lines."""
    rows = []
    for i in range(12):
        section = "ab"[i % 2]
        rows.append((i, f"http://h.org/{section}/{i}", f"<div>Top {section}</div><p>Story {i}</p><p>ends {i}</p><div>Bottom {section}</div>", "old"))
    rows += [(50, None, None, "old"), (51, None, PAGE, "old"), (52, "http://alone.org/", "<p>Only " + "x" * 100_000, "old"), (53, "", "", "old")]
    df = spark.createDataFrame(rows, "page_id int, url string, html string, text string")
    out = {r.page_id: r for r in extract_text(df).collect()}
    assert [out[i].text for i in range(12)] == [f"Story {i}\n\nends {i}" for i in range(12)]
    assert out[50].text == out[53].text == "" and out[51].text.startswith("A & B\n\nOne")
    assert out[52].n_chars == 100_005
    assert extract_text(df.limit(0)).count() == 0


def test_copies_of_a_page_keep_their_text(spark):
    """Made-up pages, each there under several query strings and one more path."""
    rows = []
    for i in range(8):
        page = f"<div>Top</div><p>Story {i}</p><div>Bottom</div>"
        rows += [(10 * i + n, f"http://h.org/{i}{end}", page) for n, end in enumerate(("", "?from=a", "?from=b", "/index"))]
    rows += [(100 + n, f"http://copies.org/?n={n}", "<p>All the same") for n in range(5)]
    out = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert out == {i: f"Story {i // 10}" if i < 100 else "All the same" for i, _, _ in rows}


def test_pages(spark, odd):
    """These pages have plain paragraphs in one article."""
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{odd}/pages.parquet").collect()}
    out = page_main_text(spark, odd).collect()
    assert len(out) == len(pages)
    for r in out:
        article = re.search(r"<article>(.*?)</article>", pages[r.page_id] or "", re.S)
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", " ", x)).split()) for x in re.split(r"</?(?:p|h1)>", article[1])] if article else []
        assert r.text == "\n\n".join(filter(None, blocks))
        assert r.n_chars == len(r.text)


@pytest.mark.parametrize(
    "page",
    [
        '<article class="commentary"><p>Kept</p></article>',
        '<article class="comment"><p>Kept</p></article>',
        '<article><div class="social-science">Kept</div></article>',
        '<article><section id="related-work">Kept</section></article>',
        '<article><p class="notice-period">Kept</p></article>',
        '<article><p class="has-menu shared-text">Kept</p><div class="ad-slot">Buy</div><div class="wide site-banner">Buy</div></article>',
        '<article><p>Kept</p></article><div id="comments"><p>First!</p></div><article class="comment"><p>Second!</p></article>',
    ],
)
def test_whole_names_decide(page):
    """Pages made up for the test."""
    assert page_lines(page)[0] == ["Kept"]
