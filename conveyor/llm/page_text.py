"""Main text of web pages from their markup and from what they share with the page of nearest URL.

Markup settles most lines: menus, headers, footers, notices and the like go, and what
stands in an ``article`` or ``main`` element stays.  Lines of pages without such an
element are open.  For these, each page is paired by URL path with the nearest one of its
host that has other lines, so not with a copy; their lines are aligned by longest
common subsequence, and shared lines are deleted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyor.llm.url_filter import host_and_path
from conveyor.operators.windows import sequence_neighbours
from conveyor.sources.tables import read_table

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp",
          "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
SPACED = {"br", "td", "th"}
DROPPED = {"aside", "button", "dialog", "footer", "form", "head", "iframe", "input", "menu", "nav", "noscript", "object", "script", "select", "style", "svg",
           "template", "textarea", "title"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
ROLES = {"alert", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "navigation", "search"}
#: Elements that a new one of the given kind ends without a closing tag.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
UNFINISHED = re.compile(r"</?[A-Za-z][^>]*")
#: Whole classes and ids of what is no part of the text: a name for it, with usual words for its place before and its form after.
NAMES = re.compile(
    r"((site|page|main|top|left|right|bottom|post|article|header|footer|primary|secondary|global|mobile|user|reader|cookie|google|social|share)[-_])*"
    r"(ads?|advert(isement|ising)?s?|sponsor(ed|s)?|promo(tion)?s?|banner|sidebar|menu|nav|navbar|navigation|breadcrumbs?|cookies?|consent|notices?|"
    r"newsletter|subscribe|popup|modal|comments?|respond|footer|related|share|sharing|social)"
    r"([-_](area|banner|bar|block|body|box|button|buttons|container|content|form|icons|inner|item|items|links?|list|menu|notice|popup|posts?|section|signup|slot|text|thread|unit|widget|wrap|wrapper|\d+))*"
)


class _Lines(HTMLParser):
    """Collects the lines (blocks) of a page: (text, whether it stands in the article)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool]] = []
        self.text: list[str] = []
        self.articles = False
        self.open: list[tuple[str, str]] = []  # tag, and what its text is: "" open, "article", "header" of an article, or "dropped"

    @property
    def place(self) -> str:
        return self.open[-1][1] if self.open else ""

    def _end_line(self) -> None:
        if self.text:
            if line := " ".join("".join(self.text).split()):
                self.lines.append((line, self.place == "article"))
            self.text = []

    def _place_of(self, tag: str, attrs: list[tuple[str, str | None]]) -> str:
        place = self.place
        if place == "dropped" or tag in DROPPED:
            return "dropped"
        if tag == "header":
            return "header" if place == "article" else "dropped"
        if place == "header":
            return "article" if tag in HEADINGS else place
        names = " ".join(v for k, v in attrs if k in ("class", "id") and v).lower().split()
        if tag not in ("html", "body", "main", "article"):
            if any(map(NAMES.fullmatch, names)) or any(k == "role" and v in ROLES for k, v in attrs):
                return "dropped"
        elif tag in ("article", "main"):
            follows, self.articles = self.articles, self.articles or tag == "article"
            return "dropped" if follows and "comment" in names else "article"  # a first one is an editorial of that name
        return place

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            if tag == "br":
                self.text.append(" ")
            elif tag == "hr":
                self._end_line()
            return
        if tag not in INLINE:
            if tag in SPACED:
                self.text.append(" ")
            else:
                self._end_line()
            while self.open and (self.open[-1][0] in ENDED_BY.get(tag, ()) or self.open[-1][0] == "p"):
                self.open.pop()
        place = self._place_of(tag, attrs)
        if place != self.place:
            self._end_line()
        self.open.append((tag, place))

    def handle_endtag(self, tag):
        if tag not in INLINE and tag not in SPACED:
            self._end_line()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                if self.open[i][1] != (self.open[i - 1][1] if i else ""):
                    self._end_line()
                del self.open[i:]
                break
            if tag in INLINE and self.open[i][0] not in INLINE:
                break

    def handle_data(self, data):
        if self.place not in ("dropped", "header"):
            self.text.append(data)


def page_lines(html: str | None, trust_article: bool = True) -> tuple[list[str], bool]:
    """Lines of a page without marked boilerplate, and whether they are open; an article's lines are not, and other lines beside it go."""
    html, parser = html or "", _Lines()
    cut = html.rfind("<")
    parser.feed(html[:cut] if UNFINISHED.fullmatch(html, max(cut, 0)) else html)
    parser.close()
    parser._end_line()
    article = [line for line, inside in parser.lines if inside]
    return (article, False) if article and trust_article else ([line for line, _ in parser.lines], True)


def shared_lines(own: list, other: list) -> list[int]:
    """Places in ``own`` of a longest common subsequence with ``other``; rows of the usual table are kept as bits."""
    at: dict = {}
    for i, line in enumerate(own):
        at[line] = at.get(line, 0) | 1 << i
    full = (1 << len(own)) - 1
    row, rows = full, []
    for line in other:
        hit = row & at.get(line, 0)
        row = (row + hit | row - hit) & full
        rows.append(row)
    found, i, j = [], len(own), len(other)
    while i and j:
        if rows[j - 1] >> i - 1 & 1:
            i -= 1
        else:
            j -= 1
            if not j or rows[j - 1] >> i - 1 & 1:
                i -= 1
                found.append(i)
    return found[::-1]


def _common_start(a: str, b: str) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _nearest_others(pages: DataFrame) -> DataFrame:
    """Rows (id, own, before, after): beside each page, the nearest in order of path whose lines are not the same.

    Copies that follow each other form a run; what stands before its first page and
    after its last one holds for all of them.
    """
    order = [F.col("path"), F.col("id")]
    first, last = (F.coalesce(F.col(f"{x}.lines") != F.col("own.lines"), F.lit(True)) for x in ("prev_1", "next_1"))
    beside = sequence_neighbours(pages, "host", order, "own")
    beside = beside.select("id", "host", "path", "own", first.cast("int").alias("first"), F.when(first, F.col("prev_1")).alias("before"), last.alias("last"), F.when(last, F.col("next_1")).alias("after"))
    runs = sequence_neighbours(beside, "host", order, "id", sum_col="first").withColumnRenamed("run_sum", "run")
    ends = runs.where("first = 1 OR last").groupBy("host", "run").agg(F.max("before").alias("before"), F.max("after").alias("after"))
    return runs.select("id", "host", "run", "own").join(ends, ["host", "run"]).select("id", "own", "before", "after")


def extract_text(df: DataFrame, key: str = "page_id", url: str = "url", html: str = "html", trust_article: bool = True) -> DataFrame:
    """Add ``text``, the main text of each page, and ``n_chars``, its length in code points.

    White space within a line becomes one space, and lines are joined by two line
    breaks in page order.  A null or empty page has an empty text, as has one whose
    open lines all stand in a page that has more; columns named like a result are replaced, and rows that repeat a key share
    what is deleted from them.  With ``trust_article`` false every line is open.
    """

    @F.arrow_udf("struct<lines: array<string>, open: boolean>")
    def read(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in pages:
            found = [page_lines(x, trust_article) for x in batch.to_pylist()]
            yield pa.StructArray.from_arrays([pa.array([x for x, _ in found], pa.list_(pa.string())), pa.array([y for _, y in found], pa.bool_())], ["lines", "open"])

    @F.arrow_udf("array<int>")
    def align(own: pa.Array, before: pa.Array, after: pa.Array) -> pa.Array:
        found = []
        for page, *beside in zip(own.to_pylist(), before.to_pylist(), after.to_pylist()):
            nearest = max((x for x in beside if x), key=lambda x: _common_start(x["path"], page["path"]), default=None)
            found.append(shared_lines(page["lines"], nearest["lines"]) if nearest else [])
        return pa.array(found, pa.list_(pa.int32()))

    host, path = host_and_path(F.col(url))
    pages = df.select(F.col(key).alias("id"), host.alias("host"), path.alias("path"), read(html).alias("page")).where("page.open AND size(page.lines) > 0")
    hashed = F.transform("page.lines", lambda line: F.xxhash64(line))
    pages = pages.select("id", "host", "path", F.struct("path", hashed.alias("lines")).alias("own")).dropDuplicates(["id"])
    shared = _nearest_others(pages).select(F.col("id").alias("__key"), align("own", "before", "after").alias("__shared")).where(F.size("__shared") > 0)
    columns = [F.col(f"`{c}`") for c in df.columns if c not in ("text", "n_chars")]
    rows = df.select(*columns, read(html).alias("__page")).join(shared, F.col(key) == F.col("__key"), "left")
    lines = F.filter("__page.lines", lambda _, i: ~F.coalesce(F.array_contains("__shared", i), F.lit(False)))
    return rows.withColumn("text", F.array_join(lines, "\n\n")).select(*columns, "text", F.length("text").cast("bigint").alias("n_chars"))


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, base_dir, "pages").select("page_id", "url", "html")).drop("html")
