from urllib.parse import urlsplit

from conveyor.llm.url_filter import ALLOW, BLOCK, CRAWL_RULES, judge_urls, page_url_verdicts


def by_hand(url, rules):
    """Host, path, rule and its verdict of one URL, read character by character."""
    if not url or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    end = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fitting = [(rule, kind) for kind, rule in rules if ("." + host).endswith("." + rule.split("/", 1)[0]) and path.startswith("/" + rule.split("/", 1)[1])]
    return (host, path, *max(fitting, key=lambda r: len(r[0]), default=(None, None)))


def test_rules_decide_by_the_longest_fit(spark):
    urls = [None, "", "no scheme.net/", "http://A.Example.NET/en/x", "http://example.net/en", "http://example.net", "http://myexample.com/de/1", "http://x.example.com/de/1?a=/en/",
            "https://org/fr/", "https://a.org#/fr/", "//x.net/", "x://y.net/://z", "http://É.net/a\nb", "http://a.org/fr/1", "http://a.org/fr/1"]
    df = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, verdict string")
    out = {r.page_id: r for r in judge_urls(df, rules=CRAWL_RULES).collect()}
    assert len(out) == len(urls)
    for i, url in enumerate(urls):
        host, path, rule, verdict = by_hand(url, CRAWL_RULES)
        assert (out[i].host, out[i].path, out[i].rule) == (host, path, rule), url
        assert out[i].verdict == (verdict or ALLOW), url
    assert judge_urls(df.limit(0), rules=CRAWL_RULES).count() == 0


def test_templates_learn_from_labels(spark):
    """Made-up URLs: one section of a host is spam, whatever the page name."""
    rows = [(f"http://h.com/offers/win-{'abcdefghijklmnopqrstuvwxyz'[i % 26]}{'xyz'[i // 26]}/{i}", True if i % 2 else None) for i in range(60)]
    rows += [(f"http://h.com/news/{i}/page", False if i % 2 else None) for i in range(60)]
    rows += [(f"http://h.com/new{i}", None) for i in range(5)]
    df = spark.createDataFrame(rows, "url string, bad boolean")
    out = judge_urls(df, label="bad").collect()
    assert {(urlsplit(r.url).path.split("/")[1][:3], r.verdict) for r in out} == {("off", BLOCK), ("new", ALLOW)}
    assert {r.template for r in out if "offers" in r.url} == {"/offers/*/#"}


def test_long_paths_part_where_their_labels_do(spark):
    """Made-up URLs that differ in the sixth segment only, and others whose long ends all have the same label."""
    rows = [(f"http://h.com/a/b/c/d/e/{kind}/x/{i}", kind == "spam" if i % 2 else None) for kind in ("spam", "news") for i in range(40)]
    rows += [(f"http://h.com/p/q/r/{'stuv'[i % 4]}/w/{i}", False) for i in range(40)]
    out = judge_urls(spark.createDataFrame(rows, "url string, bad boolean"), label="bad").collect()
    assert len(out) == len(rows)
    assert all(r.verdict == (BLOCK if "/spam/" in r.url else ALLOW) for r in out)
    assert {r.template for r in out if "/p/" in r.url} == {"/p/q/r/**"}


def test_pages(spark, odd):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{odd}/pages.parquet").collect()}
    out = page_url_verdicts(spark, odd).collect()
    assert len(out) == len(urls)
    for r in out:
        host, path, rule, verdict = by_hand(urls[r.page_id], CRAWL_RULES)
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict or r.verdict) and r.verdict in (ALLOW, BLOCK)
