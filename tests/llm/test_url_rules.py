"""URL rules against trying every rule on every URL."""

import re

from heliodesk.llm.url_rules import PATTERNS, SITES, judge_urls, pattern_rule

URLS = [
    "http://example.net/en/1", "https://A.Example.NET/en/x?q=/de/", "http://example.net/english", "http://example.net", "http://notexample.net/en/",
    "http://x.example.com/de/9#top", "http://example.com/DE/9", "http://a.b.org/fr/", "http://org/fr/x", "http://fr.org/en", "http://myorg/fr/",
    "http://www.cheap-pills.example.com/en/450", "https://spam-farm.example.org/fr/7", "http://x.com/a/wp-login.php?x", "no scheme", "", None,
    "x://y://net/z", "http://u:p@net:80/", "http://a.net/\n/b", "//net/", "://net/",
]


def split(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.split(r"[/?#]", rest)[0]
    return "".join(c.lower() if c.isascii() else c for c in host), re.split(r"[?#]", rest[len(host) :])[0]


def test_every_url(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string").selectExpr("*", "'x' host", "1 key", "2 token")
    got = {r.page_id: r for r in judge_urls(pages, SITES + PATTERNS).collect()}
    assert len(got) == len(URLS)
    for i, url in enumerate(URLS):
        host, path = split(url)
        fit = [r for r in rules if f".{host}".endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])]
        best = max(fit, key=len, default=None)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, best), url
        if best:
            assert got[i].verdict == rules[best]
    assert got[11].verdict == got[13].verdict == "block" and got[12].verdict == "allow" and got[9].verdict == "allow"


def test_a_rule_without_tokens_is_tried_on_every_url(spark):
    pages = spark.createDataFrame([(1, "http://a.com/?"), (2, "http://a.com/-~-")], "page_id long, url string")
    got = judge_urls(pages, [pattern_rule("block", "-~-", path=".*-~-")]).collect()
    assert {r.page_id: r.verdict for r in got} == {1: "allow", 2: "block"}
    assert judge_urls(pages.where("page_id > 2"), SITES).collect() == []
