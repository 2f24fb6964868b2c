from __future__ import annotations

import re

from revspan.llm import url_rules

URLS = [
    None,
    "",
    "no-scheme.example.com/en/",
    "http://EXAMPLE.com/en/1",
    "https://www.example.com/en/",
    "https://a.www.Example.com/en/x?y://z",
    "https://notexample.com/en/1",
    "ftp://x.net/es/",
    "http://x.net/de/",
    "http://x.net#/es/",
    "http://com",
    "http://x.com/",
    "http://ÉX.com/EN\nx/#",
]


def slow(url: str | None) -> tuple:
    if "://" not in (url or ""):
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [
        r for _, r in url_rules.RULES
        if f".{host}".endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])
    ]
    return host, path, max(fits, key=len, default=None)


def test_listed_rules_match_brute_force(spark):
    pages = spark.createDataFrame([(i, u, "t", 1) for i, u in enumerate(URLS)], "page_id long, url string, tokens string, rule int")
    found = {r["page_id"]: r for r in url_rules.judge_urls(pages).collect()}
    assert {i: (r["host"], r["path"], r["rule"]) for i, r in found.items()} == {i: slow(u) for i, u in enumerate(URLS)}
    said = {text: verdict for verdict, text in url_rules.RULES}
    assert all(r["verdict"] == said[r["rule"]] for r in found.values() if r["rule"])


def test_mined_tokens_block_other_hosts(spark):
    urls = [f"http://h{i}.net/{'es' if i % 2 else 'de'}/casino/{i}" for i in range(60)]
    urls += [f"http://h{i}.com/de/news/{i}" for i in range(60)]
    urls += ["http://a.example.org/es/casino/1", "http://a.example.org/de/news/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: r["verdict"] for r in url_rules.judge_urls(pages).collect()}
    assert (found[120], found[121]) == ("block", "allow")


def test_matching_needs_all_tokens(spark):
    urls = spark.createDataFrame([(["a", "b"],), (["a"],), (["b", "c", "a"],), ([],)], "tokens array<string>")
    rules = spark.createDataFrame([(["a", "b"], 1.0)], "antecedent array<string>, confidence double")
    assert sorted(r[0] for r in url_rules.matched(urls, rules).collect()) == [["a", "b"], ["b", "c", "a"]]


def test_no_pages(spark):
    assert url_rules.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_many_fixed_path_segments_are_mined_as_one(spark):
    """Every choice of thirty segments would be a frequent set of its own."""
    deep = "/".join(f"s{i}" for i in range(30))
    urls = [f"https://a{i % 7}.net/es/{deep}/{i}" for i in range(60)] + [f"https://b.com/{i}" for i in range(60)]
    urls += [f"https://c.org/{deep}", "https://c.org/s3", "https://c.org/other"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: r["verdict"] for r in url_rules.judge_urls(pages).collect()}
    assert [found[i] for i in (0, 60, 120, 121, 122)] == ["block", "allow", "block", "block", "allow"]
