"""URL verdicts: rules by a plain reading of URLs, templates on a small site."""

import re

from haveli.llm.jobs import page_verdicts
from haveli.llm.url_filter import judge_urls

RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def _expected(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host) :])[0]
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    best = None
    for _, rule in RULES:
        name, _, tail = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + tail):
            best = rule if best is None or len(rule) > len(best) else best
    return host, path, best


def test_rules_and_odd_urls(spark):
    urls = [None, "", "no scheme", "http://", "HTTP://A.Example.NET/en/1?x=/de/#y", "http://example.net/de/", "x\ny://b.net/"]
    urls += ["http://net", "http://anet/x", "http://my.net?q", "http://É.example.com/de/a", "http://org/fr/a://b.net/"] * 2
    frame = spark.createDataFrame([(i, u, "t") for i, u in enumerate(urls)], "page_id long, url string, template string")
    found = judge_urls(frame, RULES).collect()
    assert len(found) == len(urls)
    verdicts = {rule: verdict for verdict, rule in RULES}
    for r in found:
        assert (r.host, r.path, r.rule) == _expected(urls[r.page_id])
        assert r.verdict == verdicts.get(r.rule, r.verdict) and r.verdict in ("allow", "block")
    assert judge_urls(frame.limit(0), RULES).count() == 0


def test_bad_templates_are_rejected(spark):
    rows = [(i, f"http://shop.example/{'offer' if i % 2 else 'guide'}/{i * 37}.html") for i in range(400)]
    rows += [(1000 + i, f"http://casino-x.example/p/{i}") for i in range(30)]
    frame = spark.createDataFrame(rows, "page_id long, url string")
    found = judge_urls(frame, bad=frame["url"].contains("/offer/") & (frame["page_id"] % 40 != 1))
    shop = {r.page_id: r for r in found.collect() if r.page_id < 1000}
    assert {(r.template, r.verdict) for r in shop.values()} == {("/offer/*", "block"), ("/guide/*", "allow")}
    by_name = {r.host: r.verdict for r in judge_urls(frame).collect()}
    assert by_name == {"shop.example": "allow", "casino-x.example": "block"}


def test_spam_section_of_a_neutral_host_is_blocked(spark, scratch_dir):
    # Page texts are made up for this test.
    clean, spam = "<p>Notes on gardens and rivers.</p>" * 9, "<p>Best casino slots, cheap pills, poker jackpot!</p>" * 5
    rows = [(i, f"http://town.example/{'deals' if i % 4 == 0 else 'news'}/a/b/{i}", clean if i % 4 else spam) for i in range(200)]
    rows += [(1000 + i, f"http://plain.example/{i}", spam) for i in range(9)] + [(2000, "http://town.example/deals/a/b/7", None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch_dir}/pages.parquet")
    found = page_verdicts(spark, scratch_dir).collect()
    assert len(found) == len(rows)
    assert all((r.verdict == "block") == (r.host == "plain.example" or r.path.startswith("/deals/")) for r in found)


def test_small_deep_section_of_a_large_host(spark):
    rows = [(i, f"http://big.example/a/b/c/{'d' if i % 100 else 'x'}/e/{i}") for i in range(6000)]
    frame = spark.createDataFrame(rows, "page_id long, url string")
    found = judge_urls(frame, bad=frame["url"].contains("/x/")).collect()
    assert len(found) == 6000 and all((r.verdict == "block") == ("/x/" in r.path) for r in found)
