from __future__ import annotations

from railpulse.llm.url_filters import RULES, judge_urls, rule_table

URLS = [
    "http://a.example.com/en/1?x=/fr/", "https://WWW.Example.com/en/2#t", "http://x.www.example.com/en/", "http://example.com/de/1",
    "http://notexample.com/en/3", "https://b.net/es/4", "https://net/es/4", "https://b.net/de/4", "http://c.org/en/", "http://c.com",
    "http://c.com?q=/", "no scheme/en/", "", None, "http:///path", "x://y://z.com/", "http://a..com/", "http://b.net/fr/", "http://b.net/fr/",
    "http://a.com:80/x", "http://b.net/fr", "https://d.example.com/en/a/b/c/d"]


def plain_verdict(url: str | None) -> tuple:
    rest = (url or "").partition("://")[2]
    cut = min([i for i in (rest.find(c) for c in "/?#") if i >= 0], default=len(rest))
    host, path = rest[:cut].lower(), rest[cut:].partition("?")[0].partition("#")[0]
    fit = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fit)[1:] if fit else (None, "allow")))


def test_verdicts_match_plain_rules(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string").selectExpr("*", "'x' as host", "'y' as rule")
    found = judge_urls(pages, rule_table(spark)).orderBy("page.page_id").collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in found] == [plain_verdict(u) for u in URLS]


def test_no_pages_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    rules = rule_table(spark)
    assert judge_urls(pages.where("false"), rules).count() == 0
    assert [r["verdict"] for r in judge_urls(pages, rules.where("false")).collect()] == ["allow"]
    assert [r["rule"] for r in judge_urls(pages, rules.unionAll(rules)).collect()] == ["com/"]


def test_hosts_with_very_many_labels(spark):
    url = f"http://{'a.' * 50_000}www.example.com/en/x"
    row = judge_urls(spark.createDataFrame([(url,)], "url string"), rule_table(spark)).first()
    assert (row["rule"], row["verdict"]) == ("www.example.com/en/", "allow")
