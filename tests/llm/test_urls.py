import re

from lakeworks.llm import urls

SITES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"), ("a.org/fr/x", "block")]


def slow_verdict(url):
    rest = url.partition("://")[2] if url and "://" in url else ""
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host):])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(r), r, v) for r, v in SITES for h, _, p in [r.partition("/")]
            if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
    if fits:
        return host, path, *max(fits)[1:]
    junk = any(re.search(rf"(^|[^0-9A-Za-z]){re.escape(w)}([^0-9A-Za-z]|$)", host + path, re.I | re.A) for w in urls.JUNK_WORDS)
    return host, path, None, "block" if junk else "allow"


def test_verdicts_equal_brute_force(spark):
    made = ["http://x.net", "http://x.net/", "http://x.net?a=/b", "https://m.EXAMPLE.net/en/5?x=http://a.org/fr/", "http://example.net/EN/1",
            "http://badexample.com/de/1", "http://Example.com/de/", "ftp://org/fr/", "http://a.org/fr/xyz", "http://b.a.org/fr/x", "http://q.org/fr",
            "no scheme/net/", "", None, "http://m.free-bets.example.com/de2", "http://freebets.com/a", "http://a.com/Casino/x", "http://best-bets.com/", "http://a.com/alphabet/better", "http://a.com/casino#top", "://net/", "http://é.net/x",
            "http://a.com/\nb", "http://a.com/\nb"] + [f"http://h{i}.example.{t}/{p}/{i}" for i in range(9) for t in ("net", "com", "org") for p in ("en", "de", "fr")]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(made)], "page_id long, url string, verdict string")
    rules = spark.createDataFrame([*(urls.site_rule(*s) for s in SITES), *map(urls.word_rule, urls.JUNK_WORDS)], urls.RULES)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge(pages, rules).collect()}
    assert [got[made.index(u)][3] for u in ("http://a.com/Casino/x", "http://best-bets.com/", "http://a.com/alphabet/better")] == ["block", "block", "allow"]
    assert got == {i: slow_verdict(u) for i, u in enumerate(made)}
    assert urls.judge(pages.limit(0), rules).count() == 0
