"""URL rules by hand, and ranks against a plain power iteration."""

from rivulet.llm import urls


def test_rules(spark):
    cases = {
        None: ("", "", None), "": ("", "", None), "example.org/x": ("", "", None), "://": ("", "", None),
        "http://A.Example.ORG/es/1?x#y": ("a.example.org", "/es/1", "example.org/es/"),
        "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1"),
        "http://myexample.org/en/17": ("myexample.org", "/en/17", "org/"),
        "http://example.org?x=/es/": ("example.org", "", None), "http://com/fr/": ("com", "/fr/", "com/fr/"),
        "http://É.com/de/://a.org/": ("É.com", "/de/://a.org/", "com/de/"), "ftp://x.net/a": ("x.net", "/a", None),
    }
    pages = spark.createDataFrame([(i, u, None, "q") for i, u in enumerate(cases)],
                                  "page_id long, url string, html string, host string")
    got = {r.page_id: r for r in urls.judge_urls(pages).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(len(cases))] == list(cases.values())
    for r in got.values():
        assert r.verdict == urls.RULES[r.rule] if r.rule else r.verdict in ("allow", "block")
    assert urls.judge_urls(pages.limit(0)).count() == 0


def test_distrust_flows_back_to_who_links(spark):
    bad = '<A class="x" HREF="http://bad.com/de/2">x</a> <a href=/own>y</a>'
    pages = spark.createDataFrame(
        [(i, "http://bad.com/de/1", None) for i in range(20)] + [(50, "http://bad.com/x", None)]
        + [(100, "http://friend.net/a", bad), (101, "http://other.net/a", '<a href="https://good.org/">g</a>')]
        + [(102, "http://good.org/", None)], "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in urls.judge_urls(pages).collect()}
    assert [got[i] for i in (0, 50, 100, 101, 102)] == ["block", "block", "block", "allow", "allow"]


def test_ranks(spark):
    edges = [("a", "b", 2), ("a", "c", 1), ("b", "c", 1), ("c", "a", 3), ("d", "c", 1)]
    seeds = {"a": (1.0, 0.0), "c": (0.0, 2.0), "e": (0.5, 0.0)}
    got = urls.spread(spark.createDataFrame(edges, "source string, target string, n long"),
                      spark.createDataFrame([(h, *s) for h, s in seeds.items()], "host string, trust double, distrust double"), tolerance=1e-12)
    for at, kind in enumerate(("trust", "distrust")):
        own = [(a, b, n) if at == 0 else (b, a, n) for a, b, n in edges]
        out = {a: sum(n for x, _, n in own if x == a) for a, _, _ in own}
        start = {h: 0.15 * s[at] for h, s in seeds.items()}
        rank = dict(start)
        for _ in range(400):  # until nothing changes any more
            new = dict(start)
            for a, b, n in own:
                new[b] = new.get(b, 0) + 0.85 * rank.get(a, 0) * n / out[a]
            rank = new
        for r in got.collect():
            assert abs(r[kind] - rank.get(r.host, 0)) < 1e-12


def test_verdict_at_the_limit_of_the_ranks(spark):
    """After a few rounds too little distrust has reached the subdomain."""
    pages = spark.createDataFrame([(i, "http://bad.com/de/1", None) for i in range(40)]
                                  + [(100 + i, "http://sub.bad.com/x", None) for i in range(100)], "page_id long, url string, html string")
    assert {r.verdict for r in urls.judge_urls(pages).collect()} == {"block"}
