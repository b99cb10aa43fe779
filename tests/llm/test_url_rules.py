"""URL rules against a plain scan of all rules."""

from __future__ import annotations

import random

from tillroll.llm.url_rules import Rule, RuleTree, judge_urls

RULES = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/")]


def scan(rules, host, path):
    fits = [r for r in rules if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    return max(fits, key=lambda r: (r.host.count("."), len(r.path), r.verdict == "block"), default=None)


def test_same_as_scanning_all_rules():
    rng = random.Random(1)
    hosts = ["a", "b.a", "c.b.a", "b", "a.b", "ab"]
    paths = ["/", "/x", "/x/", "/x/y", "/xy", "/x//", "//", "/x/y/z"]
    for _ in range(200):
        rules = [Rule(rng.choice(["allow", "block"]), rng.choice(hosts), rng.choice(paths)) for _ in range(6)]
        tree = RuleTree(rules)
        for host in [*hosts, "", "x.c.b.a", "."]:
            for path in [*paths, "", "/x/yy/z", "/q"]:
                assert tree.find(host, path) == scan(rules, host, path), (rules, host, path)


def test_odd_urls(spark):
    urls = {
        1: ("HTTPS://News.Example.NET/en/1?x=/de/#a", "news.example.net", "/en/1", "example.net/en/", "allow"),
        2: ("http://example.net", "example.net", "", None, "allow"),
        3: ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        4: (None, "", "", None, "allow"),
        5: ("example.net/en/", "", "", None, "allow"),
        6: ("http://www.example.com/de/7://x", "www.example.com", "/de/7://x", "example.com/de/", "block"),
        7: ("http://É.org?/fr/", "É.org", "", None, "allow"),
        8: ("x\n://internet/\n/a", "internet", "/\n/a", None, "allow"),
        9: ("", "", "", None, "allow"),
        10: ("http://a.org/fr/" + "long/" * 5000, "a.org", "/fr/" + "long/" * 5000, "org/fr/", "allow"),
    }
    pages = spark.createDataFrame([(i, u[0], "x") for i, u in urls.items()], "page_id long, url string, host string")
    assert {r.page_id: tuple(r)[1:] for r in judge_urls(pages, RULES).collect()} == {i: u[1:] for i, u in urls.items()}
    assert judge_urls(pages.limit(0), RULES).count() == 0
