"""URL rules in a filter cascade against a plain search for the longest rule."""

import random
import re

import pytest

from eventide.llm.url_filter import judge_urls

URLS = ["http://example.com/en/a", "https://www.Example.com/en/b?x=/", "http://a.b.net/es/", "http://net/es", "http://net/es/#",
        "http://notexample.com/en/", "http://x.org", None, "", "no scheme", "a://", "://com/", "http://com?/en/", "http://com:80/",
        "http://éx.com/en/", "http://a..com/", "http://" + "x." * 300 + "com/en/" + "y" * 50_000]


def longest(url, rules):
    rest = (url or "").split("://", 1)[1] if "://" in (url or "") else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = []
    for rule in rules:
        h = rule.split("/")[0]
        if (host == h or host.endswith("." + h)) and path.startswith(rule[len(h):]):
            fits.append((len(rule), len(h), rule))
    return host, path, max(fits)[2] if fits else None


@pytest.mark.parametrize("key_bits", [10, 1])
def test_equals_search_of_all_rules(spark, key_bits):
    rng = random.Random(2)
    name = lambda n: ".".join(f"h{rng.randrange(30)}" for _ in range(n)) + ".com"
    urls = URLS + [f"http://{name(rng.randrange(4))}/{rng.choice(['', 'en/', 'fr/x'])}" for _ in range(800)]
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
    rules |= {name(1) + rng.choice(["/", "/en/"]): rng.choice(["allow", "block"]) for _ in range(60)}
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls)] + [(None, urls[0], 1), (0, urls[0], 1)], "page_id long, url string, host int")
    listed = spark.createDataFrame([*rules.items(), (None, "block")], "rule string, verdict string")
    got = judge_urls(pages, listed, key_bits=key_bits).collect()
    assert len(got) == len(urls) + 2
    for r in got:
        host, path, rule = longest(r.url, rules)
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, rules.get(rule, "allow"))


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    none = spark.createDataFrame([], "rule string, verdict string")
    assert [r.verdict for r in judge_urls(pages, none, default="block").collect()] == ["block"]
    assert judge_urls(pages.limit(0), none).collect() == []
