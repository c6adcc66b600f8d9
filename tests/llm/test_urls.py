"""URL parts, rules and exact membership in the filter cascade."""

import numpy as np
from pyspark.sql import functions as F

from stratus.llm import urls
from stratus.llm.urls import build_cascade, in_cascade, judge_urls


def test_parts_rules_and_verdicts(spark):
    cases = {
        "http://a.Example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/de/1": ("example.net", "/de/1", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://x.net": ("x.net", "", None, "allow"),
        "https://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "https://b.example.com/de/": ("b.example.com", "/de/", "example.com/de/", "block"),
        "https://ads.example.org/fr/2": ("ads.example.org", "/fr/2", "org/fr/", "allow"),
        "https://m.ads-track.example.com?q=/": ("m.ads-track.example.com", "", None, "block"),
        "x://h://p\n/q": ("h:", "//p\n/q", None, "allow"),
        "no scheme/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in [*cases, None]], "url string, verdict string")
    found = judge_urls(pages).collect()
    assert len(found) == len(cases) + 1
    for r in found:
        assert (r.host, r.path, r.rule, r.verdict) == cases[r.url], r.url
    assert judge_urls(pages.limit(0)).count() == 0


def test_default_list_covers_the_usual_kinds(spark):
    blocked = ["best-poker.example.org", "pills.example.org", "xxx.example.org", "phishing.example.org", "tracker.example.org:80"]
    allowed = ["between.example.org", "essex.example.org", "news.example.org"]
    pages = spark.createDataFrame([(f"http://{h}/",) for h in blocked + allowed], "url string")
    assert {r.host for r in judge_urls(pages).where("verdict = 'block'").collect()} == set(blocked)


def test_given_list_blocks_subdomains(spark, monkeypatch):
    block_list = spark.createDataFrame([("Bad.example.org",), ("*.zip",), ("bad.example.org",), (None,), ("",)], "host string")
    blocked = ["bad.example.org", "a.b.bad.example.org", "user@bad.example.org:8080", "x.zip", "zip", "a.b.zip"]
    allowed = ["notbad.example.org", "example.org", "ads.example.org", "zip.org", "", ".".join(["x"] * 400)]
    pages = spark.createDataFrame([(f"http://{h}/",) for h in blocked + allowed], "url string")
    for most in (urls.KEYS_PER_CASCADE, 1):
        monkeypatch.setattr(urls, "KEYS_PER_CASCADE", most)
        found = judge_urls(pages, block_list=block_list).collect()
        assert len(found) == len(blocked + allowed)
        assert {r.host for r in found if r.verdict == "block"} == set(blocked)


def test_cascade_is_exact_over_its_universe(spark):
    keys = spark.range(30_000).select(F.xxhash64("id").alias("key"), (F.col("id") % 7 == 0).alias("listed"))
    levels = build_cascade(keys)
    rows = keys.toPandas()
    assert len(levels) > 2
    np.testing.assert_array_equal(in_cascade(levels, rows["key"].to_numpy().view(np.uint64)), rows["listed"].to_numpy())
