"""URL rules by hand, and the trees on addresses they have not seen; all addresses are made up for the test."""

import random

from rigflow.llm.urls import RULES, UrlFilter, apply_rules, filter_urls, run_url_filter, split_url
from pyspark.sql import functions as F


def test_rules(spark):
    cases = {
        None: ("", "", None), "": ("", "", None), "example.org/es/": ("", "", None),
        "http://ORG": ("org", "", None), "http://ORG/": ("org", "/", "org/"), "x://a.Example.org/es/1?q#f": ("a.example.org", "/es/1", "example.org/es/"),
        "http://myexample.org/es/1": ("myexample.org", "/es/1", "org/"), "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1"),
        "http://a.com?x://b.org/": ("a.com", "", None), "http://com/DE/": ("com", "/DE/", None), "http://É.com/de/é\n1": ("É.com", "/de/é\n1", "com/de/"),
    }
    host, path = split_url(F.col("url"))
    rows = spark.createDataFrame([(u,) for u in cases], "url string").select("url", host.alias("host"), path.alias("path"))
    assert {r.url: (r.host, r.path, r.rule) for r in apply_rules(rows, RULES).collect()} == cases


def test_held_out_addresses(spark):
    rng = random.Random(4)
    def address(bad):
        host = f"{'-'.join(rng.choice(['win', 'bets', 'free', 'best']) for _ in range(3))}{rng.randrange(999)}" if bad else rng.choice(["museum", "library", "school"])
        return f"http://{host}.net/{'/'.join(str(rng.randrange(10**6)) if bad else 'page' for _ in range(rng.randrange(1, 4)))}{'?a=1&b=2' if bad and rng.random() < 0.5 else ''}"
    rows = [(address(i % 2), ["allow", "block"][i % 2], i) for i in range(600)]
    host, path = split_url(F.col("url"))
    urls = spark.createDataFrame(rows, "url string, verdict string, i int").withColumns({"host": host, "path": path})
    judged = UrlFilter(urls.where("i < 400")).judge(urls.where("i >= 400"))
    assert judged.where("judged = verdict").count() > 190


def test_odd_tables(spark, odd_dir):
    pages = spark.createDataFrame([(1, None, "a"), (1, "http://x.net/", "b"), (1, "http://x.net/", "b")], "host int, url string, rule string")
    assert [tuple(r) for r in filter_urls(pages, "host", RULES).toDF("id", "h", "p", "r", "v").orderBy("h").collect()] == [(1, "", "", None, "allow")] + [(1, "x.net", "/", None, "allow")] * 2
    assert filter_urls(pages.limit(0), "host", RULES).count() == 0
    found = run_url_filter(spark, odd_dir)
    assert found.count() == spark.read.parquet(f"{odd_dir}/pages.parquet").count()
    assert {r.verdict for r in found.select("verdict").distinct().collect()} <= {"allow", "block"}
