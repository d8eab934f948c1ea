"""URL rules against a check of every rule, on URLs made up for the test."""

from __future__ import annotations

import random

from tagspace.llm import url_filter

RULES = [("org", "/", "allow"), ("a.org", "/x/", "block"), ("b.a.org", "/x/y", "allow"), ("com", "/x", "block"), ("a.b.c.com", "/", "allow")]


def judged(host, path):
    fitting = [(len(h + p), len(h), h + p, verdict) for h, p, verdict in RULES
               if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fitting)[2:] if fitting else (None, "allow")


def test_verdicts_match_a_check_of_every_rule(spark):
    chooser = random.Random(13)
    urls = []
    for _ in range(800):
        host = ".".join(chooser.choices("abc", k=chooser.randrange(4)) + [chooser.choice(["org", "com", "xorg", ""])])
        urls.append((host, "".join(chooser.choices(["/x", "/y", "/", "z"], k=chooser.randrange(4)))))
    urls = [(host, path if path.startswith("/") else "") for host, path in urls]
    pages = spark.createDataFrame([(at, f"http://{host}{path}#x", "k", 1) for at, (host, path) in enumerate(urls)],
                                  "page_id long, url string, key string, word int")
    rules = spark.createDataFrame([*RULES, (None, None, None)], "host string, path string, verdict string")
    rows = url_filter.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [(r["host"], r["path"]) for r in rows] == urls
    assert [(r["rule"], r["verdict"]) for r in rows] == [judged(*url) for url in urls]


def test_host_of_very_many_labels(spark):
    pages = spark.createDataFrame([(1, "http://" + "a." * 40_000 + "org/x"), (2, "http://" + "." * 1000)], "page_id long, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    rows = url_filter.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [(r["rule"], r["verdict"]) for r in rows] == [("org/", "allow"), (None, "allow")]
