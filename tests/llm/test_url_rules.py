"""URL verdicts against a direct reading of the rules."""

import re

import pytest
from pyspark.sql import functions as F

from jewelbox.llm.url_rules import _index, judge_urls
from jewelbox.operators.lookup import join_lookup

RULES = [("com/", "allow", 1), ("example.com/en/", "block", 1), ("www.example.com/en/", "allow", 1),
         ("net/es/", "block", 1), ("net/fr", "block", 1), ("*/cart/", "block", 0), ("a+b.org/x(1)", "block", 1),
         ("*zz", "block", 0), ("EXAMPLE.net/Q/", "block", 1)]
URLS = [None, "", "no scheme.com/en/", "http://example.com", "http://example.com/", "https://Example.COM/en/1?x=/fr/",
        "http://www.example.com/en/", "http://m.www.example.com/en/a", "http://notexample.com/en/", "http://a.net/es/1",
        "http://net/es/", "http://a.net/es", "http://a.net/french", "http://a.net#/es/", "x://y://com/", "http://a+b.org/x(1)",
        "http://aab.org/x1", "http://shop.de/cart/", "http://shop.com/cart/", "http://q.de/fizzz\n/b", "://com/",
        "http://example.net/q/", "http://example.net/Q/1", "http://a.com/" + "long/" * 5000]


def brute(url):
    low = lambda t: "".join(c.lower() if c.isascii() else c for c in t)
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = re.search(r"[/?#]|$", rest).start() if not re.search(r"[/?#]", rest) else re.search(r"[/?#]", rest).start()
        host, path = low(rest[:cut]), re.split(r"[?#]", rest[cut:])[0]
    fits = []
    for rule, verdict, level in RULES:
        at = rule.index("/") if "/" in rule else len(rule)
        own = low(rule[:at]) + rule[at:]
        pattern = ".*".join(map(re.escape, own.split("*")))
        if re.match(r"(?:[^/]*\.)?" + pattern, host + path, re.S):
            fits.append((level, len(rule), rule, verdict))
    best = max(fits, default=(None, None, None, "allow"))
    return host, path, best[2], best[3]


@pytest.fixture(params=["10m", "-1"])
def broadcast_up_to(spark, request):
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", request.param)
    yield request.param
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


def test_verdicts_match_a_direct_reading(spark, broadcast_up_to):
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS)] + [(3, URLS[3], ""), (None, URLS[4], "")],
                                  "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES + [(None, "block", 1)], "rule string, verdict string, level int")
    got = sorted(((r.page_id, r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()), key=str)
    want = [(i, *brute(u)) for i, u in enumerate(URLS)] + [(3, *brute(URLS[3])), (None, *brute(URLS[4]))]
    assert got == sorted(want, key=str)


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    rules = spark.createDataFrame([], "rule string, verdict string, level int")
    assert [(r.rule, r.verdict) for r in judge_urls(pages, rules).collect()] == [(None, "allow")]
    assert judge_urls(pages.limit(0), rules).collect() == []


def test_the_plan_runs_no_python(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    rules = spark.createDataFrame(RULES, "rule string, verdict string, level int")
    plan = judge_urls(pages, rules)._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


def test_a_word_of_all_urls_is_spread_where_rules_are_too_many_to_broadcast(spark):
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        pages = spark.range(4000).selectExpr("id page_id", "concat('http://a', id, '.com/') url")
        rules = spark.createDataFrame(RULES, "rule string, verdict string, level int")
        words = pages.selectExpr("page_id", "url", "url address", "'com' word")
        joined = join_lookup(words, _index(rules, words), "word", "filed_under", "page_id")
        sizes = [r.n for r in joined.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()]
        assert sum(sizes) == 4000 and max(sizes) < 2000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
