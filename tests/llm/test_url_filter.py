"""Verdicts on made-up addresses."""

import pytest

from tarmac.llm import url_filter

RULES = [("net", "/", "block"), ("good.net", "/en/", "allow")]


@pytest.mark.parametrize(("url", "host", "path", "rule", "verdict"), [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("no scheme", "", "", None, "allow"),
    ("http://News.Example.com:80/a/B?x=1#y", "news.example.com:80", "/a/B", None, "allow"),
    ("http://a.net/", "a.net", "/", "net/", "block"),
    ("http://a.net", "a.net", "", None, "allow"),
    ("http://m.good.net/en/1", "m.good.net", "/en/1", "good.net/en/", "allow"),
    ("http://notgood.net/en/1", "notgood.net", "/en/1", "net/", "block"),
    ("http://internet/", "internet", "/", None, "allow"),
    ("https://casino-win.com/x", "casino-win.com", "/x", None, "block"),
    ("https://casinova.com/", "casinova.com", "/", None, "allow"),  # a letter follows the term
    ("https://free.example.com/free/", "free.example.com", "/free/", None, "allow"),  # one soft term, twice
    ("https://free.example.com/?q=pills", "free.example.com", "/", None, "allow"),  # the query string doesn't count
    ("https://free.example.com/PILLS", "free.example.com", "/PILLS", None, "block"),
    ("https://free.example.com/%70ills?a://b", "free.example.com", "/%70ills", None, "block"),
])
def test_verdicts(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, "own", 5)], "page_id long, url string, verdict string, size int")
    row = url_filter.judge(pages, RULES).drop("terms").collect()
    assert [tuple(r) for r in row] == [(1, url, 5, host, path, rule, verdict)]


def test_terms_equal_a_plain_search():
    """Every term at every place with no letter beside it."""
    address, terms = "http://xxx.sex-x.com/axxx/sexx/x1/éxxx/xxx", ("sex", "x", "xxx", "xx")
    plain = {t for t in terms for i in range(len(address)) if address.startswith(t, i) and not address[i - 1:i].isalpha() and not address[i + len(t):i + len(t) + 1].isalpha()}
    assert url_filter.terms_in(address, terms) == plain == {"sex", "x", "xxx"}


def test_repeated_rows_and_an_empty_table(spark):
    pages = spark.createDataFrame([("http://xxx.com",)] * 3, "url string")
    assert [r.verdict for r in url_filter.judge(pages).collect()] == ["block"] * 3
    assert url_filter.judge(pages.limit(0), RULES, {}).count() == 0
