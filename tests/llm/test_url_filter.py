from __future__ import annotations

from tillroll.llm.url_filter import judge_urls

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def _judged(spark, urls, rules=RULES):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return {r.page_id: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}


def test_listed_rules_and_url_parts(spark):
    urls = {
        "https://A.Example.ORG/es/1?x=/en/": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/EN/12#/es/": ("example.org", "/EN/12", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://x.org": ("x.org", "", None, "allow"),
        "x://b.com/fr/a://c": ("b.com", "/fr/a://c", "com/fr/", "allow"),
        "\nhttp://b.com?/fr/": ("b.com", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    found = _judged(spark, urls)
    assert [found[i] for i in range(len(urls))] == list(urls.values())


def test_mined_rules_judge_other_urls(spark):
    urls = [f"http://site{i}.{'com' if i % 2 else 'org'}/{'de' if i % 2 else 'en'}/casino-{i}" for i in range(40)]
    urls += [f"http://blog{i}.org/en/{i}" for i in range(40)]
    urls += ["http://other.net/de/5", "http://other.net/xx/5", "http://other.net/en/7"]
    found = _judged(spark, urls)
    assert [found[i][2:] for i in range(80, 83)] == [(None, "block"), (None, "allow"), (None, "allow")]


def test_without_rules_or_rows(spark):
    assert _judged(spark, ["http://a.b/c", None], {}) == {0: ("a.b", "/c", None, "allow"), 1: ("", "", None, "allow")}
    assert _judged(spark, []) == {}
