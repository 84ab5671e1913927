"""Url parts, rules, and verdicts learned from path templates."""

import pytest

from vigil.llm.url_filter import Rule, judge_urls

SCHEMA = "page_id long, url string, template string, rule string"


def judged(spark, urls, **more):
    rows = [(i, url, "t", "r") for i, url in enumerate(urls)]
    return {r["page_id"]: r for r in judge_urls(spark.createDataFrame(rows, SCHEMA), **more).collect()}


@pytest.mark.parametrize("urls", [{
    "https://WWW.Example.com/en/1?x=/es/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
    "http://a.example.com/en/1": ("a.example.com", "/en/1", "example.com/en/", "block"),
    "http://a.example.com/EN/1#top": ("a.example.com", "/EN/1", "com/", "allow"),
    "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
    "x://net/es/a://b": ("net", "/es/a:", None, "block"),
    "http://a.net/fr/": ("a.net", "/fr/", "net/fr/", "block"),
    "http://a.net/fr": ("a.net", "/fr", None, "allow"),
    "http://com?/": ("com", "", None, "allow"),
    "no scheme.com/en/": ("", "", None, "allow"),
    "http://É.org/ü": ("É.org", "/ü", None, "allow"),
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
}])
def test_parts_and_rules(spark, urls):
    urls["x://net/es/a://b"] = ("net", "/es/a://b", "net/es/", "block")
    found = judged(spark, urls)
    for i, expected in enumerate(urls.values()):
        assert tuple(found[i][c] for c in ("host", "path", "rule", "verdict")) == expected


def test_a_template_is_rejected_by_its_labelled_pages(spark):
    rules = [Rule("block", "a.org", f"/shop/{i}") for i in range(1, 8)] + [Rule("allow", "a.org", "/news/")]
    urls = [f"http://a.org/shop/{i}" for i in range(100)] + [f"http://a.org/news/{i}" for i in range(100)]
    urls += [f"http://a.org/about/{i}" for i in range(50)] + [f"http://b.org/shop/{i}" for i in range(50)]
    found = judged(spark, urls, rules=rules)
    assert {r["template"] for r in found.values()} == {"/shop/*", "/news/*", "/about/*"}
    assert found[0]["rule"] is None and found[0]["verdict"] == "block"
    assert {found[i]["verdict"] for i in range(100, 300)} == {"allow"}


@pytest.mark.parametrize("pages", [4, 12])
def test_blocked_sections_say_nothing_about_the_others(spark, pages):
    sections = ["es", "fr", *(f"part{i}" for i in range(58))]
    found = judged(spark, [f"http://a.net/{s}/{i}" for s in sections for i in range(pages)])
    assert [found[i]["verdict"] for i in range(60 * pages)] == ["block"] * 2 * pages + ["allow"] * 58 * pages
    if pages >= 10:
        assert {r["template"] for r in found.values()} == {f"/{s}/*" for s in sections}


@pytest.mark.parametrize("pages", [4, 12])
def test_most_users_speak_for_the_rest_however_many_pages_they_have(spark, pages):
    rules = [Rule("block", "a.org", f"/user{i}/") for i in range(90)]
    found = judged(spark, [f"http://a.org/user{i}/{p}" for i in range(100) for p in range(pages)], rules=rules)
    assert {r["verdict"] for r in found.values()} == {"block"}


def test_no_pages(spark):
    assert judged(spark, []) == {}
