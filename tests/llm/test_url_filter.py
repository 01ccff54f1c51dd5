"""Tests for URL filtering. All hosts and pages are synthetic."""

from __future__ import annotations

from pyspark.sql.functions import lit

from sectorwatch.llm.queries import URL_RULES, read_table, url_verdicts
from sectorwatch.llm.url_filter import classify_urls
from tests.llm.corpus import collect_by_id, generate_text

PAGES_SCHEMA = "page_id long, url string, bad boolean"


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "https://Shop.COM/a?b=/c#d": ("shop.com", "/a", "com/", "allow"),
        "http://blog.example.com/en/1": (
            "blog.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?x=/en/": ("example.com", "", None, "allow"),
        "x://net/fr/://y": ("net", "/fr/://y", "net/fr/", "block"),
        "http://É.net:80/es/\n": ("É.net:80", "/es/\n", None, "allow"),
        "http://a.net/es/"
        + "0f" * 100_000: ("a.net", "/es/" + "0f" * 100_000, "net/es/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(
        [(page_id, url, None) for page_id, url in enumerate(expected)], PAGES_SCHEMA
    )
    rows = collect_by_id(classify_urls(pages, URL_RULES), "page_id")
    assert {
        url: tuple(rows[page_id])[1:5] for page_id, url in enumerate(expected)
    } == expected


def test_templates_generalize_merge_and_block_urls(spark):
    slugs = [generate_text(seed, 3).replace(" ", "-") for seed in range(40)]
    labeled = [
        (f"http://a.org/{topic}/{n}", n == 0)
        for topic in ("news", "sport")
        for n in range(30)
    ]
    labeled += [(f"http://a.org/ads/{slug}", True) for slug in slugs]
    labeled += [(f"http://b.org/ads/{slug}", False) for slug in slugs] + [
        ("http://c.org/x/y", True)
    ]
    expected = {
        "http://a.org/ads/never-seen": ("a.org/ads/<any>/", "block"),
        "http://b.org/ads/never-seen": ("b.org/ads/<any>/", "allow"),
        "http://a.org/news/777?x": ("a.org/<news|...>/<n>/", "allow"),
        "http://a.org//sport/778/": ("a.org/<news|...>/<n>/", "allow"),
        "http://c.org/x/y": ("c.org/x/y/", "allow"),
        "http://a.org": ("a.org/", "allow"),
    }
    pages = [(None, *page) for page in labeled] + [
        (page_id, url, None) for page_id, url in enumerate(expected)
    ] * 2
    colliding_columns = {
        name: lit("own") for name in ("host", "path", "rule", "template")
    }
    rows = classify_urls(
        spark.createDataFrame(pages, PAGES_SCHEMA).withColumns(colliding_columns)
    ).collect()
    assert len(rows) == len(pages)
    for page_id, outcome in enumerate(expected.values()):
        assert [
            (row.template, row.verdict) for row in rows if row.page_id == page_id
        ] == [outcome] * 2


def test_distinguishes_path_branches_at_any_depth(spark):
    slugs = [generate_text(seed, 3).replace(" ", "-") for seed in range(20)]
    prefixes = {
        "a.org/en/news/2021/03/15": "a.org/en/news/<n>/<n>/<n>",
        "b.org" + "/x" * 2000: "b.org" + "/x" * 2000,
    }
    expected = {
        f"http://{prefix}/{topic}/{slug}": (f"{template}/{topic}/<any>/", verdict)
        for prefix, template in prefixes.items()
        for topic, verdict in (("ads", "block"), ("sport", "allow"))
        for slug in slugs
    }
    expected |= {
        "http://c.org" + f"/{slug}" * 500: ("c.org" + "/<any>" * 500 + "/", "allow")
        for slug in slugs
    }
    pages = spark.createDataFrame(
        [(page_id, url, "/ads/" in url) for page_id, url in enumerate(expected)],
        PAGES_SCHEMA,
    )
    rows = collect_by_id(classify_urls(pages), "page_id")
    for page_id, (template, verdict) in enumerate(expected.values()):
        assert (rows[page_id].verdict, rows[page_id].template) == (verdict, template)


def test_url_job_classifies_every_page(spark, sample_dir):
    rows = collect_by_id(url_verdicts(spark, sample_dir), "page_id")
    assert len(rows) == read_table(spark, sample_dir, "pages").count()
    assert {row.verdict for row in rows.values()} == {"allow", "block"}


def test_handles_empty_input(spark):
    assert (
        classify_urls(spark.createDataFrame([], PAGES_SCHEMA), URL_RULES).count() == 0
    )
