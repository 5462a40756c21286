from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import functions as F

from clickyield.llm.jobs import URL_RULES
from clickyield.llm.url_filter import (
    Rule,
    evaluate_urls,
    match_rules,
    create_rule_table,
)
from clickyield.llm.urls import resolve_url
from tests.comparing import collect_sorted_rows
from tests.llm.building import pages, table

# All URLs in this module are fictitious.
BLOCKED_URL = "https://shop.example.net/es/1"


def canonical_link_html(target):
    return f'<html><head><LINK href="{target}" rel=canonical></head>'


def meta_refresh_html(target):
    return f"<meta http-equiv='Refresh' content='0; URL={target}'>"


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "http://Example.COM/en/a?x#y",
            "example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        (
            "http://a.b.example.com/en/",
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            "x://m.www.example.com/en/1",
            "m.www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://net/fr/\n", "net", "/fr/\n", "net/fr/", "block"),
        ("http://É.planet/fr/", "É.planet", "/fr/", None, "allow"),
        ("http://a.net:8080/fr/", "a.net:8080", "/fr/", None, "allow"),
        ("/go?to=http://a.net/es/://b", "a.net", "/es/://b", "net/es/", "block"),
        *[(url, "", "", None, "allow") for url in (None, None, "", "a.net/es/", "://")],
    ]
    rows = [(i, url, None) for i, (url, *_) in enumerate(cases)]
    result_df = evaluate_urls(pages(spark, rows), create_rule_table(spark, URL_RULES))
    assert collect_sorted_rows(result_df.drop("blocked_alias")) == [
        (i, *case) for i, case in enumerate(cases)
    ]


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(strained):
    blocked_pages = [
        ("https://a.example.org/1", canonical_link_html(BLOCKED_URL)),
        ("https://a.example.org/1", None),
        ("http://A.example.org:80/1/?utm_source=feed#top", ""),
        ("https://a.example.org/deep/2", "x" * 300_000 + meta_refresh_html("../1")),
        ("https://b.example.org/3?a=1&b=2", canonical_link_html("//c.example.org/4")),
        (
            "https://c.example.org/4",
            canonical_link_html("https://b.example.org/3?a=1&amp;b=2"),
        ),
    ]
    allowed_pages = [
        ("https://allowed.example.com/5", canonical_link_html(BLOCKED_URL)),
        (
            "https://d.example.org/6",
            f"<!-- {canonical_link_html(BLOCKED_URL)} --><a href='{BLOCKED_URL}'>a</a>",
        ),
        (
            "https://d.example.org/7",
            f"<script>'{meta_refresh_html(BLOCKED_URL)}'</script>{canonical_link_html('#top')}",
        ),
        ("https://a.example.org/1?page=2", f"<link rel=stylesheet href={BLOCKED_URL}>"),
        (None, canonical_link_html(BLOCKED_URL)),
    ]
    hops = [
        "https://c.example.org/4",
        *[f"http://hop{n}.example.org" for n in range(9)],
        BLOCKED_URL,
    ]
    redirects_df = table(
        strained, zip(hops, [*hops[1:], None]), url=pa.string(), target=pa.string()
    )
    rows = [(None, *page) for page in blocked_pages] + [
        (1, *page) for page in allowed_pages
    ]
    result_df = evaluate_urls(
        pages(strained, rows), create_rule_table(strained, URL_RULES), redirects_df
    )
    expected = [(None, "block", BLOCKED_URL)] * len(blocked_pages) + [
        (1, "allow", None)
    ] * len(allowed_pages)
    assert (
        collect_sorted_rows(result_df.select("page_id", "verdict", "blocked_alias"))
        == expected
    )


def test_allow_rule_takes_precedence_on_tie(spark):
    rules = [
        Rule("block", "net", "/"),
        Rule("allow", "net", "/"),
        Rule(None, "net", "/es"),
    ]
    matched_df = match_rules(
        table(spark, [[BLOCKED_URL]], url=pa.string()), create_rule_table(spark, rules)
    )
    assert collect_sorted_rows(matched_df) == [(BLOCKED_URL, "net/", "allow")]


def test_resolve_url_matches_urljoin(spark):
    bases = ["http://a.example/b/c/d?q", "https://a.example", "http://a.example/b/"]
    links = [
        "g",
        "./g",
        "g/",
        "/g",
        "//h.example/g",
        "?y",
        "g?y#s",
        ".",
        "..",
        "../../../g",
        "x:y",
    ]
    pairs = [(base, link) for base in bases for link in links]
    input_df = table(spark, pairs, base=pa.string(), link=pa.string())
    for base, link, url in input_df.select(
        "*", resolve_url(F.col("base"), F.col("link"))
    ).collect():
        assert url == urljoin(base, link)


def test_handles_empty_page_and_rule_tables(spark):
    assert (
        collect_sorted_rows(
            evaluate_urls(pages(spark, []), create_rule_table(spark, URL_RULES))
        )
        == []
    )
    result_df = evaluate_urls(
        pages(spark, [(1, BLOCKED_URL, "")]), create_rule_table(spark, [])
    )
    assert collect_sorted_rows(result_df.select("rule", "verdict")) == [(None, "allow")]
