"""Tests for URL rule matching, alias extraction and connected components on synthetic data."""

import random

import pytest

from shelfwise.llm import url_filter
from shelfwise.llm.components import connected_components
from shelfwise.llm.queries import URL_RULES
from tests.llm.support import as_tuples, make_df
from tests.support.exports import collect_concurrently

# Each URL with its expected host, path, rule and verdict.
VERDICTS = [
    ("http://A.Example.NET/x?y#z", "a.example.net", "/x", "net/", "block"),
    (
        "https://m.example.net/en/1",
        "m.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("https://badexample.net/en/1", "badexample.net", "/en/1", "net/", "block"),
    ("https://example.com/DE/1", "example.com", "/DE/1", None, "allow"),
    ("https://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
    ("http://Über.org/fr/?u=http://a.net/", "Über.org", "/fr/", "org/fr/", "allow"),
    ("http://a.net", "a.net", "", None, "allow"),
    ("http://a.net?to=/x", "a.net", "", None, "allow"),
    ("a.net/x", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    ("http://" + "a." * 50_000 + "net/", "a." * 50_000 + "net", "/", "net/", "block"),
    ("https://SHORT.io/1#top", "short.io", "/1", None, "block"),
    ("http://mirror.io/copy", "mirror.io", "/copy", None, "block"),
    ("http://short.io/1?other", "short.io", "/1", None, "allow"),
    ("http://fine.io/old", "fine.io", "/old", None, "allow"),
]
ALIASES = [
    ("http://short.io/1", "http://hop.io/2"),
    ("http://hop.io/2", "http://uncrawled.net/3"),
    ("http://hop.io/2", "http://short.io/1"),
    ("http://uncrawled.net/3", "http://mirror.io/copy"),
    ("https://m.example.net/en/1", "http://mirror.io/copy"),
    ("http://fine.io/old", "http://fine.io/new"),
    ("http://fine.io/old", None),
    (None, "http://uncrawled.net/3"),
    ("a.net/x", "http://uncrawled.net/3"),
]

# HTML for a page at https://site.io/a/b/page?q, paired with its expected canonical and meta refresh URLs.
DECLARED_URL_CASES = [
    (
        '<link rel="canonical" href="http://other.io/x?a=1&amp;b=2">',
        ["http://other.io/x?a=1&b=2"],
    ),
    ("<LINK HREF='/top' REL=canonical>", ["https://site.io/top"]),
    (
        '<link href="//cdn.io/y" rel="canonical"/><link rel="icon" href="/i">',
        ["https://cdn.io/y"],
    ),
    (
        '<meta http-equiv="refresh" content="0; url=../c/./d?e">',
        ["https://site.io/a/c/d?e"],
    ),
    (
        """<meta content="5;URL='next'" http-equiv=Refresh>""",
        ["https://site.io/a/b/next"],
    ),
    (
        '<link rel=canonical href="?p=2"><link rel=canonical href="..">',
        ["https://site.io/a/b/page?p=2", "https://site.io/a/"],
    ),
    (
        '<!-- <link rel=canonical href=/no> --><script>"<link rel=canonical href=/no>"</script>',
        [],
    ),
    (
        "<p>text</p>" * 100_000 + "<link rel=canonical href=/end>" + "<!--" * 50_000,
        ["https://site.io/end"],
    ),
    ("", []),
    (None, []),
]
CHAIN = random.Random(1).sample(range(60), 60)
EDGES = [
    *zip(CHAIN, CHAIN[1:]),
    *((n, n + 1) for n in range(100, 130)),
    *((500, n) for n in range(200, 800)),
    (900, 900),
]


@pytest.fixture(scope="module")
def found(spark):
    rows = [(page_id, case[0]) for case in VERDICTS for page_id in (1, 1, None)]
    pages_df = make_df(spark, rows, "page_id bigint, url string", "rule", "verdict")
    rules_df = url_filter.build_rule_table(spark, URL_RULES)
    aliases_df = make_df(spark, ALIASES * 2, "url string, target string")
    tied_rules = [
        ("a.io/", "block"),
        ("io/ab", "allow"),
        ("A.IO/c", "block"),
        ("a.io/abc", None),
        (None, "block"),
    ]
    two_pages_df = make_df(
        spark,
        [(1, "http://a.io/abc"), (2, "http://a.io/c")],
        "page_id bigint, url string",
    )
    html_df = make_df(
        spark,
        [("https://site.io/a/b/page?q", html) for html, _ in DECLARED_URL_CASES],
        "url string, html string",
    )
    return collect_concurrently(
        {
            "components": lambda: connected_components(
                make_df(spark, EDGES, "node bigint, other bigint")
            ),
            "judged": lambda: url_filter.classify_urls(pages_df, rules_df, aliases_df),
            "tied": lambda: url_filter.classify_urls(
                two_pages_df,
                make_df(spark, tied_rules, "rule string, action string"),
                aliases_df.limit(0),
            ),
            "no_rules": lambda: url_filter.classify_urls(
                two_pages_df,
                url_filter.build_rule_table(spark, {}),
                aliases_df.limit(0),
            ),
            "no_pages": lambda: url_filter.classify_urls(
                pages_df.limit(0), rules_df, aliases_df.limit(0)
            ),
            "declared": lambda: url_filter.extract_aliases(html_df),
        }
    )


def test_applies_rules_and_propagates_blocks_to_aliases_unless_explicitly_allowed(
    found,
):
    rows = found["judged"].result()
    expected = [(page_id, *case[1:]) for case in VERDICTS for page_id in (1, 1, None)]
    assert as_tuples(rows, "page_id", "host", "path", "rule", "verdict") == as_tuples(
        expected
    )
    blocked_by_alias = {
        (row["host"], row["blocked_alias"]) for row in rows if row["blocked_alias"]
    }
    assert blocked_by_alias == {
        ("short.io", "uncrawled.net/3"),
        ("mirror.io", "uncrawled.net/3"),
    }


def test_allow_takes_precedence_among_equal_length_rules(found):
    verdicts = as_tuples(found["tied"].result(), "page_id", "rule", "verdict")
    assert verdicts == [(1, "io/ab", "allow"), (2, "A.IO/c", "block")]


def test_empty_tables(found):
    assert as_tuples(found["no_rules"].result(), "verdict") == [("allow",)] * 2
    assert found["no_pages"].result() == []


def test_extracts_aliases_from_html(found):
    assert as_tuples(found["declared"].result(), "target") == as_tuples(
        (url,) for _, urls in DECLARED_URL_CASES for url in urls
    )


def test_connected_components_of_chain_and_star_graphs(found):
    rows = found["components"].result()
    component_ids = {row["component"] for row in rows}
    components = [
        sorted(row["node"] for row in rows if row["component"] == component_id)
        for component_id in sorted(component_ids)
    ]
    assert components == [list(range(60)), list(range(100, 131)), list(range(200, 800))]
