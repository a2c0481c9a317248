"""Tests for the URL filters. All URLs and pages are synthetic."""

from __future__ import annotations

from random import Random
from urllib.parse import urljoin

from tallydock.llm import queries, url_filters
from tests.llm.support import assert_native_plan, with_conflicting_columns
from tests.support import assert_same_rows, make_df


def run_url_filters(spark, pages, rules=queries.URL_RULES, redirects=()):
    return url_filters.classify_pages(
        with_conflicting_columns(
            make_df(spark, pages, "page_id long, url string, html string")
        ),
        url_filters.build_rule_table(spark, rules),
        make_df(spark, redirects, "url string, target string"),
    )


def make_canonical_html(target):
    return f'<head><LINK href="{target}" rel=canonical></head>'


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://A.Example.NET/en/x?q=/de/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "://É.org/fr/://x\ny": ("É.org", "/fr/://x\ny", "org/fr/", "allow"),
        "x://"
        + "a." * 5_000
        + "example.com/de/": (
            "a." * 5_000 + "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result_df = run_url_filters(spark, [(None, url, None) for url in cases] * 2)
    assert_same_rows(
        result_df, [(None, *expected, None) for expected in cases.values()] * 2
    )
    assert_native_plan(result_df)


def test_ties_resolve_to_allow_and_null_or_duplicate_rules_are_handled(spark):
    rules = [
        ("block", "a.test", "/"),
        ("allow", "A.test", "/"),
        ("block", "b.test", None),
        ("block", None, "/"),
        (None, "test", "/"),
    ]
    pages = [
        (1, "http://a.test/", ""),
        (2, "http://b.test", ""),
        (3, "http://c.test/", ""),
    ]
    result_df = run_url_filters(spark, pages, rules * 2).select(
        "page_id", "rule", "verdict"
    )
    assert_same_rows(
        result_df, [(1, "a.test/", "allow"), (2, "b.test", "block"), (3, None, "allow")]
    )


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    blocked_url = "https://spam.net/x?a=1&b=2"
    pages = [
        (
            1,
            "http://mirror.test/1",
            "filler " * 100_000
            + make_canonical_html("HTTP://SPAM.net/x?a=1&amp;b=2#top"),
        ),
        (2, "http://mirror.test/2", "<meta content='0; URL=/1' http-equiv='Refresh'>"),
        (3, "http://short.test/3", None),
        (4, "http://example.net/en/4", make_canonical_html(blocked_url)),
        (
            5,
            "http://clean.test/5",
            f"<!-- {make_canonical_html(blocked_url)} --><script>'{make_canonical_html(blocked_url)}'</script>",
        ),
        (
            6,
            "http://clean.test/6",
            f'<link rel="icon" href="{blocked_url}"><a href="{blocked_url}">'
            + make_canonical_html("mailto:a"),
        ),
        (7, None, make_canonical_html(blocked_url)),
    ]
    redirects = [
        ("http://short.test/3", "http://hop.test/"),
        ("http://hop.test/", "//mirror.test/2"),
        (None, None),
    ]
    result_df = run_url_filters(spark, pages, redirects=redirects).select(
        "page_id", "verdict", "blocked_alias"
    )
    assert_same_rows(
        result_df,
        [
            *((n, "block", "spam.net/x?a=1&b=2") for n in (1, 2, 3)),
            *((n, "allow", None) for n in range(4, 8)),
        ],
    )


def test_relative_link_resolution_matches_urljoin(spark):
    targets = ["d", "./d?x=../y", "../d", "../../../d", "/d/./e/..", "?q=1", "..", "d/"]
    bases = [f"http://h{i}.test/a/b/c?old" for i in range(len(targets))]
    pages = [
        (0, base, make_canonical_html(target)) for base, target in zip(bases, targets)
    ]
    redirects = [
        (urljoin(base, target), f"http://spam.net/{base[8]}")
        for base, target in zip(bases, targets)
    ]
    actual = run_url_filters(spark, pages, redirects=redirects).collect()
    assert {row.blocked_alias for row in actual} == {f"spam.net/{n}" for n in range(8)}


def test_inferred_redirects_match_non_canonical_urls_to_rules(spark):
    cases = {
        "http://user@WWW.Spam.net.:443": "spam.net/",
        "http://spam.net:80/a?utm_source=x&b=1&gclid=2#c": "spam.net/a?b=1",
        "http://m.shop.test/a?utm_medium=x": "www.shop.test/a",
        "http://www.shop.test/a": None,
        "http://spam.net:8080/": None,
        None: None,
    }
    pages_df = make_df(
        spark,
        [(i, url, None) for i, url in enumerate(cases)],
        "page_id long, url string, html string",
    )
    rules_df = url_filters.build_rule_table(
        spark, [("block", "net", "/"), ("block", "www.shop.test", "/")]
    )
    result_df = url_filters.classify_pages(
        pages_df, rules_df, url_filters.infer_redirects(pages_df)
    )
    assert_same_rows(
        result_df.select("page_id", "blocked_alias"), enumerate(cases.values())
    )


def test_verdicts_match_brute_force_on_redirect_chains_cycles_and_hub(shuffling):
    rng = Random(13)
    urls = [f"http://h{i}.{'net' if i % 97 == 0 else 'test'}/" for i in range(600)]
    edges = [(i, 1) for i in range(2, 200)] + [(i, i + 1) for i in range(200, 300)]
    edges += [(rng.randrange(301, 600), rng.randrange(301, 600)) for _ in range(150)]
    blocked_ids = set(range(0, 600, 97))
    while (
        frontier := {
            node for edge in edges if blocked_ids.intersection(edge) for node in edge
        }
        - blocked_ids
    ):
        blocked_ids |= frontier
    result_df = run_url_filters(
        shuffling,
        [(n, url, None) for n, url in enumerate(urls)],
        redirects=[(urls[a], urls[b]) for a, b in edges],
    )
    assert {
        row.page_id for row in result_df.filter("verdict = 'block'").collect()
    } == blocked_ids


def test_handles_empty_pages_or_rules(spark):
    assert run_url_filters(spark, []).collect() == []
    assert run_url_filters(spark, [(1, "http://a.net/", "")], rules=[]).collect() == [
        (1, "a.net", "/", None, "allow", None)
    ]


def test_query_classifies_every_page(spark, folders):
    actual = queries.url_verdicts(spark, folders["medium"]).collect()
    assert len(actual) == queries.read_table(spark, folders["medium"], "pages").count()
    for row in actual:
        matching_rules = [
            (len(host + path), host + path, verdict)
            for verdict, host, path in queries.URL_RULES
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        assert (row.rule, row.verdict) == max(
            matching_rules, default=(0, None, "allow")
        )[1:]
