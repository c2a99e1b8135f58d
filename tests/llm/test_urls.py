"""Tests for URL rule matching and block propagation to URL aliases."""

from itertools import pairwise

from pyspark.sql.functions import lit

from chargelake.llm import urls
from chargelake.llm.queries import URL_RULES
from tests.builders import table
from tests.compare import assert_same_rows, collect_rows


def make_pages_df(spark, rows):
    pages_df = table(spark, "page_id long, url string, html string", rows)
    return pages_df.withColumns(
        dict.fromkeys(
            ["host", "path", "verdict", "target", "node", "tag"], lit("extra")
        )
    )


def make_canonical_link(target):
    return f'<link rel="canonical" href="{target}">'


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "HTTP://A.Example.COM/en/x?q=/es/#f": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "https://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://example.com?u=http://a.net/es/": ("example.com", "", None, "allow"),
        "://É.net/fr/\nx": ("É.net", "/fr/\nx", "net/fr/", "block"),
        "https://net/es/"
        + "x" * 200_000: ("net", "/es/" + "x" * 200_000, "net/es/", "block"),
        "https://a.net/es": ("a.net", "/es", None, "allow"),
        "https://tie.test/": ("tie.test", "/", "tie.test", "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules_df = urls.create_rule_table(
        spark, [*URL_RULES, ("block", "tie.test", ""), ("allow", "TIE.test", "")]
    )
    rows = [(page_id or None, url, None) for page_id, url in enumerate(cases)] * 2
    expected = [(page_id, *cases[url], None) for page_id, url, _ in rows]
    assert_same_rows(
        urls.apply_url_rules(make_pages_df(spark, rows), rules_df), expected
    )
    assert (
        urls.apply_url_rules(
            make_pages_df(spark, []), urls.create_rule_table(spark, [])
        ).count()
        == 0
    )


def test_links_are_extracted_from_html_and_resolved(spark):
    targets_by_tag = {
        make_canonical_link("http://b.test/?a=1&amp;b=2"): "http://b.test/?a=1&b=2",
        "<LINK HREF='//c.test/x' REL=canonical />": "https://c.test/x",
        '<meta content="0; URL=/top" http-equiv="Refresh">': "https://a.test/top",
        "<meta http-equiv=refresh content=\"5;url='next'\">": "https://a.test/dir/next",
        make_canonical_link("?p=2"): "https://a.test/dir/page?p=2",
    }
    ignored_html = f'<!-- {make_canonical_link("/a")} --><script>{make_canonical_link("/b")}</script><link rel="icon" href="/c">'
    pages_df = make_pages_df(
        spark,
        [(1, "https://a.test/dir/page?q=/1", ignored_html + "".join(targets_by_tag))],
    )
    assert collect_rows(urls.extract_page_links(pages_df).select("target")) == list(
        zip(targets_by_tag.values())
    )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    redirect_chain = [f"http://hop.test/{index}" for index in range(6)] + [
        "http://bad.net/es/1"
    ]
    pages = [
        (
            1,
            "https://bad.net/es/1?utm_source=feed#top",
            make_canonical_link("https://mirror.test/a/../b"),
        ),
        (2, "http://MIRROR.test/b", ""),
        (3, redirect_chain[0], None),
        (4, "http://fine.com/", make_canonical_link(redirect_chain[3])),
        (5, "http://loop.test/a", make_canonical_link("b")),
        (6, "http://loop.test/b", make_canonical_link("a")),
        (7, "http://mirror.test/b?page=2", ""),
        (8, "http://door.test", make_canonical_link("http://unfetched.net/fr/")),
        (9, None, make_canonical_link(redirect_chain[-1])),
    ]
    redirects_df = table(
        spark,
        "url string, target string",
        [*pairwise(redirect_chain), (None, redirect_chain[0])],
    )
    result_df = urls.apply_url_rules(
        make_pages_df(spark, pages),
        urls.create_rule_table(spark, URL_RULES),
        redirects_df,
    )
    assert_same_rows(
        result_df.select("page_id", "verdict", "blocked_alias"),
        [
            (1, "block", None),
            (2, "block", "bad.net/es/1"),
            (3, "block", "bad.net/es/1"),
            *((page_id, "allow", None) for page_id in (4, 5, 6, 7, 9)),
            (8, "block", "unfetched.net/fr/"),
        ],
    )
