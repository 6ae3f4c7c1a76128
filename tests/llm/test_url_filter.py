from __future__ import annotations

import re

from leadcast.llm import queries
from leadcast.llm.url_filter import declared_aliases, filter_urls, match_rules
from leadcast.sql_twins import load_sql
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    data_dir,
    to_records,
    run_duckdb_query,
    table,
)

PAGES_SCHEMA = "page_id long, url string"
ALIASES_SCHEMA = "url string, target string"


def rules(spark, rule_rows=queries.URL_RULES):
    return table(spark, "verdict string, host string, path string", rule_rows)


def test_sample_page_verdicts_follow_rules_and_default_to_allow(spark):
    folder = data_dir("sf0.01")
    rules_sql = load_sql("page_rules")
    expected_sql = (
        f"SELECT * REPLACE (coalesce(verdict, 'allow') AS verdict) FROM ({rules_sql})"
    )
    verdicts_df = queries.url_verdicts(spark, folder)
    assert_same_rows(
        verdicts_df.drop("inherited_rule"), run_duckdb_query(expected_sql, folder)
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(verdicts_df)
    )


def test_edge_case_url_parsing_and_rule_lookup_match_reference_sql(spark, as_if_large):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "x://org/",
        "http://org",
        "http://a.org?/es/",
        "HTTP://WWW.Example.ORG/es/x#y",
        "http://example.org/ES/",
        "http://notexample.org/es/",
        "http://example.org:80/es/",
        "http://É.example.org/en/19?x",
        "http://example.org/en/2",
        "see x?y=http://a.com/de/ http://b.org/",
        "http://a.com/de/\nb",
        "http://a.com./fr/",
        "http://" + "a." * 20_000 + "com/fr/" + "x" * 100_000,
        *["http://hot.com/de/"] * 30,
    ]
    pages_df = table(spark, PAGES_SCHEMA, [(None, url) for url in urls])
    expected = run_duckdb_query(
        load_sql("page_rules"), data_dir("sf0.001"), pages=pages_df.toArrow()
    )
    assert_same_rows(match_rules(pages_df, rules(spark)).drop("url"), expected)


def test_ties_resolve_to_allow_and_invalid_rules_are_ignored(spark):
    rule_rows = [
        ("block", "A.net", "/x"),
        ("allow", "net", "/x/y"),
        ("block", "b.net", None),
        ("block", None, "/"),
        ("maybe", "c.net", "/"),
    ]
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        enumerate(
            ["http://a.net/x/y", "http://a.net/x", "http://b.net", "http://c.net/"]
        ),
    )
    assert_same_rows(
        match_rules(pages_df, rules(spark, rule_rows)).select(
            "page_id", "rule", "verdict"
        ),
        [
            (0, "net/x/y", "allow"),
            (1, "a.net/x", "block"),
            (2, "b.net", "block"),
            (3, None, None),
        ],
    )


def test_block_rules_propagate_to_all_aliases_unless_one_is_allowed(spark, as_if_large):
    redirect_chain = [f"http://hop.net/{n}" for n in range(12)]
    mirrors = [f"http://mirror{n}.net/" for n in range(40)]
    aliases = [
        *zip(redirect_chain, [*redirect_chain[1:], "http://gone.com/de/"]),
        *((mirror, "https://example.org/es/1") for mirror in mirrors),
        ("http://bad.com/de/", "http://shielded.net/"),
        ("http://good.org/", "http://shielded.net/"),
        ("http://a.net/", "http://b.net/"),
        ("http://b.net/", "http://a.net/"),
        (None, "http://gone.com/de/"),
        ("no url", "http://gone.com/de/"),
    ]
    expected = [
        *(
            (url, "block", "com/de/")
            for url in [*redirect_chain, redirect_chain[0], "https://HOP.net/3#top"]
        ),
        *(
            (url, "block", "example.org/es/")
            for url in [*mirrors, "http://mirror1.net"]
        ),
        ("http://bad.com/de/", "block", None),
        *(
            (url, "allow", None)
            for url in ["http://good.org/", "http://shielded.net/", "http://a.net/"]
        ),
        *((url, "allow", None) for url in [None, "no url", "http://hop.net/3?page=2"]),
    ]
    pages_df = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, [(1, row[0]) for row in expected]), "verdict", "host"
    )
    rows = to_records(
        filter_urls(pages_df, rules(spark), table(spark, ALIASES_SCHEMA, aliases))
    )
    assert_same_rows(
        [(row["url"], row["verdict"], row["inherited_rule"]) for row in rows], expected
    )
    assert_conflicting_columns_preserved(rows)


def test_extracts_and_resolves_canonical_links_and_meta_refreshes(spark):
    base_url = "https://site.net/a/b/page?x=1"
    cases = {
        '<LINK href="http://o.net/?a&amp;b" REL=canonical>': "http://o.net/?a&b",
        "<link rel='alternate canonical' href='//o.net/p'/>": "https://o.net/p",
        '<link rel="canonical"\nhref="/root">': "https://site.net/root",
        '<link rel="canonical" href="../c/./d?y#z">': "https://site.net/a/c/d?y#z",
        '<link rel="canonical" href="..">': "https://site.net/a/",
        '<link rel="canonical" href="?x=2">': "https://site.net/a/b/page?x=2",
        """<meta http-equiv="Refresh" content="0; URL='next'">""": "https://site.net/a/b/next",
        '<meta http-equiv="refresh" content="30">': None,
        '<link rel="stylesheet" href="s.css"><link rel="canonical" href="">': None,
        '<!-- <link rel="canonical" href="/x"> -->': None,
        """<script>write('<link rel="canonical" href="/x">')</script>""": None,
        "<link " * 50_000: None,
        None: None,
    }
    pages_df = table(
        spark, "url string, html string", [(base_url, html) for html in cases]
    )
    assert_same_rows(
        declared_aliases(pages_df), [(base_url, url) for url in cases.values() if url]
    )


def test_empty_input_returns_no_rows(spark):
    empty_dfs = (
        table(spark, PAGES_SCHEMA, []),
        rules(spark, []),
        table(spark, ALIASES_SCHEMA, []),
    )
    assert filter_urls(*empty_dfs).collect() == []
