import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm import jobs
from reelrank.llm.terms import TermMatcher
from reelrank.llm.url_filter import Rule, classify_urls
from reelrank.sources.literals import create_literal_df


def collect_url_filter_results(spark, urls, *columns, **options):
    rows = [(*page, "old") for page in enumerate(urls)]
    pages = create_literal_df(spark, rows, "page_id int, url string, verdict string")
    return [
        tuple(row)[1:]
        for row in sorted(
            classify_urls(pages, **options).select("page_id", *columns).collect()
        )
    ]


@settings(deadline=None)
@given(st.text("abB-é1", max_size=14))
def test_term_matcher_matches_regex_reference(text):
    terms = ["ab", "ab*", "*ab", "*b*", "a-b", "bab"]
    letter = r"[^\W\d_]"
    patterns = [
        f"(?<!{letter})" * (term[0] != "*")
        + f"(?={term.strip('*')}"
        + f"(?!{letter})" * (term[-1] != "*")
        + ")"
        for term in terms
    ]
    expected = [
        index
        for index, pattern in enumerate(patterns)
        for _ in re.finditer(pattern, text.lower())
    ]
    assert sorted(TermMatcher(terms).find(text)) == expected


def test_blocks_urls_with_one_strict_or_two_distinct_soft_terms(spark):
    # All URLs in these tests are synthetic.
    cases = {
        "http://casino.test/": ("block", 1, 0),
        "http://a.test/CAS%49NO7": ("block", 1, 0),
        "http://freepornhub.test/": ("block", 1, 0),
        "http://cheap.test/?q=pills": ("block", 0, 2),
        "http://free.test/free/free": ("allow", 0, 1),
        "http://essex.test/alphabet/specialist": ("allow", 0, 0),
        "http://a.test/" + "long/" * 200_000 + "casino": ("block", 1, 0),
    }
    assert collect_url_filter_results(
        spark, list(cases), "verdict", "n_strict", "n_soft"
    ) == list(cases.values())


def test_lower_weight_terms_require_more_matches_to_block(spark):
    vocabulary = dict.fromkeys("xyz", 1 / 3)
    assert collect_url_filter_results(
        spark, ["s://x/y", "s://x/y/z"], "verdict", vocabulary=vocabulary
    ) == [("allow",), ("block",)]


def test_longest_matching_rule_overrides_vocabulary(spark):
    cases = {
        "https://WWW.Example.ORG/en/17?a=/b": (
            "www.example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "https://casino.example.org/en/27": (
            "casino.example.org",
            "/en/27",
            "org/",
            "allow",
        ),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://example.org?x=/es/": ("example.org", "", None, "allow"),
        "http://com/de/#top": ("com", "/de/", "com/de/", "block"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "http://É.com/DE/\nx://y": ("É.com", "/DE/\nx://y", None, "allow"),
        "casino.org/": ("", "", None, "block"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    actual = collect_url_filter_results(
        spark, 2 * list(cases), "host", "path", "rule", "verdict", rules=jobs.URL_RULES
    )
    assert actual == 2 * list(cases.values())


def test_sample_pages_match_expected_rules(spark, sample_dir, sample_table):
    rows = {row.page_id: row for row in jobs.url_verdicts(spark, sample_dir).collect()}
    assert len(rows) == len(sample_table("pages"))
    for page in sample_table("pages"):
        host, slash, rest = re.split("[?#]", page["url"].partition("://")[2])[
            0
        ].partition("/")
        host_rules = [
            rule for rule in jobs.URL_RULES if f".{host}".endswith(f".{rule.host}")
        ]
        rule_names = [
            rule.host + rule.path
            for rule in host_rules
            if (slash + rest).startswith(rule.path)
        ]
        assert rows[page["page_id"]][1:4] == (
            host,
            slash + rest,
            max(rule_names, key=len, default=None),
        )


def test_empty_input_returns_no_rows_and_invalid_verdict_raises(spark):
    assert collect_url_filter_results(spark, [], "verdict") == []
    with pytest.raises(ValueError, match="verdict"):
        collect_url_filter_results(spark, [], rules=[Rule("maybe", "org")])
