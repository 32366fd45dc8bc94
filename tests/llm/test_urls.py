"""Tests for URL filtering. All hostnames in this module are fictitious."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, get_query_plan, tuples
from tierline.llm.queries import URL_RULES
from tierline.llm.urls import (
    ALLOW,
    BLOCK,
    MAX_RULE_CHARACTERS,
    UrlRule,
    UrlTrie,
    apply_url_rules,
)

HOSTS = st.text("ab.", max_size=4)
PATHS = st.just("") | st.text("ab/", max_size=4).map("/".__add__)
RULES = st.lists(
    st.builds(UrlRule, st.sampled_from([ALLOW, BLOCK]), HOSTS, PATHS), max_size=30
)
PAGES_SCHEMA = "page_id long, url string"


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(RULES, HOSTS, PATHS)
def test_trie_longest_match_agrees_with_linear_scan(rules, host, path):
    matching_rules = [
        (len(rule.name), rule.verdict)
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    actual = UrlTrie(rules).match(host, path)
    assert (actual and (len(actual.name), actual.verdict)) == max(
        matching_rules, default=None
    )


def test_edge_case_urls_have_expected_parts_and_verdicts(spark):
    cases = [
        (None, "", "", None, BLOCK),
        ("", "", "", None, BLOCK),
        ("example.org/es/", "", "", None, BLOCK),
        ("http://example.org", "example.org", "", None, BLOCK),
        ("http://example.org?next=/es/", "example.org", "", None, BLOCK),
        (
            "HTTP://É.Example.ORG/es/a\nb#c?d",
            "É.example.org",
            "/es/a\nb",
            "example.org/es/",
            BLOCK,
        ),
        ("x://badexample.org/es/", "badexample.org", "/es/", "org/", ALLOW),
        ("x://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        (
            "x://example.org/en/155?a=b://c",
            "example.org",
            "/en/155",
            "example.org/en/1",
            BLOCK,
        ),
        (
            "x://a.com/fr" + "/x" * 100_000,
            "a.com",
            "/fr" + "/x" * 100_000,
            "com/fr/",
            ALLOW,
        ),
    ] * 2
    pages_df = create_df(
        spark, PAGES_SCHEMA, [(page_id, case[0]) for page_id, case in enumerate(cases)]
    )
    result_df = apply_url_rules(
        with_conflicting_columns(pages_df, "Host", "rule"), URL_RULES, default=BLOCK
    )
    actual_rows = tuples(result_df, "page_id", "url", "host", "path", "rule", "verdict")
    assert [row[1:] for row in actual_rows] == cases
    assert "Exchange" not in get_query_plan(result_df)


def test_empty_input_returns_no_rows_and_invalid_rules_raise(spark):
    assert apply_url_rules(create_df(spark, PAGES_SCHEMA, []), []).isEmpty()
    for rule in (("deny", "a"), (BLOCK, "a", "b"), (BLOCK, "a" * MAX_RULE_CHARACTERS)):
        with pytest.raises(ValueError, match="rule"):
            UrlTrie([UrlRule(*rule)])
