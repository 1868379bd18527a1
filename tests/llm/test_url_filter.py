"""Tests for trie-based URL rule matching against a brute-force reference."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quartercast.llm.queries import url_verdicts
from quartercast.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    find_longest_match,
    build_trie,
    apply_url_rules,
)
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpora import (
    PAGES_SCHEMA,
    assert_extra_columns_kept,
    create_corpus_folder,
    table,
    with_clashing_columns,
)

HOSTS = st.text("ab.", max_size=4)
PATHS = st.text("x/", max_size=4)


@given(
    st.lists(st.builds(UrlRule, st.sampled_from([ALLOW, BLOCK]), HOSTS, PATHS)),
    HOSTS,
    PATHS,
)
@settings(deadline=None, database=None, max_examples=500)
def test_trie_finds_longest_matching_rule(rules, host, path):
    matches = [
        (len(rule.host), len(rule.path), rule.host + rule.path, rule.verdict)
        for rule in rules
        if (not rule.host or f".{host}".endswith(f".{rule.host}"))
        and path.startswith(rule.path)
    ]
    assert find_longest_match(build_trie(rules), host, path) == (
        max(matches)[2:] if matches else None
    )


def test_edge_case_urls(spark, tmp_path):
    long_path = "/en/" + "x/" * 200_000
    cases = [
        (
            "https://WWW.Example.NET/en/a?b=/c#d",
            "www.example.net",
            "/en/a",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://example.net/en", "example.net", "/en", "net/", BLOCK),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", BLOCK),
        ("http://example.net", "example.net", "", None, ALLOW),
        ("http://example.net?/en/", "example.net", "", None, ALLOW),
        ("http://example.net:80/", "example.net:80", "/", None, ALLOW),
        ("http://internet/", "internet", "/", None, ALLOW),
        (
            "x://É.example.com/de/\nhttp://b",
            "É.example.com",
            "/de/\nhttp://b",
            "example.com/de/",
            BLOCK,
        ),
        ("://org/fr/", "org", "/fr/", "org/fr/", ALLOW),
        (
            f"http://example.net{long_path}",
            "example.net",
            long_path,
            "example.net/en/",
            ALLOW,
        ),
        ("example.net/de/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    pages_df = table(spark, [(None, case[0], None) for case in cases], PAGES_SCHEMA)
    result_df = url_verdicts(spark, create_corpus_folder(tmp_path, "pages", pages_df))
    assert_same_rows(result_df, [(None, *case[1:]) for case in cases])
    assert "html" not in get_physical_plan(
        result_df
    ) and "Exchange" not in get_physical_plan(result_df)


def test_allowlist_with_extra_columns_and_empty_table(spark):
    pages_df = table(
        spark,
        [(1, "http://a.test/docs-old", ""), (2, "http://a.test/doc", "")],
        PAGES_SCHEMA,
    )
    rules = [UrlRule.parse(ALLOW, "A.test/docs\n")]
    result_df = apply_url_rules(
        with_clashing_columns(pages_df, "host", "verdict"), rules, default=BLOCK
    )
    rows = result_df.orderBy("page_id").collect()
    assert [(row.rule, row.verdict) for row in rows] == [
        ("a.test/docs", ALLOW),
        (None, BLOCK),
    ]
    assert_extra_columns_kept(rows)
    assert apply_url_rules(table(spark, [], PAGES_SCHEMA), []).collect() == []


def test_rejects_rules_that_are_invalid_or_too_large_to_broadcast():
    with pytest.raises(ValueError, match="valid"):
        build_trie([UrlRule("maybe", "a.test")])
    with pytest.raises(ValueError, match="max_rule_bytes"):
        build_trie([UrlRule(BLOCK, "a.test")] * 3, max_rule_bytes=20)
