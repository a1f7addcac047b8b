import pytest
from hypothesis import given
from hypothesis import strategies as st

from gridtally.llm.urls import build_trie, apply_url_rules, find_longest_match
from gridtally.sources.generated import from_rows
from tests.llm import corpora

RULE_SCHEMA = "host string, path string, verdict string"
# These URLs are synthetic test data.
RULES = [
    ("net", "/", "block"),
    ("Example.NET", "/en/", "allow"),
    ("example.net", "/en/ad", "block"),
    ("example.org", None, "block"),
    ("example.org", "", "allow"),
    (None, "/", "block"),
    ("com", "/", None),
]
URL_CASES = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.net/": ("", "", None, "allow"),
    "http://a.net": ("a.net", "", None, "allow"),
    "http://a.net/?q=/x": ("a.net", "/", "net/", "block"),
    "http://internet/": ("internet", "/", None, "allow"),
    "HTTP://É.EXAMPLE.net/en/1#/ad": (
        "É.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://example.net/en": ("example.net", "/en", "net/", "block"),
    "http://example.net/en/ads/1": (
        "example.net",
        "/en/ads/1",
        "example.net/en/ad",
        "block",
    ),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://example.org?to=http://a.net/": ("example.org", "", "example.org", "block"),
    "http://example.com/": ("example.com", "/", None, "allow"),
    "x://a.net" + "/long" * 50_000: ("a.net", "/long" * 50_000, "net/", "block"),
}

HOSTS = st.text("ab.", max_size=5)
PATHS = st.text("ab/", max_size=5)


@given(
    st.lists(st.tuples(HOSTS, PATHS, st.sampled_from(["allow", "block"]))), HOSTS, PATHS
)
def test_trie_matches_brute_force(rules, host, path):
    matches = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    assert find_longest_match(build_trie(rules), host, path) == max(
        matches, default=None
    )


@pytest.mark.parametrize("trie_bytes", [10**6, 3_000])
def test_applies_url_rules_with_single_or_multiple_tries(
    spark, monkeypatch, trie_bytes
):
    monkeypatch.setattr("gridtally.llm.urls.TRIE_BYTES", trie_bytes)
    pages_df = from_rows(spark, [(url,) for url in URL_CASES] * 2, "url string")
    rules_df = from_rows(spark, RULES, RULE_SCHEMA)
    result_df = apply_url_rules(
        corpora.with_clashing_columns(pages_df, "host"), rules_df
    )
    corpora.assert_preserves_clashing_columns(result_df)
    rows = result_df.select("url", "host", "path", "rule", "verdict").collect()
    assert len(rows) == 2 * len(URL_CASES)
    assert {url: tuple(result) for url, *result in rows} == URL_CASES
    assert "Exchange" not in corpora.get_executed_plan(result_df)


def test_empty_tables(spark):
    pages_df = from_rows(spark, [("a://b/",)], "url string")
    rules_df = from_rows(spark, [], RULE_SCHEMA)
    assert (
        apply_url_rules(pages_df, rules_df, default="block").first().verdict == "block"
    )
    assert apply_url_rules(pages_df.limit(0), rules_df).collect() == []
