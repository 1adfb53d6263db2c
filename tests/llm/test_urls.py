from collections import Counter

import pytest

from lauter.llm.queries import SITE_RULES
from lauter.llm.urls import apply_url_rules
from tests.support import collect_multiset, create_dataframe

PAGES_SCHEMA = "page_id bigint, url string, host int, verdict int, keys int"
RULES_SCHEMA = "host string, path string, verdict string"

# Synthetic URLs mapped to their expected (host, path, rule, verdict).
CASES = {
    "http://A.Example.NET/en/1?x#y": (
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://example.net?a=/en/": ("example.net", "", None, "allow"),
    "http://example.com/de": ("example.com", "/de", None, "allow"),
    "x://É.org/fr/://net/": ("É.org", "/fr/://net/", "org/fr/", "allow"),
    "https://www.spam.test:443/a//b/?z=1&utm_id=2&c#d": (
        ("www.spam.test:443", "/a//b/", None, "block")
    ),
    "https://spam.test/a/b?z=2&c": ("spam.test", "/a/b", None, "allow"),
    "http://spam.org/fr/": ("spam.org", "/fr/", "org/fr/", "allow"),
    "http:////spam.org/fr": ("", "//spam.org/fr", None, "allow"),
    "net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    f"http://{'a.' * 50_000}net/": (f"{'a.' * 50_000}net", "/", "net/", "block"),
}


@pytest.mark.parametrize("filter_bytes", [2**20, 64])
def test_bloom_filter_false_positives_do_not_affect_verdicts(spark, filter_bytes):
    pages = [*enumerate(CASES), *enumerate(CASES), (None, "http://net/")]
    blocklist = ["http://spam.test/a/b?c&z=1", "http://spam.org/fr/", None, "junk"]
    blocklist += [f"http://other.test/{number}" for number in range(2000)]
    verdicts_df = apply_url_rules(
        create_dataframe(spark, PAGES_SCHEMA, pages),
        create_dataframe(
            spark, RULES_SCHEMA, [*SITE_RULES, SITE_RULES[0], ("test", None, "block")]
        ),
        create_dataframe(spark, "url string", zip(blocklist)),
        filter_bytes,
    )
    expected = [(page_id, *CASES[url]) for page_id, url in pages[:-1]]
    assert collect_multiset(verdicts_df.drop("listed")) == Counter(
        [*expected, (None, "net", "/", "net/", "block")]
    )


def test_block_rule_takes_precedence_on_tie(spark):
    rules = [
        ("a.test", "/", "allow"),
        ("test", "/b/", "block"),
        ("test", "/b/", "allow"),
    ]
    verdicts_df = apply_url_rules(
        create_dataframe(spark, PAGES_SCHEMA, [(1, "http://a.test/b/")]),
        create_dataframe(spark, RULES_SCHEMA, rules),
    )
    assert collect_multiset(verdicts_df, "rule", "verdict") == {("test/b/", "block"): 1}


def test_empty_tables(spark):
    pages_df = create_dataframe(spark, PAGES_SCHEMA, [(1, "http://net/")])
    rules_df = create_dataframe(spark, RULES_SCHEMA, SITE_RULES)
    assert apply_url_rules(pages_df.limit(0), rules_df).collect() == []
    assert collect_multiset(
        apply_url_rules(pages_df, rules_df.limit(0)), "verdict"
    ) == {("allow",): 1}
