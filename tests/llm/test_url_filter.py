"""Test URL filtering against a brute-force reference that checks every rule against every URL."""

import re
from fnmatch import fnmatchcase
from itertools import product

import pytest

from tabgrove.llm.url_filter import (
    ALLOW,
    BLOCK,
    index_rules,
    apply_url_rules,
    create_rule_table,
)
from tests.llm.brute_force import ascii_lower
from tests.llm.corpus import preserves_conflicting_columns, add_conflicting_columns
from tests.support import assert_same_rows, create_df

RULES = [
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "WWW.example.com/en/"),
    (BLOCK, "net/e"),
    (ALLOW, "net/e"),
    (BLOCK, "ad*.test"),
    (BLOCK, "*/*.ex"),
    (BLOCK, "test/a+b(c"),
    (BLOCK, None),
]
HOSTS = [
    "example.com",
    "WWW.Example.COM",
    "badexample.com",
    "example.com.test",
    "com",
    "a.net",
    "a.net:80",
    "É.net",
]
PATHS = [
    "",
    "/",
    "/en/",
    "/EN/",
    "/en",
    "/english",
    "/x/en/",
    "/a.exe",
    "/a+b(c",
    "?to=/en/",
    "/en/\n#x",
    "/a.com/",
]
URLS = [
    f"https://{host}{path}"
    for host, path in product([*HOSTS, "", "x.ads1.test", "bad.test"], PATHS)
]
URLS += [
    None,
    "",
    "example.com/en/",
    "a?b://example.com/en/",
    URLS[2],
    f"http://a.net/e{'/long' * 20_000}",
]


def compute_expected_verdict(url, rules=RULES[:-1]):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(url_match[1]), url_match[2]) if url_match else ("", "")
    matching_rules = []
    for verdict, rule in rules:
        rule_host, slash, rule_path = rule.partition("/")
        if fnmatchcase(f".{host}", f"*.{rule_host.lower()}") and fnmatchcase(
            path, f"{slash}{rule_path}*"
        ):
            matching_rules.append((len(rule), verdict, rule))
    _, verdict, rule = max(matching_rules, default=(0, ALLOW, None))
    return host, path, rule, verdict


def test_indexed_rule_lookup_matches_brute_force(spark, either_join):
    pages_df = add_conflicting_columns(
        create_df(spark, "url string, HOST int", [(url, 1) for url in URLS])
    )
    results = apply_url_rules(pages_df, create_rule_table(spark, RULES)).collect()
    assert_same_rows(
        [(row.url, *row[-4:]) for row in results],
        [(url, *compute_expected_verdict(url)) for url in URLS],
    )
    assert {row.rule for row in results} == {rule for _, rule in RULES}
    assert preserves_conflicting_columns(results) and "HOST" not in results[0].asDict()


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    tokens_df = create_df(
        spark, "token string", [("com",)] * 5 + [("example",)] * 3 + [("en",)] * 4
    )
    rules_df = create_rule_table(
        spark,
        [
            (BLOCK, rule)
            for rule in ("example.com/en/", "com/en/rare", "*rare.com/", "*/x")
        ],
    )
    expected = [
        ("example.com/en/", "example"),
        ("com/en/rare", "en"),
        ("*rare.com/", "com"),
        ("*/x", ""),
    ]
    assert_same_rows(index_rules(rules_df, tokens_df).select("rule", "token"), expected)


def test_empty_rule_table_applies_default_verdict(spark):
    result_df = apply_url_rules(
        create_df(spark, "url string", [("http://a.test/b",)]),
        create_rule_table(spark, []),
        default=BLOCK,
    )
    assert_same_rows(result_df, [("http://a.test/b", "a.test", "/b", None, BLOCK)])


def test_rejects_unknown_verdict(spark):
    with pytest.raises(Exception, match="must be allow or block"):
        apply_url_rules(
            create_df(spark, "url string", [("http://a.test/",)]),
            create_rule_table(spark, [("deny", "test/")]),
        )
