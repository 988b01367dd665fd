"""Tests for URL allow and block rules. All URLs are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from canopygrid.llm.queries import URL_RULES
from canopygrid.llm.url_rules import pattern_rule, site_rule
from canopygrid.llm.urls import apply_url_rules, build_rule_index
from tests.compare import collect_sorted_rows
from tests.llm.corpus import table, with_conflicting_columns


def pages(spark, rows):
    return with_conflicting_columns(table(spark, rows, page_id="int64", url="string"))


@pytest.mark.parametrize("session", ["spark", "scattered_spark"])
def test_url_rules_return_expected_verdicts(request, session):
    long_path = "/en" * 50_000
    expected = {
        "https://a.NET/x?y#z": ("a.net", "/x", "net/", None, "block"),
        "https://net/": ("net", "/", "net/", None, "block"),
        "https://a.net": ("a.net", "", None, None, "allow"),
        "https://a.net:80/": ("a.net:80", "/", None, None, "allow"),
        "https://planet/": ("planet", "/", None, None, "allow"),
        "x://xxx.example.net/en/": (
            "xxx.example.net",
            "/en/",
            "example.net/en/",
            None,
            "allow",
        ),
        "x://example.net/EN/": ("example.net", "/EN/", "net/", None, "block"),
        "x://myexample.com/de/": ("myexample.com", "/de/", None, None, "allow"),
        "x://É\n.org/fr/\n": ("É\n.org", "/fr/\n", "org/fr/", None, "allow"),
        "x://a.com?b=http://c.net/": ("a.com", "", None, None, "allow"),
        "x://a.com/b.net/": ("a.com", "/b.net/", None, None, "allow"),
        "x://Casino-win.com/": ("casino-win.com", "/", None, "^casino^", "block"),
        "x://a.com/adult/casinos#casino": (
            "a.com",
            "/adult/casinos",
            None,
            None,
            "allow",
        ),
        "x://a.com/b.EXE": ("a.com", "/b.EXE", None, ".exe|", "block"),
        f"x://example.net{long_path}": (
            "example.net",
            long_path,
            "example.net/en/",
            None,
            "allow",
        ),
        "example.net/en/": ("", "", None, None, "allow"),
        "": ("", "", None, None, "allow"),
        None: ("", "", None, None, "allow"),
    }
    rows = [(None, "https://net/"), (0, next(iter(expected))), *enumerate(expected)]
    result = apply_url_rules(pages(request.getfixturevalue(session), rows), URL_RULES)
    assert collect_sorted_rows(result) == [(*row, *expected[row[1]]) for row in rows]


def test_rule_index_lookup_matches_brute_force(spark):
    rng = random.Random(0)

    def generate_string(parts: list[str], max_parts: int) -> str:
        return "".join(rng.choices(parts, k=rng.randint(3, max_parts)))

    patterns = {
        generate_string(["a", "b", "Ab", "/", ".", "*", "^"], 7) for _ in range(150)
    }
    rules = [
        pattern_rule("block", rng.choice(["", "||"]) + pattern + rng.choice(["", "|"]))
        for pattern in sorted(patterns)
    ]
    urls = [generate_string(["a", "b", "ab", "/", ".", "-"], 9) for _ in range(400)]
    expected = []
    for page_id, url in enumerate(urls):
        matches = [rule.name for rule in rules if re.search(rule.regex, url)]
        expected.append(
            (page_id, max(matches, key=lambda name: (len(name), name), default=None))
        )
    result = apply_url_rules(
        pages(spark, enumerate(f"x://{url}" for url in urls)), rules
    )
    assert collect_sorted_rows(result, "page_id", "pattern") == expected


def test_rules_are_indexed_by_rarest_complete_token(spark):
    tokens = table(spark, [("com",)] * 3 + [("shop",)] * 2 + [("ads",)], token="string")
    rules = [
        site_rule("block", "shop.com", "/ads/"),
        site_rule("block", "shop.com", "/ads"),
        pattern_rule("block", "/ads/unseen/"),
        pattern_rule("block", "ads"),
    ]
    assert collect_sorted_rows(build_rule_index(tokens, rules), "token", "name") == [
        ("", "ads"),
        ("ads", "shop.com/ads/"),
        ("shop", "shop.com/ads"),
        ("unseen", "/ads/unseen/"),
    ]


def test_empty_pages_or_rules(spark):
    assert apply_url_rules(pages(spark, []), URL_RULES).count() == 0
    result = apply_url_rules(pages(spark, [(1, "x://a/")]), [], default="block")
    assert collect_sorted_rows(result, "verdict") == [("block",)]
