"""Test URL filtering by rules and vocabulary. All URLs here are synthetic."""

import pytest

from orderlens.llm.queries import URL_RULES
from orderlens.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    Vocabulary,
    classify_urls,
    read_vocabulary,
)
from orderlens.sources.tables import create_small_df
from tests.llm import brute_force
from tests.llm.rows import with_clashing_columns
from tests.support import assert_same_rows, settings


def collect_verdicts(spark, urls, *args):
    pages_df = with_clashing_columns(
        create_small_df(spark, zip(urls), "url string").coalesce(1)
    )
    return classify_urls(pages_df, *args).collect()


def test_longest_matching_rule_takes_precedence_over_vocabulary(spark):
    expected = {
        "https://WWW.Example.ORG/es/1?x=/#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/19": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/EN/19": ("example.org", "/EN/19", "org/", ALLOW),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
        "http://casino.example.org/": ("casino.example.org", "/", "org/", ALLOW),
        "http://casino.example.org": ("casino.example.org", "", None, BLOCK),
        "x://com/de/a\nb://c/d": ("com", "/de/a\nb://c/d", "com/de/", BLOCK),
        "http://É.example.com:80/fr/": ("É.example.com:80", "/fr/", None, ALLOW),
        "http://example.com?/de/": ("example.com", "", None, ALLOW),
        f"http://{'a.' * 50_000}com/fr/": (
            f"{'a.' * 50_000}com",
            "/fr/",
            "com/fr/",
            ALLOW,
        ),
        "example.org/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = collect_verdicts(spark, [*expected, None], URL_RULES)
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == [
        *expected.values(),
        expected[None],
    ]


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    expected = {
        "http://CASINO777.example.net/": (["casino"], [], BLOCK),
        "http://example.net/?q=%63asino": (["casino"], [], BLOCK),
        "http://cheap-pills.example.net/": ([], ["cheap", "pills"], BLOCK),
        "http://pills.example.net/pills/pills": ([], ["pills"], ALLOW),
        "http://example.net/free-live-music": ([], ["free", "live"], ALLOW),
        "http://essex.example.net/specialist/alphabet/ébets": ([], [], ALLOW),
    }
    assert [
        (row.strict_terms, row.soft_terms, row.verdict)
        for row in collect_verdicts(spark, expected)
    ] == [*expected.values()]


def test_supports_custom_vocabulary_and_rules(spark):
    overlapping_vocab = Vocabulary(
        strict=[],
        soft={"a-b": 1, "b-c": 1, "C": 1},
        min_soft_terms=3,
        min_soft_weight=3,
    )
    assert [
        row.verdict
        for row in collect_verdicts(spark, ["a-b-c", "a-b-cd"], [], overlapping_vocab)
    ] == [BLOCK, ALLOW]
    tied_rules = [Rule(ALLOW, "net"), Rule(BLOCK, "NET")]
    assert [
        row.verdict
        for row in collect_verdicts(
            spark, ["x://net/", "casino"], tied_rules, Vocabulary([], {})
        )
    ] == [BLOCK, ALLOW]
    assert collect_verdicts(spark, []) == []
    with pytest.raises(ValueError, match="verdict"):
        collect_verdicts(spark, [], [Rule("maybe", "net")])


def test_supports_rules_and_vocabulary_from_tables_with_broadcast_disabled(spark):
    terms = [
        ("Poker", False, 0.5),
        ("poker", None, 1.5),
        ("night", False, 0.5),
        ("warez", True, None),
        (None, True, 1),
    ]
    vocabulary = read_vocabulary(
        create_small_df(spark, terms, "term string, is_strict boolean, weight double")
    )
    assert (vocabulary.strict, vocabulary.soft) == (
        ["warez"],
        {"poker": 1.5, "night": 0.5},
    )
    rules = [
        (BLOCK if site % 2 else ALLOW, f"site{site}.example.net", f"/{site % 3}")
        for site in range(500)
    ]
    rules += [(BLOCK, "net", "/2"), rules[0]]
    paths = ["poker-night", "warez", "poker"]
    urls = [
        f"http://www.site{page % 2 * page}.example.net/{page % 4}/{paths[page % 3]}"
        for page in range(900)
    ]
    rules_with_nulls = [(BLOCK, None, "/"), (BLOCK, "net", None)]
    rules_df = create_small_df(
        spark, rules + rules_with_nulls, "verdict string, host string, path string"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        rows = collect_verdicts(spark, urls, rules_df, vocabulary)
    expected = [
        brute_force.url_verdict(url, rules, vocabulary.strict, vocabulary.soft)
        for url in urls
    ]
    assert_same_rows(
        [(row.host, row.path, row.rule, row.verdict) for row in rows], expected
    )
