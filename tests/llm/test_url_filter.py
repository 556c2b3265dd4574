"""Tests for the Bloom filter cascade and the URL filter built on it. Hosts and URLs are fictitious."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from millrace.llm.bloom_cascade import build_cascade, with_membership
from millrace.llm.url_filter import evaluate_urls
from tests.llm.corpus import collect_in_id_order, create_text_df
from tests.support import create_df

RULE_SCHEMA = "verdict string, host string, path string"
PAGE_SCHEMA = "doc_id bigint, url string"


def test_cascade_is_compact_and_exact_for_known_keys(spark):
    universe_df = spark.range(60_000).select(
        F.col("id").cast("string").alias("key"), "id"
    )
    members_df = spark.range(0, 70_000, 20).select(F.col("id").cast("string"))
    cascade = build_cascade(members_df, universe_df.select("key"))
    membership_df = with_membership(universe_df, "listed", cascade, F.array("key"))
    assert membership_df.filter(F.col("listed")[0] != (F.col("id") % 20 == 0)).isEmpty()
    assert len(cascade) > 3 and sum(bitset.nbytes for *_, bitset in cascade) < 2 * 3500


@pytest.mark.parametrize("keys_per_cascade", [1000, 6])
def test_applies_longest_matching_rule_then_host_blocklist(spark, keys_per_cascade):
    rules = [
        ("allow", "com", "/"),
        ("block", "Example.com", "/en/"),
        ("allow", "www.example.com", "/en/"),
        ("allow", "tie.org", "/x"),
        ("block", "tie.org", "/x"),
        ("block", "any.org", None),
        ("block", "any.org", None),
        ("block", None, "/"),
        (None, "org", "/"),
    ]
    expected = {
        "http://WWW.Example.COM/en/a?/#z": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            None,
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            None,
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", None, "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", None, "allow"),
        "http://spam.com/a": ("spam.com", "/a", "com/", None, "allow"),
        "http://a.b.spam.com?u=http://c.com/": (
            "a.b.spam.com",
            "",
            None,
            "spam.com",
            "block",
        ),
        "http://tie.org/xyz": ("tie.org", "/xyz", "tie.org/x", None, "block"),
        "ftp://any.org": ("any.org", "", "any.org", None, "block"),
        "http://É.org/"
        + "é" * 100_000: ("É.org", "/" + "é" * 100_000, None, None, "allow"),
        "file:///com/": ("", "/com/", None, None, "allow"),
        "example.com/en/": ("", "", None, None, "allow"),
        "": ("", "", None, None, "allow"),
        None: ("", "", None, None, "allow"),
    }
    pages_df = create_text_df(spark, expected, PAGE_SCHEMA)
    blocked_hosts_df = create_df(spark, "host string", [("spam.com",), ("",), (None,)])
    result_df = evaluate_urls(
        pages_df,
        create_df(spark, RULE_SCHEMA, rules),
        blocked_hosts_df,
        keys_per_cascade=keys_per_cascade,
    )
    assert collect_in_id_order(
        result_df, "host", "path", "rule", "blocked_host", "verdict"
    ) == list(expected.values())


def test_uses_default_verdict_when_rules_are_empty(spark):
    result_df = evaluate_urls(
        create_text_df(spark, ["http://a.com/"], PAGE_SCHEMA),
        create_df(spark, RULE_SCHEMA, []),
        default="block",
    )
    assert collect_in_id_order(result_df, "verdict") == ["block"]


def test_unknown_verdict_raises(spark):
    with pytest.raises(PySparkException, match="allow or block"):
        evaluate_urls(
            create_text_df(spark, [], PAGE_SCHEMA),
            create_df(spark, RULE_SCHEMA, [("deny", "com", "/")]),
        )
