"""Tests for URL rule mining against a brute-force search, and verdicts against a reference rule-list matcher."""

import random
import re
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from heatwise.llm import queries
from heatwise.llm.url_filter import (
    RuleMiningConfig,
    classify_urls,
    mine_rules,
    create_rule_table,
)
from heatwise.operators.joins import BROADCAST_ROWS_SETTING
from heatwise.session import create_small_dataframe
from tests.llm.made_up import get_physical_plan

RULE_COLUMNS = "tokens array<string>, support double, confidence double"


def reference_url_verdict(url: str | None) -> tuple:
    """Return the URL's host and path, the longest matching rule in URL_RULES, and that rule's verdict."""
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (host_suffix + path_prefix, verdict)
        for verdict, host_suffix, path_prefix in queries.URL_RULES
        if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def test_mines_minimal_rules_meeting_support_and_confidence_thresholds(spark):
    rng = random.Random(6)
    rows = []
    total_counts = Counter()
    blocked_counts = Counter()
    for _ in range(400):
        hosts, page = rng.sample(
            ["free", "bets", "news", "win", "shop"], 2
        ), rng.choice(["play", "read", "buy"])
        blocked = (
            {"free", "win"} <= {*hosts}
            or "bets" in hosts
            and page == "play"
            or rng.random() < 0.03
        )
        rows.append(
            {
                "url": f"https://{'-'.join(hosts)}.test/{page}/{rng.randrange(99)}",
                "blocked": blocked,
            }
        )
        tokens = sorted(
            [*(f"host:{word}" for word in [*hosts, "test"]), f"path:{page}"]
        )
        itemsets = [
            itemset for size in (1, 2, 3) for itemset in combinations(tokens, size)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets * blocked)
    candidates = [
        itemset
        for itemset, n in blocked_counts.items()
        if n >= 8 and n / total_counts[itemset] >= 0.95
    ]
    minimal = {
        itemset
        for itemset in candidates
        if not any(set(other) < set(itemset) for other in candidates)
    }

    unlabelled = [{"url": "https://free-win.test/"}] * 50
    rules_df = mine_rules(
        create_small_dataframe(spark, rows + unlabelled, "url string, blocked boolean"),
        RuleMiningConfig(min_support=0.02),
    )
    expected = {
        itemset: (
            blocked_counts[itemset] / 400,
            blocked_counts[itemset] / total_counts[itemset],
        )
        for itemset in minimal
    }
    assert {tuple(rule.tokens): rule[1:] for rule in rules_df.collect()} == expected
    assert minimal == {("host:free", "host:win"), ("host:bets", "path:play")}


def test_mining_does_not_truncate_long_frequent_urls(spark):
    long_url = "https://a.test/" + "/".join("w" * length for length in range(1, 60))
    rows = [
        {"url": f"{long_url}/casino", "blocked": True},
        {"url": long_url, "blocked": False},
        {"blocked": True},
    ] * 5
    rules_df = mine_rules(
        create_small_dataframe(spark, rows, "url string, blocked boolean")
    )
    assert rules_df.collect() == [(["path:casino"], 1 / 3, 1.0)]


def test_rule_combines_host_with_last_token_of_long_path(spark):
    # The URLs are synthetic.
    urls = [
        f"https://{host}.test/a/b/c/d/e/f/g/h/i/{page}"
        for host, page in product(["bets", "news"], ["play", "read"])
    ]
    rows = [
        {"page_id": index, "url": url, "blocked": url == urls[0]}
        for index, url in enumerate(urls * 5)
    ]
    pages_df = create_small_dataframe(
        spark, rows, "page_id bigint, url string, blocked boolean"
    )
    rules_df = mine_rules(pages_df)
    assert rules_df.collect() == [(["host:bets", "path:play"], 0.25, 1.0)]
    classified_df = classify_urls(pages_df, create_rule_table(spark, []), rules_df)
    assert [
        row.url for row in classified_df.collect() if row.verdict == "block"
    ] == urls[:1] * 5


def test_distant_token_pair_in_allowed_urls_does_not_prune_longer_rule(spark):
    # The URLs are synthetic.
    paths = ["free/win/now", "free/a/b/c/d/e/f/g/h/i/j/k/win", "free/now", "win/now"]
    rows = [
        {"url": f"https://x.test/{path}", "blocked": path == paths[0]} for path in paths
    ] * 5
    rules_df = mine_rules(
        create_small_dataframe(spark, rows, "url string, blocked boolean")
    )
    assert rules_df.collect() == [(["path:free", "path:now", "path:win"], 0.25, 1.0)]


@pytest.mark.parametrize(
    "mining, broadcast_rows",
    [
        (RuleMiningConfig(), 500_000),
        (
            RuleMiningConfig(
                min_urls=6, min_confidence=0.8, max_tokens=2, transaction_tokens=5
            ),
            -1,
        ),
    ],
)
def test_rules_mined_from_long_urls_match_brute_force(
    spark, configure, mining, broadcast_rows
):
    configure(BROADCAST_ROWS_SETTING, broadcast_rows)
    rng = random.Random(9)
    rows = []
    total_counts = Counter()
    blocked_counts = Counter()
    # The URLs are synthetic. The tokens that determine the label are at least 12 positions apart.
    for _ in range(200):
        host, page, key = map(
            rng.choice, [["bets", "news"], ["play", "read"], ["free", "win", "help"]]
        )
        slug, keys = (
            rng.sample("abcdefghijklmnop", rng.randint(11, 14)) for _ in range(2)
        )
        blocked = host == "bets" and (key == "win" or key == "free" and page == "play")
        path, query = [*slug, page], [*keys, key]
        rows.append(
            {
                "url": f"https://{host}.test/{'/'.join(path)}?{'&'.join(query)}",
                "blocked": blocked,
            }
        )
        parts = {"host": [host, "test"], "path": path, "query": query}
        tokens = sorted(
            f"{part}:{word}" for part, words in parts.items() for word in words
        )
        itemsets = [
            itemset
            for size in range(mining.max_tokens)
            for itemset in combinations(tokens, size + 1)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets * blocked)
    candidates = {
        itemset
        for itemset, n in blocked_counts.items()
        if n >= mining.min_urls and n / total_counts[itemset] >= mining.min_confidence
    }
    minimal = {
        rule
        for rule in candidates
        if all(
            candidates.isdisjoint(combinations(rule, n)) for n in range(1, len(rule))
        )
    }

    rules_df = mine_rules(
        create_small_dataframe(spark, rows, "url string, blocked boolean"), mining
    )
    assert sorted(rules_df.collect()) == sorted(
        ([*rule], blocked_counts[rule] / 200, blocked_counts[rule] / total_counts[rule])
        for rule in minimal
    )
    ground_truth_rules = [
        ("host:bets", "query:win"),
        ("host:bets", "path:play", "query:free"),
    ]
    assert {
        rule for rule in ground_truth_rules if len(rule) <= mining.max_tokens
    } <= minimal


def test_verdicts_match_reference_on_edge_cases(spark, configure):
    configure(BROADCAST_ROWS_SETTING, -1)
    urls = [
        *[
            None,
            "",
            "example.org/es/",
            "://",
            "http://org",
            "http://org/",
            "http://x.org?a=/es/",
            "http://xorg/",
        ],
        *[
            "HTTP://WWW.Example.ORG/es/1",
            "http://example.org/ES/",
            "http://badexample.org/es/",
            "http://É.com/de/#x",
        ],
        *[
            "http://example.org/en/12?q#f",
            "http://example.org:80/es/",
            "a?b://com/fr/",
            "http://a.net/\n/b://com/de/",
        ],
        *[
            "http://bets.net/play",
            "http://bets.net/read",
            "http://play.net/bets",
            "http://bets.org/play",
        ],
        "http://" + "a." * 20_000 + "com/de/",
    ]
    rows = [
        {"page_id": index % 9 or None, "url": url} for index, url in enumerate(urls)
    ] * 2
    colliding_columns = dict.fromkeys(
        ["host", "path", "page", "rule", "verdict", "tokens"], F.lit(0)
    )
    pages_df = create_small_dataframe(
        spark, rows, "page_id bigint, url string"
    ).withColumns(colliding_columns)
    mined_rules_df = create_small_dataframe(
        spark, [{"tokens": ["host:bets", "path:play"], "confidence": 1.0}], RULE_COLUMNS
    )

    classified_df = classify_urls(
        pages_df, create_rule_table(spark, queries.URL_RULES), mined_rules_df
    )
    expected = Counter()
    for row in rows:
        *parts, verdict = reference_url_verdict(row["url"])
        mined_verdict = "block" if row["url"] == "http://bets.net/play" else "allow"
        expected[row["page_id"], row["url"], *parts, verdict or mined_verdict] += 1
    assert Counter(
        row[:6] for row in classified_df.collect()
    ) == expected and "Python" not in get_physical_plan(classified_df)


def test_empty_inputs_produce_no_verdicts(spark):
    empty_df = create_small_dataframe(
        spark, [], "page_id bigint, url string, blocked boolean"
    )
    assert (
        classify_urls(
            empty_df, create_rule_table(spark, []), mine_rules(empty_df)
        ).collect()
        == []
    )


def test_sample_verdicts_apply_rule_list_before_mined_rules(spark, month_dir):
    urls = dict(
        spark.read.parquet(f"{month_dir}/pages.parquet")
        .select("page_id", "url")
        .collect()
    )
    rows = queries.url_verdicts(spark, month_dir).collect()
    for row in rows:
        *parts, verdict = reference_url_verdict(urls.pop(row.page_id))
        assert row[1:5] == (*parts, verdict or ("block" if row.mined_rule else "allow"))
    assert not urls and {row.verdict for row in rows if row.rule is None} == {
        "allow",
        "block",
    }
