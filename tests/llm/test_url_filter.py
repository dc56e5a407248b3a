import random

import numpy as np
import pytest

from rarecast.llm import url_filter
from rarecast.llm.queries import URL_RULES, url_verdicts
from rarecast.llm.url_filter import (
    extract_host_links,
    compute_host_reputation,
    classify_urls,
    derive_seed_hosts,
    with_matching_rule,
)
from tests.llm.helpers import collect_sorted_tuples, with_conflicting_columns

# All hosts and pages are synthetic test data.
PAGES_SCHEMA = "url string, html string"
SEEDS_SCHEMA = "host string, verdict string"
URL_RULE_CASES = [
    (
        "http://A.Example.NET/en/x?q=/de/#f",
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("http://example.net?/en/", "example.net", "", None, None),
    ("http://example.com/de", "example.com", "/de", None, None),
    ("x://org/fr/a://b", "org", "/fr/a://b", "org/fr/", "allow"),
    ("http://É.net:80/", "É.net:80", "/", None, None),
    ("example.net/en/", "", "", None, None),
    (None, "", "", None, None),
]


def test_longest_matching_rule_takes_precedence(spark):
    pages = with_conflicting_columns(
        spark.createDataFrame([row[:1] for row in URL_RULE_CASES], "url string"), "host"
    )
    assert collect_sorted_tuples(with_matching_rule(pages, URL_RULES)) == sorted(
        URL_RULE_CASES, key=repr
    )


def test_block_rule_takes_precedence_on_tie(spark):
    pages = spark.createDataFrame([("http://a.test/bc",)], "url string")
    assert (
        with_matching_rule(pages, {"a.test/": "allow", "test/bc": "block"})
        .first()
        .verdict
        == "block"
    )


def test_reputation_matches_matrix_power_reference(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "LINKS_PER_PART", 3)
    rng = random.Random(5)
    links = [(rng.randrange(30), rng.randrange(30)) for _ in range(60)]
    links += [(0, n) for n in range(20)] * 2
    matrix = np.zeros((30, 30))
    matrix[tuple(zip(*links))] = 1
    np.fill_diagonal(matrix, 0)

    def propagate_scores(adjacency, seeds):
        transition = (
            0.85 * adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
        )
        return sum(
            np.linalg.matrix_power(transition, n)[seeds].sum(axis=0) for n in range(5)
        )

    link_rows = [(str(a), str(b)) for a, b in links] + [(None, "1")]
    seeds = [
        ("0", "allow"),
        ("0", "allow"),
        ("1", "allow"),
        ("7", "block"),
        (None, "block"),
    ]
    reputation = compute_host_reputation(
        spark.createDataFrame(link_rows, "source string, target string"),
        spark.createDataFrame(seeds, SEEDS_SCHEMA),
        n_steps=4,
    )
    actual = np.zeros((2, 30))
    for host, *scores in reputation.collect():
        actual[:, int(host)] = scores
    assert actual[0] == pytest.approx(propagate_scores(matrix, [0, 1]))
    assert actual[1] == pytest.approx(propagate_scores(matrix.T, [7]))


def test_hosts_linking_to_blocked_hosts_are_blocked_unless_trusted(spark):
    rows = [
        (
            "http://farm.test/",
            "x" * 10**6 + "<A class=x HREF='HTTP://Casino.test/win'>",
        ),
        ("http://feeder.test/", "<a href=//farm.test>"),
        ("http://good.test/", '<a href="https://news.test/">'),
        ("http://news.test/", '<a href="https://casino.test/">'),
        ("http://casino.test/", '<a href="http://victim.test/"><a href="/own">'),
        ("http://victim.test/", None),
        ("http://victim.test/", None),
        (None, '<a href="http://casino.test/">'),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA), "trust", "verdict", "source"
    )
    rules = {"good.test/": "allow"}
    reputation = compute_host_reputation(
        extract_host_links(pages), derive_seed_hosts(pages, rules, ["casino"])
    )
    classified_rows = classify_urls(pages, rules, reputation).collect()
    assert len(classified_rows) == len(rows)
    blocked_hosts = {row.host for row in classified_rows if row.verdict == "block"}
    assert blocked_hosts == {"casino.test", "farm.test", "feeder.test"}


def test_handles_empty_input(spark):
    pages = spark.createDataFrame([], PAGES_SCHEMA)
    reputation = compute_host_reputation(
        extract_host_links(pages), derive_seed_hosts(pages, {})
    )
    assert classify_urls(pages, {}, reputation).collect() == []


def test_query_classifies_every_page(spark, small_dir):
    rows = url_verdicts(spark, small_dir).collect()
    assert len(rows) == spark.read.parquet(f"{small_dir}/pages.parquet").count()
    assert all(row.verdict == URL_RULES[row.rule] for row in rows if row.rule)
    assert {row.verdict for row in rows if not row.rule} == {"allow", "block"}
