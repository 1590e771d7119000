"""Tests for URL filtering. All hosts and pages are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazeline.llm import queries
from hazeline.llm.url_filter import (
    PropagationSettings,
    extract_host_links,
    classify_urls,
    propagate_trust,
)
from hazeline.llm.urls import UrlRule
from hazeline.sources.tables import read_table, create_local_table
from tests.support import collect_by_key, collect_records

SEEDS_SCHEMA = {"host": "string", "trust": "double", "distrust": "double"}


def pages(spark, rows):
    schema = {"page_id": "bigint", "url": "string", "html": "string"}
    return create_local_table(
        spark, [(page_id, *row) for page_id, row in enumerate(rows)], schema
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.NET/en/x?q=/de/": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "x://example.com/de/1#://org/fr/": (
            "example.com",
            "/de/1",
            "example.com/de/",
            "block",
        ),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://É.org/fr/a\nb": ("É.org", "/fr/a\nb", "org/fr/", "allow"),
        "http://lone.net?x=/": ("lone.net", "", None, "allow"),
        "http://badexample.net/": ("badexample.net", "/", "net/", "block"),
        "http://badexample.net": ("badexample.net", "", None, "block"),
        "http://planet/": ("planet", "/", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(
        pages(spark, [(url, None) for url in cases]), queries.URL_RULES
    )
    assert collect_by_key(
        classified_df, "page_id", "host", "path", "rule", "verdict"
    ) == dict(enumerate(cases.values()))


def test_extracts_only_anchor_links_to_other_hosts(spark):
    html = """<a href="https://One.test/x"></a><A class=x HREF = '//two.test'><a href=http://three.test?q>
        <a href="https://one.test/y"><a href="/own"><a href="http://self.test/"><a data-href="http://no.test/">
        <link href="http://no.test/"><!-- <a href="http://no.test/"> --><script>'<a href="//no.test">'</script>"""
    links_df = extract_host_links(
        pages(spark, [("http://self.test/", "x " * 500_000 + html), (None, html)])
    )
    assert collect_by_key(links_df, "target", "source") == dict.fromkeys(
        ("one.test", "two.test", "three.test"), "self.test"
    )


def test_scores_match_exact_pagerank_on_graph_with_hub(spark):
    adjacency = np.random.default_rng(0).random((30, 30)) < 0.08
    adjacency[:, 0], adjacency[5] = True, False
    np.fill_diagonal(adjacency, False)
    links_df = create_local_table(
        spark,
        np.argwhere(adjacency).astype(str).tolist(),
        {"source": "string", "target": "string"},
    )
    seeds_df = create_local_table(
        spark,
        [("1", 1.0, None), ("2", 0.25, 0.0), ("2", 0.25, 0.0), ("0", None, 1.0)],
        SEEDS_SCHEMA,
    )
    settings = PropagationSettings(damping=0.5, tolerance=0.002)
    scores = collect_by_key(
        propagate_trust(links_df, seeds_df, settings), "host", "trust", "distrust"
    )

    for score_index, (edges, weights) in enumerate(
        ((adjacency, {1: 1, 2: 0.5}), (adjacency.T, {0: 1}))
    ):
        transitions = edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(30) - settings.damping * transitions.T,
            [weights.get(host, 0) for host in range(30)],
        )
        actual = [scores.get(str(host), (0, 0))[score_index] for host in range(30)]
        assert np.abs(expected - actual).sum() <= settings.tolerance


def test_distrust_propagates_backward_and_blocks_only_untrusted_hosts(spark):
    links = {
        "feeder": "farm",
        "farm": "spam",
        "spam": "victim",
        "victim": "",
        "good": "news",
        "news": "scam",
    }
    pages_df = pages(
        spark,
        [
            (f"http://{host}/", f'<a href="http://{target}/">')
            for host, target in links.items()
        ],
    )
    seeds_df = create_local_table(spark, [("scam", 0.0, 1.0)], SEEDS_SCHEMA)
    classified_df = classify_urls(
        pages_df, [UrlRule("block", "spam"), UrlRule("allow", "good")], seeds_df
    )
    assert collect_by_key(classified_df, "host", "verdict", "distrust") == {
        "feeder": ("block", pytest.approx(0.85**2)),
        "farm": ("block", 0.85),
        "spam": ("block", 1),
        "victim": ("allow", 0),
        "good": ("allow", pytest.approx(0.85**2)),
        "news": ("allow", 0.85),
    }


def test_unrelated_seeds_do_not_affect_verdicts(spark):
    links = {"feeder.com": "farm.com", "farm.com": "spam.net", "spam.net": ""}
    links |= {
        "good.org": "blog.com",
        "blog.com": "news.com",
        "news.com": "scam.net",
        "scam.net": "",
    }
    linked_rows = [
        (f"http://{host}/", f'<a href="http://{target}/">')
        for host, target in links.items()
    ]
    unrelated_rows = [
        (f"http://lone{i}.{tld}/", None) for i in range(3000) for tld in ("net", "org")
    ]

    def collect_verdicts(rows: list[tuple]) -> dict:
        classified_df = classify_urls(
            pages(spark, rows), [UrlRule("block", "net"), UrlRule("allow", "org")]
        )
        return collect_by_key(
            classified_df.filter(F.col("host").isin(*links)),
            "host",
            "verdict",
            "trust",
            "distrust",
        )

    actual = collect_verdicts(linked_rows + unrelated_rows)
    assert actual["feeder.com"] == ("block", 0, pytest.approx(0.85**2))
    assert actual["news.com"] == ("allow", pytest.approx(0.85**2), 0.85)
    assert actual == collect_verdicts(linked_rows)


def test_block_threshold_increases_with_trust(spark):
    scores = {
        "a": (0.0, 0.5),
        "b": (0.0, 0.51),
        "c": (100.0, 150.0),
        "d": (100.0, 151.0),
    }
    seeds_df = create_local_table(
        spark, [(host, *pair) for host, pair in scores.items()], SEEDS_SCHEMA
    )
    classified_df = classify_urls(
        pages(spark, [(f"http://{host}/", None) for host in scores]), [], seeds_df
    )
    assert collect_by_key(classified_df, "host", "verdict") == {
        "a": "allow",
        "b": "block",
        "c": "allow",
        "d": "block",
    }


def test_handles_duplicate_rows_column_name_collisions_and_empty_input(spark):
    pages_df = pages(spark, [("http://a.net/", "")]).withColumns(
        {"host": F.lit(1), "verdict": F.lit(1), "id": F.lit(1)}
    )
    assert [
        row["verdict"]
        for row in collect_records(
            classify_urls(pages_df.union(pages_df), queries.URL_RULES)
        )
    ] == ["block"] * 2
    assert classify_urls(pages_df.limit(0), []).isEmpty()


def test_url_verdicts_applies_rules_to_every_page(spark, medium_dir):
    def find_matching_rule(url: str) -> str | None:
        host, _, path = url.split("://")[1].split("?")[0].split("#")[0].partition("/")
        rules = (
            rule for rule in queries.URL_RULES if f".{host}".endswith(f".{rule.host}")
        )
        return max(
            (
                rule.host + rule.path
                for rule in rules
                if f"/{path}".startswith(rule.path)
            ),
            key=len,
            default=None,
        )

    urls = collect_by_key(read_table(spark, medium_dir, "pages"), "page_id", "url")
    actual = collect_by_key(queries.url_verdicts(spark, medium_dir), "page_id", "rule")
    assert actual == {page_id: find_matching_rule(url) for page_id, url in urls.items()}
