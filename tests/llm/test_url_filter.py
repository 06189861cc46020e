"""URL filter tests. All hosts and pages are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from starledger.llm.jobs import URL_RULES
from starledger.llm.url_filter import Rule, compute_host_reputation, classify_urls
from starledger.operators.frames import create_local_table
from tests.llm.support import with_clashing_columns
from tests.support import collect_sorted

PAGE_SCHEMA = "page_id long, url string, html string"
SEED_SCHEMA = "host string, verdict string, score double"


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://A.Example.NET/en/x?q=/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.com/de/1": ("example.com", "/de/1", "example.com/de/", "block"),
        "http://É.org/fr/?u=http://b.net/": ("É.org", "/fr/", "org/fr/", "allow"),
        "http://internet/a": ("internet", "/a", None, "allow"),
        "http://quiet.net?x=/": ("quiet.net", "", None, "allow"),
        "http://port.net:80/": ("port.net:80", "/", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = create_local_table(
        spark, [(page_id, url, None) for page_id, url in enumerate(cases)], PAGE_SCHEMA
    )
    classified_rows = collect_sorted(
        classify_urls(pages_df, URL_RULES), "page_id", "host", "path", "rule", "verdict"
    )
    assert [row[1:] for row in classified_rows] == list(cases.values())


def test_blocks_hosts_linking_to_blocked_hosts_unless_linked_from_trusted_hosts(spark):
    def make_page(host, path, *targets):
        links = "".join(f"<A class=x HREF='//{target}/'>link</a>" for target in targets)
        return (len(host), f"http://{host}{path}", "filler " * 50_000 + links)

    pages = [
        make_page("spam.net", "/", "victim.test"),
        make_page("farm.test", "/", "SPAM.net", "spam.net", "farm.test"),
        make_page("feeder.test", "/", "farm.test"),
        make_page("victim.test", "/"),
        make_page("good.org", "/fr/", "reporter.test"),
        make_page("reporter.test", "/", "scam.test"),
    ]
    seeds_df = create_local_table(spark, [("scam.test", "block", 0.8)], SEED_SCHEMA)
    classified_rows = classify_urls(
        create_local_table(spark, pages, PAGE_SCHEMA), URL_RULES, seeds_df
    ).collect()
    assert {
        r.host: (r.verdict, round(r.trust, 4), round(r.distrust, 4))
        for r in classified_rows
    } == {
        "spam.net": ("block", 0, 1),
        "farm.test": ("block", 0, 0.85),
        "feeder.test": ("block", 0, 0.7225),
        "victim.test": ("allow", 0, 0),
        "good.org": ("allow", 1, 0.578),
        "reporter.test": ("allow", 0.85, 0.68),
    }


def test_scores_match_exact_pagerank_on_graph_with_hub(fine_grained, counts_every_row):
    n, damping = 60, 0.3
    edges = (
        {(0, i) for i in range(1, n)} | {(i, i * 7 % n) for i in range(1, n)} | {(5, 0)}
    )
    adjacency = np.zeros((n, n))
    for source, target in edges:
        adjacency[source, target] = source != target

    def solve_pagerank(matrix, seed):
        transitions = matrix / np.maximum(1, matrix.sum(axis=1, keepdims=True))
        return np.linalg.solve(np.eye(n) - damping * transitions.T, np.eye(n)[seed])

    links_df = create_local_table(
        fine_grained, [(str(a), str(b)) for a, b in edges], "a string, b string"
    )
    seeds_df = create_local_table(
        fine_grained, [("5", "allow", 1.0), ("7", "block", 1.0)], SEED_SCHEMA
    )
    actual = np.zeros((2, n))
    for host, *scores in compute_host_reputation(links_df, seeds_df, damping).collect():
        actual[:, int(host)] = scores
    assert actual == pytest.approx(
        np.stack([solve_pagerank(adjacency, 5), solve_pagerank(adjacency.T, 7)]),
        abs=1e-3,
    )


def test_distrust_propagates_through_large_link_farm(spark):
    farm_hosts = [f"farm{n}" for n in range(2000)]
    edges = [
        *(("owner", host) for host in farm_hosts),
        *((host, "spam") for host in farm_hosts),
    ]
    isolated_seeds = [(f"quiet{n}", "allow", 1.0) for n in range(5000)]
    seeds_df = create_local_table(
        spark, [("spam", "block", 1.0), *isolated_seeds], SEED_SCHEMA
    )
    scores_df = compute_host_reputation(
        create_local_table(spark, edges, "a string, b string"), seeds_df
    )
    owner_rows = scores_df.filter("host = 'owner'").collect()
    assert [row.distrust for row in owner_rows] == pytest.approx([0.85**2])


def test_block_rule_wins_ties_and_all_rows_are_classified(spark):
    rows = [(1, "http://a.test/", ""), (1, "http://a.test/", ""), (None, None, None)]
    pages_df = with_clashing_columns(create_local_table(spark, rows, PAGE_SCHEMA))
    classified_df = classify_urls(
        pages_df, [Rule("allow", "test", "/"), Rule("block", "test", "/")]
    )
    assert collect_sorted(classified_df, "page_id", "verdict") == [
        (None, "allow"),
        (1, "block"),
        (1, "block"),
    ]


def test_handles_empty_input_and_no_rules(spark):
    assert (
        collect_sorted(classify_urls(create_local_table(spark, [], PAGE_SCHEMA), []))
        == []
    )
