from __future__ import annotations

import numpy as np
import pytest

from tests.comparison import sample_dir
from tests.llm.corpora import (
    collect_by_id,
    get_physical_plan,
    read_sample_rows,
    with_conflicting_columns,
)
from visitmart.llm.queries import URL_RULES, url_verdicts
from visitmart.llm.runtime import held_by_key
from visitmart.llm.urls import (
    ADJACENCY_KEY,
    UrlRule,
    compute_host_scores,
    classify_urls,
    propagate_mass,
    build_adjacency_lists,
)
from visitmart.operators.frames import create_small_df

PAGES_SCHEMA = "page_id bigint, url string, html string"
SEEDS_SCHEMA = "host string, trust double, distrust double"


def make_html_with_links(*hosts: str) -> str:
    return "".join(
        f'<p><a class="x" href="https://{host}/page">here</a></p>' for host in hosts
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://A.Example.NET/en/X?q=/de/#top": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "x://net/": ("net", "/", "net/", "block"),
        "http://bare.net?x=/": ("bare.net", "", None, "allow"),
        "http://example.com/de/1": ("example.com", "/de/1", "example.com/de/", "block"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "http://É.org/fr/a\nb://c": ("É.org", "/fr/a\nb://c", "org/fr/", "allow"),
        "file:///de/": ("", "/de/", None, "allow"),
        "example.net/x": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = with_conflicting_columns(
        create_small_df(
            spark, [(n, url, None) for n, url in enumerate(cases)], PAGES_SCHEMA
        )
    )
    actual = collect_by_id(classify_urls(pages_df, URL_RULES), "page_id")
    assert [tuple(actual[page_id])[1:5] for page_id in range(len(cases))] == list(
        cases.values()
    )


def test_trust_propagates_forward_and_distrust_backward(large_scale):
    ignored_links_html = f"<!-- {make_html_with_links('spam.test')} --><script>{make_html_with_links('spam.test')}</script><img src='http://spam.test/'>"
    html_by_host = {
        "spam.test": make_html_with_links("victim.test"),
        "farm.test": "x" * 500_000 + "<A HREF=//SPAM.test>",
        "feeder.test": make_html_with_links("farm.test", "farm.test", "feeder.test"),
        "good.test": make_html_with_links("vouched.test"),
        "vouched.test": make_html_with_links("spam.test"),
        "victim.test": ignored_links_html,
        "listed.test": "",
    }
    rows = [(None, f"http://{host}/", html) for host, html in html_by_host.items()]
    rules = [
        UrlRule("block", "spam.test"),
        UrlRule("allow", "spam.test"),
        UrlRule("allow", "good.test"),
    ]
    seeds_df = create_small_df(
        large_scale, [("listed.test", None, 1.0), (None, 1.0, 1.0)], SEEDS_SCHEMA
    )
    classified_rows = classify_urls(
        create_small_df(large_scale, rows * 2, PAGES_SCHEMA), rules, seeds_df
    ).collect()
    assert len(classified_rows) == 2 * len(rows)
    assert {
        row.host: (row.verdict, row.trust, row.distrust) for row in classified_rows
    } == {
        "spam.test": ("block", pytest.approx(0.85**2), 1),
        "farm.test": ("block", 0, pytest.approx(0.85 / 2)),
        "feeder.test": ("block", 0, pytest.approx(0.85**2 / 2)),
        "good.test": ("allow", 1, pytest.approx(0.85**2 / 2)),
        "vouched.test": ("allow", pytest.approx(0.85), pytest.approx(0.85 / 2)),
        "victim.test": ("allow", pytest.approx(0.85**3), 0),
        "listed.test": ("block", 0, 1),
    }


def test_scores_match_exact_pagerank_on_cyclic_graph_with_hub(spark):
    rng, num_hosts = np.random.default_rng(0), 60
    adjacency = rng.random((num_hosts, num_hosts)) < 0.04
    adjacency[:, 0] = True
    np.fill_diagonal(adjacency, False)
    seed_weights = (rng.random((num_hosts, 2)) < 0.1).astype(float)
    links_df = create_small_df(
        spark,
        [(str(src), str(dst)) for src, dst in np.argwhere(adjacency)],
        "host string, target string",
    )
    seeds_df = create_small_df(
        spark,
        [(str(host), *pair) for host, pair in enumerate(seed_weights.tolist())],
        SEEDS_SCHEMA,
    )
    actual = np.zeros((num_hosts, 2))
    for host, *scores in compute_host_scores(
        links_df, seeds_df, damping=0.4, tolerance=1e-3
    ).collect():
        actual[int(host)] = scores
    for direction, edges in enumerate((adjacency, adjacency.T)):
        transition_matrix = edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(num_hosts) - 0.4 * transition_matrix.T, seed_weights[:, direction]
        )
        assert actual[:, direction] == pytest.approx(expected, abs=2e-3)


def test_propagation_splits_hub_without_shuffling_adjacency_lists(large_scale):
    edges_df = large_scale.range(5000).selectExpr(
        "true AS is_trust", "'hub0' AS host", "string(id) AS receiver"
    )
    frontier_df = large_scale.range(1).selectExpr(
        "id = 0 AS is_trust", "'hub' || id AS host", "5000L AS degree", "1D AS mass"
    )
    with held_by_key(
        build_adjacency_lists(edges_df, frontier_df.drop("mass")), ADJACENCY_KEY
    ) as adjacency_df:
        propagated_df = propagate_mass(frontier_df, adjacency_df, damping=0.5)
        assert get_physical_plan(propagated_df).count("ENSURE_REQUIREMENTS") == 1
        assert sorted((int(row.host), row.mass) for row in propagated_df.collect()) == [
            (n, 1e-4) for n in range(5000)
        ]
        assert max(len(row.receivers) for row in adjacency_df.collect()) < 400


def test_classifies_every_sample_page(spark):
    verdicts = collect_by_id(url_verdicts(spark, sample_dir("sf0.01")), "page_id")
    pages = read_sample_rows("pages", "sf0.01")
    assert len(verdicts) == len(pages)
    assert all(
        f"://{verdicts[page['page_id']].host}{verdicts[page['page_id']].path}"
        in page["url"]
        for page in pages
    )
    assert {row.rule for row in verdicts.values()} == {
        None,
        *(rule.host + rule.path for rule in URL_RULES),
    }


def test_empty_pages_and_rules_return_no_rows(spark):
    assert classify_urls(create_small_df(spark, [], PAGES_SCHEMA), []).collect() == []
