"""URL filter tests. All hosts and pages are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from clicktide.llm import url_filter
from clicktide.llm.queries import URL_RULES
from clicktide.session import settings
from tests.llm.corpus import uses_python_udf
from tests.support import row_multiset, create_df, get_physical_plan

PAGE = "page_id bigint, url string, html string"


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://WWW.Example.com/en/a?x": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "x://m.example.com/en/#/es/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://example.com?u=http://net/es/": ("example.com", "", None, None),
        "://net/fr/\nx": ("net", "/fr/\nx", "net/fr/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, None),
        "example.com/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    actual = url_filter.apply_rules(
        create_df(spark, [(1, url, None) for url in cases], PAGE), URL_RULES
    )
    assert [row[1:] for row in actual.collect()] == list(cases.values())


def test_links_are_counted_once_per_page(spark):
    html = """<A class=x HREF='HTTP://B.org/x'><a href="//b.org"><a href=https://c.org?q><a href="/local">
        <a href="http://a.org/self"><a rel="external nofollow" href="http://d.org"><img src="http://e.org">"""
    pages = [
        (1, "http://a.org", html),
        (2, "http://a.org/2", "<a " * 50_000 + html[:36]),
    ]
    pages += [(3, None, html), (4, "//", None)]
    assert row_multiset(
        url_filter.host_links(create_df(spark, pages, PAGE))
    ) == row_multiset([("a.org", "b.org", 2), ("a.org", "c.org", 1)])


def test_scores_match_exact_personalised_pagerank(spark):
    rng, damping = random.Random(1), 0.3
    links = [
        (rng.choice([0, rng.randrange(25)]), rng.randrange(30), rng.randint(1, 3))
        for _ in range(80)
    ]
    weights = np.zeros((30, 30))
    for source, target, weight in links:
        weights[source, target] += weight

    def solve_pagerank(weights, seeds):
        teleport = np.isin(np.arange(30), seeds) / len(seeds)
        out_weights = weights.sum(axis=1, keepdims=True)
        transitions = np.where(
            out_weights, weights / np.maximum(out_weights, 1), teleport
        )
        return np.linalg.solve(
            np.eye(30) - damping * transitions.T, (1 - damping) * teleport
        ) * len(seeds)

    reputation = url_filter.host_reputation(
        create_df(spark, [*links, (None, 1, 1)], "source int, target int, weight int"),
        create_df(
            spark,
            [(0, True), (1, True), (1, True), (2, False), (None, True)],
            "host int, trusted boolean",
        ),
        url_filter.PropagationConfig(damping, tolerance=1e-4, edges_per_task=4),
    )
    actual = np.zeros((30, 2))
    for row in reputation.collect():
        actual[row.host] = row.trust, row.distrust
    assert actual == pytest.approx(
        np.stack(
            [solve_pagerank(weights, [0, 1]), solve_pagerank(weights.T, [2])], axis=1
        ),
        abs=5e-4,
    )


def test_small_contributions_accumulate_after_high_fan_out(spark):
    links = [
        link
        for intermediate in range(2, 5_000)
        for link in [(0, intermediate, 1), (intermediate, 1, 1)]
    ]
    links = create_df(spark, links, "source int, target int, weight int")
    reputation = url_filter.host_reputation(
        links, create_df(spark, [(0, True)], "host int, trusted boolean")
    )
    assert reputation.where("host = 1").first().trust == pytest.approx(
        0.85**2 / (1 + 0.85 + 0.85**2)
    )


def test_propagation_shuffles_scores_but_not_edges(spark, monkeypatch):
    plans = []
    original_propagate = url_filter._pass_on

    def propagate_spy(*args):
        scores = original_propagate(*args)
        plans.append(get_physical_plan(scores))
        return scores

    monkeypatch.setattr(url_filter, "_pass_on", propagate_spy)
    links = create_df(
        spark,
        [(0, target, 1) for target in range(1, 20)],
        "source int, target int, weight int",
    )
    seeds = create_df(spark, [(0, True)], "host int, trusted boolean")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        url_filter.host_reputation(
            links, seeds, url_filter.PropagationConfig(edges_per_task=10)
        )
    shuffle_pattern = (
        r"Exchange hashpartitioning\([^)]*lane[^)]*\), ENSURE_REQUIREMENTS"
    )
    assert [len(re.findall(shuffle_pattern, plan)) for plan in plans] == [1, 1]


def test_blocks_hosts_linking_to_distrusted_hosts_unless_trust_is_higher(spark):
    def make_page(host, *targets):
        return (
            None,
            f"http://{host}/",
            "".join(f'<a href="http://{target}/">' for target in targets),
        )

    pages = [
        make_page("casino.org", "victim.org"),
        make_page("victim.org"),
        make_page("farm.org", "casino.org"),
        make_page("alone.org"),
    ]
    pages += [
        make_page("feeder.org", "farm.org"),
        make_page("good.com", "news.org"),
        make_page("news.org", "casino.org"),
    ]
    pages += [pages[0], make_page("casino.com")]
    verdicts = url_filter.filter_urls(
        create_df(spark, pages, PAGE).selectExpr("*", "1 AS host"), URL_RULES
    )
    assert verdicts.count() == 9 and not uses_python_udf(get_physical_plan(verdicts))
    blocked_hosts = sorted(
        row.host for row in verdicts.where("verdict = 'block'").collect()
    )
    assert blocked_hosts == ["casino.org", "casino.org", "farm.org", "feeder.org"]


def test_empty_input_returns_no_verdicts(spark):
    assert url_filter.filter_urls(create_df(spark, [], PAGE), URL_RULES).isEmpty()
