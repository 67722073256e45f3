"""URL filter tests. All URLs and pages are synthetic."""

import numpy as np
import pytest

from tests.llm.support import write_corpus, table
from tests.support import values
from tillhouse.llm.link_graph import PropagationConfig, propagate_trust
from tillhouse.llm.queries import url_verdicts
from tillhouse.llm.url_filter import ALLOW, BLOCK, Rule, classify_pages

FAST_PROPAGATION = PropagationConfig(damping=0.6, tolerance=0.1)


def test_longest_matching_rule_takes_precedence(spark, tmp_path):
    cases = {
        "http://A.Example.NET/en/x?q=/de/": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "x://net/#/en/": ("net", "/", "net/", BLOCK),
        "http://a.org/fr/://b.net/": ("a.org", "/fr/://b.net/", "org/fr/", ALLOW),
        "http://example.com/de/"
        + "x"
        * 99_999: ("example.com", "/de/" + "x" * 99_999, "example.com/de/", BLOCK),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, ALLOW),
        "http://ÉNET?x/": ("Énet", "", None, ALLOW),
        "example.net/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    verdicts_df = url_verdicts(spark, write_corpus(tmp_path, pages=enumerate(cases)))
    assert values(verdicts_df, "page_id", "host", "path", "rule", "verdict") == [
        (page_id, *expected) for page_id, expected in enumerate(cases.values())
    ]


def test_hosts_without_matching_rule_are_classified_by_link_graph(spark):
    html_by_host = {
        "good.test": '<a href="https://news.test/a">',
        "good2.test": "<A class=x HREF=//NEWS.test>",
        "news.test": '<a href="http://bad2.test/">reported on</a>',
        "farm.test": "<p>" * 100_000 + "<a href='http://bad.test'>",
        "feeder.test": '<a href="http://farm.test/"><a href="http://victim.test/">',
        "victim.test": '<a href="/bad.test"><img src="http://bad.test/x">',
        "shop.farm2.test": '<a href="http://bad3.test/">',
        "farm2.test": None,
    }
    rules = [Rule(ALLOW, "good.test"), Rule(ALLOW, "good2.test")]
    rules += [Rule(BLOCK, host) for host in ("bad.test", "bad2.test", "bad3.test")]
    rows = [(None, f"http://{host}/", html) for host, html in html_by_host.items()] * 2
    verdicts_df = classify_pages(
        table(spark, "pages", rows), rules, propagation=FAST_PROPAGATION
    )
    blocked_hosts = ["farm.test", "farm2.test", "feeder.test", "shop.farm2.test"]
    assert values(verdicts_df, "host", "verdict") == sorted(
        [(host, BLOCK if host in blocked_hosts else ALLOW) for host in html_by_host] * 2
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_scores_match_exact_pagerank_when_hubs_are_split(spark, draw):
    hosts = range(30)
    edges = {(draw.choice(hosts), draw.choice(hosts)) for _ in range(50)}
    edges |= {(0, host) for host in hosts} | {(host, 1) for host in hosts}
    scores_df = propagate_trust(
        spark.createDataFrame([*edges, *edges, (2, None)], "source int, target int"),
        spark.createDataFrame(
            [(0, 1.0, None), (0, 0.5, -1.0), (1, 0.0, 1.0), (None, 1.0, 1.0)],
            "host int, trust double, distrust double",
        ),
        PropagationConfig(damping=0.5, tolerance=1e-3, edges_per_task=4),
    )

    adjacency = np.array(
        [[(a, b) in edges and a != b for b in hosts] for a in hosts], float
    )
    actual = np.array(values(scores_df, "host", "trust", "distrust"))
    for column, matrix, seed_host in ((1, adjacency, 0), (2, adjacency.T, 1)):
        damped_transition = 0.5 * matrix / matrix.sum(axis=1, keepdims=True).clip(1)
        expected = np.linalg.solve(
            np.eye(30) - damped_transition.T, np.eye(30)[seed_host]
        )
        assert np.abs(actual[:, column] - expected).sum() < 4e-3


def test_handles_empty_pages_or_rules(spark):
    assert classify_pages(table(spark, "pages", []), [Rule(BLOCK, "net")]).count() == 0
    assert values(
        classify_pages(table(spark, "pages", [(1, "a://b/")]), []), "verdict"
    ) == [ALLOW]
