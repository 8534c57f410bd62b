"""Test URL rules on hand-written cases and trust propagation against the exact PageRank solution."""

from __future__ import annotations

import numpy as np
import pytest

from tallyhouse.llm import queries, urls
from tallyhouse.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    host_edges,
    classify_urls,
    propagate_trust_scores,
)
from tallyhouse.sources.tables import load_table
from tests.llm.support import (
    assert_colliding_columns_preserved,
    generate_text,
    add_colliding_columns,
)
from tests.support import assert_rows, rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
EDGES_SCHEMA = "source string, target string"


def test_longest_matching_rule_takes_precedence(table):
    cases = [
        (
            "HTTP://A.Example.ORG/es/1?x=/",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        (
            "http://example.org/en/12#top",
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
        ("http://example.org?/es/", "example.org", "", None, ALLOW),
        ("http://org/a\nb://c", "org", "/a\nb://c", "org/", ALLOW),
        ("http://É.com:80/de/", "É.com:80", "/de/", None, ALLOW),
        (
            "http://tie.net/" + "x" * 99_999,
            "tie.net",
            "/" + "x" * 99_999,
            "tie.net/",
            BLOCK,
        ),
        *[("example.org/es/", "", "", None, ALLOW)] * 2,
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    rules = [*queries.URL_RULES, Rule(ALLOW, "tie.net"), Rule(BLOCK, "tie.net")]
    pages_df = add_colliding_columns(
        table("url string, host int", [(case[0], 1) for case in cases])
    )
    result_df = classify_urls(pages_df, rules, table(EDGES_SCHEMA, []))
    assert_rows(result_df.select("url", "host", "path", "rule", "verdict"), cases)
    assert_colliding_columns_preserved(result_df.collect())


def test_builds_edges_from_links_and_republished_articles(table):
    article = f"<article>{generate_text(1, 200)}</article>"
    pages = [
        (
            1,
            "http://a/",
            "<A class=x HREF='HTTPS://B/x'> <a href=//c> <a href='/own'> http://d",
        ),
        (2, "http://a/", f'<a href="http://a/"> <a href="http://b">{article}'),
        (3, "http://mirror/", f"<nav>other</nav>{article}"),
        (None, "http://unnamed/", article),
        *[(n, f"http://e{n}/", "<article>Not found</article>") for n in (4, 5)],
        (6, None, '<a href="http://b">'),
        (7, "http://f/", None),
    ]
    edges_df = host_edges(add_colliding_columns(table(PAGES_SCHEMA, pages)))
    assert_rows(edges_df, [("a", "b"), ("a", "c"), ("mirror", "a"), ("unnamed", "a")])


def test_builds_edges_from_multiple_nested_and_unclosed_articles(table):
    first, second, third = (
        f"<article>{generate_text(n, 200)}</article>" for n in range(3)
    )
    teaser = "<article>Read on</article>"
    unclosed = f"<ARTICLE>{generate_text(3, 200)}"
    nested = f"<article>Title{teaser}{generate_text(4, 200)}</article>"
    pages = [
        (1, "http://a/", first),
        (2, "http://b/", f"{second}<hr>{third}{teaser}"),
        (3, "http://c/", nested + unclosed),
        (4, "http://digest/", f"</article>{teaser}{first}{third}<footer>"),
        (5, "http://quoting/", f"<article>{generate_text(5, 200)}{second}</article>"),
        (6, "http://nested/", f"{nested}<footer>"),
        (7, "http://unclosed/", teaser + unclosed),
        (
            8,
            "http://unrelated/",
            f"<article>Title{teaser}{generate_text(6, 200)}</article>",
        ),
    ]
    expected_edges = [
        ("digest", "a"),
        ("digest", "b"),
        ("quoting", "b"),
        ("nested", "c"),
        ("unclosed", "c"),
    ]
    assert_rows(host_edges(table(PAGES_SCHEMA, pages)), expected_edges)


@pytest.fixture(params=["in one task", "by joins"])
def either_way(request, monkeypatch):
    if request.param == "by joins":
        monkeypatch.setattr(urls, "ARCS_PER_TASK", 0)


def test_small_score_contributions_accumulate_across_many_hosts(table, either_way):
    links = [
        link for n in range(300) for link in [("hub", f"door{n}"), (f"door{n}", "bad")]
    ]
    links += [
        link for n in range(300) for link in [("good", f"fan{n}"), (f"fan{n}", "star")]
    ]
    pages_df = table(
        "url string", [(f"http://{host}/",) for host in ("bad", "good", "hub", "star")]
    )
    result_df = classify_urls(
        pages_df, [Rule(BLOCK, "bad"), Rule(ALLOW, "good")], table(EDGES_SCHEMA, links)
    )
    _, _, distrusted_row, trusted_row = sorted(result_df.collect())
    assert (distrusted_row.verdict, trusted_row.verdict) == (BLOCK, ALLOW)
    assert [distrusted_row.distrust, trusted_row.trust] == pytest.approx(
        [0.15 * 0.85**2] * 2
    )


def test_scores_match_exact_pagerank_solution(table, either_way):
    links = [(0, 1), (0, 2), (1, 2), (2, 0), (3, 2), (2, 4), (5, 3)]
    link_matrix = np.zeros((6, 6))
    link_matrix[*zip(*links)] = 1
    edges_df = table(EDGES_SCHEMA, [(str(a), str(b)) for a, b in links])
    seeds_df = table(
        "host string, trust double, distrust double", [("0", 1.0, 0.0), ("4", 0.0, 1.0)]
    )
    scores = sorted(
        rows(propagate_trust_scores(edges_df, seeds_df, damping=0.4, tolerance=1e-4))
    )
    for column_index, adjacency, seed_host in (
        (1, link_matrix, 0),
        (2, link_matrix.T, 4),
    ):
        transition_matrix = adjacency / np.maximum(
            adjacency.sum(axis=1, keepdims=True), 1
        )
        expected = np.linalg.solve(
            np.eye(6) - 0.4 * transition_matrix.T, 0.6 * np.eye(6)[seed_host]
        )
        assert [row[column_index] for row in scores] == pytest.approx(
            expected, abs=3e-4
        )


def test_hosts_linking_to_blocked_hosts_are_blocked_unless_trusted(table):
    links = [("farm", "bad"), ("feeder", "farm"), ("bad", "victim"), ("good", "news")]
    links += [("news", "bad"), ("tout", "my-casino.net")]
    hosts = {host for link in links for host in link} | {
        "stranger",
        "casinos-history.net",
    }
    pages_df = table("url string", [(f"http://{host}/",) for host in hosts])
    result_df = classify_urls(
        pages_df, [Rule(BLOCK, "bad"), Rule(ALLOW, "good")], table(EDGES_SCHEMA, links)
    )
    blocked_hosts = {row.host for row in result_df.collect() if row.verdict == BLOCK}
    assert blocked_hosts == {"bad", "farm", "feeder", "tout", "my-casino.net"}


def test_empty_input_returns_no_verdicts(table):
    pages_df = table(PAGES_SCHEMA, [])
    assert rows(classify_urls(pages_df, [], host_edges(pages_df), spam_words=[])) == []


def test_query_classifies_every_page(spark, sample_dir):
    results = queries.url_verdicts(spark, sample_dir).collect()
    assert len(results) == load_table(spark, sample_dir, "pages").count()
    assert {row.verdict for row in results if row.rule is None} == {ALLOW, BLOCK}
