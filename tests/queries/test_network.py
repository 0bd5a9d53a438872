"""Check betweenness centrality against an in-memory breadth-first search from each root."""

from hashlib import md5

import pytest

from quirelake.queries import network
from tests import brute_force
from tests.support import assert_rows, parametrize_queries, run_sql


def build_graph(data_dir, min_weight=1):
    edges = run_sql(network.COAUTHOR_EDGES_SQL, data_dir)[1]
    return brute_force.build_adjacency(edge for edge in edges if edge[2] >= min_weight)


def betweenness_normalizer(graph):
    return max((len(graph) - 1) * (len(graph) - 2), 1)


@parametrize_queries(network.betweenness_exact)
def test_betweenness_exact(result, data_dir):
    graph = build_graph(data_dir, min_weight=3)
    raw_scores = brute_force.unnormalized_betweenness(graph, graph)
    ranked = sorted(
        graph, key=lambda node: (-len(graph[node]), -round(raw_scores[node], 6), node)
    )
    expected = [
        (
            author,
            len(graph[author]),
            raw_scores[author] / betweenness_normalizer(graph),
            rank,
        )
        for rank, author in enumerate(ranked, 1)
    ]
    assert_rows(result, expected)


@pytest.mark.parametrize("max_roots", [25, 1000])
def test_betweenness_sampled(spark, data_dir, max_roots):
    graph = build_graph(data_dir)
    roots = set(
        sorted(graph, key=lambda name: md5(name.encode()).hexdigest())[:max_roots]
    )
    expected = [
        (
            author,
            author in roots,
            score * len(graph) / len(roots) / betweenness_normalizer(graph),
        )
        for author, score in brute_force.unnormalized_betweenness(graph, roots).items()
    ]
    assert_rows(network.betweenness_sampled(spark, data_dir, max_roots), expected)


@parametrize_queries(network.coauthor_network_refresh)
def test_coauthor_network_refresh(result, data_dir):
    graph = build_graph(data_dir)
    raw_scores = brute_force.unnormalized_betweenness(graph, graph)
    exact = {
        author: score / betweenness_normalizer(graph)
        for author, score in raw_scores.items()
    }
    rows = result.collect()
    degrees = [
        (node, len(neighbours), len(neighbours) / (len(graph) - 1))
        for node, neighbours in graph.items()
    ]
    assert_rows([row[:3] for row in rows], degrees)
    estimate = {row.author: row.betweenness for row in rows}
    assert estimate == pytest.approx(exact, abs=0.05)
    assert sum(estimate.values()) == pytest.approx(sum(exact.values()), rel=0.1)
    assert all(estimate[author] == 0 for author in exact if exact[author] == 0)
