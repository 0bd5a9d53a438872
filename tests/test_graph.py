"""Test co-authorship edges and betweenness centrality against reference implementations."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise, permutations, product

import pytest
from pyspark.sql import functions as F

from quirelake.operators import betweenness, coauthors
from quirelake.sources import scratch, storage
from tests import brute_force
from tests.support import assert_rows, create_df, settings

MEMBERS_SCHEMA = "paper_id string, author string"
PARAMETRIZE_JOIN_STRATEGIES = pytest.mark.parametrize(
    "max_broadcast", ["10m", "-1"], ids=["broadcast", "shuffle"]
)


def create_edge_df(spark, pairs):
    return create_df(
        spark, "source string, target string, weight bigint", [(*p, 1) for p in pairs]
    )


def compute_centrality(spark, pairs, max_broadcast="10m", **options):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": max_broadcast}):
        rows = betweenness.centrality(create_edge_df(spark, pairs), **options).collect()
    return {row.author: row.betweenness for row in rows}


def edge_weights(members):
    member_pairs = combinations(sorted(members), 2)
    return Counter(
        (src, dst)
        for (src_paper, src), (dst_paper, dst) in member_pairs
        if src_paper == dst_paper
    )


@pytest.fixture
def members(monkeypatch):
    """Return (paper, author) rows with skewed author counts, so some papers span several blocks."""
    monkeypatch.setattr(coauthors, "AUTHORS_PER_BLOCK", 4)
    sample = random.Random(1).sample
    sizes = enumerate([30, 30, 12, 1, *[2, 3, 4] * 10])
    return [
        (f"p{paper}", f"a{author}")
        for paper, n in sizes
        for author in sample(range(60), n)
    ]


@pytest.mark.parametrize("min_weight", [1, 2, 3])
def test_edges(spark, members, min_weight):
    expected = [
        (*pair, n) for pair, n in edge_weights(members).items() if n >= min_weight
    ]
    assert_rows(
        coauthors.coauthor_edges(create_df(spark, MEMBERS_SCHEMA, members), min_weight),
        expected,
    )


def test_degrees(spark, members):
    expected = Counter(author for pair in edge_weights(members) for author in pair)
    assert_rows(
        coauthors.degrees(create_df(spark, MEMBERS_SCHEMA, members)), expected.items()
    )


def test_edge_deltas_match_weight_difference(spark, members):
    existing_members = members[::2]
    incoming_df = create_df(
        spark, "paper_id string, name string", members[1::2] + members[:20]
    )
    deltas_df = coauthors.compute_edge_deltas(
        coauthors.get_affected_memberships(
            incoming_df, create_df(spark, MEMBERS_SCHEMA, existing_members)
        )
    )
    expected = edge_weights(members) - edge_weights(existing_members)
    assert_rows(deltas_df, [(*pair, n) for pair, n in expected.items()])


@PARAMETRIZE_JOIN_STRATEGIES
@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        (["ab"], {"a": 0, "b": 0}),
        (["ab", "bc"], {"a": 0, "b": 1, "c": 0}),
        (["ab", "bc", "cd", "ad"], dict.fromkeys("abcd", 1 / 6)),
        (["ab", "ac", "bc", "bd", "cd"], {"a": 0, "b": 1 / 6, "c": 1 / 6, "d": 0}),
    ],
    ids=["edge", "path", "cycle", "twins"],
)
def test_betweenness_matches_closed_form(spark, pairs, expected, max_broadcast):
    actual = compute_centrality(spark, pairs, max_broadcast)
    assert actual == pytest.approx(expected)


@PARAMETRIZE_JOIN_STRATEGIES
def test_betweenness_counts_paths_through_each_vertex(spark, max_broadcast):
    pairs = [
        *random.Random(2).sample(list(combinations("abcdefghijklmn", 2)), 26),
        "xy",
        "yz",
    ]
    graph = brute_force.build_adjacency(pairs)
    paths_by_source = {
        vertex: brute_force.shortest_paths(graph, vertex) for vertex in graph
    }
    expected = dict.fromkeys(graph, 0.0)
    for start, via, end in permutations(graph, 3):
        (distance, n_paths), (via_distance, via_n_paths) = (
            paths_by_source[start],
            paths_by_source[via],
        )
        if (
            via in distance
            and end in distance
            and distance[via] + via_distance[end] == distance[end]
        ):
            path_fraction = n_paths[via] * via_n_paths[end] / n_paths[end]
            expected[via] += path_fraction / ((len(graph) - 1) * (len(graph) - 2))
    actual = compute_centrality(spark, pairs, max_broadcast)
    assert actual == pytest.approx(expected)


def test_exact_betweenness_of_many_small_components(spark):
    center_id = F.floor(F.col("id") / 3) * 3
    endpoints_df = spark.range(150_000).filter(F.col("id") != center_id)
    edges_df = endpoints_df.select(
        center_id.cast("string"), F.col("id").cast("string"), F.lit(1)
    )
    centrality_df = betweenness.centrality(edges_df.toDF("source", "target", "weight"))
    counts_df = centrality_df.groupBy("degree", "path_share").count()
    assert_rows(counts_df, [(1, 0.0, 100_000), (2, 2.0, 50_000)])


def test_sampled_betweenness_is_independent_of_sweep_size(spark, monkeypatch):
    pairs = random.Random(3).sample(list(combinations(map(str, range(200)), 2)), 2000)
    single_sweep_scores = compute_centrality(spark, pairs, max_roots=150)
    monkeypatch.setattr(betweenness, "ROWS_PER_SWEEP", 12_000)
    assert compute_centrality(spark, pairs, max_roots=150) == pytest.approx(
        single_sweep_scores
    )


@pytest.fixture
def written(monkeypatch):
    """Record the row count of each intermediate table, keyed by path."""
    row_counts = {}
    original_write = scratch.write_counted

    def write_and_record(df, path):
        row_counts[path] = original_write(df, path)
        return row_counts[path]

    monkeypatch.setattr(scratch, "write_counted", write_and_record)
    return row_counts


def exact_betweenness(pairs):
    graph = brute_force.build_adjacency(pairs)
    n_pairs = (len(graph) - 1) * (len(graph) - 2)
    return {
        vertex: score / n_pairs
        for vertex, score in brute_force.unnormalized_betweenness(graph, graph).items()
    }


def test_bfs_does_not_materialize_a_row_per_root_vertex_pair(spark, written):
    pairs = random.Random(4).sample(list(combinations(map(str, range(300)), 2)), 1500)
    assert compute_centrality(spark, pairs) == pytest.approx(
        exact_betweenness(pairs), rel=1e-9
    )
    assert sum(written.values()) < 300 * 300 / 10


def test_betweenness_is_exact_across_blocks_with_twin_vertices_and_large_path_counts(
    spark, monkeypatch
):
    monkeypatch.setattr(betweenness, "ARCS_PER_BLOCK", 1000)
    monkeypatch.setattr(betweenness, "MIN_ARCS_PER_BLOCK", 1000)
    # More than 2**32 shortest paths lead from the first layer to the last.
    layer_edges = product(range(9), range(20), range(20))
    pairs = [
        (f"{layer}/{src}", f"{layer + 1}/{dst}") for layer, src, dst in layer_edges
    ]
    pairs = random.Random(5).sample(pairs, 3400)
    pairs += [*combinations(["0/0", "x", "y", "z"], 2), "wx", "wy", "wz", "pq"]
    assert compute_centrality(spark, pairs, "-1") == pytest.approx(
        exact_betweenness(pairs), rel=1e-9
    )


def test_bfs_cleans_up_intermediate_tables_and_shuffle_files(spark, written):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_disk_artifacts():
        shuffles = re.findall(r"shuffle_\d+", disk_manager.getAllFiles().mkString(" "))
        return {*shuffles, *(path for path in written if storage.exists(spark, path))}

    # Forward and backward passes over 11 levels take over 20 steps, each with a table and a shuffle.
    before = list_disk_artifacts()
    compute_centrality(spark, pairwise("abcdefghijkl"))
    remaining = list_disk_artifacts() - before
    assert len(written) > 22
    assert len(remaining & written.keys()) <= 7
    assert len(remaining - written.keys()) < 20
