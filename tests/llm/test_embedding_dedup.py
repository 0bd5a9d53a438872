"""Compare cell-based embedding deduplication with brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from quirelake.llm import kmeans, queries
from quirelake.llm.embedding_dedup import find_embedding_duplicates
from tests.llm import corpus
from tests.support import assert_rows, create_df, read_table_rows

SCHEMA = "vec_id bigint, embedding array<double>, label int, cell string, digest int, first int"
INVALID_VECTORS = [
    None,
    [],
    [0.0] * 16,
    [None, *[1.0] * 15],
    [math.nan] * 16,
    [math.inf] * 16,
]


def generate_clustered_vectors(n_vectors, n_dims, n_clusters):
    """Generate clusters with cosine similarities near the threshold; one has a third of the rows."""
    rng = np.random.default_rng(0)
    cluster_ids = np.where(
        np.arange(n_vectors) % 3, rng.integers(n_clusters, size=n_vectors), 0
    )
    noise = rng.normal(size=(n_vectors, n_dims)) * rng.choice(
        [0, 0.1, 0.3], (n_vectors, 1)
    )
    vectors = rng.normal(size=(n_clusters, n_dims))[cluster_ids] + noise
    return [(n, vector, n % 2) for n, vector in enumerate(vectors.tolist())]


def expected_components(rows):
    groups, edges = {}, []
    for vec_id, vector, label in rows:
        if (
            None not in (vec_id, label, *(vector or [None]))
            and 0 < math.hypot(*vector) < math.inf
        ):
            unit_vector = np.array(vector) / math.hypot(*vector)
            groups.setdefault((label, len(vector)), {})[vec_id] = unit_vector
    for group in groups.values():
        ids = np.array(list(group))
        matrix = np.array(list(group.values()))
        edges += ids[np.argwhere(np.triu(matrix @ matrix.T >= 0.93, 1))].tolist()
    component = corpus.connected_components((row[0] for row in rows), edges)
    degree = dict(
        zip(*(part.tolist() for part in np.unique(edges, return_counts=True)))
    )
    return [(n, degree.get(n, 0), component[n], component[n] == n) for n, *_ in rows]


def test_infinite_reach_is_exact_with_edge_cases_and_small_chunks(spark):
    rows = generate_clustered_vectors(500, 16, 40)
    rows += [(1000 + n, vector, 0) for n, vector in enumerate(INVALID_VECTORS * 2)]
    rows += [
        (2000 + n, [scale, 2 * scale], 0)
        for n, scale in enumerate([1e-200, 1e200, -1.0])
    ]
    rows += [
        rows[0],
        (None, rows[0][1], 0),
        (3000, rows[0][1], None),
        (3001, rows[0][1], None),
    ]
    actual = find_embedding_duplicates(
        create_df(spark, SCHEMA, rows), reach=math.inf, chunk_rows=20
    )
    assert_rows(actual, expected_components(rows))


def test_default_reach_has_high_recall_and_no_false_positives(spark):
    rows = [row for row in generate_clustered_vectors(4500, 64, 600) if row[0] % 3]
    actual = sorted(find_embedding_duplicates(create_df(spark, SCHEMA, rows)).collect())
    n_found, n_true = (
        np.array([row[1] for row in side])
        for side in (actual, expected_components(rows))
    )
    assert (n_found <= n_true).all() and n_found.sum() >= 0.995 * n_true.sum() > 3000


def test_centroids_are_normalized_cluster_means(spark):
    rows = [
        ([x, y], n / 10)
        for n, (x, y) in enumerate([(9, 1), (-1, 5), (0.9, -0.1), (3, 15.0)])
    ]
    sample_df = create_df(spark, "embedding array<double>, draw double", rows)
    assert kmeans.spherical_kmeans(sample_df, 2, 1, 0.9) == pytest.approx(np.eye(2))


def test_empty_input(spark):
    assert find_embedding_duplicates(create_df(spark, SCHEMA, [])).isEmpty()


def test_embedding_near_duplicates_query(spark, small_dir):
    rows = [tuple(row.values()) for row in read_table_rows(small_dir, "embeddings")]
    assert_rows(
        queries.embedding_near_duplicates(spark, small_dir), expected_components(rows)
    )
