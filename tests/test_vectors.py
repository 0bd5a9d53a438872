"""Tests for SVD, k-means, nearest neighbours, sampling and embeddings, with NumPy as a reference."""

import sys
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.errors import PythonException
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from quirelake.operators import clustering, embedding, neighbours, svd
from quirelake.operators.paper_search import with_similar_papers
from quirelake.operators.sampling import with_sample_flag
from quirelake.operators.vector_index import VectorIndex
from tests.support import assert_embeddings, assert_rows, create_df, settings

SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}


def create_vector_df(spark, id_column, matrix):
    return create_df(
        spark, f"{id_column} int, vector array<double>", enumerate(matrix.tolist())
    )


def create_feature_df(spark, matrix):
    features = array_to_vector(F.col("vector")).alias("features")
    return create_vector_df(spark, "id", matrix).select("id", features)


def generate_clusters(n_clusters, n_points, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(n_clusters, 16))
    labels = np.arange(n_points) % n_clusters
    return centres[labels] + rng.normal(scale=0.05, size=(n_points, 16)), labels


def test_svd_finds_top_components(spark):
    rng = np.random.default_rng(0)
    nonzero_mask = rng.random((150, 300)) < 0.3
    matrix = nonzero_mask * rng.normal(size=nonzero_mask.shape) * 0.9 ** np.arange(300)
    features_df = create_feature_df(spark, matrix)
    with settings(spark, SMALL_ARROW_BATCH_CONF):
        components = svd.fit_components(
            features_df, 300, n_components=5, tolerance=1e-4
        )
        rows = sorted(svd.project(features_df, components).collect())
    projected = np.array([row.vector for row in rows])
    assert components @ components.T == pytest.approx(np.eye(5), abs=1e-7)
    assert projected == pytest.approx(matrix @ components.T)
    singular_values = np.linalg.svd(matrix, compute_uv=False)[:5]
    assert np.linalg.norm(projected, axis=0) == pytest.approx(singular_values, rel=1e-3)


def test_svd_raises_when_not_converged(spark):
    features_df = create_feature_df(
        spark, np.random.default_rng(0).normal(size=(100, 200))
    )
    with pytest.raises(np.linalg.LinAlgError, match="2 passes"):
        svd.fit_components(
            features_df, 200, n_components=5, tolerance=1e-6, max_passes=2
        )


def test_similar_papers_are_ranked_by_rounded_cosine_similarity(spark):
    cosines = {"a": 0.8999994, "b": 0.9000006, "hit": 1.0}
    rows = [
        (paper_id, [cosine, (1 - cosine**2) ** 0.5])
        for paper_id, cosine in cosines.items()
    ]
    vectors = create_df(spark, "paper_id string, vector array<double>", rows)
    hit = with_similar_papers(
        create_df(spark, "paper_id string", [("hit",)]), vectors
    ).first()
    assert hit.similar_ids == ["b", "a"]
    assert hit.similar_scores == pytest.approx([0.9500003, 0.9499997], abs=1e-9)


def test_svd_pads_missing_components_with_zeros(spark):
    matrix = np.array([[3.0, 0, 0, 0], [6, 0, 0, 0], [0, 0, -2, 0], [0, 0, 0, 0]])
    components = svd.fit_components(create_feature_df(spark, matrix), 4, n_components=3)
    assert components == pytest.approx(
        np.array([[1, 0, 0, 0], [0, 0, 1, 0], [0] * 4]), abs=1e-6
    )


def test_kmeans_recovers_synthetic_clusters(spark):
    matrix, true_labels = generate_clusters(4, 200)
    points = create_vector_df(spark, "id", matrix)
    centroids = clustering.fit_centroids(points, k=4)
    rows = sorted(clustering.with_nearest_centroid(points, centroids).collect())
    distances = np.linalg.norm(matrix[:, None] - centroids, axis=2)
    assert [row.cluster for row in rows] == distances.argmin(axis=1).tolist()
    assert [row.distance for row in rows] == pytest.approx(distances.min(axis=1))
    assert (
        len({(row.cluster, true_labels[row.id]) for row in rows}) == len(centroids) == 4
    )


def test_kmeans_accepts_fewer_distinct_points_than_clusters(spark):
    points = create_vector_df(spark, "id", np.tile(np.eye(3) + 1, (10, 1)))
    assert len(clustering.fit_centroids(points, k=20)) == 3


def test_cluster_reassignment_matches_with_and_without_broadcast(spark):
    points = create_vector_df(spark, "id", generate_clusters(5, 80)[0])
    stale_assignments = points.withColumn(
        "cluster", F.when(F.col("id") % 9 > 0, F.col("id") % 10 * 3)
    )
    without_broadcast = clustering.reassign_clusters(
        stale_assignments, "id", max_broadcast=0
    )
    assert_rows(
        without_broadcast, clustering.reassign_clusters(stale_assignments, "id")
    )


@pytest.mark.parametrize("max_vectors", [1000, 12], ids=["broadcast", "tiles"])
@pytest.mark.parametrize("n_cells", [1, 3])
def test_nearest_neighbours_are_exact_with_duplicate_vectors(
    spark, max_vectors, n_cells
):
    rng = np.random.default_rng(1)
    item_vectors = rng.normal(size=(120, 8))
    item_vectors[40:80] = item_vectors[0]
    query_vectors = np.vstack([item_vectors[:5], rng.normal(size=(15, 8))])
    scores = neighbours.cosine_score(query_vectors, item_vectors)
    expected = []
    for query_id, row in enumerate(scores):
        ranked_ids = np.argsort(-row.round(6), kind="stable").tolist()
        top_ids = [
            item_id for item_id in ranked_ids if item_id % n_cells == query_id % n_cells
        ][:7]
        expected += [
            (query_id, rank, item_id, float(row[item_id]))
            for rank, item_id in enumerate(top_ids, 1)
        ]

    queries = create_vector_df(spark, "query_id", query_vectors * 1e200)
    items = create_vector_df(spark, "item_id", item_vectors * 1e-200).repartition(3)
    queries, items = (df.withColumn("cell", df[0] % n_cells) for df in (queries, items))
    with settings(spark, SMALL_ARROW_BATCH_CONF):
        assert_rows(
            neighbours.find_nearest_neighbours(
                queries, items, 7, max_vectors=max_vectors
            ),
            expected,
        )


def held_out_recall(spark, matrix, calibration_vectors):
    """Hold out the first 50 vectors as queries, index the rest and return (index, recall@10)."""
    queries = create_vector_df(spark, "query_id", matrix[:50])
    items = create_vector_df(spark, "item_id", matrix[50:])
    index = VectorIndex.build(items).calibrated(
        create_vector_df(spark, "query_id", calibration_vectors), 10, 0.97
    )
    approximate = index.search(queries, 10)
    exact = neighbours.find_nearest_neighbours(queries, items, 10)
    return index, approximate.join(exact, ["query_id", "item_id"]).count() / 500


def test_vector_index_finds_clustered_neighbours_in_few_cells(spark):
    index, recall = held_out_recall(
        spark, *np.split(generate_clusters(30, 2750)[0], [2550])
    )
    assert len(index.centroids) == 50 and index.sizes.sum() == 2500
    assert recall >= 0.95 and index.n_candidates <= 400


def test_vector_index_scans_more_candidates_for_unclustered_data(spark):
    matrix = np.random.default_rng(0).normal(size=(2750, 32))
    index, recall = held_out_recall(spark, *np.split(matrix, [2550]))
    assert recall >= 0.9 and 400 < index.n_candidates < 2500


def test_sample_is_capped_and_independent_of_partitioning(spark):
    def sample_ids(n_partitions, **options):
        flagged = with_sample_flag(
            spark.range(100_000).repartition(n_partitions), "id", **options
        )
        return {row.id for row in flagged.filter("sampled").collect()}

    baseline_ids = sample_ids(1)
    capped_ids = sample_ids(3, cap=50)
    assert len(baseline_ids) == pytest.approx(1000, abs=150)
    assert baseline_ids == sample_ids(5) != sample_ids(1, seed=7)
    assert len(capped_ids) == 50 and capped_ids < baseline_ids


def test_each_distinct_text_is_encoded_once(spark):
    n_encoded = spark.sparkContext.accumulator(0)

    def encode(texts):
        n_encoded.add(len(texts))
        return np.array([[len(text), 4.0] for text in texts])

    pairs = [("abc", " abc\n"), ("\u3000", None), ("x", "abc")]
    df = create_df(spark, "a string, b string", pairs * 20)
    embedded = embedding.with_embeddings(
        df, {"a": "of_a", "b": "of_b"}, encode
    ).collect()
    assert_embeddings(
        (row[column], row[f"of_{column}"]) for row in embedded for column in "ab"
    )
    assert n_encoded.value == 2 and len(embedded) == 60


def test_zero_embedding_raises(spark):
    df = create_df(spark, "text string", [("a",)])
    with pytest.raises(PythonException, match="zero or non-finite"):
        embedding.with_embeddings(
            df, {"text": "vector"}, lambda texts: np.zeros((len(texts), 2))
        )


def test_pretrained_encoder_pickles_without_model_and_loads_it_once(monkeypatch):
    mock_module = Mock()
    monkeypatch.setitem(sys.modules, "sentence_transformers", mock_module)
    encoder = cloudpickle.loads(cloudpickle.dumps(embedding.PretrainedEncoder("small")))
    encoder(["a"])
    encoder(["b"])
    mock_module.SentenceTransformer.assert_called_once_with("small")
    mock_module.SentenceTransformer().encode.assert_called_with(["b"])


def test_hashing_encoder_is_batch_invariant_and_reflects_lexical_similarity():
    texts = ["solar output report", "solar output reports", "太陽能報告"]
    encoder = embedding.HashingEncoder()
    assert np.array_equal(
        encoder(texts), np.vstack([encoder([text]) for text in texts])
    )
    _, similar_score, unrelated_score = neighbours.cosine_score(
        encoder(texts[:1]), encoder(texts)
    )[0]
    assert similar_score > 0.9 and unrelated_score < 0.7
