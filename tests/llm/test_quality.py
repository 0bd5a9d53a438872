"""Tests for the quality classifier's FTRL updates, held-out accuracy and edge cases."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from quirelake.llm import quality, queries
from tests.llm import corpus
from tests.support import assert_rows, create_df, read_table_rows

LABELS_SCHEMA = "doc_id bigint, label int"
SMALL_FEATURES = quality.Features(hash_bits=14)


def test_ftrl_update_matches_published_formulas():
    ftrl = quality.Ftrl(alpha=0.5, beta=1, l1=0.1, l2=2)
    state = np.zeros((2, 3))
    ftrl.update(state, np.array([0, 2]), np.array([1.0, 0.1]), 1)
    assert state == pytest.approx(np.array([[-0.5, 0, -0.05], [0.25, 0, 0.0025]]))
    assert ftrl.weights(*state) == pytest.approx([0.4 / 5, 0, 0])
    ftrl.update(state, np.array([0]), np.array([1.0]), 0)
    gradient = 1 / (1 + np.exp(-0.08))
    sigma = (np.hypot(0.5, gradient) - 0.5) / 0.5
    assert state[:, 0] == pytest.approx(
        [-0.5 + gradient - sigma * 0.08, 0.25 + gradient**2]
    )


def test_score_is_sigmoid_of_weighted_full_text_features(spark):
    weights = (
        np.random.default_rng(0)
        .normal(size=2**SMALL_FEATURES.hash_bits)
        .astype(np.float32)
    )
    rows = corpus.generate_ragged_corpus()
    vectors = SMALL_FEATURES.vectors(pa.array([text for _, text in rows]))
    expected = [
        1 / (1 + np.exp(-weights[indices] @ values)) for indices, values in vectors
    ]
    actual = corpus.documents(spark, rows).select(
        quality.QualityModel(SMALL_FEATURES, weights).score("text")
    )
    assert [score for (score,) in actual.collect()] == pytest.approx(expected, abs=1e-4)


def test_detects_spam_with_unseen_words_regardless_of_partitioning(spark):
    # Each synthetic spam document is a single repeated word.
    rng = random.Random(0)
    rows = [
        (n, corpus.generate_text(rng, 50) if n % 4 else f"spam{n} " * 50)
        for n in range(400)
    ]
    docs_df = corpus.documents(spark, rows + corpus.EDGE_CASE_ROWS)
    edge_case_labels = [(None, 1), (-5, 1), (-4, None), (9000, 7), (123_456, 0), (1, 1)]
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(n, min(n % 4, 1)) for n in range(300)] + edge_case_labels,
    )
    model_a, model_b = (
        quality.train(
            docs_df.repartition(n),
            labels_df,
            250,
            features=SMALL_FEATURES,
            shard_bytes=30_000,
        )
        for n in (1, 3)
    )
    assert model_a.weights == pytest.approx(model_b.weights, abs=1e-5)
    scores = model_a.probabilities(pa.array([text for _, text in rows[300:]]))
    assert (scores >= queries.MIN_QUALITY).tolist() == [
        n % 4 > 0 for n in range(300, 400)
    ]


@pytest.mark.parametrize(
    "rows", [corpus.EDGE_CASE_ROWS, []], ids=["no labels", "no documents"]
)
def test_scores_are_one_half_without_training_examples(spark, rows):
    docs_df = corpus.documents(spark, rows)
    model = quality.train(
        docs_df, create_df(spark, LABELS_SCHEMA, []), rounds=1, features=SMALL_FEATURES
    )
    assert_rows(docs_df.select(model.score("text")), [(0.5,)] * len(rows))


def test_query_is_accurate_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(data_dir, "labels")
    }
    rows = queries.quality_scores(spark, data_dir).collect()
    assert len(rows) == len(corpus.read_documents(data_dir))
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) >= 0.95
    )
    assert {labels[row.doc_id] for row in held_out_rows} == {0, 1}


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    docs_df = corpus.documents(spark, [(n, "some text") for n in range(50)])
    held_out_df = docs_df.filter(queries.held_out()).selectExpr(
        "doc_id", "0 AS quality"
    )
    held_out_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert not queries.train_quality_model(spark, docs_df, str(tmp_path)).weights.any()
