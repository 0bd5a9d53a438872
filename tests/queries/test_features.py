"""Check text features against a brute-force reference and fitted models against quality bounds."""

import json
from collections import Counter
from datetime import date

import numpy as np
import pytest

from quirelake.queries import features, lakehouse
from tests import brute_force
from tests.support import (
    assert_embeddings,
    assert_rows,
    parametrize_queries,
    run_sql,
    read_table_rows,
)


def silver_papers_with_abstract(data_dir):
    columns, rows = run_sql(lakehouse.BRONZE_TO_SILVER_SQL, data_dir)
    papers = (dict(zip(dict(columns), row)) for row in rows)
    return {
        paper["paper_id"]: paper for paper in papers if paper["abstract"] is not None
    }


def assert_good_projection(vectors, papers):
    assert vectors.keys() == papers.keys()
    matrix = np.array(list(vectors.values())).reshape(len(papers), 100)
    energy = (matrix**2).sum(axis=0)
    max_energy = brute_force.top_k_spectral_energy(
        brute_force.scaled_weights(papers, papers), 100
    )
    assert 0.85 * max_energy <= energy.sum() <= max_energy * (1 + 1e-9)
    assert (np.diff(energy) <= 1e-9 * energy[0]).all()
    vectors_by_features = {}
    for paper_id, counts in brute_force.bucket_counts(papers).items():
        vector = vectors[paper_id]
        assert (
            vectors_by_features.setdefault(frozenset(counts.items()), vector) == vector
        )
        assert counts or not any(vector)


@parametrize_queries(features.paper_tokens)
def test_paper_tokens(result, data_dir):
    expected = []
    for paper_id, paper in brute_force.read_papers_with_text(data_dir).items():
        tokens = [
            token for token in brute_force.tokens(paper) if token not in ("comp", "set")
        ]
        expected.append((paper_id, tokens, len(brute_force.words(paper)) - len(tokens)))
    assert_rows(result, expected)


@parametrize_queries(features.hashed_tfidf)
def test_hashed_tfidf(result, data_dir):
    counts = brute_force.bucket_counts(brute_force.read_papers_with_text(data_dir))
    idf = brute_force.idf(counts)
    expected = [
        (key, b, tf, tf * idf[b]) for key in counts for b, tf in counts[key].items()
    ]
    assert_rows(result, expected)


@parametrize_queries(features.paper_top_terms)
def test_paper_top_terms(result, data_dir):
    papers = brute_force.read_papers_with_text(data_dir)
    counts = {
        paper_id: Counter(brute_force.tokens(paper))
        for paper_id, paper in papers.items()
    }
    idf, expected = brute_force.idf(counts), []
    for paper_id, terms in counts.items():
        term_weights = [(term, tf * idf[term]) for term, tf in terms.items()]
        term_weights.sort(key=lambda pair: (-round(pair[1], 6), pair[0]))
        expected += [
            (paper_id, rank, *pair) for rank, pair in enumerate(term_weights[:5], 1)
        ]
    assert_rows(result, expected)


@parametrize_queries(features.score_new_papers)
def test_score_new_papers(result, data_dir):
    papers = brute_force.read_papers_with_text(data_dir)
    training = {
        k: p
        for k, p in papers.items()
        if (p["published"] or date.max) < date(2025, 7, 1)
    }
    unseen = {
        paper_id: paper
        for paper_id, paper in papers.items()
        if paper_id not in training
    }
    expected = brute_force.scaled_weights(training, unseen)
    assert_rows(result, expected)


@parametrize_queries(lakehouse.silver_to_gold)
def test_silver_to_gold(result, data_dir):
    papers = silver_papers_with_abstract(data_dir)
    expected = brute_force.scaled_weights(papers, papers)
    assert_rows(result, expected)


@parametrize_queries(features.training_sample)
def test_training_sample(result, data_dir):
    rows = result.collect()
    assert sorted(row.paper_id for row in rows) == sorted(
        brute_force.read_papers_with_text(data_dir)
    )
    tolerance = 5 * (0.0099 * len(rows)) ** 0.5 + 1
    assert sum(row.sampled for row in rows) == pytest.approx(
        0.01 * len(rows), abs=tolerance
    )


@parametrize_queries(features.truncated_svd)
def test_truncated_svd(result, data_dir):
    vectors = dict(result.collect())
    assert_good_projection(vectors, brute_force.read_papers_with_text(data_dir))


@parametrize_queries(lakehouse.cluster_and_publish)
def test_cluster_and_publish(result, data_dir):
    papers = silver_papers_with_abstract(data_dir)
    documents = result.collect()
    assert_good_projection({row.paper_id: row.vector for row in documents}, papers)
    for row in documents:
        paper = papers[row.paper_id]
        if paper["categories"] is not None:
            labels = (
                lakehouse.CATEGORY_LABELS.get(c, c) for c in paper["categories"].split()
            )
            paper["categories"] = "/".join(labels)
        assert all(row[name] == paper[name] for name in paper if name in row)
    if documents:
        points, clusters = (
            np.array([row[index] for row in documents]) for index in (-1, -2)
        )
        best_sum_of_squares = brute_force.best_kmeans_sum_of_squares(points, 20)
        assert set(clusters) <= set(range(20))
        assert (
            brute_force.between_cluster_sum_of_squares(points, clusters)
            >= best_sum_of_squares / 3
        )


@parametrize_queries(lakehouse.lakehouse_daily_run)
def test_lakehouse_daily_run(result, data_dir):
    bronze = brute_force.apply_harvest(data_dir, read_table_rows(data_dir, "papers"))
    papers_desc = (bronze[paper_id] for paper_id in sorted(bronze, reverse=True))
    silver = {
        paper["id"].strip(" "): paper
        for paper in papers_desc
        if paper["title"] is not None
    }
    n_gold = sum(paper["abstract"] is not None for paper in silver.values())
    expected_status = "S" if n_gold else "F"
    stages = result.collect()
    expected = [
        ("harvest_to_bronze", len(bronze), "S"),
        ("bronze_to_silver", len(silver), "S"),
        ("silver_to_gold", n_gold, "S"),
        ("cluster_and_publish", n_gold, "S"),
        ("quality_check", n_gold, expected_status),
        ("final_status", 0, expected_status),
    ]
    assert_rows([stage[:3] for stage in stages], expected)
    assert len({stage.run_id for stage in stages} - {None}) == 1
    assert all(stage.duration_sec >= 0 for stage in stages)


@parametrize_queries(lakehouse.paper_bulk_requests)
def test_paper_bulk_requests_round_trip(result, data_dir):
    papers = silver_papers_with_abstract(data_dir)
    requests = result.collect()
    assert len(requests) == len(papers)
    for paper_id, action, source in requests:
        assert json.loads(action) == {"index": {"_index": "papers", "_id": paper_id}}
        assert "\n" not in source
        document = json.loads(source)
        for name, value in papers[paper_id].items():
            is_temporal = isinstance(value, date)
            assert (
                value.fromisoformat(document[name]) if is_temporal else document[name]
            ) == value


@parametrize_queries(features.kmeans_fit)
def test_kmeans_fit(result, data_dir):
    companies = read_table_rows(data_dir, "companies")
    valid_vectors = {
        c["company_id"]: c["vector"]
        for c in companies
        if brute_force.is_valid_vector(c["vector"])
    }
    rows = result.collect()
    assert sorted(row.company_id for row in rows) == sorted(valid_vectors)
    if rows:
        points = np.array([valid_vectors[row.company_id] for row in rows])
        clusters = np.array([row.cluster for row in rows])
        best_sum_of_squares = brute_force.best_kmeans_sum_of_squares(points, 20)
        assert set(clusters) <= set(range(20))
        assert (
            brute_force.between_cluster_sum_of_squares(points, clusters)
            >= 0.7 * best_sum_of_squares
        )


@parametrize_queries(features.embed_file_texts)
def test_embed_file_texts(result, data_dir):
    texts = {
        (file["id"], field): (file[field] or "").strip()
        for file in read_table_rows(data_dir, "stored_files")
        for field in ("title", "content")
    }
    rows = result.collect()
    assert_rows(
        [row[:3] for row in rows], [(*key, len(text)) for key, text in texts.items()]
    )
    assert_embeddings((texts[row[:2]], row.embedding) for row in rows)


@parametrize_queries(features.company_vector_build)
def test_company_vector_build_covers_all_companies_with_text(result, data_dir):
    has_text = {
        row["company_id"]: any(
            char.isalnum()
            for field in ("category", "tax_items", "business_codes")
            for char in row[field] or ""
        )
        for row in read_table_rows(data_dir, "companies")
    }
    rows = result.collect()
    assert_rows(
        [(row.company_id, row.vector is not None) for row in rows], has_text.items()
    )
    for row in rows:
        if row.vector is not None:
            assert 0 <= row.cluster < 48 and brute_force.is_valid_vector(row.vector)
