"""Check paper search against brute-force scoring and approximate kNN recall against exact kNN."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from quirelake.operators.keywords import STOP_WORDS
from quirelake.operators.paper_search import INDEXED_FIELDS
from quirelake.plans.indexes import PAPER_VECTORS
from quirelake.queries import search, usage
from quirelake.sources.lake import Lake
from tests import brute_force
from tests.support import assert_rows, parametrize_queries, run_sql, read_table_rows


def unit(vector):
    return np.array(vector) / np.linalg.norm(vector)


@parametrize_queries(search.search_terms)
def test_search_terms(result, data_dir):
    queries = brute_force.tokenize_paper_queries(data_dir)
    expected = [
        (key, *pair) for key, terms in queries.items() for pair in enumerate(terms)
    ]
    assert_rows(result, expected)


@parametrize_queries(search.term_postings)
def test_term_postings(result, data_dir):
    expected = []
    for field in INDEXED_FIELDS:
        counts = brute_force.field_terms(data_dir, field)
        doc_freq = Counter(term for terms in counts.values() for term in terms)
        for key, terms in counts.items():
            length = terms.total()
            expected += [
                (field, term, key, tf, length, doc_freq[term])
                for term, tf in terms.items()
            ]
    assert_rows(result, expected)


@parametrize_queries(search.paper_search)
def test_paper_search(result, data_dir):
    assert_rows(result, brute_force.search_papers(data_dir))


@parametrize_queries(search.paper_search_by_year)
def test_paper_search_by_year(result, data_dir):
    expected = brute_force.search_papers(
        data_dir,
        lambda paper: paper["published"] and 2020 <= paper["published"].year <= 2024,
    )
    assert_rows(result, expected)


def test_paper_search_with_similar(spark, data_dir, lake, monkeypatch):
    monkeypatch.setattr(Lake, "fresh", lambda _: lake)
    result = search.paper_search_with_similar(spark, data_dir).collect()
    vectors = dict(lake[PAPER_VECTORS].read().collect())
    assert vectors.keys() == brute_force.read_papers_with_text(data_dir).keys()
    ids = sorted(key for key, vector in vectors.items() if any(vector))
    unit_vectors = np.array([unit(vectors[key]) for key in ids])

    expected = []
    for request_id, rank, hit, _, total in brute_force.search_papers(data_dir):
        cosines = unit_vectors @ unit(vectors[hit]) if hit in ids else np.zeros(0)
        nearest = [
            i for i in np.argsort(-cosines.round(6), kind="stable")[:5] if ids[i] != hit
        ]
        similar = [ids[i] for i in nearest], ((1 + cosines[nearest]) / 2).tolist()
        expected.append((request_id, rank, hit, total, vectors[hit], *similar))
    assert_rows(result, expected)


def test_search_keyword_extraction(spark, data_dir):
    searches = brute_force.segment_searches_by_longest_match(data_dir, STOP_WORDS)
    term_freq = Counter(word for words in searches for word in words)
    doc_freq = Counter(word for words in searches for word in set(words))
    keywords = [
        (
            word,
            doc_freq[word],
            n,
            n * math.log((len(searches) + 1) / (doc_freq[word] + 1)),
        )
        for word, n in term_freq.items()
        if word not in STOP_WORDS and not word.isdecimal()
    ]
    keywords.sort(key=lambda row: (-round(row[3], 6), row[0]))
    expected = [(rank, *row) for rank, row in enumerate(keywords[:2000], 1)]
    assert_rows(usage.search_keyword_extraction(spark, data_dir, k=2000), expected)


@parametrize_queries(search.search_service_run)
def test_search_service_run(result, data_dir):
    papers = brute_force.read_papers_with_text(data_dir)
    display_by_id = {
        row[0]: row[1:]
        for row in run_sql(search.COMPANY_DISPLAY_FIELDS_SQL, data_dir)[1]
    }
    expected = [
        (
            request_id,
            rank,
            "papers",
            hit,
            papers[hit]["title"],
            score,
            total,
            None,
            None,
            None,
        )
        for request_id, rank, hit, score, total in brute_force.search_papers(data_dir)
    ]
    sql_by_endpoint = {
        "companies": search.COMPANY_SEARCH_SQL,
        "recommend": f"SELECT * EXCLUDE (seed_id) FROM ({search.COMPANY_RECOMMEND_SQL})",
        "knn": search.KNN_EXACT_SQL,
    }
    for endpoint, sql in sql_by_endpoint.items():
        for request_id, rank, hit, score, total in run_sql(sql, data_dir)[1]:
            name, *display_fields = display_by_id[hit]
            display_fields = [None] * 3 if endpoint == "knn" else display_fields
            expected.append(
                (request_id, rank, endpoint, hit, name, score, total, *display_fields)
            )
    assert_rows(result, expected)


@parametrize_queries(usage.search_phrase_keywords)
def test_search_phrase_keywords(result, data_dir):
    searches = brute_force.segment_searches_by_likelihood(data_dir)
    term_freq = Counter(word for words in searches for word in words)
    doc_freq = Counter(word for words in searches for word in set(words))
    idf = {
        word: math.log((len(searches) + 1) / (n + 1)) for word, n in doc_freq.items()
    }
    keywords = [
        (word, doc_freq[word], n, n * idf[word]) for word, n in term_freq.items()
    ]
    keywords.sort(key=lambda row: (-round(row[3], 6), row[0]))
    assert_rows(result, [(rank, *row) for rank, row in enumerate(keywords[:200], 1)])


@parametrize_queries(search.knn_approx)
def test_knn_approx(result, data_dir):
    company_vectors = {
        row["company_id"]: row["vector"]
        for row in read_table_rows(data_dir, "companies")
    }
    query_vectors = {
        row["request_id"]: row["vector"]
        for row in read_table_rows(data_dir, "search_requests")
    }
    exact_scores = defaultdict(list)
    approx_hits = defaultdict(list)
    for request_id, _, _, score, _ in run_sql(search.KNN_EXACT_SQL, data_dir)[1]:
        exact_scores[request_id].append(round(score, 6))
    rows = sorted(result.collect())
    for row in rows:
        cosine = unit(query_vectors[row.request_id]) @ unit(
            company_vectors[row.company_id]
        )
        approx_hits[row.request_id].append((-round(row.score, 6), row.company_id))
        assert row.score == pytest.approx((1 + cosine) / 2)
        assert row.rank == len(approx_hits[row.request_id])
        assert row.total_hits == len(exact_scores[row.request_id])

    assert all(
        approx_hits[key] == sorted(set(approx_hits[key])) for key in exact_scores
    )
    assert len(rows) == sum(map(len, exact_scores.values()))
    true_positives = [
        row for row in rows if round(row.score, 6) >= min(exact_scores[row.request_id])
    ]
    assert len(true_positives) >= 0.8 * len(rows)
