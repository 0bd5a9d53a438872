"""Tests for trends, keyword extraction, company vectors and institution rankings."""

import json
import math
import random
from datetime import date, datetime

import numpy as np

from quirelake.operators import institutions, keywords, neighbours, tfidf, trends
from quirelake.plans import indexes
from quirelake.queries.trends import institution_rankings
from quirelake.sources.inputs import input_path
from tests.support import assert_rows, create_df

QUERIES_SCHEMA = "query string, n_searches bigint"


def test_weekly_series_forward_fills_totals_for_empty_weeks(spark):
    paper_rows = [(str(day), date(2024, 1, day)) for day in (7, 8, 23)]
    papers = create_df(spark, "id string, published date", paper_rows)
    authors = create_df(
        spark,
        "paper_id string, name string",
        [(paper_id, "a") for paper_id, _ in paper_rows],
    )
    daily_counts = trends.count_daily_submissions(papers, authors)
    expected = [
        ("a", date(2024, 1, day), n) for day, n in ((7, 1), (14, 2), (21, 2), (28, 3))
    ]
    assert_rows(trends.build_weekly_series(daily_counts, "author"), expected)
    assert trends.compute_cumulative_submissions(daily_counts, "institution").isEmpty()


def test_publication_lags_prefer_submitted_column_and_filter_by_category(spark):
    schema = "id string, categories string, published date, submitted timestamp_ntz"
    rows = [
        (category, category, date(2024, 1, 10), datetime(2024, 1, 7, 9))
        for category in "ab"
    ]
    versions = create_df(
        spark, "paper_versions", [(1, "a", "v1", datetime(2020, 1, 1))]
    )
    lags = trends.compute_publication_lags(
        create_df(spark, schema, rows), versions, categories=["a"]
    )
    assert_rows(lags, [("a", date(2024, 1, 1), 2)])


def test_han_text_is_segmented_using_vocabulary_from_other_queries(spark):
    queries = [
        ("太陽", 5),
        ("太陽能", 3),
        ("報告", 2),
        ("年度", 1),
        ("請問太陽能的年度報告pdf檔", 9),
    ]
    tokens = keywords.tokenize_queries(
        create_df(spark, QUERIES_SCHEMA, queries), keywords.HAN_STOP_WORDS
    ).collect()
    long_query_tokens = [row.word for row in tokens if row.n_searches == 9]
    assert sorted(long_query_tokens) == sorted(
        ["請問", "太陽能", "的", "年度", "報告", "pdf", "檔"]
    )


def test_long_han_text_is_segmented_without_truncation(spark):
    tokens = keywords.tokenize_queries(
        create_df(spark, QUERIES_SCHEMA, [("報告", 2), ("報告檔" * 50_000, 1)])
    )
    assert_rows(tokens.groupBy("word").count(), [("報告", 50_001), ("檔", 50_000)])


def test_cloud_keywords_rank_by_summed_tfidf(spark):
    queries = [
        ["Solar", "2025"],
        "the solar solar",
        "報告",
        ["報告"],
        "solar的報告",
        [],
        None,
        [None],
    ]
    logs = [
        (
            i,
            None,
            "full_search_ai" if i % 2 else "full_search",
            json.dumps({"search_query": query}),
        )
        for i, query in enumerate(queries)
    ]
    ranked_keywords = keywords.cloud_keywords(
        keywords.count_logged_queries(create_df(spark, "activity_logs", logs))
    )
    idf = math.log(6 / 4)
    assert_rows(
        ranked_keywords, [(1, "solar", 3, 4, 4 * idf), (2, "報告", 3, 3, 3 * idf)]
    )


def test_reloaded_models_produce_same_weights_and_projections(spark, lake):
    rows = [
        ("a", "Dark matter", "halo halo comp"),
        ("b", "Light", "matter"),
        ("c", "Halo", "x"),
    ]
    schema = "paper_id string, title string, abstract string, categories string"
    papers = create_df(spark, schema, rows)
    term_counts = tfidf.count_paper_terms(papers, 64, ["comp"])
    model = tfidf.TfIdfModel.fit(term_counts, 64, extra_stop_words=["comp"])
    model.save(lake["model"])
    reloaded_features = tfidf.TfIdfModel.load(lake["model"]).transform(papers)
    assert_rows(reloaded_features, model.weigh(term_counts).drop("counts"))

    indexes.build_paper_vectors(lake, papers, n_components=2)
    projected = indexes.project_papers(lake, papers).select("paper_id", "vector")
    assert_rows(projected, lake[indexes.PAPER_VECTORS].read())


def test_company_vectors_recover_held_out_industry_labels(spark, lake):
    sample = random.Random(0).sample
    items_by_industry = [
        [chr(0x4E00 + 100 * industry + item) * 2 for item in range(8)]
        for industry in range(4)
    ]
    companies = [
        {
            "company_id": f"{i:03}",
            "name": "kept",
            "tax_items": "、".join(sample(items_by_industry[i % 4], 5)),
        }
        for i in range(120)
    ]
    company_without_items = {
        "company_id": "zzz",
        "name": "kept",
        "cluster": 3,
        "vector": [1.0],
    }
    lake[indexes.COMPANIES].overwrite(
        create_df(spark, "companies", [*companies, company_without_items])
    )
    indexes.build_company_vectors(lake, n_components=4, n_clusters=4)

    *rows, row_without_items = sorted(lake[indexes.COMPANIES].read().collect())
    vectors = np.array([row.vector for row in rows])
    nearest_indices = (neighbours.cosine_score(vectors, vectors) - np.eye(120)).argmax(
        axis=1
    )
    assert (nearest_indices % 4 == np.arange(120) % 4).all()
    assert len({(row.cluster, int(row.company_id) % 4, row.name) for row in rows}) == 4
    assert (
        row_without_items.name,
        row_without_items.cluster,
        row_without_items.vector,
    ) == ("kept", None, None)


def test_institutions_receive_fractional_credit_per_paper(spark):
    papers = [
        ("p", "cs x", "J.  Good 28 (2021)"),
        ("q", "cs", None),
        ("r", None, "Unlisted 1"),
    ]
    authors = [
        (1, "p", "Ann", "Uni A"),
        (2, "p", "Ann ", "Uni A"),
        (3, "p", "Bo", " UNI  A"),
        (4, "p", "Cy", "Uni B"),
        (5, "p", "Di", None),
        (6, "q", "Cy", "Uni B"),
        (7, "r", "Cy", "Uni B"),
    ]
    rankings = institutions.rank_institutions(
        create_df(spark, "id string, categories string, journal_ref string", papers),
        create_df(spark, "paper_authors", authors),
        create_df(
            spark, "venue string, weight double", [("j. good", 4.0), (None, 9.0)]
        ),
        create_df(spark, "paper_id string, n_citations bigint", [("p", 1), ("p", 9)]),
    )
    citation_score = math.log(10)
    expected = [
        ("cs", 1, "Uni A", 1, 0.5, 2.0, citation_score / 2, 2.5 + citation_score / 2),
        ("cs", 2, "Uni B", 2, 1.25, 1.0, citation_score / 4, 2.25 + citation_score / 4),
        ("(unknown)", 1, "Uni B", 1, 1.0, 0.0, 0.0, 1.0),
    ]
    assert_rows(rankings, expected)


def test_rankings_use_latest_valid_impact_measures_when_available(spark, tmp_path):
    def write_input(name, rows):
        create_df(spark, name, rows).write.parquet(input_path(tmp_path, name))

    write_input(
        "papers",
        [
            {"id": paper_id, "categories": "cs", "journal_ref": f"J. {paper_id} 1"}
            for paper_id in "pq"
        ],
    )
    write_input("paper_authors", [(1, "p", "Ann", "Uni B"), (2, "q", "Bo", "Uni A")])
    rankings = institution_rankings(spark, tmp_path).select(
        "rank", "institution", "score"
    )
    assert_rows(rankings, [(1, "Uni A", 1.0), (2, "Uni B", 1.0)])

    citations = [
        ("p", None, 50),
        ("p ", " big  CONF", 7),
        ("p", "", -1),
        ("unknown", None, 9),
    ]
    venue_weights = [
        ("J. P", 2.0),
        ("j. p ", 1.0),
        ("Big Conf", 3.0),
        ("J. q", math.nan),
        ("J. q", -1.0),
    ]
    citation_rows = [
        (n, *citation, datetime(2025, 11, n)) for n, citation in enumerate(citations, 1)
    ]
    venue_rows = [
        dict(zip(("id", "venue", "weight"), (-n, *row)))
        for n, row in enumerate(venue_weights)
    ]
    write_input("impact_measures", citation_rows + venue_rows)
    rankings = institution_rankings(spark, tmp_path).select(
        "rank", "institution", "score"
    )
    assert_rows(rankings, [(1, "Uni B", 1 + 2 + 3 + math.log(8)), (2, "Uni A", 1.0)])


def test_dictionary_tokenizer_prefers_most_probable_segmentation_over_longest_match(
    spark,
):
    entries = [("研究", 90), ("研究生", 5), ("生命", 60), ("命", 5), ("起源", 40)]
    dictionary = create_df(spark, "word string, frequency bigint", entries)
    tokens = keywords.tokenize_with_dictionary(
        create_df(spark, QUERIES_SCHEMA, [("研究生命起源甲乙dna", 1)]), dictionary
    )
    assert_rows(tokens.select("word"), zip(["研究", "生命", "起源", "甲乙", "dna"]))
