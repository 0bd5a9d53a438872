"""Queries that process batches of search requests over papers and companies."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from quirelake.functions.analysis import QUERY_STOP_WORDS
from quirelake.operators import company_search as company
from quirelake.operators import paper_search as paper
from quirelake.operators.neighbours import find_nearest_neighbours
from quirelake.operators.silver import filter_papers_with_text
from quirelake.operators.vector_index import VectorIndex
from quirelake.plans import indexes, serving
from quirelake.plans.runs import run_concurrently
from quirelake.plans.serving import N_NEIGHBOURS, filter_by_endpoint
from quirelake.queries.features import VALID_VECTOR_PREDICATE
from quirelake.sources.inputs import read_input, repartition_small_scan
from quirelake.sources.lake import Lake
from quirelake.sources.scratch import materialize

_TERMS = r"""flatten(list_transform(
    regexp_extract_all(text, '[A-Za-z0-9]+|\p{Han}+'),
    lambda run: if(ascii(run) < 128 OR length(run) = 1, [lower(run)],
                   list_transform(range(1, length(run)), lambda i: substr(run, i, 2)))))"""
# Unboosted BM25 score per request, query term, company and field.
_TERM_SCORES = f"""(
    WITH texts AS (
        UNPIVOT (SELECT company_id, name, category, tax_items, business_codes FROM companies)
        ON name, category, tax_items, business_codes INTO NAME field VALUE text),
    analysed AS (
        SELECT *, len(terms) AS dl, count(*) OVER by_field AS n,
               avg(len(terms)) OVER by_field AS avgdl
        FROM (SELECT company_id, field, {_TERMS} AS terms FROM texts) WHERE len(terms) > 0
        WINDOW by_field AS (PARTITION BY field)),
    postings AS (
        SELECT *, count(*) OVER (PARTITION BY field, term) AS df
        FROM (SELECT *, count(*) AS tf
              FROM (SELECT * EXCLUDE (terms), unnest(terms) AS term FROM analysed) GROUP BY ALL)),
    asked AS (
        SELECT request_id, list_unique(terms) AS n_terms, unnest(terms) AS term
        FROM (SELECT request_id, {_TERMS} AS terms
              FROM (SELECT request_id, query_text AS text FROM search_requests)))
    SELECT request_id, n_terms, term, company_id, field,
           ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))
               AS bm25
    FROM asked JOIN postings USING (term))"""
_COMPANY_HITS = f"""(
    SELECT * EXCLUDE (vector), relevance + (name = query_text IS TRUE)::INT AS score
    FROM (
        SELECT request_id, company_id,
               sum(bm25 * CASE field WHEN 'name' THEN 5 WHEN 'category' THEN 3
                                     WHEN 'tax_items' THEN 2 ELSE 1 END) AS relevance
        FROM {_TERM_SCORES}
        GROUP BY request_id, company_id, n_terms HAVING count(DISTINCT term) = n_terms)
    JOIN companies USING (company_id) JOIN search_requests USING (request_id)
    WHERE endpoint = 'companies' AND companies.vector IS NOT NULL)"""
_RANK = """row_number() OVER (
    PARTITION BY request_id ORDER BY round(score, 6) DESC, company_id)::INT AS rank"""
_PAGE = f"""
    SELECT request_id, {_RANK}, company_id, score,
           count(*) OVER (PARTITION BY request_id) AS total_hits
    FROM hits QUALIFY (rank + 9) // 10 = greatest(page_number, 1)"""


def search_terms(
    spark: SparkSession, data_dir: str, stop_words: Collection[str] = QUERY_STOP_WORDS
) -> DataFrame:
    """Return the English index terms for each paper search request."""
    return paper.analyse_queries(_read_requests(spark, data_dir, "papers"), stop_words)


def term_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the inverted index for papers, then return its postings."""
    lake = Lake.fresh(spark)
    index = paper.build_paper_index(
        repartition_small_scan(_read_papers(spark, data_dir))
    )
    indexes.save_text_index(lake, indexes.PAPER_INDEX, index)
    stored_index = indexes.load_text_index(lake, indexes.PAPER_INDEX)
    return stored_index.postings.withColumnRenamed("doc_id", "paper_id")


def paper_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 papers per request by boosted BM25 score, with the total hit count."""
    return paper.get_top_hits(_search_papers(spark, data_dir))


def paper_search_by_year(
    spark: SparkSession, data_dir: str, first_year: int = 2020, last_year: int = 2024
) -> DataFrame:
    """Rank papers as in `paper_search`, restricted to a range of publication years."""
    hits = _search_papers(spark, data_dir)
    papers = _read_papers(spark, data_dir)
    return paper.get_top_hits(
        paper.filter_by_publication_year(hits, papers, first_year, last_year)
    )


def paper_search_with_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each `paper_search` hit with its most similar papers by learned embedding."""
    lake = Lake.fresh(spark)
    hits, _ = run_concurrently(
        spark,
        lambda: materialize(paper_search(spark, data_dir).drop("score")),
        lambda: indexes.build_paper_vectors(
            lake, repartition_small_scan(_read_papers(spark, data_dir))
        ),
    )
    return paper.with_similar_papers(hits, lake[indexes.PAPER_VECTORS].read())


def company_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page of results for each company search, with the total hit count."""
    hits = _search_companies(spark, data_dir, filtered=False)
    return company.paginate_hits(hits, _read_requests(spark, data_dir, "companies"))


COMPANY_SEARCH_SQL = f"WITH hits AS {_COMPANY_HITS} {_PAGE}"


def company_search_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search as in `company_search`, filtered per request by location, founding year and capital."""
    hits = _search_companies(spark, data_dir, filtered=True)
    return company.paginate_hits(hits, _read_requests(spark, data_dir, "companies"))


COMPANY_SEARCH_FILTERED_SQL = f"""
    WITH hits AS (
        FROM {_COMPANY_HITS}
        WHERE (coalesce(min_year, 0) = 0 OR year(founded) >= min_year)
          AND (coalesce(max_year, 0) = 0 OR year(founded) <= max_year)
          AND (coalesce(min_capital, 0) = 0 OR capital >= min_capital AND NOT isnan(capital))
          AND (coalesce(max_capital, 0) = 0 OR capital <= max_capital)
          AND (coalesce(location, '') = '' OR list_bool_or(list_transform(
              string_split(location, ','), lambda place: starts_with(address, trim(place, ' '))))))
    {_PAGE}"""


def search_cluster_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total hit count and fraction of clusters covered for each company search."""
    hits = _search_companies(spark, data_dir, filtered=False)
    companies = read_input(spark, data_dir, "companies")
    return company.cluster_coverage(
        hits, companies, _read_requests(spark, data_dir, "companies")
    )


SEARCH_CLUSTER_COVERAGE_SQL = f"""
    SELECT request_id, count(company_id) AS total_hits, count(DISTINCT cluster) AS n_clusters,
           n_clusters / (SELECT greatest(count(DISTINCT cluster), 1) FROM companies
                         WHERE vector IS NOT NULL) AS coverage
    FROM (SELECT request_id FROM search_requests WHERE endpoint = 'companies')
    LEFT JOIN {_COMPANY_HITS} USING (request_id) GROUP BY request_id"""


def best_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single best-matching company for each requested name."""
    companies = read_input(spark, data_dir, "companies")
    matches = _match_company_names(spark, data_dir).join(companies, "company_id")
    return matches.select("request_id", "company_id", "name", "score")


BEST_NAME_MATCH_SQL = f"""
    SELECT request_id, company_id, name, score
    FROM (SELECT *, {_RANK} FROM (
        SELECT request_id, company_id, sum(bm25) AS score FROM {_TERM_SCORES}
        WHERE field = 'name' GROUP BY ALL))
    JOIN companies USING (company_id) JOIN search_requests USING (request_id)
    WHERE endpoint = 'recommend' AND rank = 1"""


def company_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each requested name to a company and return the 30 most similar in its cluster."""
    companies = read_input(spark, data_dir, "companies")
    return company.recommend_companies(_match_company_names(spark, data_dir), companies)


_VALID_VECTORS_CTE = f"""points AS MATERIALIZED (
    SELECT company_id, cluster, vector FROM companies WHERE {VALID_VECTOR_PREDICATE})"""
COMPANY_RECOMMEND_SQL = f"""
    WITH {_VALID_VECTORS_CTE}
    SELECT request_id, {_RANK}, seed_id, company_id, score,
           count(*) OVER (PARTITION BY request_id) AS total_hits
    FROM (
        SELECT request_id, seed.company_id AS seed_id, other.company_id,
               1 + list_cosine_similarity(seed.vector, other.vector) AS score
        FROM ({BEST_NAME_MATCH_SQL}) JOIN points seed USING (company_id)
        JOIN points other USING (cluster))
    QUALIFY rank <= 30"""


def company_similar_to_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest companies by vector similarity for each `company_search` hit."""
    companies = repartition_small_scan(read_input(spark, data_dir, "companies"))
    return company.similar_to_hits(company_search(spark, data_dir), companies)


COMPANY_SIMILAR_TO_HITS_SQL = f"""
    WITH {_VALID_VECTORS_CTE}
    SELECT request_id, hit_id,
           row_number() OVER (PARTITION BY request_id, hit_id ORDER BY place)::INT AS rank,
           company_id, score
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY request_id, hit_id ORDER BY round(score, 6) DESC, company_id) AS place
        FROM (
            SELECT request_id, hit.company_id AS hit_id, other.company_id,
                   (1 + list_cosine_similarity(hit.vector, other.vector)) / 2 AS score
            FROM ({COMPANY_SEARCH_SQL}) JOIN points hit USING (company_id), points other))
    WHERE place <= 5 AND company_id <> hit_id"""


def knn_exact(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Return the 10 nearest companies for each query vector using exact k-NN search.

    Invalid requests are written to a reject table in `lake` (default: a new lake), and the
    table's path is logged.
    """
    requests = _read_requests(spark, data_dir, "knn")
    serving.reject_invalid_vectors(lake or Lake.fresh(spark), requests)
    candidates = company.company_vectors(read_input(spark, data_dir, "companies"))
    return company.format_vector_results(
        find_nearest_neighbours(
            company.query_vectors(requests), candidates, N_NEIGHBOURS
        )
    )


KNN_EXACT_SQL = f"""
    WITH {_VALID_VECTORS_CTE}, asked AS MATERIALIZED (FROM search_requests WHERE endpoint = 'knn' AND {VALID_VECTOR_PREDICATE})
    SELECT request_id, {_RANK}, company_id, score,
           least(count(*) OVER (PARTITION BY request_id), 10) AS total_hits
    FROM (SELECT request_id, company_id,
                 (1 + list_cosine_similarity(asked.vector, points.vector)) / 2 AS score
          FROM asked, points)
    QUALIFY rank <= 10"""


def knn_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the 10 nearest companies for each query vector by probing a few index cells."""
    companies = repartition_small_scan(read_input(spark, data_dir, "companies"))
    index = VectorIndex.build(company.company_vectors(companies))
    queries = company.query_vectors(_read_requests(spark, data_dir, "knn"))
    return company.format_vector_results(index.search(queries, N_NEIGHBOURS))


def company_vector_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the companies excluded from vector search, with their vector validation errors."""
    return company.vector_errors(read_input(spark, data_dir, "companies"), "company_id")


COMPANY_VECTOR_ERRORS_SQL = f"""
    SELECT company_id, len(vector)::INT AS width,
           CASE WHEN vector IS NULL THEN 'missing' WHEN width <> 100 THEN 'wrong_width'
                WHEN len(list_filter(vector, lambda x: x = 0)) = 100 THEN 'all_zero'
                ELSE 'not_finite' END AS error
    FROM companies WHERE {VALID_VECTOR_PREDICATE} IS NOT TRUE"""


def company_display_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each company's capital, main category and founding date for search results."""
    formatted = company.with_display_fields(read_input(spark, data_dir, "companies"))
    return formatted.select(
        "company_id", "name", "capital_text", "main_category", "founded_date"
    )


COMPANY_DISPLAY_FIELDS_SQL = """
    SELECT company_id, name,
           'NT$' || format('{:,}', try_cast(round_even(capital, 0) AS BIGINT)) AS capital_text,
           string_split(category, ',')[1] AS main_category,
           strftime(founded, '%Y-%m-%d') AS founded_date
    FROM companies"""


def company_field_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum founding date and capital for the search range filters."""
    return company.field_bounds(read_input(spark, data_dir, "companies"))


COMPANY_FIELD_BOUNDS_SQL = """
    SELECT min(founded) AS min_founded, max(founded) AS max_founded,
           min(capital) FILTER (NOT isnan(capital)) AS min_capital,
           max(capital) FILTER (NOT isnan(capital)) AS max_capital
    FROM companies"""


def search_service_run(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build and save the search indexes, then serve all four endpoints using only those indexes."""
    lake = lake or Lake.fresh(spark)
    serving.build_indexes(
        lake, *(read_input(spark, data_dir, t) for t in ("papers", "companies"))
    )
    serving.answer_requests(lake, read_input(spark, data_dir, "search_requests"))
    return lake[serving.HITS].read()


def _read_requests(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    return filter_by_endpoint(read_input(spark, data_dir, "search_requests"), endpoint)


def _read_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_papers_with_text(read_input(spark, data_dir, "papers"))


def _search_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    papers = _read_papers(spark, data_dir)
    terms = paper.extract_request_terms(_read_requests(spark, data_dir, "papers"))
    index = paper.build_paper_index(
        repartition_small_scan(papers), list(paper.BOOSTS), only_for=terms
    )
    return paper.search_papers(index, papers, terms)


def _search_companies(spark: SparkSession, data_dir: str, filtered: bool) -> DataFrame:
    companies = read_input(spark, data_dir, "companies")
    terms = company.request_terms(_read_requests(spark, data_dir, "companies"))
    index = company.index_companies(repartition_small_scan(companies), only_for=terms)
    return company.search_companies(index, companies, terms, filtered)


def _match_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    companies = read_input(spark, data_dir, "companies")
    terms = company.request_terms(_read_requests(spark, data_dir, "recommend"))
    index = company.index_companies(
        repartition_small_scan(companies), ["name"], only_for=terms
    )
    return company.best_name_matches(index, terms)
